"""Misspelled names and the biographies they stand for, on made-up players."""

import random
from itertools import product

from courtside.plans.linking import names_one_edit_apart, repair_player_names


def distance(a: str, b: str) -> int:
    """Levenshtein distance by its definition."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_pairs_within_one_edit_are_those_of_brute_force(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("aé𝒷 ", k=rng.randint(0, 5))) for _ in range(240)]
    left, right = sorted(set(words[:120])), sorted(set(words[120:]))
    found = names_one_edit_apart(spark.createDataFrame([(w,) for w in left], "player string"), spark.createDataFrame([(w,) for w in right], "name string"))
    assert sorted(map(tuple, found.collect())) == sorted((a, b) for a, b in product(left, right) if distance(a, b) == 1)


def test_suggestions_need_one_fitting_career(spark):
    games = spark.createDataFrame([(1, 2000), (2, 2010)], "game_id long, seasonStartYear long")
    box = [(1, "Jo Dne"), (1, "JO DNE* "), (2, "Jo Dne"), (1, "Amy Lee"), (1, "Team Totals"), (9, "Jo Dne"), (1, "Bo Ray"), (1, "Zoé Kin")]
    info = [("Jo Dune*", 1999, 2003), ("Jo Dune*", 1999, 2003), ("jo done", 2009, 2012), ("Jo Dane", 2011, 2011), ("Amy Lee", 1950, 1951), ("Zoé King", 2001, 2001)]
    found = repair_player_names(
        spark.createDataFrame(box, "game_id long, playerName string"), games, spark.createDataFrame(info, "playerName string, From long, To long")
    )
    assert sorted(map(tuple, found.collect()), key=repr) == [
        ("bo ray", 2000, 1, 0, None),
        ("jo dne", 2000, 2, 1, "jo dune"),
        ("jo dne", 2010, 1, 2, None),
        ("jo dne", None, 1, 0, None),
        ("team totals", 2000, 1, 0, None),
        ("zoé kin", 2000, 1, 1, "zoé king"),
    ]
