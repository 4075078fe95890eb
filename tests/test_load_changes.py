"""Two small made-up loads, compared by ranges and row by row."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtside.plans import load_changes


def write(spark, root, games, players):
    spark.createDataFrame(games, "game_id long, team string, points string").write.parquet(f"{root}/games.parquet")
    spark.createDataFrame(players, "playerName string, salary string").write.parquet(f"{root}/salaries.parquet")
    return str(root)


@pytest.fixture(scope="module")
def loads(spark, tmp_path_factory):
    rng = random.Random(3)
    games = [(i * 3, rng.choice(["Owls", None, ""]), rng.choice(["1", None])) for i in range(-300, 900) for _ in range(rng.choice([1, 1, 2]))]
    players = [(f"Player {i:03}", "$1") for i in range(300)] + [("Élan", None), ("", "$2")]
    later = [g for g in games if g[0] % 700 < 690] + [(5, "Foxes", None), (5, "Foxes", None), (10**12, "Elks", "4")]
    later = [(g[0], "Foxes", g[2]) if g[0] == 300 else g for g in later]
    paid = [p for p in players if p[0] != "Player 017"] + [("", "$2"), ("Élan", "$3")]
    roots = [tmp_path_factory.mktemp(n) for n in ("before", "after")]
    data = [(games, players), (later, paid)]
    return [write(spark, r, *d) for r, d in zip(roots, data, strict=True)], data


def differences(before, after):
    """Per key: rows before and after, copies added and removed, by counting all rows."""
    old, new, found = Counter(before), Counter(after), {}
    for row in old | new:
        key = str(row[0])
        counts = old[row], new[row], max(0, new[row] - old[row]), max(0, old[row] - new[row])
        found[key] = tuple(map(sum, zip(found.get(key, (0, 0, 0, 0)), counts, strict=True)))
    return {k: v for k, v in found.items() if v[2] + v[3]}


def test_changes_are_those_of_counting_all_rows(spark, loads, tmp_path):
    (before, after), ((games, players), (later, paid)) = loads
    found = load_changes.compare_monthly_loads(spark, before, after, str(tmp_path), ["games", "salaries"]).collect()
    assert {(r["table"], r["key"]): tuple(r)[2:] for r in found} == {
        **{("games", k): v for k, v in differences(games, later).items()},
        **{("salaries", k): v for k, v in differences(players, paid).items()},
    }
    written = {c: Counter() for c in ("added", "removed")}
    for row in spark.read.parquet(f"{tmp_path}/games").collect():
        written[row["change"]][row["game_id"], row["team"], row["points"]] += 1
    assert written == {"added": Counter(later) - Counter(games), "removed": Counter(games) - Counter(later)}
    again = load_changes.compare_monthly_loads(spark, before, before, str(tmp_path), ["games", "salaries"])
    assert again.count() == 0 and spark.read.schema("game_id long").parquet(f"{tmp_path}/games").count() == 0


def test_equal_ranges_are_not_read_row_by_row(spark):
    before = spark.range(0, 100_000).select(F.col("id").alias("game_id"), F.lit("Owls").alias("team"))
    after = before.withColumn("team", F.when(F.col("game_id") == 4242, "Elks").otherwise(F.col("team")))
    compared = load_changes.counted_rows(before, after)
    narrowest = 1 << load_changes.NUMBER_LEVELS[0]
    assert compared.agg(F.sum(F.col("_before") + F.col("_after"))).first()[0] == 2 * narrowest
    assert load_changes.changed_keys(compared).collect()[0][:] == ("4242", 1, 1, 1, 1)


def test_nulls_in_other_columns_differ(spark):
    rows = [[(1, "a", None)], [(1, None, "a")]]
    before, after = (spark.createDataFrame(r, "game_id long, x string, y string") for r in rows)
    assert load_changes.changed_keys(load_changes.counted_rows(before, after)).count() == 1
