from __future__ import annotations

import random

import pytest

from courtside.llm.minhash import near_duplicate_sets


def grouped(texts: dict[int, str], percent: int) -> dict[int, int]:
    """The smallest id linked to each text, comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if root[b] > root[a] and x and 100 * len(x & y) >= percent * len(x | y):
                    root[b], changed = root[a], True
    return root


def edited_texts(seed: int) -> dict[int, str]:
    """Made-up texts: families of copies with few or many words changed or cut, and texts of one or two words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = []
    for size in (4, 8, 9, 20, 40, 120, 400):
        base = [word() for _ in range(size)]
        for _ in range(12):
            copy = [word() if rng.random() < rng.choice([0, 0.01, 0.03, 0.08]) else w for w in base]
            texts.append(" ".join(copy[: len(copy) - rng.choice([0, 0, 1, size // 10])]))
    texts += ["one", "ONE", "one two", "one  two", "É a b c", "é a b c"]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(("short_list", "percent"), [(32, 85), (2, 85), (2, 95)])
def test_groups_are_those_of_brute_force(spark, short_list, percent):
    texts = edited_texts(short_list + percent)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = near_duplicate_sets(docs, percent, short_list=short_list)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == grouped(texts, percent)


def test_odd_rows(odd_docs):
    found = sorted(((r["doc_id"] or 0), r["n_shingles"], r["component_id"]) for r in near_duplicate_sets(odd_docs).collect())
    assert found == [(0, 3, None), (1, 13, 1), (1, 13, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4), (5, 13, 1), (6, 1, 6), (7, 1, 7)]


def test_no_documents_give_no_rows(no_docs):
    assert near_duplicate_sets(no_docs).count() == 0


def test_lower_limits_are_refused(no_docs):
    with pytest.raises(ValueError, match="85"):
        near_duplicate_sets(no_docs, 60)
