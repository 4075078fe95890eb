from __future__ import annotations

import numpy as np
import pytest

from courtside.llm import substring_dedup


def by_hand(rows):
    first = {}
    for doc, words in rows:
        for k in range(len(words) - 49):
            window = tuple(words[k : k + 50])
            first[window] = min(doc, first.get(window, doc))
    found = []
    for doc, words in rows:
        covered = {i for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < doc for i in range(k, k + 50)}
        found.append((doc, " ".join(w for i, w in enumerate(words) if i not in covered), len(words), len(covered)))
    return sorted(found)


@pytest.mark.parametrize("limit", [1, 500])
def test_every_covered_word_goes(spark, monkeypatch, limit):
    monkeypatch.setattr(substring_dedup, "MAX_CONTEXTS", limit)
    rng = np.random.default_rng(limit)
    vocabulary = [f"w{i}," for i in range(300)]
    passages = [rng.choice(vocabulary, n).tolist() for n in (49, 50, 51, 90, 200)]
    rows = []
    for doc in range(60):
        words = rng.choice(vocabulary, int(rng.integers(0, 80))).tolist()
        for p in rng.choice(len(passages), 2):
            words += passages[p] + rng.choice(vocabulary, int(rng.integers(0, 9))).tolist()
        if doc % 7 == 0:
            words = ["same"] * int(rng.integers(40, 130))
        if doc % 5 == 0 and rows:
            words = list(rows[-1][1])
            words[len(words) // 3 : len(words) // 3 + 1] = ["changed"] * (doc % 2)
        rows.append((doc, words))
    order = rng.permutation(len(rows)).tolist()
    docs = spark.createDataFrame([(rows[i][0], " \n".join(rows[i][1])) for i in order], "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, substring_dedup.remove_repeats(docs).collect())) == by_hand(rows)


def test_odd_rows(odd_docs, no_docs):
    found = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in substring_dedup.remove_repeats(odd_docs).collect())
    assert found == [(0, 5, 0), (1, 15, 0), (1, 15, 0), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 15, 0), (6, 1, 0), (7, 30_000, 0)]
    assert substring_dedup.remove_repeats(no_docs).count() == 0
