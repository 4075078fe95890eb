from __future__ import annotations

import numpy as np

from courtside.llm.simhash import close_pairs, fingerprint, near_duplicates, without_near_duplicates


def test_fingerprint_counts_bits_over_all_shingles(spark):
    text = "The cat  SAT on the mat the cat sat on"
    words = "the cat sat on the mat the cat sat on".split()
    shingles = [(" ".join(words[i : i + 3]),) for i in range(len(words) - 2)]
    hashes = [r[0] for r in spark.createDataFrame(shingles, "s string").selectExpr("xxhash64(s)").collect()]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_pairs_are_those_of_brute_force(spark):
    rng = np.random.default_rng(4)
    prints = {int(x) for x in rng.integers(0, 1 << 63, 60)}
    for base in list(prints):
        for many in (1, 2, 3, 4):
            prints.add(base ^ sum(1 << int(b) for b in rng.choice(64, many, replace=False)))
    signed = [(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(sorted(prints))]
    found = close_pairs(spark.createDataFrame(signed, "doc_id long, bits long"))
    exact = {(a, b) for a, x in signed for b, y in signed if a < b and ((x ^ y) & (1 << 64) - 1).bit_count() <= 3}
    assert {(min(p), max(p)) for p in found.collect()} == exact


def test_groups_of_odd_rows(odd_docs):
    found = sorted(((r["doc_id"] or 0), r["component_id"]) for r in near_duplicates(odd_docs).collect())
    assert found == [(0, None), (1, 1), (1, 1), (2, 2), (3, 2), (4, 2), (5, 1), (6, 6), (7, 7)]
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 6, 7]


def test_no_documents_give_no_rows(no_docs):
    assert near_duplicates(no_docs).count() == 0
