from __future__ import annotations

import numpy as np

from courtside.llm.nearest import nearest_vectors


def test_most_true_neighbours_are_found_and_ranked(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(12, 32))[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 32))
    vectors[100:400] = vectors[100]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = nearest_vectors(table, table.where("vec_id % 20 = 0"), 10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 20))
    right = []
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:10]
        right.append(len({i for i, _ in near} & set(best)) / 10)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in near], [scores[i] for i, _ in near], rtol=1e-12)
    assert np.mean(right) >= 0.95


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0])]
    rows += [(7, [None, 1.0]), (8, [1.0]), (9, []), (None, [1.0, 1.0]), (10, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "'x' rank", "'x' score", "'x' block")
    found = nearest_vectors(table, table).where("query_id = 0").orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 2.0), (0, 2, 1, 1.0), (0, 3, 10, 1.0)]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
