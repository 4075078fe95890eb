"""Column and row operators on small rows built here, odd values included."""

from courtside.operators import (
    cast_columns,
    filter_not_in,
    filter_not_null,
    rename_columns,
    select_columns,
    top_k,
)
from courtside.operators.dedupe import drop_repeats, split_repeats
from pyspark.sql import functions as F


def test_select_and_rename_keep_order(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    picked = select_columns(df, ["z", "x"])
    assert picked.columns == ["z", "x"]
    renamed = rename_columns(df, {"x": "game_id", "y": "team", "missing": "ignored"})
    assert renamed.columns == ["game_id", "team", "z"]


def test_cast_columns_never_throws_and_truncates(spark):
    df = spark.createDataFrame(
        [("12.7", 3_000_000_000, "7"), ("Did Not Play", 5, ""), (None, None, " 9 ")],
        "a string, b bigint, c string",
    )
    out = cast_columns(df, {"a": "int", "b": "int", "c": "string"}).collect()
    assert [tuple(r) for r in out] == [(12, None, "7"), (None, 5, ""), (None, None, " 9 ")]
    assert dict(cast_columns(df, {"a": "int"}).dtypes)["a"] == "int"


def test_filter_not_in_is_exact_and_drops_null(spark):
    df = spark.createDataFrame(
        [("Did Not Play",), ("Did not play",), ("Did Not Play ",), ("",), (None,), ("35:30",)], "MP string"
    )
    kept = [r.MP for r in filter_not_in(df, "MP", ["Did Not Play"]).collect()]
    assert sorted(kept) == sorted(["Did not play", "Did Not Play ", "", "35:30"])


def test_filter_not_null_on_several_columns(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (2, None)], "x int, y string")
    assert [tuple(r) for r in filter_not_null(df, ["x", "y"]).collect()] == [(1, "a")]


def test_top_k_numbers_rows_and_stops_at_k(spark):
    df = spark.createDataFrame([(f"p{i}", i % 7) for i in range(50)], "player string, v int")
    out = top_k(df, [F.col("v").desc(), F.col("player").asc()], 5).collect()
    assert [r["rank"] for r in out] == [1, 2, 3, 4, 5]
    assert [r.player for r in out] == ["p13", "p20", "p27", "p34", "p41"]
    assert len(top_k(df.limit(3), [F.col("player")], 10).collect()) == 3


def test_cast_columns_truncates_fractional_numbers(spark):
    df = spark.createDataFrame([(1e7,), (0.0001,), (-2.9,), (float("nan"),), (1e12,), (None,)], "x double")
    out = [r.x for r in cast_columns(df, {"x": "int"}).collect()]
    assert out == [10_000_000, 0, -2, None, None, None]


def test_only_repeated_rows_are_compared_whole(spark):
    rows = [(i, f"team {i}", None) for i in range(50)] + [(1, None, "x"), (1, "x", None), (1, None, "x"), (7, "team 7", None), (7, "team 7", None)]
    df = spark.createDataFrame(rows, "game_id long, team string, notes string")
    once, others = split_repeats(df)
    assert (once.count(), others.count()) == (50, 5)
    for limit in (1 << 20, 0):
        assert sorted(map(repr, drop_repeats(df, limit).collect())) == sorted(map(repr, df.distinct().collect()))
