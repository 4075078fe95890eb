"""Join strategies agree, hot keys are bounded, and results ignore layout."""

import pytest
from pyspark.sql import functions as F

from courtside.operators import dedupe_by_key, hot_keys, left_join, measure, top_k_per_group
from courtside.plans import boxstats, dimension, fact, jobs, metrics
from tests.conftest import normalised, plan_text


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return (
        spark.read.parquet(f"{sf001}/boxscore.parquet"),
        spark.read.parquet(f"{sf001}/player_info.parquet"),
    )


def test_dimension_is_unique_and_join_keeps_rows(tables):
    box, info = tables
    players = dimension.clean_players(info)
    assert players.count() == players.select("player").distinct().count()
    assert boxstats.player_boxstats(box, info).count() == fact.clean_boxscore(box).count()


def test_salted_shuffle_join_equals_broadcast_join(spark, tables):
    box, info = tables
    broadcast = boxstats.player_boxstats(box, info)
    shuffled = boxstats.player_boxstats(box, info, broadcast_limit=0)
    plan = plan_text(shuffled)
    assert "SortMergeJoin" in plan and "__salt" in plan
    assert normalised(shuffled.collect()) == normalised(broadcast.collect())


def test_nested_values_are_measured_by_their_parts(spark):
    df = spark.createDataFrame([(1, [("abc", 1)] * 100), (2, []), (3, None)], "id long, parts array<struct<s: string, n: int>>")
    assert 100 * (3 + 8 + 8) < measure(df).bytes < 100 * 60


def test_hot_keys_finds_the_heavy_name_and_is_bounded(spark):
    rows = [("Team Totals",)] * 300 + [(f"p{i}",) for i in range(700)]
    df = spark.createDataFrame(rows, "player string")
    assert hot_keys(df, "player", tasks=10) == {"Team Totals": 12}
    assert len(hot_keys(df, "player", tasks=1000)) <= 2000
    assert hot_keys(df.limit(0), "player") == {}


@pytest.mark.parametrize("tasks", [64, 1000])
def test_no_task_of_a_salted_join_stands_out(spark, tasks):
    # Made-up rows: one name holds a tenth, another tenth has no name, the rest is spread thin.
    name = F.when(F.col("id") % 10 == 0, "Team Totals").when(F.col("id") % 10 != 1, F.concat(F.lit("p"), F.col("id") % 90_001))
    facts = spark.range(400_000).select(name.alias("player"), "id")
    dim = facts.select("player").distinct().withColumn("attr", F.lit(1))
    previous = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
    try:
        joined = left_join(facts, dim, "player", broadcast_limit=0)
        sizes = [r["n"] for r in joined.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n")).collect()]
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 400_000
    assert max(sizes) <= 3 * sorted(sizes)[len(sizes) // 2]


def test_left_join_with_null_and_missing_keys(spark):
    facts = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4), ("zz", 5)], "player string, v int"
    )
    dim = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30)], "player string, attr int")
    for limit in (0, 1 << 20):
        joined = left_join(facts, dim, "player", broadcast_limit=limit)
        got = sorted((tuple(r) for r in joined.collect()), key=repr)
        assert got == sorted([("a", 1, 10), ("a", 2, 10), ("b", 3, 20), (None, 4, None), ("zz", 5, None)], key=repr)


def test_measure_counts_rows_and_bytes(spark):
    df = spark.createDataFrame([("ab", 1), ("", None), (None, 2)], "s string, n int")
    size = measure(df)
    assert size.rows == 3
    assert size.bytes == 3 * (16 + 8 + 8) + 2


def test_dedupe_keeps_greatest_with_nulls_lowest(spark):
    df = spark.createDataFrame(
        [("x", None, 5), ("x", 1990, None), ("x", 1990, 3), ("y", None, None)], "k string, a int, b int"
    )
    out = dedupe_by_key(df, ["k"], [F.col("a").desc_nulls_last(), F.col("b").desc_nulls_last()])
    assert sorted(tuple(r) for r in out.collect()) == [("x", 1990, 3), ("y", None, None)]


def test_top_k_per_group_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame(
        [("t", 9), ("t", 7), ("t", 7), ("t", 5), ("u", 1), ("u", None)], "team string, PTS int"
    )
    out = top_k_per_group(df, ["team"], [F.col("PTS").desc()], 2)
    expected = [("t", 7, 2), ("t", 7, 2), ("t", 9, 1), ("u", 1, 1), ("u", None, 2)]
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted(expected, key=repr)


def test_results_do_not_depend_on_partitioning(spark, tables, tmp_path):
    box, info = tables
    reshuffled = box.repartition(13, "PTS").sortWithinPartitions(F.rand(7))
    for fn in (metrics.points_per_game, metrics.player_totals):
        a = fn(metrics.player_summary(fact.clean_boxscore(box)))
        b = fn(metrics.player_summary(fact.clean_boxscore(reshuffled)))
        assert normalised(a.collect()) == normalised(b.collect())
    a = metrics.top_games_per_team(fact.clean_boxscore(box))
    b = metrics.top_games_per_team(fact.clean_boxscore(reshuffled))
    assert normalised(a.collect()) == normalised(b.collect())


def test_shares_sum_to_one(spark, sf001):
    for fn in (jobs.age_breakdown, jobs.end_age_breakdown):
        total = sum(r.share for r in fn(spark, sf001).collect())
        assert total == pytest.approx(1.0, abs=1e-12)


def test_metrics_over_serving_rows_equal_metrics_over_facts(spark, tables):
    box, info = tables
    stats = boxstats.player_boxstats(box, info)
    from_stats = metrics.career_duration_distribution(stats)
    from_summary = metrics.career_duration_distribution(
        metrics.with_attributes(metrics.player_summary(fact.clean_boxscore(box)), dimension.clean_players(info))
    )
    assert normalised(from_stats.collect()) == normalised(from_summary.collect())
    assert normalised(metrics.age_breakdown(stats).collect()) == normalised(
        metrics.age_breakdown(
            metrics.with_attributes(metrics.player_summary(fact.clean_boxscore(box)), dimension.clean_players(info))
        ).collect()
    )


def test_a_name_with_a_third_of_the_rows_spreads_over_many_tasks(spark):
    # Made-up rows: 'Team Totals' holds a third of the fact rows.
    hot = [("Team Totals", i) for i in range(6000)]
    rest = [(f"player {i % 400}", i) for i in range(12000)]
    facts = spark.createDataFrame(hot + rest, "player string, v int")
    dim = spark.createDataFrame(
        [("Team Totals", -1)] + [(f"player {i}", i) for i in range(400)], "player string, attr int"
    )
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = left_join(facts, dim, "player", broadcast_limit=0)
        spread = (
            joined.where(F.col("player") == "Team Totals")
            .groupBy(F.spark_partition_id().alias("task"))
            .count()
            .collect()
        )
        assert joined.count() == 18000
        assert joined.where(F.col("attr").isNull()).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(spread) >= min(tasks, 4)
    assert max(r["count"] for r in spread) < 6000 / 2
