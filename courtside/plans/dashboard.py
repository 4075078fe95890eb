"""What the dashboard reads: the serving table and its four charts, kept current as one release."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from courtside.operators.joins import DEFAULT_BROADCAST_LIMIT, sized
from courtside.plans import metrics
from courtside.plans.boxstats import join_players, player_boxstats
from courtside.plans.dimension import clean_players
from courtside.plans.fact import game_facts
from courtside.plans.publish import SERVING
from courtside.plans.schema import BOXSTATS_COLUMNS, BOXSTATS_SCHEMA
from courtside.sources.lake import parquet_scan
from courtside.sources.releases import current_release, publish_release
from courtside.sources.sinks import partitioned_sorted_sink, read_published

#: The columns that name a chart's rows and hold their values.
CHARTS = {
    "career_duration_distribution": ("career_duration", "players"),
    "avg_points_per_game": ("player", "avg_points"),
    "three_point_accuracy": ("player", "accuracy"),
    "age_breakdown": ("age_band", "share"),
}


def charts_of(rollup: DataFrame) -> dict[str, DataFrame]:
    """The four charts, drawn from the per-player table alone."""
    return {
        "career_duration_distribution": metrics.career_duration_distribution(rollup),
        "avg_points_per_game": rollup.select("player", "games", "points", "avg_points"),
        "three_point_accuracy": rollup.select("player", "made", "attempted", "accuracy"),
        "age_breakdown": metrics.age_breakdown(rollup),
    }


def publish_dashboard(spark: SparkSession, lake_root: str, target: str) -> DataFrame:
    """Publish serving table, per-player table and charts below ``target``; return the charts read back.

    The charts read the per-player table that was just written, so the box
    scores are joined once.
    """
    stats = player_boxstats(parquet_scan(spark, lake_root, "boxscore"), parquet_scan(spark, lake_root, "player_info"))
    written: dict[str, str] = {}

    def serving(path: str) -> None:
        partitioned_sorted_sink(stats, path, mode="overwrite")
        written[SERVING] = path

    def rollup(path: str) -> None:
        metrics.player_rollup(read_published(spark, written[SERVING])).write.mode("overwrite").parquet(path)
        written["player_rollup"] = path

    def chart(name: str):
        return lambda path: charts_of(spark.read.parquet(written["player_rollup"]))[name].write.mode("overwrite").parquet(path)

    publish_release(spark, target, {SERVING: serving, "player_rollup": rollup, **{name: chart(name) for name in CHARTS}})
    return read_charts(spark, target)


def read_charts(spark: SparkSession, target: str) -> DataFrame:
    """(chart, item, value): the rows of the current release's charts."""
    folder = current_release(spark, target)
    charts = [
        spark.read.parquet(f"{folder}/{name}").select(F.lit(name).alias("chart"), F.col(item).cast("string").alias("item"), F.col(value).cast("double").alias("value"))
        for name, (item, value) in CHARTS.items()
    ]
    return reduce(DataFrame.union, charts)


def _games_boxstats(boxscore: DataFrame, player_info: DataFrame, broadcast_limit: int) -> DataFrame:
    """Serving rows with the full 64-bit id of their game in ``game``."""
    facts = game_facts(boxscore)
    named = facts.withColumns({"game": F.col("game_id"), "game_id": F.col("game_id").try_cast("int")})
    return join_players(named, clean_players(player_info), broadcast_limit, keep=["game"])


def read_games(spark: SparkSession, target: str) -> DataFrame:
    """The serving rows that ``merge_game_delivery`` keeps, with ``game``."""
    schema = StructType([*BOXSTATS_SCHEMA.fields, StructField("game", LongType())])
    return spark.read.schema(schema).parquet(f"{current_release(spark, target)}/{SERVING}")


def merge_game_delivery(
    spark: SparkSession, target: str, delivery: DataFrame, player_info: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Replace the published rows of every game in ``delivery``, whatever their team; return the serving table.

    ``delivery`` has raw box-score rows. Rows of other games stay as they are.
    The merged table becomes current only when complete, so a stopped run
    changes nothing and a repeated delivery gives the same table. The first
    delivery starts the table.
    """
    rows = _games_boxstats(delivery, player_info, broadcast_limit)
    if current_release(spark, target):
        delivered = delivery.select(F.col("game_id").try_cast("bigint").alias("game")).distinct()
        published = read_games(spark, target)
        rows = published.join(sized(delivered, broadcast_limit), "game", "left_anti").unionByName(rows)
    publish_release(spark, target, {SERVING: lambda path: partitioned_sorted_sink(rows, path, mode="overwrite")})
    return read_games(spark, target).select(*BOXSTATS_COLUMNS)
