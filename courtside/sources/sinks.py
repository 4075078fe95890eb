"""Serving copies: a team-partitioned, points-sorted Parquet folder, or a warehouse table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans.schema import BOXSTATS_COLUMNS, BOXSTATS_SCHEMA

# Table clause of the warehouse copy: partitioned by team, sorted by points.
WAREHOUSE_TABLE_OPTIONS = "ENGINE = MergeTree() PARTITION BY team ORDER BY PTS DESC"

# HTTP port and driver class of the warehouse's JDBC interface.
WAREHOUSE_PORT = 8123
WAREHOUSE_DRIVER = "com.clickhouse.jdbc.ClickHouseDriver"


def partitioned_sorted_sink(
    df: DataFrame,
    path: str,
    partition_by: str = "team",
    sort_by: str = "PTS",
    mode: str = "error",
    compression: str | None = None,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` as one folder per ``partition_by`` value, each file sorted by
    ``sort_by`` descending.

    Rows are rebalanced on the partition column: one shuffle groups each
    team's rows, and adaptive execution splits a team holding a large share of
    the rows over several tasks and merges small teams, from the measured
    shuffle sizes, with no sampling pass over the input. Without adaptive
    execution the rows are range-partitioned on (partition column, sort column
    descending) instead, which splits a large team by points at the cost of a
    sampling pass. Each task sorts its
    rows by (partition column, sort column descending), which also satisfies
    the writer's own ordering on the partition column, so no second sort is
    added. ``mode`` 'error' refuses an existing target; 'overwrite' replaces
    it wholly.
    """
    keys = [F.col(partition_by), F.col(sort_by).desc()]
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    if adaptive:
        hint_args = [num_partitions, partition_by] if num_partitions else [partition_by]
        grouped = df.hint("rebalance", *hint_args)
    elif num_partitions:
        grouped = df.repartitionByRange(num_partitions, *keys)
    else:
        grouped = df.repartitionByRange(*keys)
    writer = grouped.sortWithinPartitions(*keys).write.mode(mode).partitionBy(partition_by)
    # 'overwrite' must replace the whole copy, even where the session is set
    # to overwrite only the partitions being written.
    writer = writer.option("partitionOverwriteMode", "static")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def read_published(spark: SparkSession, path: str, team: str | None = None) -> DataFrame:
    """Read a published serving folder back with its declared column types.

    The schema is given, so team names are never re-typed from folder names.
    With ``team``, only that team's folder is listed and read (partition
    pruning). An empty team name reads back as NULL.
    """
    df = spark.read.schema(BOXSTATS_SCHEMA).parquet(path)
    if team is not None:
        df = df.where(F.col("team") == F.lit(team))
    return df.select(*BOXSTATS_COLUMNS)


def warehouse_connection(
    host: str, database: str, user: str, password: str, port: int = WAREHOUSE_PORT
) -> tuple[str, dict[str, str]]:
    """JDBC URL and properties of the warehouse database.

    The password travels in the properties, never in the URL or a command line.
    """
    url = f"jdbc:clickhouse://{host}:{port}/{database}"
    props = {"user": user, "password": password, "driver": WAREHOUSE_DRIVER}
    return url, props


def jdbc_sink(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    create_options: str | None = None,
    mode: str = "error",
    num_partitions: int | None = 20,
    batch_size: int = 10_000,
) -> None:
    """Create ``table`` from ``df``'s schema (plus ``create_options``) and insert all rows.

    ``mode`` 'error' fails, inserting nothing, when the table exists. The rows
    are shuffled into ``num_partitions`` insert tasks, so at most that many
    connections are open at once.
    """
    if num_partitions:
        # A shuffle to the connection count keeps everything upstream of the
        # insert at full parallelism; Spark's own numPartitions would
        # coalesce, squeezing the whole upstream stage into that many tasks.
        df = df.repartition(num_partitions)
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if create_options:
        writer = writer.option("createTableOptions", create_options)
    writer.jdbc(url, table, properties=dict(properties))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    columns: Sequence[str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 20,
) -> DataFrame:
    """Read a warehouse table back, columns in the given order.

    With a numeric ``partition_column`` and its ``bounds``, the read is split
    into ``num_partitions`` range queries run by parallel tasks instead of one.
    """
    if partition_column is not None and bounds is not None:
        low, high = bounds
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=low,
            upperBound=max(high, low + 1),
            numPartitions=num_partitions,
            properties=dict(properties),
        )
    else:
        df = spark.read.jdbc(url, table, properties=dict(properties))
    return df.select(*columns)
