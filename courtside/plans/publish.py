"""Publishing the serving table, and the full monthly refresh.

The refresh is a sequence of Spark actions, each of which rewrites whole
outputs from whole inputs: landing replaces every lake table, publishing
replaces the serving folder. Rerunning it, or restarting it after a stop at
any point, therefore converges on one complete copy; nothing is appended. The
inputs are checked before anything is written, so a missing file leaves the
previous month's copy untouched.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.joins import DEFAULT_BROADCAST_LIMIT
from courtside.plans.boxstats import player_boxstats
from courtside.plans.fact import clean_boxscore
from courtside.plans.metrics import player_rollup
from courtside.plans.schema import BOXSTATS_COLUMNS, LAKE_TABLES, TYPED_TABLE_DDL
from courtside.sources.csv import CSV_SUFFIX
from courtside.sources.lake import ingest_tables, parquet_scan, require_inputs
from courtside.sources.releases import current_release, publish_release
from courtside.sources.sinks import (
    WAREHOUSE_TABLE_OPTIONS,
    jdbc_sink,
    partitioned_sorted_sink,
    read_jdbc,
    read_published,
    warehouse_connection,
)


SERVING = "player_boxstats"


def publish_boxstats(
    stats: DataFrame, target: str, mode: str = "error", compression: str | None = None
) -> None:
    """Write serving rows partitioned by team, each file sorted by points descending."""
    partitioned_sorted_sink(stats, target, "team", "PTS", mode=mode, compression=compression)


def publish_boxstats_by_team(
    spark: SparkSession,
    lake_root: str,
    target: str,
    mode: str = "error",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Build the serving table from the lake, publish it to ``target`` and read it back.

    ``mode`` 'error' fails, changing nothing, when ``target`` exists;
    'overwrite' replaces it wholly.
    """
    stats = player_boxstats(
        parquet_scan(spark, lake_root, "boxscore"),
        parquet_scan(spark, lake_root, "player_info"),
        broadcast_limit,
    )
    publish_boxstats(stats, target, mode=mode)
    return read_published(spark, target)


@dataclass(frozen=True)
class WarehouseTarget:
    """A warehouse table to load the serving rows into over JDBC."""

    host: str
    database: str
    user: str
    password: str = field(repr=False)
    table: str = "player_boxstats"
    create_options: str = WAREHOUSE_TABLE_OPTIONS


def load_to_warehouse(stats: DataFrame, target: WarehouseTarget, mode: str = "error") -> None:
    """Create the target table from ``stats``' schema plus its options, and insert every row."""
    url, props = warehouse_connection(target.host, target.database, target.user, target.password)
    jdbc_sink(stats, url, target.table, props, create_options=target.create_options, mode=mode)


def load_boxstats_warehouse(
    spark: SparkSession,
    host: str,
    database: str,
    user: str,
    password: str,
    lake_root: str,
    table: str = "player_boxstats",
    create_options: str = WAREHOUSE_TABLE_OPTIONS,
) -> DataFrame:
    """Build the serving table from the lake and load it into a new warehouse table.

    The table is created from the result's schema with ``create_options``
    appended unchanged; an existing table fails the load before any insert.
    Returns the table read back.
    """
    target = WarehouseTarget(host, database, user, password, table, create_options)
    stats = player_boxstats(
        parquet_scan(spark, lake_root, "boxscore"), parquet_scan(spark, lake_root, "player_info")
    )
    load_to_warehouse(stats, target, mode="error")
    url, props = warehouse_connection(host, database, user, password)
    # Spark's first range query also takes the rows with a NULL game id.
    facts = clean_boxscore(parquet_scan(spark, lake_root, "boxscore"))
    low, high = facts.agg(F.min("game_id"), F.max("game_id")).first()
    if low is None:
        return read_jdbc(spark, url, table, props, BOXSTATS_COLUMNS)
    return read_jdbc(spark, url, table, props, BOXSTATS_COLUMNS, "game_id", (low, high))


def land_and_build(
    spark: SparkSession,
    src_root: str,
    lake_root: str,
    schemas: Mapping[str, T.StructType | str] | None = None,
) -> DataFrame:
    """Land the six raw CSV files, all of which must exist, and build the serving rows from them."""
    names = [t + CSV_SUFFIX for t in LAKE_TABLES]
    require_inputs(spark, [f"{src_root.rstrip('/')}/{n}" for n in names])
    ingest_tables(spark, src_root, lake_root, names, schemas=schemas)
    return player_boxstats(
        parquet_scan(spark, lake_root, "boxscore"), parquet_scan(spark, lake_root, "player_info")
    )


def run_pipeline(
    spark: SparkSession,
    src_root: str,
    lake_root: str,
    sink: str | WarehouseTarget,
    mode: str = "error",
    schemas: Mapping[str, T.StructType | str] | None = None,
    rollup_path: str | None = None,
) -> None:
    """Land the six raw CSV files, rebuild the serving table and write it to ``sink``.

    ``sink`` is a folder (published partitioned by team, sorted by points) or a
    :class:`WarehouseTarget`. With ``rollup_path``, the per-player rollup the
    dashboard charts read is written there too, from the published rows.
    Inputs are checked before anything is written.
    """
    stats = land_and_build(spark, src_root, lake_root, schemas)
    if isinstance(sink, WarehouseTarget):
        load_to_warehouse(stats, sink, mode=mode)
    else:
        publish_boxstats(stats, sink, mode=mode)
        stats = read_published(spark, sink)
    if rollup_path is not None:
        player_rollup(stats).write.mode(mode).parquet(rollup_path)


def monthly_refresh(
    spark: SparkSession,
    src_root: str,
    lake_root: str,
    serving_path: str,
    schemas: Mapping[str, T.StructType | str] | None = TYPED_TABLE_DDL,
) -> DataFrame:
    """The monthly run: land the six files, rebuild the serving table and replace last month's.

    The new copy is written beside the old one, which stays readable until the
    new one is complete. ``schemas`` are the declared layouts of the typed
    tables; None infers them with a second read. Returns the current copy.
    """
    stats = land_and_build(spark, src_root, lake_root, schemas)
    publish_release(spark, serving_path, {SERVING: lambda path: publish_boxstats(stats, path, mode="overwrite")})
    return read_serving(spark, serving_path)


def read_serving(spark: SparkSession, serving_path: str, team: str | None = None) -> DataFrame:
    """The serving rows of the last complete refresh into ``serving_path``."""
    return read_published(spark, f"{current_release(spark, serving_path)}/{SERVING}", team)
