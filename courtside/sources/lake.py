"""The lake: one Parquet folder per table, ``<root>/<table>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.plans.schema import LAKE_TABLES, TEXT_TABLES
from courtside.sources.csv import CSV_SUFFIX, csv_scan


def lake_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A lake table; projections and filters on it reach the Parquet reader."""
    return spark.read.parquet(lake_path(root, name))


def require_inputs(spark: SparkSession, paths: Sequence[str]) -> None:
    """Fail unless every path exists; only file listings are made, nothing is read."""
    for path in paths:
        spark.read.format("text").load(path)


def ingest_tables(
    spark: SparkSession,
    src_root: str,
    lake_root: str,
    sources: Sequence[str] | None = None,
    text_tables: Sequence[str] = TEXT_TABLES,
    schemas: Mapping[str, T.StructType | str] | None = None,
    compression: str | None = None,
    parallel: int = 6,
) -> DataFrame:
    """Land raw CSV files as lake tables, replacing the previous load of each.

    ``sources`` are file names under ``src_root`` (default: the six tables of a
    monthly load). Every name must end in ``.csv``, and every file must exist,
    before anything is written. Tables in ``text_tables`` land with all columns
    as text; the others with types inferred from the text, unless ``schemas``
    names their columns and types (``TYPED_TABLE_DDL`` holds the known
    layouts), which saves inference's extra pass over the data. Each file is
    read and written by the executors, split across tasks; up to ``parallel``
    tables land at once.

    Returns one row per landed table: ``table``, ``rows`` (counted from the
    landed Parquet footers) and ``columns``.
    """
    names = list(sources) if sources is not None else [t + CSV_SUFFIX for t in LAKE_TABLES]
    bad = [n for n in names if not n.endswith(CSV_SUFFIX)]
    if bad:
        raise ValueError(f"sources must be .csv files: {bad}")
    if len(set(names)) != len(names):
        raise ValueError(f"a source is listed twice: {names}")
    if not names:
        return spark.createDataFrame([], "table string, rows bigint, columns int")
    src = src_root.rstrip("/")
    require_inputs(spark, [f"{src}/{n}" for n in names])

    schemas = dict(schemas or {})

    @inheritable_thread_target(spark)
    def land(name: str) -> DataFrame:
        table = name[: -len(CSV_SUFFIX)]
        raw = csv_scan(
            spark,
            f"{src}/{name}",
            schema=schemas.get(table),
            infer=table not in text_tables,
        )
        writer = raw.write.mode("overwrite")
        if compression:
            writer = writer.option("compression", compression)
        target = lake_path(lake_root, table)
        writer.parquet(target)
        landed = spark.read.parquet(target)
        return landed.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table"),
            F.col("rows"),
            F.lit(len(raw.columns)).cast("int").alias("columns"),
        )

    # The tables land as concurrent Spark jobs (inheriting the caller's job
    # group and pool), so small tables do not leave the cluster idle while a
    # large one is written. Any failure is raised once the others finish; as
    # with one table at a time, rerunning the load replaces every table.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
        summaries = list(pool.map(land, names))
    return reduce(DataFrame.unionAll, summaries)
