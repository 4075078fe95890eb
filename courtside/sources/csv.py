"""Comma-separated files with a header line, read and rewritten by Spark executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_SUFFIX = ".csv"


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    infer: bool = True,
) -> DataFrame:
    """Read header CSV: '"' quotes fields, '""' is a quote inside one.

    A blank field is NULL. A row with the wrong number of fields fails the read
    (FAILFAST). ``schema`` may be a ``StructType`` or a DDL string; its names
    are checked against the header. Without ``schema`` and with ``infer`` off
    every column is text; with ``infer`` on, Spark reads the data once more to
    pick types. Records stay one per line, so large files split across tasks.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("multiLine", False)
    )
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", False).csv(path)
    return reader.option("inferSchema", infer).csv(path)


def parquet_name_for(src: str) -> str:
    """``.../games.csv`` -> ``.../games.parquet``; other names are refused."""
    if not src.endswith(CSV_SUFFIX):
        raise ValueError(f"source is not a .csv file: {src}")
    return src[: -len(CSV_SUFFIX)] + ".parquet"


def csv_to_parquet(
    spark: SparkSession,
    src: str,
    dst: str | None = None,
    schema: T.StructType | str | None = None,
    infer: bool = True,
    mode: str = "overwrite",
    compression: str | None = None,
) -> str:
    """Rewrite one CSV file as Parquet with every row and column; returns the target.

    The name check runs before anything is read or written.
    """
    target = dst if dst is not None else parquet_name_for(src)
    if dst is not None:
        parquet_name_for(src)
    writer = csv_scan(spark, src, schema=schema, infer=infer).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(target)
    return target
