"""Box-score files read as a stream, and landing them in the lake as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtside.plans.schema import BOXSCORE_TEXT_SCHEMA


def read_boxscore_stream(
    spark: SparkSession,
    source_dir: str,
    source_format: str = "csv",
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the box-score files appearing in ``source_dir``.

    CSV files are read with the fixed all-text schema, a header line each
    (whose names must match the schema, so columns are never swapped),
    '"' quoting, and fail on a row with the wrong number of fields. Parquet
    files take ``schema``, or the schema of the files already present.
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_format == "csv":
        return (
            reader.schema(schema or BOXSCORE_TEXT_SCHEMA)
            .option("header", True)
            .option("enforceSchema", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(source_dir)
        )
    if schema is None:
        schema = spark.read.format(source_format).load(source_dir).schema
    return reader.schema(schema).format(source_format).load(source_dir)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Block until an available-now query has processed everything, then re-raise any failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def append_to_folder(
    df: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Start appending a stream's rows to a Parquet folder, progress kept in ``checkpoint``.

    The file sink records each committed batch in the folder's metadata log,
    and readers of the folder see only committed files, so every row lands
    exactly once across restarts.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out_dir)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_ingest_boxscore(
    spark: SparkSession,
    source_dir: str,
    lake_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append arriving box-score CSV files, as text, to the lake table folder."""
    stream = read_boxscore_stream(
        spark, source_dir, "csv", max_files_per_trigger=max_files_per_trigger
    )
    return append_to_folder(stream, lake_table, checkpoint, available_now)
