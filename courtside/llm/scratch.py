"""Tables that a job stores for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtside.operators.materialize import scratch_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet and read back, so that later steps do not compute it again.

    The rows outlive executors that are lost meanwhile.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
