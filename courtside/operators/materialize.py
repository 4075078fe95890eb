"""Pinning a small derived table so later batches reuse it instead of recomputing it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path in the folder that ``spark.checkpoint.dir`` names.

    Driver and executors all have to reach it. So only a session whose
    executors run inside the driver gets a temporary folder where none is set;
    any other fails here rather than in some later read.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="courtside-"))
        base = context.getCheckpointDir()
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame over the stored rows.

    Where the cluster names a checkpoint folder, the rows are written there
    (a reliable checkpoint, so they survive lost executors and later changes
    to the source files); otherwise they are cached in memory and on disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached
