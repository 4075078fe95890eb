"""Tables that are published together and replace the last ones only when all are complete.

A release lives in one of two slots below its target. A new one is written to
the slot that readers do not use. Its number, written last, makes it the
current one. Whatever an interrupted run left in the free slot is overwritten
by the next.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SLOTS = ("a", "b")
NUMBER = "release"


def _numbers(spark: SparkSession, target: str) -> dict[str, int]:
    """The number of the release in each slot, 0 where there is none."""
    found = {}
    for slot in SLOTS:
        try:
            number = spark.read.schema("number long").parquet(f"{target}/{slot}/{NUMBER}").agg(F.max("number")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            number = None
        found[slot] = number or 0
    return found


def current_release(spark: SparkSession, target: str) -> str | None:
    """The folder of the newest complete release below ``target``, None before the first."""
    numbers = _numbers(spark, target.rstrip("/"))
    slot = max(numbers, key=numbers.get)
    return f"{target.rstrip('/')}/{slot}" if numbers[slot] else None


def publish_release(spark: SparkSession, target: str, tables: Mapping[str, Callable[[str], None]]) -> str:
    """Write each table with its function of a path, then make them all current at once.

    The functions must overwrite. They may read the release that is current
    until then; it is emptied afterwards. Returns the new release's folder.
    """
    target = target.rstrip("/")
    numbers = _numbers(spark, target)
    free, used = sorted(SLOTS, key=numbers.get)
    for name, write in tables.items():
        write(f"{target}/{free}/{name}")
    number = spark.range(1).select(F.lit(numbers[used] + 1).cast("long").alias("number"))
    number.write.mode("overwrite").parquet(f"{target}/{free}/{NUMBER}")
    if numbers[used]:
        for name in (NUMBER, *tables):
            spark.range(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{target}/{used}/{name}")
    return f"{target}/{free}"
