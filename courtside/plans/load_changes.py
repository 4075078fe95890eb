"""What a monthly load changes in each table, found without comparing what is equal.

Each load of a table is summed up as a tree over ranges of its first column:
a range holds its number of rows and sums of their hashes, and a wider range
the sums of the ranges in it. Two loads are compared from the widest ranges
down, and only ranges that differ are opened. Rows are read one by one only in
the narrowest ranges that differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.dedupe import row_hash
from courtside.operators.joins import sized
from courtside.operators.materialize import materialize, scratch_folder
from courtside.plans.schema import LAKE_TABLES
from courtside.sources.lake import parquet_scan

#: Bits of a number, or leading characters of a text, that each level leaves out, narrowest first.
NUMBER_LEVELS = (4, 10, 16)
TEXT_LEVELS = (4, 2, 1)
SUMS = ("rows", "low_bits", "high_bits")


def _range(df: DataFrame, level: int) -> Column:
    """The range of ``level`` in which a row's first column lies, as text; null keys have a range of their own."""
    key = df.columns[0]
    if isinstance(df.schema[0].dataType, T.IntegralType):
        return F.shiftright(F.col(f"`{key}`").cast("bigint"), NUMBER_LEVELS[level]).cast("string")
    return F.substring(F.col(f"`{key}`").cast("string"), 1, TEXT_LEVELS[level])


def range_tree(df: DataFrame) -> DataFrame:
    """(range0, range1, range2, rows, low_bits, high_bits): the narrowest ranges of ``df`` and those around them.

    One pass with partial aggregation. The result can be kept with a load, so
    that a later comparison need not read the load again.
    """
    hashed = df.select(*[F.coalesce(_range(df, i), F.lit("\0")).alias(f"range{i}") for i in range(3)], row_hash(df).alias("hash"))
    # Sums of halves cannot overflow before a range has two billion rows.
    halves = F.sum(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned("hash", 32))
    return hashed.groupBy("range0", "range1", "range2").agg(F.count(F.lit(1)).alias("rows"), *[h.alias(n) for h, n in zip(halves, SUMS[1:], strict=True)])


def differing_ranges(before: DataFrame, after: DataFrame) -> DataFrame:
    """(range0): the narrowest ranges whose rows differ between two trees, opened from the widest ones down."""
    signed = before.select("range0", "range1", "range2", *[(-F.col(c)).alias(c) for c in SUMS]).union(after.select("range0", "range1", "range2", *SUMS))
    for level in (2, 1, 0):
        sums = signed.groupBy(f"range{level}").agg(*[F.sum(c).alias(c) for c in SUMS])
        open_ranges = sums.where(" OR ".join(f"{c} != 0" for c in SUMS)).select(f"range{level}")
        if level:
            signed = signed.join(open_ranges, f"range{level}", "left_semi")
    return open_ranges


def rows_in_ranges(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``df`` whose first column lies in one of the narrowest ``ranges`` (range0)."""
    return df.withColumn("range0", F.coalesce(_range(df, 0), F.lit("\0"))).join(ranges, "range0", "left_semi").select(df.columns)


def counted_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row of the ranges that differ, with its copies in either load as ``_before`` and ``_after``.

    NULL equals NULL and text is compared exactly.
    """
    ranges = sized(materialize(differing_ranges(range_tree(before), range_tree(after))))
    both = reduce(
        DataFrame.union,
        [rows_in_ranges(df.select(before.columns), ranges).withColumns({"_before": F.lit(old), "_after": F.lit(1 - old)}) for df, old in ((before, 1), (after, 0))],
    )
    return both.groupBy(*[f"`{c}`" for c in before.columns]).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))


def changed_keys(counted: DataFrame) -> DataFrame:
    """(key, rows_before, rows_after, added, removed) for each value of the first column whose rows differ."""
    more = F.col("_after") - F.col("_before")
    sums = {"rows_before": F.col("_before"), "rows_after": F.col("_after"), "added": F.greatest(more, F.lit(0)), "removed": F.greatest(-more, F.lit(0))}
    keys = counted.groupBy(F.col(f"`{counted.columns[0]}`").cast("string").alias("key")).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    return keys.where("added + removed > 0")


def compare_monthly_loads(
    spark: SparkSession, before_root: str, after_root: str, changes_root: str, tables: Sequence[str] = LAKE_TABLES
) -> DataFrame:
    """Write the rows that a new load adds and removes, and return which games and players they belong to.

    Both roots hold the lake ``tables``. The changed rows of each go to
    ``<changes_root>/<table>``, with all their columns, once for every copy
    that the other load lacks, in the partitions ``change=added`` and
    ``change=removed``. A row that changed is in both. A repeated run writes
    the same rows again.
    """
    found = []
    for table in tables:
        before, after = (parquet_scan(spark, root, table) for root in (before_root, after_root))
        # As Parquet, which takes a small part of the room that a checkpoint of such wide rows does.
        stored = scratch_folder(spark, f"counted-{table}")
        counted_rows(before, after).write.parquet(stored)
        counted = spark.read.parquet(stored)
        more = F.col("_after") - F.col("_before")
        changed = counted.where(more != 0).withColumns(
            {"change": F.when(more > 0, "added").otherwise("removed"), "_copy": F.explode(F.sequence(F.lit(1), F.abs(more)))}
        )
        writer = changed.drop("_before", "_after", "_copy").write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("change").parquet(f"{changes_root.rstrip('/')}/{table}")
        found.append(changed_keys(counted).select(F.lit(table).alias("table"), "*"))
    return reduce(DataFrame.union, found)
