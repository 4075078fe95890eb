"""Left equi-join of a large fact table to a dimension, safe for size and skew.

The dimension is broadcast only after its size has been measured against a
limit. Beyond the limit both sides shuffle on the key, and keys that hold a
large share of the fact rows are salted: their fact rows spread over several
salt buckets and the matching dimension rows are copied into each bucket, so
no single task receives a hot key's rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension, in bytes of row data, shipped whole to every executor.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Per-row bookkeeping of Spark's in-memory row format (null bits, offsets).
_ROW_OVERHEAD = 16
_FIXED_WIDTH = 8
_SALT = "__salt"
_SALTS = "__salts"


@dataclass(frozen=True)
class Size:
    rows: int
    bytes: int


def _width(value: Column, kind: T.DataType) -> Column:
    """Data bytes of a value: text by its UTF-8 bytes, nested values by their parts, others eight."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint") + _FIXED_WIDTH
    if isinstance(kind, T.StructType):
        return reduce(add, [_width(value[f.name], f.dataType) for f in kind.fields], F.lit(_ROW_OVERHEAD).cast("bigint"))
    if isinstance(kind, T.ArrayType):
        parts = F.aggregate(value, F.lit(_ROW_OVERHEAD).cast("bigint"), lambda sum_, x: sum_ + _width(x, kind.elementType))
        return F.coalesce(parts, F.lit(0))
    return F.lit(_FIXED_WIDTH).cast("bigint")


def measure(df: DataFrame) -> Size:
    """Row count and data bytes of ``df``, computed in one distributed aggregate.

    This is close to the size of the hashed relation a broadcast join builds.
    """
    row_bytes = _width(F.struct(*[F.col(f"`{c}`") for c in df.columns]), df.schema)
    row = df.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")
    ).first()
    return Size(rows=int(row["rows"]), bytes=int(row["bytes"]))


def fits_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> bool:
    """True when ``df`` is measured to hold at most ``limit`` bytes."""
    if limit <= 0:
        return False
    return measure(df).bytes <= limit


def hot_keys(df: DataFrame, key: str, tasks: int | None = None) -> dict:
    """Keys that hold over half of a task's mean share of rows, and over how many salts to spread each.

    ``tasks`` is the number of shuffle partitions by default. One pass over the
    key column keeps a bounded summary of frequent keys, so at most twice as
    many keys as tasks come back. A key is cut into quarters of a task's mean
    share. The counts are estimates, which only steer salting.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = min(2 * tasks, 100_000)
    top = F.expr(f"approx_top_k(`{key}`, {most}, {min(10 * most + 100, 1_000_000)})").alias("top")
    row = df.where(F.col(key).isNotNull()).agg(top, F.count(F.lit(1)).alias("rows")).first()
    shares = {item["item"]: item["count"] / row["rows"] for item in row["top"] or ()}
    return {k: math.ceil(4 * share * tasks) for k, share in shares.items() if 2 * share * tasks > 1}


def salted_left_join(fact: DataFrame, dim: DataFrame, key: str, hot: Mapping[object, int]) -> DataFrame:
    """Left join on ``key`` with each ``hot`` key's fact rows spread over its number of salts.

    Rows without a key match nothing and are spread over all tasks. Works on
    streaming fact rows too: the salt comes from a hash of each row, and the
    dimension row of a hot key is copied into each of its salts.
    """
    spark = fact.sparkSession
    schema = T.StructType([T.StructField(key, fact.schema[key].dataType), T.StructField(_SALTS, T.IntegerType())])
    # At most twice as many rows as tasks, see hot_keys.
    salts = F.broadcast(spark.createDataFrame(list(hot.items()), schema))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.when(F.col(key).isNull(), tasks).otherwise(F.coalesce(_SALTS, F.lit(1)))
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.join(salts, key, "left").withColumn(_SALT, F.pmod(row_hash, spread).cast("int")).drop(_SALTS)
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(_SALTS, F.lit(1)) - 1))
    salted_dim = dim.join(salts, key, "left").withColumn(_SALT, copies).drop(_SALTS).hint("shuffle_merge")
    return salted_fact.join(salted_dim, [key, _SALT], "left").drop(_SALT)


def left_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Left outer equi-join keeping every fact row; the key columns appear once.

    ``dim`` should be unique on ``on`` so that the fact row count is kept.
    Strategy: broadcast ``dim`` when it measures at most ``broadcast_limit``
    bytes; otherwise a sort-merge join in which hot keys of a single-column
    key are salted, the more the larger their share of the rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dim, broadcast_limit):
        return fact.join(F.broadcast(dim), keys, "left")
    if len(keys) == 1:
        return salted_left_join(fact, dim, keys[0], hot_keys(fact, keys[0]))
    # Spark's own estimate could still choose a broadcast; the measured size
    # said no, so ask for a shuffle join explicitly.
    return fact.join(dim.hint("shuffle_merge"), keys, "left")


def semi_or_anti(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Left semi or anti join, broadcasting ``right`` only when it measures small."""
    keys = [on] if isinstance(on, str) else list(on)
    return left.join(sized(right, broadcast_limit), keys, how)


def sized(dim: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``dim`` marked for broadcast if it measures small, else for a shuffle join."""
    if fits_broadcast(dim, broadcast_limit):
        return F.broadcast(dim)
    return dim.hint("shuffle_merge")
