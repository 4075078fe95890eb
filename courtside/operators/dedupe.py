"""Keep one row per key, and find rows that are repeated as a whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.joins import DEFAULT_BROADCAST_LIMIT, fits_broadcast
from courtside.operators.materialize import materialize

_RANK = "__dedupe_rank"
_HASH = "__row_hash"


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """One row per distinct ``keys``: the first row in ``order_by`` order.

    With an order, a ``row_number() == 1`` filter is used; Spark plans it with a
    partial ``WindowGroupLimit`` before the shuffle, so a hot key ships at most
    one row per map task. Without an order any row may survive, as
    ``dropDuplicates`` does.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def row_hash(df: DataFrame) -> Column:
    """A hash of all columns that also tells where the nulls are."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def split_repeats(df: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that occur once, and the others: all repeated rows and perhaps some more.

    Only a hash of each row is shuffled. The hashes that occur more than once
    are sent to every task; if they are too many for that, all rows are
    returned as possible repeats.
    """
    hashed = df.withColumn(_HASH, row_hash(df))
    counts = hashed.groupBy(_HASH).agg(F.count(F.lit(1)).alias("rows"))
    repeated = materialize(counts.where("rows > 1").select(_HASH))
    if not fits_broadcast(repeated, broadcast_limit):
        return df.limit(0), df
    once, others = (hashed.join(F.broadcast(repeated), _HASH, how).select(df.columns) for how in ("left_anti", "left_semi"))
    return once, others


def drop_repeats(df: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Each distinct row of ``df`` once (NULL equals NULL), without shuffling the rows that occur once."""
    once, others = split_repeats(df, broadcast_limit)
    return once.union(others.dropDuplicates())
