"""Top-k reports, global and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered 1..k in ``rank_col``.

    ``order_by`` must break all ties. Spark plans ``orderBy().limit()`` as a
    per-partition top-k followed by a merge of at most ``k`` rows per task, so
    nothing but ``k`` rows ever meets in one place.
    """
    best = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose ``rank()`` within their group is at most ``k``; ties at the cut stay.

    The ``rank() <= k`` filter lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so a hot group sends only its local top rows.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    tmp = "__group_rank"
    ranked = df.withColumn(tmp, F.rank().over(w)).where(F.col(tmp) <= k)
    return ranked.withColumn(rank_col, F.col(tmp).cast("int")).drop(tmp)
