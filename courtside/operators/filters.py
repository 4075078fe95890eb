"""Row filters written so that Catalyst pushes them into the Parquet scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_not_in(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose ``column`` equals one of ``values`` exactly, and NULL rows.

    The comparison is exact and case-sensitive; an empty string is kept.
    """
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
