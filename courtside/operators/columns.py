"""Projection, renaming and lenient casting of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.parsing import to_int

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def select_columns(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one projection; names not in ``df`` are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def lenient_cast(df: DataFrame, name: str, type_name: str) -> Column:
    """Cast one column of ``df`` so that bad input gives NULL instead of an error.

    Text takes the route of :func:`to_int` (truncate toward zero, NULL when
    out of range). Numbers are cast directly: integers are range-checked and
    fractions truncated toward zero, NaN and out-of-range values giving NULL.
    """
    source = df.schema[name].dataType
    c = F.col(name)
    if type_name == "int":
        if isinstance(source, _INTEGRAL + _FRACTIONAL):
            return c.try_cast("int")
        return to_int(c)
    if type_name == "string":
        return c.cast("string")
    return c.try_cast(type_name)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast several columns in place, never throwing on dirty values."""
    return df.withColumns({name: lenient_cast(df, name, t) for name, t in types.items()})
