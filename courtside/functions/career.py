"""Career arithmetic on season years and birth dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def career_duration(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Last season minus first season, in years: equal years give 0, negatives stay.

    An overflow gives NULL rather than an error.
    """
    return F.try_subtract(_col(end), _col(start))


def age_at_year(year: ColumnOrName, birth_date: ColumnOrName) -> Column:
    """A season year minus the birth year; month and day are ignored.

    An overflow gives NULL rather than an error.
    """
    return F.try_subtract(_col(year), F.year(_col(birth_date)))


def age_band(age: ColumnOrName, width: int = 5) -> Column:
    """Lower bound of the ``width``-year band holding ``age``; rounds down for negatives."""
    w = F.lit(width)
    return (F.floor(_col(age) / w) * w).cast("int")
