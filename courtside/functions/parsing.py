"""Parsing of the raw, scraped text columns into typed values.

Every function here is built from Spark's own expressions, so it compiles
into whole-stage code and never throws on dirty input, whether or not ANSI
mode is on: unreadable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# English month names, in calendar order, as the biographies spell them.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# A birth date reads as a full month name (exact case), a day of one or two
# digits, a comma, one space and a four-digit year: "March 4, 1971".
BIRTH_DATE_REGEX = "^(" + "|".join(MONTH_NAMES) + ") [0-9]{1,2}, [0-9]{4}$"
BIRTH_DATE_FORMAT = "MMMM d, yyyy"

# Plain decimal notation with an optional sign; surrounding spaces allowed.
DECIMAL_TEXT_REGEX = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

# Minutes played are written "minutes:seconds": digits, a colon, and at the
# very end (\z) a colon and digits, with anything between ("1:02:30").
CLOCK_REGEX = r"^[0-9]+:(.*:)?[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_marker(c: ColumnOrName, marker: str = "*") -> Column:
    """Remove every occurrence of ``marker`` (the hall-of-fame star) from a name.

    Nothing else changes: no trimming, case folding or Unicode normalisation.
    """
    return F.replace(_col(c), F.lit(marker), F.lit(""))


def parse_date(c: ColumnOrName, pattern: str = BIRTH_DATE_FORMAT) -> Column:
    """Text read as a date with a datetime ``pattern``; NULL when it does not read.

    The parser is strict: impossible calendar dates such as February 30 give
    NULL, and no error is raised under ANSI mode.
    """
    return F.try_to_date(_col(c), pattern)


def parse_birth_date(c: ColumnOrName) -> Column:
    """Read ``'March 4, 1971'`` as a date; anything else is NULL.

    Spark's month-name parser ignores case, so the exact shape is checked with
    a regular expression first; :func:`parse_date` then rejects impossible
    calendar dates.
    """
    text = _col(c)
    return F.when(text.rlike(BIRTH_DATE_REGEX), parse_date(text, BIRTH_DATE_FORMAT))


def to_int(c: ColumnOrName) -> Column:
    """Text read as a decimal number, truncated toward zero to a 32-bit integer.

    Blank, non-numeric (including exponent notation) and out-of-range text give
    NULL. Integer columns are accepted too, via their text form; fractional
    numbers are cast directly by :func:`courtside.operators.cast_columns`. The
    value goes through an exact decimal, so truncation never suffers from
    binary rounding.
    """
    text = _col(c).cast("string")
    # Plain integer text, by far the most common, converts directly; only the
    # rest pays for the pattern check and the exact decimal.
    exact = F.when(text.rlike(DECIMAL_TEXT_REGEX), text.try_cast("decimal(38,18)"))
    return F.coalesce(text.try_cast("int"), exact.try_cast("int"))


def clock_to_minutes(c: ColumnOrName) -> Column:
    """``'35:30'`` -> 35.5: leading number plus trailing number over 60.

    The text must start with digits then ``:`` and end with ``:`` then digits,
    otherwise the result is NULL (``'240'``, ``''``). ``'1:02:30'`` gives 1.5;
    seconds are not range-checked.
    """
    text = _col(c)
    # One pattern check; the two numbers are then cut out without regexes.
    minutes = F.substring_index(text, ":", 1).try_cast("double")
    seconds = F.substring_index(text, ":", -1).try_cast("double")
    return F.when(text.rlike(CLOCK_REGEX), minutes + seconds / F.lit(60.0))


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL, empty or spaces-only text."""
    text = _col(c)
    return text.isNull() | (F.rtrim(text) == F.lit(""))
