"""Column-level functions: each takes and returns a ``Column`` and stays JVM-side."""

from courtside.functions.career import age_at_year, age_band, career_duration
from courtside.functions.parsing import (
    BIRTH_DATE_FORMAT,
    BIRTH_DATE_REGEX,
    MONTH_NAMES,
    clock_to_minutes,
    is_blank,
    parse_birth_date,
    parse_date,
    strip_marker,
    to_int,
)

__all__ = [
    "BIRTH_DATE_FORMAT",
    "BIRTH_DATE_REGEX",
    "MONTH_NAMES",
    "age_at_year",
    "age_band",
    "career_duration",
    "clock_to_minutes",
    "is_blank",
    "parse_birth_date",
    "parse_date",
    "strip_marker",
    "to_int",
]
