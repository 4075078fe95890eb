"""Pieces of DuckDB SQL shared by the reference queries beside each job.

Each job module carries a ``*_SQL`` constant stating, in plain SQL over the raw
tables, what the job returns. The tests run those statements in DuckDB and
compare them with the Spark results. These helpers spell out the same parsing
rules as :mod:`courtside.functions` once, so every statement uses them alike.
"""

from __future__ import annotations

from courtside.functions.parsing import BIRTH_DATE_REGEX, DECIMAL_TEXT_REGEX


def sql_int(expr: str) -> str:
    """Text (or a number) read as a decimal, truncated to a 32-bit integer, else NULL."""
    text = f"CAST({expr} AS VARCHAR)"
    return (
        f"CASE WHEN regexp_matches({text}, '{DECIMAL_TEXT_REGEX}') "
        f"THEN TRY_CAST(trunc(TRY_CAST({text} AS DECIMAL(38,18))) AS INTEGER) END"
    )


def sql_minutes(expr: str) -> str:
    """'m:ss' as minutes plus seconds over 60, else NULL."""
    return (
        f"CASE WHEN regexp_matches({expr}, '^[0-9]+:') AND regexp_matches({expr}, ':[0-9]+$') "
        f"THEN CAST(regexp_extract({expr}, '^([0-9]+):', 1) AS DOUBLE) "
        f"+ CAST(regexp_extract({expr}, ':([0-9]+)$', 1) AS DOUBLE) / 60 END"
    )


def sql_birth_date(expr: str) -> str:
    """'March 4, 1971' as a date, else NULL."""
    return (
        f"CASE WHEN regexp_matches({expr}, '{BIRTH_DATE_REGEX}') "
        f"THEN CAST(try_strptime({expr}, '%B %d, %Y') AS DATE) END"
    )


def with_tables(body: str, **ctes: str) -> str:
    """Prefix ``body`` with named common table expressions."""
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"
