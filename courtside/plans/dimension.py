"""The player dimension and the reports on the biographies it drops or merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import (
    age_at_year,
    career_duration,
    is_blank,
    parse_birth_date,
    strip_marker,
)
from courtside.operators.columns import lenient_cast
from courtside.operators.dedupe import dedupe_by_key
from courtside.plans.sql_parts import sql_birth_date, sql_int, with_tables

# Among namesakes the greatest (career_start, career_end, birth_date) wins,
# compared in that order with NULL lower than any value.
KEEP_ORDER = ("career_start", "career_end", "birth_date")


def keep_order() -> list:
    return [F.col(c).desc_nulls_last() for c in KEEP_ORDER]


def readable_players(player_info: DataFrame) -> DataFrame:
    """Cleaned biography rows with a readable birth date, before namesakes merge."""
    cleaned = player_info.select(
        strip_marker("playerName").alias("player"),
        lenient_cast(player_info, "From", "int").alias("career_start"),
        lenient_cast(player_info, "To", "int").alias("career_end"),
        parse_birth_date("birthDate").alias("birth_date"),
    )
    return cleaned.where(F.col("birth_date").isNotNull())


def clean_players(player_info: DataFrame) -> DataFrame:
    """Player dimension: one row per cleaned name, with career years and ages.

    Rows with an unreadable birth date are dropped first; then one row per
    player keeps the greatest career triple. Durations and ages are plain year
    differences.
    """
    kept = dedupe_by_key(readable_players(player_info), ["player"], keep_order())
    return kept.select(
        "player",
        "career_start",
        "career_end",
        "birth_date",
        career_duration("career_start", "career_end").alias("career_duration"),
        age_at_year("career_start", "birth_date").alias("career_start_age"),
        age_at_year("career_end", "birth_date").alias("career_end_age"),
    )


def rejected_players(player_info: DataFrame) -> DataFrame:
    """Biography rows the dimension drops, with why: 'missing' or 'unreadable'."""
    rejected = player_info.where(parse_birth_date("birthDate").isNull())
    return rejected.select(
        "playerName",
        "birthDate",
        F.when(is_blank("birthDate"), F.lit("missing")).otherwise(F.lit("unreadable")).alias("reason"),
    )


def namesake_report(player_info: DataFrame) -> DataFrame:
    """Cleaned names standing for two or more distinct career triples.

    ``kept_*`` is the triple the dimension keeps: the maximum of the triple as
    a struct, whose ordering puts NULL fields lowest, as :func:`keep_order` does.
    """
    triples = readable_players(player_info).distinct()
    grouped = triples.groupBy("player").agg(
        F.count(F.lit(1)).alias("variants"),
        F.max(F.struct("career_start", "career_end", "birth_date")).alias("kept"),
    )
    return grouped.where(F.col("variants") >= 2).select(
        "player",
        "variants",
        F.col("kept.career_start").alias("kept_start"),
        F.col("kept.career_end").alias("kept_end"),
        F.col("kept.birth_date").alias("kept_birth_date"),
    )


READABLE_PLAYERS_SQL = f"""
SELECT * FROM (
  SELECT replace(playerName, '*', '') AS player,
         {sql_int('"From"')} AS career_start,
         {sql_int('"To"')} AS career_end,
         {sql_birth_date("birthDate")} AS birth_date
  FROM player_info
) WHERE birth_date IS NOT NULL
"""

CLEAN_PLAYERS_SQL = with_tables(
    """
SELECT player, career_start, career_end, birth_date,
       career_end - career_start AS career_duration,
       CAST(career_start - year(birth_date) AS INTEGER) AS career_start_age,
       CAST(career_end - year(birth_date) AS INTEGER) AS career_end_age
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY player
    ORDER BY career_start DESC NULLS LAST, career_end DESC NULLS LAST, birth_date DESC NULLS LAST
  ) AS rn
  FROM readable
) WHERE rn = 1
""",
    readable=READABLE_PLAYERS_SQL,
)

REJECTED_PLAYERS_SQL = f"""
SELECT playerName, birthDate,
       CASE WHEN birthDate IS NULL OR rtrim(birthDate, ' ') = '' THEN 'missing' ELSE 'unreadable' END AS reason
FROM player_info
WHERE ({sql_birth_date("birthDate")}) IS NULL
"""

NAMESAKE_REPORT_SQL = with_tables(
    """
SELECT v.player, v.variants, k.career_start AS kept_start, k.career_end AS kept_end,
       k.birth_date AS kept_birth_date
FROM (
  SELECT player, count(*) AS variants
  FROM (SELECT DISTINCT player, career_start, career_end, birth_date FROM readable)
  GROUP BY player
  HAVING count(*) >= 2
) v
JOIN kept k ON k.player = v.player
""",
    readable=READABLE_PLAYERS_SQL,
    kept=CLEAN_PLAYERS_SQL,
)
