"""The box-score fact table and the reports on the rows its cleaning drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import clock_to_minutes
from courtside.operators.columns import lenient_cast
from courtside.operators.dedupe import split_repeats
from courtside.operators.filters import filter_not_in
from courtside.plans.schema import BOXSCORE_COLUMNS, STAT_COLUMNS, STATUS_VALUES
from courtside.plans.sql_parts import sql_int, sql_minutes


def clean_boxscore(boxscore: DataFrame) -> DataFrame:
    """Fact table: one row per box-score row of a player who played.

    Drops rows whose MP is NULL or exactly one of the four status texts (other
    spellings stay), parses MP into minutes and casts the seven stats and the
    game id to 32-bit integers, unreadable text giving NULL. Nothing is merged;
    the plan is a scan, a pushed-down filter and a projection, with no shuffle.
    """
    facts = game_facts(boxscore)
    return facts.withColumn("game_id", lenient_cast(facts, "game_id", "int"))


def game_facts(boxscore: DataFrame) -> DataFrame:
    """The rows of :func:`clean_boxscore` with the full 64-bit game id, by which games are found."""
    raw = boxscore.select("game_id", "teamName", "playerName", "MP", *STAT_COLUMNS)
    kept = filter_not_in(raw, "MP", STATUS_VALUES)
    return kept.select(
        F.col("game_id").try_cast("bigint").alias("game_id"),
        F.col("teamName").cast("string").alias("team"),
        F.col("playerName").cast("string").alias("player"),
        clock_to_minutes("MP").alias("minutes_played"),
        *[lenient_cast(kept, c, "int").alias(c) for c in STAT_COLUMNS],
    )


def dropped_status_rows(boxscore: DataFrame) -> DataFrame:
    """Rows the fact table drops, counted per MP value (NULL for missing MP)."""
    dropped = boxscore.where(F.col("MP").isNull() | F.col("MP").isin(*STATUS_VALUES))
    return dropped.groupBy(F.col("MP").alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def repeated_boxscore_rows(boxscore: DataFrame) -> DataFrame:
    """Raw rows occurring more than once, all 20 columns equal (NULL equals NULL).

    Only rows that share their hash with another are grouped, on every column;
    partial aggregation before the shuffle means a row repeated many times
    travels once per map task.
    """
    _, others = split_repeats(boxscore.select(*BOXSCORE_COLUMNS))
    counted = others.groupBy(*BOXSCORE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(
        F.col("game_id").try_cast("bigint").alias("game_id"), "teamName", "playerName", "copies"
    )


CLEAN_BOXSCORE_SQL = f"""
SELECT
  TRY_CAST(game_id AS INTEGER) AS game_id,
  teamName AS team,
  playerName AS player,
  {sql_minutes("MP")} AS minutes_played,
  {", ".join(sql_int('"' + c + '"') + ' AS "' + c + '"' for c in STAT_COLUMNS)}
FROM boxscore
WHERE MP IS NOT NULL
  AND MP NOT IN ('Did Not Dress', 'Player Suspended', 'Did Not Play', 'Not With Team')
"""

GAME_FACTS_SQL = CLEAN_BOXSCORE_SQL.replace("TRY_CAST(game_id AS INTEGER)", "TRY_CAST(game_id AS BIGINT)")

DROPPED_STATUS_ROWS_SQL = """
SELECT MP AS status, count(*) AS rows
FROM boxscore
WHERE MP IS NULL OR MP IN ('Did Not Dress', 'Player Suspended', 'Did Not Play', 'Not With Team')
GROUP BY MP
"""

REPEATED_BOXSCORE_ROWS_SQL = f"""
SELECT TRY_CAST(game_id AS BIGINT) AS game_id, teamName, playerName, copies
FROM (
  SELECT {", ".join('"' + c + '"' for c in BOXSCORE_COLUMNS)}, count(*) AS copies
  FROM boxscore
  GROUP BY ALL
)
WHERE copies > 1
"""

__all__ = [
    "CLEAN_BOXSCORE_SQL",
    "DROPPED_STATUS_ROWS_SQL",
    "REPEATED_BOXSCORE_ROWS_SQL",
    "GAME_FACTS_SQL",
    "clean_boxscore",
    "dropped_status_rows",
    "game_facts",
    "repeated_boxscore_rows",
]
