"""Play-by-play and salary views: shot profiles and salary per point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import DEFAULT_BROADCAST_LIMIT
from courtside.plans.metrics import ratio
from courtside.plans.seasons import SEASON_POINTS_PER_GAME_SQL, season_points_per_game
from courtside.plans.sql_parts import with_tables

# Shot descriptions read "<player> makes 3-pt shot from 25 ft" or
# "<player> misses shot from 25 ft", possibly followed by a long note.
SHOT_VALUE_REGEX = r" makes ([0-9]+)-pt shot"
SHOT_DISTANCE_REGEX = r" shot from ([0-9]+) ft"

SHOT_EVENTS = ("shot made", "shot missed")
FREE_THROW_EVENTS = ("free throw made", "free throw missed")


def shot_profile(play_data: DataFrame) -> DataFrame:
    """Field goals, threes, free throws and mean shot distance per player.

    Events repeated exactly in the feed count once. Every description is read
    whole, however long. Per-player totals are aggregated map-side first.
    """
    # Two free throws by one player at one clock differ only in the running
    # score, so repeats are judged on every column.
    unique = play_data.dropDuplicates()
    event = F.col("eventType")
    is_shot = event.isin(*SHOT_EVENTS)
    made = event == F.lit("shot made")
    value = F.regexp_extract("description", SHOT_VALUE_REGEX, 1).try_cast("int")
    distance = F.regexp_extract("description", SHOT_DISTANCE_REGEX, 1).try_cast("int")
    wanted = is_shot | event.isin(*FREE_THROW_EVENTS)
    shots = unique.where(F.col("playerName").isNotNull() & wanted)
    profile = shots.groupBy(F.col("playerName").alias("player")).agg(
        F.count(F.when(is_shot, 1)).alias("shots"),
        F.count(F.when(made, 1)).alias("made"),
        F.count(F.when(made & (value == 3), 1)).alias("threes_made"),
        F.avg(F.when(is_shot, distance)).alias("avg_distance"),
        F.count(F.when(event.isin(*FREE_THROW_EVENTS), 1)).alias("free_throws"),
        F.count(F.when(event == F.lit("free throw made"), 1)).alias("free_throws_made"),
    )
    return profile


def parse_money(c: str) -> F.Column:
    """``'$1,234,000'`` -> 1234000; blank or unreadable text gives NULL."""
    digits = F.regexp_replace(F.col(c), r"[$,]", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))


def salary_per_point(
    salaries: DataFrame,
    facts: DataFrame,
    games: DataFrame,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Salary, points scored and salary per point, per player and season.

    Exact repeated salary rows count once; namesakes sharing a name share one
    row, their salaries summed, as the player dimension merges them. Seasons
    with a salary but no scoring keep NULL points.
    """
    paid = (
        salaries.dropDuplicates()
        .groupBy(
            F.col("playerName").alias("player"),
            F.col("seasonStartYear").try_cast("bigint").alias("season"),
        )
        .agg(F.sum(parse_money("salary")).alias("salary"))
    )
    per_season = season_points_per_game(facts, games, broadcast_limit)
    scoring = per_season.select("player", "season", "points")
    # Both sides come out of aggregations on (player, season), so they are
    # already partitioned alike: a sort-merge join needs no further shuffle,
    # and nothing has to be measured or broadcast.
    joined = paid.join(scoring.hint("shuffle_merge"), ["player", "season"], "left")
    return joined.select(
        "player",
        "season",
        "salary",
        "points",
        ratio("salary", "points").alias("salary_per_point"),
    )


SHOT_PROFILE_SQL = f"""
SELECT playerName AS player,
       count(*) FILTER (WHERE eventType IN ('shot made', 'shot missed')) AS shots,
       count(*) FILTER (WHERE eventType = 'shot made') AS made,
       count(*) FILTER (WHERE eventType = 'shot made'
                        AND TRY_CAST(regexp_extract(description, '{SHOT_VALUE_REGEX}', 1) AS INTEGER) = 3) AS threes_made,
       avg(CASE WHEN eventType IN ('shot made', 'shot missed')
                THEN TRY_CAST(NULLIF(regexp_extract(description, '{SHOT_DISTANCE_REGEX}', 1), '') AS INTEGER) END)
         AS avg_distance,
       count(*) FILTER (WHERE eventType IN ('free throw made', 'free throw missed')) AS free_throws,
       count(*) FILTER (WHERE eventType = 'free throw made') AS free_throws_made
FROM (SELECT DISTINCT * FROM play_data)
WHERE playerName IS NOT NULL
  AND eventType IN ('shot made', 'shot missed', 'free throw made', 'free throw missed')
GROUP BY playerName
"""

SALARY_PER_POINT_SQL = with_tables(
    """
SELECT s.player, s.season, s.salary, p.points,
       CAST(s.salary AS DOUBLE) / NULLIF(CAST(p.points AS DOUBLE), 0) AS salary_per_point
FROM (
  SELECT playerName AS player, CAST(seasonStartYear AS BIGINT) AS season,
         CAST(sum(CASE WHEN regexp_matches(replace(replace(salary, '$', ''), ',', ''), '^[0-9]+$')
                       THEN CAST(replace(replace(salary, '$', ''), ',', '') AS BIGINT) END) AS BIGINT) AS salary
  FROM (SELECT DISTINCT * FROM salaries)
  GROUP BY playerName, seasonStartYear
) s
LEFT JOIN season p ON p.player = s.player AND p.season = s.season
""",
    season=SEASON_POINTS_PER_GAME_SQL,
)
