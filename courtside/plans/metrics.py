"""The dashboard metrics: scoring, shooting, career length and age breakdowns.

Every metric is defined over the rows of the serving table. Most of them need
only per-player totals, so the jobs aggregate the fact table per player first
(partial aggregation folds a hot name such as 'Team Totals' inside each map
task) and join the player dimension to those totals, never to the full fact
table. Because the serving table is a left join that keeps every fact row once,
the totals are the same either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import age_band
from courtside.operators.joins import DEFAULT_BROADCAST_LIMIT, sized
from courtside.operators.ranking import top_k, top_k_per_group
from courtside.plans.boxstats import PLAYER_BOXSTATS_SQL
from courtside.plans.schema import STAT_COLUMNS
from courtside.plans.sql_parts import with_tables


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or either side is NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def _totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count("PTS").alias("games"),
        F.sum("PTS").alias("points"),
        F.sum("minutes_played").alias("minutes"),
        *[F.sum(c).alias(c) for c in STAT_COLUMNS if c != "PTS"],
    ]


def player_summary(facts: DataFrame) -> DataFrame:
    """Per-player totals over fact rows (or serving rows): one row per exact name.

    ``rows`` counts rows, ``games`` rows with points, ``points`` and the stat
    columns sum non-NULL values (NULL when all are NULL).
    """
    return facts.groupBy("player").agg(*_totals())


def player_rollup(stats: DataFrame) -> DataFrame:
    """The small per-player table behind the dashboard: scoring, shooting and career figures.

    One row per player of the serving rows; all four charts can be drawn from
    it. The attributes come from the dimension, so they are the same on every
    row of a player and grouping by them adds no groups.
    """
    keys = ["player", "career_duration", "career_start_age", "career_end_age"]
    totals = stats.groupBy(*keys).agg(
        F.count("PTS").alias("games"), F.sum("PTS").alias("points"), F.sum("FG3").alias("made"), F.sum("FG3A").alias("attempted")
    )
    return totals.select(
        "player", "games", "points", ratio("points", "games").alias("avg_points"),
        "made", "attempted", ratio("made", "attempted").alias("accuracy"), *keys[1:],
    )


def with_attributes(
    summary: DataFrame, players: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Per-player totals of the players found in the dimension, with their attributes.

    Both sides hold one row per player, so this join has no hot key.
    """
    return summary.join(sized(players, broadcast_limit), "player", "inner")


def points_per_game(summary: DataFrame) -> DataFrame:
    """Average points per game per player, over rows with points."""
    return summary.select(
        "player", "games", "points", ratio("points", "games").alias("avg_points")
    )


def shooting_accuracy(summary: DataFrame) -> DataFrame:
    """Threes made over threes attempted per player: a ratio of totals."""
    return summary.select(
        "player",
        F.col("FG3").alias("made"),
        F.col("FG3A").alias("attempted"),
        ratio("FG3", "FG3A").alias("accuracy"),
    )


def avg_points_per_game(stats: DataFrame) -> DataFrame:
    """Points per game per player over serving (or fact) rows."""
    return points_per_game(player_summary(stats))


def three_point_accuracy(stats: DataFrame) -> DataFrame:
    """Three-point accuracy per player over serving (or fact) rows."""
    return shooting_accuracy(player_summary(stats))


def player_totals(summary: DataFrame) -> DataFrame:
    """Rows, minutes and the seven stat totals per player."""
    stats = [F.col(c) for c in STAT_COLUMNS if c != "PTS"]
    return summary.select("player", "rows", "minutes", *stats, F.col("points").alias("PTS"))


def career_duration_distribution(rows: DataFrame) -> DataFrame:
    """Distinct players per non-NULL career duration.

    ``rows`` is any table with ``player`` and ``career_duration``: the serving
    table or per-player totals with attributes.
    """
    known = rows.where(F.col("career_duration").isNotNull())
    return known.groupBy("career_duration").agg(F.count_distinct("player").alias("players"))


def with_share(bands: DataFrame) -> DataFrame:
    """Add ``share``: each row's ``players`` over the total of all rows.

    The band table has a handful of rows, so one window over all of it is cheap.
    """
    total = F.sum("players").over(Window.partitionBy())
    return bands.withColumn("share", F.col("players") / total)


def age_breakdown(rows: DataFrame, age: str = "career_start_age", width: int = 5) -> DataFrame:
    """Distinct players and their share per ``width``-year band of ``age``."""
    known = rows.where(F.col(age).isNotNull())
    bands = known.groupBy(age_band(age, width).alias("age_band")).agg(
        F.count_distinct("player").alias("players")
    )
    return with_share(bands)


def points_by_age_band(attributed: DataFrame, width: int = 5) -> DataFrame:
    """Players, games, points and points per game per band of career start age.

    ``attributed`` is per-player totals with attributes (one row per player).
    """
    known = attributed.where(F.col("career_start_age").isNotNull())
    bands = known.groupBy(age_band("career_start_age", width).alias("age_band")).agg(
        F.count_distinct("player").alias("players"),
        F.sum("games").alias("games"),
        F.sum("points").alias("points"),
    )
    return bands.select(
        "age_band",
        "players",
        F.col("games").cast("bigint").alias("games"),
        F.col("points").cast("bigint").alias("points"),
        ratio("points", "games").alias("avg_points"),
    )


def top_scorers(per_game: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best average scorers; ties broken by games, then name."""
    ranked = top_k(
        per_game.where(F.col("avg_points").isNotNull()),
        [F.col("avg_points").desc(), F.col("games").desc(), F.col("player").asc()],
        k,
    )
    return ranked.select("rank", "player", "games", "avg_points")


def top_three_point_shooters(accuracy: DataFrame, k: int = 20, min_attempts: int = 50) -> DataFrame:
    """The ``k`` most accurate shooters with at least ``min_attempts`` attempts."""
    eligible = accuracy.where(F.col("attempted") >= F.lit(min_attempts))
    ranked = top_k(
        eligible,
        [F.col("accuracy").desc(), F.col("attempted").desc(), F.col("player").asc()],
        k,
    )
    return ranked.select("rank", "player", "made", "attempted", "accuracy")


def team_player_averages(facts: DataFrame) -> DataFrame:
    """Points per game and three-point accuracy per (team, player) pair."""
    totals = facts.groupBy("team", "player").agg(
        F.count("PTS").alias("games"),
        F.sum("PTS").alias("points"),
        F.sum("FG3").alias("made"),
        F.sum("FG3A").alias("attempted"),
    )
    return totals.select(
        "team",
        "player",
        "games",
        "points",
        ratio("points", "games").alias("avg_points"),
        "made",
        "attempted",
        ratio("made", "attempted").alias("accuracy"),
    )


def team_three_point_accuracy(facts: DataFrame) -> DataFrame:
    """Three-point accuracy per team over all its rows, team totals included."""
    totals = facts.groupBy("team").agg(
        F.sum("FG3").alias("made"), F.sum("FG3A").alias("attempted")
    )
    return totals.select("team", "made", "attempted", ratio("made", "attempted").alias("accuracy"))


def top_games_per_team(facts: DataFrame, k: int = 10) -> DataFrame:
    """Each team's rows ranked by points; every row with rank <= ``k`` (ties kept)."""
    scored = facts.where(F.col("PTS").isNotNull()).select("team", "game_id", "player", "PTS")
    ranked = top_k_per_group(scored, ["team"], [F.col("PTS").desc()], k)
    return ranked.select("team", "rank", "game_id", "player", "PTS")


def _over_boxstats(body: str) -> str:
    return with_tables(body, player_boxstats=PLAYER_BOXSTATS_SQL)


AVG_POINTS_PER_GAME_SQL = _over_boxstats(
    """
SELECT player, count(PTS) AS games, CAST(sum(PTS) AS BIGINT) AS points,
       CAST(sum(PTS) AS DOUBLE) / NULLIF(count(PTS), 0) AS avg_points
FROM player_boxstats GROUP BY player
"""
)

THREE_POINT_ACCURACY_SQL = _over_boxstats(
    """
SELECT player, CAST(sum(FG3) AS BIGINT) AS made, CAST(sum(FG3A) AS BIGINT) AS attempted,
       CAST(sum(FG3) AS DOUBLE) / NULLIF(sum(FG3A), 0) AS accuracy
FROM player_boxstats GROUP BY player
"""
)

PLAYER_TOTALS_SQL = _over_boxstats(
    f"""
SELECT player, count(*) AS rows, sum(minutes_played) AS minutes,
       {", ".join(f'CAST(sum("{c}") AS BIGINT) AS "{c}"' for c in STAT_COLUMNS)}
FROM player_boxstats GROUP BY player
"""
)

CAREER_DURATION_DISTRIBUTION_SQL = _over_boxstats(
    """
SELECT career_duration, count(DISTINCT player) AS players
FROM player_boxstats WHERE career_duration IS NOT NULL GROUP BY career_duration
"""
)


def _age_breakdown_sql(age: str, width: int = 5) -> str:
    return _over_boxstats(
        f"""
SELECT age_band, players, players / sum(players) OVER () AS share
FROM (
  SELECT CAST(floor({age} / {width}) * {width} AS INTEGER) AS age_band,
         count(DISTINCT player) AS players
  FROM player_boxstats WHERE {age} IS NOT NULL GROUP BY 1
)
"""
    )


AGE_BREAKDOWN_SQL = _age_breakdown_sql("career_start_age")
END_AGE_BREAKDOWN_SQL = _age_breakdown_sql("career_end_age")

POINTS_BY_AGE_BAND_SQL = _over_boxstats(
    """
SELECT CAST(floor(career_start_age / 5) * 5 AS INTEGER) AS age_band,
       count(DISTINCT player) AS players, count(PTS) AS games, CAST(sum(PTS) AS BIGINT) AS points,
       CAST(sum(PTS) AS DOUBLE) / NULLIF(count(PTS), 0) AS avg_points
FROM player_boxstats WHERE career_start_age IS NOT NULL GROUP BY 1
"""
)

TOP_SCORERS_SQL = with_tables(
    """
SELECT CAST(row_number() OVER (ORDER BY avg_points DESC, games DESC, player) AS INTEGER) AS rank,
       player, games, avg_points
FROM ppg WHERE avg_points IS NOT NULL
ORDER BY rank LIMIT 20
""",
    ppg=AVG_POINTS_PER_GAME_SQL,
)

TOP_THREE_POINT_SHOOTERS_SQL = with_tables(
    """
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC, attempted DESC, player) AS INTEGER) AS rank,
       player, made, attempted, accuracy
FROM acc WHERE attempted >= 50
ORDER BY rank LIMIT 20
""",
    acc=THREE_POINT_ACCURACY_SQL,
)

TEAM_PLAYER_AVERAGES_SQL = _over_boxstats(
    """
SELECT team, player, count(PTS) AS games, CAST(sum(PTS) AS BIGINT) AS points,
       CAST(sum(PTS) AS DOUBLE) / NULLIF(count(PTS), 0) AS avg_points,
       CAST(sum(FG3) AS BIGINT) AS made, CAST(sum(FG3A) AS BIGINT) AS attempted,
       CAST(sum(FG3) AS DOUBLE) / NULLIF(sum(FG3A), 0) AS accuracy
FROM player_boxstats GROUP BY team, player
"""
)

TEAM_THREE_POINT_ACCURACY_SQL = _over_boxstats(
    """
SELECT team, CAST(sum(FG3) AS BIGINT) AS made, CAST(sum(FG3A) AS BIGINT) AS attempted,
       CAST(sum(FG3) AS DOUBLE) / NULLIF(sum(FG3A), 0) AS accuracy
FROM player_boxstats GROUP BY team
"""
)

TOP_GAMES_PER_TEAM_SQL = _over_boxstats(
    """
SELECT team, rank, game_id, player, PTS FROM (
  SELECT team, CAST(rank() OVER (PARTITION BY team ORDER BY PTS DESC) AS INTEGER) AS rank,
         game_id, player, PTS
  FROM player_boxstats WHERE PTS IS NOT NULL
) WHERE rank <= 10
"""
)
