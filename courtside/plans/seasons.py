"""Season views from the games table: player scoring per season, team and coach records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import DEFAULT_BROADCAST_LIMIT, left_join, semi_or_anti
from courtside.plans.fact import GAME_FACTS_SQL
from courtside.plans.metrics import ratio
from courtside.plans.sql_parts import with_tables


def game_seasons(games: DataFrame) -> DataFrame:
    """One row per game: its full 64-bit id and season.

    Game ids are unique in the games table, so joining on them keeps the
    number of fact rows.
    """
    return games.select(
        F.col("game_id").try_cast("bigint").alias("game_id"),
        F.col("seasonStartYear").try_cast("bigint").alias("season"),
        F.col("isRegular").try_cast("bigint").alias("regular"),
    )


def season_points_per_game(
    facts: DataFrame,
    games: DataFrame,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    split_regular: bool = False,
) -> DataFrame:
    """Points per game per player and season (and per regular season or
    playoffs with ``split_regular``).

    Fact rows are tied to their game's season; rows whose game is unknown have
    no season and are left out. ``facts`` are those of ``game_facts``. Games play the dimension's part, so the join
    broadcasts them only when measured small.
    """
    scored = facts.select("game_id", "player", "PTS")
    with_season = left_join(scored, game_seasons(games), "game_id", broadcast_limit=broadcast_limit)
    known = with_season.where(F.col("season").isNotNull())
    keys = ["player", "season", "regular"] if split_regular else ["player", "season"]
    totals = known.groupBy(*keys).agg(F.count("PTS").alias("games"), F.sum("PTS").alias("points"))
    return totals.select(
        *keys,
        "games",
        "points",
        ratio("points", "games").alias("avg_points"),
    )


def team_season_records(games: DataFrame) -> DataFrame:
    """Games, wins, losses and win share per team and season, over games with a final score.

    Each game is read once and unfolds into a home and an away row.
    """
    scored = games.where(F.col("pointsHome").isNotNull() & F.col("pointsAway").isNotNull())
    sides = scored.select(
        F.col("seasonStartYear").alias("season"),
        F.inline(
            F.array(
                F.struct(
                    F.col("homeTeam").alias("team"),
                    (F.col("pointsHome") > F.col("pointsAway")).alias("won"),
                    (F.col("pointsHome") < F.col("pointsAway")).alias("lost"),
                ),
                F.struct(
                    F.col("awayTeam").alias("team"),
                    (F.col("pointsAway") > F.col("pointsHome")).alias("won"),
                    (F.col("pointsAway") < F.col("pointsHome")).alias("lost"),
                ),
            )
        ),
    )
    records = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("won"), 1)).alias("wins"),
        F.count(F.when(F.col("lost"), 1)).alias("losses"),
    )
    return records.withColumn("win_share", F.col("wins") / F.col("games"))


def coach_team_records(
    coaches: DataFrame, games: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Games, wins, losses and win share per coach and team, over games with a final score.

    A coach listed for a team-game is credited with its result; when a head
    and an interim coach are both listed, both are. Repeated listings count
    once. Games are the dimension of this join, broadcast only when measured
    small.
    """
    listings = coaches.select("game_id", "teamName", "coachName").dropDuplicates()
    finals = games.where(F.col("pointsHome").isNotNull() & F.col("pointsAway").isNotNull()).select(
        "game_id", "homeTeam", "awayTeam", "pointsHome", "pointsAway"
    )
    joined = left_join(listings, finals, "game_id", broadcast_limit=broadcast_limit)
    team = F.col("teamName")
    home_margin = F.col("pointsHome") - F.col("pointsAway")
    margin = F.when(team == F.col("homeTeam"), home_margin).when(team == F.col("awayTeam"), -home_margin)
    decided = joined.withColumn("margin", margin).where(F.col("margin").isNotNull())
    records = decided.groupBy(F.col("coachName").alias("coach"), team.alias("team")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("margin") > 0, 1)).alias("wins"),
        F.count(F.when(F.col("margin") < 0, 1)).alias("losses"),
    )
    return records.withColumn("win_share", F.col("wins") / F.col("games"))


def orphan_game_rows(
    boxscore: DataFrame, games: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Data-quality report: box-score game ids with no game, and their raw row counts.

    Rows are counted per game id first (partial aggregation), and only those
    counts meet the games table, broadcast when measured small.
    """
    counts = boxscore.groupBy(F.col("game_id").try_cast("bigint").alias("game_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = games.select(F.col("game_id").try_cast("bigint").alias("game_id"))
    return semi_or_anti(counts, known, "game_id", "left_anti", broadcast_limit)


SEASON_POINTS_PER_GAME_SQL = with_tables(
    """
SELECT f.player, CAST(g.seasonStartYear AS BIGINT) AS season, count(f.PTS) AS games,
       CAST(sum(f.PTS) AS BIGINT) AS points,
       CAST(sum(f.PTS) AS DOUBLE) / NULLIF(count(f.PTS), 0) AS avg_points
FROM clean_boxscore f JOIN games g ON f.game_id = g.game_id
WHERE g.seasonStartYear IS NOT NULL
GROUP BY f.player, g.seasonStartYear
""",
    clean_boxscore=GAME_FACTS_SQL,
)

TEAM_SEASON_RECORDS_SQL = """
SELECT season, team, count(*) AS games,
       count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE lost) AS losses,
       count(*) FILTER (WHERE won) / count(*) AS win_share
FROM (
  SELECT seasonStartYear AS season, homeTeam AS team,
         pointsHome > pointsAway AS won, pointsHome < pointsAway AS lost
  FROM games WHERE pointsHome IS NOT NULL AND pointsAway IS NOT NULL
  UNION ALL
  SELECT seasonStartYear, awayTeam, pointsAway > pointsHome, pointsAway < pointsHome
  FROM games WHERE pointsHome IS NOT NULL AND pointsAway IS NOT NULL
)
GROUP BY season, team
"""

REGULAR_SEASON_SPLIT_SQL = with_tables(
    """
SELECT f.player, CAST(g.seasonStartYear AS BIGINT) AS season, CAST(g.isRegular AS BIGINT) AS regular,
       count(f.PTS) AS games, CAST(sum(f.PTS) AS BIGINT) AS points,
       CAST(sum(f.PTS) AS DOUBLE) / NULLIF(count(f.PTS), 0) AS avg_points
FROM clean_boxscore f JOIN games g ON f.game_id = g.game_id
WHERE g.seasonStartYear IS NOT NULL
GROUP BY f.player, g.seasonStartYear, g.isRegular
""",
    clean_boxscore=GAME_FACTS_SQL,
)

COACH_TEAM_RECORDS_SQL = """
SELECT coach, team, count(*) AS games,
       count(*) FILTER (WHERE margin > 0) AS wins, count(*) FILTER (WHERE margin < 0) AS losses,
       count(*) FILTER (WHERE margin > 0) / count(*) AS win_share
FROM (
  SELECT c.coachName AS coach, c.teamName AS team,
         CASE WHEN c.teamName = g.homeTeam THEN g.pointsHome - g.pointsAway
              WHEN c.teamName = g.awayTeam THEN g.pointsAway - g.pointsHome END AS margin
  FROM (SELECT DISTINCT game_id, teamName, coachName FROM coaches) c
  JOIN games g ON c.game_id = g.game_id
  WHERE g.pointsHome IS NOT NULL AND g.pointsAway IS NOT NULL
)
WHERE margin IS NOT NULL
GROUP BY coach, team
"""

ORPHAN_GAME_ROWS_SQL = """
SELECT TRY_CAST(b.game_id AS BIGINT) AS game_id, count(*) AS rows
FROM boxscore b
WHERE NOT EXISTS (SELECT 1 FROM games g WHERE g.game_id = TRY_CAST(b.game_id AS BIGINT))
GROUP BY 1
"""
