"""The wide serving table: box scores joined to the player dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import DEFAULT_BROADCAST_LIMIT, left_join, semi_or_anti
from courtside.plans.dimension import CLEAN_PLAYERS_SQL, clean_players
from courtside.plans.fact import CLEAN_BOXSCORE_SQL, clean_boxscore
from courtside.plans.schema import BOXSTATS_COLUMNS
from courtside.plans.sql_parts import with_tables


def join_players(
    facts: DataFrame,
    players: DataFrame,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Attach player attributes to every fact row by exact name; unmatched rows get NULLs.

    ``players`` is unique on ``player``, so the fact row count is kept. The
    dimension is broadcast when measured small, else the join shuffles with hot
    names salted (see :func:`courtside.operators.left_join`). ``keep`` names
    further fact columns to pass on.
    """
    joined = left_join(facts, players, "player", broadcast_limit=broadcast_limit)
    return joined.select(*BOXSTATS_COLUMNS, *keep)


def player_boxstats(
    boxscore: DataFrame, player_info: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """The 17-column table every metric and the serving layer read."""
    return join_players(clean_boxscore(boxscore), clean_players(player_info), broadcast_limit)


def team_boxstats(
    boxscore: DataFrame,
    player_info: DataFrame,
    team: str,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """The serving rows of one team (exact name).

    The team filter is applied to the raw rows, so it reaches the Parquet scan
    as a pushed filter and only that team's row groups are decoded.
    """
    one_team = boxscore.where(F.col("teamName") == F.lit(team))
    return player_boxstats(one_team, player_info, broadcast_limit)


def unmatched_players(
    boxscore: DataFrame, player_info: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Box-score names matching no dimension row, with their fact row counts.

    Counts are aggregated per name first (partial aggregation folds hot names
    before the shuffle); only the per-name counts meet the dimension.
    """
    counts = clean_boxscore(boxscore).groupBy("player").agg(F.count(F.lit(1)).alias("rows"))
    names = clean_players(player_info).select("player")
    return semi_or_anti(counts, names, "player", "left_anti", broadcast_limit)


PLAYER_BOXSTATS_SQL = with_tables(
    """
SELECT f.player, f.game_id, f.team, f.minutes_played, f.FG, f.FGA, f.FG3, f.FG3A, f.FT, f.FTA, f.PTS,
       p.career_start, p.career_end, p.birth_date, p.career_duration, p.career_start_age, p.career_end_age
FROM clean_boxscore f LEFT JOIN clean_players p ON f.player = p.player
""",
    clean_boxscore=CLEAN_BOXSCORE_SQL,
    clean_players=CLEAN_PLAYERS_SQL,
)

UNMATCHED_PLAYERS_SQL = with_tables(
    """
SELECT player, count(*) AS rows
FROM clean_boxscore f
WHERE NOT EXISTS (SELECT 1 FROM clean_players p WHERE p.player = f.player)
GROUP BY player
""",
    clean_boxscore=CLEAN_BOXSCORE_SQL,
    clean_players=CLEAN_PLAYERS_SQL,
)

TEAM_BOXSTATS_SQL = with_tables(
    """
SELECT * FROM player_boxstats WHERE team = (SELECT min(teamName) FROM boxscore)
""",
    player_boxstats=PLAYER_BOXSTATS_SQL,
)
