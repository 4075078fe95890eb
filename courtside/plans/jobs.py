"""Jobs that read the raw lake tables under a root and return one result each.

Every job takes ``(spark, lake_root)``, reads ``<lake_root>/<table>.parquet``
and returns a lazy DataFrame; nothing is collected to the driver except the
one-row size measurements that decide whether a dimension is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans import approx, boxstats, dimension, fact, form, game_flow, linking, metrics, player_value, plays, seasons
from courtside.sources.lake import parquet_scan


def _boxscore(spark: SparkSession, root: str) -> DataFrame:
    return parquet_scan(spark, root, "boxscore")


def _player_info(spark: SparkSession, root: str) -> DataFrame:
    return parquet_scan(spark, root, "player_info")


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return fact.clean_boxscore(_boxscore(spark, root))


def _game_facts(spark: SparkSession, root: str) -> DataFrame:
    return fact.game_facts(_boxscore(spark, root))


def _players(spark: SparkSession, root: str) -> DataFrame:
    return dimension.clean_players(_player_info(spark, root))


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.player_summary(_facts(spark, root))


def _attributed(spark: SparkSession, root: str) -> DataFrame:
    return metrics.with_attributes(_summary(spark, root), _players(spark, root))


def clean_boxscore(spark: SparkSession, lake_root: str) -> DataFrame:
    """Box-score fact table of the players who played."""
    return _facts(spark, lake_root)


def clean_players(spark: SparkSession, lake_root: str) -> DataFrame:
    """Player dimension, one row per cleaned name."""
    return _players(spark, lake_root)


def player_boxstats(spark: SparkSession, lake_root: str) -> DataFrame:
    """The 17-column serving table."""
    return boxstats.player_boxstats(_boxscore(spark, lake_root), _player_info(spark, lake_root))


def team_boxstats(spark: SparkSession, lake_root: str, team: str | None = None) -> DataFrame:
    """Serving rows of one team; by default the first team name in code-point order."""
    if team is None:
        team = _boxscore(spark, lake_root).agg(F.min("teamName")).first()[0]
    return boxstats.team_boxstats(_boxscore(spark, lake_root), _player_info(spark, lake_root), team)


def unmatched_players(spark: SparkSession, lake_root: str) -> DataFrame:
    """Box-score names with no dimension row, and their row counts."""
    return boxstats.unmatched_players(_boxscore(spark, lake_root), _player_info(spark, lake_root))


def rejected_players(spark: SparkSession, lake_root: str) -> DataFrame:
    """Biography rows dropped for a missing or unreadable birth date."""
    return dimension.rejected_players(_player_info(spark, lake_root))


def namesake_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """Names merging two or more distinct biographies."""
    return dimension.namesake_report(_player_info(spark, lake_root))


def dropped_status_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows removed by the status filter, per MP value."""
    return fact.dropped_status_rows(_boxscore(spark, lake_root))


def repeated_boxscore_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """Raw box-score rows present more than once."""
    return fact.repeated_boxscore_rows(_boxscore(spark, lake_root))


def avg_points_per_game(spark: SparkSession, lake_root: str) -> DataFrame:
    """Points per game per player over all teams."""
    return metrics.points_per_game(_summary(spark, lake_root))


def three_point_accuracy(spark: SparkSession, lake_root: str) -> DataFrame:
    """Threes made over attempted per player."""
    return metrics.shooting_accuracy(_summary(spark, lake_root))


def player_totals(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows, minutes and stat totals per player."""
    return metrics.player_totals(_summary(spark, lake_root))


def top_scorers(spark: SparkSession, lake_root: str, k: int = 20) -> DataFrame:
    """The k best average scorers."""
    return metrics.top_scorers(avg_points_per_game(spark, lake_root), k)


def top_three_point_shooters(
    spark: SparkSession, lake_root: str, k: int = 20, min_attempts: int = 50
) -> DataFrame:
    """The k most accurate three-point shooters with enough attempts."""
    return metrics.top_three_point_shooters(three_point_accuracy(spark, lake_root), k, min_attempts)


def career_duration_distribution(spark: SparkSession, lake_root: str) -> DataFrame:
    """Distinct players per career duration."""
    return metrics.career_duration_distribution(_attributed(spark, lake_root))


def age_breakdown(spark: SparkSession, lake_root: str, width: int = 5) -> DataFrame:
    """Players and share per band of career start age."""
    return metrics.age_breakdown(_attributed(spark, lake_root), "career_start_age", width)


def end_age_breakdown(spark: SparkSession, lake_root: str, width: int = 5) -> DataFrame:
    """Players and share per band of career end age."""
    return metrics.age_breakdown(_attributed(spark, lake_root), "career_end_age", width)


def points_by_age_band(spark: SparkSession, lake_root: str, width: int = 5) -> DataFrame:
    """Players, games, points and points per game per start-age band."""
    return metrics.points_by_age_band(_attributed(spark, lake_root), width)


def team_player_averages(spark: SparkSession, lake_root: str) -> DataFrame:
    """Points per game and accuracy per (team, player)."""
    return metrics.team_player_averages(_facts(spark, lake_root))


def team_three_point_accuracy(spark: SparkSession, lake_root: str) -> DataFrame:
    """Three-point accuracy per team."""
    return metrics.team_three_point_accuracy(_facts(spark, lake_root))


def top_games_per_team(spark: SparkSession, lake_root: str, k: int = 10) -> DataFrame:
    """Each team's highest-scoring rows, ties at the cut kept."""
    return metrics.top_games_per_team(_facts(spark, lake_root), k)


def approx_career_duration_distribution(spark: SparkSession, lake_root: str) -> DataFrame:
    """Career-duration chart with sketched distinct counts."""
    return approx.approx_career_duration_distribution(player_boxstats(spark, lake_root))


def approx_age_breakdown(spark: SparkSession, lake_root: str, width: int = 5) -> DataFrame:
    """Start-age chart with sketched distinct counts."""
    return approx.approx_age_breakdown(player_boxstats(spark, lake_root), "career_start_age", width)


def approx_team_distinct_players(spark: SparkSession, lake_root: str) -> DataFrame:
    """Sketched distinct players per team."""
    return approx.approx_team_distinct_players(_facts(spark, lake_root))


def player_points_median(spark: SparkSession, lake_root: str) -> DataFrame:
    """Approximate median points per player."""
    return approx.player_points_median(_facts(spark, lake_root))


def season_points_per_game(spark: SparkSession, lake_root: str) -> DataFrame:
    """Points per game per player and season."""
    games = parquet_scan(spark, lake_root, "games")
    return seasons.season_points_per_game(_game_facts(spark, lake_root), games)


def team_season_records(spark: SparkSession, lake_root: str) -> DataFrame:
    """Wins and losses per team and season."""
    return seasons.team_season_records(parquet_scan(spark, lake_root, "games"))


def regular_season_split(spark: SparkSession, lake_root: str) -> DataFrame:
    """Points per game per player and season, regular season and playoffs apart."""
    games = parquet_scan(spark, lake_root, "games")
    return seasons.season_points_per_game(_game_facts(spark, lake_root), games, split_regular=True)


def coach_team_records(spark: SparkSession, lake_root: str) -> DataFrame:
    """Wins and losses per coach and team."""
    coaches = parquet_scan(spark, lake_root, "coaches")
    return seasons.coach_team_records(coaches, parquet_scan(spark, lake_root, "games"))


def shot_profile(spark: SparkSession, lake_root: str) -> DataFrame:
    """Shots, threes, free throws and mean shot distance per player, from play-by-play."""
    return plays.shot_profile(parquet_scan(spark, lake_root, "play_data"))


def salary_per_point(spark: SparkSession, lake_root: str) -> DataFrame:
    """Salary, points and salary per point per player and season."""
    return plays.salary_per_point(
        parquet_scan(spark, lake_root, "salaries"),
        _game_facts(spark, lake_root),
        parquet_scan(spark, lake_root, "games"),
    )


def period_scoring(spark: SparkSession, lake_root: str) -> DataFrame:
    """Points per side per period of each game, from play-by-play running scores."""
    return game_flow.period_scoring(parquet_scan(spark, lake_root, "play_data"))


def orphan_game_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """Box-score game ids that match no game, with their row counts."""
    games = parquet_scan(spark, lake_root, "games")
    return seasons.orphan_game_rows(_boxscore(spark, lake_root), games)


def player_rollup(spark: SparkSession, lake_root: str) -> DataFrame:
    """The per-player table from which all four dashboard charts can be drawn."""
    return metrics.player_rollup(player_boxstats(spark, lake_root))


def play_scoring_runs(spark: SparkSession, lake_root: str) -> DataFrame:
    """The longest scoring run of each game."""
    return game_flow.play_scoring_runs(parquet_scan(spark, lake_root, "play_data"))


def win_chance_by_lead(spark: SparkSession, lake_root: str) -> DataFrame:
    """How often the home side wins from a lead with some minutes left."""
    return game_flow.win_chance_by_lead(parquet_scan(spark, lake_root, "play_data"), parquet_scan(spark, lake_root, "games"))


def player_recent_form(spark: SparkSession, lake_root: str) -> DataFrame:
    """Each player's scoring game by game, with the last ten games' average and days of rest."""
    return form.player_recent_form(_boxscore(spark, lake_root), parquet_scan(spark, lake_root, "games"))


def team_strength_ratings(spark: SparkSession, lake_root: str) -> DataFrame:
    """Winning margins of teams, corrected for their opponents."""
    return form.team_strength_ratings(parquet_scan(spark, lake_root, "games"))


def link_player_biographies(spark: SparkSession, lake_root: str) -> DataFrame:
    """The biography that each box-score name means in each season."""
    return linking.link_player_biographies(
        _boxscore(spark, lake_root), parquet_scan(spark, lake_root, "games"), _player_info(spark, lake_root)
    )


def reconcile_game_scores(spark: SparkSession, lake_root: str) -> DataFrame:
    """Final scores against box scores and play-by-play, per game and side."""
    return linking.reconcile_game_scores(
        parquet_scan(spark, lake_root, "games"), _boxscore(spark, lake_root), parquet_scan(spark, lake_root, "play_data")
    )


def adjusted_plus_minus(spark: SparkSession, lake_root: str) -> DataFrame:
    """Players' effect on the winning margin, corrected for team-mates and opponents."""
    return player_value.adjusted_plus_minus(_boxscore(spark, lake_root), parquet_scan(spark, lake_root, "games"))


def career_scoring_phases(spark: SparkSession, lake_root: str) -> DataFrame:
    """The phases of each career in which scoring stayed on one level."""
    return player_value.career_scoring_phases(_boxscore(spark, lake_root), parquet_scan(spark, lake_root, "games"))
