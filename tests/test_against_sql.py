"""Every batch job against its DuckDB reference statement, on the shared tables."""

import os

import pytest

from courtside.plans import boxstats, dimension, fact, game_flow, jobs, metrics, plays, seasons
from tests.conftest import duck_over, normalised

CASES = {
    "clean_boxscore": fact.CLEAN_BOXSCORE_SQL,
    "clean_players": dimension.CLEAN_PLAYERS_SQL,
    "player_boxstats": boxstats.PLAYER_BOXSTATS_SQL,
    "team_boxstats": boxstats.TEAM_BOXSTATS_SQL,
    "unmatched_players": boxstats.UNMATCHED_PLAYERS_SQL,
    "rejected_players": dimension.REJECTED_PLAYERS_SQL,
    "namesake_report": dimension.NAMESAKE_REPORT_SQL,
    "dropped_status_rows": fact.DROPPED_STATUS_ROWS_SQL,
    "repeated_boxscore_rows": fact.REPEATED_BOXSCORE_ROWS_SQL,
    "avg_points_per_game": metrics.AVG_POINTS_PER_GAME_SQL,
    "three_point_accuracy": metrics.THREE_POINT_ACCURACY_SQL,
    "player_totals": metrics.PLAYER_TOTALS_SQL,
    "top_scorers": metrics.TOP_SCORERS_SQL,
    "top_three_point_shooters": metrics.TOP_THREE_POINT_SHOOTERS_SQL,
    "career_duration_distribution": metrics.CAREER_DURATION_DISTRIBUTION_SQL,
    "age_breakdown": metrics.AGE_BREAKDOWN_SQL,
    "end_age_breakdown": metrics.END_AGE_BREAKDOWN_SQL,
    "points_by_age_band": metrics.POINTS_BY_AGE_BAND_SQL,
    "team_player_averages": metrics.TEAM_PLAYER_AVERAGES_SQL,
    "team_three_point_accuracy": metrics.TEAM_THREE_POINT_ACCURACY_SQL,
    "top_games_per_team": metrics.TOP_GAMES_PER_TEAM_SQL,
    "season_points_per_game": seasons.SEASON_POINTS_PER_GAME_SQL,
    "team_season_records": seasons.TEAM_SEASON_RECORDS_SQL,
    "regular_season_split": seasons.REGULAR_SEASON_SPLIT_SQL,
    "coach_team_records": seasons.COACH_TEAM_RECORDS_SQL,
    "shot_profile": plays.SHOT_PROFILE_SQL,
    "salary_per_point": plays.SALARY_PER_POINT_SQL,
    "period_scoring": game_flow.PERIOD_SCORING_SQL,
    "orphan_game_rows": seasons.ORPHAN_GAME_ROWS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, folder, name):
    result = getattr(jobs, name)(spark, folder)
    expected = duck_over(folder).sql(CASES[name])
    assert result.columns == list(expected.columns)
    assert normalised(result.collect()) == normalised(expected.fetchall())
