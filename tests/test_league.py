"""A small made-up league with answers worked out by hand."""

import datetime as dt

import pytest

from courtside.plans import fact, game_flow, linking, metrics, plays, seasons
from courtside.plans.schema import BOXSCORE_COLUMNS
from tests.conftest import plan_text

BIG = 3_000_000_000
GAMES = [
    # game_id, season, away, away points, home, home points, tip-off, regular
    (BIG, 2001, "Owls", 8, "Foxes", 10, "2001-11-01 19:00:00", 1),
    (2, 2001, "Foxes", 9, "Owls", 7, "2001-11-04 20:00:00", 0),
    (3, 2002, "Elks", 4, "Foxes", 10, "2002-11-02 19:30:00", 1),
    (4, 2002, "Owls", None, "Elks", None, "2002-12-02 19:30:00", 1),
]
BOX = [
    # game_id, team, player, minutes, threes, three attempts, points
    (BIG, "Foxes", "Ann", "10:30", 1, 2, 6),
    (BIG, "Foxes", "Bea", "9:00", 0, 1, 4),
    (BIG, "Foxes", "Team Totals", "240", 1, 3, 10),
    (BIG, "Owls ", "Cat", "8:00", 2, 4, 8),
    (2, "Foxes", "Ann", "12:00", 2, 2, 9),
    (2, "Owls", "Cat", "7:00", 0, 0, 7),
    (2, "Owls", "Cat", "7:00", 0, 0, 7),
    (3, "Foxes", "Ann", "5:00", None, None, None),
    (3, "Foxes", "Bea", "6:00", 0, 0, 10),
    (3, "Elks", "ANN*", "6:00", 1, 1, 3),
    (99, "Elks", "Dot", "1:00", 0, 0, 2),
    (4, "Elks", "Dot", "Did Not Play", None, None, None),
]
PLAYS = [
    # game_id, period, clock, away, home; stored out of order, one event twice, one stray high score
    (3, 1, "11:00.0", 0, 2),
    (3, 1, "10:00.0", 0, 5),
    (3, 1, "8:00.0", 4, 5),
    (3, 2, "12:00.0", 4, 5),
    (3, 1, "9:00.0", 30, 30),
    (3, 2, "3:30.0", 4, 8),
    (3, 2, "3:30.0", 4, 8),
    (3, 4, "0:10.0", 4, 10),
    (3, 4, "late", 50, 50),
    (2, 1, "6:00.0", 0, 0),
]


@pytest.fixture(scope="module")
def games(spark):
    columns = "game_id long, seasonStartYear long, awayTeam string, pointsAway long, homeTeam string, pointsHome long, t string, isRegular long"
    return spark.createDataFrame(GAMES, columns).selectExpr("*", "cast(t as timestamp_ntz) datetime").drop("t")


@pytest.fixture(scope="module")
def boxscore(spark):
    columns = "game_id long, teamName string, playerName string, MP string, FG3 string, FG3A string, PTS string"
    table = spark.createDataFrame([tuple(v if i == 0 or v is None else str(v) for i, v in enumerate(r)) for r in BOX], columns)
    return table.selectExpr(*[c if c in table.columns else f"'0' {c}" for c in BOXSCORE_COLUMNS])


@pytest.fixture(scope="module")
def play_data(spark):
    return spark.createDataFrame(PLAYS, "game_id long, period long, clock string, awayScore long, homeScore long")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_seasons_know_games_of_any_id(spark, boxscore, games):
    facts = fact.game_facts(boxscore)
    assert rows(seasons.season_points_per_game(facts, games)) == rows(
        spark.createDataFrame(
            [
                ("ANN*", 2002, 1, 3, 3.0),
                ("Ann", 2001, 2, 15, 7.5),
                ("Ann", 2002, 0, None, None),
                ("Bea", 2001, 1, 4, 4.0),
                ("Bea", 2002, 1, 10, 10.0),
                ("Cat", 2001, 3, 22, 22 / 3),
                ("Team Totals", 2001, 1, 10, 10.0),
            ],
            "p string, s long, g long, n long, a double",
        )
    )
    split = {(r[0], r[1], r[2]): r[4] for r in rows(seasons.season_points_per_game(facts, games, split_regular=True))}
    assert (split["Ann", 2001, 1], split["Ann", 2001, 0], split["Cat", 2001, 0]) == (6, 9, 14)
    salaries = spark.createDataFrame([("Ann", 2001, "$3,000"), ("Ann", 2001, "$3,000"), ("Zoe", 2001, "")], "playerName string, seasonStartYear long, salary string")
    assert rows(plays.salary_per_point(salaries, facts, games)) == [("Ann", 2001, 3000, 15, 200.0), ("Zoe", 2001, None, None, None)]


def test_records_of_teams_and_coaches(spark, games):
    assert rows(seasons.team_season_records(games)) == [
        (2001, "Foxes", 2, 2, 0, 1.0),
        (2001, "Owls", 2, 0, 2, 0.0),
        (2002, "Elks", 1, 0, 1, 0.0),
        (2002, "Foxes", 1, 1, 0, 1.0),
    ]
    coaches = spark.createDataFrame([(BIG, "Foxes", "Kim"), (BIG, "Foxes", "Kim"), (2, "Owls", "Kim"), (4, "Elks", "Lee")], "game_id long, teamName string, coachName string")
    assert rows(seasons.coach_team_records(coaches, games)) == [("Kim", "Foxes", 1, 1, 0, 1.0), ("Kim", "Owls", 1, 0, 1, 0.0)]


def test_reports_per_player_and_team(boxscore, games):
    facts = fact.clean_boxscore(boxscore)
    per_game = metrics.avg_points_per_game(facts)
    assert rows(metrics.top_scorers(per_game, 2)) == [(1, "Team Totals", 1, 10.0), (2, "Ann", 2, 7.5)]
    accuracy = metrics.three_point_accuracy(facts)
    assert rows(metrics.top_three_point_shooters(accuracy, 2, 4)) == [(1, "Ann", 3, 4, 0.75), (2, "Cat", 2, 4, 0.5)]
    teams = {r[0]: r[-1] for r in rows(metrics.team_three_point_accuracy(facts))}
    assert teams == {"Foxes": 4 / 8, "Owls ": 0.5, "Owls": None, "Elks": 1.0}
    totals = {r["player"]: (r["rows"], r["minutes"], r["PTS"]) for r in metrics.player_totals(metrics.player_summary(facts)).collect()}
    assert totals["Ann"] == (3, 27.5, 15) and totals["Cat"] == (3, 22.0, 22)
    assert rows(seasons.orphan_game_rows(boxscore, games)) == [(99, 1)]


def test_points_per_period_come_from_its_last_event(play_data):
    assert rows(game_flow.period_scoring(play_data)) == [(2, 1, 0, 0), (3, 1, 5, 4), (3, 2, 3, 0), (3, 4, 2, 0)]


def test_longest_run(spark, play_data):
    # Without the stray score the home side scores the last five points in a row, as it did the first five.
    clean = play_data.where("awayScore != 30")
    assert rows(game_flow.play_scoring_runs(clean)) == [(2, None, 0, None, None, None, None), (3, "home", 5, 0, 0, 0, 5)]
    more = clean.union(spark.createDataFrame([(3, 4, "0:05.0", 4, 12)], clean.schema))
    assert rows(game_flow.play_scoring_runs(more))[1] == (3, "home", 7, 4, 5, 4, 12)


def test_runs_need_one_sort_of_the_events(play_data):
    plan = plan_text(game_flow.play_scoring_runs(play_data), "simple")
    assert plan.count("Exchange hashpartitioning") == plan.count(" Sort [") == 1


def test_lead_at_every_minute(play_data, games):
    found = {(r[0], r[1]): r[2:] for r in rows(game_flow.win_chance_by_lead(play_data.where("awayScore != 30"), games))}
    leads = {m: lead for m, lead in found if found[m, lead] == (1, 1, 1.0)}
    assert leads == {47: 2, 46: 5, 45: 5, **dict.fromkeys(range(44, 27, -1), 1), **dict.fromkeys(range(27, 0, -1), 4), 0: 6}
    assert sum(n for n, *_ in found.values()) == 2 * 48


def rows_of(*found):
    return sorted(found, key=repr)


def test_names_find_the_biography_of_their_season(spark, boxscore, games):
    bios = [("Ann*", 2000, 2002, "a"), ("ann", 2003, 2005, None), ("ann", 2003, 2005, None), ("Bea", 2001, 2003, "x"), ("Bea", 2002, 2009, "y")]
    info = spark.createDataFrame([*bios, ("Cat", 1990, 1995, "z")], "playerName string, From long, To long, birthDate string")
    found = {r[:2]: r[2:] for r in rows(linking.link_player_biographies(boxscore, games, info))}
    assert found["ann", 2001] == (2, 1, 2000, 2002, "a")
    assert found["ann", 2002] == (2, 1, 2003, 2005, None)
    assert found["bea", 2001] == (1, 2, None, None, None)
    assert found["cat", 2001] == (3, 0, None, None, None)
    assert found["dot", None] == (1, 0, None, None, None)


def test_scores_of_three_tables_side_by_side(boxscore, games, play_data):
    found = {r[:2]: r[2:] for r in rows(linking.reconcile_game_scores(games, boxscore, play_data))}
    assert found == {
        (BIG, "home"): ("Foxes", 10, 10, 10, None, True),
        (BIG, "away"): ("Owls", 8, 8, None, None, True),
        (2, "home"): ("Owls", 7, 7, None, 0, False),
        (2, "away"): ("Foxes", 9, 9, None, 0, False),
        (3, "home"): ("Foxes", 10, 10, None, 10, True),
        (3, "away"): ("Elks", 4, 3, None, 4, False),
        (4, "home"): ("Elks", None, None, None, None, None),
        (4, "away"): ("Owls", None, None, None, None, None),
    }
