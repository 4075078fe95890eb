"""A hand-checked load: two raw CSV files through landing, cleaning, join and metrics."""

import datetime as dt

import pytest

from courtside.plans import jobs
from courtside.sources.lake import ingest_tables

# Made-up players and games for this test; the names are invented.
PLAYER_INFO_CSV = """playerName,From,To,birthDate
Ada Stone*,1990,2003,"March 14, 1968"
Ben Okafor,2001,2001,"July 4, 1982"
Cy Marsh,1975,1980,"May 20, 1953"
Cy Marsh,2005,2018,"December 31, 1983"
Dee Vance,1999,2004,
Eli Novak,2010,2015,"February 30, 1988"
Fay Ito,1996,2009,"June 10, 1974"
"""

BOXSCORE_CSV = """game_id,teamName,playerName,MP,FG,FGA,FG3,FG3A,FT,FTA,PTS
1,Red Foxes,Ada Stone,35:30,8,15,1,1,3,4,20
2,Blue Herons,Ada Stone,40:15,10,22,2,9,3,3,25
1,Red Foxes,Ben Okafor,0:45,0,1,0,0,0,0,0
1,Blue Herons,Cy Marsh,12,2,5,1,2,0,0,5
2,Blue Herons,Cy Marsh,6:00,1,2,0,2,0,0,x
2,Red Foxes,Dee Vance,20:00,3,6,0,2,1,2,7
3,Blue Herons,Eli Novak,5:15,1,1,1,1,0,0,3
3,Red Foxes,Gus Lund,8:30,2,4,0,1,0,0,4
3,Red Foxes,Ada Stone*,10:00,1,3,0,1,0,0,2
4,Red Foxes,Ben Okafor,Did Not Play,Did Not Play,,,,,,
5,Red Foxes,Ben Okafor,Did Not Dress,,,,,,,
6,Red Foxes,Ben Okafor,Not With Team,,,,,,,
7,Red Foxes,Ben Okafor,Player Suspended,,,,,,,
8,Red Foxes,Ben Okafor,,,,,,,,
"""


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    src = tmp_path_factory.mktemp("raw")
    (src / "player_info.csv").write_text(PLAYER_INFO_CSV)
    (src / "boxscore.csv").write_text(BOXSCORE_CSV)
    root = str(tmp_path_factory.mktemp("lake"))
    landed = ingest_tables(spark, str(src), root, ["player_info.csv", "boxscore.csv"])
    assert sorted(tuple(r) for r in landed.collect()) == [("boxscore", 14, 11), ("player_info", 7, 4)]
    return root


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_players(spark, lake):
    assert rows(jobs.clean_players(spark, lake)) == [
        ("Ada Stone", 1990, 2003, dt.date(1968, 3, 14), 13, 22, 35),
        ("Ben Okafor", 2001, 2001, dt.date(1982, 7, 4), 0, 19, 19),
        ("Cy Marsh", 2005, 2018, dt.date(1983, 12, 31), 13, 22, 35),
        ("Fay Ito", 1996, 2009, dt.date(1974, 6, 10), 13, 22, 35),
    ]


def test_clean_boxscore_keeps_players_who_played(spark, lake):
    facts = jobs.clean_boxscore(spark, lake).orderBy("game_id", "player", "team").collect()
    minutes = {(r.game_id, r.player, r.team): r.minutes_played for r in facts}
    assert minutes == {
        (1, "Ada Stone", "Red Foxes"): 35.5,
        (2, "Ada Stone", "Blue Herons"): 40.25,
        (1, "Ben Okafor", "Red Foxes"): 0.75,
        (1, "Cy Marsh", "Blue Herons"): None,
        (2, "Cy Marsh", "Blue Herons"): 6.0,
        (2, "Dee Vance", "Red Foxes"): 20.0,
        (3, "Eli Novak", "Blue Herons"): 5.25,
        (3, "Gus Lund", "Red Foxes"): 8.5,
        (3, "Ada Stone*", "Red Foxes"): 10.0,
    }


def test_boxstats_keep_every_fact_row(spark, lake):
    stats = jobs.player_boxstats(spark, lake).collect()
    assert len(stats) == 9
    unmatched = sorted(r.player for r in stats if r.career_start is None)
    assert unmatched == ["Ada Stone*", "Dee Vance", "Eli Novak", "Gus Lund"]


def test_scoring_and_shooting(spark, lake):
    ppg = {r.player: (r.games, r.points, r.avg_points) for r in jobs.avg_points_per_game(spark, lake).collect()}
    acc = {r.player: (r.made, r.attempted, r.accuracy) for r in jobs.three_point_accuracy(spark, lake).collect()}
    assert ppg == {
        "Ada Stone": (2, 45, 22.5),
        "Ada Stone*": (1, 2, 2.0),
        "Ben Okafor": (1, 0, 0.0),
        "Cy Marsh": (1, 5, 5.0),
        "Dee Vance": (1, 7, 7.0),
        "Eli Novak": (1, 3, 3.0),
        "Gus Lund": (1, 4, 4.0),
    }
    assert acc == {
        "Ada Stone": (3, 10, 0.3),
        "Ada Stone*": (0, 1, 0.0),
        "Ben Okafor": (0, 0, None),
        "Cy Marsh": (1, 4, 0.25),
        "Dee Vance": (0, 2, 0.0),
        "Eli Novak": (1, 1, 1.0),
        "Gus Lund": (0, 1, 0.0),
    }


def test_career_charts(spark, lake):
    assert rows(jobs.career_duration_distribution(spark, lake)) == [(0, 1), (13, 2)]
    bands = rows(jobs.age_breakdown(spark, lake))
    assert [(b, p) for b, p, _ in bands] == [(15, 1), (20, 2)]
    assert [s for _, _, s in bands] == pytest.approx([1 / 3, 2 / 3])


def test_quality_reports(spark, lake):
    assert rows(jobs.unmatched_players(spark, lake)) == [
        ("Ada Stone*", 1),
        ("Dee Vance", 1),
        ("Eli Novak", 1),
        ("Gus Lund", 1),
    ]
    assert rows(jobs.rejected_players(spark, lake)) == [
        ("Dee Vance", None, "missing"),
        ("Eli Novak", "February 30, 1988", "unreadable"),
    ]
    assert rows(jobs.namesake_report(spark, lake)) == [
        ("Cy Marsh", 2, 2005, 2018, dt.date(1983, 12, 31))
    ]
    status = dict(jobs.dropped_status_rows(spark, lake).collect())
    assert status == {
        "Did Not Play": 1,
        "Did Not Dress": 1,
        "Not With Team": 1,
        "Player Suspended": 1,
        None: 1,
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_same_answers_with_and_without_ansi(spark, lake, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert len(jobs.player_boxstats(spark, lake).collect()) == 9
        assert rows(jobs.career_duration_distribution(spark, lake)) == [(0, 1), (13, 2)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
