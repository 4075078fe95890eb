"""Serving copies: layout, sort order, save modes, and the monthly refresh."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from courtside.plans import jobs, publish
from courtside.sources.lake import ingest_tables
from courtside.sources.sinks import read_published
from tests.conftest import normalised


@pytest.fixture(scope="module")
def stats(spark, sf001):
    return jobs.player_boxstats(spark, sf001)


def part_files(folder):
    return sorted(glob.glob(os.path.join(folder, "team=*", "*.parquet")))


def test_published_copy_reads_back_whole(spark, stats, sf001, tmp_path):
    target = str(tmp_path / "serving")
    back = publish.publish_boxstats_by_team(spark, sf001, target)
    assert back.columns == stats.columns
    assert normalised(back.collect()) == normalised(stats.collect())


def test_one_folder_per_team_and_files_sorted_by_points(spark, stats, tmp_path):
    target = str(tmp_path / "serving")
    publish.publish_boxstats(stats, target)
    folders = {os.path.basename(os.path.dirname(p)) for p in part_files(target)}
    teams = stats.select("team").distinct().count()
    assert len(folders) == teams
    for path in part_files(target):
        points = [p for p in pq.read_table(path, columns=["PTS"]).column("PTS").to_pylist() if p is not None]
        assert points == sorted(points, reverse=True), path


def test_error_mode_refuses_an_existing_copy(spark, stats, tmp_path):
    target = str(tmp_path / "serving")
    publish.publish_boxstats(stats, target)
    before = part_files(target)
    with pytest.raises(AnalysisException):
        publish.publish_boxstats(stats, target, mode="error")
    assert part_files(target) == before


def test_overwrite_replaces_the_earlier_copy(spark, stats, tmp_path):
    target = str(tmp_path / "serving")
    publish.publish_boxstats(stats, target)
    subset = stats.where(F.col("PTS") > 20)
    publish.publish_boxstats(subset, target, mode="overwrite")
    assert normalised(read_published(spark, target).collect()) == normalised(subset.collect())


def test_team_filter_prunes_partitions(spark, stats, tmp_path):
    target = str(tmp_path / "serving")
    publish.publish_boxstats(stats, target)
    team = stats.agg(F.min("team")).first()[0]
    one = read_published(spark, target, team)
    assert "PartitionFilters: [isnotnull(team" in _plan(one)
    assert normalised(one.collect()) == normalised(stats.where(F.col("team") == team).collect())


def _plan(df):
    from tests.conftest import plan_text

    return plan_text(df)


# Made-up raw files for a monthly load: six tables, a few rows each.
RAW = {
    "boxscore.csv": (
        "game_id,teamName,playerName,MP,FG,FGA,FG3,FG3A,FT,FTA,PTS\n"
        "1,Red Foxes,Ada Stone,35:30,8,15,1,1,3,4,20\n"
        "1,Red Foxes,Ben Okafor ,10:00,1,3,0,1,0,0,2\n"
        "2,Blue Herons,Ada Stone,40:15,10,22,2,9,3,3,25\n"
        "2,Blue Herons,Team Totals,240,40,80,9,25,10,12,99\n"
        "2,Blue Herons,Cy Marsh,Did Not Play,,,,,,,\n"
    ),
    "player_info.csv": (
        "playerName,From,To,Pos,birthDate\n"
        'Ada Stone*,1990,2003,G,"March 14, 1968"\n'
        'Ben Okafor,2001,2001,"F-C","July 4, 1982"\n'
    ),
    "games.csv": (
        "game_id,seasonStartYear,awayTeam,pointsAway,homeTeam,pointsHome,attendance,notes,startET,datetime,isRegular\n"
        "1,2001,Blue Herons,90,Red Foxes,99,,,7:30p,2001-11-01T19:30:00,1\n"
        '2,2001,Red Foxes,80,Blue Herons,81,12000,"OT, late ""start""",7:30p,2001-11-03T19:30:00,1\n'
    ),
    "coaches.csv": "game_id,teamName,coachName,coachType\n1,Red Foxes,Kim Roe,Head Coach\n",
    "play_data.csv": (
        "game_id,period,clock,team,playerName,eventType,description,awayScore,homeScore\n"
        "1,1,11:42.0,Red Foxes,Ada Stone,shot,made,0,2\n1,5,0:01.0,,,foul,,90,99\n"
    ),
    "salaries.csv": 'playerName,seasonStartYear,salary,inflationAdjSalary\nAda Stone,1999,"$1,234,000",\n',
}


def write_raw(folder, tables=RAW):
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in tables.items():
        (folder / name).write_text(text)
    return str(folder)


def test_ingest_lands_every_row_and_column(spark, tmp_path):
    src = write_raw(tmp_path / "raw")
    lake = str(tmp_path / "lake")
    summary = {r.table: (r.rows, r.columns) for r in ingest_tables(spark, src, lake).collect()}
    assert summary == {
        "boxscore": (5, 11),
        "player_info": (2, 5),
        "games": (2, 11),
        "coaches": (1, 4),
        "play_data": (2, 9),
        "salaries": (1, 4),
    }
    box = spark.read.parquet(f"{lake}/boxscore.parquet")
    assert {t for _, t in box.dtypes} == {"string"}
    assert box.where(F.col("playerName") == "Ben Okafor ").count() == 1
    assert box.where(F.col("FG").isNull()).count() == 1
    games = spark.read.parquet(f"{lake}/games.parquet")
    assert dict(games.dtypes)["game_id"] == "int"
    notes = sorted(r.notes for r in games.collect() if r.notes)
    assert notes == ['OT, late "start"']
    assert dict(spark.read.parquet(f"{lake}/player_info.parquet").dtypes)["From"] == "string"


def test_ingest_replaces_the_previous_load(spark, tmp_path):
    src = write_raw(tmp_path / "raw")
    lake = str(tmp_path / "lake")
    ingest_tables(spark, src, lake, ["coaches.csv"]).collect()
    (tmp_path / "raw" / "coaches.csv").write_text(
        "game_id,teamName,coachName,coachType\n1,A,B,Head Coach\n2,A,B,Head Coach\n"
    )
    assert ingest_tables(spark, src, lake, ["coaches.csv"]).first().rows == 2
    assert spark.read.parquet(f"{lake}/coaches.parquet").count() == 2


def test_ingest_rejects_other_names_before_writing(spark, tmp_path):
    src = write_raw(tmp_path / "raw")
    lake = tmp_path / "lake"
    with pytest.raises(ValueError):
        ingest_tables(spark, src, str(lake), ["boxscore.csv", "games.txt"])
    assert not lake.exists()


def test_ingest_fails_on_a_ragged_row(spark, tmp_path):
    bad = dict(RAW)
    bad["coaches.csv"] = "game_id,teamName,coachName,coachType\n1,Red Foxes,Kim Roe\n"
    src = write_raw(tmp_path / "raw", bad)
    with pytest.raises(Exception, match="(?i)malformed"):
        ingest_tables(spark, src, str(tmp_path / "lake"), ["coaches.csv"])


def test_monthly_refresh_is_repeatable_and_restartable(spark, tmp_path):
    src = write_raw(tmp_path / "raw")
    lake, serving = str(tmp_path / "lake"), str(tmp_path / "serving")
    first = normalised(publish.monthly_refresh(spark, src, lake, serving).collect())
    assert len(first) == 4
    again = normalised(publish.monthly_refresh(spark, src, lake, serving).collect())
    assert again == first
    # Leftovers of an attempt stopped half way: a stray data file and a
    # half-written temporary folder where the next copy is written.
    free = tmp_path / "serving" / "a" / "player_boxstats"
    current = tmp_path / "serving" / "b" / "player_boxstats" / "team=Red Foxes"
    stray = free / "team=Red Foxes" / "part-99999-stray.snappy.parquet"
    (free / "_temporary").mkdir()
    stray.parent.mkdir()
    stray.write_bytes(next(current.glob("*.parquet")).read_bytes())
    assert normalised(publish.read_serving(spark, serving).collect()) == first
    restarted = normalised(publish.monthly_refresh(spark, src, lake, serving).collect())
    assert restarted == first
    assert not stray.exists()
    assert not list((tmp_path / "serving" / "b").rglob("team=*"))


def test_refresh_that_fails_midway_leaves_the_last_copy(spark, tmp_path, monkeypatch):
    src = write_raw(tmp_path / "raw")
    lake, serving = str(tmp_path / "lake"), str(tmp_path / "serving")
    first = normalised(publish.monthly_refresh(spark, src, lake, serving).collect())
    write = publish.publish_boxstats

    def breaks_off(stats, path, mode):
        write(stats.limit(1), path, mode)
        raise OSError("disk full")

    monkeypatch.setattr(publish, "publish_boxstats", breaks_off)
    with pytest.raises(OSError, match="disk full"):
        publish.monthly_refresh(spark, src, lake, serving)
    assert normalised(publish.read_serving(spark, serving).collect()) == first
    monkeypatch.undo()
    assert normalised(publish.monthly_refresh(spark, src, lake, serving).collect()) == first


def test_monthly_refresh_missing_input_leaves_serving_copy(spark, tmp_path):
    src = write_raw(tmp_path / "raw")
    lake, serving = str(tmp_path / "lake"), str(tmp_path / "serving")
    first = normalised(publish.monthly_refresh(spark, src, lake, serving).collect())
    (tmp_path / "raw" / "salaries.csv").unlink()
    with pytest.raises(AnalysisException):
        publish.monthly_refresh(spark, src, lake, serving)
    assert normalised(publish.read_serving(spark, serving).collect()) == first


def test_declared_layouts_skip_inference_and_keep_types(spark, tmp_path):
    from courtside.plans.schema import TYPED_TABLE_DDL

    src = tmp_path / "raw"
    src.mkdir()
    (src / "coaches.csv").write_text(RAW["coaches.csv"])
    lake = str(tmp_path / "lake")
    summary = ingest_tables(spark, str(src), lake, ["coaches.csv"], schemas=TYPED_TABLE_DDL).collect()
    assert [(r.table, r.rows, r.columns) for r in summary] == [("coaches", 1, 4)]
    assert dict(spark.read.parquet(f"{lake}/coaches.parquet").dtypes)["game_id"] == "bigint"


def test_csv_to_parquet_names_and_round_trip(spark, tmp_path):
    from courtside.sources.csv import csv_to_parquet

    src = tmp_path / "games.csv"
    src.write_text(RAW["games.csv"])
    target = csv_to_parquet(spark, str(src))
    assert target == str(tmp_path / "games.parquet")
    assert spark.read.parquet(target).count() == 2
    with pytest.raises(ValueError):
        csv_to_parquet(spark, str(tmp_path / "games.txt"))


def test_publish_without_adaptive_execution_still_sorts(spark, stats, tmp_path):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        target = str(tmp_path / "serving")
        publish.publish_boxstats(stats, target)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    for path in part_files(target):
        points = [p for p in pq.read_table(path, columns=["PTS"]).column("PTS").to_pylist() if p is not None]
        assert points == sorted(points, reverse=True), path
    assert normalised(read_published(spark, target).collect()) == normalised(stats.collect())


def test_run_pipeline_refuses_to_overwrite_in_error_mode(spark, tmp_path):
    src = write_raw(tmp_path / "raw")
    lake, serving = str(tmp_path / "lake"), str(tmp_path / "serving")
    publish.run_pipeline(spark, src, lake, serving)
    with pytest.raises(AnalysisException):
        publish.run_pipeline(spark, src, lake, serving)
    assert read_published(spark, serving).count() == 4


def test_warehouse_connection_keeps_the_password_out_of_sight():
    from courtside.sources.sinks import warehouse_connection

    # Made-up connection details for this test.
    url, props = warehouse_connection("wh.example", "nba", "loader", "s3cret")
    assert url == "jdbc:clickhouse://wh.example:8123/nba"
    assert "s3cret" not in url and props["password"] == "s3cret"
    target = publish.WarehouseTarget("wh.example", "nba", "loader", "s3cret")
    assert "s3cret" not in repr(target)
    assert target.create_options == "ENGINE = MergeTree() PARTITION BY team ORDER BY PTS DESC"


def test_overwrite_replaces_every_team_even_with_dynamic_overwrite_set(spark, stats, tmp_path):
    target = str(tmp_path / "serving")
    publish.publish_boxstats(stats, target)
    one_team = stats.where(F.col("team") == stats.agg(F.min("team")).first()[0])
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        publish.publish_boxstats(one_team, target, mode="overwrite")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    assert normalised(read_published(spark, target).collect()) == normalised(one_team.collect())


def test_a_team_with_a_third_of_the_rows_is_written_by_several_tasks(spark, tmp_path):
    # Made-up rows: one team holds a third of them.
    rows = [("Big Team", f"p{i % 50}", i % 40) for i in range(20000)]
    rows += [(f"Team {i % 20}", f"q{i % 90}", i % 35) for i in range(40000)]
    df = spark.createDataFrame(rows, "team string, player string, PTS int")
    keys = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.enabled")
    previous = [spark.conf.get(k) for k in keys]
    spark.conf.set(keys[0], "64k")
    spark.conf.set(keys[1], "false")
    try:
        target = str(tmp_path / "serving")
        publish.publish_boxstats(df, target)
    finally:
        for k, v in zip(keys, previous):
            spark.conf.set(k, v)
    big = glob.glob(os.path.join(target, "team=Big Team", "*.parquet"))
    assert len(big) > 1
    for path in big:
        points = pq.read_table(path, columns=["PTS"]).column("PTS").to_pylist()
        assert points == sorted(points, reverse=True)
    assert spark.read.parquet(target).count() == 60000


def test_ingest_refuses_a_repeated_source_and_accepts_none(spark, tmp_path):
    src = write_raw(tmp_path / "raw")
    with pytest.raises(ValueError):
        ingest_tables(spark, src, str(tmp_path / "lake"), ["games.csv", "games.csv"])
    assert ingest_tables(spark, src, str(tmp_path / "lake"), []).count() == 0


def test_repeated_rows_report_survives_text_ids_under_ansi(spark, tmp_path):
    from courtside.plans.fact import repeated_boxscore_rows
    from courtside.plans.schema import BOXSCORE_COLUMNS

    # Made-up text rows, one with an unreadable id, each present twice.
    row = ["abc", "Red Foxes", "Ada Stone"] + ["1"] * 17
    other = ["7", "Red Foxes", "Ben Okafor"] + ["2"] * 17
    df = spark.createDataFrame([row, row, other, other], ", ".join(f"{c} string" for c in BOXSCORE_COLUMNS))
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        got = sorted((tuple(r) for r in repeated_boxscore_rows(df).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert got == sorted([(None, "Red Foxes", "Ada Stone", 2), (7, "Red Foxes", "Ben Okafor", 2)], key=repr)


def test_metrics_over_the_published_copy_match_the_jobs(spark, stats, sf001, tmp_path):
    from courtside.plans import metrics

    target = str(tmp_path / "serving")
    publish.publish_boxstats(stats, target)
    served = read_published(spark, target)
    assert normalised(metrics.avg_points_per_game(served).collect()) == normalised(
        jobs.avg_points_per_game(spark, sf001).collect()
    )
    assert normalised(metrics.three_point_accuracy(served).collect()) == normalised(
        jobs.three_point_accuracy(spark, sf001).collect()
    )
    assert normalised(metrics.age_breakdown(served).collect()) == normalised(
        jobs.age_breakdown(spark, sf001).collect()
    )


def test_rollup_feeds_the_per_player_charts(spark, tmp_path):
    from courtside.plans import metrics

    src = write_raw(tmp_path / "raw")
    lake, serving, rollup = (str(tmp_path / n) for n in ("lake", "serving", "rollup"))
    publish.run_pipeline(spark, src, lake, serving, rollup_path=rollup)
    table = spark.read.parquet(rollup)
    assert table.count() == table.select("player").distinct().count()
    for chart, job in (
        (metrics.points_per_game, jobs.avg_points_per_game),
        (lambda t: t.select("player", "made", "attempted", "accuracy"), jobs.three_point_accuracy),
        (metrics.career_duration_distribution, jobs.career_duration_distribution),
        (metrics.age_breakdown, jobs.age_breakdown),
        (metrics.points_by_age_band, jobs.points_by_age_band),
    ):
        assert normalised(chart(table).collect()) == normalised(job(spark, lake).collect())


def test_rollup_of_the_shared_tables_matches_the_jobs(spark, stats, sf001):
    from courtside.plans import metrics

    table = metrics.player_rollup(stats)
    assert table.count() == table.select("player").distinct().count()
    for chart, job in (
        (metrics.points_per_game, jobs.avg_points_per_game),
        (lambda t: t.select("player", "made", "attempted", "accuracy"), jobs.three_point_accuracy),
        (metrics.career_duration_distribution, jobs.career_duration_distribution),
        (metrics.age_breakdown, jobs.age_breakdown),
        (metrics.points_by_age_band, jobs.points_by_age_band),
    ):
        assert normalised(chart(table).collect()) == normalised(job(spark, sf001).collect())
