"""Streams reach the batch answers, and resume from their checkpoint without loss or repeats."""

import pytest
from pyspark.sql import functions as F

from courtside.plans import boxstats, dimension, fact, metrics
from courtside.sources.sinks import read_published
from courtside.streaming import (
    read_boxscore_stream,
    run_until_caught_up,
    stream_avg_points_per_game,
    stream_career_duration_distribution,
    stream_clean_boxscore,
    stream_ingest_boxscore,
    stream_player_boxstats,
    stream_three_point_accuracy,
)
from tests.conftest import normalised


@pytest.fixture(scope="module")
def tables(spark, sf001):
    box = spark.read.parquet(f"{sf001}/boxscore.parquet")
    info = spark.read.parquet(f"{sf001}/player_info.parquet")
    return box, info


def drop_files(box, folder, parts, fmt="parquet"):
    """Write the rows whose game id falls in ``parts`` of a 4-way split as new files."""
    chosen = box.where(F.pmod(F.col("game_id"), F.lit(4)).isin(*parts))
    if fmt == "csv":
        chosen.write.mode("append").option("header", True).option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).csv(folder)
    else:
        chosen.write.mode("append").parquet(folder)


def test_clean_stream_resumes_without_loss_or_repeats(spark, tables, tmp_path):
    box, _ = tables
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    drop_files(box, src, [0, 1])
    schema = box.schema
    run_until_caught_up(stream_clean_boxscore(read_boxscore_stream(spark, src, "parquet", schema), out, ckpt))
    drop_files(box, src, [2, 3])
    run_until_caught_up(stream_clean_boxscore(read_boxscore_stream(spark, src, "parquet", schema), out, ckpt))
    assert normalised(spark.read.parquet(out).collect()) == normalised(fact.clean_boxscore(box).collect())


def test_ingest_stream_keeps_text_exactly_once(spark, tables, tmp_path):
    box, _ = tables
    src, lake, ckpt = str(tmp_path / "src"), str(tmp_path / "lake"), str(tmp_path / "ckpt")
    drop_files(box, src, [0], "csv")
    run_until_caught_up(stream_ingest_boxscore(spark, src, lake, ckpt, max_files_per_trigger=1))
    drop_files(box, src, [1, 2, 3], "csv")
    run_until_caught_up(stream_ingest_boxscore(spark, src, lake, ckpt, max_files_per_trigger=1))
    landed = spark.read.parquet(lake)
    assert {t for _, t in landed.dtypes} == {"string"}
    text = box.select(
        F.col("game_id").cast("string").alias("game_id"),
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in box.columns[1:]],
    )
    assert normalised(landed.collect()) == normalised(text.collect())


def test_boxstats_stream_matches_the_batch_join(spark, tables, tmp_path):
    box, info = tables
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    drop_files(box, src, [0, 1, 2])
    run_until_caught_up(
        stream_player_boxstats(read_boxscore_stream(spark, src, "parquet", box.schema), info, out, ckpt)
    )
    drop_files(box, src, [3])
    run_until_caught_up(
        stream_player_boxstats(read_boxscore_stream(spark, src, "parquet", box.schema), info, out, ckpt)
    )
    expected = boxstats.player_boxstats(box, info)
    assert normalised(read_published(spark, out).collect()) == normalised(expected.collect())


def test_metric_streams_count_each_row_and_player_once(spark, tables, tmp_path):
    box, info = tables
    src = str(tmp_path / "src")
    ppg_out, ppg_ckpt = str(tmp_path / "ppg"), str(tmp_path / "ppg_ckpt")
    dur_out, dur_ckpt = str(tmp_path / "dur"), str(tmp_path / "dur_ckpt")

    def run_both():
        s1 = read_boxscore_stream(spark, src, "parquet", box.schema, max_files_per_trigger=2)
        run_until_caught_up(stream_avg_points_per_game(s1, ppg_out, ppg_ckpt))
        s2 = read_boxscore_stream(spark, src, "parquet", box.schema, max_files_per_trigger=2)
        run_until_caught_up(stream_career_duration_distribution(s2, info, dur_out, dur_ckpt))

    drop_files(box, src, [0, 1])
    run_both()
    drop_files(box, src, [2, 3])
    run_both()
    facts = fact.clean_boxscore(box)
    summary = metrics.player_summary(facts)
    assert normalised(spark.read.parquet(ppg_out).collect()) == normalised(
        metrics.points_per_game(summary).collect()
    )
    expected = metrics.career_duration_distribution(
        metrics.with_attributes(summary, dimension.clean_players(info))
    )
    assert normalised(spark.read.parquet(dur_out).collect()) == normalised(expected.collect())


def test_metric_stream_bounds_its_state_partitions(spark, tables, tmp_path):
    box, _ = tables
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    drop_files(box, src, [0, 1, 2, 3])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        query = stream_three_point_accuracy(read_boxscore_stream(spark, src, "parquet", box.schema), out, ckpt)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
        run_until_caught_up(query)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 64
    expected = metrics.three_point_accuracy(fact.clean_boxscore(box))
    assert normalised(spark.read.parquet(out).collect()) == normalised(expected.collect())


def test_ingest_stream_stops_on_a_ragged_row(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    header = ",".join(
        ["game_id", "teamName", "playerName", "MP", "FG", "FGA", "FG3", "FG3A", "FT", "FTA",
         "ORB", "DRB", "TRB", "AST", "STL", "BLK", "TOV", "PF", "PTS", "PlusMinus"]
    )
    # Made-up rows for this test; the second data row lacks fields.
    good = "1,Red Foxes,Ada Stone,35:30,8,15,1,1,3,4,1,2,3,4,1,0,2,3,20,+6"
    (src / "drop-1.csv").write_text(f"{header}\n{good}\n1,Red Foxes,Ben Okafor,10:00\n")
    query = stream_ingest_boxscore(spark, str(src), str(tmp_path / "lake"), str(tmp_path / "ckpt"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_until_caught_up(query)
    assert not list((tmp_path / "lake").glob("*.parquet"))


def test_boxstats_stream_with_salted_hot_names(spark, tables, tmp_path):
    box, info = tables
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    drop_files(box, src, [0, 1, 2, 3])
    query = stream_player_boxstats(
        read_boxscore_stream(spark, src, "parquet", box.schema), info, out, ckpt,
        broadcast_limit=0, hot_names=["Team Totals"],
    )
    run_until_caught_up(query)
    expected = boxstats.player_boxstats(box, info)
    assert normalised(read_published(spark, out).collect()) == normalised(expected.collect())


def test_ingest_stream_refuses_a_file_with_columns_in_another_order(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    names = ["game_id", "playerName", "teamName", "MP", "FG", "FGA", "FG3", "FG3A", "FT", "FTA",
             "ORB", "DRB", "TRB", "AST", "STL", "BLK", "TOV", "PF", "PTS", "PlusMinus"]
    # Made-up row for this test; the header swaps teamName and playerName.
    (src / "drop-1.csv").write_text(",".join(names) + "\n1,Ada Stone,Red Foxes,35:30" + ",1" * 16 + "\n")
    query = stream_ingest_boxscore(spark, str(src), str(tmp_path / "lake"), str(tmp_path / "ckpt"))
    with pytest.raises(Exception):
        run_until_caught_up(query)
    assert not list((tmp_path / "lake").glob("*.parquet"))
