from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside.plans import dashboard, jobs
from courtside.sources.releases import current_release, publish_release
from tests.conftest import normalised


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_charts_of_a_release_equal_the_jobs(spark, small, tmp_path):
    target = str(tmp_path)
    for _ in range(2):
        found = dashboard.publish_dashboard(spark, small, target)
        for chart, (item, value) in dashboard.CHARTS.items():
            expected = getattr(jobs, chart)(spark, small).select(F.col(item).cast("string"), F.col(value).cast("double"))
            assert normalised(found.where(F.col("chart") == chart).drop("chart").collect()) == normalised(expected.collect())
    assert len(list(tmp_path.glob("*/player_boxstats/team=*/.."))) == len(list(tmp_path.glob("b/player_boxstats/team=*/..")))


def test_tables_of_a_release_change_together(spark, tmp_path):
    def table(n):
        return lambda path: spark.range(n).write.mode("overwrite").parquet(path)

    def fails(path):
        table(9)(path)
        raise OSError("lost")

    def sizes():
        return [spark.read.parquet(f"{current_release(spark, str(tmp_path))}/{name}").count() for name in ("x", "y")]

    assert current_release(spark, str(tmp_path / "none")) is None
    publish_release(spark, str(tmp_path), {"x": table(1), "y": table(2)})
    for _ in range(2):
        with pytest.raises(OSError, match="lost"):
            publish_release(spark, str(tmp_path), {"x": table(8), "y": fails})
        assert sizes() == [1, 2]
    publish_release(spark, str(tmp_path), {"x": table(3), "y": table(4)})
    assert sizes() == [3, 4]


def test_deliveries_replace_whole_games(spark, small, tmp_path):
    box = spark.read.parquet(f"{small}/boxscore.parquet")
    # Made up: ids beyond 32 bits, which the serving table shows as NULL.
    box = box.withColumn("game_id", F.when(F.col("game_id") % 2 == 1, F.col("game_id") + 3_000_000_000).otherwise(F.col("game_id")))
    info = spark.read.parquet(f"{small}/player_info.parquet")
    whole = dashboard.merge_game_delivery(spark, str(tmp_path / "whole"), box, info).collect()
    target = str(tmp_path / "merged")
    wrong = box.where("game_id % 3 = 0").withColumns({"teamName": F.lit("Unknown"), "PTS": F.lit(None).cast("string")})
    dashboard.merge_game_delivery(spark, target, box.where("game_id % 3 = 1").union(wrong), info)
    for _ in range(2):
        merged = dashboard.merge_game_delivery(spark, target, box.where("game_id % 3 != 1"), info)
        assert normalised(merged.collect()) == normalised(whole)
