"""The command line drives the same jobs."""

import pytest

from courtside.cli import JOB_NAMES, run
from courtside.plans import jobs, publish
from tests.conftest import normalised
from tests.test_publish import write_raw


def test_every_job_is_offered():
    assert "avg_points_per_game" in JOB_NAMES and "player_boxstats" in JOB_NAMES
    assert not any(name.startswith("_") for name in JOB_NAMES)


def test_refresh_then_job(spark, tmp_path):
    src = write_raw(tmp_path / "raw")
    lake, serving, out = (str(tmp_path / n) for n in ("lake", "serving", "out"))
    rollup = str(tmp_path / "rollup")
    run(spark, ["refresh", "--src", src, "--lake", lake, "--serving", serving, "--rollup", rollup])
    assert publish.read_serving(spark, serving).count() == 4
    assert spark.read.parquet(rollup).count() == 3
    run(spark, ["job", "avg_points_per_game", "--lake", lake, "--out", out])
    expected = jobs.avg_points_per_game(spark, lake)
    assert normalised(spark.read.parquet(out).collect()) == normalised(expected.collect())
    with pytest.raises(Exception):
        run(spark, ["job", "avg_points_per_game", "--lake", lake, "--out", out])


def test_unknown_job_is_refused(spark):
    with pytest.raises(SystemExit):
        run(spark, ["job", "no_such_job", "--lake", "x", "--out", "y"])
