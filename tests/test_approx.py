"""Approximate metrics against exact brute-force answers on the same rows."""

import math
import os

import pytest

from courtside.plans import approx, jobs
from tests.conftest import plan_text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def within(approx_value, exact_value, rel=0.05):
    if exact_value < 20:
        return approx_value == exact_value
    return abs(approx_value - exact_value) <= rel * exact_value


@pytest.mark.parametrize(
    "approx_job, exact_job, key",
    [
        (jobs.approx_career_duration_distribution, jobs.career_duration_distribution, "career_duration"),
        (jobs.approx_age_breakdown, jobs.age_breakdown, "age_band"),
    ],
)
def test_sketched_counts_are_close_and_rows_exact(spark, folder, approx_job, exact_job, key):
    approx_rows = {r[key]: r for r in approx_job(spark, folder).collect()}
    exact_rows = {r[key]: r for r in exact_job(spark, folder).collect()}
    assert approx_rows.keys() == exact_rows.keys()
    for k, row in approx_rows.items():
        assert within(row.players, exact_rows[k].players)
    if key == "age_band":
        assert sum(r.share for r in approx_rows.values()) == pytest.approx(1.0)


def test_team_distinct_players(spark, folder):
    facts = jobs.clean_boxscore(spark, folder).toPandas()
    exact = facts.groupby("team")["player"].nunique()
    approx = {r.team: r.players for r in jobs.approx_team_distinct_players(spark, folder).collect()}
    assert approx.keys() == set(exact.index)
    for team, n in exact.items():
        assert within(approx[team], n)


def test_median_is_an_own_value_near_the_lower_median(spark, folder):
    facts = jobs.clean_boxscore(spark, folder).toPandas()
    scored = facts[facts["PTS"].notna()]
    medians = {r.player: (r.games, r.median_points) for r in jobs.player_points_median(spark, folder).collect()}
    assert medians.keys() == set(scored["player"])
    for player, points in scored.groupby("player")["PTS"]:
        values = sorted(int(v) for v in points)
        n = len(values)
        games, median = medians[player]
        assert games == n
        target = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(values) if v == median]
        assert positions, (player, median)
        assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_empty_names_count_as_one(spark):
    facts = spark.createDataFrame([("t", ""), ("t", ""), ("u", "a"), ("u", ""), ("v", None)], "team string, player string")
    assert dict(approx.approx_team_distinct_players(facts).collect()) == {"t": 1, "u": 2, "v": 0}


def test_sketched_charts_never_shuffle_rows_by_player(spark, sf001):
    for job in (jobs.approx_career_duration_distribution, jobs.approx_age_breakdown):
        plan = plan_text(job(spark, sf001), "simple")
        # The one left builds the player dimension, which is broadcast.
        assert plan.count("hashpartitioning(player") == 1 and "BroadcastHashJoin" in plan
