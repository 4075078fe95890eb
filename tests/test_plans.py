"""Physical plans: pushdown, pruning, join strategy, partial top-k, and no Python."""

from courtside.plans import jobs
from tests.conftest import plan_text


def test_status_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_text(jobs.clean_boxscore(spark, sf001))
    assert "PushedFilters: [IsNotNull(MP), Not(In(MP" in plan
    read_schema = plan.split("ReadSchema: ")[1].splitlines()[0]
    for dropped in ("ORB", "AST", "PlusMinus"):
        assert dropped not in read_schema
    assert "Exchange" not in plan


def test_team_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(jobs.team_boxstats(spark, sf001, "Calder Bears"))
    assert "EqualTo(teamName,Calder Bears)" in plan


def test_serving_join_broadcasts_the_measured_dimension(spark, sf001):
    plan = plan_text(jobs.player_boxstats(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan


def test_fact_only_metrics_never_join(spark, sf001):
    for job in (jobs.avg_points_per_game, jobs.three_point_accuracy, jobs.player_totals, jobs.top_games_per_team):
        assert "Join" not in plan_text(job(spark, sf001))


def test_partial_aggregation_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.avg_points_per_game(spark, sf001))
    assert "HashAggregate" in plan and "partial_count" in plan and "partial_sum" in plan


def test_per_group_top_k_and_dedupe_limit_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_text(jobs.top_games_per_team(spark, sf001))
    assert "WindowGroupLimit" in plan_text(jobs.clean_players(spark, sf001))


def test_global_top_k_is_a_bounded_take(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_scorers(spark, sf001))


def test_no_plan_evaluates_python(spark, sf001):
    # Spark has no function that composes accents, so names are made alike in Python, once each.
    for name in set(dir(jobs)) - {"link_player_biographies"}:
        job = getattr(jobs, name)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == jobs.__name__:
            plan = plan_text(job(spark, sf001))
            assert "EvalPython" not in plan and "PythonUDF" not in plan, name
