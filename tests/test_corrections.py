"""A stream of made-up games, some delivered again with corrections, against the batch metrics on the final rows."""

import random

import pytest

from courtside.plans import fact, metrics
from courtside.plans.schema import BOXSCORE_COLUMNS
from courtside.streaming import corrections, read_boxscore_stream, run_until_caught_up

SCHEMA = ", ".join(f"{c} {'long' if c == 'game_id' else 'string'}" for c in BOXSCORE_COLUMNS) + ", delivery int"


def made_up_rows(seed: int) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for game in range(40):
        for delivery in range(1, rng.choice([2, 3, 4])):
            for _ in range(rng.choice([1, 5])):
                values = {"PTS": rng.choice(["7", "12", "", None]), "FG3": rng.choice(["2", None]), "FG3A": rng.choice(["4", "0", None])}
                mp = rng.choice(["12:00", "12:00", "", None, "Did Not Play"])
                row = {"game_id": game, "playerName": rng.choice("ABCDEFGH"), "MP": mp, "delivery": delivery, **values}
                rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("per_copy", [50, 2])
def test_result_is_that_of_the_latest_deliveries(spark, tmp_path, monkeypatch, per_copy):
    monkeypatch.setattr(corrections, "BATCHES_PER_COPY", per_copy)
    rows = made_up_rows(per_copy)
    source, totals, checkpoint = (str(tmp_path / n) for n in ("source", "totals", "checkpoint"))
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    for part in range(4):
        table = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows[part::4]], SCHEMA)
        table.coalesce(1).write.mode("append").parquet(source)
        # Each part arrives after a stop of the stream.
        run_until_caught_up(corrections.stream_game_corrections(read_boxscore_stream(spark, source, "parquet"), totals, checkpoint))
    latest = {g: max(r["delivery"] for r in rows if r["game_id"] == g) for g in range(40)}
    final = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows if r["delivery"] == latest[r["game_id"]]], SCHEMA)
    facts = fact.clean_boxscore(final)
    expected = metrics.avg_points_per_game(facts).join(metrics.three_point_accuracy(facts), "player").collect()
    found = corrections.current_averages(spark, totals).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected)) and found

    # A batch that runs again after a failure changes nothing.
    changes = spark.createDataFrame([("A", 1, 1, 5, 0, 0, 0, 0)], corrections.CHANGES)
    for _ in range(2):
        corrections.add_changes(changes, 9, totals)
    games = {r["player"]: r["games"] for r in corrections.current_totals(spark, totals).collect()}
    assert games["A"] == {r["player"]: r["games"] for r in expected}.get("A", 0) + 1


def test_python_runs_once_for_many_games(spark):
    rows = spark.range(5000).selectExpr("id game_id", *[f"'1' {c}" for c in BOXSCORE_COLUMNS[1:]], "1 delivery")
    placed = corrections.delivered_rows(rows).select("games_range", "game")
    assert placed.distinct().count() == 5000
    assert placed.select("games_range").distinct().count() < 10
