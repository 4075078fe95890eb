"""Per-player metrics kept current while box scores stream in.

The stream keeps one state row per player (a stateful aggregation, partially
aggregated before its shuffle, so a hot name costs no more than any other).
Each micro-batch emits the complete per-player table, from which the metric is
computed and written over the previous result. The state lives in the
checkpoint, and a replayed batch rewrites the same result, so a restart never
loses or double-counts a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.joins import sized
from courtside.operators.materialize import materialize
from courtside.plans import metrics
from courtside.plans.dimension import clean_players
from courtside.plans.fact import clean_boxscore

#: The players' state is spread over so many tasks at most. Each task reports to the driver on every
#: state partition, so the reports grow with the square of their number; the state is small, a row per player.
STATE_PARTITIONS = 64


def stream_player_metric(
    stream: DataFrame,
    totals: Sequence[Column],
    finish: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain ``totals`` per player over the streamed rows and write ``finish`` of them.

    The state holds these totals and no others. It has as many partitions as the
    session's shuffles, but no more than ``STATE_PARTITIONS``.
    """
    per_player = clean_boxscore(stream).groupBy("player").agg(*totals)

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(out_dir)

    writer = (
        per_player.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A stream keeps the setting that its session has when it starts.
    conf = stream.sparkSession.conf
    partitions = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", min(int(partitions), STATE_PARTITIONS))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", partitions)


def stream_avg_points_per_game(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Points per game per player over every row streamed so far."""
    totals = [F.count("PTS").alias("games"), F.sum("PTS").alias("points")]
    return stream_player_metric(stream, totals, metrics.points_per_game, out_dir, checkpoint, available_now)


def stream_three_point_accuracy(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Three-point accuracy per player over every row streamed so far."""
    totals = [F.sum("FG3").alias("FG3"), F.sum("FG3A").alias("FG3A")]
    return stream_player_metric(stream, totals, metrics.shooting_accuracy, out_dir, checkpoint, available_now)


def stream_career_duration_distribution(
    stream: DataFrame,
    player_info: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct players per career duration over every row streamed so far.

    A player is one state row however many batches mention them, so they count
    once.
    """
    # Built and measured once when the stream starts, not in every micro-batch.
    players = sized(materialize(clean_players(player_info)))

    def finish(totals: DataFrame) -> DataFrame:
        seen = totals.select("player").join(players, "player", "inner")
        return metrics.career_duration_distribution(seen)

    return stream_player_metric(stream, [F.count(F.lit(1)).alias("rows")], finish, out_dir, checkpoint, available_now)
