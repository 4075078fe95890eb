"""Streaming fact cleaning and the streaming join to the player dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.joins import DEFAULT_BROADCAST_LIMIT, fits_broadcast, salted_left_join
from courtside.operators.materialize import materialize
from courtside.plans.dimension import clean_players
from courtside.plans.fact import clean_boxscore
from courtside.plans.schema import BOXSTATS_COLUMNS
from courtside.streaming.ingest import append_to_folder

#: Stands in every team's box score, about a tenth of all rows.
HOT_NAMES = ("Team Totals",)


def stream_clean_boxscore(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean each arriving box-score row alone and append it to the fact folder.

    The cleaning is a filter and a projection, so batch boundaries cannot
    change the result.
    """
    return append_to_folder(clean_boxscore(stream), out_dir, checkpoint, available_now)


def stream_boxstats_rows(
    stream: DataFrame,
    player_info: DataFrame,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    hot_names: Sequence[str] = HOT_NAMES,
) -> DataFrame:
    """Streamed fact rows joined to the player dimension, built once from ``player_info``.

    A stream-static left join keeps every streamed row. The dimension is
    broadcast when it measures small enough; otherwise the join shuffles, and
    the rows of ``hot_names`` are spread over all tasks. No player can hold a
    large share of the rows, so the team totals are all there is by default.
    """
    facts = clean_boxscore(stream)
    # Built once at start; micro-batches reuse the stored rows.
    players = materialize(clean_players(player_info))
    if fits_broadcast(players, broadcast_limit):
        joined = facts.join(F.broadcast(players), "player", "left")
    else:
        tasks = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        joined = salted_left_join(facts, players, "player", dict.fromkeys(hot_names, tasks))
    return joined.select(*BOXSTATS_COLUMNS)


def stream_player_boxstats(
    stream: DataFrame,
    player_info: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    hot_names: Sequence[str] = HOT_NAMES,
) -> StreamingQuery:
    """Append the 17-column serving rows of arriving box scores, partitioned by team."""
    rows = stream_boxstats_rows(stream, player_info, broadcast_limit, hot_names)
    return append_to_folder(rows, out_dir, checkpoint, available_now, partition_by="team")


def read_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed rows of a streaming file sink folder."""
    return spark.read.parquet(out_dir)
