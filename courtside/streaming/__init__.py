"""Structured Streaming versions of the landing, cleaning, join and metric jobs.

Every stream keeps its progress in a checkpoint folder. File sinks commit
through their own metadata log and the per-player metrics rewrite their whole
result from checkpointed state, so a stream restarted after a stop resumes
with no row lost or counted twice.
"""

from courtside.streaming.aggregates import (
    stream_avg_points_per_game,
    stream_career_duration_distribution,
    stream_three_point_accuracy,
)
from courtside.streaming.boxstats import stream_clean_boxscore, stream_player_boxstats
from courtside.streaming.ingest import (
    append_to_folder,
    read_boxscore_stream,
    run_until_caught_up,
    stream_ingest_boxscore,
)

__all__ = [
    "append_to_folder",
    "read_boxscore_stream",
    "run_until_caught_up",
    "stream_avg_points_per_game",
    "stream_career_duration_distribution",
    "stream_clean_boxscore",
    "stream_ingest_boxscore",
    "stream_player_boxstats",
    "stream_three_point_accuracy",
]
