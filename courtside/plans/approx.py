"""Approximate metrics for very large loads.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``): each
map task builds a fixed-size sketch per group and only sketches cross the
shuffle, instead of every distinct (group, player) pair. At small counts the
sketch keeps exact coupons, so small groups are counted exactly. Medians use
``percentile_approx``, whose buffers also merge map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import age_band
from courtside.plans.metrics import with_share

# log2 of the sketch's register count: 2^16 registers give a relative standard
# error of about 0.4%, so a 5% error is more than ten standard errors away.
SKETCH_LG_K = 16

# Rank accuracy of percentile_approx: the returned value's rank is within
# n / MEDIAN_ACCURACY of the exact one.
MEDIAN_ACCURACY = 10_000


def approx_distinct(column: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct non-NULL values; the prefix makes an empty text count as one."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("-"), F.col(column)), lg_k))


def approx_career_duration_distribution(rows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct players per non-NULL career duration."""
    known = rows.where(F.col("career_duration").isNotNull())
    return known.groupBy("career_duration").agg(approx_distinct("player", lg_k).alias("players"))


def approx_age_breakdown(
    rows: DataFrame, age: str = "career_start_age", width: int = 5, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Approximate distinct players per age band; shares from the returned counts."""
    known = rows.where(F.col(age).isNotNull())
    bands = known.groupBy(age_band(age, width).alias("age_band")).agg(
        approx_distinct("player", lg_k).alias("players")
    )
    return with_share(bands)


def approx_team_distinct_players(facts: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct players per team (exact team text)."""
    return facts.groupBy("team").agg(approx_distinct("player", lg_k).alias("players"))


def player_points_median(facts: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact games and approximate median points per player, over rows with points.

    The median is one of the player's own values (the lower median for small
    counts).
    """
    scored = facts.where(F.col("PTS").isNotNull())
    return scored.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"),
        F.percentile_approx("PTS", 0.5, accuracy).cast("int").alias("median_points"),
    )
