"""How games went, from play-by-play: scores over time, scoring runs and the worth of a lead.

Events arrive late and repeated, so nothing here relies on their stored order.
A game's events stand in order of period, time left in it, and score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.joins import DEFAULT_BROADCAST_LIMIT, sized

CLOCK = r"^([0-9]+):([0-9]{2}(?:\.[0-9]+)?)$"
PERIODS = 4
PERIOD_MINUTES = 12


def seconds_left(clock: str = "clock") -> Column:
    """``'11:42.0'`` -> 702.0 seconds left in the period; NULL for text that does not read so."""
    minutes, seconds = (F.regexp_extract(clock, CLOCK, n).try_cast("double") for n in (1, 2))
    return minutes * 60 + seconds


def scored_events(play_data: DataFrame) -> DataFrame:
    """(game_id, moment): every event with a readable clock.

    ``moment`` holds the running score and compares as the events follow each
    other: by period, time played in it, total and away score.
    """
    total = F.col("awayScore") + F.col("homeScore")
    order = [F.col("period"), (-seconds_left()).alias("played"), total.alias("total")]
    moment = F.struct(*order, F.col("awayScore").alias("away"), F.col("homeScore").alias("home"))
    return play_data.select("game_id", moment.alias("moment")).where("moment.played IS NOT NULL")


def from_the_start(play_data: DataFrame) -> DataFrame:
    """``scored_events`` with a start at 0-0 before the first event of every game."""
    start = "named_struct('period', 0L, 'played', 0D, 'total', 0L, 'away', 0L, 'home', 0L) moment"
    return scored_events(play_data).union(play_data.select("game_id").distinct().selectExpr("game_id", start))


def final_play_scores(play_data: DataFrame) -> DataFrame:
    """(game_id, home, away): the running score at the last event of every game."""
    last = scored_events(play_data).groupBy("game_id").agg(F.max("moment").alias("last"))
    return last.select("game_id", "last.home", "last.away")


def period_scoring(play_data: DataFrame) -> DataFrame:
    """Points each side scored in each period of each game.

    A period's score is that of its last event, so a stray score midway
    changes nothing. Events are first reduced to one row per (game, period)
    with partial aggregation; the window that subtracts the previous period's
    score then sees at most a handful of rows per game.
    """
    events = scored_events(play_data)
    ends = events.groupBy("game_id", F.col("moment.period").alias("period")).agg(F.max("moment").alias("end"))
    before = Window.partitionBy("game_id").orderBy("period")
    points = [(F.col(f"end.{side}") - F.lag(f"end.{side}", 1, 0).over(before)).alias(f"{side}_points") for side in ("home", "away")]
    return ends.select("game_id", "period", *points)


def play_scoring_runs(play_data: DataFrame) -> DataFrame:
    """The longest scoring run of each game: the most points of one side while the other had none.

    A run goes on from event to event, across periods too, while the side's
    score does not fall and the other side's does not change. Of runs with as
    many points the earliest counts. A game without a run has 0 points and no
    side. Events are shuffled and sorted once, as numbers; each then knows the
    place and score at which the runs up to it began.
    """
    played = -seconds_left()
    # Events without a readable clock become further starts at 0-0, ahead of all others.
    fields = {"period": F.col("period"), "total": F.col("awayScore") + F.col("homeScore")}
    scores = {"away": F.col("awayScore"), "home": F.col("homeScore")}
    events = play_data.select(
        "game_id",
        played.alias("played"),
        *[F.when(played.isNotNull(), c).alias(n) for n, c in fields.items()],
        *[F.when(played.isNotNull(), c).otherwise(0).alias(n) for n, c in scores.items()],
    )
    order = Window.partitionBy("game_id").orderBy("period", "played", "total", "away")
    last = [F.lag(side, 1, 0).over(order).alias(f"last_{side}") for side in scores]
    placed = events.select("*", *last, F.row_number().over(order).alias("place"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    began = {}
    for side, other in (("home", "away"), ("away", "home")):
        ends = (F.col(other) != F.col(f"last_{other}")) | (F.col(side) < F.col(f"last_{side}"))
        for c in ("place", *scores):
            began[f"{side}_run_{c}"] = F.coalesce(F.last(F.when(ends, F.col(c)), ignorenulls=True).over(so_far), F.lit(0))
    runs = [
        F.struct(
            (F.col(side) - F.col(f"{side}_run_{side}")).alias("points"),
            (-F.col(f"{side}_run_place")).alias("early"),
            F.lit(side).alias("side"),
            *[F.col(f"{side}_run_{s}").alias(f"{s}_before") for s in scores],
            *[F.col(s).alias(f"{s}_after") for s in scores],
        )
        for side in scores
    ]
    best = placed.select("game_id", *scores, *[c.alias(n) for n, c in began.items()]).groupBy("game_id").agg(F.max(F.greatest(*runs)).alias("run"))
    found = F.col("run.points") > 0
    ends = [f"{side}_{when}" for when in ("before", "after") for side in scores]
    return best.select("game_id", F.when(found, F.col("run.side")).alias("side"), "run.points", *[F.when(found, F.col(f"run.{c}")).alias(c) for c in ends])


def win_chance_by_lead(play_data: DataFrame, games: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """How often the home side won from each lead with each number of whole minutes left.

    Every game with play-by-play and two different final scores counts once a
    minute, with its score at that moment of regular time. Events are reduced
    to the last of each minute; its score then stands until the next one's.
    """
    whole = PERIODS * PERIOD_MINUTES
    left = (PERIODS - F.col("moment.period")) * PERIOD_MINUTES * 60 - F.col("moment.played")
    minute = F.when(F.col("moment.period") == 0, whole).otherwise(F.least(F.floor(left / 60), F.lit(whole))).cast("int")
    regular = from_the_start(play_data).where(F.col("moment.period") <= PERIODS)
    scores = regular.groupBy("game_id", minute.alias("minute")).agg(F.max("moment").alias("moment"))
    later = F.lead("minute", 1, -1).over(Window.partitionBy("game_id").orderBy(F.desc("minute")))
    spans = scores.select("game_id", (F.col("moment.home") - F.col("moment.away")).alias("lead"), F.least("minute", F.lit(whole - 1)).alias("high"), (later + 1).alias("low"))
    each = spans.where("low <= high").select("game_id", "lead", F.explode(F.sequence("low", "high")).alias("minutes_left"))
    decided = games.where("pointsHome != pointsAway").selectExpr("game_id", "pointsHome > pointsAway home_won")
    known = each.join(sized(decided, broadcast_limit), "game_id")
    counts = known.groupBy("minutes_left", "lead").agg(F.count(F.lit(1)).alias("games"), F.count_if("home_won").alias("home_wins"))
    return counts.withColumn("home_share", F.col("home_wins") / F.col("games"))


PERIOD_SCORING_SQL = """
SELECT game_id, period,
       home_score - lag(home_score, 1, 0) OVER (PARTITION BY game_id ORDER BY period) AS home_points,
       away_score - lag(away_score, 1, 0) OVER (PARTITION BY game_id ORDER BY period) AS away_points
FROM (
  SELECT game_id, period, homeScore AS home_score, awayScore AS away_score
  FROM play_data WHERE regexp_matches(clock, '^[0-9]+:[0-9]{2}([.][0-9]+)?$')
  QUALIFY row_number() OVER (
    PARTITION BY game_id, period
    ORDER BY 60 * CAST(split_part(clock, ':', 1) AS DOUBLE) + CAST(split_part(clock, ':', 2) AS DOUBLE),
             awayScore + homeScore DESC, awayScore DESC
  ) = 1
)
"""
