"""Per-player averages kept right while games stream in and later deliveries correct them.

The stream knows of each game the number of its latest delivery and what that
delivery adds to each player's totals. When a later delivery brings the game
again, its earlier totals are taken back. One state holds the games of a short
range of ids, so that Python is called once for many games. What leaves the
state are signed changes, which are added to the stored totals of the players
they touch.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courtside.operators.columns import lenient_cast
from courtside.plans.schema import STATUS_VALUES

#: How many values a sum is made of is kept too: a sum of none is NULL.
TOTALS = ("rows", "games", "points", "made_values", "made", "attempted_values", "attempted")
ROW = ["game", "delivery", "player"]
#: Games whose ids differ in no more than so many low bits share a state.
RANGE_BITS = 10
CHANGES = "player string, " + ", ".join(f"{c} long" for c in TOTALS)
STORED = f"{CHANGES}, whole boolean, batch long"
#: So many batches after each other hold only the players they touch; then one holds all.
BATCHES_PER_COPY = 50


def delivered_rows(boxscore: DataFrame) -> DataFrame:
    """(games_range, game, delivery, player, then what a row adds to ``TOTALS``) for every row of ``boxscore``.

    ``games_range`` numbers a range of game ids and ``game`` the place in it. Rows of
    players who did not play add nothing. They stay, because their delivery
    still replaces earlier ones of the game.
    """
    played = F.coalesce(~F.col("MP").isin(*STATUS_VALUES), F.lit(False))
    game_id = F.col("game_id").try_cast("bigint")
    place = F.coalesce(game_id.bitwiseAND(F.lit((1 << RANGE_BITS) - 1)), F.lit(0))
    columns = [F.shiftright(game_id, RANGE_BITS).alias("games_range"), place.alias("game"), F.col("delivery").cast("long").alias("delivery"), F.col("playerName").alias("player")]
    adds = [F.lit(1)]
    for stat in ("PTS", "FG3", "FG3A"):
        value = lenient_cast(boxscore, stat, "int")
        adds += [value.isNotNull().cast("int"), F.coalesce(value, F.lit(0))]
    return boxscore.select(*columns, *[F.when(played, a).otherwise(0).cast("long").alias(n) for a, n in zip(adds, TOTALS, strict=True)])


def _packed(rows: pd.DataFrame) -> bytes:
    packed = BytesIO()
    rows.to_feather(packed, compression="zstd")
    return packed.getvalue()


def correct_games(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take the new rows of a range of games into its state and give the changes to the players' totals.

    Rows of an earlier delivery than the latest known one are too late to count.
    """
    rows = pd.concat(list(frames))[[*ROW, *TOTALS]]
    old = pd.read_feather(BytesIO(state.get[0])) if state.exists else rows[:0]
    known = pd.concat([old, rows])
    latest = known[known["delivery"] == known.groupby("game")["delivery"].transform("max")]
    new = latest.groupby(ROW, dropna=False, as_index=False, sort=False)[list(TOTALS)].sum()
    state.update((_packed(new),))
    taken_back = old.assign(**{c: -old[c] for c in TOTALS})
    changes = pd.concat([new, taken_back]).groupby("player", dropna=False, as_index=False, sort=False)[list(TOTALS)].sum()
    yield changes[(changes[list(TOTALS)] != 0).any(axis=1)]


def current_totals(spark: SparkSession, totals_dir: str, before: int | None = None) -> DataFrame:
    """(player, then ``TOTALS``): the totals stored by all batches, or by those ahead of batch ``before``."""
    try:
        stored = spark.read.schema(STORED).parquet(totals_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CHANGES)
    if before is not None:
        stored = stored.where(F.col("batch") < before)
    first = stored.where("whole").agg(F.max("batch")).first()[0]
    latest = stored.where(F.col("batch") >= (first or 0)).groupBy("player").agg(F.max_by(F.struct(*TOTALS), "batch").alias("totals"))
    return latest.select("player", "totals.*")


def add_changes(changes: DataFrame, batch_id: int, totals_dir: str) -> None:
    """Store the new totals of the players in ``changes``; a batch that runs again stores the same ones again."""
    spark = changes.sparkSession
    sums = [F.sum(c).alias(c) for c in TOTALS]
    # Stored, because what follows reads it twice and would else run the state again.
    new = changes.groupBy("player").agg(*sums).persist()
    before = current_totals(spark, totals_dir, batch_id)
    whole = batch_id % BATCHES_PER_COPY == 0
    if not whole:
        touched = new.select(F.col("player").alias("_player"))
        before = before.join(touched, F.col("player").eqNullSafe(F.col("_player")), "left_semi")
    totals = before.union(new).groupBy("player").agg(*sums)
    totals.withColumn("whole", F.lit(whole)).write.mode("overwrite").parquet(f"{totals_dir.rstrip('/')}/batch={batch_id}")
    new.unpersist()


def stream_game_corrections(stream: DataFrame, totals_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the players' totals in ``totals_dir`` right over streamed box scores with a ``delivery`` number.

    Only the rows of each game's latest delivery count, in whatever order and
    however spread over batches they arrive. Rows without a readable
    ``game_id`` are corrected together.
    """
    games = delivered_rows(stream).groupBy("games_range")
    changes = games.applyInPandasWithState(correct_games, CHANGES, "rows binary", "update", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: add_changes(batch, batch_id, totals_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_averages(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Points per game and three-point accuracy per player from the stored totals."""
    totals = current_totals(spark, totals_dir).where("rows > 0")
    points = F.when(F.col("games") > 0, F.col("points"))
    made, attempted = (F.when(F.col(f"{c}_values") > 0, F.col(c)) for c in ("made", "attempted"))
    return totals.select(
        "player",
        "games",
        points.alias("points"),
        (points / F.nullif("games", F.lit(0))).alias("avg_points"),
        made.alias("made"),
        attempted.alias("attempted"),
        (made / F.nullif(attempted, F.lit(0))).alias("accuracy"),
    )
