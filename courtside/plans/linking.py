"""Checks and links across the tables of a load."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.columns import lenient_cast
from courtside.operators.joins import DEFAULT_BROADCAST_LIMIT, semi_or_anti, sized
from courtside.operators.materialize import materialize
from courtside.plans.form import TOTALS
from courtside.plans.game_flow import final_play_scores


def plain_name(name: Column) -> Column:
    """A name without '*' and outer spaces, in lower case and composed Unicode form."""

    def plain(names: pd.Series) -> pd.Series:
        return names.map(lambda n: unicodedata.normalize("NFC", n.replace("*", "").strip(" ").lower()), na_action="ignore")

    return F.pandas_udf(plain, "string")(name)


def names_by_season(boxscore: DataFrame, games: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """(player, season, rows): the plain names of box scores in each season, null where the game is unknown.

    Rows are counted per name and season before names are made alike, so names
    are handled once each and not once a row.
    """
    seasons = games.select("game_id", F.col("seasonStartYear").alias("season"))
    per_game = boxscore.groupBy("game_id", "playerName").agg(F.count(F.lit(1)).alias("rows"))
    seen = per_game.join(sized(seasons, broadcast_limit), "game_id", "left").groupBy("playerName", "season").agg(F.sum("rows").alias("rows"))
    return seen.groupBy(plain_name(F.col("playerName")).alias("player"), "season").agg(F.sum("rows").alias("rows"))


def link_player_biographies(boxscore: DataFrame, games: DataFrame, player_info: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Which biography each box-score name means in each season, and how many fit.

    A biography fits if it has the name and its career covers the season's end
    year.
    """
    named = names_by_season(boxscore, games, broadcast_limit)
    bios = player_info.select("playerName", "From", "To", "birthDate").distinct()
    bios = bios.select(plain_name(F.col("playerName")).alias("name"), F.struct("From", "To", "birthDate").alias("bio")).distinct()
    end = F.col("season") + 1
    fits = (F.col("player") == F.col("name")) & (F.col("bio.From") <= end) & (end <= F.col("bio.To"))
    linked = named.join(sized(bios, broadcast_limit), fits, "left")
    found = linked.groupBy("player", "season").agg(F.first("rows").alias("rows"), F.count("name").alias("candidates"), F.min("bio").alias("bio"))
    only = {"career_start": "bio.From", "career_end": "bio.To", "birth_date": "bio.birthDate"}
    return found.select("player", "season", "rows", "candidates", *[F.when(F.col("candidates") == 1, F.col(c)).alias(n) for n, c in only.items()])


def shortened(name: Column) -> Column:
    """``name`` and all texts that it gives with one character left out.

    Two names one edit apart have such a text in common, so an equi-join finds
    them, and only few others.
    """
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), without))


def names_one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """(player, name): the distinct ``player`` of ``left`` and ``name`` of ``right`` that one inserted, removed or replaced character sets apart."""
    ends = [df.select(c, F.explode(shortened(F.col(c))).alias("_text")) for df, c in ((left, "player"), (right, "name"))]
    met = ends[0].join(ends[1].hint("shuffle_merge"), "_text").select("player", "name").distinct()
    return met.where(F.levenshtein("player", "name") == 1)


def repair_player_names(boxscore: DataFrame, games: DataFrame, player_info: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """For each box-score name and season without any biography of that name, the name it is most likely to mean.

    ``candidates`` counts the names one edit away with a biography whose career
    covers the season. ``suggestion`` is that name if there is only one.
    """
    named = names_by_season(boxscore, games, broadcast_limit)
    careers = materialize(player_info.select("playerName", "From", "To").distinct().select(plain_name(F.col("playerName")).alias("name"), "From", "To").distinct())
    names = careers.select("name").distinct()
    unknown = materialize(semi_or_anti(named, names.withColumnRenamed("name", "player"), "player", "left_anti", broadcast_limit))
    near = names_one_edit_apart(unknown.select("player").distinct(), names).join(careers.hint("shuffle_merge"), "name")
    end = F.col("season") + 1
    fits = unknown.select("player", "season").join(near.hint("shuffle_merge"), "player").where((F.col("From") <= end) & (end <= F.col("To")))
    found = fits.groupBy("player", "season").agg(F.count_distinct("name").alias("candidates"), F.min("name").alias("name"))
    # A name without a known season fits nothing, so it need not meet another null here.
    joined = unknown.join(found.hint("shuffle_merge"), ["player", "season"], "left")
    return joined.select(
        "player", "season", "rows", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(F.col("candidates") == 1, F.col("name")).alias("suggestion")
    )


def reconcile_game_scores(games: DataFrame, boxscore: DataFrame, play_data: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Per game and side the final score beside those of box scores and play-by-play, and whether they agree.

    Repeated box-score rows count once. Box scores and plays shrink to a row
    per game and side before they meet the games.
    """
    points = lenient_cast(boxscore, "PTS", "int")
    is_total = F.col("playerName") == TOTALS
    scores = boxscore.dropDuplicates().groupBy("game_id", F.trim("teamName").alias("side_team")).agg(
        F.sum(F.when(~is_total, points)).alias("player_points"), F.max(F.when(is_total, points)).cast("bigint").alias("totals_points")
    )
    sides = games.selectExpr(
        "game_id",
        "inline(array(struct('home' side, homeTeam team, pointsHome final_points), struct('away' side, awayTeam team, pointsAway final_points)))",
    ).withColumn("side_team", F.trim("team"))
    plays = final_play_scores(play_data)
    joined = sides.join(sized(scores, broadcast_limit), ["game_id", "side_team"], "left").join(sized(plays, broadcast_limit), "game_id", "left")
    play_points = F.when(F.col("side") == "home", F.col("home")).otherwise(F.col("away")).cast("bigint")
    sources = ["final_points", "player_points", "totals_points", "play_points"]
    known = F.array_compact(F.array(*sources))
    agrees = F.when(F.size(known) >= 2, F.array_min(known) == F.array_max(known))
    return joined.withColumn("play_points", play_points).select("game_id", "side", "team", *sources, agrees.alias("agrees"))
