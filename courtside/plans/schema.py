"""Column layouts of the raw lake tables and of the cleaned tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# The six tables of a monthly load, as their CSV files are named.
LAKE_TABLES = ("boxscore", "coaches", "games", "play_data", "player_info", "salaries")

# Tables landed with every column as text; the cleaning jobs parse them.
TEXT_TABLES = ("boxscore", "player_info")

# MP texts of box-score rows for players who did not play; matched exactly.
STATUS_VALUES = ("Did Not Dress", "Player Suspended", "Did Not Play", "Not With Team")

# The seven counting stats carried into the fact table.
STAT_COLUMNS = ("FG", "FGA", "FG3", "FG3A", "FT", "FTA", "PTS")

# Header of a raw box-score file, in file order.
BOXSCORE_COLUMNS = (
    "game_id",
    "teamName",
    "playerName",
    "MP",
    "FG",
    "FGA",
    "FG3",
    "FG3A",
    "FT",
    "FTA",
    "ORB",
    "DRB",
    "TRB",
    "AST",
    "STL",
    "BLK",
    "TOV",
    "PF",
    "PTS",
    "PlusMinus",
)

BOXSCORE_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in BOXSCORE_COLUMNS])

FACT_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.IntegerType(), True),
        T.StructField("team", T.StringType(), True),
        T.StructField("player", T.StringType(), True),
        T.StructField("minutes_played", T.DoubleType(), True),
    ]
    + [T.StructField(c, T.IntegerType(), True) for c in STAT_COLUMNS]
)

PLAYER_SCHEMA = T.StructType(
    [
        T.StructField("player", T.StringType(), True),
        T.StructField("career_start", T.IntegerType(), True),
        T.StructField("career_end", T.IntegerType(), True),
        T.StructField("birth_date", T.DateType(), True),
        T.StructField("career_duration", T.IntegerType(), True),
        T.StructField("career_start_age", T.IntegerType(), True),
        T.StructField("career_end_age", T.IntegerType(), True),
    ]
)

PLAYER_ATTRIBUTES = tuple(f.name for f in PLAYER_SCHEMA.fields[1:])

# The wide serving table: player first, then the fact columns, then the
# player attributes.
BOXSTATS_COLUMNS = (
    "player",
    "game_id",
    "team",
    "minutes_played",
    *STAT_COLUMNS,
    *PLAYER_ATTRIBUTES,
)

BOXSTATS_SCHEMA = T.StructType(
    [FACT_SCHEMA["player"]]
    + [f for f in FACT_SCHEMA.fields if f.name != "player"]
    + list(PLAYER_SCHEMA.fields[1:])
)


# Declared layouts of the four tables landed with types. Passing them to the
# landing job skips schema inference, which costs a full extra read of each
# file; the header names are still checked against them.
TYPED_TABLE_DDL = {
    "games": (
        "game_id BIGINT, seasonStartYear BIGINT, awayTeam STRING, pointsAway BIGINT, "
        "homeTeam STRING, pointsHome BIGINT, attendance BIGINT, notes STRING, startET STRING, "
        "datetime TIMESTAMP, isRegular BIGINT"
    ),
    "coaches": "game_id BIGINT, teamName STRING, coachName STRING, coachType STRING",
    "play_data": (
        "game_id BIGINT, period BIGINT, clock STRING, team STRING, playerName STRING, "
        "eventType STRING, description STRING, awayScore BIGINT, homeScore BIGINT"
    ),
    "salaries": "playerName STRING, seasonStartYear BIGINT, salary STRING, inflationAdjSalary STRING",
}
