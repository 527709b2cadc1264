"""Explicit schemas of the input tables and of the stored outputs.

Reading with these schemas avoids schema inference passes and lets the Parquet
reader skip every column, and every nested participant field, that a job does not
need.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Participant fields of a match record as the match feed delivers them, in feed
# order, with the flat column name each one takes in ``participants_flat``.
PARTICIPANT_FIELDS: list[tuple[str, str, object]] = [
    ("puuid", "puuid", StringType()),
    ("riotIdGameName", "player_name", StringType()),
    ("riotIdTagline", "tag_line", StringType()),
    ("championId", "champion_id", IntegerType()),
    ("championName", "champion", StringType()),
    ("individualPosition", "individual_position", StringType()),
    ("teamPosition", "team_position", StringType()),
    ("teamId", "team_id", IntegerType()),
    ("win", "win", BooleanType()),
    ("kills", "kills", IntegerType()),
    ("deaths", "deaths", IntegerType()),
    ("assists", "assists", IntegerType()),
    ("totalDamageDealtToChampions", "damage_dealt", IntegerType()),
    ("totalDamageTaken", "damage_taken", IntegerType()),
    ("goldEarned", "gold", IntegerType()),
    ("visionScore", "vision", IntegerType()),
]

RAW_TO_FLAT = {raw: flat for raw, flat, _ in PARTICIPANT_FIELDS}
FLAT_TO_RAW = {flat: raw for raw, flat, _ in PARTICIPANT_FIELDS}
_FIELD_TYPES = {raw: dtype for raw, _, dtype in PARTICIPANT_FIELDS}

# The eleven fields a history row needs; a NULL in any of them rejects the match.
HISTORY_FIELDS = [
    "riotIdGameName",
    "championName",
    "teamPosition",
    "win",
    "kills",
    "deaths",
    "assists",
    "totalDamageDealtToChampions",
    "totalDamageTaken",
    "goldEarned",
    "visionScore",
]


def participant_struct(fields: list[str] | None = None) -> StructType:
    """Struct type of one participant entry restricted to ``fields`` (raw names)."""
    names = fields if fields is not None else [raw for raw, _, _ in PARTICIPANT_FIELDS]
    return StructType([StructField(raw, _FIELD_TYPES[raw]) for raw in names])


def match_records_schema(
    fields: list[str] | None = None,
    info_fields: tuple[str, ...] = ("gameVersion", "queueId", "gameDuration"),
) -> StructType:
    """Schema of the match-record table, narrowed to the given participant fields."""
    info_types = {"gameVersion": StringType(), "queueId": IntegerType(), "gameDuration": IntegerType()}
    info = StructType(
        [StructField(name, info_types[name]) for name in info_fields]
        + [StructField("participants", ArrayType(participant_struct(fields)))]
    )
    return StructType(
        [
            StructField("match_id", StringType()),
            StructField("match_ts", TimestampType()),
            StructField("ingested_at", TimestampType()),
            StructField("info", info),
        ]
    )


MATCH_INDEX = StructType(
    [
        StructField("puuid", StringType()),
        StructField("match_id", StringType()),
        StructField("match_ts", TimestampType()),
        StructField("listed_at", TimestampType()),
    ]
)

ACCOUNT_IDS = StructType(
    [
        StructField("puuid", StringType()),
        StructField("game_name", StringType()),
        StructField("tag_line", StringType()),
        StructField("region", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

RECOMMENDATION_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("player_id", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

SERVED_RECOMMENDATIONS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("puuid", StringType()),
        StructField("served_at", TimestampType()),
        StructField("rank", IntegerType()),
        StructField("champion", StringType()),
    ]
)

CHAMPION_INFO = StructType(
    [
        StructField("attack", IntegerType()),
        StructField("defense", IntegerType()),
        StructField("magic", IntegerType()),
        StructField("difficulty", IntegerType()),
    ]
)

CHAMPION_FEED = StructType(
    [
        StructField("version", StringType()),
        StructField("version_pos", IntegerType()),
        StructField("entry_pos", IntegerType()),
        StructField("entry_key", StringType()),
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("title", StringType()),
        StructField("blurb", StringType()),
        StructField("tags", ArrayType(StringType())),
        StructField("info", CHAMPION_INFO),
    ]
)

LANE_LISTS = StructType(
    [
        StructField("lane", StringType()),
        StructField("priority", IntegerType()),
        StructField("list_pos", IntegerType()),
        StructField("champion", StringType()),
    ]
)

# The champion table the recommender scores with (also the catalog CSV layout).
CHAMPIONS = StructType(
    [
        StructField("champion", StringType()),
        StructField("lane", StringType()),
        StructField("tags", StringType()),
        StructField("difficulty", IntegerType()),
        StructField("attack", IntegerType()),
        StructField("defense", IntegerType()),
        StructField("magic", IntegerType()),
    ]
)

META = StructType(
    [
        StructField("champion", StringType()),
        StructField("role", StringType()),
        StructField("win_rate", DoubleType()),
        StructField("games", LongType()),
    ]
)

HISTORY = StructType(
    [
        StructField("puuid", StringType()),
        StructField("match_id", StringType()),
        StructField("match_ts", TimestampType()),
        StructField("player_name", StringType()),
        StructField("champion", StringType()),
        StructField("role", StringType()),
        StructField("win", IntegerType()),
        StructField("kills", IntegerType()),
        StructField("deaths", IntegerType()),
        StructField("assists", IntegerType()),
        StructField("kda", DoubleType()),
        StructField("damage_dealt", IntegerType()),
        StructField("damage_taken", IntegerType()),
        StructField("gold", IntegerType()),
        StructField("vision", IntegerType()),
    ]
)

HISTORY_REJECTS = StructType(
    [
        StructField("puuid", StringType()),
        StructField("match_id", StringType()),
        StructField("reason", StringType()),
    ]
)

RECOMMENDATIONS = StructType(
    [
        StructField("puuid", StringType()),
        StructField("rank", IntegerType()),
        StructField("champion", StringType()),
        StructField("role", StringType()),
        StructField("win_rate", DoubleType()),
        StructField("games", LongType()),
        StructField("score", DoubleType()),
    ]
)

ASSET = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("splash", StringType()),
        StructField("icon", StringType()),
    ]
)

# One catalog feed document: {"data": {entry_key: {id, name, title, tags, info}}}.
FEED_ENTRY = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("title", StringType()),
        StructField("tags", ArrayType(StringType())),
        StructField("info", CHAMPION_INFO),
    ]
)
