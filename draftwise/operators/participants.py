"""Participant entries of match deliveries, and per-delivery checks.

A match record holds an array of participant structs. Every operator here turns
that array into rows (or inspects it) without a shuffle: entries keep their
delivery's columns, and "first entry of a player in a delivery" is decided inside
the array with ``array_position``, so exact-copy deliveries stay separate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftwise import schemas
from draftwise.functions import kda as kda_fn

ALL_FIELDS = [raw for raw, _, _ in schemas.PARTICIPANT_FIELDS]


def participant_array(fields: Sequence[str]) -> Column:
    """The participants array restricted to ``fields``, built from per-field arrays.

    ``info.participants.<field>`` extracts one leaf as an array, which Parquet
    nested pruning honours; zipping the leaves back gives an array of narrow
    structs in the original order.
    """
    return F.arrays_zip(*[F.col(f"info.participants.{raw}").alias(raw) for raw in fields])


def usable(records: DataFrame) -> DataFrame:
    """Deliveries with info and a non-empty participants array."""
    return records.where(F.size("info.participants") > 0)


def participant_entries(
    records: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    keep: Sequence[str] = ("match_id", "match_ts", "ingested_at"),
    game_version: bool = False,
    first_only: bool = False,
) -> DataFrame:
    """One row per participant entry, with flat column names and 0-based ``slot``.

    NULL info and NULL or empty arrays give no rows. With ``first_only`` only the
    lowest-slot entry of each non-NULL puuid in each delivery is kept.
    """
    fields = list(fields)
    if first_only and "puuid" not in fields:
        fields = ["puuid", *fields]
    cols: list[Column] = [F.col(c) for c in keep]
    if game_version:
        cols.append(F.col("info.gameVersion").alias("game_version"))
    if first_only:
        cols.append(F.col("info.participants.puuid").alias("_ids"))
    exploded = records.select(*cols, F.posexplode(participant_array(fields)).alias("slot", "p"))
    out = [F.col(c) for c in keep]
    if game_version:
        out.append(F.col("game_version"))
    out.append(F.col("slot").cast("int").alias("slot"))
    out += [F.col(f"p.{raw}").alias(schemas.RAW_TO_FLAT[raw]) for raw in fields]
    if first_only:
        exploded = exploded.where(
            F.col("p.puuid").isNotNull()
            & (F.array_position(F.col("_ids"), F.col("p.puuid")) == F.col("slot") + 1)
        )
    return exploded.select(*out)


def participants_flat(records: DataFrame) -> DataFrame:
    """Every entry of every delivery, copies included, with all participant fields."""
    return participant_entries(records, ALL_FIELDS, game_version=True).select(
        "match_id",
        "match_ts",
        "ingested_at",
        "game_version",
        "slot",
        *[flat for _, flat, _ in schemas.PARTICIPANT_FIELDS if flat != "champion_id"],
    )


def first_participant(records: DataFrame) -> DataFrame:
    """Per delivery and non-NULL puuid, only the lowest-slot entry."""
    return participant_entries(
        records,
        ["puuid", "championName", "teamPosition", "win"],
        keep=("match_id", "ingested_at"),
        first_only=True,
    ).select("match_id", "ingested_at", "puuid", "slot", "champion", "team_position", "win")


def match_rejects(records: DataFrame) -> DataFrame:
    """Deliveries that cannot be used: no info, or no participants."""
    reason = F.when(F.col("info").isNull(), F.lit("no_info")).when(
        F.coalesce(F.size("info.participants"), F.lit(0)) <= 0, F.lit("no_participants")
    )
    return records.select("match_id", "ingested_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def kda_values(records: DataFrame) -> DataFrame:
    """Rounded KDA of every entry, as a history row shows it."""
    entries = participant_entries(
        records, ["puuid", "kills", "deaths", "assists"], keep=("match_id", "ingested_at")
    )
    return entries.select(
        "match_id", "ingested_at", "slot", "puuid", kda_fn("kills", "deaths", "assists").alias("kda")
    )


def duplicate_participants(records: DataFrame) -> DataFrame:
    """Deliveries in which one puuid takes two or more slots.

    The count is taken inside each delivery's puuid array, so every delivery row,
    exact copies included, is checked on its own without a shuffle.
    """
    ids = F.col("info.participants.puuid")
    firsts = records.select(
        "match_id",
        "ingested_at",
        ids.alias("_ids"),
        F.posexplode(ids).alias("slot", "puuid"),
    ).where(
        F.col("puuid").isNotNull()
        & (F.array_position(F.col("_ids"), F.col("puuid")) == F.col("slot") + 1)
    )
    occurrences = F.size(F.filter(F.col("_ids"), lambda x: x == F.col("puuid")))
    return firsts.select(
        "match_id",
        "ingested_at",
        "puuid",
        occurrences.cast("int").alias("occurrences"),
        F.col("slot").cast("int").alias("first_slot"),
    ).where(F.col("occurrences") >= 2)


def match_outcome_check(records: DataFrame) -> DataFrame:
    """Per delivery with participants: how many teams won, and NULL win flags."""
    parts = participant_array(["teamId", "win"])
    winners = F.filter(parts, lambda p: p["win"])
    winning_teams = F.size(
        F.array_distinct(F.filter(F.transform(winners, lambda p: p["teamId"]), lambda t: t.isNotNull()))
    )
    null_wins = F.size(F.filter(parts, lambda p: p["win"].isNull()))
    return (
        usable(records)
        .select(
            "match_id",
            "ingested_at",
            F.size("info.participants").cast("int").alias("entries"),
            winning_teams.cast("int").alias("winning_teams"),
            null_wins.cast("int").alias("null_wins"),
        )
        .withColumn("ok", (F.col("winning_teams") == 1) & (F.col("null_wins") == 0))
    )


def _digest(*cols: Column, salt: int) -> Column:
    # JSON keeps field names, so NULLs in different positions do not collide.
    return F.xxhash64(F.lit(salt), F.to_json(F.struct(*cols)))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Matches delivered more than once, and whether the copies differ in content.

    Content is compared through two independent 64-bit digests of the JSON form
    of ``(match_ts, info)``, so only keys and digests cross the shuffle rather
    than whole deliveries.
    """
    played = F.unix_micros("match_ts").alias("match_us")  # JSON would cut a timestamp to milliseconds
    digests = records.select(
        "match_id",
        "ingested_at",
        _digest(played, F.col("info"), salt=1).alias("d1"),
        _digest(played, F.col("info"), salt=2).alias("d2"),
    )
    return (
        digests.groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("ingested_at").alias("distinct_ingests"),
            ((F.min("d1") != F.max("d1")) | (F.min("d2") != F.max("d2"))).alias("content_differs"),
            F.min("ingested_at").alias("first_ingest"),
            F.max("ingested_at").alias("last_ingest"),
        )
        .where(F.col("deliveries") >= 2)
    )


def match_field_nulls(records: DataFrame) -> DataFrame:
    """Per raw participant field: entries, NULL entries, and empty-string entries."""
    entries = participant_entries(records, ALL_FIELDS, keep=())
    aggs = [F.count(F.lit(1)).alias("entries")]
    for raw, flat, dtype in schemas.PARTICIPANT_FIELDS:
        aggs.append(F.count_if(F.col(flat).isNull()).alias(f"n_{raw}"))
        if dtype.typeName() == "string":
            aggs.append(F.count_if(F.col(flat) == F.lit("")).alias(f"e_{raw}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e_{raw}"))
    totals = entries.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(raw).alias("field"),
                    F.col("entries").alias("entries"),
                    F.col(f"n_{raw}").alias("nulls"),
                    F.col(f"e_{raw}").alias("empties"),
                )
                for raw, _, _ in schemas.PARTICIPANT_FIELDS
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.*")


def role_mismatch_rates(records: DataFrame) -> DataFrame:
    """Per champion, how often individual and team position disagree."""
    entries = participant_entries(
        records, ["championName", "individualPosition", "teamPosition"], keep=()
    ).where(F.col("champion").isNotNull())
    differs = ~F.col("individual_position").eqNullSafe(F.col("team_position"))
    return (
        entries.groupBy("champion")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if(differs).alias("mismatches"))
        .withColumn("rate", F.col("mismatches") / F.col("entries"))
    )


def first_entries(entries: Column, ids: Column) -> Column:
    """(slot, entry) of each player's first one of ``entries``; ``ids`` are their puuids.

    To be exploded: the entries are chosen inside the array, so that no row carries all others along.
    """
    numbered = F.transform(entries, lambda entry, i: F.struct(i.alias("slot"), entry.alias("entry")))
    return F.filter(numbered, lambda e: F.coalesce(F.array_position(ids, e["entry"]["puuid"]) == e["slot"] + 1, F.lit(False)))


# A set of keys that goes to every task holds slots instead of keys: at most so many rows of 64 slots each.
SLOT_ROWS = 1 << 22


def _slot_row(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(SLOT_ROWS))


def _slot_bit(hashed: Column) -> Column:
    # The highest six bits, which have no part in the row.
    return F.shiftrightunsigned(hashed, 58).cast("int")


def among_slots(rows: DataFrame, key: str, slots: DataFrame, how: str = "left_semi", hashed: bool = False) -> DataFrame:
    """The ``rows`` whose ``key`` falls into one of ``slots``, or with ``left_anti`` all others; no shuffle.

    ``hashed`` tells that ``key`` holds the 64-bit hashes of the values.
    """
    value = F.col(key) if hashed else F.xxhash64(key)
    return rows.join(F.broadcast(slots), (_slot_row(value) == F.col("_shared")) & (F.getbit("_taken", _slot_bit(value)) == 1), how)


def key_slots(keys: DataFrame, key: str, hashed: bool = False) -> DataFrame:
    """The slots of all values of ``key``. Other keys may share them, so this only sorts out what can't match."""
    value = F.col(key) if hashed else F.xxhash64(key)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _slot_bit(value))
    return keys.groupBy(_slot_row(value).alias("_shared")).agg(F.bit_or(bit).alias("_taken"))


def by_repetition(records: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``records`` (match_id) in two parts: those of matches that come once, and all others.

    Most matches come once and need no shuffle to find their newest delivery. The
    second part has every match that comes again, and may have a few more.
    ``ids`` has the match ids of ``records``, where they can be read at less cost.
    """
    times = (records if ids is None else ids).groupBy(F.xxhash64("match_id").alias("_id")).count()
    again = key_slots(times.where(F.col("count") > 1), "_id", hashed=True)
    return among_slots(records, "match_id", again, "left_anti"), among_slots(records, "match_id", again)


def usable_by_repetition(records: DataFrame, field: str) -> tuple[DataFrame, DataFrame]:
    """``by_repetition`` of the usable deliveries; ``field`` is any participant field that ``records`` has."""
    return by_repetition(usable(records), records.where(F.size(f"info.participants.{field}") > 0).select("match_id"))


def newest_deliveries(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per match: its usable delivery with the greatest ``ingested_at``.

    Output: ``match_id, match_ts, ingested_at, participants`` where participants
    is the narrow array of ``fields``. Only the deliveries of matches that came
    more than once are compared and cross a shuffle. The choice is an aggregate,
    so copies of a match are combined map-side before it. Two different
    deliveries with the same ``ingested_at`` are ordered by a digest of their
    content, so a recomputed partition always picks the same one.
    """
    once, again = usable_by_repetition(records, fields[0])
    parts = participant_array(fields)
    payload = F.struct(
        F.col("match_ts").alias("match_ts"),
        F.col("ingested_at").alias("ingested_at"),
        parts.alias("participants"),
    )
    order = F.struct(F.col("ingested_at"), F.xxhash64(parts))
    newest = (
        again.groupBy("match_id")
        .agg(F.max_by(payload, order).alias("d"))
        .select("match_id", "d.match_ts", "d.ingested_at", "d.participants")
    )
    return once.select("match_id", "match_ts", "ingested_at", parts.alias("participants")).unionByName(newest)


def explode_participants(deliveries: DataFrame, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows of the ``participants`` array of ``newest_deliveries`` output."""
    exploded = deliveries.select(*keep, F.posexplode("participants").alias("slot", "p"))
    return exploded.select(
        *keep,
        F.col("slot").cast("int").alias("slot"),
        *[F.col(f"p.{raw}").alias(schemas.RAW_TO_FLAT[raw]) for raw in fields],
    )
