"""Player and calendar activity over the match deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftwise.functions import kda_ratio
from draftwise.operators.participants import (
    among_slots,
    first_entries,
    key_slots,
    newest_deliveries,
    participant_array,
    participant_entries,
    usable_by_repetition,
)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))


def player_activity(records: DataFrame) -> DataFrame:
    """Per player: distinct matches and champions, first and last match time.

    A match that was delivered once counts where it is read, at the player's first
    entry; only those delivered again are compared with each other. So what is
    shuffled are sums for each player and champion.
    """
    once, again = usable_by_repetition(records, "puuid")
    fields, keep = ["puuid", "championName"], ("match_id", "match_ts")
    slots = F.transform("info.participants.puuid", lambda puuid: F.array_position("info.participants.puuid", puuid))
    entries = once.select("match_ts", F.posexplode(F.arrays_zip(participant_array(fields).alias("p"), slots.alias("first"))).alias("slot", "e")).select(
        "e.p.puuid", F.col("e.p.championName").alias("champion"), "match_ts", (F.col("e.first") == F.col("slot") + 1).alias("counts")
    )
    copies = Window.partitionBy("puuid", "match_id").orderBy("match_ts")
    repeated = participant_entries(again, fields, keep).where(F.col("puuid").isNotNull()).select(
        "puuid", "champion", "match_ts", (F.row_number().over(copies) == 1).alias("counts")
    )
    return (
        entries.where(F.col("puuid").isNotNull())
        .unionByName(repeated)
        .groupBy("puuid", "champion")
        .agg(F.count_if("counts").alias("matches"), F.min("match_ts").alias("first_match"), F.max("match_ts").alias("last_match"))
        .groupBy("puuid")
        .agg(
            F.sum("matches").alias("matches"),
            F.count("champion").alias("champions"),
            F.min("first_match").alias("first_match"),
            F.max("last_match").alias("last_match"),
        )
    )


PLAYER_CHAMPION_FIELDS = ["puuid", "championName", "win", "kills", "deaths", "assists"]


def player_champion_stats(records: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Per (player, champion) over each match once: games, wins and mean KDA.

    ``of`` (puuid) names the players to count for, where not all are wanted; a few others may be left in.

    Entries are sent in order of players, whose long ids then take little room,
    and all rows of a player stay together for the steps that follow.
    """
    newest = newest_deliveries(records, PLAYER_CHAMPION_FIELDS)
    first = first_entries(F.col("participants"), F.col("participants.puuid"))
    entries = newest.select(F.explode(first).alias("e")).select(F.col("e.entry").alias("p")).where(F.col("p.championName").isNotNull())
    if of is not None:
        entries = among_slots(entries, "p.puuid", key_slots(of, "puuid"))
    played = entries.select("p.puuid", F.col("p.championName").alias("champion"), "p.win", "p.kills", "p.deaths", "p.assists")
    return played.sortWithinPartitions("puuid").repartition("puuid").groupBy("puuid", "champion").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("win").alias("wins"),
        F.avg(kda_ratio("kills", "deaths", "assists")).alias("avg_kda"),
    )


def daily_match_volume(records: DataFrame) -> DataFrame:
    """Per UTC day of play: distinct matches, and distinct players over all deliveries of those matches.

    A match whose deliveries name several days counts on each of them, with all its players.
    """
    players = F.array_distinct(F.flatten(F.collect_set(F.coalesce(F.transform("info.participants", lambda p: p["puuid"]), F.array()))))
    matches = records.groupBy("match_id").agg(F.collect_set(utc_day("match_ts")).alias("days"), players.alias("players"))
    by_day = matches.select(F.explode("days").alias("day"), "players")
    seen = by_day.select("day", F.explode("players").alias("puuid")).groupBy("day").agg(F.countDistinct("puuid").alias("players"))
    return (
        by_day.groupBy("day")
        .agg(F.count(F.lit(1)).alias("matches"))
        .join(seen, "day", "left")
        .select("day", "matches", F.coalesce("players", F.lit(0).cast("bigint")).alias("players"))
    )


def ingestion_lag(records: DataFrame) -> DataFrame:
    """Per UTC day of play: deliveries within an hour, within a day, later, and the largest lag."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("match_ts")
    rows = records.select(utc_day("match_ts").alias("day"), lag.alias("lag"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("lag") <= F.lit(_MICROS_PER_HOUR)).alias("within_1h"),
        F.count_if(F.col("lag") <= F.lit(24 * _MICROS_PER_HOUR)).alias("within_1d"),
        F.count_if(F.col("lag") > F.lit(24 * _MICROS_PER_HOUR)).alias("later"),
        (F.max("lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )
