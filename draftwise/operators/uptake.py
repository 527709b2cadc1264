"""Whether players follow the recommendations they were shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftwise.operators.activity import utc_day
from draftwise.operators.participants import explode_participants, newest_deliveries

UPTAKE_FIELDS = ["puuid", "championName", "win"]


def served_once(served: DataFrame) -> DataFrame:
    """One row per request, player and champion: first time and best rank."""
    return served.groupBy("request_id", "puuid", "champion").agg(F.min("rank").alias("rank"), F.min("served_at").alias("served_at"))


def player_matches(records: DataFrame) -> DataFrame:
    """(puuid, champion, match_ts, win) of each player's first entry in every match."""
    newest = newest_deliveries(records, UPTAKE_FIELDS).withColumn("ids", F.col("participants.puuid"))
    entries = explode_participants(newest, UPTAKE_FIELDS, ["match_ts", "ids"])
    return entries.where(F.array_position("ids", F.col("puuid")) == F.col("slot") + 1).select("puuid", "champion", "match_ts", "win")


def later_matches(moments: DataFrame, matches: DataFrame, keys: list[str]) -> DataFrame:
    """``moments`` (keys, at) with the number of later ``matches`` (keys, match_ts, win), their wins and the first.

    Nothing is joined match by match. Within a day of a key, one ordered pass
    counts what is later; all later days are added as sums. So a player with very
    many matches and recommendations is spread over the days, and the sums have
    one row a day. Equal moments give one row.
    """
    events = moments.select(*keys, F.col("at"), F.lit(0).alias("n"), F.lit(0).alias("won"), F.lit(None).cast("timestamp").alias("played"))
    played = matches.select(
        *keys, F.col("match_ts").alias("at"), F.lit(1).alias("n"), F.coalesce(F.col("win").cast("int"), F.lit(0)).alias("won"), F.col("match_ts").alias("played")
    )
    both = events.union(played).withColumn("day", utc_day("at"))
    days = both.groupBy(*keys, "day").agg(F.sum("n").alias("n"), F.sum("won").alias("won"), F.min("played").alias("played"))
    later_days = Window.partitionBy(*keys).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    after = days.select(
        *keys,
        "day",
        *[F.sum(c).over(later_days).alias(f"{c}_after") for c in ("n", "won")],
        F.min("played").over(later_days).alias("played_after"),
    )
    same_day = Window.partitionBy(*keys, "day").orderBy(-F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    within = both.select(
        *keys,
        "day",
        "at",
        F.col("played").isNull().alias("asked"),
        *[F.sum(c).over(same_day).alias(f"{c}_within") for c in ("n", "won")],
        F.min("played").over(same_day).alias("played_within"),
    )
    total = lambda c: (F.coalesce(f"{c}_within", F.lit(0)) + F.coalesce(f"{c}_after", F.lit(0))).alias(c)
    return (
        within.where("asked")
        .dropDuplicates([*keys, "at"])
        .join(after, [*keys, "day"])
        .select(*keys, "at", total("n"), total("won"), F.coalesce("played_within", "played_after").alias("first_played_at"))
    )


def recommendation_uptake(served: DataFrame, records: DataFrame) -> DataFrame:
    """Per recommendation: the player's later matches, those with the champion, their wins and the first of them."""
    shown = served_once(served).withColumn("at", F.col("served_at"))
    matches = player_matches(records).join(shown.select("puuid").distinct(), "puuid", "left_semi")
    all_later = later_matches(shown, matches, ["puuid"]).select("puuid", "at", F.col("n").alias("later_matches"))
    with_champion = later_matches(shown, matches, ["puuid", "champion"]).withColumnsRenamed({"n": "games", "won": "wins"})
    return (
        shown.join(all_later, ["puuid", "at"])
        .join(with_champion, ["puuid", "champion", "at"])
        .select("request_id", "puuid", "champion", "rank", "served_at", "later_matches", "games", "wins", "first_played_at")
    )
