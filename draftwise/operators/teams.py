"""Who plays well together: champions on one team, and players with their usual teammates.

Pairs are formed inside a match's own row, so the work grows with the number of
matches and never with the number of matches that two champions or players share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftwise.operators.participants import among_slots, first_entries, key_slots, newest_deliveries

SYNERGY_FIELDS = ["championName", "teamId", "win"]
TEAMMATE_FIELDS = ["puuid", "teamId", "win"]


def _where(entries: Column, test) -> Column:
    return F.filter(entries, lambda e: F.coalesce(test(e), F.lit(False)))


def champion_synergy(records: DataFrame) -> DataFrame:
    """Games and win rate of each two champions on one team, each match and team once.

    A team is all entries of a match with the same team id; it won if any of them did.
    """
    ids = F.array_distinct(F.transform(F.filter("participants", lambda e: e["teamId"].isNotNull()), lambda e: e["teamId"]))
    teams = newest_deliveries(records, SYNERGY_FIELDS).select("participants", F.explode(ids).alias("team"))
    own = _where(F.col("participants"), lambda e: e["teamId"] == F.col("team"))
    names = F.array_sort(F.array_distinct(F.transform(_where(F.col("own"), lambda e: e["championName"] != ""), lambda e: e["championName"])))
    pairs = F.flatten(
        F.transform(
            "names",
            lambda a, i: F.transform(F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )
    return (
        teams.withColumn("own", own)
        .select(names.alias("names"), F.exists("own", lambda e: F.coalesce(e["win"], F.lit(False))).alias("won"))
        .select("won", F.explode(pairs).alias("pair"))
        .groupBy(F.col("pair.a").alias("champion_a"), F.col("pair.b").alias("champion_b"))
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("games"))
    )


def _short(puuid: Column) -> Column:
    """(start, hash): two numbers in place of a long id; ``start`` is in the order of the ids' first seven bytes."""
    first = F.rpad(F.hex(F.substring(puuid, 1, 7)), 14, "0")
    return F.struct(F.conv(first, 16, 10).cast("long").alias("start"), F.xxhash64(puuid).alias("hash"))


def usual_teammates(records: DataFrame, k: int = 5, of: DataFrame | None = None) -> DataFrame:
    """Each player's ``k`` most frequent teammates, with the matches and wins they had together.

    A player counts by the first entry in a match; ties go to the smaller id.
    ``of`` (puuid) names the players to find teammates for, where not all are wanted.

    Every such player of every match is sent to a task with the whole team, so ids
    travel as two numbers. The first one decides ties as far as it can; those
    left open are decided by the ids, which only the candidates get back.
    """
    newest = newest_deliveries(records, TEAMMATE_FIELDS)
    first = F.transform(
        first_entries(F.col("participants"), F.col("participants.puuid")),
        lambda e: F.struct(_short(e["entry"]["puuid"]).alias("id"), e["entry"]["teamId"].alias("team"), e["entry"]["win"].alias("win")),
    )
    mates = _where(F.col("players"), lambda e: (e["team"] == F.col("me.team")) & (e["id"] != F.col("me.id")))
    teams = newest.select(F.explode(F.array(first)).alias("players")).select("players", F.explode("players").alias("me")).select(
        F.col("me.id.start").alias("start"),
        F.col("me.id.hash").alias("hash"),
        F.col("me.win").alias("win"),
        F.transform(mates, lambda e: e["id"]["start"]).alias("starts"),
        F.transform(mates, lambda e: e["id"]["hash"]).alias("hashes"),
    )
    if of is not None:
        teams = among_slots(teams, "hash", key_slots(of, "puuid"), hashed=True)
    together = (
        teams.repartition("start", "hash")
        .select("start", "hash", "win", F.explode(F.arrays_zip("starts", "hashes")).alias("mate"))
        .groupBy("start", "hash", F.col("mate.starts").alias("mate_start"), F.col("mate.hashes").alias("mate_hash"))
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins"))
    )
    order = Window.partitionBy("start", "hash").orderBy(F.desc("games"), "mate_start")
    candidates = together.withColumn("place", F.rank().over(order)).where(F.col("place") <= k)

    players = records.select(F.explode("info.participants.puuid").alias("puuid")).distinct().where("puuid is not null")
    names = players.select("puuid", _short(F.col("puuid")).alias("id")).select("puuid", "id.*")
    mate_names = names.toDF("teammate", "mate_start", "mate_hash")
    if of is not None:
        wanted = of.select("puuid").distinct()
        names = wanted.select("puuid", _short(F.col("puuid")).alias("id")).select("puuid", "id.*")
    named = candidates.join(names, ["start", "hash"]).join(mate_names, ["mate_start", "mate_hash"])
    by_id = Window.partitionBy("puuid").orderBy(F.desc("games"), "teammate")
    ranked = named.withColumn("rank", F.row_number().over(by_id)).where(F.col("rank") <= k)
    return ranked.select("puuid", "rank", "teammate", "games", "wins")


def teammate_champions(teammates: DataFrame, champion_games: DataFrame) -> DataFrame:
    """(puuid, mates): the champions that a player's ``teammates`` (puuid, teammate) play most, one for each teammate.

    ``champion_games`` (puuid, champion, games) tells what players play; ties go to the first name.
    """
    most = champion_games.where("champion is not null").groupBy("puuid").agg(F.min_by("champion", F.struct(-F.col("games"), "champion")).alias("mate"))
    return teammates.select("puuid", "teammate").join(most.withColumnRenamed("puuid", "teammate"), "teammate").groupBy("puuid").agg(F.collect_list("mate").alias("mates"))


def teammate_recommendations(
    candidates: DataFrame, mates: DataFrame, synergy: DataFrame, min_games: int = 100, k: int = 3, broadcast_synergy: bool = True
) -> DataFrame:
    """The ``k`` of each player's ``candidates`` (puuid, champion) that win most with the champions of their teammates.

    ``mates`` comes from ``teammate_champions``, ``synergy`` from
    ``champion_synergy``. A champion's games add up over all teammates and count
    if there are more than ``min_games``.
    """
    both = F.array(F.struct(F.col("champion_a").alias("champion"), F.col("champion_b").alias("mate")), F.struct(F.col("champion_b").alias("champion"), F.col("champion_a").alias("mate")))
    pairs = synergy.select(F.explode(both).alias("pair"), "games", "wins").select("pair.*", "games", "wins")
    # All pairs of a champion in one row: a small table, however many games there were.
    with_champion = pairs.groupBy("champion").agg(F.map_from_entries(F.collect_list(F.struct("mate", F.struct("games", "wins")))).alias("with"))
    with_champion = F.broadcast(with_champion) if broadcast_synergy else with_champion
    total = lambda part: F.aggregate("mates", F.lit(0).cast("long"), lambda sum_, mate: sum_ + F.coalesce(F.col("with")[mate][part], F.lit(0)))
    scored = (
        candidates.select("puuid", "champion").distinct().join(mates, "puuid").join(with_champion, "champion")
        .select("puuid", "champion", total("games").alias("games"), total("wins").alias("wins"))
        .where(F.col("games") > min_games)
        .withColumn("win_rate", F.col("wins") / F.col("games"))
    )
    order = Window.partitionBy("puuid").orderBy(F.desc("win_rate"), F.desc("games"), "champion")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("puuid", "rank", "champion", "games", "wins", "win_rate")
