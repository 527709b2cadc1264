"""Lane match-ups and player form: two views for picking and timing recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftwise.operators.participants import newest_deliveries

LANES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")
MATCHUP_FIELDS = ["championName", "teamPosition", "teamId", "win"]


def lane_pairs(records: DataFrame) -> DataFrame:
    """Per match (newest usable delivery) and lane, the two opponents facing each other.

    Entries are grouped by (match, lane), a group of at most a match's size, and
    only lanes with exactly two entries are kept, both with a champion and of
    different teams, so no join and no pairing beyond the lane is needed.
    """
    newest = newest_deliveries(records, MATCHUP_FIELDS)
    entries = newest.select("match_id", F.explode("participants").alias("p")).where(
        F.col("p.teamPosition").isin(*LANES)
    )
    lanes = entries.groupBy("match_id", F.col("p.teamPosition").alias("lane")).agg(
        F.sort_array(F.collect_list(F.struct("p.teamId", "p.championName", "p.win"))).alias("e")
    )
    named = F.forall("e", lambda e: F.coalesce(e["championName"], F.lit("")) != "")
    duel = lanes.where((F.size("e") == 2) & named & (F.col("e")[0]["teamId"] != F.col("e")[1]["teamId"]))
    sides = F.array(
        F.struct(F.col("e")[0].alias("me"), F.col("e")[1].alias("them")),
        F.struct(F.col("e")[1].alias("me"), F.col("e")[0].alias("them")),
    )
    return duel.select("match_id", "lane", F.explode(sides).alias("s")).select(
        "match_id",
        "lane",
        F.col("s.me.championName").alias("champion"),
        F.col("s.them.championName").alias("opponent"),
        F.col("s.me.win").alias("win"),
    )


def counter_picks(records: DataFrame, min_games: int = 10) -> DataFrame:
    """Win rate of each champion against each lane opponent, each match once."""
    pairs = lane_pairs(records)
    return (
        pairs.groupBy("lane", "champion", "opponent")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins"))
        .where(F.col("games") >= F.lit(min_games))
        .withColumn("win_rate", F.col("wins") / F.col("games"))
    )


def player_trend(history: DataFrame, recent: int = 10, by: str = "puuid") -> DataFrame:
    """Win rate and mean KDA of each player's ``recent`` newest history matches against the rest."""
    order = Window.partitionBy(by).orderBy(F.col("match_ts").desc(), F.col("match_id").desc())
    ranked = history.withColumn("_n", F.row_number().over(order))
    is_recent = F.col("_n") <= F.lit(recent)
    stats = ranked.groupBy(by).agg(
        F.count_if(is_recent).alias("recent_games"),
        F.avg(F.when(is_recent, F.col("win"))).alias("recent_win_rate"),
        F.avg(F.when(is_recent, F.col("kda"))).alias("recent_kda"),
        F.count_if(~is_recent).alias("earlier_games"),
        F.avg(F.when(~is_recent, F.col("win"))).alias("earlier_win_rate"),
        F.avg(F.when(~is_recent, F.col("kda"))).alias("earlier_kda"),
    )
    return stats.withColumn("win_rate_change", F.col("recent_win_rate") - F.col("earlier_win_rate"))


def champion_pool(history: DataFrame, by: str = "puuid") -> DataFrame:
    """Breadth of each player's champion pool over the history.

    ``champions`` distinct champions, ``games`` history rows, ``top_champion``
    the most played one (ties by name) and ``top_share`` its share of the games.
    A share near one marks a player who sticks to one champion.
    """
    per_champion = history.groupBy(by, "champion").agg(F.count(F.lit(1)).alias("_g"))
    order = Window.partitionBy(by).orderBy(F.col("_g").desc(), F.col("champion").asc())
    ranked = per_champion.withColumn("_r", F.row_number().over(order))
    return ranked.groupBy(by).agg(
        F.count(F.lit(1)).alias("champions"),
        F.sum("_g").alias("games"),
        F.max_by("champion", F.when(F.col("_r") == 1, F.lit(1)).otherwise(F.lit(0))).alias("top_champion"),
        (F.max("_g") / F.sum("_g")).alias("top_share"),
    )
