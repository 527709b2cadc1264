"""Activity and estimate jobs over the match deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise.operators import activity as act
from draftwise.operators import approx
from draftwise.operators.activity import PLAYER_CHAMPION_FIELDS
from draftwise.operators.meta import META_FIELDS
from draftwise.plans.common import Inputs


def player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: distinct matches and champions, first and last match time."""
    return act.player_activity(Inputs(spark, data_dir).records(["puuid", "championName"], ()))


def player_champion_stats(spark: SparkSession, data_dir: str, of: DataFrame | None = None) -> DataFrame:
    """Per (player, champion): games, wins and mean KDA over each match once."""
    return act.player_champion_stats(Inputs(spark, data_dir).records(PLAYER_CHAMPION_FIELDS, ()), of)


def daily_match_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct matches and players per UTC day of play."""
    return act.daily_match_volume(Inputs(spark, data_dir).records(["puuid"], ()))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of play: deliveries by lag after game start, and the largest lag."""
    return act.ingestion_lag(Inputs(spark, data_dir).records(["puuid"], ()))


def approx_players_per_champion_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players per (champion, role), HyperLogLog++."""
    records = Inputs(spark, data_dir).records(["puuid", "championName", "individualPosition"], ())
    return approx.approx_players_per_champion_role(records)


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of KDA, damage and gold per (champion, role)."""
    fields = ["championName", "individualPosition", "kills", "deaths", "assists",
              "totalDamageDealtToChampions", "goldEarned"]
    return approx.approx_stat_quantiles(Inputs(spark, data_dir).records(fields, ()))


def sampled_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rates per (champion, role) from a 10% sample of matches, with standard errors."""
    return approx.sampled_meta(Inputs(spark, data_dir).records(META_FIELDS, ()))
