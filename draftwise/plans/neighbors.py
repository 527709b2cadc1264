"""Nearest-neighbour jobs: similar champions and similar players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.functions import FEATURES, similarity
from draftwise.operators import profile as prof
from draftwise.operators.neighbors import nearest_neighbors
from draftwise.plans.common import Inputs
from draftwise.plans.players import history_frame


def champion_items(champions: DataFrame) -> DataFrame:
    """Champion rows with a unique row key; identical rows stay separate items."""
    cols = ["champion", "lane", "tags", *FEATURES]
    same = Window.partitionBy(*cols).orderBy(*cols)
    numbered = champions.withColumn("_dup", F.row_number().over(same))
    key = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols], F.col("_dup").cast("string"))
    return numbered.withColumn("_item", key)


def champion_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every champion row, the five most similar other rows by attribute distance."""
    items = champion_items(Inputs(spark, data_dir).champions(hint=False))
    found = nearest_neighbors(
        items, "_item", FEATURES, k=k, order=("champion", *FEATURES), width=1.0, extent=16.0
    )
    names = items.select("_item", "champion")
    return found.join(names, "_item").select(
        "champion",
        "rank",
        F.col("neighbor_champion").alias("neighbor"),
        "dist",
        similarity("dist").alias("similarity"),
    )


def similar_players(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every player with a full profile, the five players with the nearest profile."""
    profiles = prof.player_profiles(history_frame(spark, data_dir), Inputs(spark, data_dir).champions())
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    found = nearest_neighbors(profiles.where(complete), "puuid", FEATURES, k=k, width=1.0 / 16, extent=16.0)
    return found.select("puuid", "rank", F.col("neighbor").alias("other"), "dist")
