"""Shared plumbing of the batch jobs: inputs, output folders, size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.sources import tables

# Largest dimension (row count) that is ever broadcast. Dimension tables here are
# champion catalogs and meta tables: hundreds to a few thousand rows.
BROADCAST_MAX_ROWS = 200_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``; a machine-local temporary folder would
    not survive the loss of the executor that wrote it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Point reliable checkpoints at ``spark.checkpoint.dir`` when it is set but not yet applied."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/draftwise/{job}-{uuid.uuid4().hex}"


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Hint ``df`` for broadcast only if its row count is within ``max_rows``.

    Meant for stored dimension tables, whose count comes from file metadata.
    Returns the (possibly hinted) frame and whether it was hinted; beyond the
    bound the caller's join falls back to a shuffle join.
    """
    small = df.count() <= max_rows
    return (F.broadcast(df) if small else df), small


class Inputs:
    """Readers for the tables of one data folder, each with its explicit schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        use_shared_checkpoints(spark)

    def path(self, name: str) -> str:
        return tables.table_path(self.data_dir, name)

    def records(self, fields: list[str] | None = None, info_fields: tuple[str, ...] = ("gameVersion",)) -> DataFrame:
        return tables.read_match_records(self.spark, self.path("match_records"), fields, info_fields)

    def index(self) -> DataFrame:
        return tables.read_match_index(self.spark, self.path("match_index"))

    def accounts(self) -> DataFrame:
        return tables.read_accounts(self.spark, self.path("account_ids"))

    def requests(self) -> DataFrame:
        return tables.read_requests(self.spark, self.path("recommendation_requests"))

    def served(self) -> DataFrame:
        return tables.read_served(self.spark, self.path("served_recommendations"))

    def feed(self) -> DataFrame:
        return tables.read_champion_feed(self.spark, self.path("champion_feed"))

    def lanes(self) -> DataFrame:
        return tables.read_lane_lists(self.spark, self.path("lane_lists"))

    def champions(self, hint: bool = True) -> DataFrame:
        df = tables.read_champions(self.spark, self.path("champion_attrs"))
        return checked_broadcast(df)[0] if hint else df
