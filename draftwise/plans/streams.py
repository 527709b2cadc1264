"""Streaming jobs over a table folder: the match records table is the delivery stream.

The table may be one file or a folder of files. ``root`` is where a job keeps its
tables and its checkpoint: run again with the same root, it goes on where it
stopped. Without a root each run starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise.operators.meta import META_FIELDS
from draftwise.plans.common import run_folder
from draftwise.plans.store import TableStore
from draftwise.streaming import history, meta, volume
from draftwise.streaming.source import match_stream

# Files of one micro-batch.
FILES_PER_BATCH = 1000


def _records(spark: SparkSession, data_dir: str, fields: list[str], files_per_batch: int) -> DataFrame:
    return match_stream(spark, f"{data_dir}/match_records*.parquet", fields, max_files_per_trigger=files_per_batch)


def stream_meta(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Meta table maintained by a restartable streaming aggregate."""
    root = root or run_folder(spark, "stream_meta")
    stream = _records(spark, data_dir, META_FIELDS, files_per_batch)
    return meta.stream_meta(stream, TableStore(spark, f"{root}/tables"), f"{root}/checkpoint")


def stream_daily_volume(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Matches and newest-delivery entries per UTC day, corrected for late deliveries."""
    root = root or run_folder(spark, "stream_daily_volume")
    stream = _records(spark, data_dir, ["puuid"], files_per_batch)
    return volume.stream_daily_volume(stream, TableStore(spark, f"{root}/tables"), f"{root}/checkpoint")


def stream_recent_history(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Every player's 50 newest matches as history rows, from the delivery stream alone."""
    root = root or run_folder(spark, "stream_recent_history")
    stream = _records(spark, data_dir, history.ENTRY_FIELDS, files_per_batch)
    return history.stream_recent_history(stream, f"{root}/tables", f"{root}/checkpoint")
