"""The meta table kept up to date from the delivery stream.

The state is one row per (champion, role) with running sums, held by Spark's
state store; each micro-batch publishes the groups above the support threshold.
Counts only grow, so a group never drops below the threshold once above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise import schemas
from draftwise.functions import win_flag
from draftwise.operators.meta import meta_rows
from draftwise.plans.store import TableStore
from draftwise.streaming.source import batch_version, run_to_end


def running_meta(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of wins, entries and games per (champion, role)."""
    return meta_rows(stream).groupBy("champion", "role").agg(
        F.sum(win_flag("win")).alias("wins"),
        F.count(F.lit(1)).alias("entries"),
        F.count("champion").alias("games"),
    )


def publish_meta(store: TableStore, min_games: int = 100):
    def publish(batch: DataFrame, batch_id: int) -> None:
        meta = batch.where(F.col("games") > F.lit(min_games)).select(
            "champion", "role", (F.col("wins") / F.col("entries")).alias("win_rate"), "games"
        )
        version = batch_version(batch_id)
        store.write("meta", meta.repartition(1), version)
        store.publish(version, ["meta"], seq=batch_id)

    return publish


def stream_meta(stream: DataFrame, store: TableStore, checkpoint: str, min_games: int = 100) -> DataFrame:
    """Run the stream to its current end and return the published meta table."""
    writer = running_meta(stream).writeStream.outputMode("complete").foreachBatch(publish_meta(store, min_games))
    run_to_end(writer, checkpoint)
    return store.read("meta", schemas.META)
