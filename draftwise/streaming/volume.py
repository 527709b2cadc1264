"""Daily match volume from the delivery stream, corrected as late deliveries arrive.

A bucketed table has one short row for each match: the ingestion time and entry
count of its newest delivery, and every day that a delivery has named. A match
counts on each of its days, with its newest entries. A micro-batch reads the
buckets of its own matches, and adds what changes to the day table before it. A
replayed batch starts from the version before it, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType

from draftwise.operators.activity import utc_day
from draftwise.plans.buckets import BucketStore
from draftwise.plans.store import TableStore
from draftwise.streaming.source import batch_version, previous_version, run_to_end

NEWEST = StructType([StructField("ingested_us", LongType()), StructField("entries", LongType())])
MATCHES = StructType(
    [StructField("match_id", StringType()), StructField("newest", NEWEST), StructField("days", ArrayType(DateType()))]
)
# As written: with what was known of the match before.
UPDATED = StructType([*MATCHES.fields, StructField("before", StructType(MATCHES.fields[1:]))])
DAILY_VOLUME = StructType(
    [StructField("day", DateType()), StructField("matches", LongType()), StructField("entries", LongType())]
)


def delivery_rows(stream: DataFrame) -> DataFrame:
    """Per delivery: match id, UTC day of play, ingestion time and entry count (NULL info is 0)."""
    return stream.select(
        "match_id",
        utc_day("match_ts").alias("day"),
        F.unix_micros("ingested_at").alias("ingested_us"),
        F.coalesce(F.size("info.participants"), F.lit(0)).cast("long").alias("entries"),
    ).withColumn("entries", F.greatest(F.col("entries"), F.lit(0).cast("long")))


def delivered_matches(deliveries: DataFrame) -> DataFrame:
    """``MATCHES`` rows of the matches in ``deliveries``; of equally new ones the delivery with most entries counts."""
    newest = F.max(F.struct("ingested_us", "entries")).alias("newest")
    return deliveries.groupBy("match_id").agg(newest, F.collect_set("day").alias("days"))


def merged_matches(held: DataFrame, found: DataFrame) -> DataFrame:
    """``held`` matches brought up to date with ``found`` ones; ``before`` is what was held of a match, or NULL."""
    rows = held.withColumn("held", F.lit(True)).unionByName(found.withColumn("held", F.lit(False)))
    return rows.groupBy("match_id").agg(
        F.max("newest").alias("newest"),
        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
        F.max(F.when(F.col("held"), F.struct("newest", "days"))).alias("before"),
    )


def day_changes(merged: DataFrame) -> DataFrame:
    """(day, matches, entries) to add for matches on a new day or with a newer delivery."""
    known = F.coalesce(F.array_contains("before.days", F.col("day")), F.lit(False))
    gained = F.col("newest.entries") - F.when(known, F.col("before.newest.entries")).otherwise(0)
    return (
        merged.select("newest", "before", F.explode("days").alias("day"))
        .select("day", F.when(known, 0).otherwise(1).alias("matches"), gained.alias("entries"))
        .groupBy("day")
        .agg(F.sum("matches").alias("matches"), F.sum("entries").alias("entries"))
    )


def publish_volume(store: TableStore, buckets: int = 64):
    matches = BucketStore(store.spark, f"{store.root}/matches", buckets)

    def publish(deliveries: DataFrame, batch_id: int) -> None:
        spark, version, before = deliveries.sparkSession, batch_version(batch_id), previous_version(batch_id)
        found = delivered_matches(deliveries)
        places = matches.places(before)
        if places:
            found = found.checkpoint()
            touched = {r[0] for r in found.select(matches.bucket("match_id")).distinct().collect()}
            merged = merged_matches(matches.read("matches", MATCHES, places, touched), found)
        else:
            touched = set(range(buckets))
            merged = found.withColumn("before", F.lit(None).cast(UPDATED["before"].dataType))
        places = matches.write("matches", merged, "match_id", places, touched, version)
        matches.publish(places, version)

        changes = day_changes(matches.read("matches", UPDATED, places, touched))
        previous = store.read("daily_volume", DAILY_VOLUME, before) if before is not None else spark.createDataFrame([], DAILY_VOLUME)
        volume = previous.unionByName(changes).groupBy("day").agg(F.sum("matches").alias("matches"), F.sum("entries").alias("entries"))
        store.write("daily_volume", volume.where(F.col("matches") > 0).repartition(1), version)
        store.publish(version, ["daily_volume"], seq=batch_id)

    return publish


def stream_daily_volume(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Run the stream to its current end and return the published day table."""
    writer = delivery_rows(stream).writeStream.outputMode("append").foreachBatch(publish_volume(store))
    run_to_end(writer, checkpoint)
    return store.read("daily_volume", DAILY_VOLUME)
