"""Each player's newest matches as history rows, kept from the delivery stream.

Bucketed tables keep the work per micro-batch in proportion to the batch:

* **Per match**: which delivery is the newest usable one, and the hashes of its
  players. When a newer one comes, each of its players gets the new entry, and
  those it no longer names lose theirs.
* **Per player**: the newest entries, rejected ones included, since they count
  towards the ``n`` of the history. There is a reserve beyond ``n``, and a floor
  above which nothing is missing.

The first batch holds all entries. A later one cuts those of its own players down
to the reserve, and a log takes what is cut off, along with all changes.

A corrected match can leave a player or move to an earlier time. The next match
then takes its place out of the reserve. Only where the reserve is used up is the
player rebuilt, with the entries in the log. A batch reads and writes the buckets
of its own matches and players, and a replayed batch starts from the version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from draftwise import schemas
from draftwise.operators.history import HISTORY_FLAT, history_rows
from draftwise.operators.participants import first_entries, newest_deliveries
from draftwise.plans.buckets import BucketStore, Places
from draftwise.streaming.source import batch_version, previous_version, run_to_end

ENTRY_FIELDS = ["puuid", *schemas.HISTORY_FIELDS]
_TYPES = {flat: kind for _, flat, kind in schemas.PARTICIPANT_FIELDS}
# ``player`` is the hash of a puuid: players that a match lost are known by it alone.
_KEY = ["player", "match_id"]

# Entries of a player that are held beyond those of the history.
RESERVE = 25

ENTRIES = StructType(
    [
        StructField("puuid", StringType()),
        StructField("match_id", StringType()),
        StructField("match_ts", TimestampType()),
        *[StructField(name, _TYPES[name]) for name in HISTORY_FLAT],
    ]
)
FLOOR = StructType([StructField("match_ts", TimestampType()), StructField("match_id", StringType())])
# ``rank`` counts from the player's newest entry. ``floor`` is NULL where the player has no other entries than those held.
HELD = StructType([*ENTRIES.fields, StructField("rank", IntegerType()), StructField("floor", FLOOR)])
CHANGES = StructType(
    [*ENTRIES.fields, StructField("player", LongType()), StructField("present", BooleanType()), StructField("batch", StringType()), StructField("bucket", StringType())]
)
NEWEST = StructType([StructField("ingested_at", TimestampType()), StructField("digest", LongType())])
MATCHES = StructType([StructField("match_id", StringType()), StructField("newest", NEWEST), StructField("players", ArrayType(LongType()))])


def newest_matches(deliveries: DataFrame) -> DataFrame:
    """(``MATCHES``, match_ts, participants): the newest usable delivery of each match."""
    newest = F.struct("ingested_at", F.xxhash64("participants").alias("digest"))
    players = F.array_distinct(F.transform(F.filter("participants.puuid", lambda p: p.isNotNull()), lambda p: F.xxhash64(p)))
    return newest_deliveries(deliveries, ENTRY_FIELDS).select("match_id", newest.alias("newest"), players.alias("players"), "match_ts", "participants")


def player_changes(matches: DataFrame) -> DataFrame:
    """``ENTRIES`` of ``matches``: the first one of each player."""
    first = first_entries(F.col("participants"), F.col("participants.puuid"))
    values = [F.col(f"e.entry.{raw}").alias(schemas.RAW_TO_FLAT[raw]) for raw in schemas.HISTORY_FIELDS]
    return matches.select("match_id", "match_ts", F.explode(first).alias("e")).select("e.entry.puuid", "match_id", "match_ts", *values)


def _keyed(entries: DataFrame) -> DataFrame:
    return entries.withColumn("player", F.xxhash64("puuid"))


def _ranked(entries: DataFrame, *by: str) -> DataFrame:
    order = Window.partitionBy(*by, "puuid").orderBy(F.desc("match_ts"), F.desc("match_id"))
    return entries.withColumn("rank", F.row_number().over(order))


def held_entries(entries: DataFrame, most: int) -> DataFrame:
    """The ``most`` newest of ``entries`` (``HELD``), all of which lie above their player's floor.

    Where some are left out, the last one kept is the new floor.
    """
    ranked = _ranked(entries)
    last = F.max(F.when(F.col("rank") == most, F.struct("match_ts", "match_id"))).over(Window.partitionBy("puuid"))
    more = F.max("rank").over(Window.partitionBy("puuid")) > most
    floored = ranked.withColumn("floor", F.when(more, last).otherwise(F.col("floor")))
    return floored.where(F.col("rank") <= most).select(HELD.names)


def merged_entries(held: DataFrame, kept: DataFrame, changes: DataFrame, n: int, most: int) -> tuple[DataFrame, DataFrame]:
    """``held`` entries of the players in ``changes``, brought up to date, and the (puuid) whose reserve is used up.

    ``kept`` are those of ``held`` that did not change.
    """
    floors = held.groupBy("puuid").agg(F.max("floor").alias("floor"))
    entries = kept.select(ENTRIES.names).unionByName(changes.where("present").select(ENTRIES.names)).join(floors, "puuid", "left")
    above = entries.where(F.col("floor").isNull() | (F.struct("match_ts", "match_id") >= F.col("floor")))
    enough = above.groupBy("puuid").count().where(F.col("count") >= n)
    short = floors.where("floor is not null").join(enough, "puuid", "left_anti").select("puuid")
    return held_entries(above, most), short


def history_of(entries: DataFrame, n: int) -> DataFrame:
    """History rows of the ``n`` newest entries of each player; those with a NULL field drop out."""
    complete = F.lit(True)
    for name in HISTORY_FLAT:
        complete = complete & F.col(name).isNotNull()
    newest = entries.where(F.col("rank") <= n)
    return history_rows(newest.withColumn("outcome", F.when(complete, F.lit("ok"))))


def publish_history(store: BucketStore, n: int = 50, reserve: int = RESERVE):
    log = f"{store.root}/log"

    def buckets_of(keys: DataFrame, key: str, hashed: bool = False) -> set[int]:
        return {r[0] for r in keys.select(store.bucket(key, hashed)).distinct().collect()}

    def first_entries_held(matches: DataFrame, version: str) -> tuple[Places, set[int]]:
        """Hold all entries of the first matches."""
        touched = set(range(store.buckets))
        places = store.write("matches", matches.select(MATCHES.names), "match_id", {}, touched, version)
        # In order of players, rows are far smaller on their way to the buckets.
        dealt = player_changes(matches).withColumn("bucket", store.bucket("puuid")).sortWithinPartitions("puuid").repartition("bucket")
        entries = _ranked(dealt, "bucket").withColumn("floor", F.lit(None).cast(FLOOR))
        return store.write("entries", entries, "puuid", places, touched, version), touched

    def entries_merged(matches: DataFrame, places: Places, version: str) -> tuple[Places, set[int]]:
        """Bring the held entries up to date with ``matches``."""
        spark = matches.sparkSession
        found = matches.select(MATCHES.names).checkpoint()
        touched = buckets_of(found, "match_id")
        known = store.read("matches", MATCHES, places, touched)
        newer = found.join(known.toDF("match_id", "was", "were"), "match_id", "left").where("was is null or newest > was").checkpoint()
        matches_now = known.join(newer, "match_id", "left_anti").unionByName(newer.select(MATCHES.names))

        present = _keyed(player_changes(matches.join(newer.select("match_id"), "match_id", "left_semi"))).withColumn("present", F.lit(True))
        gone = newer.select("match_id", F.explode(F.array_except("were", "players")).alias("player")).withColumn("present", F.lit(False))
        changes = present.unionByName(gone, allowMissingColumns=True).withColumn("bucket", store.bucket("player", hashed=True))
        changes.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{log}/batch={version}")
        places = store.write("matches", matches_now, "match_id", places, touched, version)

        # A replayed batch may find later ones in the log.
        logged = spark.read.schema(CHANGES).parquet(log).where(F.col("batch") <= version)
        changes = spark.read.schema(StructType(CHANGES.fields[:-2])).parquet(f"{log}/batch={version}").select(CHANGES.names[:-2]).checkpoint()
        touched = buckets_of(changes, "player", hashed=True)
        before = _keyed(store.read("entries", HELD, places, touched))
        players = changes.select("player").distinct()
        held = before.join(players, "player", "left_semi")
        kept = held.join(changes.select(_KEY), _KEY, "left_anti")
        merged, short = merged_entries(held, kept, changes, n, n + reserve)
        short = short.checkpoint()
        if not short.isEmpty():
            buckets = [str(b) for b in buckets_of(short, "puuid")]
            own = logged.where(F.col("bucket").isin(buckets)).join(_keyed(short).select("player"), "player", "left_semi")
            last = own.groupBy(_KEY).agg(F.max_by(F.struct("puuid", "match_ts", *HISTORY_FLAT, "present"), "batch").alias("last")).select(*_KEY, "last.*")
            whole = kept.select(*_KEY, *[c for c in ENTRIES.names if c != "match_id"]).unionByName(
                last.where("present").drop("present").join(kept.select(_KEY), _KEY, "left_anti")
            )
            whole = whole.join(short, "puuid", "left_semi").select(ENTRIES.names).withColumn("floor", F.lit(None).cast(FLOOR))
            merged = merged.join(short, "puuid", "left_anti").unionByName(held_entries(whole, n + reserve))

        entries = before.join(players, "player", "left_anti").select(HELD.names).unionByName(merged)
        places = store.write("entries", entries, "puuid", places, touched, version)
        now = _keyed(store.read("entries", HELD, places, touched)).select(_KEY)
        cut = kept.join(now, _KEY, "left_anti").select(*ENTRIES.names, "player").withColumn("present", F.lit(True))
        cut.withColumn("bucket", store.bucket("puuid")).repartition("bucket").write.mode("append").partitionBy("bucket").parquet(f"{log}/batch={version}")
        return places, touched

    def publish(deliveries: DataFrame, batch_id: int) -> None:
        version, places = batch_version(batch_id), store.places(previous_version(batch_id))
        matches = newest_matches(deliveries)
        places, touched = entries_merged(matches, places, version) if places else first_entries_held(matches, version)
        entries = store.read("entries", HELD, places, touched)
        places = store.write("history", history_of(entries, n), "puuid", places, touched, version, deal=False)
        store.publish(places, version)

    return publish


def stream_recent_history(stream: DataFrame, root: str, checkpoint: str, n: int = 50, buckets: int = 64, reserve: int = RESERVE) -> DataFrame:
    """Run the stream to its current end and return the history table kept under ``root``."""
    store = BucketStore(stream.sparkSession, root, buckets)
    writer = stream.writeStream.outputMode("append").foreachBatch(publish_history(store, n, reserve))
    run_to_end(writer, checkpoint)
    return store.read("history", schemas.HISTORY, store.places(store.latest()))
