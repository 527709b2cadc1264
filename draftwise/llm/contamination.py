"""Benchmark passages in documents, by a set join on the rarest shingle that each passage must contain.

Every passage of a benchmark item (13 words, or the whole of a shorter item) is a
row of short shingles. A document that contains the passage contains all of
them, so it is enough to look for the one that the fewest documents have. Where
that one occurs, the passage can only lie at one place: it must fit into the
document there, and is then compared word by word.

All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.store import read_table, stored
from draftwise.plans.common import checked_broadcast

WINDOW = 13
SHINGLE = 4

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column | str) -> Column:
    """Runs of digits, letters and all characters beyond ASCII, A-Z folded; none for NULL."""
    folded = F.translate(text, _UPPER, _UPPER.lower())
    return F.coalesce(F.filter(F.split(folded, _BETWEEN_WORDS), lambda w: w != ""), F.array().cast("array<string>"))


def _shingles(words: Column, size: Column | int) -> Column:
    """A 64-bit key for every ``size`` consecutive words, in order."""
    size = F.lit(size) if isinstance(size, int) else size
    places = F.sequence(F.lit(1), F.size(words) - size + 1)
    keys = F.transform(places, lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when((size > 0) & (F.size(words) >= size), keys).otherwise(F.array().cast("array<long>"))


def _document_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """(text_key, n_words, place, shingle): places count from 0."""
    every = F.array(*(F.struct(F.lit(s).alias("size"), _shingles(F.col("words"), s).alias("keys")) for s in sizes))
    return (
        docs.select("text_key", F.size("words").alias("n_words"), F.explode(every).alias("of"))
        .select("text_key", "n_words", F.posexplode("of.keys").alias("place", "shingle"))
    )


def contaminated_words(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text) with what it shares with ``benchmark`` (item_id, text).

    ``n_hit`` counts the words inside an occurrence of a passage, ``n_items`` the
    items with such a passage, ``items_sha256`` is the checksum of their ids in
    string order. ``contaminated`` from ``min_percent`` of the words on. A text
    or item that is NULL or has no word takes part in nothing; an item without
    an id marks words but is not counted. Repeated rows stay; other columns are
    ignored.
    """
    compared = _compared(docs, benchmark, min_percent)
    return compared.select(F.col("row.doc_id").cast("long").alias("doc_id"), *RESULTS)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5) -> DataFrame:
    """The rows of ``docs`` that ``contaminated_words`` does not call contaminated, with all their columns."""
    return _compared(docs, benchmark, min_percent).where(~F.col("contaminated")).select("row.*")


RESULTS = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def _compared(docs: DataFrame, benchmark: DataFrame, min_percent: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, and its ``RESULTS``."""
    items = stored(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("item_words"))
        .where(F.size("item_words") > 0)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "item_words")),
        "benchmark-items",
    )
    shingle_size = F.least(F.size("item_words"), F.lit(SHINGLE))
    needed = stored(
        items.select("item", shingle_size.alias("size"), F.size("item_words").alias("item_size"), F.posexplode(_shingles(F.col("item_words"), shingle_size)).alias("at", "shingle")),
        "item-shingles",
    )
    sizes = [r[0] for r in needed.select("size").distinct().orderBy("size").collect()]  # at most four
    texts = docs.select(F.xxhash64("text").alias("text_key"), words_of("text").alias("words"))
    found = _document_shingles(texts, sizes or [SHINGLE])

    wanted, _ = checked_broadcast(needed.select("shingle").distinct())
    numbers = found.join(wanted, "shingle").groupBy("shingle").agg(F.count("*").alias("occurrences"))
    rarity = needed.join(numbers, "shingle")  # a passage with a shingle that no document has cannot occur
    passage = F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - WINDOW + F.col("size")), F.least("at", F.greatest(F.lit(0), F.col("item_size") - WINDOW))))
    best = F.min(F.struct("occurrences", "at", "shingle", "item_size"))
    complete = F.count("*") == F.least(F.lit(WINDOW), F.first("item_size")) - F.first("size") + 1
    prefixes = stored(
        rarity.withColumn("passage", passage)
        .groupBy("item", "passage")
        .agg(best.alias("best"), complete.alias("complete"))
        .where("complete")
        .select("item", "passage", "best.*")
        .groupBy("item", "shingle", "at", "item_size")
        .agg(F.min("passage").alias("first_passage"), F.max("passage").alias("last_passage")),
        "rarest-shingles",
    )
    hinted, _ = checked_broadcast(prefixes)
    length = F.least(F.lit(WINDOW), F.col("item_size"))
    shift = F.col("place") - F.col("at")
    fits = (shift + F.col("last_passage") >= 0) & (shift + F.col("first_passage") + length <= F.col("n_words"))
    candidates = (
        found.join(hinted, "shingle")
        .where(fits)
        .groupBy("text_key", "item", shift.alias("shift"))
        .agg(F.min("first_passage").alias("low"), F.max("last_passage").alias("high"))
        .join(checked_broadcast(items)[0], "item")
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("item_id", "item_words", "shift", "low", "high")).alias("candidates"))
    )

    size = lambda c: F.least(F.lit(WINDOW), F.size(c["item_words"]))
    occurs = lambda c, p: (c["shift"] + p >= 0) & (
        F.slice(F.col("words"), F.greatest(F.lit(1), c["shift"] + p + 1), size(c)) == F.slice(c["item_words"], p + 1, size(c))
    )
    places = lambda c: F.transform(F.filter(F.sequence(c["low"], c["high"]), lambda p: occurs(c, p)), lambda p: c["shift"] + p)
    hits = F.filter(
        F.transform("candidates", lambda c: F.struct(c["item_id"].alias("item_id"), size(c).alias("size"), places(c).alias("places"))),
        lambda h: F.size(h["places"]) > 0,
    )
    marked = F.array_distinct(
        F.flatten(F.transform("hits", lambda h: F.flatten(F.transform(h["places"], lambda p: F.sequence(p, p + h["size"] - 1)))))
    )
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("hits", lambda h: h["item_id"]), lambda i: i.isNotNull())))
    return (
        docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_key"))
        .join(candidates, "text_key", "left")
        .withColumn("words", words_of("row.text"))
        .withColumn("hits", F.coalesce(hits, F.array()))
        .select("row", F.size("words").cast("long").alias("n_words"), F.size(marked).cast("long").alias("n_hit"), ids.alias("ids"))
        .select(
            "row",
            "n_words",
            "n_hit",
            F.size("ids").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "ids"), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))).alias("contaminated"),
        )
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return contaminated_words(docs, read_table(spark, data_dir, "benchmark"))
