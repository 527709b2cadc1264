"""Long substrings that an earlier document has too, by prefix-free parsing.

A rolling hash cuts texts into phrases. The trigger of a 50-byte string is its
16-byte piece with the smallest hash, and a phrase is a run of strings with one
trigger. Where a string occurs again, so does its trigger: strings are only
compared within phrases of one trigger, and texts that are copied over and over
come down to a small dictionary of different phrases.

The parse tells for each phrase which documents have it, and which is the first.
The dictionary's suffix array, sorted as far as a string is long, brings equal
strings of different phrases together. Both orders give each string its first
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import spans
from draftwise.llm.store import read_table, stored

# Bytes of a string that counts as a repeat, and of its trigger.
LENGTH = 50
TRIGGER = 16

# Different phrases that a task sorts at a time. Where one trigger has more of them,
# their strings are grouped by key instead, in as many tasks as it takes.
PHRASES = 50_000

_BLOCK = spans.SLICE_BYTES
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Phrases(NamedTuple):
    """Runs of strings with one trigger: a string starts at each of the bytes start to end - 1."""

    trigger: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    more = width - done
    return np.minimum(values[:-more], values[more:]) if more else values


def phrases(texts: spans.Texts, length: int = LENGTH) -> Phrases:
    """The phrases of all texts. A text of more than a block is cut at whole blocks from its start."""
    valid = np.zeros(len(texts.data) + 1, np.int8)
    long_enough = np.diff(texts.bounds) >= length
    valid[texts.bounds[:-1][long_enough]] = 1
    valid[texts.bounds[1:][long_enough] - length + 1] -= 1
    valid = np.cumsum(valid, dtype=np.int8).astype(bool)
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for at in range(0, len(texts.data) - length + 1, _BLOCK):
        data = texts.data[at : at + _BLOCK + length - 1].tobytes()
        eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
        hashed = eight[:-8] * _LEFT
        hashed ^= hashed >> np.uint64(29)
        hashed += eight[8:]
        hashed *= _RIGHT
        hashed ^= hashed >> np.uint64(32)
        trigger = _least(hashed, length - TRIGGER + 1)
        inside = valid[at : at + len(trigger)]
        new = inside.copy()
        new[1:] &= (trigger[1:] != trigger[:-1]) | ~inside[:-1]
        start = np.flatnonzero(new)
        breaks = np.append(np.flatnonzero(new | ~inside), len(trigger))
        found.append((trigger[start], at + start, at + breaks[np.searchsorted(breaks, start, "right")]))
    return Phrases(*(np.concatenate(x) for x in zip(*found)))


def _parsed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, spans.Texts, Phrases, np.ndarray]]:
    """Batches with their texts, phrases and the row of each phrase."""
    for batch in spans.sliced(batches, "text"):
        texts = spans.texts_of(batch["text"])
        found = phrases(texts, length)
        yield batch, texts, found, np.searchsorted(texts.bounds, found.start, "right") - 1


def _keys(texts: spans.Texts, found: Phrases, length: int) -> np.ndarray:
    return spans.keys(texts, found.start, found.end + length - 1)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def shared_triggers(docs: DataFrame, length: int) -> DataFrame:
    """(trigger) of the triggers that more than one document has."""

    def run(batches):
        for batch, _, found, row in _parsed(batches, length):
            place = batch["place"].to_numpy()[row]
            order = np.argsort(found.trigger)
            trigger, place = found.trigger[order], place[order]
            first = np.flatnonzero(np.append(True, trigger[1:] != trigger[:-1])[: len(trigger)])
            if len(first):
                columns = [_signed(trigger[first]), pa.array(np.minimum.reduceat(place, first)), pa.array(np.maximum.reduceat(place, first))]
                yield pa.RecordBatch.from_arrays(columns, ["trigger", "low", "high"])

    found = docs.mapInArrow(run, "trigger long, low long, high long")
    # A task has few rows of a trigger: adding them up before they move gains nothing.
    dealt = found.repartition("trigger").groupBy("trigger").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return dealt.where("low < high").select("trigger")


def parse(docs: DataFrame, length: int) -> DataFrame:
    """(trigger, phrase, place) of every phrase of every document."""

    def run(batches):
        for batch, texts, found, row in _parsed(batches, length):
            columns = [_signed(found.trigger), _signed(_keys(texts, found, length)), batch["place"].take(pa.array(row))]
            yield pa.RecordBatch.from_arrays(columns, ["trigger", "phrase", "place"])

    return docs.mapInArrow(run, "trigger long, phrase long, place long")


def _phrase_texts(docs: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """(trigger, phrase, place, content) of the phrases that ``asked`` (place, wanted) wants of each document."""

    def run(batches):
        for batch, texts, found, row in _parsed(batches, length):
            keys = _keys(texts, found, length)
            wanted = batch["wanted"]
            of = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy())
            both = spans.mixed(wanted.flatten().to_numpy().view(np.uint64)) + of.astype(np.uint64)
            own, first = np.unique(spans.mixed(keys) + row.astype(np.uint64), return_index=True)
            at = first[np.isin(own, both)]
            raw = texts.data.tobytes()
            content = [raw[a:b] for a, b in zip(found.start[at].tolist(), (found.end[at] + length - 1).tolist())]
            columns = [_signed(found.trigger[at]), _signed(keys[at]), batch["place"].take(pa.array(row[at])), pa.array(content, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["trigger", "phrase", "place", "content"])

    schema = "trigger long, phrase long, place long, content binary"
    return docs.join(asked, "place").select("text", "place", "wanted").mapInArrow(run, schema)


def _strings(content: pa.Array, length: int) -> tuple[spans.Texts, np.ndarray, np.ndarray]:
    """All strings of some phrases: the phrases' bytes, the phrase of each string and its place there."""
    texts = spans.texts_of(content)
    counts = np.diff(texts.bounds) - length + 1
    phrase = np.repeat(np.arange(len(counts)), counts)
    return texts, phrase, np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)


def suffix_order(data: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes that begin at ``start``, as far as ``length`` bytes, and where each differs from the one before.

    Sorts by five bytes at a time, the last ones first. A number holds five bytes
    and the suffix's rank so far, which is much faster than sorting indexes. Up
    to 2**24 suffixes.
    """
    padded = np.append(data, np.zeros(8, np.uint8)).tobytes()
    eight = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    rank_bits, order = np.uint64(24), np.arange(len(start))
    ranks = order.astype(np.uint64)
    new = np.zeros(len(start), bool)
    for at in reversed(range(0, length, 5)):
        word = eight[start + at].astype(np.uint64) >> rank_bits
        if at + 5 > length:
            word >>= np.uint64(8 * (at + 5 - length))
        numbers = np.sort(word[order] << rank_bits | ranks)
        moved = (numbers & np.uint64((1 << 24) - 1)).astype(np.int64)
        order = order[moved]
    for at in range(0, length, 8):
        at = min(at, length - 8)
        word = eight[start + at][order]
        new[1:] |= word[1:] != word[:-1]
    new[:1] = True
    return order, new


def _repeated_strings(table: pa.Table, length: int) -> pa.Table:
    """(place, phrase, start, end): the runs of strings of these phrases that one of an earlier document has."""
    texts, phrase, at = _strings(table["content"].combine_chunks(), length)
    place = table["place"].to_numpy()[phrase]
    order, new = suffix_order(texts.data, texts.bounds[phrase] + at, length)
    first = np.minimum.reduceat(place[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    earlier = np.zeros(len(order) + 1, bool)
    earlier[order] = first < place[order]
    begins = earlier[:-1].copy()
    begins[1:] &= ~earlier[:-2] | (phrase[1:] != phrase[:-1])
    ends = earlier[:-1] & ~earlier[1:]
    ends[:-1] |= earlier[:-2] & (phrase[1:] != phrase[:-1])
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    of = pa.array(phrase[begins])
    return pa.table({"place": table["place"].take(of), "phrase": table["phrase"].take(of), "start": at[begins], "end": at[ends] + 1})


def _string_keys(contents: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for whole in batches:
            for rows in range(0, len(whole), PHRASES):
                batch = whole.slice(rows, PHRASES)
                texts, phrase, at = _strings(batch["content"], length)
                start = texts.bounds[phrase] + at
                of = pa.array(phrase)
                columns = [_signed(spans.keys(texts, start, start + length)), batch["place"].take(of), batch["phrase"].take(of), pa.array(at)]
                yield pa.RecordBatch.from_arrays(columns, ["string", "place", "phrase", "start"])

    return contents.mapInArrow(run, "string long, place long, phrase long, start long")


_RUNS = "place long, phrase long, start long, end long"


def dictionary_repeats(contents: DataFrame, length: int) -> DataFrame:
    """(place, phrase, start, end): strings of a phrase that an earlier document has in another phrase.

    ``contents`` (trigger, phrase, place, content, crowded) has each different
    phrase with its first document; the strings are those that begin at byte
    ``start`` to ``end`` - 1 of the phrase.
    """
    usual, crowded = contents.where("not crowded"), contents.where("crowded")
    parts = 1 + usual.count() // PHRASES
    dealt = usual.select("phrase", "place", "content", F.pmod(F.xxhash64("trigger"), F.lit(parts)).alias("part"))
    sorted_ = dealt.groupBy("part").applyInArrow(lambda table: _repeated_strings(table, length), _RUNS)
    strings = stored(_string_keys(crowded.select("phrase", "place", "content"), length), "crowded-strings")
    firsts = strings.groupBy("string").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    keyed = strings.join(firsts, "string").where("first < place")
    return sorted_.union(keyed.selectExpr("place", "phrase", "start", "start + 1"))


def _without(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the phrases ``whole`` and the strings ``parts`` out of each text."""
    for batch, texts, found, row in _parsed(batches, length):
        keys = spans.mixed(_keys(texts, found, length)) + row.astype(np.uint64)

        def own(name: str, entries: np.ndarray) -> np.ndarray:
            of = np.repeat(np.arange(len(batch)), batch[name].value_lengths().fill_null(0).to_numpy())
            return spans.mixed(entries.view(np.uint64)) + of.astype(np.uint64)

        gone = np.isin(keys, own("whole", batch["whole"].flatten().to_numpy()))
        start, end = [found.start[gone]], [found.end[gone]]
        parts = batch["parts"].flatten()
        asked = own("parts", parts.field("phrase").to_numpy())
        order = np.argsort(asked)
        low, high = (np.searchsorted(asked[order], keys, side) for side in ("left", "right"))
        count = high - low
        phrase = np.repeat(np.arange(len(keys)), count)
        part = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(phrase))]
        start.append(found.start[phrase] + parts.field("start").to_numpy()[part])
        end.append(found.start[phrase] + parts.field("end").to_numpy()[part])

        change = np.bincount(np.concatenate(start), minlength=len(texts.data) + 1)
        change -= np.bincount(np.concatenate(end) + length - 1, minlength=len(change))
        removed = np.cumsum(change)[:-1] > 0
        cut = spans.runs(spans.Texts(removed.astype(np.uint8), texts.bounds), np.array([True, False]))
        cuts = np.diff(cut.first)
        base = np.repeat(texts.bounds[:-1], cuts)
        pairs = pa.StructArray.from_arrays([pa.array(cut.start - base), pa.array(cut.end - base)], ["start", "end"])
        kept = np.concatenate([[0], np.cumsum(~removed)])[texts.bounds]
        buffers = [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(texts.data[~removed])]
        content = pa.Array.from_buffers(pa.large_binary(), len(batch), buffers)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(texts.bounds)), pa.ListArray.from_arrays(pa.array(cut.first.astype(np.int32)), pairs), content.cast(pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"],
        )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): every text without what an earlier document has.

    A byte goes if it lies in any string of ``length`` bytes (16 or more) that also
    occurs in a document with a smaller ``doc_id``. ``removed`` has the byte
    ranges (start, end) that go, ``kept`` the bytes that stay; a cut may fall
    inside a character. Texts are judged as they came, not by what is left of
    them. NULL counts as an empty text. Rows without a ``doc_id`` come after all
    others; rows with the same one don't count as earlier than each other. Other
    columns are ignored.
    """
    last = F.lit((1 << 63) - 1)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("place", F.coalesce("doc_id", last))
    texts = docs.select("text", "place")
    shared = stored(shared_triggers(texts, length), "shared-triggers")
    found = stored(parse(texts, length).join(shared.hint("shuffle_hash"), "trigger", "left_semi"), "parse")
    firsts = stored(found.groupBy("trigger", "phrase").agg(F.min("place").alias("place"), F.max("place").alias("last")), "phrases")

    together = firsts.groupBy("trigger").count().where("count > 1")
    unlike = stored(firsts.join(together, "trigger").select("phrase", "place", (F.col("count") > PHRASES).alias("crowded")), "unlike-phrases")
    asked = unlike.groupBy("place").agg(F.collect_list("phrase").alias("wanted"))
    contents = _phrase_texts(texts, asked, length).dropDuplicates(["phrase"])
    contents = stored(contents.join(unlike.select("phrase", "crowded"), "phrase"), "phrase-texts")
    parts = dictionary_repeats(contents, length)

    copied = firsts.where("place < last").selectExpr("phrase", "place as first").hint("shuffle_hash")
    copies = found.join(copied, "phrase").where("first < place")
    whole = copies.groupBy("place").agg(F.collect_set("phrase").alias("whole"))
    parts = parts.groupBy("place").agg(F.collect_list(F.struct("phrase", "start", "end")).alias("parts"))
    cuts = stored(whole.join(parts, "place", "full"), "repeats")
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return docs.join(cuts, "place", "left").select("doc_id", "text", "whole", "parts").mapInArrow(lambda b: _without(b, length), schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one has, and a checksum of the rest."""
    left = without_repeats(read_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
