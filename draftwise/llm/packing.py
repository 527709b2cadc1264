"""Documents cut into token sequences of bounded size, by best fit in several capacities at once.

A piece takes up tokens, one place among a sequence's documents, and attention
cost (its length squared). All three follow from its length, so the packing is
planned on the numbers of pieces by length, a table that is as small for a
billion documents as for a hundred. The plan is a list of places; pieces then
take the places of their length in parallel.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.llm import spans
from draftwise.llm.store import read_table, stored

_TOGETHER = 1 << 20

# Words that an encoder can keep, and ids after which it starts anew.
_SLOTS = 1 << 19
_KEPT_IDS = 4 << 20


class Capacity(NamedTuple):
    """What one sequence holds. ``weights`` say how much a unit of each relative capacity left free counts."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "residual"


class Run(NamedTuple):
    """Places for ``count`` pieces of one ``length``: ``each`` side by side from ``offset`` on in every sequence from ``sequence`` on."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


def plan(counts: dict[int, int], capacity: Capacity = Capacity()) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length, the longest first, each into the open sequence that fits best.

    ``rule`` is ``residual`` (least weighted norm of what would stay free) or
    ``product`` (greatest weighted dot product of the piece with what is free).
    Sequences in the same state are handled together.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    free = np.empty((0, 3))  # of each group of equal sequences
    first, size = np.empty(0, np.int64), np.empty(0, np.int64)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, left, placed = np.array([length, 1, length * length], float), counts[length], 0
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens fits into no sequence")
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                rest = (free[fits] - need) / limits
                score = (weights * rest**2).sum(axis=1) if capacity.rule == "residual" else -(free[fits] / limits * weights * need / limits).sum(axis=1)
                at = fits[score.argmin()]
            else:
                each = int((limits // np.maximum(need, 1e-9)).min())
                at, more = len(free), -(-left // each)
                free, first, size = np.vstack([free, limits]), np.append(first, opened), np.append(size, more)
                opened += more
            each = int((free[at] // np.maximum(need, 1e-9)).min())
            offset = int(limits[0] - free[at][0])
            whole = min(int(size[at]), left // each)
            used = [(whole, each)] if whole else []
            if whole < size[at] and left - whole * each:
                used.append((1, left - whole * each))
            begin, remaining, before = int(first[at]), int(size[at]), free[at].copy()
            free, first, size = np.delete(free, at, 0), np.delete(first, at), np.delete(size, at)
            for sequences, each in used:
                runs.append(Run(length, placed, sequences * each, begin, each, offset))
                placed, left = placed + sequences * each, left - sequences * each
                free, first, size = np.vstack([free, before - each * need]), np.append(first, begin), np.append(size, sequences)
                begin, remaining = begin + sequences, remaining - sequences
            if remaining:
                free, first, size = np.vstack([free, before]), np.append(first, begin), np.append(size, remaining)
        open_ = free[:, 0] > 0
        free, first, size = free[open_], first[open_], size[open_]
    return runs


# Kinds of bytes: white space, ASCII letters, digits and other signs, the
# apostrophe, and those of other characters.
_SPACE, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _OTHER = range(6)
_KINDS = np.full(256, _SIGN, np.uint8)
_KINDS[spans.SPACE] = _SPACE
_KINDS[[x for x in range(128) if chr(x).isalpha()]] = _LETTER
_KINDS[[x for x in range(128) if chr(x).isdigit()]] = _DIGIT
_KINDS[ord("'")] = _APOSTROPHE
_KINDS[128:] = _OTHER

# Where a word ends between two kinds. An apostrophe may belong to the letters after it.
_CUT = np.zeros((6, 6), bool)
_CUT[_DIGIT] = _CUT[:, _DIGIT] = True
_CUT[_LETTER, [_SIGN, _APOSTROPHE]] = _CUT[_SIGN, _LETTER] = True


def _words(texts: spans.Texts) -> spans.Spans:
    """The parts of each text that the tokenizer takes apart from each other, or some of them together."""
    kinds = _KINDS[texts.data]
    seen = kinds != _SPACE
    cut = np.ones(len(kinds) + 1, bool)
    cut[1:-1] = _CUT.ravel()[kinds[:-1] * 6 + kinds[1:]] | ~seen[:-1] | ~seen[1:]
    cut[texts.bounds] = True
    start = np.flatnonzero(seen & cut[:-1])
    return spans.Spans(start, np.flatnonzero(seen & cut[1:]) + 1, np.searchsorted(start, texts.bounds))


class WordEncoder:
    """Token ids of texts, with the words met before kept.

    For tokenizers that ignore case and white space and cut between a letter and
    a sign or digit, as that of ``word_bpe_49k.json`` does; a digit is a word of
    its own. Words are looked up by key, each in the one slot that it can have; a
    word whose slot another one took is encoded again. All ids lie in one array,
    which starts anew when it is full.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._marks = [mark["content"].lower().encode() for mark in json.loads(tokenizer_json)["added_tokens"]]
        # No other word has this token, so it can stand between words.
        self._zero = self._tokenizer.encode("0", add_special_tokens=False).ids[0]
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(_SLOTS, np.uint64)
        self._begins, self._sizes = np.zeros(_SLOTS, np.int64), np.zeros(_SLOTS, np.int64)
        self._ids = np.array([self._zero], np.uint32)

    def _encoded(self, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of some words begin, and how many they are; adds the ids to those that are kept."""
        zero = np.array([name == "0" for name in names])
        groups = [" 0 ".join(["" if x == "0" else x for x in names[i : i + 1000]]) + " 0" for i in range(0, len(names), 1000)]
        found = self._tokenizer.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        between = ids == self._zero
        size = np.diff(np.flatnonzero(between), prepend=-1) - 1
        begin = len(self._ids) + np.cumsum(size) - size
        self._ids = np.concatenate([self._ids, ids[~between]])
        return np.where(zero, 0, begin), np.where(zero, 1, size)

    def __call__(self, texts: spans.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's begin."""
        data = texts.data.tobytes().lower()
        if any(mark in data for mark in self._marks):
            # Marks such as <|endoftext|> are found before a text is cut into words.
            found = self._tokenizer.encode_batch_fast(spans.strings(texts, texts.bounds[:-1], texts.bounds[1:]), add_special_tokens=False)
            ids = [np.array(x.ids, np.uint32) for x in found]
            return np.concatenate(ids), np.cumsum([0, *map(len, ids)])
        if len(self._ids) > _KEPT_IDS:
            self._clear()
        words = _words(texts)
        keys = spans.keys(texts, words.start, words.end, lower=True)
        slots = (keys % np.uint64(_SLOTS)).astype(np.int64)
        begins, sizes = self._begins[slots], self._sizes[slots]
        new = np.flatnonzero((self._keys[slots] != keys) | (sizes == 0))
        if len(new):
            _, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            first = new[first]
            begin, size = self._encoded(spans.strings(texts, words.start[first], words.end[first]))
            begins[new], sizes[new] = begin[which], size[which]
            slots = slots[first]
            self._keys[slots], self._begins[slots], self._sizes[slots] = keys[first], begin, size
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])
        return self._ids[at], ends[words.first]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """A Python worker keeps the words that it has encoded from task to task."""
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, size: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids) for every row of ``docs`` (doc_id, text).

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit numbers.
    Every document ends with ``end_id``, so a NULL or empty text has that one
    token. Only a document of more than ``size`` tokens has several pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_json)
        for batch in spans.sliced(batches, "text", _TOGETHER):
            ids, first = encode(spans.texts_of(batch["text"]))
            doc, piece, start, length, content = [], [], [], [], []
            for i in range(len(batch)):
                own = np.append(ids[first[i] : first[i + 1]], np.uint32(end_id)).astype("<u4")
                for at in range(0, len(own), size):
                    part = own[at : at + size]
                    doc.append(i), piece.append(at // size), start.append(at), length.append(len(part)), content.append(part.tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(doc, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(content, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary"
    )


def packed(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` (doc_id, piece, length and others) with ``sequence_id`` and ``offset``, their place.

    ``pieces`` should be a stored table, as it is read twice. Offsets leave no
    gap. Pieces of one length are interchangeable; which takes which place
    follows from their rows alone, so a task that runs again finds the same.
    An empty table stays empty.
    """
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    per_share = dealt.groupBy("length", "share").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1))
    begins = stored(per_share.withColumn("before", F.coalesce(before, F.lit(0))), "piece-counts")
    counts = {r[0]: r[1] for r in begins.groupBy("length").agg(F.sum("count")).collect()}
    runs = [Run(*map(int, r)) for r in plan(counts, capacity)]
    # One run list for each length; both are bounded by the capacity in tokens.
    by_length = {length: [] for length in counts}
    for r in runs:
        by_length[r.length].append(tuple(r[1:]))
    schema = "length long, runs array<struct<first: long, count: long, sequence: long, each: long, start: long>>"
    places = F.broadcast(spark.createDataFrame(list(by_length.items()), schema))
    order = Window.partitionBy("length", "share").orderBy(*pieces.columns)
    ranked = dealt.withColumn("rank", F.row_number().over(order) - 1).join(begins.drop("count"), ["length", "share"])
    number = F.col("rank") + F.col("before")
    run = F.filter("runs", lambda r: (r["first"] <= number) & (number < r["first"] + r["count"]))[0]
    within = number - F.col("run.first")
    return (
        ranked.join(places, "length")
        .withColumn("run", run)
        .withColumn("sequence_id", F.col("run.sequence") + F.floor(within / F.col("run.each")))
        .withColumn("offset", F.col("run.start") + within % F.col("run.each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, ids): the token ids of each sequence of a ``packed`` table, ready for training."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: Capacity = Capacity()) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of all pieces of ``docs`` (doc_id, text).

    Tokens are those of a public vocabulary of 49,000 word pieces, and a document
    ends with token 1. The checksum stands for the token ids, which
    ``token_pieces`` gives; ``packed`` and ``sequences`` also take pieces with ids.
    """
    with open(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        tokenizer_json = file.read()
    pieces = token_pieces(docs, tokenizer_json, capacity.tokens, end_id=1)
    return packed(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces"), capacity)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document goes."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
