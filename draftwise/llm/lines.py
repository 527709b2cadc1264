"""Near-equal lines of many documents, by segments that an edit cannot all touch.

A line that is changed in at most E places still has one of E + 1 segments
unchanged, at nearly the same place. So each line is indexed by its segments and
looked up by its substrings of the right lengths and places. Lines that meet are
compared in a band of 2 E + 1 diagonals, one bit each. Many lines can share a
segment and nothing else; sketches of their byte pairs sort most of these out.
"""

from __future__ import annotations

import os.path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import spans
from draftwise.llm.links import alike_in_cells, linked_groups, with_heads
from draftwise.llm.store import read_table, stored

_TOGETHER = 4 << 20


class Rule(NamedTuple):
    """Lines are near-equal with one edit for every ``bytes_per_edit`` bytes of the shorter one, ``edits`` at most.

    An edit inserts, deletes or replaces a byte of UTF-8. Lines under
    ``min_bytes`` are never compared.
    """

    edits: int = 2
    bytes_per_edit: int = 20
    min_bytes: int = 10


def near_equal(a: bytes, b: bytes, rule: Rule) -> bool:
    most = min(rule.edits, min(len(a), len(b)) // rule.bytes_per_edit)
    same = len(os.path.commonprefix([a, b]))
    a, b = a[same:], b[same:]
    same = len(os.path.commonprefix([a[::-1], b[::-1]]))
    return within(a[: len(a) - same], b[: len(b) - same], most)


def within(a: bytes, b: bytes, most: int) -> bool:
    """Whether at most ``most`` edits turn ``a`` into ``b``.

    Bit d of ``reached[k]`` tells whether k edits turn the bytes of ``a`` so far into as many of ``b``, plus d - most.
    """
    if abs(len(a) - len(b)) > most:
        return False
    reached = [0] * (most + 1)
    for k in range(most + 1):
        reached[k] = 1 << most | (reached[k - 1] << 1 if k else 0)
    band = range(2 * most + 1)
    for i, byte in enumerate(a):
        equal = sum(1 << d for d in band if 0 <= i + d - most < len(b) and b[i + d - most] == byte)
        following = []
        for k, old in enumerate(reached):
            now = old & equal
            if k:
                now |= reached[k - 1] | reached[k - 1] >> 1 | following[k - 1] << 1
            following.append(now & (1 << len(band)) - 1)
        reached = following
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (len(b) - len(a) + most) & 1)


def signatures(texts: spans.Texts, start: np.ndarray, end: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, number of the line) of all segments and substrings by which near-equal lines can meet."""
    found, lines, length = [], np.arange(len(start)), end - start
    for shorter in range(edits + 1):
        partner = length - shorter
        short, longer = partner // (edits + 1), partner % (edits + 1)
        for part in range(edits + 1):
            at = part * short + np.maximum(0, part - (edits + 1 - longer))
            size = short + (part >= edits + 1 - longer)
            # As many edits as there are segments before this one, or after it, can have moved it.
            low = max(-part, shorter - (edits - part))
            for move in range(low, min(part, shorter + edits - part) + 1):
                fits = (at + move >= 0) & (at + move + size <= length) & (size > 0)
                begin = (start + at + move)[fits]
                keys = spans.keys(texts, begin, begin + size[fits])
                name = (partner * (edits + 1) + part).astype(np.uint64)[fits]
                found.append((spans.mixed(keys + spans.mixed(name)), lines[fits]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _trimmed(texts: spans.Texts) -> spans.Spans:
    """Lines without the white space at their ends."""
    lines = spans.lines(texts)
    visible = np.flatnonzero(~spans.SPACE[texts.data])
    at, to = np.searchsorted(visible, lines.start), np.searchsorted(visible, lines.end)
    padded = np.append(visible, 0)
    start = np.where(to > at, padded[at], lines.start)
    return spans.Spans(start, np.where(to > at, padded[to - 1] + 1, start), lines.first)


def _long_enough(lines: spans.Spans, least: int) -> np.ndarray:
    return np.flatnonzero(lines.end - lines.start >= least)


def line_places(docs: DataFrame, rule: Rule) -> DataFrame:
    """(doc_id, line, node) of every line that is compared; equal lines have the same node."""

    def run(batches):
        for batch in spans.sliced(batches, "text", _TOGETHER):
            texts = spans.texts_of(batch["text"])
            lines = _trimmed(texts)
            kept = _long_enough(lines, rule.min_bytes)
            doc = np.searchsorted(lines.first, kept, "right") - 1
            keys = spans.keys(texts, lines.start[kept], lines.end[kept])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), pa.array((kept - lines.first[doc]).astype(np.int32)), pa.array(keys.view(np.int64))],
                ["doc_id", "line", "node"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, line int, node long")


def _different_lines(texts: spans.Texts, rule: Rule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, start, end) of the different lines that may have near-equal ones."""
    lines = _trimmed(texts)
    kept = _long_enough(lines, max(rule.min_bytes, rule.bytes_per_edit))
    start, end = lines.start[kept], lines.end[kept]
    nodes, first = np.unique(spans.keys(texts, start, end), return_index=True)
    return nodes.view(np.int64), start[first], end[first]


def _line_signatures(docs: DataFrame, rule: Rule) -> DataFrame:
    def run(batches):
        for batch in spans.sliced(batches, "text", _TOGETHER):
            texts = spans.texts_of(batch["text"])
            nodes, start, end = _different_lines(texts, rule)
            found, line = signatures(texts, start, end, rule.edits)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(nodes[line])], ["signature", "node"])

    return docs.select("text").mapInArrow(run, "signature long, node long")


def _line_texts(docs: DataFrame, rule: Rule) -> DataFrame:
    def run(batches):
        for batch in spans.sliced(batches, "text", _TOGETHER):
            texts = spans.texts_of(batch["text"])
            nodes, start, end = _different_lines(texts, rule)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(spans.strings(texts, start, end), pa.string())], ["node", "content"])

    return docs.select("text").mapInArrow(run, "node long, content string")


def sketches(texts: spans.Texts) -> np.ndarray:
    """Four words for each text, none of them empty; a bit tells whether an odd number of its byte pairs hash to it.

    An edit takes out two byte pairs and brings in two, at most, so it flips at most four bits.
    """
    before = np.append(np.uint8(0), texts.data[:-1])
    before[texts.bounds[:-1]] = 0
    pairs = spans.mixed(before.astype(np.uint64) << np.uint64(8) | texts.data)
    bits, word = np.uint64(1) << (pairs & np.uint64(63)), pairs >> np.uint64(62)
    return np.stack([np.bitwise_xor.reduceat(np.where(word == i, bits, np.uint64(0)), texts.bounds[:-1]) for i in range(4)], axis=1)


def _outlines(members: DataFrame) -> DataFrame:
    """(node, size, brief) of ``members`` (node, content)."""

    def run(batches):
        for batch in spans.sliced(batches, "content"):
            texts = spans.texts_of(batch["content"])
            brief = pa.array([x.tobytes() for x in sketches(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(np.diff(texts.bounds)), brief], ["node", "size", "brief"])

    return members.mapInArrow(run, "node long, size long, brief binary")


def _most_flips(a: np.ndarray, b: np.ndarray, rule: Rule) -> np.ndarray:
    most = np.minimum(rule.edits, np.minimum(a, b) // rule.bytes_per_edit)
    return np.where(abs(a - b) <= most, 4 * most, -1)


def alike_lines(rest: DataFrame, members: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (a, b) of ``rest`` (signature, node, root) whose sketches are as close as those of near-equal lines."""
    return alike_in_cells(rest, _outlines(members), lambda a, b: _most_flips(a, b, rule))


def line_classes(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """(doc_id, line, first_doc_id, first_line) of every line of ``docs`` (doc_id, text) that is compared.

    Lines are the parts between newlines, counted from 0, without white space at
    their ends. The last two columns name the first line, by document and place,
    that this one equals, or that a chain of near-equal lines leads to. Short
    and blank lines and those of NULL texts are left out; a line without a
    ``doc_id`` comes after all others. Repeated rows stay; other columns are
    ignored.
    """
    places = stored(line_places(docs, rule), "line-places")
    shared = stored(with_heads(_line_signatures(docs, rule).distinct()), "line-signatures")
    wanted = shared.select("node").distinct()
    members = stored(_line_texts(docs, rule).join(wanted, "node", "left_semi").dropDuplicates(["node"]), "line-texts")

    def check(pairs: DataFrame) -> DataFrame:
        def run(batches):
            for batch in batches:
                both = zip(batch["content_a"].cast(pa.binary()).to_pylist(), batch["content_b"].cast(pa.binary()).to_pylist())
                yield batch.select(["a", "b"]).filter(pa.array([near_equal(a, b, rule) for a, b in both], pa.bool_()))

        both = pairs.join(members.toDF("a", "content_a"), "a").join(members.toDF("b", "content_b"), "b")
        return both.select("a", "b", "content_a", "content_b").mapInArrow(run, "a long, b long")

    roots = linked_groups(shared, check, lambda rest: alike_lines(rest, members, rule))
    classes = places.join(roots, "node", "left").select("doc_id", "line", F.coalesce("root", "node").alias("class"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "line")
    firsts = stored(classes.groupBy("class").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"), "first-lines")
    return classes.join(firsts, "class", "left").select(
        "doc_id",
        "line",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("first_doc_id"),
        F.coalesce("first.line", "line").alias("first_line"),
    )


def without_repeated_lines(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``docs`` (doc_id, text and others) with each class of near-equal lines kept only where it comes first.

    A document that loses all its compared lines is left out, whatever short
    lines it has besides: they are what remains of a copy. One without compared
    lines or without a ``doc_id`` stays as it is. Rows that repeat a ``doc_id``
    lose the same lines.
    """
    classes = line_classes(docs, rule)
    repeated = F.expr("doc_id != first_doc_id or line != first_line")
    lost = classes.groupBy("doc_id").agg(F.collect_set(F.when(repeated, F.col("line"))).alias("dropped"), F.every(repeated).alias("copied"))
    dropped = lost.where(F.size("dropped") > 0)
    # The row travels as one value, so that its columns may have any name.
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row"))
    cut = rows.join(dropped.withColumnRenamed("doc_id", "id"), "id", "left").where(F.col("dropped").isNull() | ~F.col("copied"))
    kept = F.filter(F.split("row.text", "\n", -1), lambda line, at: ~F.array_contains("dropped", at.cast("int")))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return cut.select(*(text if name == "text" else F.col(f"row.`{name}`") for name in docs.columns))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document with the first near-equal line of all documents."""
    return line_classes(read_table(spark, data_dir, "documents"))
