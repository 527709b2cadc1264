"""Exact Jaccard self-join of documents on word shingles by partitioned set signatures.

Two sets of similar size that reach the threshold differ in at most H elements.
All possible shingles are dealt by hash into segments. A segment is indexed by
the hash of the set's part in it, which finds partners without a difference
there, or also by the hashes of that part with one element left out, which finds
partners with up to one difference. If the differences that the segments allow,
each plus one, add up to more than H, every linked pair meets in some segment.

Segments that hold nothing would bring sets together that have nothing in common.
A set whose filled segments alone are enough leaves the others out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import spans
from draftwise.llm.links import alike_in_cells, linked_groups, with_heads
from draftwise.llm.store import read_table, stored

# Signatures that cost as much as testing one pair of sets.
PAIR_COST = 50.0

# Least bits of a set's parity sketch: bit i tells whether an odd number of its shingles hash to i.
SKETCH_BITS = 1024


class Rule(NamedTuple):
    """Sets of ``words``-word shingles link from ``percent`` of 100 Jaccard similarity."""

    words: int = 5
    percent: int = 80


class Layout(NamedTuple):
    """Segments of a size band: the first ``loose`` ones allow one difference, the others none.

    Linked sets of the band have at most ``differences`` elements in only one of them.
    """

    loose: int
    segments: int
    differences: int


def band_of(size: int, rule: Rule) -> int:
    """Sets that can link are in the same band or in neighbouring ones."""
    band = int(math.log(size) / math.log(100 / rule.percent))
    while _floor(band + 1, rule) <= size:
        band += 1
    while _floor(band, rule) > size:
        band -= 1
    return band


def _floor(band: int, rule: Rule) -> int:
    """Smallest size in a band: each band starts where the partners of the one before can't reach past it."""
    return math.ceil((100 / rule.percent) ** band - 1e-9)


def allocate(band: int, sets: int, rule: Rule) -> Layout | None:
    """The cheapest layout for pairs of a band and the one below it; ``None`` if only equal sets can link.

    The cost of a set is its number of signatures, plus the pairs with others of
    the ``sets`` that have too many segments without content as well.
    """
    smallest, largest = _floor(max(band - 1, 0), rule), _floor(band + 1, rule) - 1
    differences = 2 * largest * (100 - rule.percent) // (100 + rule.percent)
    if differences < 1:
        return None
    best = None
    for loose in sorted({*range(0, differences // 2 + 2, max(1, differences // 16)), differences // 2 + 1}):
        for spare in range(0, 12 + differences // 2, 1 + differences // 48):
            strict = max(0, differences + 1 + spare - 2 * loose)
            segments = loose + strict
            each = smallest / segments
            bare = strict * math.exp(-each) + 2 * loose * (1 + each) * math.exp(-each)
            chance = _more_than(2 * loose + strict - differences - 1, bare)
            cost = segments + loose * largest / segments + PAIR_COST * sets * chance**2
            if best is None or cost < best[0]:
                best = cost, Layout(loose, segments, differences)
    return best[1]


def _more_than(n: int, mean: float) -> float:
    """Upper bound (Chernoff's) of the chance that a Poisson number of this mean is above ``n``."""
    n += 1
    return math.exp(n - mean + n * math.log(mean / n)) if n > mean else 1.0


def _sets(batch: pa.RecordBatch, rule: Rule) -> Iterator[np.ndarray]:
    """Each text's distinct shingles; A-Z are folded."""
    texts = spans.texts_of(batch["text"])
    words = spans.words(texts)
    keys = spans.keys(texts, words.start, words.end, lower=True)
    shingles, first = spans.window_keys(keys, words.first, rule.words)
    for i in range(len(batch)):
        yield np.unique(shingles[first[i] : first[i + 1]])


def _node(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have the same."""
    total = spans.mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(spans.mixed(np.array([total + np.uint64(len(shingles))])).view(np.int64)[0])


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """Two sets' sketches differ in at most as many bits as the sets have elements in only one of them.

    The length is a power of two that grows with the set; half of a longer sketch, folded onto the other half, is the shorter one.
    """
    size = max(SKETCH_BITS, 1 << len(shingles).bit_length())
    bits = (spans.mixed(shingles ^ np.uint64(0x2545F4914F6CDD1D)) % np.uint64(size)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=size) & 1).view(np.int64)


def _brief(sketch: np.ndarray) -> bytes:
    """A sketch folded down to the least length."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, SKETCH_BITS // 64)).tobytes()


def _most_flips(a: np.ndarray, b: np.ndarray, rule: Rule) -> np.ndarray:
    """In how many bits the sketches of linked sets of these sizes can differ; -1 where no sets can link."""
    ratio = 100 * np.minimum(a, b) >= rule.percent * np.maximum(a, b)
    return np.where(ratio, (100 - rule.percent) * (a + b) // (100 + rule.percent), -1)


def _flips(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ, the longer one folded; linked sets' lengths differ by one doubling at most."""
    size = F.least(F.size(a), F.size(b))
    xor = lambda x, y: x.bitwiseXOR(y)
    folded = lambda x: F.when(F.size(x) > size, F.zip_with(F.slice(x, 1, size), F.slice(x, size + 1, size), xor)).otherwise(x)
    return F.aggregate(F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(xor(x, y))), F.lit(0), lambda n, x: n + x)


def signatures_of(shingles: np.ndarray, layout: Layout, band: int) -> np.ndarray:
    """Of each segment the part's hash, and in loose ones the hashes with one element left out."""
    segment = (spans.mixed(shingles) >> np.uint64(32)).astype(np.int64) % layout.segments
    empty = spans.mixed(np.arange(1, layout.segments + 1, dtype=np.uint64) + np.uint64(band << 32))
    sums = empty.copy()
    np.add.at(sums, segment, shingles)
    sizes = np.bincount(segment, minlength=layout.segments)
    loose = segment < layout.loose
    found = np.concatenate([sums, sums[segment[loose]] - shingles[loose]])
    may_differ = np.arange(layout.segments) < layout.loose
    if (1 + may_differ)[sizes > may_differ].sum() > layout.differences:
        found = found[np.concatenate([sizes > 0, sizes[segment[loose]] > 1])]
    return spans.mixed(found)


def shingle_sets(docs: DataFrame, rule: Rule) -> DataFrame:
    """(doc_id, n_shingles, node) of every row; ``node`` is NULL for an empty set."""

    def run(batches):
        for batch in spans.sliced(batches, "text"):
            found = list(_sets(batch, rule))
            nodes = [_node(x) if len(x) else None for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) for x in found], pa.int64()), pa.array(nodes, pa.int64())],
                ["doc_id", "n_shingles", "node"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, node long")


def _signatures(docs: DataFrame, rule: Rule, layouts: dict[int, Layout]) -> DataFrame:
    """(signature, node): each set once per task, in its own band and in the next larger one."""

    def run(batches):
        seen = set()
        for batch in spans.sliced(batches, "text"):
            signatures, nodes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for shingles in _sets(batch, rule):
                if not len(shingles) or (node := _node(shingles)) in seen:
                    continue
                seen.add(node)
                band = band_of(len(shingles), rule)
                for at in (band, band + 1):
                    if at in layouts:
                        signatures.append(signatures_of(shingles, layouts[at], at))
                        nodes.append(np.full(len(signatures[-1]), node))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(signatures).view(np.int64)), pa.array(np.concatenate(nodes))], ["signature", "node"]
            )

    return docs.select("text").mapInArrow(run, "signature long, node long")


def _members(docs: DataFrame, rule: Rule) -> DataFrame:
    """(node, size, sketch, brief, text) of every row that has a set."""

    def run(batches):
        for batch in spans.sliced(batches, "text"):
            sets = list(_sets(batch, rule))
            found = [x for x in sets if len(x)]
            sketches = [sketch_of(x) for x in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(map(_node, found), pa.int64()),
                    pa.array(map(len, found), pa.int64()),
                    pa.array(sketches, pa.list_(pa.int64())),
                    pa.array(map(_brief, sketches), pa.binary()),
                    batch["text"].filter(pa.array([len(x) > 0 for x in sets], pa.bool_())),
                ],
                ["node", "size", "sketch", "brief", "text"],
            )

    return docs.select("text").mapInArrow(run, "node long, size long, sketch array<long>, brief binary, text string")


def _linked(pairs: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (a, b) of ``pairs`` (a, b, text_a, text_b) whose sets reach the rule's similarity."""

    def run(batches):
        for batch in spans.sliced(spans.sliced(batches, "text_a"), "text_b"):
            left = _sets(batch.select(["text_a"]).rename_columns(["text"]), rule)
            right = _sets(batch.select(["text_b"]).rename_columns(["text"]), rule)
            keep = []
            for a, b in zip(left, right):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= rule.percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    A word is a run of characters other than ASCII white space, A-Z folded; a
    text of fewer words than a shingle has one shingle of them all. Two documents
    link when their sets reach the rule's Jaccard similarity; ``component_id`` is
    the smallest ``doc_id`` reachable by links. A NULL or blank text has an empty
    set and links with nothing. Rows that repeat a ``doc_id`` are separate rows;
    a NULL ``doc_id`` takes part in links but never names a group of others.
    Other columns are ignored.
    """
    sets = stored(shingle_sets(docs, rule), "shingle-sets")
    # Numbers of sets by size band steer the costs only; texts of all lengths have about a hundred bands.
    band = F.floor(F.log("n_shingles") / math.log(100 / rule.percent))
    counts = dict(sets.where("node is not null").groupBy(band).agg(F.approx_count_distinct("node")).collect())
    near = {at: counts.get(at, 0) + counts.get(at - 1, 0) for at in range(max(counts, default=0) + 3)}
    layouts = {at: layout for at, count in near.items() if (layout := allocate(at, count, rule))}
    shared = stored(with_heads(_signatures(docs, rule, layouts)), "shared-signatures")

    # One document stands for all with the same set.
    wanted = shared.select("node").distinct()
    carriers = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(wanted, "node", "left_semi")
    carrying = docs.join(carriers, docs["doc_id"].eqNullSafe(carriers["doc_id"]), "left_semi")
    members = stored(_members(carrying, rule).dropDuplicates(["node"]), "members")
    outlines, texts = members.select("node", "size", "sketch"), members.select("node", "text")

    def check(pairs: DataFrame) -> DataFrame:
        a, b = outlines.toDF("a", "size_a", "sketch_a"), outlines.toDF("b", "size_b", "sketch_b")
        both = F.col("size_a") + F.col("size_b")
        flips = _flips(F.col("sketch_a"), F.col("sketch_b"))
        likely = stored(
            pairs.join(a, "a")
            .join(b, "b")
            .where(100 * F.least("size_a", "size_b") >= rule.percent * F.greatest("size_a", "size_b"))
            .where((100 + rule.percent) * flips <= (100 - rule.percent) * both)
            .select("a", "b"),
            "likely-pairs",
        )
        return _linked(likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"), rule)

    def candidates(rest: DataFrame) -> DataFrame:
        return alike_in_cells(rest, members.select("node", "size", "brief"), lambda a, b: _most_flips(a, b, rule))

    roots = linked_groups(shared, check, candidates)
    grouped = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    return grouped.join(firsts, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and others) with only the smallest ``doc_id`` of each group of linked documents.

    A row without a ``doc_id`` stays, and so do rows that repeat the smallest one.
    """
    later = similar_documents(docs, rule).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(later, "later-copies"), "doc_id", "left_anti").select(docs.columns)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles, over the whole table."""
    return similar_documents(read_table(spark, data_dir, "documents"), Rule(words=4, percent=85))
