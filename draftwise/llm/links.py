"""Groups of linked nodes, from signatures that every linked pair shares."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftwise.llm.store import stored

# Nodes of one signature that a task compares at a time.
CELL = 4096

Check = Callable[[DataFrame], DataFrame]
MostFlips = Callable[[np.ndarray, np.ndarray], np.ndarray]


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): nodes joined by a path share a root.

    Each pass points every node at its smallest neighbour, replaces nodes by
    what they point at and drops the links that fold up. Nodes must be random
    numbers (hashes): then a pass removes a fixed share of the nodes whatever
    the shape of the groups, so the number of passes grows with the logarithm
    of the longest path.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    roots = stored(
        links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")), "roots"
    )
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        target = stored(
            both.groupBy(F.col("a").alias("root")).agg(F.min("b").alias("to")).select("root", F.least("root", "to").alias("to")),
            "targets",
        )
        roots = stored(
            roots.join(target, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots"
        )
        a, b = target.toDF("a", "to_a"), target.toDF("b", "to_b")
        links = stored(
            links.join(a, "a").join(b, "b").where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(),
            "links",
        )
    return roots


def linked_groups(shared: DataFrame, check: Check, candidates: Check | None = None) -> DataFrame:
    """(node, root) of all nodes that ``check`` links to another, without testing all pairs of a group.

    ``shared`` (signature, node, head) has the nodes of each signature that two
    or more nodes have, with the signature's smallest node as head; linked nodes
    share at least one signature. ``check`` gets pairs (a, b) and returns the
    linked ones. First nodes are tested against one other of each signature
    only, and once more against one of another group, which joins up large
    groups. Then the pairs that share a signature and are still in different
    groups are tested, all of them, so no link is lost. ``candidates`` finds
    these pairs (a, b) in a table (signature, node, root), or those of them that
    may be linked; by default a join does.
    """
    stars = shared.where("head != node").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(check(stars), "linked")
    rest = _apart(shared, components(links))
    low = rest.groupBy("signature").agg(F.min(F.struct("root", "node")).alias("low"))
    stars = rest.join(low, "signature").where("root != low.root").select(F.col("low.node").alias("a"), F.col("node").alias("b"))
    links = stored(links.union(check(stars.distinct())), "linked")
    pairs = (candidates or _pairs)(_apart(shared, components(links)))
    return components(links.union(check(pairs.distinct())))


def _apart(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """(signature, node, root) of the signatures whose nodes are in more than one group."""
    grouped = shared.join(roots, "node", "left").select("signature", "node", F.coalesce("root", "node").alias("root"))
    apart = grouped.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return stored(grouped.join(apart.select("signature"), "signature", "left_semi"), "apart")


def in_cells(rest: DataFrame, outlines: DataFrame) -> DataFrame:
    """``rest`` (signature, node, root) with the columns of ``outlines`` (node, ...), each ``cell`` in one partition and together.

    A cell is what a task compares at a time: the nodes of a signature. Very many
    nodes are dealt into several cells, so that each two of them meet in one.
    """
    parts = F.ceil(F.count("*").over(Window.partitionBy("signature")) / CELL)
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.xxhash64("signature", F.least(x, own), F.greatest(x, own)))
    dealt = rest.withColumn("parts", parts).select("node", "root", F.explode(cells).alias("cell")).join(outlines, "node")
    return dealt.repartition("cell").sortWithinPartitions("cell")


def _alike(batches: Iterator[pa.RecordBatch], most_flips: MostFlips) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) of different roots within a cell that size and brief sketch allow; rows come in order of cells."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        cell, node, root, size = (rows[c].to_numpy() for c in ("cell", "node", "root", "size"))
        brief = np.frombuffer(b"".join(rows["brief"].to_pylist()), np.uint64).reshape(len(rows), -1)
        found_a, found_b, left, apart = [node[:0]], [node[:0]], np.arange(len(rows)), 1
        while len(left):
            left = left[left + apart < len(rows)]
            left = left[cell[left] == cell[left + apart]]
            other = left + apart
            most = most_flips(size[left], size[other])
            able = (most >= 0) & (root[left] != root[other])
            a, b = left[able], other[able]
            near = np.bitwise_count(brief[a] ^ brief[b]).sum(axis=1, dtype=np.int64) <= most[able]
            found_a.append(node[a[near]])
            found_b.append(node[b[near]])
            apart += 1
        a, b = np.concatenate(found_a), np.concatenate(found_b)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch["cell"][-1].as_py()
        whole = int(np.searchsorted(batch["cell"].to_numpy(), last))
        if whole or (waiting and waiting[-1]["cell"][-1].as_py() != last):
            yield compared(pa.Table.from_batches([*waiting, batch.slice(0, whole)]))
            waiting = []
        waiting.append(batch.slice(whole))
    if waiting:
        yield compared(pa.Table.from_batches(waiting))


def alike_in_cells(rest: DataFrame, outlines: DataFrame, most_flips: MostFlips) -> DataFrame:
    """The pairs (a, b) of ``rest`` (signature, node, root) that share a signature and may be linked by their outlines.

    ``outlines`` (node, size, brief) has a sketch of each node, all of one length.
    ``most_flips`` tells in how many bits those of linked nodes of two sizes can
    differ, or -1. Only the pairs that pass become rows.
    """
    return in_cells(rest, outlines).mapInArrow(lambda batches: _alike(batches, most_flips), "a long, b long")


def _pairs(rest: DataFrame) -> DataFrame:
    a = rest.select("signature", F.col("node").alias("a"), F.col("root").alias("root_a"))
    b = rest.select("signature", F.col("node").alias("b"), F.col("root").alias("root_b"))
    return a.join(b, "signature").where("a < b and root_a != root_b").select("a", "b")


def with_heads(signatures: DataFrame) -> DataFrame:
    """(signature, node, head) of the signatures that two or more different nodes have."""
    group = Window.partitionBy("signature")
    return (
        signatures.withColumns({"head": F.min("node").over(group), "last": F.max("node").over(group)})
        .where("head != last")
        .drop("last")
    )
