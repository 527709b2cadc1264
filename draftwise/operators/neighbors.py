"""Exact k nearest neighbours by Euclidean distance, without comparing all pairs.

1. Items with identical vectors are folded into one point that keeps only its
   first ``k + 1`` members (in neighbour order). However many items share a
   vector, that point costs the same, and its other members can never be
   anyone's neighbour: the first ``k + 1`` always come before them.
2. The distinct points go on a grid of cell width ``w``. Each open query looks
   at the points in its own and the 3**d surrounding cells. Any point within
   distance ``w`` of a query lies in one of those cells, so a query whose
   ``(k + 1)``-th best candidate is within ``w`` has its exact answer. Only the
   open queries are multiplied by 3**d; the points stay one row each.
3. Queries not yet settled go to the next round with twice the width. Once
   ``w`` spans the whole value range every point is a candidate, so the rounds
   end. Starting from a fine grid, dense regions settle early while their
   neighbourhoods hold few points; only sparse regions reach coarse grids, and
   there few points are near.

Each round's open queries are checkpointed, which keeps the plan short and
the work recoverable.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _dist(a: Sequence[Column], b: Sequence[Column]) -> Column:
    total = None
    for x, y in zip(a, b, strict=True):
        term = (x - y) * (x - y)
        total = term if total is None else total + term
    return F.sqrt(total)


def nearest_neighbors(
    items: DataFrame,
    key: str,
    vector: Sequence[str],
    k: int = 5,
    order: Sequence[str] = (),
    width: float = 1.0,
    extent: float = 10.0,
) -> DataFrame:
    """For each item, its ``k`` nearest other items.

    ``key`` identifies an item; neighbours are ordered by distance, then by the
    ``order`` columns, then by key. ``width`` is the first grid cell width and
    ``extent`` the span of the values (the rounds stop once a cell covers it).
    Returns ``key, rank, neighbor, dist`` plus ``neighbor_<c>`` for ``order``.
    """
    vector, order = list(vector), list(order)
    member_order = [*order, key]
    member = F.struct(*[F.col(c).alias(c) for c in member_order])
    vec_cols = [F.col(c).cast("double").alias(c) for c in vector]

    # 1. Fold identical vectors, keeping each one's first k + 1 members.
    extra = [c for c in order if c not in vector]
    rows = items.select(key, *extra, *vec_cols)
    by_vector = Window.partitionBy(*vector).orderBy(*[F.col(c).asc() for c in member_order])
    firsts = rows.withColumn("_m", F.row_number().over(by_vector)).where(F.col("_m") <= F.lit(k + 1))
    points = (
        firsts.groupBy(*vector)
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .withColumn("pid", F.array(*[F.col(c) for c in vector]))
        .checkpoint()
    )

    dims = len(vector)
    offsets = F.array(
        *[F.array(*[F.lit(o) for o in combo]) for combo in itertools.product((-1, 0, 1), repeat=dims)]
    )
    settled_parts = []
    open_queries = points.select("pid", *vector)
    w = float(width)
    while True:
        final = w >= extent
        cell = F.array(*[F.floor(F.col(c) / F.lit(w)).cast("long") for c in vector])
        # Each open query looks into its own and the surrounding cells; the
        # points are placed in their one cell, so only open queries multiply.
        queries = open_queries.select(
            "pid",
            *vector,
            F.explode(F.transform(offsets, lambda o: F.zip_with(o, cell, lambda a, b: a + b))).alias("cell"),
        )
        placed = points.select(
            F.col("members").alias("_members"),
            *[F.col(c).alias(f"_c_{c}") for c in vector],
            cell.alias("cell"),
        )
        pairs = queries.join(placed, "cell").withColumn(
            "dist", _dist([F.col(c) for c in vector], [F.col(f"_c_{c}") for c in vector])
        )
        cands = pairs.select("pid", "dist", F.explode("_members").alias("n"))
        rank = Window.partitionBy("pid").orderBy(
            F.col("dist").asc(), *[F.col(f"n.{c}").asc() for c in member_order]
        )
        best = cands.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= F.lit(k + 1))
        lists = best.groupBy("pid").agg(
            F.sort_array(F.collect_list(F.struct("_r", "dist", "n"))).alias("best"),
            F.max("dist").alias("_kth"),
            F.count(F.lit(1)).alias("_found"),
        )
        if final:
            settled_parts.append(lists.select("pid", "best"))
            break
        done = lists.where((F.col("_found") >= F.lit(k + 1)) & (F.col("_kth") <= F.lit(w)))
        settled_parts.append(done.select("pid", "best").checkpoint())
        open_queries = open_queries.join(done.select("pid"), "pid", "left_anti").checkpoint()
        if open_queries.isEmpty():
            break
        w *= 2.0

    settled = settled_parts[0]
    for part in settled_parts[1:]:
        settled = settled.unionByName(part)

    # 3. Every item takes its point's list, minus itself, first k.
    own = rows.withColumn("pid", F.array(*[F.col(c) for c in vector]))
    expanded = own.join(settled, "pid").select(
        key, F.explode("best").alias("b")
    ).where(F.col(f"b.n.{key}") != F.col(key))
    out_rank = Window.partitionBy(key).orderBy(F.col("b._r").asc())
    return (
        expanded.withColumn("rank", F.row_number().over(out_rank).cast("int"))
        .where(F.col("rank") <= F.lit(k))
        .select(
            key,
            "rank",
            F.col(f"b.n.{key}").alias("neighbor"),
            F.col("b.dist").alias("dist"),
            *[F.col(f"b.n.{c}").alias(f"neighbor_{c}") for c in order],
        )
    )
