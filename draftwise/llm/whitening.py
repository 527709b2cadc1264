"""Embeddings turned to their leading components and scaled to equal variance.

Two scans sum the vectors and their products, whose size depends on the number
of dimensions alone. The eigenvectors come from ``spectrum``; a third scan
measures how far the whitened vectors are from having no correlation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.spectrum import leading
from draftwise.llm.store import collected, read_table

# Entries count in whole steps, so many to 1: sums are then exact.
STEPS = 64

# Larger entries leave no room for exact sums.
LARGEST = float(1 << 30)

_ROWS = 4096


class Whitening(NamedTuple):
    """What turns vectors into components: ``n`` and ``sums`` of the fitted vectors, and the eigenvectors as columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float
    identity_error: float = 0.0


def _whole(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(STEPS * entries).reshape(len(column), -1).astype(np.int64)


def _centred(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Deviations from the mean; the whole part is taken off before anything is rounded."""
    near = model.sums // model.n
    return (x - near) - (model.sums - model.n * near) / model.n


def _added(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``products`` (rows of vectors to a table of numbers) over all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = products(_whole(batch["vector"][at : at + _ROWS]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["i", "row"])

    parts = vectors.select("vector").mapInArrow(run, f"i long, row array<{kind}>")
    sums = collected(parts.select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x")))
    out = np.zeros([1 + max((r[k] for r in sums), default=-1) for k in (0, 1)], np.int64 if kind == "long" else float)
    for i, j, x in sums:
        out[i, j] = x
    return out


def finite_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows whose vector can be used.

    Left out are NULL and empty vectors, those with NULL, non-finite or enormous
    entries (2**30 or more), and those of another length than most (the longer
    of equally frequent lengths).
    """
    usable = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    found = table.where(usable & (F.size(column) > 0)).select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).alias("vector"))
    lengths = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    usual = collected(lengths.limit(1))
    return found.where(F.size("vector") == (usual[0][0] if usual else 0))


def fitted(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """The leading components of ``vectors`` (vector); None if there are no rows.

    There are fewer than ``components`` where the vectors vary in fewer directions.
    """
    first = _added(vectors, lambda x: np.vstack([np.sum(x, axis=0), np.full(x.shape[1], len(x))]), "long")
    if not first.size:
        return None
    n = int(first[1, 0])
    model = Whitening(n, first[0], np.empty(0), np.empty((first.shape[1], 0)), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        away = _centred(x, model)
        return away.T @ away

    covariance = _added(vectors, products, "double") / n
    values, directions = leading((covariance + covariance.T) / 2, components)
    model = model._replace(values=values, vectors=directions, variance=float(np.trace(covariance)))
    if not len(values):
        return model

    def whitened_products(x: np.ndarray) -> np.ndarray:
        away = whitened(x, model)
        return np.vstack([away.T @ away, away.sum(axis=0)])

    second = _added(vectors, whitened_products, "double") / n
    error = np.abs(second[:-1] - np.outer(second[-1], second[-1]) - np.eye(len(values))).max()
    return model._replace(identity_error=float(error))


def whitened(x: np.ndarray, model: Whitening) -> np.ndarray:
    return _centred(x, model) @ model.vectors / np.sqrt(model.values)


def deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Squared distance from the mean times n squared, exact; NULL where 64 bits don't hold it."""
    fits = ((model.n * x.astype(float) - model.sums) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
    return pa.array(((model.n * x - model.sums) ** 2).sum(axis=1), mask=~fits)


def components(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): a row for each of ``vectors`` and component.

    ``explained`` is the component's share of all variance; ``identity_error``
    the largest difference between the covariance of all whitened vectors and
    the identity. Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.values) if model else 0
        for whole in batches if count else ():
            for at in range(0, len(whole), _ROWS):
                batch = whole.slice(at, _ROWS)
                x = _whole(batch["vector"])
                each = pa.array(np.repeat(np.arange(len(x)), count))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["vec_id"].take(each),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(each), model.n)),
                        deviations(x, model).take(each),
                        pa.array(whitened(x, model).ravel()),
                        pa.array(np.tile(model.values / model.variance, len(x))),
                        pa.array(np.full(len(each), model.identity_error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return vectors.select("vec_id", "vector").mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 32 uncorrelated components of every embedding."""
    vectors = finite_vectors(read_table(spark, data_dir, "embeddings"))
    return components(vectors, fitted(vectors))
