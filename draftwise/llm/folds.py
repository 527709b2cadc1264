"""The fixed split of documents into folds, by a checksum of their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def in_fold(doc_id: Column | str, fold: int) -> Column:
    """Whether a document is in ``fold``; one without an id is in none."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == fold, F.lit(False))
