"""Key helpers: champion-name folding and player-id parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: Column | str, keep: str = "a-z0-9") -> Column:
    """Lower-case a name and drop every character outside the ``keep`` class.

    With the default, ``"Kai'Sa"`` and ``"kaisa"`` fold to the same key while
    digits survive (``"R2-D0"`` gives ``"r2d0"``).
    """
    return F.regexp_replace(F.lower(_col(c)), f"[^{keep}]", "")


def parse_player_id(c: Column | str) -> Column:
    """Split a typed ``Name#TAG`` into ``struct(name, tag, valid)``.

    Valid only with exactly one ``#``. Parts are kept untrimmed and may be empty
    (``"a#"`` has tag ``""``); an invalid id has NULL name and tag.
    """
    parts = F.split(_col(c), "#", -1)
    valid = F.coalesce(F.size(parts) == 2, F.lit(False))
    return F.struct(
        F.when(valid, F.get(parts, 0)).alias("name"),
        F.when(valid, F.get(parts, 1)).alias("tag"),
        valid.alias("valid"),
    )
