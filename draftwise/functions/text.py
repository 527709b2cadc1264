"""Text helpers for tags and image links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_tags(arr: Column | str) -> Column:
    """Tag array to comma-separated text; an empty array gives ``''``."""
    return F.array_join(_col(arr), ",")


def split_tags(c: Column | str) -> Column:
    """Comma-separated tag text to a clean list.

    Pieces are stripped of leading and trailing white space (a regex, since
    ``trim`` leaves tabs and line breaks), empty pieces are dropped and order is
    kept. NULL gives an empty list.
    """
    pieces = F.split(F.coalesce(_col(c), F.lit("")), ",", -1)
    stripped = F.transform(pieces, lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(stripped, lambda x: x != F.lit(""))


def splash_url(champion_id: Column | str, base: str) -> Column:
    return F.concat(F.lit(f"{base}/img/champion/splash/"), _col(champion_id), F.lit("_0.jpg"))


def icon_url(champion_id: Column | str, version: Column | str, base: str) -> Column:
    return F.concat(
        F.lit(f"{base}/"), _col(version), F.lit("/img/champion/"), _col(champion_id), F.lit(".png")
    )
