"""Display labels of a rounded play-style profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels shown for an attribute value: low, medium, high, and the mark for a
# missing value.
BAND_LOW, BAND_MEDIUM, BAND_HIGH, BAND_MISSING = "Baixo", "Médio", "Alto", "—"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _missing(v: Column) -> Column:
    return v.isNull() | F.isnan(v)


def attribute_band(c: Column | str, cuts: tuple[float, float] = (4.0, 7.0)) -> Column:
    """Below the first cut low, below the second medium, else high; NULL or NaN missing."""
    v = _col(c).cast("double")
    return (
        F.when(_missing(v), F.lit(BAND_MISSING))
        .when(v < F.lit(cuts[0]), F.lit(BAND_LOW))
        .when(v < F.lit(cuts[1]), F.lit(BAND_MEDIUM))
        .otherwise(F.lit(BAND_HIGH))
    )


def attribute_pct(c: Column | str, scale: float = 10.0) -> Column:
    """Percentage of the attribute scale, ``v * (100 / scale)`` clamped to 0-100; missing gives 0."""
    v = _col(c).cast("double")
    if scale <= 0:
        return F.lit(0.0)
    factor = 100.0 / scale
    pct = F.least(F.lit(100.0), F.greatest(F.lit(0.0), v * F.lit(factor)))
    return F.when(_missing(v), F.lit(0.0)).otherwise(pct)


def dominant_attribute(cols: Sequence[tuple[str, Column | str]]) -> Column:
    """Name of the largest non-missing value; ties go to the earlier column; none gives NULL."""
    entries = F.array(
        *[
            F.struct(
                _col(c).cast("double").alias("v"),
                F.lit(-i).alias("order"),
                F.lit(name).alias("name"),
            )
            for i, (name, c) in enumerate(cols)
        ]
    )
    valid = F.filter(entries, lambda e: ~_missing(e["v"]))
    return F.array_max(valid)["name"]


def roles_text(roles: Column | str) -> Column:
    """Favourite roles joined by ``', '``, a NULL role written as ``''``."""
    return F.array_join(_col(roles), ", ", "")


def display_tenths(c: Column | str) -> Column:
    """A value as the page shows it: ``Math.round(v * 10) / 10``; missing gives 0.

    ``Math.round`` rounds halves up (towards positive infinity), unlike Python.
    """
    v = _col(c).cast("double")
    return F.when(_missing(v), F.lit(0.0)).otherwise(F.floor(v * F.lit(10.0) + F.lit(0.5)) / F.lit(10.0))


def player_title(name: Column | str, tag: Column | str) -> Column:
    """The page heading of a report: ``"<name> #<tag>"``."""
    return F.concat(_col(name), F.lit(" #"), _col(tag))
