"""Numeric Column helpers: Python-compatible rounding, win flag and KDA."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2**27 + 1: splits a double into two 26-bit halves
# so that the rounding error of x * 10**n can be computed exactly.
_SPLITTER = 134217729.0
# From 2**52 on every double is an integer, so there is nothing to round.
_INTEGRAL = 4503599627370496.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def python_round(c: Column | str, digits: int) -> Column:
    """Round a double as Python's ``round(x, digits)`` does.

    Python rounds the exact binary value of ``x`` to the nearest multiple of
    ``10**-digits`` and sends exact ties to even. Spark's ``round`` and ``bround``
    work on the already-rounded product ``x * 10**digits`` and so disagree for
    values such as 2.675 (stored slightly below, Python gives 2.67). Here the
    product error ``err`` is recovered exactly with Dekker's two-product, and it
    decides the cases where the product lands on a tie it does not really hold.
    NULL stays NULL.
    """
    x = _col(c).cast("double")
    k = float(10**digits)
    p = x * F.lit(k)
    split = x * F.lit(_SPLITTER)
    hi = split - (split - x)
    err = (hi * F.lit(k) - p) + (x - hi) * F.lit(k)
    lower = F.floor(p).cast("double")
    tie = (p - lower) == F.lit(0.5)
    rounded = (
        F.when(tie & (err > 0), lower + F.lit(1.0))
        .when(tie & (err < 0), lower)
        .otherwise(F.rint(p))
    )
    return F.when(F.abs(p) >= F.lit(_INTEGRAL), x).otherwise(rounded / F.lit(k))


def win_flag(c: Column | str) -> Column:
    """1 for a true win flag, 0 for false or NULL."""
    return F.when(_col(c), F.lit(1)).otherwise(F.lit(0))


def kda_ratio(kills: Column | str, deaths: Column | str, assists: Column | str) -> Column:
    """Unrounded ``(kills + assists) / max(deaths, 1)``; NULL if any input is NULL."""
    k, d, a = _col(kills), _col(deaths), _col(assists)
    return F.when(d.isNotNull(), (k + a) / F.greatest(d, F.lit(1)))


def kda(kills: Column | str, deaths: Column | str, assists: Column | str, digits: int = 2) -> Column:
    """KDA ratio rounded as Python rounds, as the history shows it."""
    return python_round(kda_ratio(kills, deaths, assists), digits)
