"""Scoring terms of the content-based recommender."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four champion attributes that make up the play-style vector, in the order
# the distance sums them.
FEATURES = ("attack", "defense", "magic", "difficulty")
# Weights of similarity, win rate, popularity and difficulty fit in the score.
DEFAULT_WEIGHTS = (0.4, 0.4, 0.1, 0.1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance(items: Sequence[Column | str], profile: Sequence[Column | str]) -> Column:
    """Unscaled Euclidean distance, squared differences summed left to right."""
    total = None
    for a, b in zip(items, profile, strict=True):
        diff = _col(a) - _col(b)
        term = diff * diff
        total = term if total is None else total + term
    return F.sqrt(total)


def similarity(dist: Column | str) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + _col(dist))


def popularity(games: Column | str) -> Column:
    """``ln(1 + games)``; not normalised, so it grows without bound."""
    return F.log1p(_col(games))


def difficulty_fit(difficulty: Column | str, mean_difficulty: Column | str, scale: float = 10.0) -> Column:
    """``(scale - |d - mean|) / scale``, not clamped."""
    return (F.lit(scale) - F.abs(_col(difficulty) - _col(mean_difficulty))) / F.lit(scale)


def hybrid_score(
    sim: Column | str,
    win_rate: Column | str,
    pop: Column | str,
    fit: Column | str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
) -> Column:
    """Weighted sum of the four terms, added left to right."""
    w1, w2, w3, w4 = weights
    return (
        _col(sim) * F.lit(w1)
        + _col(win_rate) * F.lit(w2)
        + _col(pop) * F.lit(w3)
        + _col(fit) * F.lit(w4)
    )
