"""How the recommender would have done in the past, and which score weights would have done best.

Recommendations are made from what was known at a moment and compared with what
players chose afterwards. Known are the deliveries ingested and the matches
listed before that moment: two clocks, since a match can be delivered late.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftwise.functions import DEFAULT_WEIGHTS
from draftwise.operators.history import classify_history, history_rows
from draftwise.operators.uptake import player_matches

TERMS = ("similarity", "win_rate", "popularity", "difficulty_fit")

# Weights are whole numbers of so many parts of 1; ten parts are found on the
# first grid, the others by going on from the best.
PARTS = 80
GRID = 8

# Weight sets that a task scores at a time.
_SETS = 64


def known_at(index: DataFrame, records: DataFrame, moment: Column) -> tuple[DataFrame, DataFrame]:
    """The listings and deliveries of before ``moment``."""
    return index.where(F.col("match_ts") < moment), records.where(F.col("ingested_at") < moment)


def known_history(index: DataFrame, records: DataFrame, moment: Column, n: int = 50) -> DataFrame:
    """Player histories as they would have been built at ``moment``."""
    return history_rows(classify_history(*known_at(index, records, moment), n))


def picks_since(records: DataFrame, moment: Column) -> DataFrame:
    """(puuid, champion, games, wins) of the matches played at ``moment`` or later, from all deliveries."""
    later = player_matches(records).where((F.col("match_ts") >= moment) & F.col("puuid").isNotNull())
    return later.groupBy("puuid", "champion").agg(F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins"))


def backtest(recommended: DataFrame, picks: DataFrame) -> DataFrame:
    """(rank, recommended, active, adopted, games, wins) for each rank of ``recommended`` (puuid, rank, champion).

    ``active`` counts the players with any later match, ``adopted`` those who
    played the champion, ``games`` and ``wins`` their matches with it.
    """
    active = picks.select("puuid").distinct().withColumn("active", F.lit(True))
    return (
        recommended.select("puuid", "rank", "champion")
        .join(active, "puuid", "left")
        .join(picks, ["puuid", "champion"], "left")
        .groupBy("rank")
        .agg(
            F.count(F.lit(1)).alias("recommended"),
            F.count("active").alias("active"),
            F.count("games").alias("adopted"),
            F.coalesce(F.sum("games"), F.lit(0)).alias("games"),
            F.coalesce(F.sum("wins"), F.lit(0)).alias("wins"),
        )
    )


class Weights(NamedTuple):
    """A weight for each of ``TERMS``, with the recommendations taken up under it and under the usual weights."""

    weights: tuple[float, ...]
    hits: int
    default_hits: int


def choices(scored: DataFrame, picks: DataFrame) -> DataFrame:
    """(puuid, candidates): the scored candidates of each player who later played one of them.

    No weights can lead to a hit for the other players. Candidates are in order
    of champion and role, which decides between equal scores; their number is
    bounded by the meta table.
    """
    taken = picks.where("champion is not null").select("puuid", "champion", F.lit(True).alias("taken"))
    marked = scored.where("score is not null").join(taken, ["puuid", "champion"], "left")
    candidate = F.struct("champion", "role", *TERMS, F.coalesce("taken", F.lit(False)).alias("taken"))
    players = marked.groupBy("puuid").agg(F.array_sort(F.collect_list(candidate)).alias("candidates"), F.count("taken").alias("n"))
    return players.where("n > 0").drop("n")


def _player_hits(terms: np.ndarray, champion: np.ndarray, taken: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """For each weight set, the different champions among the player's top ``k`` that were taken up."""
    # Added left to right, as in hybrid_score: equal numbers give equal ranks.
    score = terms[0][:, None] * weights[:, 0]
    for term, weight in zip(terms[1:], weights.T[1:]):
        score = score + term[:, None] * weight
    every, hits, seen = np.arange(len(weights)), np.zeros(len(weights), np.int64), []
    for _ in range(min(k, len(champion))):
        best = score.argmax(axis=0)  # the first of equals
        new = taken[best]
        for other in seen:
            new = new & (champion[best] != champion[other])
        hits += new
        seen.append(best)
        score[best, every] = -np.inf
    return hits


def count_hits(players: DataFrame, sets: Sequence[tuple[float, ...]], k: int = 3) -> list[int]:
    """How many (player, champion) pairs each weight set recommends that were taken up; ``players`` as of ``choices``."""
    weights = np.array(sets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights), np.int64)
        for batch in batches:
            ends = np.append(0, np.cumsum(batch["candidates"].value_lengths().to_numpy()))
            rows = batch["candidates"].flatten()
            terms = np.array([rows.field(name).to_numpy() for name in TERMS])
            champion = rows.field("champion").dictionary_encode().indices.to_numpy()
            taken = rows.field("taken").to_numpy(zero_copy_only=False)
            for a, b in zip(ends[:-1], ends[1:]):
                for at in range(0, len(weights), _SETS):
                    total[at : at + _SETS] += _player_hits(terms[:, a:b], champion[a:b], taken[a:b], weights[at : at + _SETS], k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "hits"])

    sums = players.select("candidates").mapInArrow(run, "i long, hits long").groupBy("i").agg(F.sum("hits")).collect()
    found = dict(map(tuple, sums))
    return [found.get(i, 0) for i in range(len(sets))]


def tune_weights(players: DataFrame, k: int = 3) -> Weights:
    """Weights with the most hits: the best of all multiples of 0.1, and what smaller steps from there gain.

    ``players`` (as of ``choices``) is read once for each step size and so should be stored.
    """
    known: dict[tuple[int, ...], int] = {}

    def weights(parts: tuple[int, ...]) -> tuple[float, ...]:
        return tuple(p / PARTS for p in parts)

    def count(sets: list[tuple[int, ...]]) -> None:
        new = [s for s in sets if s not in known]
        known.update(zip(new, count_hits(players, [weights(s) for s in new], k) if new else []))

    firsts = product(range(0, PARTS + 1, GRID), repeat=len(TERMS) - 1)
    count([(*first, PARTS - sum(first)) for first in firsts if sum(first) <= PARTS])
    usual = tuple(round(w * PARTS) for w in DEFAULT_WEIGHTS)
    # Of equally good sets the one closest to the usual weights.
    rank = lambda s: (known[s], -sum(abs(a - b) for a, b in zip(s, usual)), s)
    best, step = max(known, key=rank), GRID // 2
    while step:
        moves = [(i, j) for i in range(len(best)) for j in range(len(best)) if i != j and best[i] >= step]
        count([tuple(x - step * (at == i) + step * (at == j) for at, x in enumerate(best)) for i, j in moves])
        best, step = max(known, key=rank), step // 2
    return Weights(weights(best), known[best], known[usual])
