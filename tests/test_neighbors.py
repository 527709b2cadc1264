"""Grid nearest neighbours equal a brute-force search over all pairs (small inputs only)."""

from __future__ import annotations

import math

import pandas as pd

from draftwise.functions import FEATURES
from draftwise.operators.neighbors import nearest_neighbors
from draftwise.plans import neighbors, players


def _brute(rows: list[dict], key: str, k: int, order: list[str]) -> dict:
    out = {}
    for a in rows:
        cands = []
        for b in rows:
            if b[key] == a[key]:
                continue
            d = math.sqrt(sum((float(a[f]) - float(b[f])) ** 2 for f in FEATURES))
            cands.append((d, *[b[c] for c in order], b[key]))
        cands.sort()
        out[a[key]] = [(c[-1], c[0]) for c in cands[:k]]
    return out


def _as_lists(df, key: str) -> dict:
    got: dict = {}
    for r in df.orderBy(key, "rank").collect():
        got.setdefault(r[key], []).append((r["neighbor"], r["dist"]))
    return got


def _same(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for q, exp in want.items():
        assert [n for n, _ in got[q]] == [n for n, _ in exp], q
        assert all(math.isclose(a, b, abs_tol=1e-12) for (_, a), (_, b) in zip(got[q], exp, strict=True))


def test_duplicates_and_ties(spark):
    # Made-up points: a block of identical vectors, ties at equal distance, a far outlier.
    pts = [(f"d{i:02d}", 5.0, 5.0, 5.0, 5.0) for i in range(12)]
    pts += [("a", 5.0, 5.0, 5.0, 6.0), ("b", 5.0, 5.0, 6.0, 5.0), ("c", 1.0, 1.0, 1.0, 1.0), ("z", 9.5, 0.0, 9.5, 0.0)]
    df = spark.createDataFrame(pd.DataFrame(pts, columns=["id", *FEATURES]))
    got = _as_lists(nearest_neighbors(df, "id", FEATURES, k=5, width=0.5, extent=16.0), "id")
    rows = [dict(zip(["id", *FEATURES], p, strict=True)) for p in pts]
    _same(got, _brute(rows, "id", 5, []))


def test_similar_players_matches_brute_force(spark, sf001):
    found = neighbors.similar_players(spark, sf001).withColumnRenamed("other", "neighbor")
    from draftwise.operators import profile as prof
    from draftwise.plans.common import Inputs

    profiles = prof.player_profiles(players.history_frame(spark, sf001), Inputs(spark, sf001).champions())
    rows = [r.asDict() for r in profiles.dropna(subset=list(FEATURES)).collect()]
    _same(_as_lists(found, "puuid"), _brute(rows, "puuid", 5, []))


def test_champion_neighbors_matches_brute_force(spark, sf001):
    found = neighbors.champion_neighbors(spark, sf001)
    champs = spark.read.parquet(f"{sf001}/champion_attrs.parquet").collect()
    assert len({c["champion"] for c in champs}) == len(champs)
    rows = [c.asDict() for c in champs]
    _same(_as_lists(found, "champion"), _brute(rows, "champion", 5, ["champion", *FEATURES]))
