"""Estimates stay within their stated error against exact answers computed by DuckDB."""

from __future__ import annotations

import math

from draftwise.plans import activity
from tests.oracle import duck

ENTRIES = """
WITH entries AS (SELECT unnest(info.participants) AS p FROM match_records)"""


def _key(champion, role):
    return (champion, role)


def test_distinct_players_within_relative_error(spark, sf001):
    got = {_key(r["champion"], r["role"]): r["players"] for r in activity.approx_players_per_champion_role(spark, sf001).collect()}
    exact = duck(sf001).execute(ENTRIES + """
        SELECT p.championName, p.individualPosition, count(DISTINCT p.puuid)
        FROM entries WHERE p.puuid IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    errors = [abs(got[_key(c, r)] - n) / n for c, r, n in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_error(spark, sf001):
    got = {_key(r["champion"], r["role"]): r for r in activity.approx_stat_quantiles(spark, sf001).collect()}
    values = duck(sf001).execute(ENTRIES + """
        SELECT p.championName, p.individualPosition,
               list(CASE WHEN p.deaths IS NOT NULL THEN (p.kills + p.assists) / greatest(p.deaths, 1) END) FILTER (WHERE p.kills IS NOT NULL AND p.deaths IS NOT NULL AND p.assists IS NOT NULL),
               list(p.totalDamageDealtToChampions) FILTER (WHERE p.totalDamageDealtToChampions IS NOT NULL),
               list(p.goldEarned) FILTER (WHERE p.goldEarned IS NOT NULL)
        FROM entries GROUP BY 1, 2""").fetchall()
    assert len(got) == len(values)
    for champion, role, kdas, damage, gold in values:
        row = got[_key(champion, role)]
        for name, vals in (("kda", kdas), ("damage", damage), ("gold", gold)):
            for q in (0.5, 0.9):
                est = row[f"{name}_p{int(q * 100)}"]
                if not vals:
                    assert est is None
                    continue
                ordered = sorted(vals)
                n = len(ordered)
                slack = max(1, math.ceil(0.01 * n))
                lo = sum(v < est for v in ordered)
                hi = sum(v <= est for v in ordered)
                assert est in ordered
                assert lo - slack <= q * n <= hi + slack, (champion, role, name, q)


def test_sampled_win_rates_cover_the_truth(spark, sf001):
    got = activity.sampled_meta(spark, sf001).collect()
    exact = {
        _key(c, r): w
        for c, r, w in duck(sf001).execute(ENTRIES + """
            SELECT p.championName, p.individualPosition, avg(CASE WHEN p.win THEN 1 ELSE 0 END)
            FROM entries GROUP BY 1, 2""").fetchall()
    }
    assert got and all(r["sample_games"] >= 30 for r in got)
    inside = sum(abs(exact[_key(r["champion"], r["role"])] - r["win_rate"]) <= 3 * r["std_error"] for r in got)
    assert inside >= 0.99 * len(got)
