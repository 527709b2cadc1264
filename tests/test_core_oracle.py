"""The core jobs against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from draftwise.plans import matches, players
from draftwise.plans import reference_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    ("build_meta", matches.build_meta, sql.BUILD_META, ["champion", "role"]),
    ("champion_role_stats", matches.champion_role_stats, sql.CHAMPION_ROLE_STATS, ["champion", "role"]),
    ("build_history", players.build_history, sql.BUILD_HISTORY, ["puuid", "match_id"]),
    ("history_rejects", players.history_rejects, sql.HISTORY_REJECTS, ["puuid", "match_id"]),
    ("recent_match_index", players.recent_match_index, sql.RECENT_MATCH_INDEX, ["puuid", "match_id"]),
    ("played_champions", players.played_champions, sql.PLAYED_CHAMPIONS, ["puuid", "champion"]),
    ("role_counts", players.role_counts, sql.ROLE_COUNTS, ["puuid", "role"]),
    ("favorite_roles", players.favorite_roles, sql.FAVORITE_ROLES, ["puuid", "position"]),
    ("enrich_history", players.enrich_history, sql.ENRICH_HISTORY, None),
    ("player_profiles", players.player_profiles, sql.PLAYER_PROFILES, ["puuid"]),
    ("format_profile", players.format_profile, sql.FORMAT_PROFILE, ["puuid"]),
    ("role_candidates", players.role_candidates, sql.ROLE_CANDIDATES, ["puuid", "champion", "role"]),
    ("candidate_scores", players.candidate_scores, sql.CANDIDATE_SCORES, None),
    ("recommend", players.recommend, sql.RECOMMEND, ["puuid", "rank"]),
    ("recommend_distinct", players.recommend_distinct, sql.RECOMMEND_DISTINCT, ["puuid", "rank"]),
    ("recommend_normalized", players.recommend_normalized, sql.RECOMMEND_NORMALIZED, ["puuid", "rank"]),
]


@pytest.mark.parametrize("name,job,statement,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, statement, key):
    n = assert_same(job(spark, sf001), duck(sf001), statement, key=key)
    assert n > 0


ODD_CASES = [c for c in CASES if c[0] in ("build_meta", "build_history", "history_rejects", "player_profiles", "recommend", "recommend_normalized")]


@pytest.mark.parametrize("name,job,statement,key", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name, job, statement, key):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), duck(odd), statement, key=key)
