"""Display, report and neighbour jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from draftwise.plans import catalog, matches, neighbors, players, requests
from draftwise.plans import reference_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    ("history_catalog_misses", players.history_catalog_misses, sql.HISTORY_CATALOG_MISSES, ["champion"]),
    ("format_recommendations", requests.format_recommendations, sql.format_recommendations(catalog.IMAGE_BASE), ["puuid", "rank"]),
    ("recommendation_tag_lists", requests.recommendation_tag_lists, sql.recommendation_tag_lists(catalog.IMAGE_BASE), ["puuid", "rank"]),
    ("player_report", requests.player_report, sql.player_report(catalog.IMAGE_BASE), ["request_id"]),
    ("champion_neighbors", neighbors.champion_neighbors, sql.CHAMPION_NEIGHBORS, ["champion", "rank"]),
    ("similar_players", neighbors.similar_players, sql.SIMILAR_PLAYERS, ["puuid", "rank"]),
    ("counter_picks", players.counter_picks, sql.COUNTER_PICKS, ["lane", "champion", "opponent"]),
    ("player_trend", players.player_trend, sql.PLAYER_TREND, ["puuid"]),
    ("meta_shift", matches.meta_shift, sql.META_SHIFT, ["champion", "role", "patch"]),
    ("champion_pool", players.champion_pool, sql.CHAMPION_POOL, ["puuid"]),
]


@pytest.mark.parametrize("name,job,statement,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, statement, key):
    assert_same(job(spark, sf001), duck(sf001), statement, key=key)
