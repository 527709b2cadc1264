"""Match-level, catalog, request and activity jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from draftwise.plans import activity, catalog, matches, players, requests
from draftwise.plans import reference_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    ("participants_flat", matches.participants_flat, sql.PARTICIPANTS_FLAT, ["match_id", "ingested_at", "slot"]),
    ("first_participant", matches.first_participant, sql.FIRST_PARTICIPANT, ["match_id", "ingested_at", "slot"]),
    ("match_rejects", matches.match_rejects, sql.MATCH_REJECTS, None),
    ("kda_values", matches.kda_values, sql.KDA_VALUES, ["match_id", "ingested_at", "slot"]),
    ("duplicate_participants", matches.duplicate_participants, sql.DUPLICATE_PARTICIPANTS, None),
    ("match_outcome_check", matches.match_outcome_check, sql.MATCH_OUTCOME_CHECK, None),
    ("duplicate_deliveries", matches.duplicate_deliveries, sql.DUPLICATE_DELIVERIES, ["match_id"]),
    ("match_field_nulls", matches.match_field_nulls, sql.MATCH_FIELD_NULLS, ["field"]),
    ("role_mismatch_rates", matches.role_mismatch_rates, sql.ROLE_MISMATCH_RATES, ["champion"]),
    ("meta_by_patch", matches.meta_by_patch, sql.META_BY_PATCH, ["patch", "champion", "role"]),
    ("meta_distinct_matches", matches.meta_distinct_matches, sql.META_DISTINCT_MATCHES, ["champion", "role"]),
    ("champion_role_kda", matches.champion_role_kda, sql.CHAMPION_ROLE_KDA, ["champion", "role"]),
    ("pick_share_by_role", matches.pick_share_by_role, sql.PICK_SHARE_BY_ROLE, ["role", "champion"]),
    ("attach_matches", players.attach_matches, sql.ATTACH_MATCHES, ["puuid", "match_id"]),
    ("player_activity", activity.player_activity, sql.PLAYER_ACTIVITY, ["puuid"]),
    ("player_champion_stats", activity.player_champion_stats, sql.PLAYER_CHAMPION_STATS, ["puuid", "champion"]),
    ("daily_match_volume", activity.daily_match_volume, sql.DAILY_MATCH_VOLUME, ["day"]),
    ("ingestion_lag", activity.ingestion_lag, sql.INGESTION_LAG, ["day"]),
    ("current_catalog", catalog.current_catalog, sql.CURRENT_CATALOG, ["entry_key"]),
    ("assign_lane", catalog.assign_lane, sql.ASSIGN_LANE, None),
    ("build_catalog", catalog.build_catalog, sql.BUILD_CATALOG, None),
    ("catalog_coverage", catalog.catalog_coverage, sql.CATALOG_COVERAGE, None),
    ("catalog_version_diff", catalog.catalog_version_diff, sql.CATALOG_VERSION_DIFF, ["id"]),
    ("lane_list_issues", catalog.lane_list_issues, sql.LANE_LIST_ISSUES, ["issue", "champion"]),
    ("champion_key_collisions", catalog.champion_key_collisions, sql.CHAMPION_KEY_COLLISIONS, ["key"]),
    ("parse_player_ids", requests.parse_player_ids, sql.PARSE_PLAYER_IDS, ["request_id"]),
    ("resolve_accounts", requests.resolve_accounts, sql.RESOLVE_ACCOUNTS, ["request_id"]),
    ("request_status_summary", requests.request_status_summary, sql.REQUEST_STATUS_SUMMARY, ["status"]),
    ("profile_cards", requests.profile_cards, sql.PROFILE_CARDS, ["puuid"]),
]


@pytest.mark.parametrize("name,job,statement,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, statement, key):
    assert_same(job(spark, sf001), duck(sf001), statement, key=key)
