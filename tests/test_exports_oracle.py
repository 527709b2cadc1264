"""Round trips through the exchange formats against DuckDB statements of the source tables."""

from __future__ import annotations

import pytest

from draftwise.plans import catalog, exports
from draftwise.plans import reference_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    ("export_history_csv", exports.export_history_csv, sql.EXPORT_HISTORY_CSV, ["puuid", "match_id"]),
    ("export_catalog_csv", exports.export_catalog_csv, sql.EXPORT_CATALOG_CSV, None),
    ("export_assets_json", exports.export_assets_json, sql.export_assets_json(catalog.IMAGE_BASE), ["key"]),
    ("build_assets", catalog.build_assets, sql.build_assets(catalog.IMAGE_BASE), ["id"]),
    ("asset_index", catalog.asset_index, sql.asset_index(catalog.IMAGE_BASE), ["lookup_key"]),
]


@pytest.mark.parametrize("name,job,statement,key", CASES, ids=[c[0] for c in CASES])
def test_round_trip_matches_reference_sql(spark, sf001, name, job, statement, key):
    assert_same(job(spark, sf001), duck(sf001), statement, key=key)


def test_report_lines_keep_every_request(spark, sf001):
    served = exports.export_report_json(spark, sf001)
    assert "invocador" in served.columns and "recomendacoes" in served.columns
    con = duck(sf001)
    (n,) = con.execute("SELECT count(*) FROM recommendation_requests").fetchone()
    assert served.count() == n


def test_report_lines_are_an_exact_round_trip(spark, sf0001):
    from draftwise.plans.requests import player_report_frame
    from tests.oracle import spark_rows

    written = spark_rows(exports.export_report_json(spark, sf0001))
    direct = spark_rows(exports.served_report(player_report_frame(spark, sf0001)))
    assert sorted(written, key=repr) == sorted(direct, key=repr)
