"""Physical plans of the core jobs: no Python UDFs, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from draftwise.plans import matches, players, requests
from draftwise.plans.common import Inputs
from tests import builders as b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [matches.build_meta, players.build_history, players.recommend, requests.player_report])
def test_core_plans_stay_in_the_jvm(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_meta_scan_reads_only_three_participant_fields(spark, sf0001):
    plan = _plan(matches.champion_role_stats(spark, sf0001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "championName" in schema and "individualPosition" in schema and "win" in schema
    assert "riotIdGameName" not in schema and "goldEarned" not in schema


def test_history_window_limits_each_player_before_the_shuffle(spark, sf0001):
    plan = players.history_frame(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_copies_of_a_match_combine_before_the_shuffle(spark, sf0001):
    """The newest-delivery choice is a partial aggregate below its exchange on match_id."""
    from draftwise.operators.participants import newest_deliveries
    from draftwise.plans.common import Inputs

    records = Inputs(spark, sf0001).records(["puuid", "win"], ())
    plan = _plan(newest_deliveries(records, ["puuid", "win"]))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(match_id" in line)
    assert any("partial_max_by" in line for line in lines[exchange + 1:])
    assert any("max_by" in line and "partial_" not in line for line in lines[:exchange])


def test_matches_that_come_once_cross_no_shuffle(spark, sf0001):
    from draftwise.operators.participants import newest_deliveries
    from draftwise.plans.common import Inputs

    records = Inputs(spark, sf0001).records(["puuid", "win"], ())
    plan = newest_deliveries(records, ["puuid", "win"])._jdf.queryExecution().optimizedPlan().toString()
    once = plan[plan.index("Union"):plan.index("max_by")]
    assert "LeftAnti" in once and "strategy=broadcast" in once


def test_history_shuffles_no_whole_matches(spark, sf0001):
    """Entries are rows of listed players before they are joined; no array of participants gets there."""
    plan = players.history_frame(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert any("puuid" in line for line in joins)


def test_activity_does_not_multiply_entries(spark, sf0001):
    from draftwise.plans import activity

    assert "Expand" not in _plan(activity.player_activity(spark, sf0001))


def test_statuses_come_from_a_stored_history(spark, sf0001):
    assert "match_records" not in _plan(requests.request_status_summary(spark, sf0001))


def test_matches_of_other_players_are_left_out_where_they_are_read(spark, tmp_path, monkeypatch):
    matches_of_all = [b.record(f"M{i}", i, [b.entry(f"p{i}", "A")]) for i in range(50)]
    b.records(spark, matches_of_all).write.parquet(f"{tmp_path}/match_records.parquet")
    listing = b.index(spark, [("p3", "M3", 3), ("p3", "M7", 7)])
    monkeypatch.setattr(players.hist, "classify_listing", lambda recent, records, _: records)
    read = players.classify(Inputs(spark, str(tmp_path)), listing, players=listing.select("puuid"))
    assert sorted(r["match_id"] for r in read.collect()) == ["M3", "M7"]
