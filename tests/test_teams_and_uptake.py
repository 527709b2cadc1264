"""Synergy, teammates, uptake, account suggestions and day counts, with rows worked out by hand (all made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from draftwise import schemas
from draftwise.operators import activity, matchups, participants, report, teams, uptake
from tests import builders as b


def _match(match_id, minutes, players, **more):
    entries = [b.entry(p, c, team_id=team, win=win) for p, c, team, win in players]
    return b.record(match_id, minutes, entries, **more)


def test_synergy_counts_a_pair_once_per_team(spark):
    rows = [
        _match("M1", 0, [("p1", "B", 100, True), ("p2", "A", 100, None), ("p3", "B", 100, False), ("p4", "A", 200, False)]),
        _match("M2", 9, [("p1", "A", 100, False), ("p2", "B", 100, False), ("p3", "", 100, False), ("p4", "C", None, True)]),
        _match("M2", 9, [("p1", "A", 100, True), ("p2", "C", 100, True)], ingested_after=1),  # older delivery
    ]
    found = [tuple(r) for r in teams.champion_synergy(b.records(spark, rows)).collect()]
    assert found == [("A", "B", 2, 1, 0.5)]


def test_usual_teammates_use_the_first_entry_and_break_ties_by_id(spark):
    rows = [
        _match("M1", 0, [("p1", "A", 100, True), ("p3", "B", 100, True), ("p2", "C", 100, True), ("p1", "D", 200, False)]),
        _match("M2", 9, [("p1", "A", 100, None), ("p3", "B", 100, False), ("p4", "C", 200, True)]),
        _match("M3", 9, [("p1", "A", None, True), ("p4", "B", None, True)]),
    ]
    found = teams.usual_teammates(b.records(spark, rows), k=1).collect()
    assert sorted(map(tuple, found)) == [("p1", 1, "p3", 2, 1), ("p2", 1, "p1", 1, 1), ("p3", 1, "p1", 2, 1)]


def test_teammates_and_champions_of_some_players_are_those_among_all(spark):
    rows = [_match(f"M{i}", i, [(f"p{(i * j) % 7}", "AB"[i % 2], 100, i % 3 == 0) for j in range(1, 6)]) for i in range(1, 30)]
    records, of = b.records(spark, rows), spark.createDataFrame([("p1",), ("p5",), ("p1",), ("absent",)], "puuid string")
    for found in (teams.usual_teammates, activity.player_champion_stats):
        wanted = {tuple(r) for r in found(records).where("puuid in ('p1', 'p5')").collect()}
        some = [tuple(r) for r in found(records, of=of).collect()]
        assert wanted and sorted(some) == sorted(wanted)


def test_recommendations_for_usual_teammates(spark):
    mates = spark.createDataFrame([("p1", "m1"), ("p1", "m2"), ("p1", "m3"), ("p1", "new"), ("p2", "m1")], "puuid string, teammate string")
    games = [("m1", "X", 5), ("m1", "W", 5), ("m1", None, 9), ("m2", "W", 1), ("m3", "Y", 2)]
    champions = teams.teammate_champions(mates, spark.createDataFrame(games, "puuid string, champion string, games long"))
    assert {r["puuid"]: sorted(r["mates"]) for r in champions.collect()} == {"p1": ["W", "W", "Y"], "p2": ["W"]}
    synergy = [("A", "W", 10, 5), ("A", "Y", 10, 10), ("B", "W", 15, 10), ("C", "W", 9, 9), ("D", "W", 20, 0), ("W", "Z", 15, 10)]
    candidates = spark.createDataFrame([("p1", c) for c in "AABCDEZ"] + [("p2", "C"), ("p3", "A")], "puuid string, champion string")
    table = spark.createDataFrame(synergy, "champion_a string, champion_b string, games long, wins long")
    found = teams.teammate_recommendations(candidates, champions, table, min_games=10)
    expected = [("p1", 1, "C", 18, 18, 1.0), ("p1", 2, "A", 30, 20, 20 / 30), ("p1", 3, "B", 30, 20, 20 / 30)]
    assert sorted(map(tuple, found.collect())) == expected


def test_uptake_counts_later_matches_only(spark):
    day = 24 * 60
    rows = [
        _match("M0", 5, [("p1", "A", 100, True)]),  # at the moment of serving: not later
        _match("M1", 6, [("p1", "B", 100, True)]),
        _match("M2", 3 * day, [("p1", "A", 100, None)]),
        _match("M3", 2 * day, [("p1", "A", 100, True), ("p1", "B", 100, False)]),
    ]
    log = [(1, "p1", b.ts(5), 2, "A"), (1, "p1", b.ts(8), 1, "A"), (2, "p1", b.ts(3 * day), 1, "A"), (3, "p9", b.ts(0), 1, "A")]
    served = spark.createDataFrame(log, schemas.SERVED_RECOMMENDATIONS)
    found = uptake.recommendation_uptake(served, b.records(spark, rows))
    rows = sorted(tuple(r) for r in found.select("request_id", "rank", "later_matches", "games", "wins", F.unix_micros("first_played_at")).collect())
    first = int(b.ts(2 * day).timestamp() * 1_000_000)
    assert rows == [(1, 1, 3, 2, 1, first), (2, 1, 0, 0, 0, None), (3, 1, 0, 0, 0, None)]


def test_suggestions_ignore_case_and_invisible_characters(spark):
    accounts = spark.createDataFrame([("a1", "Él Níño", "BR1"), ("a2", "él​ NÍÑO", "br 1"), ("a3", "other", "BR1")], "puuid string, game_name string, tag_line string")
    resolved = spark.createDataFrame(
        [(1, " ÉL níño", "Br1 ", "unknown_account"), (2, "other", "BR1", "ok"), (3, " ", "BR1", "unknown_account")],
        "request_id long, name string, tag string, status string",
    )
    found = sorted(map(tuple, report.suggest_accounts(resolved, accounts).collect()))
    assert found == [(1, "a1", "Él Níño#BR1"), (1, "a2", "él​ NÍÑO#br 1")]


def test_a_match_counts_on_every_day_that_a_delivery_names(spark):
    rows = [
        _match("M1", 0, [("p1", "A", 100, True)]),
        _match("M1", 24 * 60, [("p2", "A", 100, True), ("p3", "A", 100, True)]),
        b.record("M2", 24 * 60, None),
    ]
    found = sorted(map(tuple, activity.daily_match_volume(b.records(spark, rows)).collect()))
    assert found == [(dt.date(2026, 6, 1), 1, 3), (dt.date(2026, 6, 2), 2, 3)]


def test_deliveries_a_microsecond_apart_differ(spark):
    (first,) = [_match("M1", 0, [("p1", "A", 100, True)])]
    second = (first[0], first[1] + dt.timedelta(microseconds=1), *first[2:])
    (found,) = participants.duplicate_deliveries(b.records(spark, [first, second])).collect()
    assert found["content_differs"] and found["distinct_ingests"] == 1


def test_a_lane_with_an_unnamed_third_player_is_no_duel(spark):
    duel = [("p1", "A", 100, True), ("p2", "B", 200, False)]
    rows = [_match("M1", 0, duel), _match("M2", 0, [*duel, ("p3", None, 200, False)])]
    found = matchups.counter_picks(b.records(spark, rows), min_games=1)
    assert sorted((r["champion"], r["games"]) for r in found.collect()) == [("A", 1), ("B", 1)]
