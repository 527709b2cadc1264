"""Operators on small made-up inputs: the edge cases of each step and a hand-computed ranking."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from draftwise import schemas
from draftwise.operators import catalog as cat
from draftwise.operators import history as hist
from draftwise.operators import meta as meta_ops
from draftwise.operators import participants as parts
from draftwise.operators import profile as prof
from draftwise.operators import recommend as rec
from draftwise.operators import report as rep
from tests import builders as b


def test_null_or_empty_participants_give_no_entries(spark):
    df = b.records(spark, [b.record("M1", 0, None), b.record("M2", 1, []), b.record("M3", 2, [b.entry("p1", "A")])])
    assert parts.participants_flat(df).count() == 1
    reasons = sorted(r["reason"] for r in parts.match_rejects(df).collect())
    assert reasons == ["no_info", "no_participants"]


def test_support_threshold_is_strict_and_null_win_is_a_loss(spark):
    rows = [b.record(f"A{i}", i, [b.entry(f"p{i}", "A", "TOP")]) for i in range(100)]
    rows += [b.record(f"B{i}", i, [b.entry(f"q{i}", "B", "TOP")]) for i in range(101)]
    rows += [b.record("C1", 0, [b.entry("x", "C", "MIDDLE", win=True), b.entry("y", "C", "MIDDLE", win=False),
                                b.entry("z", "C", "MIDDLE", win=None)])]
    df = b.records(spark, rows)
    kept = {(r["champion"], r["role"]) for r in meta_ops.build_meta(df, 100).collect()}
    assert kept == {("B", "TOP")}
    c = [r for r in meta_ops.champion_role_stats(meta_ops.meta_rows(df)).collect() if r["champion"] == "C"][0]
    assert c["games"] == 3 and math.isclose(c["win_rate"], 1 / 3)


def test_first_entry_of_a_player_twice_in_a_match(spark):
    df = b.records(spark, [b.record("M1", 0, [b.entry("p1", "A"), b.entry("p2", "B"), b.entry("p1", "C")])])
    rows = parts.first_participant(df).where(F.col("puuid") == "p1").collect()
    assert [(r["slot"], r["champion"]) for r in rows] == [(0, "A")]
    dup = parts.duplicate_participants(df).collect()
    assert [(r["puuid"], r["occurrences"], r["first_slot"]) for r in dup] == [("p1", 2, 0)]


def test_few_other_keys_share_a_slot(spark):
    keys = spark.range(400_000).select("id", F.col("id").cast("string").alias("key"))
    slots = parts.key_slots(keys.where("id < 200000"), "key")
    found = parts.among_slots(keys, "key", slots)
    assert found.where("id < 200000").count() == 200_000
    assert found.where("id >= 200000").count() < 1_000
    assert parts.among_slots(keys, "key", slots, "left_anti").count() == 400_000 - found.count()


def test_cap_comes_before_rejection(spark):
    matches = [b.record(f"M{i:02d}", i, [b.entry("p1", "A", kills=None if i == 50 else 3)]) for i in range(51)]
    listing = b.index(spark, [("p1", f"M{i:02d}", i) for i in range(51)])
    history, rejects = hist.build_history(listing, b.records(spark, matches))
    assert history.count() == 49
    assert [(r["match_id"], r["reason"]) for r in rejects.collect()] == [("M50", "null_field")]
    assert "M00" not in {r["match_id"] for r in history.collect()}


def test_newest_usable_delivery_wins_and_missing_player_is_skipped(spark):
    rows = [
        b.record("M1", 0, [b.entry("p1", "A", win=False)], ingested_after=5),
        b.record("M1", 0, [b.entry("p1", "A", win=True)], ingested_after=50),  # corrected copy
        b.record("M1", 0, None, ingested_after=90),  # a later error body is not usable
        b.record("M2", 1, [b.entry("p1", "B")], ingested_after=5),
        b.record("M2", 1, [b.entry("p9", "B")], ingested_after=60),  # newest delivery lacks p1
    ]
    listing = b.index(spark, [("p1", "M1", 0), ("p1", "M2", 1), ("p1", "M3", 2)])
    history, rejects = hist.build_history(listing, b.records(spark, rows))
    assert [(r["match_id"], r["win"]) for r in history.collect()] == [("M1", 1)]
    assert [(r["match_id"], r["reason"]) for r in rejects.collect()] == [("M3", "no_match")]
    found = {r["match_id"]: r["found"] for r in hist.attach_matches(listing, b.records(spark, rows)).collect()}
    assert found == {"M1": "ok", "M2": "player_missing", "M3": "match_missing"}


def test_favourite_roles_count_blank_and_candidates_skip_it(spark):
    h = b.history(spark, [("p1", f"M{i}", "A", None) for i in range(3)]
                  + [("p1", "M3", "A", "TOP"), ("p1", "M4", "A", "TOP"), ("p1", "M5", "B", "MIDDLE")])
    fav = [(r["position"], r["role"]) for r in prof.favorite_roles(h).orderBy("position").collect()]
    assert fav == [(1, None), (2, "TOP")]
    m = b.meta(spark, [("C", "TOP", 0.5, 200), ("D", "MIDDLE", 0.5, 200), ("A", "TOP", 0.5, 200), ("B", "TOP", 0.5, 200)])
    cands = {(r["champion"], r["role"]) for r in rec.role_candidates(h, m).collect()}
    assert cands == {("C", "TOP")}  # A and B were played (B in another role)


def test_hand_computed_ranking(spark):
    champs = b.champions(spark, [("A", 8, 4, 2, 4), ("B", 4, 4, 6, 6), ("C", 6, 4, 4, 5), ("D", 9, 8, 4, 5), ("E", 6, 4, 4, 8)])
    h = b.history(spark, [("p1", "M1", "A", "TOP"), ("p1", "M2", "A", "TOP"), ("p1", "M3", "B", "TOP"), ("p1", "M4", "B", "MIDDLE")])
    m = b.meta(spark, [
        ("C", "MIDDLE", 0.45, 200), ("C", "TOP", 0.50, 102), ("D", "TOP", 0.55, 1000), ("E", "MIDDLE", 0.50, 150),
        ("X", "TOP", 0.70, 5000), ("A", "TOP", 0.60, 500), ("E", "JUNGLE", 0.90, 9000),
    ])
    top = rec.recommend(h, m, champs).orderBy("rank").collect()
    assert [(r["champion"], r["role"], round(r["score"], 4)) for r in top] == [
        ("C", "MIDDLE", 1.2103), ("C", "TOP", 1.1635), ("D", "TOP", 1.0775)]
    distinct = rec.recommend(h, m, champs, distinct=True).orderBy("rank").collect()
    assert [(r["champion"], r["role"], round(r["score"], 4)) for r in distinct] == [
        ("C", "MIDDLE", 1.2103), ("D", "TOP", 1.0775), ("E", "MIDDLE", 0.8717)]


def test_exact_and_folded_champion_keys(spark):
    champs = b.champions(spark, [("Aurelion Sol", 2, 3, 8, 7), ("Ahri", 3, 4, 8, 5)])
    h = b.history(spark, [("p1", "M1", "AurelionSol", "MIDDLE"), ("p1", "M2", "Ahri", "MIDDLE")])
    exact = prof.player_profiles(h, champs).collect()[0]
    folded = prof.player_profiles(h, champs, key_mode="normalized").collect()[0]
    assert (exact["matched_games"], exact["attack"]) == (1, 3.0)
    assert (folded["matched_games"], folded["attack"]) == (2, 2.5)


def test_games_of_a_champion_with_two_rows_weigh_twice_in_every_mean(spark):
    champs = b.champions(spark, [("A", 2, 1, 1, 1), ("A", 5, 1, 1, None), ("B", 9, 1, 1, 4)])
    h = b.history(spark, [("p1", "M1", "A", "TOP"), ("p1", "M2", "B", "TOP"), ("p1", "M3", "Z", "TOP")])
    h = h.withColumn("kills", F.when(F.col("champion") == "A", 8).otherwise(0)).withColumn("vision", F.substring("match_id", 2, 1).cast("int"))
    expected = {"attack": 16 / 3, "difficulty": 2.5, "avg_kills": 4.0, "avg_assists": 1.0, "avg_vision": 7 / 4, "games": 3, "matched_games": 2}
    for found in (prof.player_profiles(h, champs).collect()[0], prof.player_summary(h, champs).collect()[0]):
        assert {name: found[name] for name in expected} == expected
    shown = prof.format_profile(prof.player_profiles(h, champs)).collect()[0]
    assert (shown["attack"], shown["avg_kills"], shown["avg_vision"]) == (5.33, 4.0, 1.8)


def test_lanes_assets_and_versions(spark):
    feed_rows = [
        ("15.10.1", 0, 0, "Vayne", "Vayne", "Vayne", "t", "b", ["Marksman"], (10, 1, 1, 8)),
        ("15.10.1", 0, 1, "Zed", "Zed", "Zed", "t", "b", [], (9, 2, 1, 7)),
        ("15.10.1", 0, 2, "Other", "Other", "Vayne", "t", "b", ["Mage"], (1, 1, 9, 2)),
        ("15.9.1", 1, 0, "Vayne", "Vayne", "Vayne", "t", "b", ["Marksman"], (9, 1, 1, 8)),
    ]
    feed = spark.createDataFrame(feed_rows, schemas.CHAMPION_FEED)
    lanes = spark.createDataFrame(
        [("Top", 1, 0, "Vayne"), ("Bottom", 4, 0, "Vayne"), ("Utility", 5, 0, "Nobody")], schemas.LANE_LISTS
    )
    built = sorted((r["champion"], r["lane"], r["tags"]) for r in cat.build_catalog(feed, lanes).collect())
    assert built == [("Vayne", "Top", "Mage"), ("Vayne", "Top", "Marksman"), ("Zed", "Outros", "")]
    assert {r["version"] for r in cat.current_catalog(feed).collect()} == {"15.10.1"}
    assets = cat.build_assets(feed, "https://img.test", "15.10.1")
    index = {r["lookup_key"]: r["id"] for r in cat.asset_index(assets).collect()}
    assert index["Vayne"] == "Other"  # a later entry's name takes the key of an earlier id
    diff = {r["id"]: r["change"] for r in cat.catalog_version_diff(feed).collect()}
    assert diff == {"Vayne": "changed", "Zed": "added", "Other": "added"}


def test_report_status_for_bad_requests(spark):
    requests = spark.createDataFrame(
        [(1, "ann#T1", b.T0), (2, "bob", b.T0), (3, "cid#T1", b.T0), (4, "dee#T1", b.T0), (5, "eve#T9", b.T0)],
        schemas.RECOMMENDATION_REQUESTS,
    )
    accounts = spark.createDataFrame(
        [("p1", "ann", "T1", "r", b.T0), ("p3", "cid", "T1", "r", b.T0), ("p4", "dee", "T1", "r", b.T0)],
        schemas.ACCOUNT_IDS,
    )
    resolved = rep.resolve_accounts(requests, accounts)
    h = b.history(spark, [("p1", "M1", "A", "TOP"), ("p4", "M2", "Unknown", "TOP")])
    champs = b.champions(spark, [("A", 5, 5, 5, 5)])
    profiles = prof.player_profiles(h, champs)
    has_history = h.select("puuid").distinct().withColumn("_history", F.lit(True))
    has_profile = profiles.where(F.col("attack").isNotNull()).select("puuid").withColumn("_profile", F.lit(True))
    statuses = {r["request_id"]: r["status"] for r in rep.player_status(resolved, has_history, has_profile).collect()}
    assert statuses == {1: "ok", 2: "invalid_id", 3: "no_history", 4: "no_profile", 5: "unknown_account"}


def test_batch_equals_players_one_at_a_time_and_ignores_partitioning(spark, sf001):
    from draftwise.plans import players as jobs
    from draftwise.plans.common import Inputs

    history = jobs.history_frame(spark, sf001).checkpoint()
    meta, small = jobs.stored_meta(spark, sf001)
    champs = Inputs(spark, sf001).champions()
    full = {tuple(r) for r in rec.recommend(history, meta, champs, broadcast_meta=small).collect()}
    some = [r["puuid"] for r in history.select("puuid").distinct().orderBy("puuid").limit(3).collect()]
    for puuid in some:
        alone = rec.recommend(history.where(F.col("puuid") == puuid), meta, champs, broadcast_meta=small)
        assert {tuple(r) for r in alone.collect()} == {t for t in full if t[0] == puuid}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = {tuple(r) for r in rec.recommend(history.repartition(5), meta, champs, broadcast_meta=small).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert other == full
    played = {(r["puuid"], r["champion"]) for r in history.select("puuid", "champion").collect()}
    assert not {(t[0], t[2]) for t in full} & played


def test_salted_role_join_equals_the_broadcast_one(spark, sf001):
    from draftwise.plans import players as jobs
    from draftwise.plans.common import Inputs

    history = jobs.history_frame(spark, sf001).checkpoint()
    meta, _ = jobs.stored_meta(spark, sf001)
    champs = Inputs(spark, sf001).champions()
    broadcast = {tuple(r) for r in rec.recommend(history, meta, champs, broadcast_meta=True).collect()}
    salted = {tuple(r) for r in rec.recommend(history, meta, champs, broadcast_meta=False).collect()}
    assert salted == broadcast and broadcast


def test_account_ties_take_the_latest_then_the_smallest_id(spark):
    requests = spark.createDataFrame([(1, "ann#T1", b.T0), (2, " ann#T1", b.T0)], schemas.RECOMMENDATION_REQUESTS)
    accounts = spark.createDataFrame(
        [
            ("p9", "ann", "T1", "r", b.ts(5)),
            ("p3", "ann", "T1", "r", b.ts(10)),
            ("p2", "ann", "T1", "r", b.ts(10)),
            ("p1", "Ann", "T1", "r", b.ts(99)),  # other case: not the same name
        ],
        schemas.ACCOUNT_IDS,
    )
    got = {r["request_id"]: (r["status"], r["puuid"]) for r in rep.resolve_accounts(requests, accounts).collect()}
    assert got == {1: ("ok", "p2"), 2: ("unknown_account", None)}
