"""The recommender judged by later matches, with rows worked out by hand (all made up)."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from draftwise.operators import backtest as bt
from draftwise.operators import recommend as rec
from draftwise.operators.meta import build_meta
from draftwise.plans import backtest as jobs
from tests import builders as b

CUTOFF = 1000


def moment():
    return F.to_timestamp(F.lit(b.ts(CUTOFF).isoformat()))


def solo(match_id, minutes, player, champion, **more):
    win = more.pop("win", True)
    return b.record(match_id, minutes, [b.entry(player, champion, win=win)], **more)


PAST = [
    solo("M1", 1, "p1", "A"),
    solo("M2", 2, "p2", "B"),
    *[solo(f"C{i}", 3 + i, "x", "C") for i in range(3)],
    *[solo(f"D{i}", 9 + i, "x", "D", win=False) for i in range(3)],
]
LISTED = [("p1", "M1", 1), ("p2", "M2", 2)]


def recommended(spark, rows, listed):
    records, index = b.records(spark, rows), b.index(spark, listed)
    history = bt.known_history(index, records, moment())
    meta = build_meta(bt.known_at(index, records, moment())[1], 2)
    champions = b.champions(spark, [(c, 5, 5, 5, 5) for c in "ABCDE"])
    return rec.recommend(history, meta, champions)


def test_nothing_from_the_cutoff_on_changes_what_is_recommended(spark):
    later = [
        solo("M1", 1, "p1", "E", ingested_after=CUTOFF),  # a correction that came later
        *[solo(f"E{i}", 5, "x", "E", ingested_after=CUTOFF - 5) for i in range(9)],  # played before, delivered at the cutoff
        *[solo(f"F{i}", CUTOFF, "p1", "C") for i in range(9)],
    ]
    key = ["puuid", "rank", "champion", "score"]
    before = sorted(map(tuple, recommended(spark, PAST, LISTED).select(key).collect()))
    assert [r[:3] for r in before] == [("p1", 1, "C"), ("p1", 2, "D"), ("p2", 1, "C"), ("p2", 2, "D")]
    after = recommended(spark, PAST + later, [*LISTED, *[("p1", f"F{i}", CUTOFF) for i in range(9)], ("p3", "F0", CUTOFF)])
    assert sorted(map(tuple, after.select(key).collect())) == before


def test_backtest_counts_players_matches_and_wins(spark):
    later = [
        solo("N1", CUTOFF, "p1", "C"),
        solo("N2", CUTOFF + 5, "p1", "C", win=None),
        solo("N3", CUTOFF - 1, "p2", "D"),  # not later
        solo("N4", CUTOFF + 7, "p2", None),
        solo("N5", CUTOFF + 8, "p1", "D", ingested_after=1),  # replaced by the next
        solo("N5", CUTOFF + 8, "p1", "Z", ingested_after=2),
        b.record("N6", CUTOFF + 9, [b.entry("p2", "Z"), b.entry("p2", "C")]),  # the first entry counts
    ]
    picks = bt.picks_since(b.records(spark, PAST + later), moment())
    found = bt.backtest(recommended(spark, PAST, LISTED), picks)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2, 1, 2, 1), (2, 2, 2, 0, 0, 0)]


@pytest.fixture(scope="module")
def players(spark):
    """Candidates with made-up terms, many of them tied."""
    rows = []
    for p in range(40):
        for c in range(12):
            terms = [(p * 7 + c * k) % 5 / 4 for k in (3, 5, 7, 11)]
            rows.append((f"p{p}", f"c{c // 2}", f"r{c % 2}", *terms, 1.0))
    columns = ", ".join(f"{t} double" for t in [*bt.TERMS, "score"])
    scored = spark.createDataFrame([*rows, ("p0", "c9", "r0", None, 1.0, 1.0, 1.0, None)], f"puuid string, champion string, role string, {columns}")
    picks = spark.createDataFrame([(f"p{p}", f"c{p * 5 % 8}", 1, 1) for p in range(40)], "puuid string, champion string, games long, wins long")
    return scored, picks, bt.choices(scored, picks).checkpoint()


def test_hits_equal_those_of_the_recommender_itself(players):
    scored, picks, kept = players
    sets = [(0.4, 0.4, 0.1, 0.1), (0.0, 0.0, 0.0, 1.0), (0.3, 0.2, 0.5, 0.0)]
    expected = []
    for weights in sets:
        top = rec.top_recommendations(scored.where("score is not null").withColumn("score", rec.hybrid_score(*bt.TERMS, weights)))
        expected.append(top.select("puuid", "champion").distinct().join(picks, ["puuid", "champion"]).count())
    assert bt.count_hits(kept, sets) == expected and len(set(expected)) > 1


def test_no_grid_set_has_more_hits_than_the_tuned_weights(players):
    kept = players[2]
    found = bt.tune_weights(kept)
    grid = [tuple(x / 10 for x in (*s, 10 - sum(s))) for s in product(range(11), repeat=3) if sum(s) <= 10]
    assert len(grid) == 286 and found.hits >= max(bt.count_hits(kept, grid))
    assert found.default_hits == bt.count_hits(kept, [(0.4, 0.4, 0.1, 0.1)])[0] <= found.hits
    assert abs(sum(found.weights) - 1) < 1e-12 and min(found.weights) >= 0 and bt.count_hits(kept, [found.weights]) == [found.hits]


def test_jobs_on_tables(spark, sf001):
    rows = jobs.recommendation_backtest(spark, sf001, min_games=10).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and all(r["recommended"] >= r["active"] >= r["adopted"] > 0 for r in rows)
    tuned = jobs.tune_score_weights(spark, sf001, min_games=10).collect()
    # One champion recommended in two roles is a single hit.
    assert tuned[0]["hits"] >= tuned[0]["default_hits"] and 0 < tuned[0]["default_hits"] <= sum(r["adopted"] for r in rows)
