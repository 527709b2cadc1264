"""Streaming jobs: the result after a stop and restart equals the batch answer over all rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from draftwise.operators.meta import META_FIELDS
from draftwise.streaming import history, meta, volume
from draftwise.streaming.source import match_stream


def _deliveries_in_order(data_dir: str, parts: int):
    """The deliveries in ingestion order, cut into ``parts`` slices."""
    table = pq.read_table(os.path.join(data_dir, "match_records.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending")]))
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _meta(spark, source, store, root):
    stream = match_stream(spark, source, META_FIELDS, max_files_per_trigger=1)
    return meta.stream_meta(stream, store, f"{root}/checkpoint")


def _volume(spark, source, store, root):
    stream = match_stream(spark, source, ["puuid"], max_files_per_trigger=1)
    return volume.stream_daily_volume(stream, store, f"{root}/checkpoint")


def _history(spark, source, store, root):
    stream = match_stream(spark, source, history.ENTRY_FIELDS, max_files_per_trigger=1)
    return history.stream_recent_history(stream, f"{root}/history", f"{root}/checkpoint")


def _drop_file(spark, rows, source: str, name: str) -> None:
    """Write made-up deliveries as one Parquet file of the stream folder."""
    from tests import builders as b

    staging = tempfile.mkdtemp(prefix="staging-") + "/out"
    b.records(spark, rows).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.startswith("part-")][0]
    shutil.copyfile(os.path.join(staging, part), os.path.join(source, name))


def test_a_match_moved_to_an_earlier_time_gives_its_place_to_the_next(spark):
    from tests import builders as b

    source, root = (tempfile.mkdtemp(prefix=p) for p in ("deliveries-moved-", "stream-moved-"))

    def run(name, rows):
        _drop_file(spark, rows, source, name)
        stream = match_stream(spark, source, history.ENTRY_FIELDS, max_files_per_trigger=1)
        found = history.stream_recent_history(stream, f"{root}/history", f"{root}/checkpoint", n=3, buckets=2, reserve=1)
        return {p: [r["match_id"] for r in found.where(F.col("puuid") == p).orderBy(F.desc("match_ts")).collect()] for p in ("p1", "p2")}

    def played(match_id, minutes, *players, after=5.0):
        return b.record(match_id, minutes, [b.entry(p, "A") for p in players], ingested_after=after)

    first = [played(f"M{i}", 10 * i, "p1", "p2") for i in range(1, 9)]
    assert run("part-000.parquet", first) == {"p1": ["M8", "M7", "M6"], "p2": ["M8", "M7", "M6"]}
    # The reserve has M5. M7 turns out to be older than all others.
    assert run("part-001.parquet", [played("M7", 1, "p1", "p2", after=500)])["p1"] == ["M8", "M6", "M5"]
    # Beyond the reserve: the log has M4 and M3. p2 is no longer in M8, and an older delivery comes late.
    moved = [played("M6", 2, "p1", "p2", after=500), played("M5", 3, "p1", "p2", after=500), played("M8", 80, "p1", after=500)]
    moved.append(played("M4", 200, "p1", "p2", after=-190))
    assert run("part-002.parquet", moved) == {"p1": ["M8", "M4", "M3"], "p2": ["M4", "M3", "M2"]}
    assert run("part-003.parquet", [played("M9", 90, "p1")]) == {"p1": ["M9", "M8", "M4"], "p2": ["M4", "M3", "M2"]}


def test_history_stream_sends_entries_once_and_finds_cut_ones_again(spark):
    from tests import builders as b

    source, root = (tempfile.mkdtemp(prefix=p) for p in ("deliveries-cut-", "stream-cut-"))

    def run(name, *rows):
        _drop_file(spark, [b.record(m, t, [b.entry(p, "A") for p in players], ingested_after=after) for m, t, after, *players in rows], source, name)
        stream = match_stream(spark, source, history.ENTRY_FIELDS, max_files_per_trigger=1)
        found = history.stream_recent_history(stream, f"{root}/history", f"{root}/checkpoint", n=2, buckets=2, reserve=0)
        return {(r["puuid"], r["match_id"]) for r in found.collect()}

    assert run("part-000.parquet", *[(f"M{i}", i, 5, "p1", "p2") for i in range(1, 7)]) == {(p, m) for p in ("p1", "p2") for m in ("M5", "M6")}
    # All entries are held at first: nothing is logged, and no delivery is kept as the stream's state.
    assert not os.path.exists(f"{root}/history/log") and not os.path.exists(f"{root}/checkpoint/state")
    # M7 leaves p1 with M6 and M7. Then p1 is no longer in either, and needs those cut off before.
    assert run("part-001.parquet", ("M7", 7, 5, "p1")) == {("p1", "M6"), ("p1", "M7"), ("p2", "M5"), ("p2", "M6")}
    lost = [("M6", 6, 500, "p2"), ("M7", 7, 500, "p3"), ("M4", 4, 500, "p2")]
    assert run("part-002.parquet", *lost) == {("p1", "M3"), ("p1", "M5"), ("p2", "M5"), ("p2", "M6"), ("p3", "M7")}


def test_history_stream_runs_no_python(spark, sf0001):
    stream = match_stream(spark, f"{sf0001}/match_records*.parquet", history.ENTRY_FIELDS)
    plan = history.player_changes(history.newest_matches(stream))._jdf.queryExecution().analyzed().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_daily_volume_runs_no_python(spark, sf0001):
    deliveries = volume.delivery_rows(match_stream(spark, f"{sf0001}/match_records*.parquet", ["puuid"]))
    plan = volume.delivered_matches(deliveries)._jdf.queryExecution().analyzed().toString()
    assert "Python" not in plan and "Pandas" not in plan
