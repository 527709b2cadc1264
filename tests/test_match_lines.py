"""JSON Lines match dumps: a round trip of the stored records, and bad lines as rejects."""

from __future__ import annotations

import os
import tempfile

from draftwise import schemas
from draftwise.operators.meta import build_meta
from draftwise.plans import dumps
from draftwise.sources import tables
from draftwise.streaming.dumps import MatchDumps
from tests.oracle import spark_rows


def test_json_lines_round_trip_keeps_every_record(spark, sf0001):
    records = tables.read_match_records(
        spark, os.path.join(sf0001, "match_records.parquet"), None, ("gameVersion", "queueId", "gameDuration")
    )
    path = tempfile.mkdtemp(prefix="match-lines-") + "/dump"
    tables.write_match_lines(records, path)
    back, bad = tables.read_match_lines(spark, path)
    assert bad.count() == 0
    key = ["match_id", "ingested_at"]
    assert sorted(spark_rows(back.orderBy(*key)), key=repr) == sorted(spark_rows(records.orderBy(*key)), key=repr)
    assert build_meta(back, 10).count() == build_meta(records, 10).count()


def test_malformed_lines_become_rejects(spark):
    folder = tempfile.mkdtemp(prefix="match-lines-bad-")
    # Made-up dump lines: one valid match, one error body, one truncated line, one blank line.
    lines = [
        '{"match_id": "BR1_1", "match_ts": "2026-06-01T00:00:00Z", "ingested_at": "2026-06-01T01:00:00Z", '
        '"info": {"gameVersion": "26.14.1.1", "participants": [{"puuid": "p1", "championName": "Ahri", "win": true}]}}',
        '{"match_id": "BR1_2", "match_ts": "2026-06-01T00:00:00Z", "ingested_at": "2026-06-01T01:00:00Z", "status": {"code": 404}}',
        '{"match_id": "BR1_3", "info": {"participants": [',
        "",
    ]
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    records, bad = tables.read_match_lines(spark, folder, ["puuid", "championName", "win"], ("gameVersion",))
    got = {r["match_id"]: r["info"] for r in records.collect()}
    assert set(got) == {"BR1_1", "BR1_2"} and got["BR1_2"] is None
    assert [r["reason"] for r in bad.collect()] == ["unparsable"]
    assert records.schema["info"].dataType == schemas.match_records_schema(["puuid", "championName", "win"], ("gameVersion",))["info"].dataType


def test_each_dump_is_taken_in_once(spark):
    folder = tempfile.mkdtemp(prefix="match-dumps-")
    os.makedirs(f"{folder}/in")

    def dump(name, *matches):
        with open(f"{folder}/in/{name}", "w", encoding="utf-8") as f:
            # Made-up matches, and a line that is cut short.
            f.writelines(f'{{"match_id": "{m}", "info": {{"participants": [{{"championName": "{c}", "individualPosition": "TOP", "win": {w}}}]}}}}\n' for m, c, w in matches)
            f.write('{"match_id": \n')

    def meta():
        return sorted(map(tuple, dumps.meta_from_dumps(spark, f"{folder}/in", f"{folder}/root", min_games=0).collect()))

    dump("a.json", ("M1", "A", "true"), ("M2", "A", "false"))
    assert meta() == meta() == [("A", "TOP", 0.5, 2)]
    dump("b.json", ("M2", "A", "false"), ("M3", "B", "true"))
    assert meta() == [("A", "TOP", 1 / 3, 3), ("B", "TOP", 1.0, 1)]
    taken = MatchDumps(spark, f"{folder}/root", ["championName"])
    assert taken.rejects().count() == 2 and [r[0] for r in taken.records().orderBy("match_id").select("match_id").collect()] == ["M1", "M2", "M2", "M3"]


def test_asset_document_keeps_first_position_and_last_entry(spark):
    import json

    from draftwise.sources import documents

    # Made-up asset rows: "Ahri" appears twice; the later entry must win, at the first position.
    rows = [
        ("Ahri", "Ahri", "s1", "i1", 0),
        ("Zoë", "Zoë", "s2", "i2", 1),
        ("Ahri", "Ahri Nova", "s3", "i3", 2),
    ]
    assets = spark.createDataFrame(rows, "id string, name string, splash string, icon string, entry_pos int")
    path = tempfile.mkdtemp(prefix="assets-") + "/doc"
    documents.write_asset_document(assets, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    text = open(os.path.join(path, files[0]), encoding="utf-8").read()
    assert "Zoë" in text  # non-ASCII kept as characters
    assert list(json.loads(text)) == ["Ahri", "Zoë"]
    back = [tuple(r) for r in documents.read_asset_document(spark, path).orderBy("pos").collect()]
    assert back == [("Ahri", "Ahri", "Ahri Nova", "s3", "i3", 0), ("Zoë", "Zoë", "Zoë", "s2", "i2", 1)]
