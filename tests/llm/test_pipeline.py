"""All stages of the corpus pipeline one after another, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from draftwise.llm.store import stored
from tests.llm import texts as t

CLEAN = "river stone window garden letter morning summer bridge valley forest candle harbour".split()
RUDE = "grunk vorb snarg blight".split()  # made-up insults


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(1)
    prose = {i: "\n".join(" ".join(rng.choice(CLEAN) + rng.choice("abcdefgh") for _ in range(12)) for _ in range(5)) for i in range(240)}
    for i in range(0, 240, 3):
        prose[i] = " ".join(rng.choice(RUDE + ["you", "are"]) for _ in range(40))
    passage = t.prose(5, [x + y for x in CLEAN for y in "mnop"], 60)
    prose |= {300: None, 301: "", 302: prose[1], 303: prose[2].replace("\n", " ", 1), 304: f"{passage} {prose[4][:80]}"}
    rows = [(i, text, "en", "s", True, 7, "x") for i, text in prose.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, dropped boolean, copied int, first string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 3 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_keeps_clean_documents_and_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-test")
        ids.append({r[0] for r in docs.select("doc_id").collect()})
        assert docs.columns == columns or name == "best-fit packing"
    clean = {i for i in range(240) if i % 3}
    toxic, lines, near, contaminated, packed = ids
    assert clean <= toxic and not toxic & set(range(0, 240, 3))
    assert clean <= lines and 302 not in lines
    assert clean <= near and 304 in near
    assert clean <= contaminated and 304 not in contaminated
    assert packed == contaminated and packed >= {300, 301}


def test_an_empty_table_passes_all_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-test")
    assert docs.count() == 0
