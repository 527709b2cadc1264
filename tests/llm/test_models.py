"""Language, toxicity and language model scores on texts made up for the test."""

from __future__ import annotations

import collections
import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from draftwise.llm import language, ngrams, spans, toxicity
from tests.llm import texts as t

ENGLISH = "the of and to in that was his with as had for on not".split()
GERMAN = "der die und den von nicht mit sich des auf für ist im".split()


def test_all_segmentations_count():
    pieces, shares = ["▁", "a", "b", "ab", "▁a"], [0.2, 0.3, 0.1, 0.25, 0.15]
    trie = language.Trie(pieces)
    table = spans.np.array([[*shares, 0.0]]).T
    score = language.word_scores(pa.array(["▁ab", "▁aab"], pa.large_string()), trie, table)[:, 0]

    def total(word: str) -> float:
        return 1.0 if not word else sum(p * total(word[len(x) :]) for x, p in zip(pieces, shares) if word.startswith(x))

    assert spans.np.allclose(score, [math.log(total("▁ab")), math.log(total("▁aab"))])


def test_language_of_new_texts(spark):
    pieces = ["▁", *"abcdefghijklmnopqrstuvwxyzü", "▁th", "▁d", "er", "en", "ch", "nd", "at"]
    learned = t.table(spark, [t.prose(i, ENGLISH if i % 2 else GERMAN, 40) for i in range(20)], ["en" if i % 2 else "de" for i in range(20)])
    model = language.learn(learned, pieces)
    texts = [t.prose(100, ENGLISH, 12), t.prose(101, GERMAN, 12), None, "", "12 34 !", "漢" * 500]
    rows = sorted(language.languages_of(t.table(spark, texts), model).collect())
    assert [r["lang_pred"] for r in rows[:5]] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows) and rows[5]["lang_pred"] in ("de", "en")
    assert language.languages_of(t.empty(spark), model).collect() == []
    nothing = language.learn(t.empty(spark), pieces)
    assert {r["lang_pred"] for r in language.languages_of(t.table(spark, texts), nothing).collect()} == {"und"}


def test_toxicity_on_unseen_texts(spark):
    def text(i: int) -> str:
        plain = t.prose(i, ENGLISH, 40)
        return f"{plain} you pathetic idiot {t.prose(i + 1000, ENGLISH, 5)}" if i % 3 == 0 else plain

    docs = t.table(spark, [text(i) for i in range(240)])
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.learn(toxicity.labelled_documents(docs, labels))
    new = t.table(spark, [text(i) for i in range(3000, 3030)] + t.ODD)
    rows = sorted(toxicity.toxicity(new, model).select("doc_id", "score", "predicted").collect())
    assert [r["predicted"] for r in rows[:30]] == [int(i % 3 == 0) for i in range(30)]
    assert all(0 <= r["score"] <= 1 for r in rows) and len(rows) == 30 + len(t.ODD)
    kept = toxicity.without_toxic(new, model)
    assert kept.columns == new.columns and kept.count() == sum(1 - r["predicted"] for r in rows)
    assert toxicity.learn(toxicity.labelled_documents(docs, labels.where("toxic = 0"))) is None
    assert toxicity.toxicity(t.empty(spark), model).collect() == []


@pytest.mark.parametrize("block_bytes", [ngrams.BLOCK_BYTES, 20_000, 300])
def test_text_scores_equal_a_plain_walk(spark, block_bytes):
    long = t.prose(3, ENGLISH, 5000)  # walked in several portions
    texts = [*t.ODD, t.prose(1, ENGLISH, 30), t.prose(2, ENGLISH, 20), long, "The new word", t.prose(4, ENGLISH, 3000)]
    learned = len(texts) - 2
    docs = t.table(spark, texts).withColumn("learn", F.col("doc_id") < learned)
    tokens = [[*t.words(t.folded(x)), None] for x in texts]
    single = collections.Counter(w for x in tokens[:learned] for w in x)
    pairs = collections.Counter(p for x in tokens[:learned] for p in zip([None, *x], x))
    triples = collections.Counter(p for x in tokens[:learned] for p in zip([None, *x], x, x[1:]))
    n, prior, pair_prior = sum(single.values()), 10.0, 3.0
    rows = sorted(ngrams.text_scores(docs, prior, pair_prior, block_bytes).collect())
    assert len(rows) == len(texts)
    for row, own in zip(rows, tokens):
        root = [(single[w] + 0.5) / (n + 0.5 * (len(single) + 1)) for w in own]
        walk = [math.log10((pairs[a, b] + prior * p) / (single[a] + prior)) for a, b, p in zip([None, *own], own, root)]
        for i in range(1, len(own)):
            a, b, c = [None, *own][i - 1 : i + 2]
            walk[i] = math.log10((triples[a, b, c] + pair_prior * 10 ** walk[i]) / (pairs[a, b] + pair_prior))
        assert row["n_tokens"] == len(own) and row["train_tokens"] == n
        assert row["n_known"] == sum(single[w] > 0 for w in own)
        assert math.isclose(row["base_score"], sum(map(math.log10, root)), abs_tol=1e-9)
        assert math.isclose(row["score"], sum(walk), abs_tol=1e-9)
    assert ngrams.text_scores(t.empty(spark).withColumn("learn", F.lit(True))).collect() == []
