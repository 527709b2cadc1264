"""Toxicity of texts: boosted trees over a few dense features, calibrated to probabilities.

The features are rates that do not depend on a text's subject: insults from a
stated list and from words that labelled toxic texts use more than others, how
near they stand to an address in the second person, capitals, punctuation and
disguised spellings. The lexicon learns from rows of its own, so that the trees
do not trust what it has memorised. Trees and calibration share the other rows:
labels are few, and with half of them each the scores of new texts get worse.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from draftwise.llm import spans
from draftwise.llm.folds import in_fold
from draftwise.llm.store import collected, read_table, stored

# Common insults in English, German, French and Spanish.
INSULTS = (
    "idiot idiots stupid moron morons dumb scum trash loser losers pathetic disgusting worthless clown garbage filth "
    "vermin freak jerk coward dummkopf trottel abschaum versager widerlich imbécile crétin ordure minable "
    "idiota estúpido imbécil basura escoria patético asqueroso"
).split()

# Words that address the reader in the same languages.
SECOND_PERSON = "you your yours yourself ya du dich dir dein deine ihr euch tu te toi ton vous votre tú ti usted ustedes vosotros".split()

NEAR = 5  # words between an insult and an address
_TOGETHER = 4 << 20


def _folds() -> np.ndarray:
    """Lower case, and letters for the digits and signs that stand in for them in disguised spellings."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[list(b"013457@$")] = list(b"oieastas")
    return table


_FOLD = _folds()
_ASCII = np.arange(256)
_UPPER = (_ASCII >= ord("A")) & (_ASCII <= ord("Z"))
_LETTER = _UPPER | (_ASCII >= ord("a")) & (_ASCII <= ord("z")) | (_ASCII >= 0x80)
_STAND_IN = np.isin(_ASCII, list(b"013457@$*"))
_LOUD = np.isin(_ASCII, list(b"!?"))
_MARK = ~_LETTER & ~spans.SPACE & ~np.isin(_ASCII, list(b"0123456789"))

FEATURES = ["insults", "learned", "strongest", "addressed", "capitals", "loud", "marks", "disguised", "length"]


class Lexicon(NamedTuple):
    """Keys of words that toxic texts prefer, in key order, with their log odds."""

    keys: np.ndarray
    weights: np.ndarray


def _words(texts: spans.Texts) -> tuple[spans.Spans, np.ndarray]:
    folded = spans.Texts(_FOLD[texts.data], texts.bounds)
    words = spans.runs(folded, ~_LETTER)
    return words, spans.keys(folded, words.start, words.end).view(np.int64)


def _keys_of(words: list[str]) -> np.ndarray:
    texts = spans.texts_of(pa.array(words, pa.string()))
    return np.sort(spans.keys(texts, texts.bounds[:-1], texts.bounds[1:]).view(np.int64))


def learned_lexicon(labelled: DataFrame, words: int = 200) -> Lexicon:
    """The ``words`` words whose use differs most surely between toxic and other rows of ``labelled`` (text, toxic)."""

    def run(batches):
        for batch in spans.sliced(batches, "text", _TOGETHER):
            found, keys = _words(spans.texts_of(batch["text"]))
            text = np.repeat(np.arange(len(batch)), np.diff(found.first))
            once = np.unique(np.stack([keys, text]), axis=1)
            own, which = np.unique(once[0], return_inverse=True)
            toxic = np.bincount(which, batch["toxic"].to_numpy(zero_copy_only=False)[once[1]], len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(toxic.astype(np.int64)), pa.array(np.bincount(which, minlength=len(own)))], ["key", "toxic", "texts"]
            )

    total = collected(labelled.agg(F.count("*"), F.sum("toxic")))[0]
    if not total[1]:
        return Lexicon(np.empty(0, np.int64), np.empty(0))
    toxic, other = F.col("toxic") + 0.5, F.col("texts") - F.col("toxic") + 0.5
    odds = F.log(toxic / (total[1] + 1 - toxic)) - F.log(other / (total[0] - total[1] + 1 - other))
    telling = (
        labelled.select("text", "toxic")
        .mapInArrow(run, "key long, toxic long, texts long")
        .groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .where("toxic >= 3")
        .select("key", odds.alias("weight"), (odds / F.sqrt(1 / toxic + 1 / other)).alias("surety"))
        .where("surety > 3")
        .orderBy(F.desc("surety"), "key")
        .limit(words)
    )
    found = sorted(collected(telling))
    return Lexicon(np.array([r[0] for r in found], np.int64), np.array([r[1] for r in found], float))


def _looked_up(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted array ``known``, or its length."""
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, len(known))


def features(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and its features; 0 for a NULL or empty text."""
    insults, address = _keys_of(INSULTS), _keys_of(SECOND_PERSON)
    weights = np.append(lexicon.weights, 0.0)

    def run(batches):
        for batch in spans.sliced(batches, "text", _TOGETHER):
            texts = spans.texts_of(batch["text"])
            words, keys = _words(texts)
            text = np.repeat(np.arange(len(batch)), np.diff(words.first))
            n_words, n_bytes = np.maximum(np.diff(words.first), 1), np.maximum(np.diff(texts.bounds), 1)
            insult = _looked_up(keys, insults) < len(insults)
            weight = weights[_looked_up(keys, lexicon.keys)]
            harsh = insult | (weight > 0)
            you = np.flatnonzero(_looked_up(keys, address) < len(address))
            places = np.flatnonzero(harsh)
            near = np.zeros(len(places), bool)
            if len(you):
                for side in (np.searchsorted(you, places) - 1, np.searchsorted(you, places)):
                    other = you[np.clip(side, 0, len(you) - 1)]
                    near |= (np.abs(other - places) <= NEAR) & (text[other] == text[places])
            stand_ins = np.concatenate([[0], np.cumsum(_STAND_IN[texts.data])])
            letters = np.concatenate([[0], np.cumsum(_LETTER[texts.data])])
            mixed = (stand_ins[words.end] > stand_ins[words.start]) & (letters[words.end] > letters[words.start])
            strongest = np.zeros(len(batch))
            np.maximum.at(strongest, text, weight)
            per_text = lambda values: np.bincount(text, values, len(batch))
            columns = [
                per_text(insult) / np.sqrt(n_words),
                per_text(weight) / np.sqrt(n_words),
                strongest,
                np.bincount(text[places], near, len(batch)),
                spans.sums(texts, _UPPER) / n_bytes,
                spans.sums(texts, _LOUD) / n_bytes,
                spans.sums(texts, _MARK) / n_bytes,
                per_text(mixed) / n_words,
                np.log(n_words),
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch[k] for k in keep), *(pa.array(np.asarray(c, float)) for c in columns)], [*keep, *FEATURES]
            )

    rows = docs.select(*keep, "text")
    schema = StructType([*rows.schema.fields[: len(keep)], *(StructField(name, DoubleType()) for name in FEATURES)])
    return rows.mapInArrow(run, schema)


class Model(NamedTuple):
    lexicon: Lexicon
    trees: object
    calibration: object


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _raw(trees, rows: DataFrame) -> DataFrame:
    return trees.transform(_vectors(rows)).withColumn("raw", vector_to_array("probability")[1])


def learn(labelled: DataFrame) -> Model | None:
    """A model from ``labelled`` (doc_id, text, toxic 0 or 1), a stored table; ``None`` if not both labels occur."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    lexicon = learned_lexicon(labelled.where(part < 2))
    # The lexicon knows its own rows too well; only the others show what it is worth.
    table = stored(features(labelled.where(part >= 2).withColumn("part", part), lexicon, ["toxic", "part"]), "toxicity-training")
    if table.select("toxic").distinct().count() < 2:
        return None
    spread = table.coalesce(4)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(_vectors(spread))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(_raw(trees, spread).select("raw", F.col("toxic").cast("double").alias("toxic")))
    return Model(lexicon, trees, calibration)


def _scored(docs: DataFrame, model: Model, keep: str) -> DataFrame:
    """``keep``, score, and the features of every row of ``docs``."""
    raw = _raw(model.trees, features(docs, model.lexicon, [keep])).select(keep, "raw", *FEATURES)
    scored = model.calibration.transform(raw)
    return scored.select(keep, F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"), *FEATURES)


def toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs`` (doc_id, text), and the features.

    ``score`` is the probability of a toxic text, ``predicted`` is 1 from 0.5 on.
    A NULL or empty text is scored by features that are all 0. Without a model
    every score is 0 and the features are missing. Repeated rows stay; other
    columns are ignored.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if model is None:
        return plain.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    return _scored(plain, model, "doc_id").select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *FEATURES)


def without_toxic(docs: DataFrame, model: Model | None) -> DataFrame:
    """The rows of ``docs`` that ``toxicity`` does not predict to be toxic, with all their columns."""
    if model is None:
        return docs
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return _scored(whole, model, "row").where("score < 0.5").select("row.*")


def labelled_documents(docs: DataFrame, labels: DataFrame, rows: int = 40_000) -> DataFrame:
    """(doc_id, text, toxic) of documents outside the held-out fold that have a label, stored.

    Of more than ``rows`` labels, about as many are chosen by a hash of the id.
    So few can be sent to every task, and no text has to move.
    """
    known = labels.where("toxic in (0, 1)").where(~in_fold("doc_id", 0))
    share = rows / max(rows, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic"))), "doc_id")
    return stored(found, "labelled-documents")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four of its five folds."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    return toxicity(docs, model).select("doc_id", in_fold("doc_id", 0).alias("held_out"), "score", "predicted")
