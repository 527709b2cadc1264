"""Quality rules on whole texts, and how far a text's make-up is from that of its language.

Each language has two reference histograms, counted over all documents:
character classes, and its most common words with one bin for all others. A text
is compared with every language by Jensen-Shannon distance, and the nearest one
counts. Short texts have rough histograms, so each comparison applies from a
minimum length on.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.llm import spans
from draftwise.llm.store import read_table

WINDOW = 8
_TOGETHER = 4 << 20


class Limits(NamedTuple):
    """What a text may have; distances run from 0 (the same make-up) to 1 (nothing in common)."""

    min_words: int = 20
    max_repeat_percent: int = 30
    common_words: int = 100
    min_chars_for_classes: int = 200
    max_class_distance: float = 0.3
    min_words_for_words: int = 50
    max_word_distance: float = 0.5


def _class_table() -> np.ndarray:
    """Character class of each first byte; the bytes that continue a character have none (-1)."""
    table = np.full(256, 5)
    for at, chars in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\r\f\v", ".,;:!?'\"-()"]):
        table[list(chars.encode())] = at
    table[0x80:0xC0] = -1
    table[0xC0:] = 6
    return table


_CLASS = _class_table()
N_CLASSES = 7
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


class Reference(NamedTuple):
    """Shares of the character classes, and of each common word (by key, in key order) and all other words."""

    classes: np.ndarray
    word_keys: np.ndarray
    words: np.ndarray


def class_counts(texts: spans.Texts) -> np.ndarray:
    return np.stack([spans.sums(texts, _CLASS == c) for c in range(N_CLASSES)], axis=1)


def distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``counts`` from ``shares``; 1 for a row without counts."""
    total = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(total, 1)
    middle = (p + shares) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(shares > 0, shares * np.log2(shares / middle), 0).sum(axis=1)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip((left + right) / 2, 0, 1)), 1.0)


def references(docs: DataFrame, common_words: int) -> list[Reference]:
    """One reference for each language of ``docs`` (text, lang), from all its rows with a language.

    The result has a few rows for each language, however many documents there are.
    """

    def run(batches):
        for batch in spans.sliced(batches, "text", _TOGETHER):
            texts = spans.texts_of(batch["text"])
            words = spans.words(texts)
            keys = spans.keys(texts, words.start, words.end, lower=True).view(np.int64)
            langs = batch["lang"].dictionary_encode()
            code = langs.indices.to_numpy(zero_copy_only=False)
            classes = class_counts(texts)
            for at, lang in enumerate(langs.dictionary.to_pylist()):
                own, n = np.unique(keys[np.repeat(code == at, np.diff(words.first))], return_counts=True)
                names = np.concatenate([np.arange(N_CLASSES), own])
                numbers = np.concatenate([classes[code == at].sum(axis=0), n])
                is_word = np.arange(len(names)) >= N_CLASSES
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(names)), pa.array(is_word), pa.array(names), pa.array(numbers)],
                    ["lang", "is_word", "name", "n"],
                )

    counts = (
        docs.where("lang is not null")
        .select("text", "lang")
        .mapInArrow(run, "lang string, is_word boolean, name long, n long")
        .groupBy("lang", "is_word", "name")
        .agg(F.sum("n").alias("n"))
    )
    frequent = Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "name")
    sizes = {(r[0], r[1]): r[2] for r in counts.groupBy("lang", "is_word").agg(F.sum("n")).collect()}
    top = counts.withColumn("rank", F.row_number().over(frequent)).where(F.col("rank") <= common_words).collect()
    found = []
    for lang in sorted({r["lang"] for r in top}):
        words = sorted((r["name"], r["n"]) for r in top if r["lang"] == lang and r["is_word"])
        classes = np.zeros(N_CLASSES)
        for r in top:
            if r["lang"] == lang and not r["is_word"]:
                classes[r["name"]] = r["n"]
        if words:
            n = np.array([w[1] for w in words], float)
            shares = np.append(n, sizes[lang, True] - n.sum()) / sizes[lang, True]
            found.append(Reference(classes / classes.sum(), np.array([w[0] for w in words]), shares))
    return found


def _repeated_words(words: spans.Spans, keys: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of words found twice or more in it."""
    windows, first = spans.window_keys(keys, words.first, WINDOW)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    _, which, n = np.unique(spans.mixed(windows + spans.mixed(text)), return_inverse=True, return_counts=True)
    again = np.flatnonzero(n[which] > 1)
    at = words.first[text[again].astype(np.int64)] + again - first[text[again].astype(np.int64)]
    edges = np.zeros(len(keys) + WINDOW + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges)[: len(keys)] > 0)])
    return np.diff(covered[words.first])


def _repeated_lines(texts: spans.Texts) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = spans.lines(texts)
    visible = np.concatenate([[0], np.cumsum(~spans.SPACE[texts.data])])
    has_word = visible[lines.end] > visible[lines.start]
    text = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))[has_word]
    keys = spans.keys(texts, lines.start[has_word], lines.end[has_word])
    _, earliest = np.unique(spans.mixed(keys + spans.mixed(text.astype(np.uint64))), return_index=True)
    size = len(lines.first) - 1
    return np.bincount(text, minlength=size) - np.bincount(text[earliest], minlength=size)


def _distances(texts: spans.Texts, words: spans.Spans, keys: np.ndarray, known: list[Reference]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its distances (classes, words) from the language that is nearest in both together."""
    classes, n_texts = class_counts(texts), len(texts.bounds) - 1
    text = np.repeat(np.arange(n_texts), np.diff(words.first))
    best = np.full((3, n_texts), np.inf)
    for reference in known:
        size = len(reference.words)
        at = np.minimum(np.searchsorted(reference.word_keys, keys), size - 2)
        at = np.where(reference.word_keys[at] == keys, at, size - 1)
        counts = np.bincount(text * size + at, minlength=n_texts * size).reshape(n_texts, size)
        pair = distance(classes, reference.classes), distance(counts, reference.words)
        both = np.stack([pair[0] + pair[1], *pair])
        best = np.where(both[0] < best[0], both, best)
    return best[1], best[2]


SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


def quality(docs: DataFrame, known: list[Reference], limits: Limits = Limits()) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text) with its counts and whether it is kept.

    A word is a run of characters other than ASCII white space. A text fails at
    once with too few words or too many repeated ones (``base_failed``); a NULL
    or empty text has 0 of everything and fails. Else it is kept unless it is
    long enough for a comparison and lies beyond that comparison's greatest
    distance from every language. Without references nothing is compared and
    the distances are NULL. Repeated rows stay; other columns are ignored.
    """

    def run(batches):
        for batch in spans.sliced(batches, "text", _TOGETHER):
            texts = spans.texts_of(batch["text"])
            words = spans.words(texts)
            n_words = np.diff(words.first)
            repeated = _repeated_words(words, spans.keys(texts, words.start, words.end))
            failed = (n_words < limits.min_words) | (100 * repeated > limits.max_repeat_percent * n_words)
            folded = spans.keys(texts, words.start, words.end, lower=True).view(np.int64)
            by_class, by_word = _distances(texts, words, folded, known)
            odd = (class_counts(texts).sum(axis=1) >= limits.min_chars_for_classes) & (by_class > limits.max_class_distance)
            odd |= (n_words >= limits.min_words_for_words) & (by_word > limits.max_word_distance)
            odd &= bool(known)
            counts = [
                n_words,
                spans.sums(texts, ~spans.SPACE & (_CLASS >= 0)),
                spans.sums(texts, _SYMBOL),
                _repeated_lines(texts),
                repeated,
            ]
            unknown = np.isinf(by_class)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    *(pa.array(x.astype(np.int64)) for x in counts),
                    pa.array(failed),
                    pa.array(~failed & ~odd),
                    pa.array(by_class, mask=unknown),
                    pa.array(by_word, mask=unknown),
                ],
                [field.split()[0] for field in SCHEMA.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def document_quality(spark: SparkSession, data_dir: str, limits: Limits = Limits()) -> DataFrame:
    """Quality counts and verdict of every document, against the languages of the same table."""
    docs = read_table(spark, data_dir, "documents")
    return quality(docs, references(docs, limits.common_words), limits)
