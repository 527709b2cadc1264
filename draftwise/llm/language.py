"""The language of a text, from word pieces with every way to cut a word counted.

Each language gives each piece of a fixed public vocabulary a probability. The
probability of a word is the sum over all its segmentations into pieces, found
by a forward pass, so no single segmentation has to be right. The piece
probabilities are fitted by expectation maximisation on a sample of documents.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.llm import spans
from draftwise.llm.folds import in_fold
from draftwise.llm.store import read_table
from draftwise.llm.wordpieces import WORD_START, vocabulary

UNKNOWN = "und"

# Probability of a character as such, for those that no piece covers.
_SINGLE = 1e-6

# Longer runs of letters (scripts without spaces) are scored in parts, so that no probability underflows.
_PART_BYTES = 96
_TOGETHER = 8 << 20

# Words of the sample that are fitted at a time, which bounds the driver's memory.
_FITTED_TOGETHER = 8192
_LETTER = r"\p{L}"
_NO_WORD = r"[^\p{L}\p{M}]+"


class Model(NamedTuple):
    """``shares[i]`` has the probability of piece i in each language; the last row is that of a single character."""

    pieces: list[str]
    languages: list[str]
    shares: np.ndarray


class Trie:
    """The vocabulary as a table of transitions by byte; state 0 is none and 1 the root."""

    def __init__(self, pieces: list[str]):
        arcs: dict[tuple[int, int], int] = {}
        ends = {}
        for i, piece in enumerate(pieces):
            state = 1
            for byte in piece.encode():
                state = arcs.setdefault((state, byte), len(arcs) + 2)
            ends[state] = i
        self.next = np.zeros((len(arcs) + 2, 256), np.int32)
        for (state, byte), following in arcs.items():
            self.next[state, byte] = following
        self.piece = np.full(len(arcs) + 2, -1, np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.size = len(pieces)


class Cuts(NamedTuple):
    """All pieces that fit somewhere in some words: from byte ``start`` up to ``end``, ordered by ``offset``, the end's place in its word."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    offset: np.ndarray


def distinct_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different lower-case runs of letters of some texts, each marked as a word; the word at each place; where texts begin."""
    plain = pc.replace_substring_regex(pc.utf8_lower(column.cast(pa.large_string()).fill_null("")), _NO_WORD, " ")
    texts = spans.texts_of(plain)
    words = spans.words(texts)
    pieces = np.maximum(1, -(-(words.end - words.start) // _PART_BYTES))
    if (pieces > 1).any():
        words = _in_parts(texts, words, pieces)
    _, first, which = np.unique(spans.keys(texts, words.start, words.end), return_index=True, return_inverse=True)
    marked = [WORD_START + w for w in spans.strings(texts, words.start[first], words.end[first])]
    return pa.array(marked, pa.large_string()), which, words.first


def _in_parts(texts: spans.Texts, words: spans.Spans, pieces: np.ndarray) -> spans.Spans:
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    cut = np.repeat(words.start, pieces) + part * _PART_BYTES
    for _ in range(3):  # not within a character
        cut -= (part > 0) & (texts.data[cut] & 0xC0 == 0x80)
    last = np.append(part[1:] == 0, True)
    end = np.where(last, np.repeat(words.end, pieces), np.append(cut[1:], 0))
    return spans.Spans(cut, end, np.concatenate([[0], np.cumsum(pieces)])[words.first])


def cuts(words: spans.Texts, trie: Trie) -> Cuts:
    """Every piece that occurs in the words, and every single character."""
    data, bounds = words
    lengths = np.diff(bounds)
    word_end, word_start = np.repeat(bounds[1:], lengths), np.repeat(bounds[:-1], lengths)
    begins = np.flatnonzero(data & 0xC0 != 0x80)
    after = np.append(begins[1:], len(data))
    found = [(begins, after, np.full(len(begins), trie.size))]
    at, state, length = begins, np.ones(len(begins), np.int32), 0
    while len(at):
        state = trie.next[state, data[at + length]]
        length += 1
        whole = trie.piece[state] >= 0
        found.append((at[whole], at[whole] + length, trie.piece[state[whole]]))
        on = (state > 0) & (at + length < word_end[at])
        at, state = at[on], state[on]
    start, end, piece = (np.concatenate(x) for x in zip(*found))
    offset = end - word_start[start]
    order = np.argsort(offset, kind="stable")
    return Cuts(start[order], end[order], piece[order], offset[order])


def _sums(target: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    for column in range(values.shape[1]):
        target[:, column] += np.bincount(at, values[:, column], len(target))


def forward(words: spans.Texts, found: Cuts, shares: np.ndarray) -> np.ndarray:
    """Per byte position and language, the probability of the word up to there, over all segmentations.

    Position b + w of the result belongs to byte b of word w, so that each word has one place more than bytes.
    """
    word = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    total = np.zeros((len(words.data) + len(words.bounds) - 1, shares.shape[1]))
    total[words.bounds[:-1] + np.arange(len(words.bounds) - 1)] = 1
    steps = np.flatnonzero(np.diff(found.offset, prepend=-1, append=np.iinfo(np.int64).max))
    for a, b in zip(steps[:-1], steps[1:]):
        start, end = found.start[a:b], found.end[a:b]
        places, at = np.unique(end + word[start], return_inverse=True)
        here = np.zeros((len(places), shares.shape[1]))
        _sums(here, at, total[start + word[start]] * shares[found.piece[a:b]])
        total[places] = here
    return total


def word_scores(words: pa.Array, trie: Trie, shares: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's probability in each language."""
    texts = spans.texts_of(words)
    total = forward(texts, cuts(texts, trie), shares)
    return np.log(total[texts.bounds[1:] + np.arange(len(words))])


def fitted(words: pa.Array, counts: np.ndarray, trie: Trie, rounds: int) -> np.ndarray:
    """Piece probabilities of each language, for ``counts[word, language]``, by expectation maximisation."""
    shares = np.ones((trie.size + 1, counts.shape[1])) / (trie.size + 1)
    for _ in range(rounds):
        expected = np.full_like(shares, 0.01)
        for at in range(0, len(words), _FITTED_TOGETHER):
            part = slice(at, at + _FITTED_TOGETHER)
            expected += _expected(spans.texts_of(words[part]), counts[part], trie, shares)
        shares = expected / expected.sum(axis=0)
    shares[-1] = _SINGLE
    return shares


def _expected(texts: spans.Texts, counts: np.ndarray, trie: Trie, shares: np.ndarray) -> np.ndarray:
    """How often each piece is used in each language, over all segmentations by their probability."""
    found = cuts(texts, trie)
    word = np.repeat(np.arange(len(counts)), np.diff(texts.bounds))
    before = forward(texts, found, shares)
    after = forward(texts, _mirrored(texts, found), shares)
    own = word[found.start]
    # In the mirrored word, what follows this piece comes first.
    rest = texts.bounds[own] + texts.bounds[own + 1] - found.end + own
    whole = before[texts.bounds[1:] + np.arange(len(counts))]
    expected = np.zeros_like(shares)
    _sums(expected, found.piece, before[found.start + own] * shares[found.piece] * after[rest] * (counts / whole)[own])
    return expected


def _mirrored(texts: spans.Texts, found: Cuts) -> Cuts:
    """The same pieces seen from the end of each word."""
    word = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(texts.bounds))[found.start]
    both = texts.bounds[word] + texts.bounds[word + 1]
    start, end = both - found.end, both - found.start
    offset = end - texts.bounds[word]
    order = np.argsort(offset, kind="stable")
    return Cuts(start[order], end[order], found.piece[order], offset[order])


def learn(docs: DataFrame, pieces: list[str], documents: int = 400, rounds: int = 4) -> Model:
    """Piece probabilities from ``docs`` (doc_id, text, lang): of each language, ``documents`` rows chosen by a hash of their id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where("lang is not null and text is not null and doc_id is not null")
    ids = labelled.select("lang", "doc_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= documents)
    sample = labelled.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id").select("lang", "text").toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return Model(pieces, [], np.zeros((len(pieces) + 1, 0)))
    words, which, first = distinct_words(sample["text"].combine_chunks())
    lang = np.repeat([languages.index(x) for x in sample["lang"].to_pylist()], np.diff(first))
    counts = np.bincount(which * len(languages) + lang, minlength=len(words) * len(languages))
    counts = counts.reshape(len(words), len(languages)).astype(float)
    return Model(pieces, languages, fitted(words, counts, Trie(pieces), rounds))


def languages_of(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text).

    ``score`` is the probability of the language among those of the model, all
    equally likely before. A text that is NULL or has no letter is ``und`` with
    score 0, and so is every text if the model has no language. Of equally
    likely languages the first by name counts. Repeated rows stay; other columns
    are ignored.
    """
    pieces, languages, shares = model

    def run(batches):
        trie = Trie(pieces)
        for batch in spans.sliced(batches, "text", _TOGETHER):
            lettered = pc.match_substring_regex(batch["text"], _LETTER).fill_null(False).to_numpy(zero_copy_only=False)
            names, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if languages and lettered.any():
                words, which, first = distinct_words(batch["text"])
                total = np.concatenate([np.zeros((1, len(languages))), np.cumsum(word_scores(words, trie, shares)[which], axis=0)])
                likely = total[first[1:]] - total[first[:-1]]
                likely -= likely.max(axis=1, keepdims=True)
                best = likely.argmax(axis=1)
                names[lettered] = np.array(languages, object)[best[lettered]]
                scores = np.where(lettered, 1 / np.exp(likely).sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every document, learned from four of its five folds."""
    docs = read_table(spark, data_dir, "documents")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    held_out = in_fold("doc_id", 0)
    model = learn(docs.where(~held_out), vocabulary(f"{folder}/piece_bpe_32k.model"))
    return languages_of(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
