"""Log probabilities of whole texts under word triples, read off a weighted automaton with failure arcs.

Every pair of neighbouring words of the training texts is a state, and so are
every word and the start of a text. An arc leads from a state to each word that
has followed it. Where a state has no arc for the next word, its failure arc
leads on at a price: from a pair to its second word, from a word to the root,
which has an arc for every word. One walk from left to right, many texts side by
side, adds up the prices.

The model grows with the corpus and never is in one place. Texts are dealt into
blocks. A block counts its own words, pairs and triples and is told how often all
other blocks have them, and so builds just the part of the automaton that its
texts go through. Counts travel in stripes: all grams of a block whose keys are in
one range form one row, so a word that every text has costs no more than a rare one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import spans
from draftwise.llm.folds import in_fold
from draftwise.llm.store import collected, read_table, stored

# Bytes of a block's texts: a task holds one block's texts and counts at a time.
BLOCK_BYTES = 8 << 20

# Blocks for each range of keys: a task adds up the counts of one range at a time.
_BLOCKS_PER_RANGE = 2

# Tokens after which the walk of a long text goes on beside its start.
_PORTION = 1024

_WORDS, _PAIRS, _TRIPLES = range(3)

# How many unseen followers the failure arc of a word stands for, and that of a pair.
PRIOR = 100.0
PAIR_PRIOR = 10.0

_TOGETHER = 4 << 20
_END = np.uint64(0x1F83D9ABFB41BD6B)  # the end of a text, and the state at its start
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Totals(NamedTuple):
    """Tokens of the training texts, and how many different ones."""

    tokens: int
    distinct: int


def _tokens(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each text's words and its end, and where texts begin."""
    words = spans.words(texts)
    keys = spans.keys(texts, words.start, words.end, lower=True)
    return np.insert(keys, words.first[1:], _END), words.first + np.arange(len(words.first))


def _pairs(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before it; a text starts after an end."""
    before = np.concatenate([[_END], tokens[:-1]])[: len(tokens)]
    before[first[:-1]] = _END
    return spans.mixed(before * _MIX + tokens)


def _triples(tokens: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Keys of each token with the pair that ends before it; those of first tokens have no meaning."""
    return spans.mixed(np.concatenate([[_END], pairs[:-1]])[: len(tokens)] * _MIX + tokens)


def _later(first: np.ndarray) -> np.ndarray:
    """Whether each token has another before it in its text."""
    later = np.ones(first[-1], bool)
    later[first[:-1]] = False
    return later


def totals(learning: DataFrame) -> Totals:
    """Counts over all texts of ``learning`` (text)."""

    def run(batches):
        for batch in spans.sliced(batches, "text", 4 * _TOGETHER):
            keys, n = np.unique(_tokens(spans.texts_of(batch["text"]))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    by_word = learning.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    found = collected(by_word.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")))[0]
    return Totals(*found)


def _packed(table: pa.Table) -> bytes:
    """The rows of ``table`` as one compressed value."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _unpacked(value: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (doc_id, text, learn) as (block, texts): rows that follow each other, up to ``size`` bytes or one row, in one value."""

    def run(batches):
        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([_packed(pa.Table.from_batches(waiting))], pa.binary())], ["texts"])

        waiting, held = [], 0
        for batch in spans.sliced(batches, "text", size // 4):
            more = len(spans.texts_of(batch["text"]).data) + 8 * len(batch)
            if waiting and held + more > size:
                yield block()
                waiting, held = [], 0
            waiting.append(batch)
            held += more
        if waiting:
            yield block()

    return rows.mapInArrow(run, "texts binary").withColumn("block", F.monotonically_increasing_id())


class Grams(NamedTuple):
    """The different words, pairs or triples of a block in order, their counts in its training texts, and each place's number."""

    keys: np.ndarray
    n: np.ndarray
    which: np.ndarray


def _grams(keys: np.ndarray, learn: np.ndarray) -> Grams:
    distinct, which = np.unique(keys, return_inverse=True)
    return Grams(distinct, np.bincount(which, learn, len(distinct)).astype(np.int64), which.astype(np.int32))


def _block_grams(texts: pa.Table, kinds: list[int]) -> tuple[list[Grams], np.ndarray]:
    """The grams of each of ``kinds``, and where texts begin. A text's first token has no triple."""
    tokens, first = _tokens(spans.texts_of(texts["text"].combine_chunks()))
    learn = np.repeat(texts["learn"].to_numpy(), np.diff(first))
    pairs, later = _pairs(tokens, first), _later(first)
    triples = _triples(tokens, pairs)[later]
    places = {_WORDS: (tokens, learn), _PAIRS: (pairs, learn), _TRIPLES: (triples, learn[later])}
    return [_grams(*places[kind]) for kind in kinds], first


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers as all their first bytes, then all their second ones: most are zeros, if the numbers are small."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _numbers(planes: pa.Scalar, n: int, kind: type) -> np.ndarray:
    """The ``n`` numbers that ``planes`` holds."""
    raw = pa.decompress(planes.as_buffer(), 8 * n, "zstd")
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _stripes(block: int, texts: pa.Table, ranges: int, kinds: list[int]) -> pa.RecordBatch:
    """(block, range, size, grams, n) of one block; the sorted grams are written as steps from one to the next.

    Words have the first ``ranges`` ranges, pairs the next and triples the last.
    """
    edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // ranges)
    rows = []
    for kind, (keys, n, _) in zip(kinds, _block_grams(texts, kinds)[0]):
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        for at, (a, b) in enumerate(zip(cuts, cuts[1:]), kind * ranges):
            if a < b:
                rows.append((block, at, b - a, _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(n[a:b])))
    types = [pa.int64()] * 3 + [pa.binary()] * 2
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "range", "size", "grams", "n"])


def _elsewhere(stripes: pa.Table) -> pa.Table:
    """(block, range, size, others): for each gram of each stripe, in order, its count in the other blocks."""
    sizes = stripes["size"].to_pylist()
    grams = np.concatenate([np.cumsum(_numbers(x, size, np.uint64), dtype=np.uint64) for x, size in zip(stripes["grams"], sizes)])
    n = np.concatenate([_numbers(x, size, np.int64) for x, size in zip(stripes["n"], sizes)])
    distinct, which = np.unique(grams, return_inverse=True)
    others = np.bincount(which, n, len(distinct)).astype(np.int64)[which] - n
    parts = [_planes(part) for part in np.split(others, np.cumsum(sizes)[:-1])]
    return stripes.select(["block", "range", "size"]).append_column("others", pa.array(parts, pa.binary()))


class Automaton(NamedTuple):
    """States are numbered: words as they are, then pairs, then the root.

    ``arcs`` holds state * ``words`` + word in order; ``price`` is the log
    probability of an arc and ``to`` the state it leads to. ``failure`` and
    ``failure_price`` have an entry for each state but the root.
    """

    words: int
    arcs: np.ndarray
    price: np.ndarray
    to: np.ndarray
    failure: np.ndarray
    failure_price: np.ndarray

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state after each word, and the log probability of the way there."""
        state, to, price = state.copy(), np.empty_like(state), np.zeros(len(state))
        left = np.arange(len(state))
        while len(left):
            asked = state[left] * self.words + word[left]
            arc = np.searchsorted(self.arcs, asked)
            there = self.arcs[arc] == asked
            price[left[there]] += self.price[arc[there]]
            to[left[there]] = self.to[arc[there]]
            left = left[~there]
            price[left] += self.failure_price[state[left]]
            state[left] = self.failure[state[left]]
        return to, price

    def walk(self, words: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
        """The log probability of each text; ``start`` is the state at its beginning.

        Portions of a long text are walked side by side. A state depends on the
        two words before it only, so a later portion finds its own by reading them.
        """
        portions = -(-np.diff(first) // _PORTION)
        text = np.repeat(np.arange(len(portions)), portions)
        begin = first[text] + _PORTION * (np.arange(len(text)) - np.repeat(np.cumsum(portions) - portions, portions))
        length = np.minimum(first[text + 1] - begin, _PORTION)
        order = np.argsort(-length, kind="stable")
        text, begin, length = text[order], begin[order], length[order]

        state = np.full(len(text), start)
        inner = np.flatnonzero(begin > first[text])
        state[inner] = len(self.failure)
        for back in (2, 1):
            state[inner], _ = self.step(state[inner], words[begin[inner] - back])
        total = np.zeros(len(text))
        for at in range(length[0]):
            going = np.searchsorted(-length, -at)
            state[:going], price = self.step(state[:going], words[begin[:going] + at])
            total[:going] += price
        return np.bincount(text, total, len(portions))


def _automaton(grams: list[Grams], first: np.ndarray, by_root: np.ndarray, prior: float, pair_prior: float) -> tuple[Automaton, int]:
    """The part of the automaton that a block's texts go through, and the state in which texts start.

    ``by_root`` has the probability of each word without regard to those before it.
    """
    words, pairs, triples = grams
    word, pair = words.which.astype(np.int64), pairs.which + np.int64(len(words.n))
    root = len(words.n) + len(pairs.n)
    start = int(word[first[1] - 1])  # the end of a text: as many start as end
    later = np.flatnonzero(_later(first))

    # The place where each gram stands first tells of its arc.
    pair_at = np.empty(len(pairs.n), np.int64)
    pair_at[pairs.which[::-1]] = np.arange(len(word) - 1, -1, -1)
    triple_at = np.empty(len(triples.n), np.int64)
    triple_at[triples.which[::-1]] = later[::-1]
    before = word[pair_at - 1]
    before[np.isin(pair_at, first[:-1])] = start
    by_word = (pairs.n + prior * by_root[word[pair_at]]) / (words.n[before] + prior)
    through = pairs.which[triple_at - 1]
    by_pair = (triples.n + pair_prior * by_word[pairs.which[triple_at]]) / (pairs.n[through] + pair_prior)

    known, longer = pairs.n > 0, triples.n > 0
    arcs = np.concatenate(
        [
            (through[longer] + np.int64(len(words.n))) * len(words.n) + word[triple_at[longer]],
            before[known] * len(words.n) + word[pair_at[known]],
            root * len(words.n) + np.arange(len(words.n)),
        ]
    )
    order = np.argsort(arcs)
    return Automaton(
        len(words.n),
        arcs[order],
        np.log10(np.concatenate([by_pair[longer], by_word[known], by_root]))[order],
        np.concatenate([pair[triple_at[longer]], pair[pair_at[known]], np.arange(len(words.n))])[order],
        np.concatenate([np.full(len(words.n), root), word[pair_at]]),
        np.log10(np.concatenate([prior / (words.n + prior), pair_prior / (pairs.n + pair_prior)])),
    ), start


def _scores(texts: pa.Table, others: pa.Table, total: Totals, prior: float, pair_prior: float) -> pa.Table:
    """The walk of one block's texts; ``others`` has the counts of its grams in all other blocks."""
    grams, first = _block_grams(texts, [_WORDS, _PAIRS, _TRIPLES])
    others = others.sort_by("range")
    more = np.concatenate([_numbers(x, size, np.int64) for x, size in zip(others["others"], others["size"].to_pylist())])
    ends = np.cumsum([len(g.n) for g in grams])
    grams = [g._replace(keys=None, n=g.n + m) for g, m in zip(grams, np.split(more, ends[:-1]))]
    seen, word = grams[0].n, grams[0].which.astype(np.int64)
    by_root = (seen + 0.5) / (total.tokens + 0.5 * (total.distinct + 1))
    machine, start = _automaton(grams, first, by_root, prior, pair_prior)
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_tokens": np.diff(first),
            "n_known": np.add.reduceat((seen > 0).astype(np.int64)[word], first[:-1]),
            "train_tokens": np.full(len(texts), total.tokens),
            "base_score": np.add.reduceat(np.log10(by_root)[word], first[:-1]),
            "score": machine.walk(word, first, start),
        }
    )


SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def text_scores(docs: DataFrame, prior: float = PRIOR, pair_prior: float = PAIR_PRIOR, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text, learn) with its base-10 log probability.

    Rows with ``learn`` train the model. A token is a run of characters other
    than ASCII white space, A-Z folded, or the end of the text, so a NULL or
    empty text has one. ``n_known`` counts the tokens that training texts have;
    ``base_score`` is the probability without regard to order. A NULL ``learn``
    counts as false. Repeated rows stay; other columns are ignored. Texts are
    scored in blocks of about ``block_bytes``, which doesn't change the scores.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    # Blocks are stored whole: the same rows must form a block when it counts and when it scores.
    blocks = stored(_blocks(rows, block_bytes), "text-blocks")
    ranges = 1 + blocks.count() // _BLOCKS_PER_RANGE
    total = totals(rows.where("learn"))

    def counts_elsewhere(kinds: list[int]) -> DataFrame:
        def run(batches):
            for batch in batches:
                for block, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                    yield _stripes(block, _unpacked(texts), ranges, kinds)

        stripes = blocks.mapInArrow(run, "block long, range long, size long, grams binary, n binary")
        others = stripes.groupBy("range").applyInArrow(_elsewhere, "block long, range long, size long, others binary")
        return stored(others, "counts-elsewhere")

    def score(texts: pa.Table, others: pa.Table) -> pa.Table:
        return _scores(_unpacked(texts["texts"][0]), others, total, prior, pair_prior)

    # One after the other, so that the shuffle files of the first are gone when the second writes its own.
    others = counts_elsewhere([_WORDS, _PAIRS]).union(counts_elsewhere([_TRIPLES]))
    return blocks.groupBy("block").cogroup(others.groupBy("block")).applyInArrow(score, SCHEMA)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document, under a model of four of the five folds."""
    held_out = in_fold("doc_id", 1)
    scores = text_scores(read_table(spark, data_dir, "documents").withColumn("learn", ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
