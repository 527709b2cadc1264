"""How the vocabulary of each source of a language differs from that of the others.

Each task folds whole documents into stripes: a term of a language with, for each
source, its documents and occurrences. A full table of stripes is written out and
a new one begun, so memory is bounded; stripes of one term are then merged by
that term. A merged stripe holds all that a term adds to any divergence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.llm import spans
from draftwise.llm.store import collected, read_table, stored

# Entries (term and source) that a task holds before it writes its stripes out.
STRIPE_ENTRIES = 500_000

_TOGETHER = 2 << 20
_SCALE = 1_000_000_000

_OUTSIDE = np.ones(256, bool)
_OUTSIDE[0x80:] = False
_OUTSIDE[ord("A") : ord("Z") + 1] = False
_OUTSIDE[ord("a") : ord("z") + 1] = False


class _Stripes:
    """The hash table of a task: what each term and group (language and source) have so far."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.langs: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        self.entries: list[tuple[np.ndarray, ...]] = []
        self.names: list[tuple[np.ndarray, np.ndarray, list[str]]] = []
        self.size = 0

    def add(self, batch: pa.RecordBatch) -> None:
        texts = spans.lowered(spans.texts_of(batch["text"]))
        terms = spans.runs(texts, _OUTSIDE)
        if not len(terms.start):
            return
        pairs = list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist()))
        group = np.array([self.groups.setdefault(p, len(self.groups)) for p in pairs])
        lang = np.array([self.langs.setdefault(p[0], len(self.langs)) for p in pairs])
        doc = np.repeat(np.arange(len(batch)), np.diff(terms.first))
        keys = spans.mixed(spans.keys(texts, terms.start, terms.end) + lang[doc].astype(np.uint64))
        order = np.argsort(keys, kind="stable")  # documents stay in order within a term
        keys, doc = keys[order], doc[order]
        first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])))
        self.entries.append(_merged(keys[first], group[doc[first]], np.ones(len(first), np.int64), np.diff(np.append(first, len(keys)))))
        named = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        at = order[named]
        self.names.append((keys[named], lang[doc[named]], spans.strings(texts, terms.start[at], terms.end[at])))
        self.size += len(self.entries[-1][0])

    def rows(self) -> Iterator[pa.RecordBatch]:
        if self.entries:
            keys, group, docs, n = _merged(*(np.concatenate(x) for x in zip(*self.entries)))
            named, at = np.unique(np.concatenate([x[0] for x in self.names]), return_index=True)
            langs = pa.array(list(self.langs)).take(pa.array(np.concatenate([x[1] for x in self.names])[at]))
            names = pa.array([name for x in self.names for name in x[2]]).take(pa.array(at))
            source = pa.array([source for _, source in self.groups]).take(pa.array(group))
            counts = pa.StructArray.from_arrays([source, pa.array(docs), pa.array(n)], ["source", "docs", "n"])
            ends = np.append(np.searchsorted(keys, named), len(keys)).astype(np.int32)
            yield from pa.Table.from_arrays([langs, names, pa.ListArray.from_arrays(pa.array(ends), counts)], ["lang", "term", "sources"]).to_batches(50_000)
        self.clear()


def _merged(keys: np.ndarray, group: np.ndarray, docs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry for each term and group, in that order."""
    order = np.lexsort((group, keys))
    keys, group = keys[order], group[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])))
    return keys[first], group[first], np.add.reduceat(docs[order], first), np.add.reduceat(n[order], first)


def term_stripes(docs: DataFrame) -> DataFrame:
    """(lang, term, docs, sources) of all terms of ``docs`` (text, lang, source).

    ``docs`` counts the documents with the term, ``sources`` has (source, n) for
    each source that uses it.
    """

    def run(batches):
        stripes = _Stripes()
        for batch in spans.sliced(batches, "text", _TOGETHER):
            stripes.add(batch)
            if stripes.size > STRIPE_ENTRIES:
                yield from stripes.rows()
        yield from stripes.rows()

    found = docs.mapInArrow(run, "lang string, term string, sources array<struct<source: string, docs: long, n: long>>")
    by_source = (
        found.repartition("lang", "term")
        .selectExpr("lang", "term", "inline(sources)")
        .groupBy("lang", "term", "source")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    )
    return by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), exact for totals up to 9 * 10**15."""
    value, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        rest = rest * 1000
        value, rest = value * 1000 + rest // total, rest % total
    return value + 1


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)**2 / q)."""
    return (p - q) ** 2 // q


class Vocabulary:
    """The sources of a language with the size of each one's texts, in kept terms."""

    def __init__(self, sources: dict[str, int], terms: int):
        self.names = sorted(sources)
        self.place = {name: i for i, name in enumerate(self.names)}
        self.totals = np.array([sources[name] for name in self.names], np.int64) + terms
        self.total = sum(sources.values()) + terms


def _divergences(batches: Iterator[pa.RecordBatch], langs: dict[str, Vocabulary]) -> Iterator[pa.RecordBatch]:
    """Rows of both parts from merged stripes; a task adds up its pairs."""
    sums: dict[str, np.ndarray] = {}

    def rows(lang: str, part: str, source: np.ndarray, item: list[str] | pa.Array, value: np.ndarray) -> pa.RecordBatch:
        names = pa.array(langs[lang].names, pa.string()).take(pa.array(source))
        same = [pa.array([x] * len(value), pa.string()) for x in (lang, part)]
        return pa.RecordBatch.from_arrays([same[0], names, same[1], item, pa.array(value)], ["lang", "source", "part", "item", "value"])

    for batch in batches:
        of = np.array(batch["lang"].to_pylist())
        for lang in np.unique(of).tolist():
            own, vocabulary = batch.filter(pa.array(of == lang)), langs[lang]
            stripes = own["sources"]
            term = np.repeat(np.arange(len(own)), stripes.value_lengths().to_numpy())
            entries = stripes.flatten()
            source = np.array([vocabulary.place[name] for name in entries.field("source").to_pylist()])
            counts = np.zeros((len(own), len(vocabulary.names)), np.int64)
            counts[term, source] = entries.field("n").to_numpy()
            p, q = shares(counts, vocabulary.totals), shares(counts.sum(axis=1), vocabulary.total)
            at, by = np.nonzero((counts > 0) & (p > q[:, None]))
            yield rows(lang, "term", by, own["term"].take(pa.array(at)), gaps(p[at, by], q[at]))
            total = sums.setdefault(lang, np.zeros((len(vocabulary.names),) * 2, np.int64))
            for i in range(len(total)):
                total[i] += gaps(p[:, i : i + 1], p).sum(axis=0)
    for lang, total in sums.items():
        by, other = np.nonzero(~np.eye(len(total), dtype=bool))
        yield rows(lang, "pair", by, pa.array(langs[lang].names, pa.string()).take(pa.array(other)), total[by, other])


def source_divergences(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) of every source of every language of ``docs`` (text, lang, source).

    A term is a run of letters, A-Z folded, where all characters beyond ASCII
    count as letters; a language keeps those in ``min_docs`` of its rows or more.
    A source uses a term with a smoothed share p of a billion, and (p - q)**2 / q
    tells how far that is from a share q. Part ``pair`` adds this up over all
    terms, against each other source of the language. Part ``term`` has the
    ``top_terms`` terms that the source uses more than its language does. Ties go
    by item. NULL counts as an empty text, language or source. A source without
    terms still has its pairs; an empty table has no rows.

    One count for each source comes to the driver: the result has a row for each
    pair of them, so there can't be many.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    stripes = stored(term_stripes(docs).where(F.col("docs") >= min_docs).drop("docs"), "term-stripes")
    groups = stored(docs.select("lang", "source").distinct(), "sources")
    used = stripes.selectExpr("lang", "inline(sources)").groupBy("lang", "source").agg(F.sum("n").alias("n"))
    terms = dict(map(tuple, collected(stripes.groupBy("lang").count())))
    sizes: dict[str, dict[str, int]] = {}
    for lang, source, n in collected(groups.join(used, ["lang", "source"], "left")):
        sizes.setdefault(lang, {})[source] = n or 0
    langs = {lang: Vocabulary(sources, terms.get(lang, 0)) for lang, sources in sizes.items()}

    schema = "lang string, source string, part string, item string, value long"
    found = stored(stripes.mapInArrow(lambda batches: _divergences(batches, langs), schema), "divergences")
    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (
        groups.join(groups.withColumnRenamed("source", "item"), "lang")
        .where("source != item")
        .join(sums, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).union(top)


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources of the documents write unlike each other, and the terms that give them away."""
    return source_divergences(read_table(spark, data_dir, "documents"))
