"""Source divergences, whitening and repeated passages against plain computations, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from draftwise.llm import divergence, repeats, spectrum, whitening
from tests.llm import texts as t


def plain_divergences(rows: list[tuple], min_docs: int, top_terms: int) -> set[tuple]:
    docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", t.folded(text))
        sources[lang].add(source)
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang, names in sources.items():
        kept = [term for term, n in docs[lang].items() if n >= min_docs]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // total for term in kept}

        every = shares(sum((counts[lang, name] for name in names), Counter()))
        own = {name: shares(counts[lang, name]) for name in names}
        for name, p in own.items():
            pairs = [(-sum((p[x] - q[x]) ** 2 // q[x] for x in kept), other.encode()) for other, q in own.items() if other != name]
            terms = [(-((p[x] - every[x]) ** 2 // every[x]), x.encode()) for x in kept if counts[lang, name][x] and p[x] > every[x]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:top_terms])):
                out |= {(lang, name, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(sorted(found))}
    return out


@pytest.mark.parametrize("entries", [divergence.STRIPE_ENTRIES, 5])
def test_divergences_equal_a_plain_count(spark, monkeypatch, entries):
    monkeypatch.setattr(divergence, "STRIPE_ENTRIES", entries)
    vocabulary = [*"abcdefgh", "Ä", "ß7x", "漢字", "don't", "Up-To"]
    rng = random.Random(3)
    rows = [(t.prose(i, rng.sample(vocabulary, 6), 1 + i % 40), rng.choice(["en", "de", None]), rng.choice(["s", "S", "z", None])) for i in range(150)]
    rows += [(text, "en", "odd") for text in t.ODD] + [("only once", "xx", "s"), (None, "xx", "t"), ("", "yy", "")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, item int, value int").repartition(3)
    found = divergence.source_divergences(docs, top_terms=3).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_divergences(rows, 3, 3)
    assert divergence.source_divergences(docs.limit(0)).collect() == []


def test_shares_stay_exact_for_very_large_counts():
    counts = np.array([0, 5, 10**15, 4 * 10**15])
    total = 5 * 10**15 + 7
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts.tolist()]


@pytest.mark.parametrize("values", [np.linspace(1, 9, 40), np.repeat([5.0, 2.0], 20), 10.0 ** -np.arange(12), np.append(np.ones(3), np.zeros(30)), np.ones(1)])
def test_leading_eigenvectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = turn * values @ turn.T
    found, vectors = spectrum.leading((matrix + matrix.T) / 2, 7)
    expected = np.sort(values[values > 0])[::-1][:7]
    assert np.allclose(found, expected, rtol=0, atol=1e-13 * values.max())
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_whitened_vectors_have_no_correlation(spark):
    rng = np.random.default_rng(2)
    entries = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 40).tolist()
    unusable = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0, 2.0]]
    rows = [(i, x, i, "n") for i, x in enumerate(entries + [entries[0]] + unusable)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int, vector string").repartition(3)
    vectors = whitening.finite_vectors(table)
    found = sorted(whitening.components(vectors, whitening.fitted(vectors, 4)).collect())
    assert [r[:2] for r in found] == [(i, c + 1) for i in range(301) for c in range(4)]

    x = np.floor(64 * np.array(entries + [entries[0]], np.float32).astype(float)).astype(int)
    exact = [sum((301 * a - s) ** 2 for a, s in zip(row, x.sum(axis=0).tolist())) for row in x.tolist()]
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    result = np.array([r["whitened"] for r in found]).reshape(-1, 4)
    assert np.allclose(np.abs(result), np.abs(expected), atol=1e-9) and np.allclose(np.cov(result.T, bias=True), np.eye(4), atol=1e-9)
    assert [r["deviation"] for r in found[::4]] == exact and {r["n"] for r in found} == {301}
    assert np.allclose([r["explained"] for r in found[:4]], values[::-1][:4] / values.sum()) and found[0]["identity_error"] < 1e-9


def test_vectors_that_vary_in_few_directions_or_none(spark):
    def components(entries: list) -> list:
        vectors = whitening.finite_vectors(spark.createDataFrame(list(enumerate(entries)), "vec_id long, embedding array<double>"))
        return whitening.components(vectors, whitening.fitted(vectors)).collect()

    assert {r["component"] for r in components([[0.0, 1.0, 2.0], [1.0, 2.0, 3.0], [5.0, 6.0, 7.0]])} == {1}
    assert components([[1.0, 2.0]] * 3) == [] and components([None]) == [] and components([]) == []


def plain_repeats(docs: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    place = [(1 << 63) - 1 if i is None else i for i, _ in docs]
    first: dict[bytes, int] = {}
    texts = [(text or "").encode() for _, text in docs]
    for at, data in zip(place, texts):
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            first[string] = min(at, first.get(string, at))
    out = []
    for (doc_id, _), at, data in zip(docs, place, texts):
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < at:
                gone[i : i + length] = b"\1" * length
        runs = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        out.append((doc_id, len(data), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("phrases", [repeats.PHRASES, 40, 1])
def test_repeats_equal_a_plain_search(spark, monkeypatch, phrases):
    monkeypatch.setattr(repeats, "PHRASES", phrases)
    rng = random.Random(4)
    passages = [t.prose(i, ["ab", "é", "cde", "fghij", "漢字", "k\n"], 12 + 6 * i) for i in range(8)]
    texts = [*t.ODD, "x" * 49, "x" * 50]
    texts += ["".join(rng.choice([t.prose(1000 * i + j, list("uvwxyz0123"), 9), rng.choice(passages)]) for j in range(8)) for i in range(60)]
    texts += [texts[30], texts[30][:77], texts[31][5:], " ".join(texts[20:50]), " ".join(texts[20:48])]
    long = "".join(rng.choices("0123456789", k=1_150_000))
    texts += [long, f"{long[400_000:]}-{long[:400_040]}"]
    ids = rng.sample(range(200), len(texts))
    ids[-1], ids[14], ids[15] = None, 7, 7
    docs = list(zip(ids, texts))
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, place int, phrase int").repartition(3)
    found = [(r[0], r[1], [tuple(x) for x in r[2]], bytes(r[3])) for r in repeats.without_repeats(table).collect()]
    assert sorted(found, key=repr) == sorted(plain_repeats(docs, repeats.LENGTH), key=repr)
    assert repeats.without_repeats(table.limit(0)).collect() == []
