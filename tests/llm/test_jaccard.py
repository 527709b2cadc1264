"""The Jaccard join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from draftwise.llm.jaccard import Rule, allocate, similar_documents

SCHEMA = "doc_id long, text string, lang string, node int, root string"


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", folded)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows: list[tuple[int, str | None]], rule: Rule) -> list[tuple[int, int, int]]:
    sets = [shingles(text, rule.words) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= rule.percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first: dict[int, int] = {}
    for (doc_id, _), g in zip(rows, group):
        first[g] = min(doc_id, first.get(g, doc_id))
    return sorted((doc_id, len(s), first[g]) for (doc_id, _), s, g in zip(rows, sets, group))


def varied_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(200)] + ["É", "ñu", "The"]
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two three", "one two three", "a b c d", "a b c d e"]
    for length in [5, 8, 13, 14, 20, 27, 40, 70, 150, 400]:
        for _ in range(3):
            base = rng.choices(vocabulary, k=length)
            texts.append(" ".join(base))
            for edits in range(1, 8):
                copy = list(base)
                for _ in range(rng.randint(1, edits)):
                    at = rng.randrange(len(copy))
                    copy[at : at + rng.randint(0, 1)] = [rng.choice(vocabulary)] * rng.randint(0, 2)
                    copy = copy or ["x"]
                texts.append(" ".join(copy))
    texts.append("long " * 30_000)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("rule", [Rule(4, 85), Rule()])
def test_matches_comparison_of_all_pairs(spark, rule):
    rows = [(7 * i + 3, text) for i, text in enumerate(varied_texts())]
    docs = spark.createDataFrame([(*row, None, 1, "x") for row in rows], SCHEMA).repartition(5)
    found = sorted(tuple(r) for r in similar_documents(docs, rule).collect())
    assert found == brute_force(rows, rule)
    assert len({r[2] for r in found}) < len(found) - 20


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    text = "a b c d e f g"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text), (None, "q r s t u")], "doc_id long, text string")
    found = sorted((r[0] or -1, r[1], r[2] or -1) for r in similar_documents(docs).collect())
    assert found == [(-1, 1, -1), (-1, 3, 5), (5, 3, 5), (5, 3, 5), (9, 3, 5)]


def test_layouts_allow_every_possible_difference():
    rule = Rule(4, 85)
    for band in range(60):
        for sets in (1, 10_000, 10**10):
            layout = allocate(band, sets, rule)
            largest = -int(-((100 / 85) ** (band + 1)) // 1) - 1
            differences = 2 * largest * 15 // 185
            assert layout is None if differences < 1 else layout.segments + layout.loose > differences
