"""Benchmark passages, repeated lines and packing against plain computations, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from draftwise.llm import contamination, lines, packing, spans
from tests.llm import texts as t


def item_words(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", t.folded(text))


def plain_hits(text: str | None, items: list[tuple[str | None, str | None]]) -> tuple:
    own, hit, ids = item_words(text), set(), set()
    for item_id, item in items:
        words = item_words(item)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == words[i : i + size]:
                    hit.update(range(at, at + size))
                    ids.add(item_id)
    ids = sorted(i for i in ids if i is not None)
    digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
    return len(own), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(own)


def test_contamination_equals_a_plain_search(spark):
    vocabulary = ["a", "b", "c", "Dé", "e5"]
    items = [(str(i), t.prose(i, vocabulary, n)) for i, n in enumerate([1, 2, 3, 4, 12, 13, 14, 40, 60])]
    items += [("x", None), ("y", " - "), (None, t.prose(50, vocabulary, 20)), ("7", items[7][1])]
    passages = [i[1] for i in items if i[1]]
    texts = [*t.ODD[:7], *(f"{t.prose(i + 200, ['q', 'r', 's'], 3 * i)}, {passages[i % len(passages)].upper()}! z" for i in range(24))]
    texts += [" ".join(passages[7].split()[5:25]), t.prose(300, vocabulary, 400)]
    benchmark = spark.createDataFrame(items, "item_id string, text string").withColumn("words", F.lit(1))
    docs = t.table(spark, texts)
    rows = sorted(contamination.contaminated_words(docs, benchmark).collect(), key=lambda r: r["doc_id"])
    assert [tuple(r)[1:] for r in rows] == [plain_hits(x, items) for x in texts]
    kept = contamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(not r["contaminated"] for r in rows)
    assert contamination.contaminated_words(t.empty(spark), benchmark).collect() == []
    assert {r["n_hit"] for r in contamination.contaminated_words(docs, benchmark.limit(0)).collect()} == {0}


def edits(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j + 1] + 1, new[-1] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def test_band_equals_edit_distance():
    rng = random.Random(6)
    for _ in range(3000):
        a, b = (bytes(rng.choices(b"abc", k=rng.randint(0, 9))) for _ in range(2))
        assert [lines.within(a, b, most) for most in range(4)] == [edits(a, b) <= most for most in range(4)]


def test_an_edit_flips_few_bits_of_a_sketch():
    rng = random.Random(8)
    for _ in range(500):
        a, b = (bytes(rng.choices(b"abcd", k=rng.randint(1, 9))) for _ in range(2))
        first, second = lines.sketches(spans.texts_of(pa.array([a, b])))
        assert np.bitwise_count(first ^ second).sum() <= 4 * edits(a, b)


def test_lines_that_only_share_a_passage_make_no_pairs(spark):
    rng = random.Random(9)
    # Made up: 400 lines begin alike; line 400 is line 0 with one edit.
    content = ["The same words begin each line " + "".join(rng.choices("abcdefghij ", k=60)) + "." for _ in range(400)]
    content.append(content[0].replace(".", "!"))
    members = spark.createDataFrame(list(enumerate(content)), "node long, content string")
    rest = members.select(F.lit(1).cast("long").alias("signature"), "node", F.col("node").alias("root"))
    assert [tuple(r) for r in lines.alike_lines(rest, members, lines.Rule()).collect()] == [(0, 400)]


def test_line_classes_equal_a_comparison_of_all_lines(spark):
    rng, rule = random.Random(7), lines.Rule()
    bases = ["".join(rng.choices("abcdef é", k=n)) for n in (12, 19, 25, 39, 41, 60, 90)]

    def changed(line: str) -> str:
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "x", "yz"]) + line[at + rng.randint(0, 1) :]
        return line

    texts = [*t.ODD[:7], *("\n".join(changed(rng.choice(bases)) for _ in range(4)) for _ in range(40))]
    places = [(i, n, line.strip(" \t\n\r\f\v").encode()) for i, x in enumerate(texts) for n, line in enumerate((x or "").split("\n"))]
    places = [p for p in places if len(p[2]) >= rule.min_bytes]
    group = list(range(len(places)))
    for i in range(len(places)):
        for j in range(i):
            a, b = places[i][2], places[j][2]
            if group[i] != group[j] and edits(a, b) <= min(rule.edits, min(len(a), len(b)) // rule.bytes_per_edit):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    docs = t.table(spark, texts)
    found = sorted(tuple(r) for r in lines.line_classes(docs).collect())
    assert found == [(*p[:2], *places[g][:2]) for p, g in zip(places, group)]
    assert lines.line_classes(t.empty(spark)).collect() == []

    kept = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(docs).collect()}
    assert [kept[i] for i in range(7)] == texts[:7]
    repeated = {p[:2] for p, g in zip(places, group) if places[g] is not p}
    for i, text in enumerate(texts[7:], 7):
        left = [line for n, line in enumerate(text.split("\n")) if (i, n) not in repeated]
        assert kept.get(i) == ("\n".join(left) if "".join(left).strip() or len(left) == 4 else None)


def test_copies_leave_with_their_short_lines(spark):
    text = "A first line that is compared\nshort.\nAnother line that is compared"
    docs = t.table(spark, [text, text, f"{text}\nA line that only this text has", "short."])
    kept = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(docs).collect()}
    assert kept == {0: text, 2: "short.\nA line that only this text has", 3: "short."}


@pytest.mark.parametrize("capacity", [packing.Capacity(), packing.Capacity(100, 7, 2500), packing.Capacity(100, 7, 2500, rule="product")])
def test_plan_keeps_every_capacity_and_places_everything(capacity):
    rng = random.Random(8)
    counts = {length: rng.randint(1, 40) for length in rng.sample(range(1, min(capacity.tokens, 50) + 1), 30)}
    used: dict[int, list[tuple[int, int]]] = {}
    for run in packing.plan(counts, capacity):
        for i in range(run.count):
            place = run.offset + i % run.each * run.length
            used.setdefault(run.sequence + i // run.each, []).append((place, run.length))
    for places in used.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        lengths = [n for _, n in places]
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert sum(n * n for n in lengths) <= capacity.attention
    assert sorted(n for p in used.values() for _, n in p) == sorted(n for n, c in counts.items() for _ in range(c))


def test_packed_documents_hold_the_tokenizer_s_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{t.tokenizer_dir()}/word_bpe_49k.json")
    texts = [*t.ODD, "Don't <|endoftext|> stop’s ÀÉ é   x y", *(t.prose(i, ["alpha", "Beta", "gamma!"], 40 * i) for i in range(12))]
    expected = {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 4096):
            part = ids[at : at + 4096]
            expected[i, at // 4096] = at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())
    rows = packing.pack_documents(t.table(spark, texts), t.tokenizer_dir()).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 4096 and len(ends) <= -(-sum(ends.values()) // 4096) + 1
    assert packing.pack_documents(t.empty(spark), t.tokenizer_dir()).collect() == []


def test_sequences_join_their_pieces(spark):
    docs = t.table(spark, ["alpha beta", "gamma", None])
    with open(f"{t.tokenizer_dir()}/word_bpe_49k.json", encoding="utf-8") as file:
        pieces = packing.token_pieces(docs, file.read(), 4096, end_id=1)
    placed = packing.packed(pieces.cache())
    (row,) = packing.sequences(placed).collect()
    ordered = b"".join(bytes(r["ids"]) for r in sorted(placed.collect(), key=lambda r: r["offset"]))
    assert bytes(row["ids"]) == ordered and 4 * row["n_tokens"] == len(ordered)


def test_kept_words_have_the_tokens_of_the_whole_text():
    with open(f"{t.tokenizer_dir()}/word_bpe_49k.json", encoding="utf-8") as file:
        vocabulary = file.read()
    parts = [*"aZst0 19.,!-'\n\0", "'s", "'re", "''", "É", "E\u0301", "漢", "ß", "ΟΣ", "\xa0", "０", "½", "😀", "ﬁ", "İ"]
    rng = random.Random(7)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]
    encode, tokenizer = packing.WordEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    for _ in range(2):  # the second time all words are known
        ids, first = encode(spans.texts_of(pa.array(texts)))
        found = [ids[a:b].tolist() for a, b in zip(first, first[1:])]
        assert found == [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
