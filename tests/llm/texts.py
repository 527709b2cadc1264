"""Small made-up tables of texts, with the odd rows that every operator must take."""

from __future__ import annotations

import os
import random
import re

# Extra columns whose names the operators use for their own.
SCHEMA = "doc_id long, text string, lang string, node int, score string, words int, row string, signature int"

ODD = [None, "", " \n\t", "one", "One one ONE", "\n\n", "é ß ñ 漢字", "x" * 5000, "a b " * 20_000]


def table(spark, texts: list[str | None], langs: list[str | None] | None = None):
    langs = langs or [None] * len(texts)
    rows = [(i, text, lang, 1, "s", 2, "r", 3) for i, (text, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed: int, vocabulary: list[str], length: int) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=length))


def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
