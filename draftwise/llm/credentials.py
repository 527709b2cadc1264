"""Credentials in texts: fixed forms, and values in a credential's place that are hard to guess.

How hard a value is to guess is the cost of its cheapest reading as a row of
common words, dates, repeats, keyboard walks and characters tried one by one. A
placeholder such as ``changeme`` is cheap, a generated key is not. Every value
is judged, also one that a fixed form has found already.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.store import read_table

# In the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "value")

# Smallest length of a value after a credential's name.
_MIN_ASSIGNED = 8

_FIXED = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
_NAME = r"(?:password|passwd|passphrase|passcode|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key)"
_CONTEXT = re.compile(_NAME + r"""["']?[\x20]*(?:[:=]|is)[\x20]*["']?(?=[^\s"']{8})""", re.IGNORECASE | re.ASCII)
# White space or a quote ends a value, and so does the next setting of a URL or connection string.
_STOP = re.compile(r"""[\s"']|[&;,?|][\w.-]{0,40}?""" + _NAME + "[:=]", re.IGNORECASE | re.ASCII)
_CLOSING = ",;:.)]}>&`"

_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_FOLDED = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


class Guesses:
    """Powers of ten of the guesses that find a value; ``ranks`` has the common words, the most common at 1."""

    def __init__(self, ranks: dict[str, int]):
        # Beginnings of words have rank 0, so a search ends where no word goes on.
        self._ranks = {word[:end]: 0 for word in ranks for end in range(3, len(word))} | ranks
        self._beside = {a + b for row in _ROWS for a, b in (*zip(row, row[1:]), *zip(row[1:], row))}

    def __call__(self, value: str) -> float:
        """The least total over all ways to cut ``value`` into spans."""
        folded = value.translate(_FOLDED)
        same = _run_ends([a == b for a, b in zip(value, value[1:])])
        walk = _run_ends([a + b in self._beside for a, b in zip(folded, folded[1:])])
        best = [0.0] + [math.inf] * len(value)
        for at in range(len(value)):
            for end, cost in self._spans(value, folded, at):
                best[end] = min(best[end], best[at] + cost)
            for end in (same[at], walk[at]):
                if end - at >= 3:
                    best[end] = min(best[end], best[at] + 2 + math.log10(end - at))
        return best[-1]

    def _spans(self, value: str, folded: str, at: int):
        """(end, cost) of the character, the words and the date that begin at ``at``."""
        char = value[at]
        yield at + 1, 1.0 if char.isdigit() else math.log10(26) if char.isalpha() else math.log10(33)
        end = at + 3
        while end <= len(value) and (rank := self._ranks.get(folded[at:end])) is not None:
            if rank:
                part = value[at:end]
                yield end, math.log10(rank + 1) + (0.3 if part[0].isupper() else 0) + (0.6 if part[1:] != folded[at + 1 : end] else 0)
            end += 1
        if date := _DATE.match(value, at):
            yield date.end(), 2.1 if len(date[0]) == 4 else 4.6


def _run_ends(goes_on: list[bool]) -> list[int]:
    """For each character, where the run that it belongs to ends; ``goes_on`` tells whether the next one is in it too."""
    ends = list(range(1, len(goes_on) + 2))
    for at in range(len(goes_on) - 1, -1, -1):
        if goes_on[at]:
            ends[at] = ends[at + 1]
    return ends


class Finding(NamedTuple):
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def fixed_forms(text: str) -> list[Finding]:
    """Access ids, long hexadecimal numbers, and values assigned to a credential's name, by place."""
    found = []
    for kind, name in enumerate(_FIXED):
        for match in _FIXED[name].finditer(text):
            if kind or len(match[2]) >= _MIN_ASSIGNED:
                found.append(Finding(match.start(), kind, match.end()))
    return sorted(found)


class Value(NamedTuple):
    """A value in a credential's place, and the power of ten of the guesses that find it."""

    start: int
    end: int
    guesses: float


def assigned_values(text: str, guesses: Guesses) -> list[Value]:
    """All values of at least eight characters in a credential's place."""
    found, at = [], 0
    while match := _CONTEXT.search(text, at):
        stop = _STOP.search(text, match.end())
        at = stop.start() if stop else len(text)
        if at - match.end() >= _MIN_ASSIGNED:
            found.append(Value(match.end(), at, guesses(text[match.end() : at])))
    return found


def hidden_values(text: str, known: list[Finding], hard: list[Value]) -> list[Finding]:
    """Those of the ``hard`` values that no known finding covers but for closing punctuation."""
    found, covered, following = [], 0, 0
    for start, end, _ in hard:
        while following < len(known) and known[following].start < end:
            covered = max(covered, known[following].end)
            following += 1
        if covered <= start or covered < start + len(text[start:end].rstrip(_CLOSING)):
            found.append(Finding(start, 3, end))
    return found


def common_words(tokenizer_file: str) -> dict[str, int]:
    """Whole words of a tokenizer's vocabulary, which is in order of frequency, with their ranks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    words = [w.removesuffix("</w>") for w in sorted(vocabulary, key=vocabulary.get) if w.endswith("</w>")]
    return {word: rank for rank, word in enumerate((w for w in words if len(w) > 2 and w.isascii() and w.isalpha()), 1)}


SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_value long, n_hard long, n_easy long, most_guesses double"


def credentials(docs: DataFrame, ranks: dict[str, int], least: float = 9.0) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text) with the places of its credentials.

    ``spans`` lists ``kind:start:end`` in code points, the end exclusive; the
    checksum covers the fixed forms alone. ``n_hard`` counts the values in a
    credential's place that take at least ten to the power ``least`` guesses,
    whether or not they have a fixed form, and ``n_easy`` the others, which are
    likely placeholders; ``most_guesses`` is the highest power, NULL without a
    value. A NULL or empty text has no credentials. Repeated rows stay; other
    columns are ignored.
    """

    def run(batches):
        guesses = Guesses(ranks)
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                text = text or ""
                fixed, values = fixed_forms(text), assigned_values(text, guesses)
                hard = [v for v in values if v.guesses >= least]
                more = hidden_values(text, fixed, hard)
                kinds = [f.kind for f in fixed]
                digest = hashlib.sha256(",".join(map(str, fixed)).encode()).hexdigest()
                verdict = len(more), len(hard), len(values) - len(hard), max((v.guesses for v in values), default=None)
                rows.append((*map(kinds.count, range(3)), digest, ",".join(map(str, sorted(fixed + more))), *verdict))
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()] * 3 + [pa.float64()]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))], [f.split()[0] for f in SCHEMA.split(", ")]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def document_credentials(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The credentials in every document."""
    ranks = common_words(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return credentials(read_table(spark, data_dir, "documents"), ranks)
