"""Words, lines and substrings of many texts at once, as numpy arrays over their UTF-8 bytes.

A text never leaves its Arrow buffer: words are byte ranges, and a range is
compared by a 64-bit key taken from one running polynomial sum. White space is
the six ASCII characters 0x20 and 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_BLOCK = 1 << 20
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE)
_DOWN = _powers(_INVERSE)


class Texts(NamedTuple):
    """The bytes of some texts, one after another; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray


class Spans(NamedTuple):
    """Byte ranges in text order; those of text i are first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over all bits."""
    x = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def texts_of(column: pa.Array) -> Texts:
    """NULL counts as an empty text. Takes strings and binary values."""
    column = pa.concat_arrays([column.cast(pa.large_binary()).fill_null(b"")])
    _, bounds, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    return Texts(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def lowered(texts: Texts) -> Texts:
    """The same texts with A-Z folded."""
    return Texts(_LOWER.astype(np.uint8)[texts.data], texts.bounds)


def sliced(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or of one row."""
    for batch in batches:
        ends = texts_of(batch[column]).bounds[1:]
        row = 0
        while row < len(ends):
            base = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, base + size, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def runs(texts: Texts, outside: np.ndarray) -> Spans:
    """Longest runs of bytes for which the 256-entry table ``outside`` is false."""
    inside = ~outside[texts.data]
    breaks = np.zeros(len(inside) + 1, bool)
    breaks[texts.bounds] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | breaks[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | breaks[1:-1]
    start = np.flatnonzero(opens)
    return Spans(start, np.flatnonzero(closes) + 1, np.searchsorted(start, texts.bounds))


def words(texts: Texts) -> Spans:
    return runs(texts, SPACE)


def lines(texts: Texts) -> Spans:
    """The parts between newlines, empty ones too; an empty text has one empty line."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    text_ends = texts.bounds[1:]
    end = np.sort(np.concatenate([breaks, text_ends]), kind="stable")
    per_text = np.diff(np.searchsorted(breaks, texts.bounds)) + 1
    first = np.concatenate([[0], np.cumsum(per_text)])
    start = np.empty_like(end)
    start[1:] = end[:-1] + 1
    start[first[:-1]] = texts.bounds[:-1]
    return Spans(start, end, first)


def sums(texts: Texts, chosen: np.ndarray) -> np.ndarray:
    """Per text, how many of its bytes the 256-entry table ``chosen`` has."""
    total = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(chosen[texts.data], out=total[1:])
    return np.diff(total[texts.bounds])


def strings(texts: Texts, start: np.ndarray, end: np.ndarray) -> list[str]:
    raw = texts.data.tobytes()
    return [raw[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]


def keys(texts: Texts, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit key of each byte range; equal bytes have equal keys. ``lower`` folds A-Z.

    Different ranges share a key with a chance of about one in 2**64.
    """
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    blocks = -(-max(len(texts.data), 1) // _BLOCK)
    ups = np.array([pow(_BASE, _BLOCK * b, 1 << 64) for b in range(blocks)], np.uint64)
    downs = np.array([pow(_INVERSE, _BLOCK * b, 1 << 64) for b in range(blocks + 1)], np.uint64)
    low, high = np.zeros(len(start), np.uint64), np.zeros(len(end), np.uint64)
    total = np.uint64(0)
    for b in range(blocks):
        part = texts.data[b * _BLOCK : (b + 1) * _BLOCK]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * _UP[: len(part)], out=sums[1:])
        sums = sums * ups[b] + total
        total = sums[-1]
        for at, out in ((start, low), (end, high)):
            if blocks == 1:
                out[:] = sums[at]
            else:
                here = (at >= b * _BLOCK) & (at <= b * _BLOCK + len(part))
                out[here] = sums[at[here] - b * _BLOCK]
    scale = _DOWN[start % _BLOCK] * downs[start // _BLOCK]
    return mixed((high - low) * scale + (end - start).astype(np.uint64))


def window_keys(word_keys: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every ``size`` consecutive words within a text, and where each text's begin.

    A text of fewer words, but not none, has one window of all its words.
    """
    counts = np.diff(first)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(per_text)])
    text = np.repeat(np.arange(len(counts)), per_text)
    at = first[text] + np.arange(begins[-1]) - begins[text]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([word_keys, np.zeros(size, np.uint64)])
    short = counts[text] < size
    for i in range(size):
        word = padded[at + i]
        if short.any():
            word[short & (i >= counts[text])] = 0
        out = out * np.uint64(_BASE) + word
    return mixed(out), begins
