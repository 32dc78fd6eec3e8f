"""Word positions and hashes of whole texts, for one Arrow batch at a time.

A word is a longest run of characters other than space and U+0009 to U+000D;
its hash ignores the case of A to Z.  Hashes are 64 bits wide and depend on
nothing but the word, so they agree between tasks and runs.  All work is done
on byte arrays, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of some texts: the text each is in, its bytes ``start`` to ``end``
    within ``data``, its hash, and the first word of each text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def powers(base: np.uint64, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size - 1``, modulo 2**64."""
    found = np.full(size, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, out=found)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, wherever the span lies."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_STEP, len(values)), out=total[1:])
    return mix((total[end] - total[start]) * powers(_STEP_BACK, len(values) + 1)[start] + (end - start).astype(np.uint64))


def text_chunks(column: pa.Array, most_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` of text; a longer text has a range of its own."""
    sizes = np.cumsum(np.diff(_offsets(column)))
    start = 0
    while start < len(column):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield start, end
        start = end


def _offsets(texts: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], width)[texts.offset: texts.offset + len(texts) + 1]


def without_nulls(column: pa.Array) -> pa.Array:
    return column.fill_null("") if column.null_count else column


def find_words(texts: pa.Array) -> Words:
    """The words of ``texts``, which must hold no nulls."""
    bounds = _offsets(texts).astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]: bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = bounds - bounds[0]
    inside = _WORD_BYTE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    joints = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[joints] = inside[joints]
    closes[joints - 1] = inside[joints - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(_LOWER[data].astype(np.uint64) + np.uint64(1), start, end)
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(text, start, end, hashes, first, data, offsets)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.
    A text with fewer words has one, of all its words; one without words none."""
    n = len(words.hash)
    start = np.arange(n)
    last = words.first[1:][words.text] if n else start
    short = words.first[:-1][words.text] + size > last if n else np.zeros(0, bool)
    keep = (start + size <= last) | (short & (start == words.first[:-1][words.text]))
    start = start[keep]
    hashes = span_hashes(words.hash, start, np.minimum(start + size, last[keep]))
    edges = np.searchsorted(start, words.first)
    return [np.unique(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
