"""Word splitting and hashing over whole Arrow string columns, without per-word Python.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  Texts are handled in slices of a few megabytes, so memory
does not grow with the batch; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SLICE_TEXTS = 4096

_BASE = 0x9E3779B97F4A7C15  # odd, so every power of it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, to bound what is worked on at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


class Words(NamedTuple):
    """Words of consecutive texts: word ``i`` is ``data[start[i]:end[i]]`` of text ``text[i]``."""

    first_row: int
    n_texts: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def text_bounds(self) -> np.ndarray:
        """Index of each text's first word, and the word count at the end."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (splitmix64's finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = _LOWER.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = (tables[0], tables[1])
    return _powers[0][:n], _powers[1][:n]


def ranges_of(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``first .. first + n - 1``, one range after the other."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every range; equal ranges hash alike anywhere."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) of consecutive texts; a null counts as empty."""
    texts = pa.array(texts) if not isinstance(texts, (pa.Array, pa.ChunkedArray)) else texts
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, row + SLICE_TEXTS, len(texts))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def split_words(texts: pa.Array, lower: bool = False, plain: bool = False) -> Iterator[Words]:
    """Words of every text with their hashes.

    ``lower`` folds A-Z (only) first; ``plain`` also turns ASCII punctuation into spaces.
    """
    for row, data, offsets in text_slices(texts):
        if lower or plain:
            data = (_PLAIN if plain else _LOWER)[data]
        space = _SPACE[data]
        breaks = np.ones(len(data) + 1, bool)
        breaks[1:-1] = space[:-1]
        breaks[offsets] = True
        start = np.flatnonzero(~space & breaks[:-1])
        breaks[:-1] = space
        breaks[offsets] = True
        end = np.flatnonzero(~space & breaks[1:]) + 1
        text = np.searchsorted(offsets, start, "right") - 1
        yield Words(row, len(offsets) - 1, data, start, end, text, range_hashes(_BYTE_VALUE[data], start, end))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies in one text."""
    last = len(words.hash) - size
    if last < 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(words.text[: last + 1] == words.text[size - 1 :])
    return first, range_hashes(words.hash, first, first + size)
