"""Vectorised word hashing over Arrow text columns.

A word is a maximal run of bytes other than the space, tab, line feed,
vertical tab, form feed and carriage return. Texts are hashed straight from
the Arrow buffers, a few megabytes at a time, so a batch of long texts never
needs more than a small multiple of one slice (or of its longest text).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_U = np.uint64
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F   # any odd numbers do

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BYTE_BASE))
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[65:91] = _BYTES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    steps = np.full(min(n, 4096), base & (2**64 - 1), dtype=np.uint64)
    steps[:1] = 1
    low = np.cumprod(steps)
    if n <= 4096:
        return low
    return np.multiply.outer(_powers(pow(base, 4096, 2**64), -(-n // 4096)), low).ravel()[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every span at once."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=total[1:])
    inverse = pow(base, -1, 2**64)
    return mix((total[ends] - total[starts]) * _powers(inverse, len(values) + 1)[starts])


class Words:
    """The words of a slice of texts: ``hashes`` of all words in order, and
    ``first``, where text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        gap = SPACES[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        before = edge.copy()
        before[1:] |= gap
        after = edge
        after[:-1] |= gap
        self.starts = np.flatnonzero(before[:-1] & ~gap)
        self.ends = np.flatnonzero(after[1:] & ~gap) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.data = data
        self.hashes = span_hashes((_LOWER_BYTES if lower else _BYTES)[data], self.starts, self.ends, _BYTE_BASE)

    def __len__(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``n`` words that lies within one text, and
        the index of its first word."""
        total = len(self.hashes)
        if total < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        room = np.repeat(self.first[1:], self.counts()) - np.arange(total)
        at = np.flatnonzero(room >= n)
        base = (_WORD_BASE + 2 * seed) & (2**64 - 1)
        return span_hashes(mix(self.hashes + _U(seed)), at, at + n, base), at

    def whole(self, seed: int = 0) -> np.ndarray:
        """One hash for the complete word sequence of every text."""
        base = (_WORD_BASE + 2 * seed) & (2**64 - 1)
        return span_hashes(mix(self.hashes + _U(seed)), self.first[:-1], self.first[1:], base) + self.counts().astype(np.uint64)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and the offsets of a string column (null: empty)."""
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES,
           rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or
    a single longer text, and at most ``rows`` rows."""
    for batch in batches:
        _, offsets = buffers(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            stop = min(max(stop, start + 1), start + rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
