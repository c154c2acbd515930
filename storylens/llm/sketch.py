"""A count-min sketch that is built by all partitions and merged by cell."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storylens.llm.words import mix

PART_BITS = 20          # cells of a row that are merged together
FLUSH_KEYS = 1 << 20    # keys that a task holds before it hands on its counts


class RepeatSketch:
    """Tells which 64-bit keys may have been counted at least twice.

    ``rows`` independent hashes each pick one of ``2 ** bits`` cells. A cell
    counts every key that falls on it, so its count is never below the true
    count of a key: a repeated key always passes, and a unique key passes only
    when it shares a cell with another key in every row.
    """

    def __init__(self, bits: int, rows: int = 3):
        self.bits, self.rows = max(bits, PART_BITS), rows
        self.repeated: list[np.ndarray] = []

    def cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        return (mix(keys + np.uint64(row + 1)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def fit(self, table: DataFrame, keys: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> RepeatSketch:
        """Count the keys that ``keys`` finds in the record batches of ``table``.

        Only the merged bit table (``rows * 2 ** bits`` bits) reaches the driver.
        """
        parts_per_row = 1 << (self.bits - PART_BITS)

        def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[np.ndarray] = []
            for found in keys(batches):
                held.append(found)
                if sum(map(len, held)) >= FLUSH_KEYS:
                    yield from partial(np.concatenate(held))
                    held = []
            if held:
                yield from partial(np.concatenate(held))

        def partial(found: np.ndarray) -> Iterator[pa.RecordBatch]:
            for row in range(self.rows):
                cells, n = np.unique(self.cells(found, row), return_counts=True)
                packed = (((cells & ((1 << PART_BITS) - 1)) << 1) | (n > 1)).astype("<u4")
                edges = np.searchsorted(cells >> PART_BITS, np.arange(parts_per_row + 1))
                full = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full + row * parts_per_row, pa.int32()),
                     pa.array([packed[edges[p]:edges[p + 1]].tobytes() for p in full], pa.binary())], ["part", "cells"])

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, seen = None, np.zeros(1 << PART_BITS, np.uint8)
            for batch in batches:
                for p, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                    if p != part:
                        if part is not None:
                            yield bits(part, seen)
                        part, seen = p, np.zeros(1 << PART_BITS, np.uint8)
                    cells = np.frombuffer(packed.as_buffer(), "<u4")
                    at = cells >> 1
                    seen[at] = np.minimum(seen[at] + 1 + (cells & 1), 2)
            if part is not None:
                yield bits(part, seen)

        def bits(part: int, seen: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([np.packbits(seen > 1).tobytes()], pa.binary())], ["part", "bits"])

        merged = (table.mapInArrow(counts, "part int, cells binary")
                  .repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part int, bits binary"))
        self.repeated = [np.zeros(1 << (self.bits - 3), np.uint8) for _ in range(self.rows)]
        for part, packed in merged.toLocalIterator():
            row, at = divmod(part, parts_per_row)
            size = 1 << (PART_BITS - 3)
            self.repeated[row][at * size:(at + 1) * size] = np.frombuffer(packed, np.uint8)
        return self

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        passed = np.ones(len(keys), dtype=bool)
        for row, table in enumerate(self.repeated):
            cells = self.cells(keys, row)
            passed &= (table[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
        return passed
