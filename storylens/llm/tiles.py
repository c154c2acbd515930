"""Comparing the rows of large groups tile by tile."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 4096                # about half the rows that are compared in one tile


def in_tiles(table: DataFrame, keys: list[str], count: str, order: str) -> DataFrame:
    """Give every row the tiles in which it meets all others of its group.

    A group of ``count`` rows is cut into blocks of about ``TILE_ROWS`` rows
    at most by the hash of ``order``; a tile holds two blocks.
    """
    blocks = F.ceil(F.col(count) / TILE_ROWS).cast("int")
    block = F.pmod(F.xxhash64(order), blocks).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.least(x, block) * blocks + F.greatest(x, block))
    return (table.withColumn("tile", F.explode(tiles)).drop(count)
            .repartition(*keys, "tile").sortWithinPartitions(*keys, "tile", order))


def by_tile(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """The tiles with at least two rows; ``keys`` leading columns name a tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        names = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        change = np.zeros(batch.num_rows, dtype=bool)
        change[0] = bool(held) and any(x[0] != held[-1].column(i)[-1].as_py() for i, x in enumerate(names))
        for x in names:
            change[1:] |= x[1:] != x[:-1]
        edges = np.flatnonzero(change)
        if len(edges):
            held.append(batch.slice(0, edges[0]))
            yield from joined_rows(held)
            for start, stop in zip(edges[:-1], edges[1:]):
                if stop - start > 1:
                    yield batch.slice(start, stop - start)
            held = [batch.slice(edges[-1])]
        else:
            held.append(batch)
    yield from joined_rows(held)


def joined_rows(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [x for x in parts if x.num_rows]
    if sum(x.num_rows for x in parts) > 1:
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def link_groups(ids: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> pa.RecordBatch:
    """Links ``a, b`` that join the rows of a tile which ``near`` connects.

    ``near(row, others)`` tells which of the others are alike. A row is only
    compared with the rows that no group has reached yet, so a dense group
    costs about one comparison for each of its rows, and a group of n rows
    gives n - 1 links.
    """
    group = np.arange(len(ids))
    left = np.arange(len(ids))
    while len(left):
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            row = queue.pop()
            alike = near(row, left)
            reached = left[alike]
            group[reached] = root
            queue.extend(reached)
            left = left[~alike]
    linked = group != np.arange(len(group))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[group[linked]])], ["a", "b"])
