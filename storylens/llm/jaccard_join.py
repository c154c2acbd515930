"""Exact set-similarity join of documents on word n-grams.

Every text becomes a sorted array of n-gram hashes. Two sets whose Jaccard
similarity reaches the threshold share at least one of the first few members
in any common order (prefix filter), so documents meet in buckets, one for
each such member. Inside a bucket they are cut into tiles of neighbouring
sizes; there, the number of differing bits of two hashed bitmaps bounds the
overlap from above. Documents that the bound leaves possible form families,
and within a family the sorted arrays are intersected exactly.

N-grams that a sketch shows to be in one document only come first in the order.
They bring nobody together, so most documents never enter a bucket with another
one, and boilerplate seldom makes a bucket. Equal sets are collapsed before
anything is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.components import components
from storylens.llm.sketch import RepeatSketch
from storylens.llm.tables import saved
from storylens.llm.tiles import TILE_ROWS, by_tile, in_tiles, link_groups
from storylens.llm.words import SLICE_BYTES, Words, buffers, mix, slices

SIGNATURE_WORDS = 16            # 64-bit words of a bitmap
#: One n-gram in so many is looked up in the sketch; a prefix needs no more.
SKETCHED = 2
#: Bits of the widest sketch (256 MB); beyond it more n-grams pass as shared.
WIDEST = 31
#: Members of all sets in half a tile of a family (about 100 MB of work space).
TILE_MEMBERS = 1 << 20
ROW_BITS = 10                   # texts of a slice, as bits


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes (54 bits) of every text, one after the
    other, and where each text's set starts. A text of fewer than ``n`` words
    has its whole sequence as its one member, a text without words none."""
    rows = len(words)
    grams, at = words.grams(n)
    owner = np.searchsorted(words.first, at, side="right") - 1
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < n))
    grams = np.r_[grams, words.whole()[short]]
    owner = np.r_[owner, short].astype(np.uint64)
    keys = np.sort((owner << np.uint64(64 - ROW_BITS)) | (grams >> np.uint64(ROW_BITS)))
    if len(keys):
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    starts = np.searchsorted(keys, np.arange(rows, dtype=np.uint64) << np.uint64(64 - ROW_BITS))
    return keys & np.uint64((1 << (64 - ROW_BITS)) - 1), np.r_[starts, len(keys)]


def sets_of(batches: Iterator[pa.RecordBatch], n: int, lower: bool) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for part in slices(batches, size=SLICE_BYTES // 2, rows=1 << ROW_BITS):
        yield part, *shingle_sets(Words(*buffers(part.column("text")), lower=lower), n)


def bitmaps(members: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One bitmap per set: each member flips the bit that its hash picks."""
    rows = len(starts) - 1
    width = SIGNATURE_WORDS * 64
    owner = np.repeat(np.arange(rows), np.diff(starts))
    flips = np.bincount(owner * width + (mix(members) % np.uint64(width)).astype(np.int64), minlength=rows * width)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64).reshape(rows, SIGNATURE_WORDS)


def may_be_alike(size: np.ndarray, marks: np.ndarray, percent: int):
    """Compare sets by size and bitmap only; never says no to a true link.

    Each bit in which two bitmaps differ takes a member that only one of the
    sets has, which bounds their overlap from above.
    """
    def near(row: int, others: np.ndarray) -> np.ndarray:
        apart = np.bitwise_count(marks[others] ^ marks[row]).sum(axis=1, dtype=np.int64)
        both = size[others] + size[row]
        most = np.minimum((both - apart) // 2, np.minimum(size[others], size[row]))
        return 100 * most >= percent * (both - most)

    return near


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles are alike.

    Two documents link when their Jaccard similarity is at least ``percent``
    hundredths. Returns ``doc_id, n_shingles, component_id``, the smallest
    ``doc_id`` that links lead to, itself included. ``lower`` compares A to Z
    without case.

    Null, empty and blank texts have no shingles and link with nothing, not
    even with each other. Rows without a ``doc_id`` are returned with a null
    component. Repeated rows of one ``doc_id`` each get a row. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keep = docs.where("doc_id is not null")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, members, _ in sets_of(batches, n, lower):
            yield members[members % np.uint64(SKETCHED) == 0]

    size = keep.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(WIDEST, max(1, math.ceil(math.log2(1 + size / SKETCHED / 2))))
    sketch = spark.sparkContext.broadcast(RepeatSketch(bits, rows=1).fit(keep, keys))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, members, starts in sets_of(batches, n, lower):
            size = np.diff(starts)
            owner = np.repeat(np.arange(len(size), dtype=np.uint64), size)
            asked = np.flatnonzero(members % np.uint64(SKETCHED) == 0)
            place = (members >> np.uint64(1)) | np.uint64(1 << 53)
            place[asked[~sketch.value.may_repeat(members[asked])]] &= np.uint64((1 << 53) - 1)
            by_place = np.argsort((owner << np.uint64(64 - ROW_BITS)) | place, kind="stable")
            first = size - -(-percent * size // 100) + 1
            within = np.arange(len(members)) - np.repeat(starts[:-1], size)
            prefix = members[by_place][within < np.repeat(first, size)]
            offsets = np.r_[0, np.cumsum(np.minimum(first, size))].astype(np.int32)
            total = [np.r_[np.uint64(0), np.cumsum(mix(members + np.uint64(seed)))] for seed in (1, 2)]
            digest = np.stack([x[starts[1:]] - x[starts[:-1]] for x in total], axis=1)
            marks = bitmaps(members, starts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size.astype(np.int64)), fixed(digest), fixed(marks),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(prefix.view(np.int64)))],
                ["doc_id", "n_shingles", "digest", "marks", "prefix"])

    signed = saved(keep.mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, marks binary, prefix array<long>"), "signatures")
    sketch.unpersist()
    full = signed.where("n_shingles > 0")
    leaders = saved(full.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("leader")), "leaders")

    # buckets of documents that share an early n-gram
    chosen = full.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
    chosen = chosen.dropDuplicates(["doc_id"])
    entries = chosen.select("doc_id", F.explode("prefix").alias("gram"))
    shared = entries.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    met = entries.join(shared, "gram").join(chosen.select("doc_id", "n_shingles", "marks"), "doc_id")
    band = F.floor(F.log("n_shingles") / math.log(100 / percent)).cast("int") if percent < 100 else F.col("n_shingles").cast("int")
    met = met.select("gram", F.explode(F.array(band, band + 1)).alias("band"), "doc_id", "n_shingles", "marks", "n")

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in by_tile(batches, 3):
            ids = tile.column("doc_id").to_numpy()
            marks = binary_rows(tile.column("marks"))
            yield link_groups(ids, may_be_alike(tile.column("n_shingles").to_numpy(), marks, percent))

    tiles = in_tiles(met, ["gram", "band"], "n", "doc_id").select("gram", "band", "tile", "doc_id", "n_shingles", "marks")
    families = components(tiles.mapInArrow(possible, "a long, b long"))
    # a tile of a family is bounded by the members of its sets, not by their number
    families = families.withColumnRenamed("node", "doc_id").join(leaders.select(F.col("leader").alias("doc_id"), "n_shingles"), "doc_id")
    sizes = families.groupBy("component").agg(F.ceil(F.sum("n_shingles") * TILE_ROWS / TILE_MEMBERS).alias("n"))
    families = saved(families.join(sizes, "component").select("component", "doc_id", "n"), "families")

    # exact comparison within each family
    def exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in by_tile(batches, 2):
            ids = tile.column("doc_id").to_numpy()
            size = tile.column("n_shingles").to_numpy()
            starts = np.r_[0, np.cumsum(size)].astype(np.int32)
            possible = may_be_alike(size, binary_rows(tile.column("marks")), percent)
            place = ranks(tile.column("members").flatten().to_numpy())
            own = np.zeros(len(place), dtype=bool)

            def alike(row: int, others: np.ndarray) -> np.ndarray:
                verdict = possible(row, others)
                near = others[verdict]
                if len(near):
                    own[place[starts[row]:starts[row + 1]]] = True
                    edges = np.r_[0, np.cumsum(size[near])].astype(np.int32)
                    at = np.repeat(starts[near] - edges[:-1], size[near])
                    at += np.arange(edges[-1], dtype=np.int32)
                    same = np.add.reduceat(own[place[at]], edges[:-1], dtype=np.int64)
                    own[place[starts[row]:starts[row + 1]]] = False
                    verdict[verdict] = 100 * same >= percent * (size[row] + size[near] - same)
                return verdict

            yield link_groups(ids, alike)

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, members, starts in sets_of(batches, n, lower):
            yield pa.RecordBatch.from_arrays(
                [part.column("component"), part.column("n"), part.column("doc_id"), pa.array(np.diff(starts)),
                 fixed(bitmaps(members, starts)), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(members.view(np.int64)))],
                ["component", "n", "doc_id", "n_shingles", "marks", "members"])

    related = keep.join(families, "doc_id").dropDuplicates(["doc_id"])
    compared = in_tiles(related.mapInArrow(
        arrays, "component long, n long, doc_id long, n_shingles long, marks binary, members array<long>"), ["component"], "n", "doc_id")
    groups = components(compared.select("component", "tile", "doc_id", "n_shingles", "marks", "members")
                        .mapInArrow(exact_links, "a long, b long"))

    # every document follows the first one with its set
    leaders = leaders.join(groups.withColumnRenamed("node", "leader"), "leader", "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "leader")).otherwise(F.col("doc_id"))
    found = signed.select("doc_id", "n_shingles", "digest").join(leaders, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", own.alias("component_id"))
    return found.unionByName(unnamed(docs, n, lower))


def unnamed(docs: DataFrame, n: int, lower: bool) -> DataFrame:
    """Rows without an id: only the size of their set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, starts in sets_of(batches, n, lower):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(starts)), part.column("doc_id")],
                                             ["doc_id", "n_shingles", "component_id"])

    return docs.where("doc_id is null").mapInArrow(count, "doc_id long, n_shingles long, component_id long")


def ranks(members: np.ndarray) -> np.ndarray:
    """A small number for every member, the same for equal ones."""
    order = np.argsort(members)
    ordered = members[order]
    found = np.empty(len(members), np.int32)
    found[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]][:len(members)], dtype=np.int32)
    return found


def binary_rows(column: pa.Array) -> np.ndarray:
    """The matrix behind a binary column whose values have one length."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]].view(np.uint64).reshape(len(column), -1)


def fixed(rows: np.ndarray) -> pa.Array:
    """A binary column with one value for each row of a matrix."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])
