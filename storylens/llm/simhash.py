"""SimHash fingerprints of documents and search among them.

Every distinct run of three words votes on each bit of the fingerprint with
the sign its hash gives, weighted by how often the text uses it. Texts that
share much of their wording agree on most bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.components import components
from storylens.llm.tables import saved
from storylens.llm.tiles import TILE_ROWS, by_tile, in_tiles, link_groups
from storylens.llm.words import Words, buffers, mix, slices

BITS = 256
TERM_WORDS = 3
#: Bits that differ on average between texts that share 80 % of their terms.
ALIKE_RADIUS = 39
ALIKE_BLOCKS = 16
FEW = 32                 # rows of a group up to which all pairs are compared
PARTS = 14               # parts of a fingerprint in the search that misses no pair

#: The vote of each byte value on its eight bits.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1


def fingerprints(words: Words) -> np.ndarray:
    """One row of ``BITS / 8`` bytes for every text of the slice.

    A text shorter than a term counts as one term; a text without words gets
    a fingerprint of zero bits.
    """
    terms, at = words.grams(TERM_WORDS)
    owner = np.searchsorted(words.first, at, side="right") - 1
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < TERM_WORDS))
    terms, owner = np.r_[terms, words.whole()[short]], np.r_[owner, short]
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.flatnonzero(np.r_[len(terms) > 0, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])][:len(terms)])
    weight = np.sqrt(np.diff(np.r_[new, len(terms)]))
    terms, owner = terms[new], owner[new]
    votes = []
    for word in range(BITS // 64):
        parts = mix(terms + np.uint64(word)).astype("<u8").view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            sums = np.bincount(owner * 256 + parts[:, byte], weight, minlength=len(words) * 256)
            votes.append(sums.reshape(-1, 256) @ _SIGNS)
    return np.packbits(np.concatenate(votes, axis=1) > 1e-9, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine of the term weights behind two rows of fingerprints,
    0 to 1: bits that differ measure the angle between them."""
    differ = np.bitwise_count(a ^ b).sum(axis=1)
    return np.maximum(0, np.cos(np.pi * differ / BITS))


def hex_column(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in rows], pa.string())


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (hexadecimal) of every whole text.

    Equal texts have equal fingerprints; null and blank texts have the one
    with no bit set. Repeated rows and rows without an id stay as they are.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def run(batches):
        for part in slices(batches):
            marks = fingerprints(Words(*buffers(part.column("text"))))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), hex_column(marks)], ["doc_id", "fingerprint"])

    return docs.mapInArrow(run, "doc_id long, fingerprint string")


def near_copies(prints: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """``doc_id, class_id``: documents joined by fingerprints that differ in
    at most ``radius`` bits, under the smallest id of their class.

    The bits are cut into ``blocks`` equal blocks. Two fingerprints within the
    radius agree on at least ``blocks - radius`` of them, so there is one
    permuted table for every choice of that many blocks, keyed by their bits;
    both lie under one key of at least one table, and there the distance is
    counted. With a radius of ``blocks`` or more there is one table for each
    block, which joins most near copies; ``_links_between`` then finds the pairs
    that agree on no block.

    ``prints`` needs ``doc_id`` and ``fingerprint``. Rows without an id are
    left out; null fingerprints and those without any bit, as blank texts have,
    are in a class of their own each.
    """
    if radius < 0 or (BITS // 4) % blocks:
        raise ValueError("blocks must divide the hexadecimal digits of a fingerprint, and the radius must not be negative")
    digits = BITS // 4 // blocks
    own = prints.select(F.col("doc_id").cast("long"), "fingerprint").where("doc_id is not null")
    one = own.where(~F.col("fingerprint").rlike("^0*$")).groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    keys = [F.concat(*(F.substring("fingerprint", b * digits + 1, digits) for b in chosen))
            for chosen in combinations(range(blocks), max(1, blocks - radius))]
    table = one.select("doc_id", F.unhex("fingerprint").alias("mark"), F.posexplode(F.array(*keys)).alias("table", "key"))
    large = table.groupBy("table", "key").agg(F.count("*").alias("n")).where(F.col("n") > TILE_ROWS)
    sized = table.join(F.broadcast(large), ["table", "key"], "left").fillna(1, "n")
    rows = in_tiles(sized, ["table", "key"], "n", "doc_id").select("table", "key", "tile", "doc_id", "mark")

    def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(a ^ b).sum(axis=1)

    def compare(batches):
        for part in by_tile(batches, 1):
            ids, marks = part.column("doc_id").to_numpy(), buffers(part.column("mark"))[0].view(np.uint64).reshape(part.num_rows, -1)
            key, tile = (part.column(x).to_numpy(zero_copy_only=False) for x in ("key", "tile"))
            edges = np.r_[0, np.flatnonzero((key[1:] != key[:-1]) | (tile[1:] != tile[:-1])) + 1, len(ids)]
            size = np.diff(edges)
            for start, stop in zip(edges[:-1][size > FEW], edges[1:][size > FEW]):
                here = marks[start:stop]
                yield link_groups(ids[start:stop], lambda row, others: apart(here[others], here[row]) <= radius)
            stop = np.repeat(np.where(size > FEW, 0, edges[1:]), size)
            for step in range(1, FEW):           # all small groups at once
                row = np.flatnonzero(stop - np.arange(len(ids)) > step)
                row = row[apart(marks[row], marks[row + step]) <= radius]
                yield pa.RecordBatch.from_arrays([pa.array(ids[row + step]), pa.array(ids[row])], ["a", "b"])

    classes = components(rows.mapInArrow(compare, "a long, b long")).withColumnRenamed("node", "doc_id")
    found = one.join(classes, "doc_id", "left").select("fingerprint", F.coalesce("component", "doc_id").alias("class_id"))
    if radius >= blocks:
        found = saved(found, "classes")
        joined = components(_links_between(found, radius)).withColumnRenamed("node", "class_id")
        found = found.join(joined, "class_id", "left").select("fingerprint", F.coalesce("component", "class_id").alias("class_id"))
    return own.join(found, "fingerprint", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def _links_between(found: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between all classes of ``found`` (``fingerprint,
    class_id``) that have fingerprints at most ``radius`` bits apart.

    The rows are dealt into groups, and every two groups meet in one task. The
    number of groups grows slowly, since each row is sent once for each group.
    """
    rows = found.count()
    groups = max(min(max(-(-rows // 2**16), 4), 16), -(-rows // 2**19))
    group = F.pmod(F.xxhash64("fingerprint"), F.lit(groups)).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda x: F.least(x, "part") * groups + F.greatest(x, "part"))
    dealt = (found.select("class_id", F.unhex("fingerprint").alias("mark"), group.alias("part"))
             .withColumn("pair", F.explode(pairs)).repartition(groups * groups, "pair"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        marks = buffers(table.column("mark").chunk(0))[0].view(np.uint64).reshape(table.num_rows, -1)
        names, classes = np.unique(table.column("class_id").to_numpy(), return_inverse=True)
        part, pair = table.column("part").to_numpy(), table.column("pair")[0].as_py()
        one, other = np.flatnonzero(part == pair // groups), np.flatnonzero(part == pair % groups)
        links = [np.empty((0, 2), np.int64), *near_pairs(marks[one], classes[one], marks[other], classes[other], radius)]
        links = names[np.unique(np.concatenate(links), axis=0)]
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return dealt.groupBy("pair").applyInArrow(compare, "a long, b long")


def near_pairs(a: np.ndarray, a_class: np.ndarray, b: np.ndarray, b_class: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Pairs of different classes with rows of ``a`` and ``b`` at most ``radius``
    bits apart.

    The fingerprints are cut into ``PARTS`` parts. Each part is allowed some
    differing bits, such that two fingerprints which exceed that in every part
    are more than ``radius`` bits apart. So every pair is found by changing up
    to that many bits in some part of one row and looking up the other.
    """
    edges = np.linspace(0, BITS, PARTS + 1).astype(int)
    a_bits, b_bits = (np.unpackbits(x.view(np.uint8), axis=1) for x in (a, b))
    for part, (start, stop) in enumerate(zip(edges[:-1], edges[1:])):
        allowed = (radius + 1 + part) // PARTS - 1
        values = 1 << np.arange(stop - start, dtype=np.int32)
        a_key, b_key = (sum(x[:, start + i] * v for i, v in enumerate(values)) for x in (a_bits, b_bits))
        a_order, b_order = np.argsort(a_key), np.lexsort((b_class, b_key))
        a_key, a_rows, a_names = a_key[a_order], a[a_order].T.copy(), a_class[a_order]
        b_rows, b_names = b[b_order].T.copy(), b_class[b_order]
        b_sorted = b_key[b_order].astype(np.int64) << 32 | b_names
        counts = np.bincount(b_key, minlength=1 << (stop - start))
        used, last = counts > 0, np.cumsum(counts).astype(np.int32)
        for changed in (sum(bits) for n in range(allowed + 1) for bits in combinations(values, n)):
            key = a_key ^ changed
            row = np.flatnonzero(used[key])
            end = last[key[row]]
            at = end - counts[key[row]]
            large = end - at > FEW
            if large.any():                      # leave out the rows of the same class
                own = key[row[large]].astype(np.int64) << 32 | a_names[row[large]]
                at, end, row = (np.r_[at, np.searchsorted(b_sorted, own, "right")], np.r_[end, end[large]], np.r_[row, row[large]])
                end[:len(large)][large] = np.searchsorted(b_sorted, own)
            while len(row):
                more = at < end
                row, at, end = row[more], at[more], end[more]
                apart = np.bitwise_count(a_rows[0][row] ^ b_rows[0][at]) + np.bitwise_count(a_rows[1][row] ^ b_rows[1][at])
                near = np.flatnonzero(apart <= radius)
                if len(near):
                    x, y = row[near], at[near]
                    near = (np.bitwise_count(a_rows[:, x] ^ b_rows[:, y]).sum(axis=0) <= radius) & (a_names[x] != b_names[y])
                    yield np.unique(np.stack([a_names[x[near]], b_names[y[near]]], axis=1), axis=0)
                at = at + 1
