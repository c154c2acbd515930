"""Removal of long passages that an earlier document already has.

Two passes over the words of all texts. The first counts one key for every
window in a count-min sketch: each partition makes its own, and the merged
sketch never counts a window too low. The second pass groups exactly the
windows that the sketch gives as repeated, which loses none and leaves nearly
all unique windows out of the shuffle.

The key of a window is the smallest hash among its runs of about half its
length. Equal windows have equal keys, and neighbouring windows mostly share
one, so the sketch sees about one key for every twelfth word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.llm.sketch import RepeatSketch
from storylens.llm.words import Words, buffers, mix, slices

#: Bits of the widest sketch row (256 MB); beyond it more unique windows pass.
WIDEST = 31
#: Windows that a task compares among themselves at once.
HELD_WINDOWS = 4 << 20


def window_keys(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and sketch key of every window of the slice."""
    hashes, at = words.grams(window)
    if not len(at):
        return hashes, at, hashes
    part = max(1, window // 2 + 1)
    runs = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    found, where = words.grams(part, seed=1)
    runs[where] = found
    span, reach = window - part + 1, 1
    while reach < span:                       # smallest of the next 1, 2, 4, ... runs
        step = min(reach, span - reach)
        runs[:-step] = np.minimum(runs[:-step], runs[step:])
        reach += step
    return hashes, at, runs[at]


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, at, run``: runs of windows, by their first words, whose words
    also start somewhere in a document with a smaller id.

    A task settles by itself what repeats a smaller document of its own
    partition, so of a passage that very many documents share, each partition
    sends on one document only.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(WIDEST, max(1, math.ceil(math.log2(1 + size / 40))))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for part in slices(batches):
            words = Words(*buffers(part.column("text")))
            _, at, found = window_keys(words, window)
            if len(found):                    # a run of one key counts once in every document that has it
                row = np.searchsorted(words.first, at, side="right")
                yield found[np.r_[True, (found[1:] != found[:-1]) | (row[1:] != row[:-1])]]

    sketch = docs.sparkSession.sparkContext.broadcast(RepeatSketch(bits).fit(docs, keys))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for part in slices(batches):
            words = Words(*buffers(part.column("text")))
            hashes, at, found = window_keys(words, window)
            kept = sketch.value.may_repeat(found)
            hashes, at = hashes[kept], at[kept]
            row = np.searchsorted(words.first, at, side="right") - 1
            held.append((hashes, part.column("doc_id").to_numpy()[row], at - words.first[row]))
            if sum(len(x[0]) for x in held) > HELD_WINDOWS:
                yield settled(held)
                held = []
        if held:
            yield settled(held)

    def settled(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, doc, at = map(np.concatenate, zip(*held))
        order = np.lexsort((doc, hashes))
        new = np.r_[True, hashes[order][1:] != hashes[order][:-1]][:len(order)]
        first = np.empty(len(order), np.int64)
        first[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        known = doc > first                     # rows are still in the order of the texts
        start = np.ones(len(doc), dtype=bool)
        start[1:] = ~(known[1:] & known[:-1] & (doc[1:] == doc[:-1]) & (at[1:] == at[:-1] + 1))
        run = np.diff(np.r_[np.flatnonzero(start), len(doc)])
        # known runs need no partner: any key that spreads them will do
        key = np.where(known, mix((doc << 20).astype(np.uint64) + at.astype(np.uint64)), hashes)[start]
        return pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(doc[start]), pa.array(at[start].astype(np.int32)),
             pa.array(run.astype(np.int32)), pa.array(known[start])], ["hash", "doc_id", "at", "run", "known"])

    hits = docs.mapInArrow(candidates, "hash long, doc_id long, at int, run int, known boolean")
    first = F.min(F.when(~F.col("known"), F.col("doc_id"))).over(Window.partitionBy("hash"))
    return hits.withColumn("first", first).where("known or doc_id > first").select("doc_id", "at", "run")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every word that lies in a repeated window of ``window`` words.

    A window counts as repeated when its word sequence also starts in a
    document with a smaller ``doc_id``; all windows are judged on the texts as
    given. Returns ``doc_id, text, n_words, n_removed``: ``text`` holds the
    kept words joined by single spaces, and ``n_words`` counts the words
    before the cut.

    Null and blank texts have no words and give an empty text. Rows without a
    ``doc_id`` keep all their words and are compared with nothing. Repeated
    rows of one ``doc_id`` must hold the same text and are treated alike.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    windows = repeated_windows(docs.where("doc_id is not null"), window)
    cuts = windows.groupBy("doc_id").agg(F.collect_list("at").alias("at"), F.collect_list("run").alias("run"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(*buffers(part.column("text")))
            starts, runs = part.column("at"), part.column("run")
            count = starts.value_lengths().fill_null(0).to_numpy()
            at = starts.flatten().to_numpy() + np.repeat(words.first[:-1], count)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + runs.flatten().to_numpy() + (window - 1), -1)
            kept = np.cumsum(change)[:-1] == 0
            texts, n = joined(words, kept)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), texts, pa.array(words.counts()), pa.array(words.counts() - n)],
                ["doc_id", "text", "n_words", "n_removed"])

    return docs.join(cuts, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def joined(words: Words, kept: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The kept words of every text, joined by one space, and their number."""
    before = np.r_[0, np.cumsum(kept)]
    n = np.diff(before[words.first])
    starts, ends = words.starts[kept], words.ends[kept]
    follows = np.ones(len(starts), dtype=bool)
    follows[before[words.first[:-1]][n > 0]] = False
    data = words.data.copy()
    starts = starts - follows               # the byte before a later word is white space
    data[starts[follows]] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1                        # a word may start where another one ends
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    total = np.r_[0, np.cumsum((ends - starts))]
    offsets = total[before[words.first]].astype(np.int32)
    return pa.StringArray.from_buffers(len(n), pa.py_buffer(offsets), pa.py_buffer(data[inside].tobytes())), n
