"""Text quality classifier: hashed word n-grams, logistic regression, FTRL.

The words of a text are read as they are and by their form (letter case,
digits, punctuation marks, and whether a word repeats the one before), which
carries over to texts with other words. Runs of one to three words, and of one
to three forms, are hashed into a fixed number of features; a score is the
logistic function of a sparse dot product over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storylens.llm.words import Words, buffers, mix, slices, span_hashes

FEATURE_BITS = 18
LONGEST_RUN = 3              # of words or of word forms
SAMPLE_ROWS = 6000           # labelled rows used for training, at most
FORM_BASE = 0xD6E8FEB86659FD93

#: What a byte counts as in a word's form: capitals, other letters and digits
#: are one mark each, every other character stands for itself.
_FORM = np.arange(256, dtype=np.uint64)
_FORM[48:58] = 48
_FORM[65:91] = 65
_FORM[97:123] = 97
_FORM[128:] = 97


def forms(words: Words) -> np.ndarray:
    """A hash of every word's form: its marks, each run of one mark as one."""
    marks = _FORM[words.data]
    edge = np.ones(len(marks), dtype=bool)
    edge[1:] = marks[1:] != marks[:-1]
    edge[words.starts] = True
    at = np.r_[0, np.cumsum(edge)]
    found = span_hashes(mix(marks[edge]), at[words.starts], at[words.ends], FORM_BASE)
    again = np.zeros(len(found), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][words.counts() > 0]] = False
    found[again] = 1
    return found


def features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, weight and text of every n-gram in the slice. The weights of
    one kind of n-gram add up to one in each text."""
    total = words.counts()
    owner = np.repeat(np.arange(len(words)), total)
    place = np.arange(len(owner)) - np.repeat(words.first[:-1], total)
    hashed, texts, weights = [], [], []
    for kind, items in enumerate((words.hashes, forms(words))):
        run = np.full(len(items), kind, np.uint64)
        for n in range(1, LONGEST_RUN + 1):
            run = mix(run + np.uint64(n))
            run[n - 1:] += items[:len(items) - n + 1]
            full = place >= n - 1
            hashed.append(mix(run[full]))
            texts.append(owner[full])
            weights.append(1 / (total[owner[full]] - n + 1))
    return (np.concatenate(hashed) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(weights), np.concatenate(texts)


@dataclass
class QualityModel:
    """Weights of the features and of the constant term."""

    weights: np.ndarray
    bias: float

    def scores(self, words: Words) -> np.ndarray:
        at, value, text = features(words)
        sums = np.bincount(text, self.weights[at] * value, minlength=len(words))
        return 1 / (1 + np.exp(-(sums + self.bias)))


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 4, rate: float = 2.0,
                      smooth: float = 1.0, l1: float = 1e-3, l2: float = 1e-4) -> QualityModel:
    """Follow-the-regularised-leader updates, one row at a time.

    A row is its features (each once), their weights, and its label. The last
    feature is the constant term, which is not regularised.
    """
    size = (1 << FEATURE_BITS) + 1
    lead, squares = np.zeros(size), np.zeros(size)

    def current(at: np.ndarray) -> np.ndarray:
        z = lead[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(at == size - 1, 0, l1), 0)
        return -shrunk / ((smooth + np.sqrt(squares[at])) / rate + np.where(at == size - 1, 0, l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value, label = rows[i]
            at, value = np.r_[at, size - 1], np.r_[value, 1.0]
            weight = current(at)
            error = 1 / (1 + np.exp(-np.clip(weight @ value, -30, 30))) - label
            gradient = error * value
            step = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / rate
            lead[at] += gradient - step * weight
            squares[at] += gradient**2
    weights = current(np.arange(size))
    return QualityModel(weights[:-1], float(weights[-1]))


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on up to ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows without either
    are ignored. When there are more, those with the smallest hashed ids are
    taken, so reruns agree. Without any labelled row, every score is one half.
    """
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(*buffers(part.column("text")))
            at, value, text = features(words)
            cells, place = np.unique(text << FEATURE_BITS | at, return_inverse=True)
            value = np.bincount(place, value, minlength=len(cells)).astype(np.float32)
            edges = np.searchsorted(cells >> FEATURE_BITS, np.arange(len(words) + 1)).astype(np.int32)
            cells = (cells & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("quality"), pa.ListArray.from_arrays(pa.array(edges), pa.array(cells)),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(value))], ["doc_id", "quality", "at", "value"])

    found = texts.mapInArrow(prepare, "doc_id long, quality int, at array<int>, value array<float>").toArrow().sort_by("doc_id")
    return follow_the_leader([
        (at.values.to_numpy(), value.values.to_numpy(), label.as_py())
        for at, value, label in zip(found.column("at"), found.column("value"), found.column("quality"))])


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """All columns of ``docs`` and ``name``, the probability of good quality.

    Texts are scored whole. Null and blank texts have no features and get the
    base rate of the training rows. An existing column ``name`` is replaced.
    """
    docs = docs.drop(name).withColumn("text", F.col("text").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = shared.value.scores(Words(*buffers(part.column("text"))))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*part.schema.names, name])

    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())])
    return docs.mapInArrow(score, schema)
