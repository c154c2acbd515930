"""Language identification with a small byte-level convolutional network.

A text is read in windows of fixed length. Every byte is embedded; filters of
several widths slide over the window, each keeps its strongest response (max
pooling), and a softmax layer turns these into language probabilities. The
prediction for a text is the mean over all of its windows. Training and
prediction are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.llm.words import buffers, slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12                # of each width
EMBEDDING = 8
SAMPLE_ROWS = 400           # training texts of each language, at most
SAMPLE_WINDOWS = 16         # training windows of each text, at most
BATCH_WINDOWS = 512

#: Capitals read as small letters, digits and controls as a space; 0 is padding.
_CODE = np.arange(256, dtype=np.uint8)
_CODE[65:91] += 32
_CODE[[*range(0, 33), *range(48, 58), 127]] = 32


@dataclass
class LanguageModel:
    """``filters[k]`` maps the byte at distance k to all filters wide enough."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, codes: np.ndarray) -> np.ndarray:
        """Filter outputs at every position: windows x positions x filters."""
        length = codes.shape[1] - max(WIDTHS) + 1
        embedded = self.embedding[codes]
        total = embedded[:, :length].reshape(-1, EMBEDDING) @ self.filters[0]
        for k in range(1, max(WIDTHS)):
            wide = self.filters[k].shape[1]
            total[:, -wide:] += embedded[:, k:k + length].reshape(-1, EMBEDDING) @ self.filters[k]
        return total.reshape(len(codes), length, -1)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.responses(codes).max(axis=1), 0)
        out = pooled @ self.dense + self.bias
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte codes of all windows, the text of each, and its share of letters.

    The last window of a text is padded with zeros."""
    size = np.diff(offsets)
    count = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), count)
    start = offsets[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    inside = at < offsets[1:][text][:, None]
    codes = _CODE[data[np.minimum(at, max(len(data) - 1, 0))]] * inside
    letters = ((codes >= 97) & (codes <= 122)) | (codes >= 128)
    return codes, text, letters.sum(axis=1)


def train_network(codes: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 600, batch: int = 64) -> LanguageModel:
    """Fit the network with Adam on windows and the index of their language."""
    rng = np.random.default_rng(0)
    total = FILTERS * len(WIDTHS)
    # filters are ordered by width, so those that reach distance k are the last ones
    reach = [sum(FILTERS for w in WIDTHS if w > k) for k in range(max(WIDTHS))]
    model = LanguageModel(languages, rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
                          [rng.normal(0, 0.3, (EMBEDDING, n)).astype(np.float32) for n in reach],
                          rng.normal(0, 0.2, (total, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    weights = [model.embedding, *model.filters, model.dense, model.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    columns = np.arange(total)
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(codes), batch)
        x, rows = codes[pick], np.arange(batch)[:, None]
        out = model.responses(x)
        where = out.argmax(axis=1)
        pooled = np.maximum(out[rows, where, columns], 0)
        logits = pooled @ model.dense + model.bias
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(batch), labels[pick]] -= 1
        error /= batch
        back = (error @ model.dense.T) * (pooled > 0)
        slopes = [np.zeros_like(model.embedding)]
        for k, filters in enumerate(model.filters):
            wide = filters.shape[1]
            byte = x[rows, where[:, -wide:] + k]
            slopes.append(np.einsum("nfe,nf->ef", model.embedding[byte], back[:, -wide:]))
            np.add.at(slopes[0], byte, back[:, -wide:, None] * filters.T)
        slopes += [pooled.T @ error, error.sum(axis=0)]
        for w, m, v, slope in zip(weights, first, second, slopes):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def train_language_id(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Train on up to ``sample_rows`` texts of each value of ``lang``.

    Rows without a language or text are ignored; those with the smallest
    hashed ids are taken, so reruns agree. Of a sampled text, at most
    ``SAMPLE_WINDOWS`` windows are used, spread evenly over it; those without
    a letter say nothing and are left out. Short texts are learned from, too.
    """
    named = docs.select(F.col("doc_id").cast("long"), "lang", F.col("text").cast("string")).where("lang is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = named.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= sample_rows).select("doc_id")
    texts = named.join(F.broadcast(chosen.distinct()), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            codes, text, letters = windows(*buffers(part.column("text")))
            count = np.bincount(text, minlength=part.num_rows)
            place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            step = -(-count[text] // SAMPLE_WINDOWS)
            kept = (letters > 0) & (place % step == 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text[kept])), part.column("lang").take(pa.array(text[kept])),
                 pa.array([row.tobytes() for row in codes[kept]], pa.binary())], ["doc_id", "lang", "codes"])

    found = texts.mapInArrow(cut, "doc_id long, lang string, codes binary").toArrow().sort_by([("doc_id", "ascending"), ("codes", "ascending")])
    languages = sorted(set(found.column("lang").to_pylist()))
    if not languages:
        return LanguageModel(["und"], np.zeros((256, EMBEDDING), np.float32), [np.zeros(
            (EMBEDDING, sum(FILTERS for w in WIDTHS if w > k)), np.float32) for k in range(max(WIDTHS))],
            np.zeros((FILTERS * len(WIDTHS), 1), np.float32), np.zeros(1, np.float32))
    labels = np.array([languages.index(x) for x in found.column("lang").to_pylist()])
    codes = np.frombuffer(b"".join(found.column("codes").to_pylist()), np.uint8).reshape(-1, WINDOW)
    # every language equally often
    rng = np.random.default_rng(1)
    even = np.concatenate([rng.choice(np.flatnonzero(labels == i), 4000) for i in range(len(languages))])
    return train_network(codes[even], labels[even], languages)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language of every text.

    All windows of a text count, by their letters. ``und`` with score 0 is
    given for null texts and texts without letters. Repeated rows and rows
    without an id are predicted like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("known"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for part in slices(batches):
            codes, text, letters = windows(*buffers(part.column("text")))
            votes = np.zeros((part.num_rows, len(net.languages)))
            for i in range(0, len(text), BATCH_WINDOWS):
                some = slice(i, i + BATCH_WINDOWS)
                np.add.at(votes, text[some], net.probabilities(codes[some]) * np.maximum(letters[some], 1e-3)[:, None])
            total = votes.sum(axis=1)
            known = part.column("known").to_numpy(zero_copy_only=False) & (total > 0)
            best = votes.argmax(axis=1)
            score = np.where(known, votes.max(axis=1) / np.maximum(total, 1e-9), 0)
            names = np.where(known, np.array(net.languages, dtype=object)[best], "und")
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))],
                                             ["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double")
