"""Whitening of embedding vectors: uncorrelated components of equal variance.

The covariance is summed up where the vectors are, after taking away their
mean. Its leading eigenvectors are found on the driver, from a matrix as wide
as one vector, and sent to the tasks that project the vectors on them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.eigen import EPS, leading_eigenpairs


@dataclass
class Whitening:
    """``components`` has one unit vector a row, by falling ``variances``."""
    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.sums / self.count) @ self.components.T) / np.sqrt(self.variances)


def usable(vector: str) -> F.Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows of a matrix."""
    width = len(column[0]) if len(column) else 0
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def vector_sums(vectors: DataFrame, vector: str = "vector") -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each dimension (exact for integers)."""
    kind = vectors.schema[vector].dataType.elementType.simpleString()

    def add(batches):
        count, total = 0, None
        for batch in batches:
            if batch.num_rows:
                part = matrix(batch.column(0))
                count, total = count + len(part), part.sum(axis=0) + (0 if total is None else total)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total), pa.array([count] * len(total))],
                                             ["at", "total", "count"])

    parts = vectors.select(vector).mapInArrow(add, f"at int, total {kind}, count long")
    rows = parts.groupBy("at").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).orderBy("at").collect()
    return (rows[0]["count"] if rows else 0), np.array([row["total"] for row in rows])


def covariance(vectors: DataFrame, vector: str = "vector") -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums, and their covariance (divisor: the number)."""
    count, sums = vector_sums(vectors, vector)
    width = len(sums)

    def add(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                part = matrix(batch.column(0)) - sums / count
                total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int32()), pa.array(total.ravel())], ["at", "total"])

    found = np.zeros(width * width)
    if count:
        for at, total in vectors.select(vector).mapInArrow(add, "at int, total double").groupBy("at").agg(F.sum("total")).collect():
            found[at] = total / count
    return count, sums, found.reshape(width, width)


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 32) -> Whitening:
    """Learn the whitening of all vectors.

    ``vector`` is an array column of numbers without nulls, all of one length
    (see ``usable``). Repeated rows count each time. Directions in which the
    vectors do not differ give no component, so equal vectors, a single one or
    an empty table have none.
    """
    count, sums, spread = covariance(vectors, vector)
    values, found = leading_eigenpairs(spread, components) if count else (np.empty(0), np.empty((0, 0)))
    trace = float(np.trace(spread))
    differ = values > len(sums) * EPS * trace
    return Whitening(count, sums, found[differ], values[differ], trace)


def identity_error(whitened: DataFrame, vector: str) -> float:
    """Largest difference between the covariance of vectors and the identity."""
    spread = covariance(whitened, vector)[2]
    return float(np.max(np.abs(spread - np.eye(len(spread))), initial=0.0))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "vector", name: str = "whitened") -> DataFrame:
    """Add the whitened vector of every row as an array column ``name``."""
    def run(batches):
        for batch in batches:
            found = model.project(matrix(batch.column(vector))) if batch.num_rows else np.empty((0, 0))
            ends = pa.array(np.arange(batch.num_rows + 1) * len(model.variances), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel(), pa.float64()))],
                                             [*batch.schema.names, name])

    schema = vectors.select("*", F.lit(None).cast("array<double>").alias(name)).schema
    return vectors.mapInArrow(run, schema)
