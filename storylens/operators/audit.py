"""Comparing what is published with what should be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-6                # doubles this close are the same value


def disagreements(expected: DataFrame, published: DataFrame, key: str = "row_key") -> DataFrame:
    """Keys on which two keyed tables disagree: ``key, finding, differing``.

    ``finding`` is 'missing' (only expected), 'orphan' (only published) or
    'differs'; ``differing`` names the unequal columns of ``expected`` in
    alphabetical order and is empty for the other findings. Null equals only
    null, and doubles may differ by ``TOLERANCE``.
    """
    types = dict(expected.dtypes)
    columns = sorted(c for c in expected.columns if c != key)

    def unequal(c: str) -> Column:
        a, b = F.col(f"e.{c}"), F.col(f"p.{c}")
        same = a.eqNullSafe(b)
        return ~(same | F.coalesce(F.abs(a - b) <= TOLERANCE, F.lit(False)) if types[c] == "double" else same)

    both = (expected.withColumn("here", F.lit(True)).alias("e")
            .join(published.withColumn("here", F.lit(True)).alias("p"), F.col(f"e.{key}") == F.col(f"p.{key}"), "full"))
    names = F.array_compact(F.array(*[F.when(unequal(c), F.lit(c)) for c in columns]))
    finding = (F.when(F.col("p.here").isNull(), F.lit("missing")).when(F.col("e.here").isNull(), F.lit("orphan"))
               .when(F.size(names) > 0, F.lit("differs")))
    return (both.select(F.coalesce(f"e.{key}", f"p.{key}").alias(key), finding.alias("finding"), names.alias("names"))
            .filter(F.col("finding").isNotNull())
            .select(key, "finding", F.when(F.col("finding") == "differs", F.col("names"))
                    .otherwise(F.array().cast("array<string>")).alias("differing")))
