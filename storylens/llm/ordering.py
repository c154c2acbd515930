"""Documents in order of their ids, spread over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_next_first(docs: DataFrame, parts: int) -> DataFrame:
    """Partitions of falling ``doc_id``, each followed by the next one's first row.

    ``docs`` has distinct, non-null ids. Adds ``guest``, true for the row that
    is only there as the neighbour of the last one; after the smallest id
    comes the largest. Only one row per partition is sent twice.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10_000)).first()[0] if parts > 1 else []
    cuts = sorted(set(cuts or []), reverse=True)
    part = F.size(F.filter(F.lit(cuts), lambda cut: F.col("doc_id") <= cut)) if cuts else F.lit(0)
    own = docs.withColumn("part", part.cast("int"))
    tops = sorted(own.groupBy("part").agg(F.max("doc_id")).toLocalIterator())
    if not tops:
        return own.withColumn("guest", F.lit(False)).drop("part")
    before = [tops[-1][0], *(p for p, _ in tops[:-1])]
    visits = docs.sparkSession.createDataFrame([(top, p) for (_, top), p in zip(tops, before)], "doc_id long, visit int")
    places = F.array_compact(F.array(F.struct("part", F.lit(False).alias("guest")),
                                     F.when(F.col("visit").isNotNull(), F.struct(F.col("visit").alias("part"), F.lit(True).alias("guest")))))
    return (own.join(F.broadcast(visits), "doc_id", "left").withColumn("place", F.explode(places))
            .select(*docs.columns, "place.*").repartitionById(len(cuts) + 1, F.col("part"))
            .sortWithinPartitions("guest", F.desc("doc_id")).drop("part"))
