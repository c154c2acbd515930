"""Mixing sources to target weights.

Sizes are counted in words. Every document gets a hashed sort key; within its
source, documents are taken in the order of their keys until the source's
budget is spent to the word, over several epochs where the budget exceeds the
source. Prefix sums run in two steps, over ranges of keys and then within a
range, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.llm.tables import new_name, saved

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of keys into which every source is cut; each is sorted by itself.
KEY_RANGES = 4096
MOST_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: list[int], most: int = MOST_EPOCHS) -> DataFrame:
    """Share the total size among the sources: ``source, source_size, target``.

    ``sizes`` has one row per source with ``source_size``. Sources in order
    of code points, null last, weigh ``weights`` in turn. No target exceeds
    ``most`` times its source; what is cut off there is shared again by
    weight. The sources that reach their limit first are those with the least
    size for their weight, so one pass over the sources in that order finds
    the final share per weight.
    """
    weight = F.element_at(F.lit(weights), ((F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1).cast("int"))
    most_of = F.lit(float(most)) * F.col("source_size")
    everything = Window.partitionBy()
    ahead = Window.orderBy(most_of / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = sizes.withColumn("weight", weight).select(
        "source", "source_size", "weight",
        # share per weight if exactly the sources before this one are at their limit
        ((F.sum("source_size").over(everything) - F.coalesce(F.sum(most_of).over(ahead), F.lit(0.0)))
         / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0)))).alias("share"))
    fits = F.max(F.when(F.col("share") * F.col("weight") <= most_of, F.col("share"))).over(everything)
    return ranked.select("source", "source_size",
                         F.least(most_of, F.coalesce(fits, F.lit(0.0)) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: list[int] | None = None, seed: int = 0) -> DataFrame:
    """How many words of each document the mixture takes.

    Returns ``doc_id, source, size, source_size, target, taken``. ``taken``
    counts repeats, so it lies between 0 and ``MOST_EPOCHS`` times ``size``;
    within a source it adds up to the rounded target. At most one document of
    a source is taken in part. The order depends on ``seed``, the id and the
    text only, so reruns agree.

    Null and blank texts have size 0 and nothing is taken of them. A null
    source is a source of its own. Repeated rows count as documents each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = saved(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                              F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                              key.alias("key"), F.xxhash64(text).alias("tie")), "sizes")
    span = F.shiftrightunsigned("key", 64 - KEY_RANGES.bit_length() + 1).cast("int")
    sized = sized.withColumn("span", span)
    spans = sized.groupBy("source", "span").agg(F.sum("size").alias("span_size"))
    before = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    bases = spans.withColumn("base", F.coalesce(F.sum("span_size").over(before), F.lit(0))).drop("span_size")
    targets = source_targets(spans.groupBy("source").agg(F.sum("span_size").alias("source_size")), weights or [1, 2, 3])
    plan = bases.join(targets, bases.source.eqNullSafe(targets.source)).drop(targets.source)
    within = Window.partitionBy("source", "span").orderBy("key", "doc_id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(plan, placed.source.eqNullSafe(plan.source) & (placed.span == plan.span)).drop(plan.source, plan.span)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("base") - F.col("start")))
    return placed.select("doc_id", "source", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"))


def take_mixture(docs: DataFrame, weights: list[int] | None = None, seed: int = 0) -> DataFrame:
    """The documents of the mixture, with the columns of ``docs``.

    Each document is there as many times as is nearest to the words taken of
    it, so every text stays whole. Documents without words or without an id
    are in no mixture; of rows that share an id, all follow the first one.
    """
    plan = mix_sources(docs, weights, seed).where("taken > 0").select(
        "doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    plan = plan.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = new_name(docs, "copies")
    taken = docs.join(plan.withColumnRenamed("copies", copies), "doc_id")
    return taken.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).select(docs.columns)
