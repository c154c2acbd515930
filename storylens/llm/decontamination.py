"""Benchmark decontamination: find test items inside training documents.

An item is found when a document contains at least ``percent`` hundredths of
its word shingles. Items are partitioned by their number of shingles, and each
partition keeps as many of the smallest shingle hashes (MinHash values) as a
contained item can miss, plus one; a document that contains enough of an item
therefore holds at least one of its kept values, however long it is. These
candidates are then verified by counting the shingles that are really there.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.llm.tables import BROADCAST_IDS, saved

#: Largest set of benchmark shingles that is sent to every task (about 64 MB);
#: a larger one is joined by shuffle.
BROADCAST_SHINGLES = 2_000_000


def word_lists(table: DataFrame, name: str) -> DataFrame:
    """``name, words`` of every text that has words.

    Letters and digits make words, and their case does not count."""
    found = F.filter(F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return table.select(F.col(name).cast("long"), found.alias("words")).where(F.col(name).isNotNull() & (F.size("words") > 0))


def shingles(table: DataFrame, name: str, words: int, shorter: Sequence[int] = ()) -> DataFrame:
    """``name, shingle``: hashes of all runs of ``words`` words of every text,
    and of all runs of the lengths in ``shorter``.

    A text of fewer than ``words`` words is one run; a text without words has
    none."""
    def runs(n: int, least: int) -> Column:
        found = F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, n))))
        return F.slice(found, 1, F.greatest(F.size("words") - (n - 1), F.lit(least)))

    full = runs(words, 1)
    if shorter:
        full = F.concat(full, *(runs(n, 0) for n in shorter))
    return word_lists(table, name).select(name, F.explode(full).alias("shingle"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, n_found, n_shingles``: items that documents contain.

    ``n_found`` of the item's ``n_shingles`` distinct shingles occur in the
    document. Null and blank texts, on either side, contain nothing and are
    contained in nothing. Rows without an id are ignored; repeated ids count
    as one document or item with all their texts' shingles. An item of fewer
    than ``words`` words is looked for as a whole.
    """
    length = F.size("words")
    shorter = [n for n, in word_lists(benchmark, "item_id").where(length < words).select(length).distinct().collect()]
    items = shingles(benchmark, "item_id", words)
    sizes = items.groupBy("item_id").agg(F.array_sort(F.collect_set("shingle")).alias("all")).withColumn("n_shingles", F.size("all"))
    # size partition: how many shingles a contained item of this size can miss
    missed = F.floor(F.col("n_shingles") * (100 - percent) / 100).cast("int")
    items = saved(sizes.select("item_id", "n_shingles", F.explode("all").alias("shingle"), F.slice("all", 1, missed + 1).alias("least"))
                  .select("item_id", "n_shingles", "shingle", F.array_contains("least", F.col("shingle")).alias("is_min")), "benchmark")

    def held(table: DataFrame, wanted: DataFrame) -> DataFrame:
        """``doc_id, shingle``: which of the wanted shingles each document has."""
        wanted = wanted.select("shingle").distinct()
        wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_SHINGLES else wanted
        return shingles(table, "doc_id", words, shorter).join(wanted, "shingle", "left_semi").distinct()

    # only documents with one of an item's least values can contain enough of it
    least = items.where("is_min")
    candidates = saved(held(docs, least).join(least, "shingle").select("doc_id", "item_id").distinct(), "candidates")
    suspects = candidates.select("doc_id").distinct()
    suspects = F.broadcast(suspects) if suspects.count() <= BROADCAST_IDS else suspects
    suspected = docs.select(F.col("doc_id").cast("long"), "text").join(suspects, "doc_id", "left_semi")
    # every candidate looks for its own item's shingles, so a common shingle multiplies nothing
    counted = (candidates.join(items.drop("is_min"), "item_id").join(held(suspected, items), ["doc_id", "shingle"], "left_semi")
               .groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("n_found")))
    return counted.where(F.col("n_found") * 100 >= F.col("n_shingles") * percent).select("doc_id", "item_id", "n_found", "n_shingles")
