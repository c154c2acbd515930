"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """Columns ``node, component``: the smallest id reachable from each node.

    ``links`` has two id columns; direction and repeats do not matter, and
    links with a null end are ignored. Each round lets every node point at its
    smallest neighbour, follows the pointers two steps, and replaces the ends
    of every link by what they point at. Links inside a merged group vanish,
    so the table shrinks until nothing is left; ids that only have links to
    themselves are their own component.
    """
    a, b = links.columns
    first = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna().distinct()
    left = saved(first, "links")
    labels = left.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    left = left.where("a <> b")
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "steps")
        again = step.select(F.col("a").alias("to"), F.col("to").alias("then"))
        hop = saved(step.join(again, "to").select("a", F.col("then").alias("to")), "hops")
        labels = saved(
            labels.join(hop.withColumnRenamed("a", "component"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component")), "labels")
        left = saved(
            left.join(hop, "a").select(F.col("to").alias("a"), "b")
            .join(hop.select(F.col("a").alias("b"), "to"), "b").select("a", F.col("to").alias("b"))
            .where("a <> b").distinct(), "links")
    return labels
