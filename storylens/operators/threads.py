"""Comment trees: which stories each reply belongs to, and at what depth.

Reply links (item -> parent) are followed by pointer doubling: round k knows
the stories within 2^k links of every item and where each item gets in exactly
2^k links, and joins these once to double the reach. A path of length L takes
about log2(L) rounds whatever the number of stories. Items with several
parents keep one row per item and place. Each round's state is checkpointed to
cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.sources.workspace import ensure_checkpoint_dir


def story_membership(items: DataFrame) -> DataFrame:
    """``item, story, dist`` for every story that an item's parent links lead
    to, past other stories too, with the number of links on the shortest path."""
    ensure_checkpoint_dir(items.sparkSession)
    jumps = (items.filter(F.col("parent").isNotNull()).select(F.col("id").alias("item"), F.col("parent").alias("ptr"))
             .distinct().checkpoint())
    # no shortest path has more links than there are; only loops go on longer
    longest, reach = jumps.count(), 1
    stories = items.filter(F.col("type") == "story").select(F.col("id").alias("ptr")).distinct()
    found = None
    while reach <= longest and not jumps.isEmpty():
        here = jumps.join(stories, "ptr", "left_semi").select("item", F.col("ptr").alias("story"), F.lit(reach).cast("bigint").alias("dist"))
        if found is not None:
            beyond = (jumps.join(found.select(F.col("item").alias("ptr"), "story", "dist"), "ptr")
                      .select("item", "story", (F.col("dist") + reach).alias("dist")))
            here = found.unionByName(here).unionByName(beyond)
        found = here.groupBy("item", "story").agg(F.min("dist").alias("dist")).checkpoint()
        jumps = (jumps.join(jumps.select(F.col("item").alias("ptr"), F.col("ptr").alias("next")), "ptr")
                 .select("item", F.col("next").alias("ptr")).distinct().checkpoint())
        reach *= 2
    if found is None:
        found = jumps.select("item", F.col("ptr").alias("story"), F.lit(1).cast("bigint").alias("dist"))
    return found.filter(F.col("item") != F.col("story"))


def comment_tree_sizes(items: DataFrame) -> DataFrame:
    """Per story id: distinct replies in its tree, greatest depth (0 when
    none), and the greatest stated comment count (null when none)."""
    members = story_membership(items)
    sizes = (members.groupBy(F.col("story").alias("story_id"))
             .agg(F.count(F.lit(1)).alias("replies"), F.max("dist").alias("max_depth")))
    stated = (items.filter(F.col("type") == "story").groupBy(F.col("id").alias("story_id"))
              .agg(F.max("descendants").alias("stated_descendants")))
    return (stated.join(sizes, "story_id", "left")
            .select("story_id",
                    F.coalesce("replies", F.lit(0).cast("bigint")).alias("replies"),
                    F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
                    "stated_descendants"))
