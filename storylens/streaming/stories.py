"""Per-day story metrics from each story's newest values.

Every story's values are kept in a change log, starting from what has landed.
When newer ones arrive, the story's old values are taken out of their day and
the new ones put into theirs, so the table of days follows the stream by adding
up differences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storylens.sources import store as ST
from storylens.streaming.metrics import with_story

VALUES = ["day", "upvotes", "comments"]
TOTALS = ["stories", "upvotes", "rated", "comments", "discussed"]
COMPACT_EVERY = 20              # batches after which the change log is folded into one table


def story_values(parsed_with_key: DataFrame) -> DataFrame:
    """``story_id, known, day, upvotes, comments`` of each accepted message;
    ``known`` is its place in the order of the stream."""
    return with_story(parsed_with_key).select(
        "story_id", F.struct(F.unix_micros("timestamp").alias("at"), "topic", "partition", "offset").alias("known"), *VALUES)


def _landed_values(landed: DataFrame) -> DataFrame:
    """Landed stories in the form of the change log, before every message of the same time."""
    known = F.struct("at", F.lit("").alias("topic"), F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"))
    return landed.select("story_id", known.alias("known"), F.col("day").cast("string").alias("day"), "upvotes", "comments")


def newer_values(batch: DataFrame, before: DataFrame) -> DataFrame:
    """The newest values of each story in ``batch`` that are newer than those
    in ``before``, which are kept beside them as ``old``."""
    newest = batch.groupBy("story_id").agg(F.max(F.struct("known", *VALUES)).alias("new")).select("story_id", "new.*")
    old = before.select("story_id", F.col("known").alias("known_before"), F.struct(*VALUES).alias("old"))
    return (newest.join(old, "story_id", "left")
            .filter(F.col("known_before").isNull() | (F.col("known") > F.col("known_before"))).drop("known_before"))


def day_changes(newer: DataFrame) -> DataFrame:
    """What newer values change: the old ones with ``change`` -1, the new ones with 1."""
    rows = F.array(F.struct(F.lit(1).alias("change"), *VALUES), F.struct(F.lit(-1).alias("change"), *[F.col(f"old.{name}") for name in VALUES]))
    return newer.select(F.inline(rows))


def _added_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("day").agg(*[F.sum(name).cast("decimal(38,0)").alias(name) for name in TOTALS])


def day_totals(changes: DataFrame) -> DataFrame:
    """Per day: ``stories``, the sums of their values, and how many have each."""
    wide = F.col("change").cast("decimal(19,0)")
    rows = changes.filter(F.col("day").isNotNull()).select(
        "day", wide.alias("stories"),
        F.coalesce(wide * F.col("upvotes"), F.lit(0)).alias("upvotes"), F.when(F.col("upvotes").isNotNull(), wide).otherwise(0).alias("rated"),
        F.coalesce(wide * F.col("comments"), F.lit(0)).alias("comments"), F.when(F.col("comments").isNotNull(), wide).otherwise(0).alias("discussed"))
    return _added_up(rows)


def write_story_days(values: DataFrame, landed: DataFrame, folder: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the totals of every day current from a stream of ``story_values``.

    ``landed`` has one row per story, ``story_id, at, day, upvotes, comments``,
    with ``at`` the time since which the values are known; null is before all
    messages. ``{folder}/stories`` is the change log of the stories' values and
    ``{folder}/days`` the snapshot store of the days. Batch N only reads what
    was written before N, so a replayed batch changes nothing.
    """
    stories, days = f"{folder}/stories", f"{folder}/days"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = ST.latest_snapshot_id(spark, days, below=batch_id)
        if before is None:
            ST.write_changes(_landed_values(landed).withColumn("old", F.struct(*VALUES)), stories, -1)
            totals = day_totals(landed.withColumn("change", F.lit(1)))
        else:
            totals = ST.read_snapshot(spark, days, before)
            if batch_id % COMPACT_EVERY == 0:
                ST.compact_changes(spark, stories, "story_id", below=batch_id)
        ST.write_changes(newer_values(batch, ST.read_changes(spark, stories, "story_id", below=batch_id)), stories, batch_id)
        newer = spark.read.parquet(f"{stories}/batch={batch_id}")
        ST.write_snapshot(_added_up(totals.unionByName(day_totals(day_changes(newer)))), days, batch_id)

    writer = values.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def story_day_metrics(totals: DataFrame) -> DataFrame:
    """Days that hold a story, with the means of the values that there are."""
    mean = lambda total, count: F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))
    return totals.filter("stories > 0").select(
        F.col("day").cast("date").alias("day"), F.col("stories").cast("bigint").alias("stories"),
        mean("upvotes", "rated").alias("avg_upvotes"), mean("comments", "discussed").alias("avg_comments"))
