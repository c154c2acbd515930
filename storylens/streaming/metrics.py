"""Running per-day totals from the story-update stream, and their sinks.

State is one row per day (or per story), kept by Spark's streaming
aggregation in the checkpointed state store: no watermark, so any day can
change at any time, and a restart resumes from the checkpoint. Each
micro-batch emits the absolute totals of the keys it changed ('update'
mode); the sink upserts them into a keyed snapshot store, writing the
snapshot of batch N from the snapshot before N, so a replayed batch
rewrites the same rows and changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storylens.functions.numbers import exact_sum
from storylens.functions.text import utc_date
from storylens.sources import store as ST
from storylens.streaming.events import accepted


def running_daily_metrics(parsed: DataFrame) -> DataFrame:
    """Per day: accepted messages, exact upvote and comment sums and means.

    Every accepted message counts, repeats included, whatever its day's age. A
    sum beyond 64 bits is null; its mean is still there.
    """
    return (accepted(parsed).groupBy("day")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 exact_sum("upvotes").alias("upvotes_sum"),
                 exact_sum("comments").alias("comments_sum"))
            .select("day", "event_count", F.col("upvotes_sum").try_cast("bigint").alias("upvotes_sum"),
                    F.col("comments_sum").try_cast("bigint").alias("comments_sum"),
                    (F.col("upvotes_sum") / F.col("event_count")).alias("avg_upvotes"),
                    (F.col("comments_sum") / F.col("event_count")).alias("avg_comments")))


def with_story(parsed_with_key: DataFrame) -> DataFrame:
    """Accepted messages with ``story_id``, the message key when it is 1 to 18
    ASCII digits; other and null keys are left out."""
    key = F.col("key").cast("string")
    return (accepted(parsed_with_key)
            .filter(F.is_valid_utf8(key) & key.rlike(r"^[0-9]{1,18}\z"))
            .withColumn("story_id", key.cast("bigint")))


def story_activity(parsed_with_key: DataFrame) -> DataFrame:
    """Per story: accepted messages, their upvote total and the last
    message time."""
    return (with_story(parsed_with_key).groupBy("story_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 exact_sum("upvotes").try_cast("bigint").alias("upvotes_sum"),
                 F.max("timestamp").alias("last_seen")))


def updates_by_hour(parsed_with_key: DataFrame) -> DataFrame:
    """Per UTC hour of arrival and story: accepted messages."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return with_story(parsed_with_key).groupBy(hour.alias("hour"), "story_id").agg(F.count(F.lit(1)).alias("updates"))


def latest_story_updates(parsed_with_key: DataFrame) -> DataFrame:
    """Per story: accepted messages (``updates``), the counts of the latest one
    (``latest``) and its place in the stream (``at``). A message that arrives
    late never replaces a newer one."""
    at = F.struct("timestamp", "topic", "partition", "offset")
    return (with_story(parsed_with_key).groupBy("story_id")
            .agg(F.count(F.lit(1)).alias("updates"),
                 F.max_by(F.struct("upvotes", "comments"), at).alias("latest"),
                 F.max(at).alias("at")))


def current_articles(articles: DataFrame, stories: DataFrame, updates: DataFrame) -> DataFrame:
    """Published articles with the counts of their latest story update.

    An update concerns every article whose key is a URL of its story in
    ``stories`` (``id, url``). Articles without one keep their published upvotes
    and have no comment count yet.
    """
    links = (stories.select(F.col("id").alias("story_id"), F.col("url").alias("row_key")).distinct()
             .join(articles.select("row_key"), "row_key", "left_semi"))
    news = (links.join(updates, "story_id").groupBy("row_key")
            .agg(F.sum("updates").alias("updates"), F.max_by("latest", "at").alias("latest"),
                 F.max("at.timestamp").alias("updated_at")))
    return (articles.join(news, "row_key", "left")
            .select("row_key", "day", "title", "sentiment_label",
                    F.coalesce("latest.upvotes", "upvotes").alias("upvotes"),
                    F.col("latest.comments").alias("comments"),
                    F.coalesce("updates", F.lit(0).cast("bigint")).alias("updates"), "updated_at"))


def distinct_stories_by_day(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC message day: keyed messages and an estimate of distinct keys.

    HyperLogLog++ keeps a small fixed-size register set per day in the
    state store, so the state does not grow with the number of stories.
    """
    return (messages.filter(F.col("key").isNotNull())
            .groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct(F.hex("key"), rsd).alias("stories_estimate")))


def retry_inflation(parsed: DataFrame, within: str = "10 minutes") -> DataFrame:
    """Per day: accepted messages, repeats among them, and what these add.

    ``parsed`` has the message's ``key``, ``timestamp`` and a ``digest`` of its
    value. A message repeats another one of the same topic, key and value when
    that one came at most ``within`` earlier; at one time, the lower partition
    and offset came first.
    """
    equal = Window.partitionBy("topic", "key", "digest").orderBy("timestamp", "partition", "offset")
    repeat = F.coalesce(F.lag("timestamp").over(equal) >= F.col("timestamp") - F.expr(f"INTERVAL {within}"), F.lit(False))
    added = lambda name: F.coalesce(exact_sum(name, F.col("repeat")).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    return (accepted(parsed).withColumn("repeat", repeat).groupBy("day")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("repeat").alias("repeats"),
                 added("upvotes").alias("repeated_upvotes"), added("comments").alias("repeated_comments")))


def merge_daily_metrics(batch: DataFrame, running: DataFrame) -> DataFrame:
    """Continue the published per-day metrics with the streamed totals.

    ``batch`` has ``day`` (date or text), ``article_count`` and the two
    means; ``running`` the streamed counts and sums. A day without events
    keeps its batch row unchanged; otherwise the batch mean is weighted by
    the batch count and the streamed sums are added. Always merge with the
    original batch rows, never with an earlier merged result.
    """
    b = batch.select(F.col("day").cast("string").alias("day"), "article_count", "avg_upvotes", "avg_comments")
    r = running.select("day", "event_count", "upvotes_sum", "comments_sum")
    j = b.join(r, "day", "full")
    n_b = F.coalesce(F.col("article_count"), F.lit(0).cast("bigint"))
    u_b = F.coalesce(F.col("avg_upvotes"), F.lit(0.0))
    c_b = F.coalesce(F.col("avg_comments"), F.lit(0.0))
    n = n_b + F.col("event_count")
    streamed = F.col("event_count").isNotNull()
    return j.select(
        "day",
        F.when(streamed, n).otherwise(F.col("article_count")).alias("article_count"),
        F.when(streamed, (u_b * n_b + F.col("upvotes_sum")) / n).otherwise(F.col("avg_upvotes")).alias("avg_upvotes"),
        F.when(streamed, (c_b * n_b + F.col("comments_sum")) / n).otherwise(F.col("avg_comments")).alias("avg_comments"),
    )


def upsert_sink(store: str, key: str | Sequence[str]):
    """``foreachBatch`` function upserting each batch's rows into ``store``.

    Batch N is written as snapshot N from the newest snapshot below N, so
    replaying batch N after a failure rewrites identical content.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = ST.latest_snapshot_id(spark, store, below=batch_id)
        old = ST.read_snapshot(spark, store, prev) if prev is not None else None
        ST.write_snapshot(ST.upsert(old, batch, keys), store, batch_id)

    return write


def changelog_sink(store: str):
    """``foreachBatch`` function appending each batch's changed keys (with
    their absolute values) as batch N of a change log; a replayed batch
    rewrites the same folder. Readers merge with ``store.read_changes``.
    For key spaces too large to rewrite whole every batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        ST.write_changes(batch, store, batch_id)

    return write


def write_keyed_stream(updates: DataFrame, store: str, key: str | Sequence[str], checkpoint: str,
                       available_now: bool = False, query_name: str | None = None,
                       layout: str = "snapshot") -> StreamingQuery:
    """Start a query keeping ``store`` current from an aggregated stream.

    ``layout='snapshot'`` rewrites a complete snapshot per batch (small key
    spaces such as days); ``layout='changelog'`` appends only the changed
    keys per batch (large key spaces such as stories).
    """
    if layout not in ("snapshot", "changelog"):
        raise ValueError("layout must be 'snapshot' or 'changelog'")
    sink = upsert_sink(store, key) if layout == "snapshot" else changelog_sink(store)
    w = (updates.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(sink))
    if query_name:
        w = w.queryName(query_name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def write_daily_stream(running: DataFrame, store: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Keep the per-day running-totals store current from the stream."""
    return write_keyed_stream(running, store, "day", checkpoint, available_now)


def write_appended(stream: DataFrame, path: str, checkpoint: str,
                   available_now: bool = False) -> StreamingQuery:
    """Append a stateless stream to Parquet files (exactly once through the
    file sink's own log and the checkpoint)."""
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", path))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
