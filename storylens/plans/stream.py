"""Streaming jobs over the story-update topic, run over a stored topic dump.

In production the topic is a Kafka subscription
(``read_event_stream(spark, servers, topic)``) and the queries run
continuously. Over a folder of stored tables, the dump in
``event_messages.parquet`` is replayed through the same file-backed
stream source and every query runs with an ``availableNow`` trigger until
it has processed all messages; its checkpoint and output live in a fresh
folder under the session's shared checkpoint folder. The returned
DataFrame is what the query's sink holds at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.operators.landing import current_stories, scrape_time
from storylens.operators.reports import daily_metrics
from storylens.operators.serving import unique_by_url
from storylens.operators.stories import link_stories
from storylens.plans import batch
from storylens.sources import store as ST
from storylens.sources.cells import cells_to_rows
from storylens.sources.tables import is_folder, load, spread_for_cpu, table_path
from storylens.sources.workspace import new_folder, stored_at
from storylens.streaming import events as E
from storylens.streaming import metrics as M
from storylens.streaming import refresh as RF
from storylens.streaming import stories as LS


def _stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, dict]:
    """Folder and options with which a file stream reads exactly one stored table."""
    path = table_path(root, name)
    return (path, {}) if is_folder(spark, path) else (root, {"pathGlobFilter": f"{name}.parquet"})


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic dump under ``root`` as a stream of broker records.

    A dump stored as fewer splits than the session has cores is spread
    round-robin in each micro-batch so that parsing uses every core; a
    dump of many files (or a Kafka subscription) is read as it comes.
    """
    path, options = _stream_source(spark, root, "event_messages")
    stream = E.read_event_stream(spark, path, fmt="parquet", options=options)
    dump = load(spark, root, "event_messages")
    if spread_for_cpu(dump) is not dump:
        stream = stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_event_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every message with its broker coordinates, delivered once."""
    folder = folder or new_folder(spark, "event-stream")
    _finish(M.write_appended(messages(spark, root), f"{folder}/messages", f"{folder}/checkpoint",
                             available_now=True))
    return spark.read.parquet(f"{folder}/messages")


def parse_events(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every message decoded, bad ones with their reject reason."""
    folder = folder or new_folder(spark, "parsed-events")
    _finish(M.write_appended(E.parse_events(messages(spark, root)), f"{folder}/parsed",
                             f"{folder}/checkpoint", available_now=True))
    return spark.read.parquet(f"{folder}/parsed")


def event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per reason, over the stored topic dump."""
    return E.event_rejects(E.parse_events(spread_for_cpu(load(spark, root, "event_messages"))))


def _run_keyed(spark: SparkSession, updates: DataFrame, key, folder: str, layout: str = "snapshot") -> DataFrame:
    _finish(M.write_keyed_stream(updates, f"{folder}/store", key, f"{folder}/checkpoint",
                                 available_now=True, layout=layout))
    if layout == "changelog":
        out = ST.read_changes(spark, f"{folder}/store", key)
    else:
        out = ST.read_snapshot(spark, f"{folder}/store")
    return out if out is not None else spark.createDataFrame([], updates.schema)


def running_daily_metrics(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per-day streamed event count, sums and means."""
    folder = folder or new_folder(spark, "running-daily")
    running = M.running_daily_metrics(E.parse_events(messages(spark, root)))
    return _run_keyed(spark, running, "day", folder)


def write_daily_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The per-day running-totals store after the stream has caught up."""
    return running_daily_metrics(spark, root, folder or new_folder(spark, "daily-stream"))


def merge_daily_metrics(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Published batch metrics continued with the streamed totals."""
    running = running_daily_metrics(spark, root, folder)
    return M.merge_daily_metrics(cells_to_rows(load(spark, root, "metric_cells")), running)


def _parsed_once(spark: SparkSession, root: str, folder: str, **extra) -> DataFrame:
    """Parse the topic into ``{folder}/messages`` and stream from there, so that
    several queries share one parse. Rejected messages stay there with their
    reasons; ``extra`` names further columns computed from each message."""
    parsed = E.parse_events(messages(spark, root).withColumns(extra), keep=("key", "timestamp", *extra))
    _finish(M.write_appended(parsed, f"{folder}/messages", f"{folder}/checkpoint-messages", available_now=True))
    return spark.readStream.schema(parsed.schema).parquet(f"{folder}/messages")


def speed_layer_update(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Whole streaming job: subscribe, store the parsed messages (rejected
    ones with their reasons), keep absolute per-day totals, and serve them
    merged with the published batch metrics."""
    folder = folder or new_folder(spark, "speed-layer")
    parsed = _parsed_once(spark, root, folder)
    _finish(M.write_daily_stream(M.running_daily_metrics(parsed), f"{folder}/totals",
                                 f"{folder}/checkpoint-totals", available_now=True))
    running = ST.read_snapshot(spark, f"{folder}/totals")
    if running is None:
        running = spark.createDataFrame([], "day string, event_count bigint, upvotes_sum bigint, comments_sum bigint")
    return M.merge_daily_metrics(cells_to_rows(load(spark, root, "metric_cells")), running)


def article_speed_layer(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Published articles kept current from the stream: the latest update of
    every story is stored as it comes and joined to the articles when they are
    read; rejected messages are kept with their reasons. Given the same
    ``folder``, a later run continues where this one ended."""
    folder = folder or new_folder(spark, "article-speed-layer")
    parsed = _parsed_once(spark, root, folder)
    updates = _run_keyed(spark, M.latest_story_updates(parsed), "story_id", folder, layout="changelog")
    return M.current_articles(batch.published_articles(spark, root),
                              link_stories(load(spark, root, "story_items")), updates)


def landed_story_values(spark: SparkSession, root: str) -> DataFrame:
    """``story_id, at, day, upvotes, comments`` of every story that has landed."""
    known = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), scrape_time(F.col("scraped_at")))
    return current_stories(batch.read_items(spark, root)).filter("type = 'story'").select(
        F.col("id").alias("story_id"), known.alias("at"), "day", F.col("score").alias("upvotes"), F.col("descendants").alias("comments"))


def live_story_metrics(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per publication day: stories and their mean upvotes and comments, from
    what is newest of each story, landed or streamed.

    Given the same ``folder``, a later run continues where this one ended; the
    landed stories are those of the first run. Rejected messages are kept in
    ``{folder}/messages`` with their reasons.
    """
    folder = folder or new_folder(spark, "live-stories")
    parsed = _parsed_once(spark, root, folder)
    landed = stored_at(landed_story_values(spark, root), f"{folder}/landed")
    _finish(LS.write_story_days(LS.story_values(parsed), landed, folder, f"{folder}/checkpoint-days", available_now=True))
    totals = ST.read_snapshot(spark, f"{folder}/days")
    return LS.story_day_metrics(LS.day_totals(landed.withColumn("change", F.lit(1))) if totals is None else totals)


def retry_inflation(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per day: accepted messages, those that only repeat an equal one of the
    ten minutes before, and the upvotes and comments that they add."""
    folder = folder or new_folder(spark, "retries")
    _parsed_once(spark, root, folder, digest=F.sha2("value", 256))
    return M.retry_inflation(spark.read.parquet(f"{folder}/messages"))


def stance_attention(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per hour and stance label: story updates that arrived, and the stories
    they concern. Updates are counted by hour and story while they arrive, so
    the report is exact and a later run with the same ``folder`` goes on."""
    folder = folder or new_folder(spark, "stance-attention")
    counts = _run_keyed(spark, M.updates_by_hour(_parsed_once(spark, root, folder)), ["hour", "story_id"], folder, layout="changelog")
    known = F.min(F.when(F.col("sentiment_label") != "unknown", F.col("sentiment_label")))
    labels = batch.classified(spark, root).groupBy("id").agg(F.coalesce(known, F.lit("unknown")).alias("label"))
    return (counts.join(labels, F.col("story_id") == F.col("id"), "left")
            .groupBy("hour", F.coalesce("label", F.lit("none")).alias("sentiment_label"))
            .agg(F.sum("updates").alias("updates"), F.count(F.lit(1)).alias("stories")))


def incremental_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Classify newly landed files only and keep both published stores current.

    Given the same ``folder``, a later run takes what has landed since. Returns
    each served day with its metrics and the number of its articles.
    """
    folder = folder or new_folder(spark, "refresh")
    path, options = _stream_source(spark, root, "landed_articles")
    lines = spark.readStream.schema("file_name string, line_number int, line string").options(**options).parquet(path)
    metrics = ST.day_text(batch.published_metrics(spark, root))
    articles = batch.published_article_rows(unique_by_url(batch.published_articles(spark, root)))
    _finish(RF.write_refresh(lines, batch.replies(spark, root), metrics, articles, folder, available_now=True))
    served = RF.published_articles(spark, folder)
    served = (articles if served is None else served).filter(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("served_articles"))
    days = ST.read_snapshot(spark, f"{folder}/metrics")
    return (metrics if days is None else days).join(served, "day", "full").select(
        "day", "article_count", "avg_upvotes", "avg_comments", F.coalesce("served_articles", F.lit(0).cast("bigint")).alias("served_articles"))


def stream_story_activity(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per-story accepted messages, upvote total and last message time."""
    folder = folder or new_folder(spark, "story-activity")
    parsed = E.parse_events(messages(spark, root), keep=("key", "timestamp"))
    return _run_keyed(spark, M.story_activity(parsed), "story_id", folder, layout="changelog")


def approx_stream_distinct_stories(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per message day: keyed messages and estimated distinct stories."""
    folder = folder or new_folder(spark, "distinct-stories")
    return _run_keyed(spark, M.distinct_stories_by_day(messages(spark, root)), "day", folder)


def batch_stream_handover(spark: SparkSession, root: str, cutoff=None, folder: str | None = None) -> DataFrame:
    """Hand the serving metrics over from the stream to a batch rebuild.

    The batch metrics are rebuilt from the landed data (which already holds
    every story update up to the cut-off), the stream totals restart from
    an empty state with a new checkpoint and count only messages after the
    cut-off, and the served rows merge the two. An event is therefore
    counted either by the rebuild or by the restarted stream, never both.
    The cut-off defaults to the newest landing time in the landed data.
    Returns ``day, article_count, avg_upvotes, avg_comments`` as served.
    """
    folder = folder or new_folder(spark, "handover")
    if cutoff is None:
        # landing times are zone-less UTC text: read them as wall-clock time
        wall = F.try_to_timestamp(F.col("scraped_at")).cast("timestamp_ntz")
        newest = batch.read_items(spark, root).agg(F.max(wall)).first()[0]
        cutoff = None if newest is None else newest.replace(tzinfo=dt.timezone.utc)
    rebuilt = ST.publish(ST.day_text(daily_metrics(batch.classified(spark, root), ordered=False)),
                         f"{folder}/daily_metrics", "day",
                         seed=ST.day_text(cells_to_rows(load(spark, root, "metric_cells"))))
    after = messages(spark, root)
    if cutoff is not None:
        after = after.filter(F.col("timestamp") > F.lit(cutoff))
    running = _run_keyed(spark, M.running_daily_metrics(E.parse_events(after)), "day", f"{folder}/stream")
    return M.merge_daily_metrics(rebuilt, running)


# The jobs this module offers, by name.
JOBS = (
    "read_event_stream",
    "parse_events",
    "event_rejects",
    "running_daily_metrics",
    "write_daily_stream",
    "merge_daily_metrics",
    "speed_layer_update",
    "article_speed_layer",
    "stream_story_activity",
    "approx_stream_distinct_stories",
    "live_story_metrics",
    "retry_inflation",
    "incremental_refresh",
    "stance_attention",
    "batch_stream_handover",
)
