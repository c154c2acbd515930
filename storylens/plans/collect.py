"""Collector and crawl jobs over a folder of stored tables.

The feed, the item service and the web are stood in by
``feed_snapshots``, ``story_items`` and ``web_pages``: a listed id
resolves to its stored item record and a URL to its latest stored fetch.
The run time stamped on collected text is a fixed parameter so reruns
give the same rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.operators import crawl as K
from storylens.operators import stories as P
from storylens.operators.threads import comment_tree_sizes as tree_sizes
from storylens.sources.landed import read_items_dir, write_items as land
from storylens.sources.tables import ITEM_COLUMNS, load
from storylens.sources.workspace import new_folder

log = logging.getLogger(__name__)

FEED = "top"
FEED_DEPTH = 1000
API = "https://api.storyfeed.example/v0"        # of the recorded runs
RUN_TIME = dt.datetime(2026, 1, 5, 0, 0, 0, tzinfo=dt.timezone.utc)


def top_story_ids(spark: SparkSession, root: str, feed: str = FEED, n: int = FEED_DEPTH) -> DataFrame:
    return K.top_story_ids(load(spark, root, "feed_snapshots"), feed, n)


def fetch_items(spark: SparkSession, root: str, feed: str = FEED, n: int = FEED_DEPTH) -> DataFrame:
    ids = K.top_story_ids(load(spark, root, "feed_snapshots"), feed, n)
    return K.fetch_items(ids, load(spark, root, "story_items"), max_ids=n).orderBy("rank")


def link_stories(spark: SparkSession, root: str) -> DataFrame:
    return P.link_stories(load(spark, root, "story_items"))


def fetch_pages(spark: SparkSession, root: str) -> DataFrame:
    stories = P.link_stories(load(spark, root, "story_items")).select("id", "url")
    return K.fetch_pages(stories, load(spark, root, "web_pages"))


def extract_text(spark: SparkSession, root: str) -> DataFrame:
    return K.extract_text(load(spark, root, "web_pages"))


def finalize_text(spark: SparkSession, root: str) -> DataFrame:
    return K.finalize_text(fetch_pages(spark, root), RUN_TIME)


def with_text(spark: SparkSession, root: str) -> DataFrame:
    return P.with_text(finalize_text(spark, root))


def collected(spark: SparkSession, root: str, feed: str = FEED, n: int = FEED_DEPTH) -> DataFrame:
    """The collector's rows, before landing."""
    ids = K.top_story_ids(load(spark, root, "feed_snapshots"), feed, n)
    return K.collect_articles(ids, load(spark, root, "story_items"), load(spark, root, "web_pages"),
                              RUN_TIME, max_ids=n)


def collect_articles(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Whole collector: read the newest feed snapshot, resolve ids, fetch
    pages, extract and cut text, drop rows without text, and land the rows
    as JSON Lines (at most 100 per file) in a new run folder. Returns the
    landed rows read back."""
    landing = landing or new_folder(spark, "landing")
    folder = land(collected(spark, root), landing)
    log.info("landed collected articles in %s", folder)
    return read_items_dir(spark, folder).select(*ITEM_COLUMNS)


def live_collection(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Repeat the recorded live runs: read each feed and its items with retries,
    every page once, and land the articles as JSON Lines, a folder per run.
    Returns the landed rows with their ``run_id``."""
    rows = K.collect_recorded(load(spark, root, "recorded_replies"), API, RUN_TIME, FEED_DEPTH)
    folder = land(rows, landing or new_folder(spark, "live-landing"), by="run_id")
    run = F.regexp_extract("file_name", "/run_id=([0-9-]+)/", 1).cast("bigint")
    return read_items_dir(spark, folder).select(run.alias("run_id"), *ITEM_COLUMNS)


def write_items(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Land the collected rows and read them back with the item schema."""
    return collect_articles(spark, root, landing)


def feed_rank_history(spark: SparkSession, root: str) -> DataFrame:
    return K.feed_rank_history(load(spark, root, "feed_snapshots"))


def feed_churn(spark: SparkSession, root: str) -> DataFrame:
    return K.feed_churn(load(spark, root, "feed_snapshots"))


def latest_item_counts(spark: SparkSession, root: str) -> DataFrame:
    return K.latest_item_counts(load(spark, root, "story_items"))


def fetch_failures_by_host(spark: SparkSession, root: str) -> DataFrame:
    return K.fetch_failures_by_host(load(spark, root, "web_pages"))


def approx_top_hosts(spark: SparkSession, root: str) -> DataFrame:
    return K.top_hosts(load(spark, root, "story_items"))


def crawl_schedule(spark: SparkSession, root: str) -> DataFrame:
    return K.crawl_schedule(P.link_stories(load(spark, root, "story_items")))


def duplicate_story_urls(spark: SparkSession, root: str) -> DataFrame:
    return K.duplicate_story_urls(load(spark, root, "story_items"))


def approx_distinct_authors_by_day(spark: SparkSession, root: str) -> DataFrame:
    return K.distinct_authors_by_day(load(spark, root, "story_items"))


def comment_tree_sizes(spark: SparkSession, root: str) -> DataFrame:
    return tree_sizes(load(spark, root, "story_items").select("id", "type", "parent", "descendants"))


def collect_live(spark: SparkSession, ids: DataFrame, item_service, web, landing: str,
                 run_time: dt.datetime, partitions: int | None = None, delay: float = 0.5,
                 attempts: int = 3, timeout: float = 30.0) -> str:
    """The collector against live services, at cluster scale.

    ``ids`` holds ``rank, item_id`` (for example a feed read into a table,
    cut with ``top_story_ids``). ``item_service`` and ``web`` are factories
    run once per task on the executors: ``item_service()`` gives
    ``fetch(id) -> dict | None`` and ``web()`` gives ``get(url, timeout) ->
    (status, html)``. Ids are resolved with retries, link stories are
    kept, pages are fetched once each with a pause per host, text is
    extracted and cut on the JVM side, rows without text are dropped and
    the rest land as JSON Lines in a new folder under ``landing``, which is
    returned. Fetched items and pages are written before anything branches
    on them, so a retried task never triggers a second round of requests
    for rows already stored.
    """
    staged = f"{landing.rstrip('/')}/_fetched-{uuid.uuid4().hex}"
    # each service's answers are stored before anything reads them twice, so
    # a retried task downstream never repeats requests
    (K.fetch_items_live(ids, item_service, attempts=attempts, partitions=partitions)
     .write.mode("errorifexists").parquet(f"{staged}/items"))
    stories = P.link_stories(spark.read.parquet(f"{staged}/items")).drop("text")
    pages = K.fetch_pages_live(stories.select("id", "url"), web, timeout=timeout, delay=delay,
                               partitions=partitions)
    pages.write.mode("errorifexists").parquet(f"{staged}/pages")
    fetched = spark.read.parquet(f"{staged}/pages")
    joined = stories.join(fetched.dropDuplicates(["id", "url"]), ["id", "url"], "left")
    done = P.with_text(K.finalize_text(joined, run_time))
    return land(done.select(*ITEM_COLUMNS), landing)


# The jobs this module offers, by name.
JOBS = (
    "top_story_ids",
    "fetch_items",
    "link_stories",
    "fetch_pages",
    "extract_text",
    "finalize_text",
    "with_text",
    "collect_articles",
    "write_items",
    "live_collection",
    "feed_rank_history",
    "feed_churn",
    "latest_item_counts",
    "fetch_failures_by_host",
    "approx_top_hosts",
    "duplicate_story_urls",
    "crawl_schedule",
    "approx_distinct_authors_by_day",
    "comment_tree_sizes",
)
