"""The collector: ranked feeds, item records, page fetches and page text.

Over stored crawls, the item service and the web are tables: an id
resolves by an equi-join against the item records, and a URL's page is
the latest stored fetch of exactly that URL. Against live services the
same steps run as Arrow-batched ``mapInPandas`` tasks with injected
transports (``fetch_items_live``, ``fetch_pages_live``): ids are retried
with back-off, pages are fetched once per story with a pause between
requests to one host, and every failure stays on its row.
"""

from __future__ import annotations

import datetime as dt
import math
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storylens.functions import json as J
from storylens.functions.html import main_text
from storylens.functions.text import canonical_url, epoch_timestamp, url_host, utc_date, utc_iso_text
from storylens.operators.observe import observe_counts
from storylens.operators.stories import link_stories, with_text
from storylens.sources.landed import parse_item_lines
from storylens.sources.tables import ITEM_COLUMNS, ITEM_FIELDS, spread_for_cpu

# Above this many ids the id list is joined by shuffle instead of being
# broadcast; a feed cut to its first n positions never exceeds n rows.
BROADCAST_MAX_IDS = 1_000_000

# Parts into which the URLs of every host are cut to number them.
URL_RANGES = 1024

FETCHED_ITEM_COLUMNS = ["id", "type", "by", "time", "title", "url", "score", "descendants", "kids", "text"]


# -------------------------------------------------------------- feeds

def top_story_ids(feeds: DataFrame, feed: str = "top", n: int = 1000) -> DataFrame:
    """First ``n`` positions of the newest snapshot of one feed: ``rank,
    item_id`` in rank order. The cut comes before every filter, so ids
    without an item and ids listed twice all stay."""
    one = feeds.filter(F.col("feed") == feed)
    newest = one.agg(F.max("snapshot_at")).scalar()
    return (one.filter((F.col("snapshot_at") == newest) & (F.col("rank") <= n))
            .select("rank", "item_id")
            .orderBy("rank", "item_id"))


def feed_rank_history(feeds: DataFrame) -> DataFrame:
    """Per feed and story: snapshots listing it, best rank, first and last
    time listed. A story near the top of every snapshot is reduced by
    partial aggregation before the shuffle."""
    return (feeds.groupBy("feed", "item_id")
            .agg(F.count_distinct("snapshot_at").alias("snapshots"),
                 F.min("rank").alias("best_rank"),
                 F.min("snapshot_at").alias("first_seen"),
                 F.max("snapshot_at").alias("last_seen")))


# -------------------------------------------------------------- items

def latest_items(items: DataFrame) -> DataFrame:
    """One record per id: the highest score, then the most comments (nulls
    lowest), then the record with the most filled fields. Repeated fetches
    of an id are reduced with ``max_by``."""
    # among equal counts the more complete record wins, and a hash of the
    # record breaks what remains deterministically without keeping a
    # second copy of the texts in the aggregation buffer
    filled = sum(F.col(c).isNotNull().cast("int") for c in FETCHED_ITEM_COLUMNS if c != "id")
    order = F.struct(F.col("score").isNotNull(), F.col("score"),
                     F.col("descendants").isNotNull(), F.col("descendants"),
                     filled, F.xxhash64(*[F.col(c) for c in FETCHED_ITEM_COLUMNS]))
    rec = F.struct(*[F.col(c) for c in FETCHED_ITEM_COLUMNS])
    return (items.groupBy("id").agg(F.max_by(rec, order).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in FETCHED_ITEM_COLUMNS]))


def fetch_items(ids: DataFrame, items: DataFrame, max_ids: int | None = None) -> DataFrame:
    """Resolve listed ids against stored item records.

    ``ids`` holds ``rank, item_id``; unresolved ids are dropped; one row
    per resolved position. When ``max_ids`` (a proven bound on the id list,
    such as the feed cut) is small, the ids are broadcast so the item table
    is filtered where it is scanned; otherwise both sides are shuffled.
    """
    wanted = ids.select(F.col("item_id").alias("id")).distinct()
    if max_ids is not None and max_ids <= BROADCAST_MAX_IDS:
        wanted = F.broadcast(wanted)
    resolved = latest_items(items.join(wanted, "id", "left_semi"))
    listed = F.broadcast(ids) if max_ids is not None and max_ids <= BROADCAST_MAX_IDS else ids
    return (listed.join(resolved, listed.item_id == resolved.id, "inner")
            .select("rank", *FETCHED_ITEM_COLUMNS))


ItemFetcher = Callable[[int], dict | None]


def fetch_items_live(ids: DataFrame, fetcher_factory: Callable[[], ItemFetcher], attempts: int = 3,
                     waits: Sequence[float] = (1.0, 2.0), partitions: int | None = None,
                     sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Resolve ids through a live item service, spread over the executors.

    ``fetcher_factory()`` runs once per task and returns ``fetch(id) ->
    dict | None`` (raising on a transport failure, for example a 30 s
    timeout). Each id gets up to ``attempts`` tries, waiting ``waits[i]``
    between them; an id still failing, or answered with nothing, is dropped
    and never fails the job. Returns ``rank`` plus the item fields.
    """
    out_schema = T.StructType([T.StructField("rank", T.IntegerType())] +
                              [f for f in ITEM_FIELDS.fields if f.name in FETCHED_ITEM_COLUMNS])
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetcher_factory()
        for pdf in batches:
            rows = []
            for rank, item_id in zip(pdf["rank"].tolist(), pdf["item_id"].tolist()):
                item = None
                for attempt in range(attempts):
                    try:
                        item = fetch(int(item_id))
                        break
                    except Exception:
                        if attempt < attempts - 1:
                            sleep(waits[min(attempt, len(waits) - 1)])
                if not item:
                    continue
                rows.append({"rank": rank, **{c: item.get(c) for c in FETCHED_ITEM_COLUMNS}})
            yield pd.DataFrame(rows, columns=names)

    spread = ids.repartition(partitions) if partitions else ids
    return spread.mapInPandas(run, out_schema)


def latest_item_counts(items: DataFrame) -> DataFrame:
    """Per id: fetches, highest non-null score and comment count."""
    return (items.groupBy("id")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.max("score").alias("max_score"),
                 F.max("descendants").alias("max_descendants")))


# -------------------------------------------------------------- pages

def latest_pages(pages: DataFrame) -> DataFrame:
    """One fetch per exact URL text: the greatest ``fetched_at`` (a hash
    of the page breaks ties, so the page text is not held twice per URL
    in the aggregation buffer)."""
    order = F.struct("fetched_at", "http_status", F.xxhash64("html", "fetch_error"))
    return (pages.groupBy("url")
            .agg(F.max_by(F.struct("http_status", "html", "fetch_error"), order).alias("p"))
            .select("url", "p.http_status", "p.html", "p.fetch_error"))


def _failure(status, html, fetch_error):
    return (F.when(status.isNull(), F.concat(F.lit("fetch failed: "), F.coalesce(fetch_error, F.lit("no reply"))))
            .when((status < 200) | (status > 299), F.concat(F.lit("HTTP "), status.cast("string")))
            .when(html.isNull(), F.lit("empty reply")))


def fetch_pages(stories: DataFrame, pages: DataFrame, max_urls: int | None = None) -> DataFrame:
    """The page of every story from stored fetches.

    Adds ``html`` and ``scrape_error`` to each story row (other story
    columns are kept, any old ``text`` included). No page, no reply, a
    non-2xx status or no HTML is a failure with its reason; one row per
    story row.

    Stored fetches are first restricted to the requested URLs, so pages no
    story links to are never shuffled; when ``max_urls`` (a proven bound on
    the requested URLs, such as the feed cut) is small, the URL list is
    broadcast and the restriction happens where the pages are scanned. The
    latest fetch per URL is then aggregated on the URL, and the join on the
    URL reuses that partitioning.
    """
    wanted = stories.select("url").filter(F.col("url").isNotNull()).distinct()
    if max_urls is not None and max_urls <= BROADCAST_MAX_IDS:
        wanted = F.broadcast(wanted)
    latest = latest_pages(pages.join(wanted, "url", "left_semi"))
    return _with_pages(stories, latest, "url")


def _with_pages(stories: DataFrame, pages: DataFrame, *key: str) -> DataFrame:
    """Stories with ``html`` or the reason why there is none, from one page
    fetch per key."""
    j = stories.join(pages.withColumn("_found", F.lit(True)), list(key), "left")
    error = F.when(F.col("_found").isNull(), F.lit("no page fetched for this url")).otherwise(
        _failure(F.col("http_status"), F.col("html"), F.col("fetch_error")))
    return j.select(*stories.columns, F.when(error.isNull(), F.col("html")).alias("html"),
                    error.alias("scrape_error"))


def numbered_by_host(urls: DataFrame) -> DataFrame:
    """Number the URLs of every host: adds ``number``, from 0, and ``of_host``,
    how many there are. ``urls`` has different ``url`` texts and their ``host``.

    Each host is cut into ranges of hashed URLs, which are counted and then
    numbered by themselves, so a host may hold most of all URLs.
    """
    ranged = urls.withColumn("range", F.pmod(F.xxhash64("url"), F.lit(URL_RANGES)))
    of_host = Window.partitionBy("host")
    before = of_host.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("host", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "host", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(of_host).alias("of_host"))
    within = F.row_number().over(Window.partitionBy("host", "range").orderBy("url")) - 1
    return (ranged.withColumn("within", within).join(ranges, ["host", "range"])
            .select(*urls.columns, (F.col("before") + F.col("within")).alias("number"), "of_host"))


def crawl_schedule(stories: DataFrame, pause_ms: int = 500) -> DataFrame:
    """When to request each linked page: ``url, host, start_ms`` after the start.

    Requests to one host are ``pause_ms`` apart without gaps, and hosts do not
    wait for each other, so no polite crawl ends sooner. URLs without a host
    are left out. The same URLs always give the same plan.
    """
    urls = stories.select("url").distinct().withColumn("host", url_host(F.col("url"))).filter(F.col("host").isNotNull())
    return numbered_by_host(urls).select("url", "host", (F.col("number") * pause_ms).cast("bigint").alias("start_ms"))


def next_start(now: float, last: float, lane: int, lanes: int, delay: float) -> float:
    """When the task of a host's lane may send its next request.

    The tasks of a host take turns by the clock: time is cut into steps of
    ``delay`` seconds, and every ``lanes``-th step belongs to a lane. So they
    keep the pause between them without talking to each other.
    """
    if not delay:
        return now
    turn = math.ceil((now / delay - lane) / lanes)
    while (start := (lane + turn * lanes) * delay) < now or start - last < delay * (lanes - 0.5):
        turn += 1
    return start


PageFetcher = Callable[[str, float], tuple]


def fetch_pages_live(stories: DataFrame, fetcher_factory: Callable[[], PageFetcher], timeout: float = 30.0,
                     delay: float = 0.5, partitions: int | None = None,
                     sleep: Callable[[float], None] = time.sleep,
                     clock: Callable[[], float] = time.time,
                     lanes: int = 8, urls_per_lane: int = 1000) -> DataFrame:
    """Download the page of every distinct URL once, with no retry, and give
    it to each story that links to it.

    Requests to one host start at least ``delay`` seconds apart. A host with
    many URLs is served by up to ``lanes`` tasks that take turns (the clocks of
    the executors have to agree to a fraction of the delay), so slow replies
    don't hold up the rest. ``fetcher_factory()`` returns ``get(url, timeout)
    -> (status, html)``; an exception or a non-2xx status becomes the row's
    ``scrape_error``.
    """
    out_schema = T.StructType([
        T.StructField("_url", T.StringType()),
        T.StructField("html", T.StringType()), T.StructField("scrape_error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = fetcher_factory()
        last: dict[tuple, float] = {}
        for pdf in batches:
            html, err = [], []
            for url, *turn in zip(*(pdf[c].tolist() for c in ("url", "host", "lane", "lanes"))):
                now = clock()
                start = next_start(now, last.get(tuple(turn), -math.inf), *turn[1:], delay)
                if start > now:
                    sleep(start - now)
                last[tuple(turn)] = start
                try:
                    status, body = get(url, timeout)
                    if status is None or not 200 <= int(status) <= 299:
                        html.append(None), err.append(f"HTTP {status}")
                    elif body is None:
                        html.append(None), err.append("empty reply")
                    else:
                        html.append(body), err.append(None)
                except Exception as exc:
                    html.append(None), err.append(f"fetch failed: {type(exc).__name__}: {exc}")
            yield pd.DataFrame({"_url": pdf["url"], "html": html, "scrape_error": err})

    urls = stories.select("url").filter(F.col("url").isNotNull()).distinct()
    numbered = numbered_by_host(urls.withColumn("host", F.coalesce(url_host(F.col("url")), F.col("url"))))
    shared = numbered.withColumn("lanes", F.least(F.lit(lanes), F.ceil(F.col("of_host") / urls_per_lane)).cast("int"))
    keyed = shared.select("url", "host", F.pmod("number", "lanes").cast("int").alias("lane"), "lanes")
    spread = keyed.repartition(*[partitions] if partitions else [], "host", "lane")
    fetched = spread.sortWithinPartitions("host", "lane").mapInPandas(run, out_schema)
    return (stories.select("id", "url").join(fetched, F.col("url") == F.col("_url"), "left")
            .select("id", "url", "html", "scrape_error"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every successfully fetched page (status 200, HTML
    present): ``url, fetched_at, text``."""
    fetched = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    return spread_for_cpu(fetched).select("url", "fetched_at", main_text(F.col("html")).alias("text"))


def finalize_text(fetched: DataFrame, run_time: dt.datetime, max_chars: int = 100_000) -> DataFrame:
    """Cut the page text to ``max_chars`` code points and stamp it.

    On success: text is the extracted text's first ``max_chars`` characters,
    ``text_length`` its length and ``scraped_at`` the run time as zone-less
    ISO text in UTC. On failure: empty text, length 0, no time, and the error
    kept. Any text the item had is replaced.
    """
    ok = F.col("scrape_error").isNull() & F.col("html").isNotNull()
    text = F.substring(main_text(F.col("html")), 1, max_chars)
    stamped = fetched.withColumn("_text", F.when(ok, text).otherwise(F.lit("")))
    out = stamped.select(
        *[c for c in fetched.columns if c not in ("html", "text", "text_length", "scraped_at", "scrape_error")],
        F.col("_text").alias("text"),
        F.length("_text").cast("bigint").alias("text_length"),
        F.when(ok, F.lit(utc_iso_text(run_time))).alias("scraped_at"),
        F.when(~ok, F.col("scrape_error")).alias("scrape_error"))
    # the observation point keeps filters on the text (such as with_text)
    # from re-running the extraction
    return observe_counts(out, "finalized_pages", F.col("scrape_error").isNotNull(), "failed")


def collect_articles(ids: DataFrame, items: DataFrame, pages: DataFrame, run_time: dt.datetime,
                     max_ids: int | None = None, max_chars: int = 100_000) -> DataFrame:
    """The collector over stored tables: resolve the listed ids, keep link
    stories, fetch each page, extract and cut its text, keep rows with
    text. One row per remaining feed position, in the 13 item fields."""
    stories = link_stories(fetch_items(ids, items, max_ids=max_ids)).drop("text")
    done = with_text(finalize_text(fetch_pages(stories, pages, max_urls=max_ids), run_time, max_chars))
    return done.select(*ITEM_COLUMNS)


# -------------------------------------------------------- recorded runs

def accepted_json(requests: DataFrame, attempts: int = 3) -> DataFrame:
    """The JSON text that a client with retries gets: ``run_id, url, body``.

    Per run and URL, the first of the first ``attempts`` replies that has a
    2xx status and a JSON text counts; later ones were never asked for. A URL
    that keeps failing has no row.
    """
    json = F.col("body").rlike(r"^[ \t\n\r]*null[ \t\n\r]*\z") | J.parse(F.col("body")).isNotNull()
    usable = requests.filter((F.col("attempt") <= attempts) & F.col("http_status").between(200, 299)).filter(json)
    return usable.groupBy("run_id", "url").agg(F.min_by("body", "attempt").alias("body"))


def collect_recorded(requests: DataFrame, api: str, run_time: dt.datetime, n: int = 1000, attempts: int = 3,
                     feed: str = "top", max_chars: int = 100_000) -> DataFrame:
    """Repeat collection runs from their recorded traffic.

    ``requests`` has one row per request: ``run_id, url, attempt, http_status,
    body, error``. Each run reads its ranked feed below ``api``, takes the
    first ``n`` ids and resolves them, both with retries; the page of every
    link story is asked for once, whatever comes back. Returns ``run_id, rank``
    and the item fields, one row per feed position with text. A run whose feed
    never comes has no rows.
    """
    known = accepted_json(requests.filter(F.startswith("url", F.lit(f"{api}/"))), attempts)
    ids = (known.filter(F.col("url") == f"{api}/{feed}stories.json")
           .select("run_id", F.posexplode(F.from_json("body", "array<bigint>")).alias("pos", "item_id"))
           .filter(F.col("pos") < n)
           .select("run_id", (F.col("pos") + 1).alias("rank"), F.concat(F.lit(f"{api}/item/"), "item_id", F.lit(".json")).alias("url")))
    items = parse_item_lines(ids.join(known, ["run_id", "url"]).select("run_id", "rank", "body"), "body")
    stories = link_stories(items).drop("valid", "text", "text_length", "scraped_at", "scrape_error")
    first = requests.filter(F.col("attempt") == 1).select(
        "run_id", "url", "http_status", F.col("body").alias("html"), F.col("error").alias("fetch_error"))
    done = finalize_text(_with_pages(stories, first, "run_id", "url"), run_time, max_chars)
    return with_text(done).select("run_id", "rank", *ITEM_COLUMNS)


# -------------------------------------------------------------- hosts

def fetch_failures_by_host(pages: DataFrame) -> DataFrame:
    """Per host: fetches (repeats count), failed fetches (no status or
    not 2xx) and distinct URL texts."""
    failed = F.col("http_status").isNull() | (F.col("http_status") < 200) | (F.col("http_status") > 299)
    return (pages.select(url_host(F.col("url")).alias("host"), "url", failed.alias("failed"))
            .filter(F.col("host").isNotNull())
            .groupBy("host")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_if("failed").cast("bigint").alias("failed"),
                 F.count_distinct("url").alias("distinct_urls")))


def top_hosts(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``min_share`` of the link stories with a
    host, with their story counts (exact counts from a grouped aggregation;
    the share threshold is a scalar subquery, not a join)."""
    hosts = (link_stories(items).select(F.lower(F.regexp_extract("url", r"://([^/?#:]*)", 1)).alias("host"),
                                        F.col("url").contains("://").alias("has"))
             .filter(F.col("has") & (F.col("host") != "")))
    total = hosts.agg(F.count(F.lit(1))).scalar()
    return (hosts.groupBy("host").agg(F.count(F.lit(1)).alias("stories_estimate"))
            .filter(F.col("stories_estimate") >= F.lit(min_share) * total))


def duplicate_story_urls(items: DataFrame) -> DataFrame:
    """Canonical URLs held by at least two distinct link-story ids."""
    return (link_stories(items).select(canonical_url(F.col("url")).alias("canonical_url"), "id")
            .groupBy("canonical_url")
            .agg(F.count_distinct("id").alias("stories"), F.min("id").alias("first_id"))
            .filter(F.col("stories") >= 2))


def distinct_authors_by_day(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct story authors (HyperLogLog++)."""
    return (items.filter((F.col("type") == "story") & F.col("by").isNotNull() & F.col("time").isNotNull())
            .groupBy(utc_date(epoch_timestamp(F.col("time"))).alias("day"))
            .agg(F.approx_count_distinct("by", rsd).alias("authors_estimate")))


def feed_churn(feeds: DataFrame) -> DataFrame:
    """Per feed and snapshot: distinct stories listed, stories that entered
    since the feed's previous snapshot and stories that left it (the first
    snapshot of a feed counts every story as entered).

    Each snapshot's neighbours come from two small windows, so no task ever
    holds a feed's whole history: one over the snapshot times of a single
    UTC day, and one over a feed's days (one row per day) for the snapshots
    that open or close a day. The set differences are anti-joins on
    (feed, story, snapshot).
    """
    listed = feeds.select("feed", "snapshot_at", "item_id").distinct()
    times = (listed.select("feed", "snapshot_at").distinct()
             .withColumn("day", utc_date(F.col("snapshot_at"))))
    in_day = Window.partitionBy("feed", "day").orderBy("snapshot_at")
    times = times.select("feed", "day", "snapshot_at",
                         F.lag("snapshot_at").over(in_day).alias("prev_in_day"),
                         F.lead("snapshot_at").over(in_day).alias("next_in_day"))
    by_day = Window.partitionBy("feed").orderBy("day")
    days = (times.groupBy("feed", "day")
            .agg(F.min("snapshot_at").alias("first_at"), F.max("snapshot_at").alias("last_at"))
            .select("feed", "day", F.lag("last_at").over(by_day).alias("prev_day_last"),
                    F.lead("first_at").over(by_day).alias("next_day_first")))
    order = (times.join(days, ["feed", "day"])
             .select("feed", "snapshot_at",
                     F.coalesce("prev_in_day", "prev_day_last").alias("prev_at"),
                     F.coalesce("next_in_day", "next_day_first").alias("next_at")))
    with_links = listed.join(order, ["feed", "snapshot_at"])
    before = listed.select("feed", "item_id", F.col("snapshot_at").alias("prev_at"))
    after = listed.select("feed", "item_id", F.col("snapshot_at").alias("next_at"))
    entered = (with_links.join(before, ["feed", "item_id", "prev_at"], "left_anti")
               .groupBy("feed", "snapshot_at").agg(F.count(F.lit(1)).alias("entered")))
    # a story that leaves after snapshot s is counted at the next snapshot
    left = (with_links.filter(F.col("next_at").isNotNull())
            .join(after, ["feed", "item_id", "next_at"], "left_anti")
            .groupBy("feed", F.col("next_at").alias("snapshot_at")).agg(F.count(F.lit(1)).alias("left")))
    counts = listed.groupBy("feed", "snapshot_at").agg(F.count(F.lit(1)).alias("listed"))
    return (counts.join(entered, ["feed", "snapshot_at"], "left").join(left, ["feed", "snapshot_at"], "left")
            .select("feed", "snapshot_at", "listed",
                    F.coalesce("entered", F.lit(0).cast("bigint")).alias("entered"),
                    F.coalesce("left", F.lit(0).cast("bigint")).alias("left")))
