"""Collector steps against in-process fake services (no network), the
comment-tree walk against a brute-force walk, and the approximate jobs
against exact answers."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from storylens.operators import classify as C
from storylens.operators import crawl as K
from storylens.operators.threads import comment_tree_sizes
from storylens.plans import batch, collect


def make_item_service():
    """Fake item service: id 1 fails twice then answers, id 2 always fails,
    id 3 answers nothing, others answer at once (built in a function so it
    ships to the executors by value)."""
    def factory():
        calls = {}

        def fetch(item_id):
            calls[item_id] = calls.get(item_id, 0) + 1
            if item_id == 1 and calls[item_id] <= 2:
                raise TimeoutError("read timed out")
            if item_id == 2:
                raise ConnectionError("connection refused")
            if item_id == 3:
                return None
            return {"id": item_id, "type": "story", "by": "u", "time": 1764892800, "title": f"t{item_id}",
                    "url": f"https://h{item_id % 2}.example/{item_id}", "score": item_id, "descendants": 0,
                    "kids": [item_id * 10], "text": None, "extra": "ignored"}
        return fetch
    return factory


def test_fetch_items_live_retries_and_drops(spark):
    ids = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (5, 4)], "rank int, item_id bigint")
    got = K.fetch_items_live(ids, make_item_service(), sleep=lambda s: None, partitions=2).collect()
    assert sorted((r["rank"], r.id) for r in got) == [(1, 1), (4, 4), (5, 4)]
    assert {r.id: r.kids for r in got}[4] == [40]


def make_web():
    """Fake web: one URL answers 404, one raises, the rest answer a page."""
    def factory():
        def get(url, timeout):
            if url.endswith("/404"):
                return 404, "<p>missing</p>"
            if url.endswith("/down"):
                raise TimeoutError("timed out after 30 s")
            return 200, f"<article>page {url}</article>"
        return get
    return factory


def test_fetch_pages_live_marks_failures(spark):
    stories = spark.createDataFrame([(1, "https://a.example/ok"), (2, "https://a.example/404"),
                                     (3, "https://b.example/down"), (4, "https://a.example/ok")],
                                    "id bigint, url string")
    got = {r.id: r for r in K.fetch_pages_live(stories, make_web(), delay=0.01).collect()}
    assert got[1].html.startswith("<article>") and got[1].scrape_error is None
    assert got[2].html is None and "404" in got[2].scrape_error
    assert got[3].html is None and "timed out" in got[3].scrape_error
    assert got[4].scrape_error is None


def test_fetch_pages_live_requests_each_url_once(spark, scratch):
    def factory():
        def get(url, timeout):
            with open(os.path.join(scratch, "requests"), "a") as log:
                log.write(f"{url}\n")
            return 200, "<p>page</p>"
        return get

    stories = spark.createDataFrame([(i, f"https://h{i % 2}.example/{i % 3}") for i in range(12)], "id bigint, url string")
    got = K.fetch_pages_live(stories, factory, delay=0).collect()
    assert sorted(r.id for r in got) == list(range(12)) and {r.html for r in got} == {"<p>page</p>"}
    with open(os.path.join(scratch, "requests")) as log:
        assert sorted(log.read().split()) == sorted({r.url for r in got})


def make_scoring_service():
    """Fake scoring service keyed by the text: errors, bad bodies, reversed
    labels and a third label."""
    opt, pes = C.STANCE_LABELS

    def factory():
        def post(url, body, connect_timeout, read_timeout):
            req = json.loads(body.decode("utf-8"))
            assert req["candidate_labels"] == [opt, pes] and connect_timeout == 30.0
            t = req["text"]
            if t.startswith("500"):
                return 500, "oops"
            if t.startswith("timeout"):
                raise TimeoutError("read timed out")
            if t.startswith("badjson"):
                return 200, "not json"
            if t.startswith("empty"):
                return 200, json.dumps({"labels": [], "scores": []})
            if t.startswith("reversed"):
                return 200, json.dumps({"labels": [pes, opt], "scores": [0.3, 0.7]})
            if t.startswith("neutral"):
                return 200, json.dumps({"labels": ["neutral", opt, pes], "scores": [0.5, 0.3, 0.2]})
            return 200, json.dumps({"labels": [opt, pes], "scores": [0.6, 0.4]})
        return post
    return factory


def test_remote_scoring_fails_rows_not_the_job(spark):
    texts = ["500 x", "timeout x", "badjson x", "empty x", "reversed x", "neutral x", "fine x", "  \t"]
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    scored = C.score_labels_via(df, "http://scorer.invalid/classify", make_scoring_service())
    labelled = scored.select("id", *C.stance_of(F.col("text"), F.col("labels"), F.col("scores")))
    got = {r[0]: (r[1], r[2]) for r in labelled.collect()}
    assert got == {0: ("error", 0.0), 1: ("error", 0.0), 2: ("error", 0.0), 3: ("error", 0.0),
                   4: ("optimistic", 0.7), 5: ("pessimistic", 0.5), 6: ("optimistic", 0.6), 7: ("unknown", 0.0)}
    errors = {r.id: r.error for r in scored.collect()}
    assert errors[6] is None and all(errors[i] for i in (0, 1, 2, 3, 7))


def _brute_force_trees(rows):
    """Breadth-first walk up every parent link from every item, past the
    stories on the way; an item's depth is its shortest path."""
    parent = {}
    for r in rows:
        if r.parent is not None:
            parent.setdefault(r.id, set()).add(r.parent)
    stories = {r.id for r in rows if r.type == "story"}
    member = {}
    for item in parent:
        seen, frontier, depth = {item}, set(parent[item]), 1
        while frontier:
            nxt = set()
            for node in frontier:
                if node in seen:
                    continue
                seen.add(node)
                if node in stories:
                    member.setdefault(node, {}).setdefault(item, depth)
                nxt |= parent.get(node, set())
            frontier, depth = nxt, depth + 1
    out = {}
    for s in stories:
        desc = [r.descendants for r in rows if r.id == s and r.type == "story" and r.descendants is not None]
        m = member.get(s, {})
        out[s] = (len(m), max(m.values(), default=0), max(desc) if desc else None)
    return out


def test_comment_trees_match_brute_force(spark):
    rows = [(1, "story", None, 3), (2, "comment", 1, None), (3, "comment", 2, None), (4, "comment", 3, None),
            (4, "comment", 3, None), (5, "comment", 99, None), (6, "comment", 7, None), (7, "comment", 6, None),
            (8, "story", None, None), (9, "comment", 8, None), (10, "story", 1, 0), (11, "comment", 10, None),
            (12, "comment", 11, None), (13, "poll", None, None), (14, "comment", 13, None), (1, "story", None, 5)]
    df = spark.createDataFrame(rows, "id bigint, type string, parent bigint, descendants bigint")
    got = {r.story_id: (r.replies, r.max_depth, r.stated_descendants) for r in comment_tree_sizes(df).collect()}
    assert got == _brute_force_trees(df.collect())
    assert got[1] == (6, 3, 5) and got[10] == (2, 2, 0) and got[8] == (1, 1, None)


def test_comment_trees_on_stored_items(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    items = spark.read.parquet(os.path.join(root, "story_items.parquet")).select("id", "type", "parent", "descendants")
    got = {r.story_id: (r.replies, r.max_depth, r.stated_descendants)
           for r in collect.comment_tree_sizes(spark, root).collect()}
    assert got == _brute_force_trees(items.collect())


def test_approximate_jobs_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    items = spark.read.parquet(os.path.join(root, "story_items.parquet"))
    est = {r.day: r.authors_estimate for r in collect.approx_distinct_authors_by_day(spark, root).collect()}
    exact = {r.day: r.n for r in items.filter("type = 'story' AND `by` IS NOT NULL AND time IS NOT NULL")
             .groupBy(F.to_date(F.timestamp_seconds("time")).alias("day")).agg(F.count_distinct("by").alias("n"))
             .collect()}
    assert est.keys() == exact.keys()
    good = sum(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert good >= 0.95 * len(exact) and min(est.values()) >= 1

    quant = batch.approx_score_quantiles_by_label(spark, root).collect()
    scores = {}
    for r in batch.decided_articles(spark, root).filter("score IS NOT NULL").collect():
        scores.setdefault(r.sentiment_label, []).append(r.score)
    for r in quant:
        vals = sorted(scores[r.sentiment_label])
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)

    hosts = {r.host: r.stories_estimate for r in collect.approx_top_hosts(spark, root).collect()}
    link = items.filter("type = 'story' AND url IS NOT NULL AND url <> '' AND url LIKE '%://%'") \
        .select(F.lower(F.regexp_extract("url", "://([^/?#:]*)", 1)).alias("h")).filter("h <> ''")
    n = link.count()
    exact_hosts = {r.h: r["count"] for r in link.groupBy("h").count().collect()}
    for h, c in exact_hosts.items():
        if c >= 0.01 * n:
            assert h in hosts
    for h, c in hosts.items():
        assert exact_hosts[h] >= 0.005 * n and abs(c - exact_hosts[h]) <= 0.005 * n


def test_collector_over_stored_tables(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    rows = collect.collect_articles(spark, root, landing=scratch).collect()
    assert rows and all(r.text and r.text_length == len(r.text) and r.scrape_error is None for r in rows)
    assert all(r.scraped_at == "2026-01-05T00:00:00" and r.type == "story" and r.url for r in rows)
    ids = collect.top_story_ids(spark, root).collect()
    assert [r["rank"] for r in ids] == sorted(r["rank"] for r in ids)
    positions = collect.fetch_items(spark, root).select("rank").collect()
    assert len(rows) <= len(positions) <= len(ids)
    run = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    assert run == collect.RUN_TIME


def test_live_collection_with_fakes(spark, scratch):
    ids = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)], "rank int, item_id bigint")
    folder = collect.collect_live(spark, ids, make_item_service(), make_web(), scratch,
                                  dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc), partitions=2, delay=0.0)
    from storylens.sources.landed import read_items_dir

    rows = {r.id: r for r in read_items_dir(spark, folder).collect()}
    assert sorted(rows) == [1, 4, 5]
    assert rows[4].text.startswith("page https://h0.example/4") and rows[4].scraped_at == "2026-01-05T00:00:00"


def test_page_lookup_and_final_text(spark, data_dir):
    import html_reference
    from compare import duck, spark_rows, duck_rows
    from storylens.plans import collect_sql

    root = os.path.join(data_dir, "sf0.01")
    fetched = collect.fetch_pages(spark, root)
    got = sorted(spark_rows(fetched.select("id", "url", "html", F.col("scrape_error").isNotNull())),
                 key=lambda r: (r[0], r[1] or ""))
    _, expected = duck_rows(duck(root), collect_sql.FETCH_PAGES_SUCCESS)
    assert got == sorted(expected, key=lambda r: (r[0], r[1] or ""))

    final_rows = collect.finalize_text(spark, root).collect()
    final = {(r.id, r.url): r for r in final_rows}
    for r in fetched.collect():
        f = final[(r.id, r.url)]
        if r.scrape_error is None:
            assert f.text == html_reference.main_text(r.html)[:100_000] and f.text_length == len(f.text)
        else:
            assert (f.text, f.text_length, f.scraped_at) == ("", 0, None) and f.scrape_error
    kept = collect.with_text(spark, root).collect()
    assert len(final_rows) == fetched.count()
    assert len(kept) == sum(1 for f in final_rows if f.text)
