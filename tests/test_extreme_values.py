"""No single value ends a job. The inputs are made up to be extreme."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from storylens.functions.json import parse
from storylens.functions.text import canonical_url
from storylens.operators.crawl import crawl_schedule, distinct_authors_by_day, next_start
from storylens.operators.landing import current_stories
from storylens.operators.reports import author_summary, sentiment_report
from storylens.operators.stories import normalize_stories
from storylens.sources.landed import read_items
from storylens.sources.tables import EVENT_MESSAGE_SCHEMA
from storylens.streaming import events as E
from storylens.streaming import metrics as M

HUGE = 2**63 - 1


def test_huge_times_name_no_date(spark):
    times = [HUGE, -HUGE, 900_000_000_000_000, 253_402_300_800, 0]
    lines = [("f", i, json.dumps({"id": i, "type": "story", "by": "x", "time": t, "text": "t" * 101})) for i, t in enumerate(times)]
    items = read_items(spark.createDataFrame(lines, "file_name string, line_number int, line string"))
    found = {r.id: r.date_published for r in normalize_stories(items).collect()}
    assert found == {0: None, 1: None, 2: None, 3: None, 4: dt.datetime(1970, 1, 1)}
    assert {r.id: r.day for r in current_stories(items).collect()}[4] == dt.date(1970, 1, 1)
    assert distinct_authors_by_day(items).count() == 2


def test_huge_counts_do_not_end_a_sum(spark):
    values = [json.dumps({"day": "2025-12-01", "upvotes": HUGE, "comments": 1}).encode()] * 2
    rows = [("t", 0, i, dt.datetime(2025, 12, 1), b"1", value) for i, value in enumerate(values)]
    parsed = E.parse_events(spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA), keep=("key", "timestamp"))
    day = M.running_daily_metrics(parsed).first()
    assert (day.event_count, day.upvotes_sum, day.comments_sum) == (2, None, 2) and day.avg_upvotes == pytest.approx(HUGE)
    assert M.story_activity(parsed).first().upvotes_sum is None
    classified = spark.createDataFrame([("a", "optimistic", 0.5, HUGE, 1)] * 2,
                                       "author string, sentiment_label string, sentiment_score double, score bigint, descendants bigint")
    assert sentiment_report(classified).first().total_hn_score is None
    assert author_summary(classified).first().total_upvotes is None


@pytest.mark.parametrize("text,valid", [('{"id":1},"end"] rest', False), ('{"id":1}] x', False), ('{"id":1}', True), ('{"id":1} {', False)])
def test_text_after_a_json_value(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(parse(F.col("t")).isNotNull()).first()[0] == valid


def test_line_breaks_in_urls(spark):
    urls = spark.createDataFrame([("http://A.example/x/?a=\nb#c\n",)], "url string")
    assert urls.select(canonical_url(F.col("url"))).first()[0] == "https://a.example/x"


def test_crawl_schedule_has_no_gaps(spark):
    urls = [f"http://Big.example/{i}" for i in range(3000)] + ["https://big.example:80/x", "http://small.example", "nowhere", "http:///", None]
    stories = spark.createDataFrame([(u,) for u in urls * 2], "url string")
    plan = crawl_schedule(stories).collect()
    by_host = {}
    for row in plan:
        by_host.setdefault(row.host, []).append(row.start_ms)
    assert {h: sorted(s) for h, s in by_host.items()} == {"big.example": [500 * i for i in range(3001)], "small.example": [0]}
    assert sorted(map(tuple, crawl_schedule(stories.repartition(7)).collect())) == sorted(map(tuple, plan))


def test_tasks_of_one_host_take_turns():
    rng, starts, lanes = random.Random(1), [], 3
    for lane in range(lanes):
        now, last = 1e9 + rng.random() * 9, float("-inf")
        for _ in range(200):
            last = next_start(now, last, lane, lanes, 0.5)
            assert last >= now
            starts.append(last)
            now = last + rng.choice([0.01, 0.4, 3.0]) * rng.random()       # how long the reply took
    starts.sort()
    assert min(b - a for a, b in zip(starts, starts[1:])) > 0.499
