"""The story-update stream across a restart, replays and the batch merge."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from storylens.sources import store as ST
from storylens.sources.tables import EVENT_MESSAGE_SCHEMA
from storylens.streaming import events as E
from storylens.streaming import metrics as M

T0 = dt.datetime(2025, 12, 6, 12, 0, 0)


def _messages(spark, values, first_offset):
    rows = []
    for i, v in enumerate(values):
        value = v if isinstance(v, bytes) or v is None else json.dumps(v).encode()
        rows.append(("story-updates", 0, first_offset + i, T0 + dt.timedelta(seconds=first_offset + i), b"1", value))
    return spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA)


BATCH_1 = [{"day": "2025-12-05", "upvotes": 25, "comments": 9},
           {"day": "2025-12-06", "upvotes": "7"},
           {"upvotes": 5},
           {"day": "", "upvotes": 5}]
# Made-up messages: "oops" is deliberately not JSON and b"\xff" is
# deliberately not UTF-8.
BATCH_2 = [{"day": "2025-12-06", "upvotes": 3.7, "comments": 2},
           {"day": "2025-12-04", "upvotes": 1, "comments": 3},
           {"day": "2025-12-06", "upvotes": None},
           b"oops", b"\xff", None, [1, 2],
           {"day": "2025-13-01"}, {"day": " 2025-12-06"}, {"day": 20251206},
           {"day": "2025-12-06", "upvotes": True}, {"day": "2025-12-06", "comments": "1.5"},
           {"day": "2025-12-06", "upvotes": 1e30}, {"day": "2025-12-06", "upvotes": "-4", "extra": 1}]


def test_parse_reasons(spark):
    parsed = E.parse_events(_messages(spark, BATCH_1 + BATCH_2, 0)).orderBy("offset").collect()
    assert [r.reject_reason for r in parsed] == [
        None, None, "no_day", "no_day",
        None, None, "bad_upvotes", "bad_json", "bad_utf8", "no_value", "bad_json",
        "bad_day", "bad_day", "bad_day", "bad_upvotes", "bad_comments", "bad_upvotes", None]
    accepted = [(r.day, r.upvotes, r.comments) for r in parsed if r.reject_reason is None]
    assert accepted == [("2025-12-05", 25, 9), ("2025-12-06", 7, 0), ("2025-12-06", 3, 2),
                        ("2025-12-04", 1, 3), ("2025-12-06", -4, 0)]
    assert all(r.day is None and r.upvotes is None for r in parsed if r.reject_reason)


def test_running_totals_survive_a_restart_and_merge_with_batch(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    store = os.path.join(scratch, "totals")
    checkpoint = os.path.join(scratch, "checkpoint")

    def run():
        parsed = E.parse_events(E.read_event_stream(spark, f"{inbox}/*/*.parquet", fmt="parquet"))
        q = M.write_daily_stream(M.running_daily_metrics(parsed), store, checkpoint, available_now=True)
        q.awaitTermination()
        assert q.exception() is None

    _messages(spark, BATCH_1, 0).write.parquet(os.path.join(inbox, "part-1"))
    run()
    first = {r.day: (r.event_count, r.upvotes_sum, r.comments_sum) for r in ST.read_snapshot(spark, store).collect()}
    assert first == {"2025-12-05": (1, 25, 9), "2025-12-06": (1, 7, 0)}

    _messages(spark, BATCH_2[:3], 10).write.parquet(os.path.join(inbox, "part-2"))
    run()
    run()
    totals = ST.read_snapshot(spark, store)
    got = {r.day: (r.event_count, r.upvotes_sum, r.comments_sum, r.avg_upvotes) for r in totals.collect()}
    assert got == {"2025-12-04": (1, 1, 3, 1.0), "2025-12-05": (1, 25, 9, 25.0), "2025-12-06": (2, 10, 2, 5.0)}

    batch = spark.createDataFrame([(dt.date(2025, 12, 5), 4, 15.0, 4.0), (dt.date(2025, 12, 4), 1, 7.0, 1.0),
                                   (dt.date(2025, 12, 1), 2, None, 3.0)],
                                  "day date, article_count bigint, avg_upvotes double, avg_comments double")
    merged = {r.day: (r.article_count, r.avg_upvotes, r.avg_comments)
              for r in M.merge_daily_metrics(batch, totals).collect()}
    assert merged == {"2025-12-04": (2, 4.0, 2.0), "2025-12-05": (5, 17.0, 5.0), "2025-12-06": (2, 5.0, 1.0),
                      "2025-12-01": (2, None, 3.0)}


def test_replayed_batch_changes_nothing(spark, scratch):
    store = os.path.join(scratch, "store")
    sink = M.upsert_sink(store, "day")
    b0 = spark.createDataFrame([("d1", 1), ("d2", 2)], "day string, n bigint")
    b1 = spark.createDataFrame([("d2", 5)], "day string, n bigint")
    sink(b0, 0)
    sink(b1, 1)
    once = sorted(map(tuple, ST.read_snapshot(spark, store).collect()))
    sink(b1, 1)
    assert sorted(map(tuple, ST.read_snapshot(spark, store).collect())) == once == [("d1", 1), ("d2", 5)]


def test_story_activity_and_distinct_stories(spark):
    rows = []
    for i in range(40):
        key = b"40000001" if i % 2 else str(100 + i % 7).encode()
        rows.append(("t", 0, i, T0 + dt.timedelta(hours=i), key,
                     json.dumps({"day": "2025-12-06", "upvotes": i}).encode()))
    rows.append(("t", 0, 99, T0, b"abc", json.dumps({"day": "2025-12-06", "upvotes": 1}).encode()))
    rows.append(("t", 0, 100, T0, None, json.dumps({"day": "2025-12-06", "upvotes": 1}).encode()))
    msgs = spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA)
    act = {r.story_id: (r.messages, r.upvotes_sum) for r in
           M.story_activity(E.parse_events(msgs, keep=("key", "timestamp"))).collect()}
    assert act[40000001] == (20, sum(range(1, 40, 2))) and len(act) == 8
    per_day = {r.day: (r.messages, r.stories_estimate) for r in M.distinct_stories_by_day(msgs).collect()}
    exact = msgs.filter(F.col("key").isNotNull()).groupBy(F.to_date("timestamp").alias("day")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("key").alias("k")).collect()
    assert {r.day: (r.n, r.k) for r in exact} == per_day


@pytest.mark.parametrize("job", ["running_daily_metrics", "speed_layer_update"])
def test_stream_jobs_equal_their_batch_form(spark, data_dir, job):
    from storylens.plans import stream

    root = os.path.join(data_dir, "sf0.001")
    got = sorted(map(tuple, getattr(stream, job)(spark, root).collect()))
    parsed = E.parse_events(spark.read.parquet(os.path.join(root, "event_messages.parquet")))
    running = M.running_daily_metrics(parsed)
    if job == "speed_layer_update":
        from storylens.plans.batch import published_metrics
        running = M.merge_daily_metrics(published_metrics(spark, root), running)
    assert got == sorted(map(tuple, running.collect()))


def test_changelog_sink_keeps_newest_row_per_key(spark, scratch):
    store = os.path.join(scratch, "log")
    sink = M.changelog_sink(store)
    sink(spark.createDataFrame([(1, 1), (2, 2)], "k bigint, n bigint"), 0)
    sink(spark.createDataFrame([(2, 7)], "k bigint, n bigint"), 1)
    sink(spark.createDataFrame([(2, 7)], "k bigint, n bigint"), 1)
    assert sorted(map(tuple, ST.read_changes(spark, store, "k").collect())) == [(1, 1), (2, 7)]


def test_streamed_distinct_story_estimates_within_bounds(spark, data_dir):
    from storylens.plans import stream

    root = os.path.join(data_dir, "sf0.1")
    est = {r.day: (r.messages, r.stories_estimate) for r in stream.approx_stream_distinct_stories(spark, root).collect()}
    msgs = spark.read.parquet(os.path.join(root, "event_messages.parquet")).filter("key IS NOT NULL")
    exact = {r.day: (r.n, r.k) for r in msgs.groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("key").alias("k")).collect()}
    assert est.keys() == exact.keys()
    assert all(est[d][0] == exact[d][0] for d in exact)
    good = sum(abs(est[d][1] - exact[d][1]) <= 0.05 * exact[d][1] for d in exact)
    assert good >= 0.95 * len(exact)


def test_changelog_compaction(spark, scratch):
    store = os.path.join(scratch, "log")
    sink = M.changelog_sink(store)
    sink(spark.createDataFrame([(1, 1), (2, 2)], "k bigint, n bigint"), 0)
    sink(spark.createDataFrame([(2, 7)], "k bigint, n bigint"), 1)
    assert ST.compact_changes(spark, store, "k") == 1
    sink(spark.createDataFrame([(3, 3), (1, 9)], "k bigint, n bigint"), 2)
    got = sorted(map(tuple, ST.read_changes(spark, store, "k").collect()))
    assert got == [(1, 9), (2, 7), (3, 3)]
    assert ST.compact_changes(spark, store, "k") == 2
    assert sorted(map(tuple, ST.read_changes(spark, store, "k").collect())) == got


def test_handover_counts_each_event_once(spark, data_dir):
    from storylens.operators.reports import daily_metrics
    from storylens.plans import batch, stream
    from storylens.sources.cells import cells_to_rows

    root = os.path.join(data_dir, "sf0.001")
    msgs = spark.read.parquet(os.path.join(root, "event_messages.parquet"))
    first, last = msgs.agg(F.min("timestamp"), F.max("timestamp")).first()
    rebuilt = daily_metrics(batch.classified(spark, root), ordered=False) \
        .withColumn("day", F.date_format("day", "yyyy-MM-dd"))
    seed = cells_to_rows(spark.read.parquet(os.path.join(root, "metric_cells.parquet"))) \
        .withColumn("day", F.date_format("day", "yyyy-MM-dd"))
    published = ST.upsert(seed, rebuilt, "day")

    # cut-off after every message: the stream restarts empty, rows are the rebuild
    after_all = stream.batch_stream_handover(spark, root, cutoff=last)
    assert sorted(map(tuple, after_all.collect())) == sorted(map(tuple, published.collect()))

    # cut-off before every message: every event is counted once, on top of the rebuild
    before_all = stream.batch_stream_handover(spark, root, cutoff=first - dt.timedelta(seconds=1))
    running = M.running_daily_metrics(E.parse_events(msgs))
    expected = M.merge_daily_metrics(published, running)
    assert sorted(map(tuple, before_all.collect())) == sorted(map(tuple, expected.collect()))
