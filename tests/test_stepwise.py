"""Jobs that go on where an earlier run ended: several small deliveries give
what one run over everything gives, and each run takes only what is new."""

import os
import shutil

from compare import assert_same, duck
from pyspark.sql import functions as F

from storylens.plans import stream, stream_sql
from storylens.sources.tables import load
from storylens.streaming import stories


def deliver(rows, root, name):
    rows.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


def test_landed_files_in_three_deliveries(spark, data_dir, scratch):
    source, root, folder = os.path.join(data_dir, "sf0.01"), os.path.join(scratch, "tables"), os.path.join(scratch, "stores")
    os.mkdir(root)
    for name in ("scorer_replies", "metric_cells", "article_cells"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), root)
    lines = load(spark, source, "landed_articles")
    part = F.pmod(F.xxhash64("file_name"), F.lit(3))
    for step in range(3):
        deliver(lines.filter(part == step), root, "landed_articles")
        if step == 2:
            deliver(lines.filter(part == 0), root, "landed_articles")       # the first files come again
        result = stream.incremental_refresh(spark, root, folder)
    assert_same(result, duck(source), stream_sql.INCREMENTAL_REFRESH)
    taken = [spark.read.parquet(f"{folder}/items/batch={step}").count() for step in range(3)]
    assert taken == [lines.filter(part == step).count() for step in range(3)]
    malformed = spark.read.parquet(*[f"{folder}/malformed/batch={step}" for step in range(3)])
    assert malformed.count() == stream.batch.read_items(spark, source).filter("not valid").count() > 0


def test_story_updates_out_of_order_and_after_restarts(spark, data_dir, scratch):
    source, root, folder = os.path.join(data_dir, "odd"), os.path.join(scratch, "tables"), os.path.join(scratch, "live")
    os.mkdir(root)
    shutil.copy(os.path.join(source, "landed_articles.parquet"), root)
    messages = load(spark, source, "event_messages")
    for step in (2, 0, 1):
        deliver(messages.filter(F.pmod(F.xxhash64("offset"), F.lit(3)) == step), root, "event_messages")
        result = stream.live_story_metrics(spark, root, folder)
    assert_same(result, duck(source), stream_sql.LIVE_STORY_METRICS)


def test_story_updates_with_a_folded_change_log_and_a_repeated_batch(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(stories, "COMPACT_EVERY", 1)
    source, root, folder = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "tables"), os.path.join(scratch, "live")
    os.mkdir(root)
    shutil.copy(os.path.join(source, "landed_articles.parquet"), root)
    messages = load(spark, source, "event_messages")
    for step in (1, 2, 0):
        deliver(messages.filter(F.pmod(F.xxhash64("offset"), F.lit(3)) == step), root, "event_messages")
        if step == 0:        # as after a failure before the second batch was marked as done
            for name in ("1", ".1.crc"):
                os.remove(os.path.join(folder, "checkpoint-days", "commits", name))
        result = stream.live_story_metrics(spark, root, folder)
    assert_same(result, duck(source), stream_sql.LIVE_STORY_METRICS)


def test_story_updates_run_no_python_for_each_story(spark, data_dir, scratch):
    """A call for every story takes longer than all the rest of the job."""
    parsed = stream._parsed_once(spark, os.path.join(data_dir, "sf0.001"), scratch)
    parsed = spark.read.schema(parsed.schema).parquet(f"{scratch}/messages")
    values = stories.story_values(parsed)
    newer = stories.newer_values(values, values.limit(5).dropDuplicates(["story_id"]))
    plan = stories.day_changes(newer)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan
