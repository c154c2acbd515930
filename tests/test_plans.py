"""Physical plan properties the jobs rely on at scale."""

import os
import re

import pytest

from storylens.operators import crawl as K
from storylens.plans import batch, collect, stream
from storylens.sources.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_json_is_parsed_once_per_line_and_per_reply(spark, data_dir):
    plan = _plan(batch.sentiment_report(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("parseJson") == 2
    assert "CollectMetrics landed_lines" in plan


def test_event_json_is_parsed_once_per_message(spark, data_dir):
    plan = _plan(stream.event_rejects(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("parseJson") == 1


def test_scans_read_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = _plan(batch.host_engagement(spark, root))
    assert "ReadSchema: struct<item_id:bigint,requested_at:timestamp,http_status:int,body:string>" in plan
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(collect.fetch_failures_by_host(spark, root))
    assert "ReadSchema: struct<url:string,http_status:int>" in plan


def test_only_the_bounded_feed_cut_is_broadcast(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    ids = K.top_story_ids(load(spark, root, "feed_snapshots"), "top", 1000)
    bounded = K.fetch_items(ids, load(spark, root, "story_items"), max_ids=1000)
    assert "broadcast" in bounded._jdf.queryExecution().optimizedPlan().toString().lower()
    unbounded = K.fetch_items(ids, load(spark, root, "story_items"))
    assert "strategy=broadcast" not in unbounded._jdf.queryExecution().optimizedPlan().toString().lower()


def test_feed_cut_uses_a_scalar_subquery_not_a_join(spark, data_dir):
    plan = _plan(collect.top_story_ids(spark, os.path.join(data_dir, "sf0.01")))
    assert "Subquery" in plan and "Join" not in plan


def test_reply_filters_do_not_reparse(spark, data_dir):
    plan = _plan(batch.top_label(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("parseJson") == 1


def test_text_filter_does_not_rerun_extraction(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    once = _plan(collect.finalize_text(spark, root)).count("ArrowEvalPython")
    assert once and _plan(collect.with_text(spark, root)).count("ArrowEvalPython") == once


@pytest.mark.parametrize("report", ["sentiment_report", "run_counts", "sentiment_distribution", "author_summary", "host_engagement",
                                    "host_daily_stance", "daily_articles", "unique_by_url", "daily_label_metrics",
                                    "approx_score_quantiles_by_label"])
def test_article_text_is_not_shuffled(spark, data_dir, report):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(batch, report)(spark, os.path.join(data_dir, "sf0.01"))
        lines = _plan(df).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    sent = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning(id#" in line]
    assert sent and not [x for x in sent if re.search(r"(\[|, | AS )text#\d+[,\]]", x)]


def test_days_do_not_depend_on_the_session_time_zone(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    utc = sorted(map(tuple, batch.daily_metrics(spark, root).collect()))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        elsewhere = sorted(map(tuple, batch.daily_metrics(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == utc
