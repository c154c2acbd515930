"""Every job with a reference SQL statement returns exactly what the SQL
states, on the regular tables and on the tables with nulls, repeated rows
and repeated keys."""

import os

import pytest

from compare import assert_same, duck
from storylens.plans import annotate, batch, batch_sql, collect, collect_sql, stream, stream_sql

CASES = [
    (batch.read_items, batch_sql.READ_ITEMS),
    (batch.classifiable_stories, batch_sql.CLASSIFIABLE_STORIES),
    (batch.normalize_stories, batch_sql.NORMALIZE_STORIES),
    (batch.score_labels, batch_sql.SCORE_LABELS),
    (batch.top_label, batch_sql.TOP_LABEL),
    (batch.classify_sentiment, batch_sql.CLASSIFY_SENTIMENT),
    (batch.run_counts, batch_sql.RUN_COUNTS),
    (batch.sentiment_distribution, batch_sql.SENTIMENT_DISTRIBUTION),
    (batch.decided_articles, batch_sql.DECIDED_ARTICLES),
    (batch.sentiment_report, batch_sql.SENTIMENT_REPORT),
    (batch.daily_metrics, batch_sql.DAILY_METRICS),
    (batch.daily_label_metrics, batch_sql.DAILY_LABEL_METRICS),
    (batch.daily_articles, batch_sql.DAILY_ARTICLES),
    (batch.stance_cube, batch_sql.STANCE_CUBE),
    (batch.stance_advantage, batch_sql.STANCE_ADVANTAGE),
    (annotate.confidence_curve, batch_sql.CONFIDENCE_CURVE),
    (stream.stance_attention, stream_sql.STANCE_ATTENTION),
    (batch.unique_by_url, batch_sql.UNIQUE_BY_URL),
    (batch.host_engagement, batch_sql.HOST_ENGAGEMENT),
    (batch.author_summary, batch_sql.AUTHOR_SUMMARY),
    (batch.host_daily_stance, batch_sql.HOST_DAILY_STANCE),
    (batch.landing_quality_report, batch_sql.LANDING_QUALITY_REPORT),
    (batch.unscored_articles, batch_sql.UNSCORED_ARTICLES),
    (batch.preview, batch_sql.PREVIEW),
    (batch.stance_terms, batch_sql.STANCE_TERMS),
    (batch.compact_landing, batch_sql.COMPACT_LANDING),
    (batch.serving_audit, batch_sql.SERVING_AUDIT),
    (batch.materialize_views, batch_sql.DAILY_ARTICLES),
    (batch.cells_to_rows, batch_sql.CELLS_TO_ROWS),
    (batch.cells_to_articles, batch_sql.CELLS_TO_ARTICLES),
    (batch.stats_for_day, batch_sql.STATS_FOR_DAY),
    (batch.articles_for_day, batch_sql.ARTICLES_FOR_DAY),
    (batch.publish_daily_metrics, batch_sql.PUBLISH_DAILY_METRICS),
    (batch.publish_articles, batch_sql.PUBLISH_ARTICLES),
    (batch.batch_serving_refresh, batch_sql.PUBLISH_DAILY_METRICS),
    (collect.top_story_ids, collect_sql.TOP_STORY_IDS),
    (collect.fetch_items, collect_sql.FETCH_ITEMS),
    (collect.link_stories, collect_sql.LINK_STORIES),
    (collect.feed_rank_history, collect_sql.FEED_RANK_HISTORY),
    (collect.latest_item_counts, collect_sql.LATEST_ITEM_COUNTS),
    (collect.feed_churn, collect_sql.FEED_CHURN),
    (collect.fetch_failures_by_host, collect_sql.FETCH_FAILURES_BY_HOST),
    (collect.approx_top_hosts, collect_sql.APPROX_TOP_HOSTS),
    (collect.duplicate_story_urls, collect_sql.DUPLICATE_STORY_URLS),
    (collect.comment_tree_sizes, collect_sql.COMMENT_TREE_SIZES),
    (stream.read_event_stream, stream_sql.READ_EVENT_STREAM),
    (stream.parse_events, stream_sql.PARSE_EVENTS),
    (stream.event_rejects, stream_sql.EVENT_REJECTS),
    (stream.running_daily_metrics, stream_sql.RUNNING_DAILY_METRICS),
    (stream.merge_daily_metrics, stream_sql.MERGE_DAILY_METRICS),
    (stream.speed_layer_update, stream_sql.SPEED_LAYER_UPDATE),
    (stream.article_speed_layer, stream_sql.ARTICLE_SPEED_LAYER),
    (stream.live_story_metrics, stream_sql.LIVE_STORY_METRICS),
    (stream.retry_inflation, stream_sql.RETRY_INFLATION),
    (stream.incremental_refresh, stream_sql.INCREMENTAL_REFRESH),
    (stream.stream_story_activity, stream_sql.STREAM_STORY_ACTIVITY),
    (annotate.annotation_consensus, batch_sql.ANNOTATION_CONSENSUS),
    (annotate.scorer_annotation_agreement, batch_sql.SCORER_ANNOTATION_AGREEMENT),
]

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {s: duck(os.path.join(data_dir, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, data_dir, connections, scale, job, sql):
    assert_same(job(spark, os.path.join(data_dir, scale)), connections[scale], sql)


def test_ordered_outputs_are_ordered(spark, data_dir, connections):
    root = os.path.join(data_dir, "sf0.01")
    con = connections["sf0.01"]
    assert_same(batch.daily_metrics(spark, root), con, batch_sql.DAILY_METRICS, ordered=True)
    assert_same(collect.top_story_ids(spark, root), con, collect_sql.TOP_STORY_IDS, ordered=True)
    assert_same(batch.preview(spark, root), con, batch_sql.PREVIEW, ordered=True)


def test_annotation_jobs_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    cons = annotate.annotation_consensus(spark, root)
    assert set(cons.columns) == {"item_id", "consensus_label", "annotators", "agreement"}
    assert annotate.scorer_annotation_agreement(spark, root).count() > 0
