"""Batch jobs over a folder of the workload's stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``landed_articles.parquet``, ``scorer_replies.parquet``, ...) and returns
the job's result as a DataFrame. The chain is:

landed lines -> typed items -> classifiable stories -> nine-column
stories -> latest scorer reply per story -> stance label -> reports,
serving views, keyed snapshots.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storylens.functions.text import distinct_words, validate_day
from storylens.operators import audit as A
from storylens.operators import classify as C
from storylens.operators import landing as L
from storylens.operators import reports as R
from storylens.operators import serving as S
from storylens.operators import stories as P
from storylens.sources import cells as X
from storylens.sources import store as ST
from storylens.sources.landed import read_items as parse_landed
from storylens.sources.tables import load
from storylens.sources.workspace import new_folder, stored

log = logging.getLogger(__name__)

# The version stamped on exported cells (2026-01-01T00:00:00Z in epoch ms).
EXPORT_VERSION = 1767225600000


# ------------------------------------------------------------- the chain

def read_items(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines with typed item fields; malformed lines flagged."""
    return parse_landed(load(spark, root, "landed_articles"))


def classifiable(spark: SparkSession, root: str) -> DataFrame:
    """Landed stories with text long enough to classify."""
    return P.classifiable_stories(read_items(spark, root))


def stories(spark: SparkSession, root: str) -> DataFrame:
    """Classifiable stories in the nine-column story shape."""
    return P.normalize_stories(classifiable(spark, root))


classifiable_stories = classifiable
normalize_stories = stories


def replies(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "scorer_replies").select("item_id", "requested_at", "http_status", "body")


def classified(spark: SparkSession, root: str) -> DataFrame:
    """Stance of every classifiable landed story from the stored replies."""
    return C.classify_sentiment(stories(spark, root), replies(spark, root))


def score_labels(spark: SparkSession, root: str) -> DataFrame:
    return C.score_labels(stories(spark, root))


def score_labels_remote(spark: SparkSession, root: str) -> DataFrame:
    return C.score_labels_remote(stories(spark, root), replies(spark, root))


def top_label(spark: SparkSession, root: str) -> DataFrame:
    return C.top_label(replies(spark, root))


def classify_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Classify, save the classified table, log the run counts and the
    label distribution, and return the saved table.

    The line and malformed-line counts are observed while the landed lines
    are parsed for classification, and the other counts come from the saved
    table, so the landed data is read once.
    """
    lines = Observation("landed_lines")
    stories = P.normalize_stories(P.classifiable_stories(parse_landed(load(spark, root, "landed_articles"), lines)))
    saved = ST.save_classified(C.classify_sentiment(stories, replies(spark, root)))
    dist = {r.sentiment_label: r.asDict() for r in R.sentiment_distribution(saved).collect()}
    seen = lines.get
    counts = {"lines": seen.get("rows"), "malformed": seen.get("malformed"),
              "eligible": sum(d["count"] for d in dist.values()),
              "classified": sum(d["count"] for d in dist.values()),
              "decided": sum(d["count"] for k, d in dist.items() if k in R.DECIDED_LABELS)}
    log.info("run counts: %s", counts)
    for row in dist.values():
        log.info("label distribution: %s", row)
    return saved


def save_classified(spark: SparkSession, root: str) -> DataFrame:
    return ST.save_classified(classified(spark, root))


def labelled_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with ``valid``, ``eligible`` and, for eligible
    lines, the stance label (one pass over the lines)."""
    items = read_items(spark, root)
    eligible = F.coalesce((F.col("type") == "story") & (F.length("text") > 100), F.lit(False))
    # lines that need no reply get keys of their own, so they don't meet in one task
    key = F.when(eligible, F.col("id")).otherwise(-1 - F.monotonically_increasing_id())
    lines = items.select(key.alias("id"), C.is_blank(F.col("text")).alias("blank"), "valid", eligible.alias("eligible"))
    rs = C.stored_reply_scores(replies(spark, root))
    joined = lines.join(rs, lines.id == rs.item_id, "left")
    label, _ = C.stance_by(F.col("blank"), F.col("labels"), F.col("scores"))
    return joined.select("valid", "eligible", F.when(F.col("eligible"), label).alias("sentiment_label"))


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.run_counts(labelled_lines(spark, root))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.sentiment_distribution(classified(spark, root))


def decided_articles(spark: SparkSession, root: str) -> DataFrame:
    return R.decided_articles(classified(spark, root))


def sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: per decided label, count, mean confidence, mean
    upvotes, mean comments and total upvotes."""
    return R.sentiment_report(classified(spark, root))


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_metrics(classified(spark, root))


def daily_label_metrics(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_label_metrics(classified(spark, root))


def daily_articles(spark: SparkSession, root: str) -> DataFrame:
    return S.daily_articles(classified(spark, root))


def unique_by_url(spark: SparkSession, root: str) -> DataFrame:
    return S.unique_by_url(S.daily_articles(classified(spark, root), ordered=False))


def host_engagement(spark: SparkSession, root: str) -> DataFrame:
    return R.host_engagement(classified(spark, root))


def stance_cube(spark: SparkSession, root: str) -> DataFrame:
    return R.stance_cube(classified(spark, root))


def stance_advantage(spark: SparkSession, root: str) -> DataFrame:
    return R.stance_advantage(classified(spark, root))


def host_daily_stance(spark: SparkSession, root: str) -> DataFrame:
    return R.host_daily_stance(classified(spark, root))


def author_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.author_summary(classified(spark, root))


def landing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return R.landing_quality_report(read_items(spark, root))


def unscored_articles(spark: SparkSession, root: str) -> DataFrame:
    latest = C.with_reply_fields(C.latest_replies(replies(spark, root))).select("item_id", "http_status", "error")
    return R.unscored_articles(stories(spark, root), latest)


def stance_terms(spark: SparkSession, root: str) -> DataFrame:
    """The words that tell optimistic from pessimistic articles."""
    # the join with the replies carries each article's distinct words, not its text
    texts = stories(spark, root).select("id", C.is_blank(F.col("text")).alias("blank"),
                                        distinct_words(F.col("text")).alias("words"))
    scored = texts.join(C.stored_reply_scores(replies(spark, root)), F.col("id") == F.col("item_id"), "left")
    label, _ = C.stance_by(F.col("blank"), F.col("labels"), F.col("scores"))
    return R.stance_terms(stored(scored.select(label.alias("sentiment_label"), "words"), "stance-words"))


def compact_landing(spark: SparkSession, root: str) -> DataFrame:
    """Replace the table of current stories, stored by publication day, and the
    table of landed lines that hold no story; return the stories."""
    ST.save_table(L.unusable_lines(load(spark, root, "landed_articles")), "unusable_lines")
    current = L.current_stories(read_items(spark, root))
    return ST.save_table(current, "current_stories", partition_by=["day"]).select(*current.columns)


def approx_score_quantiles_by_label(spark: SparkSession, root: str) -> DataFrame:
    return R.score_quantiles_by_label(classified(spark, root))


def preview(spark: SparkSession, root: str) -> DataFrame:
    return S.preview(R.daily_metrics(classified(spark, root), ordered=False), 20, [F.desc("day")])


def materialize_views(spark: SparkSession, root: str) -> DataFrame:
    # saved first, so that the two views don't classify everything twice
    saved = ST.save_classified(classified(spark, root), name="classified_without_text", keep_text=False)
    return ST.materialize_views(saved)


# ---------------------------------------------------------------- serving

def published_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-day metrics as published, decoded from the exported cells."""
    return X.cells_to_rows(load(spark, root, "metric_cells"))


def published_articles(spark: SparkSession, root: str, day=None) -> DataFrame:
    return X.cells_to_articles(load(spark, root, "article_cells"), day=day)


def cells_to_rows(spark: SparkSession, root: str) -> DataFrame:
    return published_metrics(spark, root)


def cells_to_articles(spark: SparkSession, root: str) -> DataFrame:
    return published_articles(spark, root)


def rows_to_cells(spark: SparkSession, root: str) -> DataFrame:
    daily = R.daily_metrics(classified(spark, root), ordered=False)
    return X.rows_to_cells(daily, "day", "metrics", EXPORT_VERSION, binary_cols=["article_count"],
                           key_format=F.date_format("day", "yyyy-MM-dd"))


# The example day of the lookups.
LOOKUP_DAY = "2025-11-20"


def stats_for_day(spark: SparkSession, root: str, day: str = LOOKUP_DAY) -> DataFrame:
    validate_day(day)
    return S.stats_for_day(published_metrics(spark, root), day)


def articles_for_day(spark: SparkSession, root: str, day: str = LOOKUP_DAY) -> DataFrame:
    d = validate_day(day)
    return S.articles_for_day(published_articles(spark, root, day=d), d).select(
        "row_key", "url", "day", "author", "title", "upvotes", "sentiment_label", "classification_confidence")


def publish_daily_metrics(spark: SparkSession, root: str, store: str | None = None,
                          mode: str = "upsert") -> DataFrame:
    """Upsert the per-day metrics, keyed by day text, into a snapshot store
    first filled from the published cells."""
    store = store or new_folder(spark, "daily-metrics-store")
    new = ST.day_text(R.daily_metrics(classified(spark, root), ordered=False))
    seed = ST.day_text(published_metrics(spark, root))
    return ST.publish(new, store, "day", mode=mode, seed=seed)


def published_article_rows(df: DataFrame) -> DataFrame:
    """Articles in the columns and types of the published store."""
    return df.select("url", F.date_format("day", "yyyy-MM-dd").alias("day"), "author", "title",
                     F.col("upvotes").cast("bigint").alias("upvotes"), "sentiment_label",
                     F.col("classification_confidence").cast("double").alias("classification_confidence"))


def publish_articles(spark: SparkSession, root: str, store: str | None = None,
                     mode: str = "upsert") -> DataFrame:
    """Upsert the unique-by-URL articles, keyed by URL, into a snapshot
    store first filled from the published cells."""
    store = store or new_folder(spark, "articles-store")
    new = published_article_rows(S.unique_by_url(S.daily_articles(classified(spark, root), ordered=False)))
    seed = published_article_rows(S.unique_by_url(published_articles(spark, root)))
    return ST.publish(new, store, "url", mode=mode, seed=seed)


def batch_serving_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Whole batch job: classify, save the classified table, store both
    views, publish metrics by day and articles by URL, and export both
    published tables as cells. Returns the published per-day metrics.

    The classified table is written once and every later step reads it,
    so the scorer replies are joined once per run.
    """
    folder = folder or new_folder(spark, "serving")
    saved = ST.save_classified(classified(spark, root))
    ST.materialize_views(saved)
    metrics_seed = ST.day_text(published_metrics(spark, root))
    metrics = ST.publish(ST.day_text(R.daily_metrics(saved, ordered=False)),
                         f"{folder}/daily_metrics", "day", seed=metrics_seed)
    articles_seed = published_article_rows(S.unique_by_url(published_articles(spark, root)))
    articles = ST.publish(published_article_rows(S.unique_by_url(S.daily_articles(saved, ordered=False))),
                          f"{folder}/articles", "url", seed=articles_seed)
    (X.rows_to_cells(metrics, "day", "metrics", EXPORT_VERSION, binary_cols=["article_count"])
     .write.mode("overwrite").parquet(f"{folder}/metric_cells"))
    (X.rows_to_cells(articles, "url", "metrics", EXPORT_VERSION, binary_cols=["upvotes"])
     .write.mode("overwrite").parquet(f"{folder}/article_cells"))
    return metrics


def serving_audit(spark: SparkSession, root: str) -> DataFrame:
    """Published days and articles that are missing, orphaned or different
    from what the classified stories give; nothing published is changed."""
    # saved first, so that the two stores don't classify everything twice
    saved = ST.save_classified(classified(spark, root), name="classified_without_text", keep_text=False)
    by_day = F.date_format("day", "yyyy-MM-dd").alias("row_key")
    counts = ["article_count", "avg_upvotes", "avg_comments"]
    days = A.disagreements(R.daily_metrics(saved, ordered=False).select(by_day, *counts),
                           published_metrics(spark, root).select(by_day, *counts))
    expected = S.unique_by_url(S.daily_articles(saved, ordered=False)).withColumn("row_key", F.col("url"))
    articles = A.disagreements(expected, published_articles(spark, root))
    return (days.select(F.lit("metrics").alias("store"), "*")
            .unionByName(articles.select(F.lit("articles").alias("store"), "*")))


# The jobs this module offers, by name.
JOBS = (
    "read_items",
    "classifiable_stories",
    "normalize_stories",
    "score_labels",
    "score_labels_remote",
    "top_label",
    "classify_sentiment",
    "save_classified",
    "run_counts",
    "sentiment_distribution",
    "decided_articles",
    "sentiment_report",
    "daily_metrics",
    "daily_label_metrics",
    "daily_articles",
    "unique_by_url",
    "host_engagement",
    "host_daily_stance",
    "stance_cube",
    "stance_advantage",
    "author_summary",
    "landing_quality_report",
    "unscored_articles",
    "approx_score_quantiles_by_label",
    "stance_terms",
    "compact_landing",
    "preview",
    "materialize_views",
    "cells_to_rows",
    "cells_to_articles",
    "rows_to_cells",
    "stats_for_day",
    "articles_for_day",
    "publish_daily_metrics",
    "publish_articles",
    "batch_serving_refresh",
    "serving_audit",
)
