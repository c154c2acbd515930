"""Engagement and stance reports over classified stories.

Every report is one grouped aggregation with partial (map-side)
aggregation before the shuffle, so a hot label, day, host or author costs
no more than a cold one. Means skip nulls and are null when every value
is null; counts count repeated stories each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylens.functions.numbers import exact_sum
from storylens.functions.text import has_visible_char, is_blank, url_host, utc_date

DECIDED_LABELS = ("optimistic", "pessimistic")


def decided_articles(classified: DataFrame) -> DataFrame:
    """Classified stories labelled 'optimistic' or 'pessimistic'."""
    return classified.filter(F.col("sentiment_label").isin(*DECIDED_LABELS))


def sentiment_report(classified: DataFrame) -> DataFrame:
    """Per decided label: article count, mean confidence, mean upvotes,
    mean comments and total upvotes."""
    return (decided_articles(classified)
            .groupBy("sentiment_label")
            .agg(F.count(F.lit(1)).alias("article_count"),
                 F.avg("sentiment_score").alias("avg_confidence"),
                 F.avg("score").alias("avg_hn_score"),
                 F.avg("descendants").alias("avg_comments"),
                 exact_sum("score").try_cast("bigint").alias("total_hn_score")))


def sentiment_distribution(classified: DataFrame) -> DataFrame:
    """Per label, 'error' and 'unknown' included: count, mean confidence,
    mean upvotes."""
    return (classified.groupBy("sentiment_label")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.avg("sentiment_score").alias("avg_confidence"),
                 F.avg("score").alias("avg_hn_score")))


def stance_terms(articles: DataFrame) -> DataFrame:
    """Per word, the optimistic and the pessimistic articles that use it, and
    how strongly it marks optimism.

    ``articles`` holds ``sentiment_label`` and ``words``, the distinct words of
    each article. ``odds_ratio`` compares the odds of an optimistic article to
    use the word with those of a pessimistic one, each count raised by a half;
    above 1 the word marks optimism.
    """
    def counts() -> list[Column]:
        return [F.count_if(F.col("sentiment_label") == label).alias(label) for label in DECIDED_LABELS]

    decided = decided_articles(articles)
    total = decided.agg(F.struct(*counts())).scalar()
    o, p = (F.col(label) for label in DECIDED_LABELS)
    without_o, without_p = (total.getField(label) - F.col(label) for label in DECIDED_LABELS)
    odds = ((o + 0.5) * (without_p + 0.5)) / ((p + 0.5) * (without_o + 0.5))
    return (decided.select("sentiment_label", F.explode("words").alias("word"))
            .groupBy("word").agg(*counts())
            .select("word", *DECIDED_LABELS, odds.alias("odds_ratio")))


def with_day(classified: DataFrame) -> DataFrame:
    """Dated rows with ``day``, the UTC calendar date of ``date_published``."""
    return (classified.filter(F.col("date_published").isNotNull())
            .withColumn("day", utc_date(F.col("date_published"))))


def daily_metrics(classified: DataFrame, ordered: bool = True) -> DataFrame:
    """Per publication day: article count, mean upvotes, mean comments,
    newest day first. Every label counts; undated rows are dropped."""
    out = (with_day(classified).groupBy("day")
           .agg(F.count(F.lit(1)).alias("article_count"),
                F.avg("score").alias("avg_upvotes"),
                F.avg("descendants").alias("avg_comments")))
    return out.orderBy(F.desc("day")) if ordered else out


def daily_label_metrics(classified: DataFrame) -> DataFrame:
    """Per publication day and label: count, mean confidence, upvotes and
    comments."""
    return (with_day(classified).groupBy("day", "sentiment_label")
            .agg(F.count(F.lit(1)).alias("article_count"),
                 F.avg("sentiment_score").alias("avg_confidence"),
                 F.avg("score").alias("avg_upvotes"),
                 F.avg("descendants").alias("avg_comments")))


def _label_count(label: str):
    return F.count_if(F.col("sentiment_label") == label).cast("bigint")


def host_engagement(classified: DataFrame) -> DataFrame:
    """Per linked web host: articles, stance split, mean upvotes and
    comments. Host case does not matter; scheme, path and query do not
    split a host."""
    return (classified.select(url_host(F.col("url")).alias("host"), "sentiment_label", "score", "descendants")
            .filter(F.col("host").isNotNull())
            .groupBy("host")
            .agg(F.count(F.lit(1)).alias("articles"),
                 _label_count("optimistic").alias("optimistic"),
                 _label_count("pessimistic").alias("pessimistic"),
                 F.avg("score").alias("avg_upvotes"),
                 F.avg("descendants").alias("avg_comments")))


def author_summary(classified: DataFrame) -> DataFrame:
    """Per author (exact text): articles, stance split, total upvotes."""
    return (classified.filter(F.col("author").isNotNull())
            .groupBy("author")
            .agg(F.count(F.lit(1)).alias("articles"),
                 _label_count("optimistic").alias("optimistic"),
                 _label_count("pessimistic").alias("pessimistic"),
                 F.coalesce(exact_sum("score"), F.lit(0)).try_cast("bigint").alias("total_upvotes")))


def landing_quality_report(items: DataFrame, min_chars: int = 100) -> DataFrame:
    """Per landed file: lines, malformed lines, scrape errors, blank texts
    and classifiable stories. Malformed lines are reported, never dropped.

    ``items`` is the output of ``read_items`` (with ``file_name`` and
    ``valid``).
    """
    eligible = (F.col("type") == "story") & (F.length("text") > min_chars)
    return (items.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(~F.col("valid")).cast("bigint").alias("malformed"),
                 F.count_if(F.col("scrape_error").isNotNull()).cast("bigint").alias("scrape_errors"),
                 F.count_if(F.col("valid") & is_blank(F.col("text"))).cast("bigint").alias("blank_text"),
                 F.count_if(F.coalesce(eligible, F.lit(False))).cast("bigint").alias("eligible")))


def run_counts(labelled_lines: DataFrame) -> DataFrame:
    """One row: lines landed, malformed, eligible, classified and decided.

    ``labelled_lines`` holds every landed line with ``valid``, ``eligible``
    and the ``sentiment_label`` of eligible lines (null otherwise), so the
    five counts come from a single pass.
    """
    return labelled_lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).cast("bigint").alias("malformed"),
        F.count_if(F.col("eligible")).cast("bigint").alias("eligible"),
        F.count_if(F.col("eligible") & F.col("sentiment_label").isNotNull()).cast("bigint").alias("classified"),
        F.count_if(F.col("eligible") & F.col("sentiment_label").isin(*DECIDED_LABELS)).cast("bigint").alias("decided"),
    )


def unscored_articles(stories: DataFrame, latest: DataFrame) -> DataFrame:
    """Classifiable stories with a visible character and no good reply.

    ``latest`` is ``latest_replies`` with a parsed ``error`` column (null
    for a good reply). Reason: 'no_reply', 'failed' (no status or not 2xx)
    or 'bad_body'. One row per distinct id.
    """
    ids = stories.filter(has_visible_char(F.col("text"))).select("id").distinct()
    joined = ids.join(latest, ids.id == latest.item_id, "left")
    reason = (F.when(F.col("item_id").isNull(), F.lit("no_reply"))
              .when(F.col("http_status").isNull() | (F.col("http_status") < 200) | (F.col("http_status") > 299),
                    F.lit("failed"))
              .when(F.col("error").isNotNull(), F.lit("bad_body")))
    return joined.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def score_quantiles_by_label(classified: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of upvotes per decided label.

    ``percentile_approx`` keeps a bounded sketch per label and task (merge
    before shuffle), with rank error about ``1 / accuracy`` of the rows.
    """
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (decided_articles(classified).filter(F.col("score").isNotNull())
            .groupBy("sentiment_label").agg(q.alias("q"))
            .select("sentiment_label",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def host_daily_stance(classified: DataFrame) -> DataFrame:
    """Per linked host and UTC publication day: articles, stance split and
    mean confidence of the decided ones, to follow a host's coverage over
    time."""
    decided = F.col("sentiment_label").isin(*DECIDED_LABELS)
    return (with_day(classified)
            .select(url_host(F.col("url")).alias("host"), "day", "sentiment_label", "sentiment_score")
            .filter(F.col("host").isNotNull())
            .groupBy("host", "day")
            .agg(F.count(F.lit(1)).alias("articles"),
                 _label_count("optimistic").alias("optimistic"),
                 _label_count("pessimistic").alias("pessimistic"),
                 F.avg(F.when(decided, F.col("sentiment_score"))).alias("avg_decided_confidence")))


def stance_cube(classified: DataFrame) -> DataFrame:
    """Article counts and means by day, host and label, with every subtotal.

    ``level`` names the dimensions of a row, such as ``day+sentiment_label``, or
    ``total``; it tells a subtotal from an article without a date or host. The
    articles are summed up once by all three, and only these sums are grouped
    again, so the eight groupings cost little more than one.
    """
    dims = ["day", "host", "sentiment_label"]
    rows = classified.select(utc_date(F.col("date_published")).alias("day"), url_host(F.col("url")).alias("host"), "sentiment_label",
                             "sentiment_score", "score", "descendants")
    finest = rows.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("articles"), F.sum("sentiment_score").alias("confidence"), F.count("sentiment_score").alias("scored"),
        exact_sum("score").alias("upvotes"), F.count("score").alias("rated"), exact_sum("descendants").alias("comments"),
        F.count("descendants").alias("discussed"))
    mean = lambda total, count: F.try_divide(F.sum(total).cast("double"), F.sum(count).cast("double"))
    level = F.concat_ws("+", *[F.when(F.grouping(dim) == 0, F.lit(dim)) for dim in dims])
    return finest.cube(*dims).agg(
        F.when(level == "", "total").otherwise(level).alias("level"), F.sum("articles").alias("article_count"),
        mean("confidence", "scored").alias("avg_confidence"), mean("upvotes", "rated").alias("avg_upvotes"),
        mean("comments", "discussed").alias("avg_comments")).select(
        "level", *dims, "article_count", "avg_confidence", "avg_upvotes", "avg_comments")


def stance_advantage(classified: DataFrame) -> DataFrame:
    """How often an optimistic article beats a pessimistic one, by ``measure``
    (upvotes or comments) and ``scope`` (all pairs, or those of one day).

    ``advantage`` counts a tie as half a win; 0.5 means no difference. No pairs
    are formed: articles are counted by value, and every count of optimistic
    ones meets the running count of pessimistic ones below it.
    """
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(column).alias("value"))
                         for name, column in (("upvotes", "score"), ("comments", "descendants"))])
    rows = (decided_articles(classified)
            .select(utc_date(F.col("date_published")).alias("date"), (F.col("sentiment_label") == "optimistic").alias("hopeful"), F.explode(measures).alias("m"))
            .select("hopeful", "m.*", "date", F.explode(F.array(F.lit("all"), F.lit("same_day"))).alias("scope"))
            .filter(F.col("value").isNotNull() & ((F.col("scope") == "all") | F.col("date").isNotNull())))
    counts = (rows.groupBy("measure", "scope", F.when(F.col("scope") == "same_day", F.col("date")).alias("day"), "value")
              .agg(F.count_if("hopeful").cast("decimal(19,0)").alias("o"), F.count_if(~F.col("hopeful")).cast("decimal(19,0)").alias("p")))
    lower = Window.partitionBy("measure", "scope", "day").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    days = (counts.withColumn("below", F.coalesce(F.sum("p").over(lower), F.lit(0)).cast("decimal(19,0)"))
            .groupBy("measure", "scope", "day")
            .agg((F.sum("o").cast("decimal(19,0)") * F.sum("p").cast("decimal(19,0)")).alias("pairs"),
                 F.sum(F.col("o") * F.col("below")).alias("wins"), F.sum(F.col("o") * F.col("p")).alias("ties")))
    total = days.groupBy("measure", "scope").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("pairs", "wins", "ties")]).filter("pairs > 0")
    return total.select("measure", "scope", "pairs", F.col("wins").alias("optimistic_wins"), "ties",
                        ((F.col("wins") + F.col("ties") / 2) / F.col("pairs")).alias("advantage"))
