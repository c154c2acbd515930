"""The classified table and both published stores, kept current as files land.

Every micro-batch takes only lines that are new, classifies them and corrects
what they change: the sums of their days, and the winning article of their
URLs. After each batch the stores equal a full rebuild over all lines so far.
Everything is written under the number of its batch, so a batch that is
repeated after a failure replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storylens.functions.numbers import exact_sum
from storylens.operators.classify import classify_sentiment
from storylens.operators.reports import with_day
from storylens.operators.serving import daily_articles, unique_by_url
from storylens.operators.stories import classifiable_stories, normalize_stories
from storylens.sources import store as ST
from storylens.sources.landed import parse_item_lines

SUMS = ["articles", "upvotes", "rated", "comments", "discussed"]


def _day_sums(classified: DataFrame) -> DataFrame:
    """Per day of publication, what its means are made of."""
    return with_day(classified).groupBy(F.date_format("day", "yyyy-MM-dd").alias("day")).agg(
        F.count(F.lit(1)).alias("articles"), exact_sum("score").alias("upvotes"), F.count("score").alias("rated"),
        exact_sum("descendants").alias("comments"), F.count("descendants").alias("discussed"))


def _day_metrics(sums: DataFrame) -> DataFrame:
    mean = lambda total, count: F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))
    return sums.select("day", F.col("articles").cast("bigint").alias("article_count"), mean("upvotes", "rated").alias("avg_upvotes"),
                       mean("comments", "discussed").alias("avg_comments"))


def write_refresh(lines: DataFrame, replies: DataFrame, metrics: DataFrame, articles: DataFrame, folder: str,
                  available_now: bool = False) -> StreamingQuery:
    """Keep the stores in ``folder`` current from a stream of landed lines.

    ``lines`` has ``file_name, line_number, line``; a line delivered again
    counts once. ``metrics`` and ``articles`` are the rows published before the
    first run, keyed by ``day`` text and ``url``. In ``folder``:

    * ``items``: the typed lines of each batch; ``malformed``: those set aside;
    * ``classified``: the classified stories;
    * ``sums`` and ``metrics``: snapshots of the days' sums and published metrics;
    * ``articles``: changes of the published articles (see ``published_articles``).
    """
    def refresh(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession

        def written(df: DataFrame, name: str) -> DataFrame:
            ST.write_changes(df, f"{folder}/{name}", number)
            return spark.read.schema(df.schema).parquet(f"{folder}/{name}/batch={number}")

        items = written(parse_item_lines(batch.withColumn("written", F.col("line"))), "items")
        written(items.filter("not valid").select("file_name", "line_number", F.col("written").alias("line")), "malformed")
        new = written(classify_sentiment(normalize_stories(classifiable_stories(items)), replies), "classified")

        before = ST.latest_snapshot_id(spark, f"{folder}/sums", below=number)
        sums = _day_sums(new)
        if before is not None:
            sums = sums.unionByName(ST.read_snapshot(spark, f"{folder}/sums", before))
        sums = sums.groupBy("day").agg(*[F.sum(name).cast("decimal(38,0)").alias(name) for name in SUMS])
        ST.write_snapshot(ST.upsert(metrics, _day_metrics(ST.write_snapshot(sums, f"{folder}/sums", number)), "day"), f"{folder}/metrics", number)

        if before is None:
            ST.write_changes(articles.withColumn("landed", F.lit(False)), f"{folder}/articles", -1)
        won = unique_by_url(daily_articles(new, ordered=False))
        known = ST.read_changes(spark, f"{folder}/articles", "url", below=number).filter("landed").join(won.select("url"), "url", "left_semi")
        both = won.unionByName(known.select(*[F.col(c).cast(kind).alias(c) for c, kind in won.dtypes]))
        ST.write_changes(unique_by_url(both).withColumn("day", F.date_format("day", "yyyy-MM-dd")).withColumn("landed", F.lit(True)),
                         f"{folder}/articles", number)

    writer = (lines.dropDuplicates(["file_name", "line_number"]).writeStream.outputMode("append")
              .option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(refresh))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def published_articles(spark: SparkSession, folder: str) -> DataFrame | None:
    """The published articles of ``folder``, one row per URL."""
    found = ST.read_changes(spark, f"{folder}/articles", "url")
    return None if found is None else found.drop("landed")
