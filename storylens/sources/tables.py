"""Schemas of the workload's stored tables and how to load them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Fields of an item record as the collector lands it (13 fields).
ITEM_FIELDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("by", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("descendants", T.LongType()),
    T.StructField("kids", T.ArrayType(T.LongType())),
    T.StructField("text", T.StringType()),
    T.StructField("text_length", T.LongType()),
    T.StructField("scraped_at", T.StringType()),
    T.StructField("scrape_error", T.StringType()),
])

ITEM_COLUMNS = [f.name for f in ITEM_FIELDS.fields]

# The nine-column story shape the classifier works on.
STORY_COLUMNS = ["id", "author", "date_published", "title", "url", "text",
                 "score", "descendants", "kids"]

CLASSIFIED_COLUMNS = STORY_COLUMNS + ["sentiment_label", "sentiment_score"]

DAILY_METRICS_COLUMNS = ["day", "article_count", "avg_upvotes", "avg_comments"]

DAILY_ARTICLE_COLUMNS = ["day", "author", "title", "upvotes", "sentiment_label",
                         "classification_confidence", "url"]

EVENT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TABLES = ("feed_snapshots", "story_items", "web_pages", "landed_articles",
          "scorer_replies", "event_messages", "metric_cells", "article_cells",
          "stance_annotations")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the workload from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is a folder of files rather than one file."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isDirectory()


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (JSON parsing, HTML extraction) at least
    one partition per core.

    When a scan yields fewer partitions than the session has cores (a few
    large files), rows are redistributed round-robin, which costs a small
    shuffle and lets every core parse. A scan with at least as many
    partitions as cores, as on a cluster reading many files, is returned
    unchanged, so no shuffle is added where the input already spreads.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if parts < cores else df
