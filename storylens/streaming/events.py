"""The story-update topic: subscription and message decoding.

Messages are JSON objects ``{"id", "day", "upvotes", "comments"}``. A bad
message is never dropped silently: it keeps its broker coordinates and
gets a ``reject_reason`` (the first failing check), so it can be kept
aside and counted while it changes no total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.functions import json as J
from storylens.functions.text import strict_day
from storylens.operators.observe import observe_counts
from storylens.sources.tables import EVENT_MESSAGE_SCHEMA

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]

# Reject reasons, in the order the checks run.
REJECT_REASONS = ("no_value", "bad_utf8", "bad_json", "no_day", "bad_day",
                  "bad_upvotes", "bad_comments")


def read_event_stream(spark: SparkSession, source: str, topic: str | None = None,
                      fmt: str = "kafka", options: dict | None = None) -> DataFrame:
    """Subscribe to the story-update topic as a streaming DataFrame.

    With ``fmt='kafka'``, ``source`` is the bootstrap server list and the
    subscription starts from the latest offset on first start; after a
    restart the query's checkpoint decides where it resumes. Any other
    ``fmt`` reads files of broker records (``topic, partition, offset,
    timestamp, key, value``) arriving in the folder ``source``, which is
    how stored topic dumps are replayed. Bytes are not decoded here.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("startingOffsets", "latest"))
        if topic is not None:
            reader = reader.option("subscribe", topic)
        for k, v in opts.items():
            reader = reader.option(k, v)
        return reader.load().select(*MESSAGE_COLUMNS)
    reader = spark.readStream.format(fmt).schema(EVENT_MESSAGE_SCHEMA)
    for k, v in opts.items():
        reader = reader.option(k, v)
    stream = reader.load(source)
    if topic is not None:
        stream = stream.filter(F.col("topic") == topic)
    return stream.select(*MESSAGE_COLUMNS)


def parse_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode messages into ``day``, ``upvotes``, ``comments`` or a reason.

    ``upvotes`` and ``comments``: absent is 0, a JSON number is truncated
    toward zero, a string of an optional '-' and ASCII digits is read as
    an integer, anything else rejects. ``day`` must be text of the strict
    form YYYY-MM-DD naming a real date (no trimming). Works on a stream or
    on a stored table of messages alike. ``keep`` names extra message
    columns (for example ``key`` and ``timestamp``) to carry along.
    """
    text = F.col("value").cast("string")
    staged = messages.select(
        "topic", "partition", "offset", "value", *keep,
        F.is_valid_utf8(text).alias("_utf8"))
    staged = staged.select("*", F.when(F.col("_utf8"), J.parse(text)).alias("_v"))
    v = F.col("_v")
    # Each member is taken out once as a variant, its JSON kind computed
    # once, and it is cast only when its kind already fits (a cast that
    # cannot succeed is never attempted).
    members = staged.select(
        "*", J.is_object_text(text, v).alias("_obj"),
        *[J.member(v, m).alias(f"_m_{m}") for m in ("day", "upvotes", "comments")])
    kinds = members.select("*", *[J.kind(F.col(f"_m_{m}")).alias(f"_k_{m}") for m in ("day", "upvotes", "comments")])

    def as_type(m: str, kinds_ok: Column, sql_type: str) -> Column:
        return F.when(kinds_ok, F.try_variant_get(F.col(f"_m_{m}"), "$", sql_type))

    fields = kinds.select(
        "*",
        F.col("_k_day").alias("_day_kind"),
        F.col("_k_upvotes").alias("_up_kind"),
        F.col("_k_comments").alias("_com_kind"),
        as_type("day", F.col("_k_day") == "STRING", "string").alias("_day_text"),
        as_type("upvotes", F.col("_k_upvotes").rlike(J.NUMBER_KIND), "bigint").alias("_up_num"),
        as_type("upvotes", F.col("_k_upvotes") == "STRING", "string").alias("_up_text"),
        as_type("comments", F.col("_k_comments").rlike(J.NUMBER_KIND), "bigint").alias("_com_num"),
        as_type("comments", F.col("_k_comments") == "STRING", "string").alias("_com_text"))
    day = F.when(F.col("_day_kind") == "STRING", F.col("_day_text"))
    upvotes = J.lenient_integer(F.col("_up_kind"), F.col("_up_num"), F.col("_up_text"))
    comments = J.lenient_integer(F.col("_com_kind"), F.col("_com_num"), F.col("_com_text"))
    reason = (F.when(F.col("value").isNull(), F.lit("no_value"))
              .when(~F.col("_utf8"), F.lit("bad_utf8"))
              .when(~F.col("_obj"), F.lit("bad_json"))
              .when(F.col("_day_kind").isNull() | (F.col("_day_kind") == "VOID") | (day == ""), F.lit("no_day"))
              .when(strict_day(day).isNull(), F.lit("bad_day"))
              .when(upvotes.isNull(), F.lit("bad_upvotes"))
              .when(comments.isNull(), F.lit("bad_comments")))
    checked = fields.select("topic", "partition", "offset", *keep, day.alias("_day"),
                            upvotes.alias("_up"), comments.alias("_com"), reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    out = checked.select(
        "topic", "partition", "offset", *keep,
        F.when(ok, F.col("_day")).alias("day"),
        F.when(ok, F.col("_up")).alias("upvotes"),
        F.when(ok, F.col("_com")).alias("comments"),
        "reject_reason")
    return observe_counts(out, "story_update_messages", F.col("reject_reason").isNotNull(), "rejected")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNotNull())


def event_rejects(parsed: DataFrame) -> DataFrame:
    """Number of rejected messages per reject reason."""
    return rejected(parsed).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("messages"))
