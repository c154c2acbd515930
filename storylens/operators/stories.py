"""Row filters and the story projection of the batch chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.functions.text import epoch_timestamp
from storylens.sources.tables import ITEM_COLUMNS, STORY_COLUMNS


def link_stories(items: DataFrame) -> DataFrame:
    """Item records that are stories with a link (type exactly 'story', url
    non-null and not empty; a url of blanks is kept)."""
    return items.filter((F.col("type") == "story") & (F.col("url") != ""))


def with_text(df: DataFrame) -> DataFrame:
    """Rows whose text has at least one character (white space counts)."""
    return df.filter(F.length("text") > 0)


def classifiable_stories(items: DataFrame, min_chars: int = 100) -> DataFrame:
    """Landed stories whose text is strictly longer than ``min_chars``
    code points. There is no url check; malformed lines (all fields null)
    drop out; repeated stories stay."""
    return (items
            .filter((F.col("type") == "story") & (F.length("text") > min_chars))
            .select(*ITEM_COLUMNS))


def normalize_stories(items: DataFrame) -> DataFrame:
    """The nine-column story shape: ``by`` becomes ``author``, epoch-second
    ``time`` becomes timestamp ``date_published`` (null where it names no
    date), a null ``kids`` becomes the empty array."""
    return items.select(
        "id",
        F.col("by").alias("author"),
        epoch_timestamp(F.col("time")).alias("date_published"),
        "title", "url", "text", "score", "descendants",
        F.coalesce("kids", F.array().cast("array<bigint>")).alias("kids"),
    ).select(*STORY_COLUMNS)
