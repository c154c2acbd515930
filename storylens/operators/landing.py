"""From landed files, where a story comes back with every run, to one row per
story."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.functions.text import epoch_timestamp, utc_date
from storylens.sources.landed import parse_item_lines
from storylens.sources.tables import ITEM_COLUMNS


def scrape_time(text: Column) -> Column:
    """Wall-clock time of ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` text, else null."""
    form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
    return F.when(text.rlike(form), text.try_cast("timestamp_ntz"))


def current_stories(items: DataFrame) -> DataFrame:
    """The newest landed version of every id, with ``day``, the UTC date of its
    ``time``, and ``landings``, the number of lines that hold the id.

    The latest ``scraped_at`` wins; one that is missing or not of the form
    ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` comes before all others. Then the highest
    score, the highest comment count and the last place in the files decide.
    All fields come from that one line. Lines without an id are left out.
    """
    age = F.struct(scrape_time(F.col("scraped_at")), "score", "descendants", "file_name", "line_number")
    newest = (items.filter(F.col("valid") & F.col("id").isNotNull()).groupBy("id")
              .agg(F.max_by(F.struct(*[c for c in ITEM_COLUMNS if c != "id"]), age).alias("story"),
                   F.count(F.lit(1)).alias("landings")))
    day = utc_date(epoch_timestamp(F.col("time")))
    return newest.select("id", "story.*", "landings").select(*ITEM_COLUMNS, day.alias("day"), "landings")


def unusable_lines(landed: DataFrame) -> DataFrame:
    """Landed lines that hold no JSON object or no id, as they were written."""
    parsed = parse_item_lines(landed.select("file_name", "line_number", "line", F.col("line").alias("written")))
    return (parsed.filter(~F.col("valid") | F.col("id").isNull())
            .select("file_name", "line_number", F.col("written").alias("line")))
