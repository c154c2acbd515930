"""Export and import of keyed tables as key-value cells.

A cell is ``(row_key, column, version, value)`` with ``column`` written
``family:name`` and ``value`` as bytes. Counts are stored as 8-byte signed
big-endian integers, everything else as UTF-8 text. Decoding keeps, per
row key and name, the cell of the most preferred column spelling and,
among those, the greatest version; it runs as one grouped ``max_by``
aggregation, so a row key with many versions is reduced before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.functions.binary import (count_from_bytes, double_from_bytes, double_to_bytes,
                                        long_to_bytes, utf8)
from storylens.functions.text import strict_day

METRIC_NAMES = ("article_count", "avg_upvotes", "avg_comments")
# Column spellings tried for each metric name, most preferred first.
METRIC_FAMILIES = ("", "metrics:", "stats:", "daily:")

ARTICLE_NAMES = ("day", "author", "title", "upvotes", "sentiment_label",
                 "classification_confidence", "url")
ARTICLE_FAMILIES = ("", "metrics:")


def rows_to_cells(df: DataFrame, key: str, family: str, version: int,
                  binary_cols: Sequence[str] = (), key_format: Column | None = None) -> DataFrame:
    """One cell per row and non-null value.

    ``binary_cols`` are written as 8-byte big-endian longs; other columns
    as UTF-8 text (doubles as text that reads back as the same double).
    Null values make no cell.
    """
    k = key_format if key_format is not None else F.col(key).cast("string")
    value_cols = [c for c in df.columns if c != key]
    dtypes = dict(df.dtypes)

    def enc(c: str) -> Column:
        if c in binary_cols:
            return long_to_bytes(F.col(c))
        if dtypes[c] in ("double", "float"):
            return double_to_bytes(F.col(c))
        return F.encode(F.col(c).cast("string"), "UTF-8")

    cells = F.array(*[F.struct(F.lit(f"{family}:{c}").alias("column"), enc(c).alias("value"))
                      for c in value_cols])
    return (df.select(k.alias("row_key"), F.inline(cells))
            .filter(F.col("value").isNotNull())
            .select("row_key", "column", F.lit(version).cast("bigint").alias("version"), "value"))


def _newest(cells: DataFrame, names: Sequence[str], families: Sequence[str]) -> DataFrame:
    """Per row key, the raw value of each name: preferred spelling first,
    then greatest version."""
    spellings = {f"{fam}{n}": (n, len(families) - i) for n in names for i, fam in enumerate(families)}
    name_of = F.create_map(*[F.lit(x) for s, (n, _) in spellings.items() for x in (s, n)])
    rank_of = F.create_map(*[F.lit(x) for s, (_, r) in spellings.items() for x in (s, r)])
    tagged = (cells
              .filter(F.col("column").isin(*spellings))
              .select("row_key", F.element_at(name_of, F.col("column")).alias("name"),
                      F.struct(F.element_at(rank_of, F.col("column")).alias("rank"),
                               F.col("version"), F.col("value")).alias("order"),
                      "value"))
    aggs = [F.max_by(F.col("value"), F.when(F.col("name") == n, F.col("order"))).alias(n) for n in names]
    return tagged.groupBy("row_key").agg(*aggs)


def _usable(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("row_key").isNotNull() & (F.col("row_key") != "")
                        & F.col("column").isNotNull()
                        & F.col("value").isNotNull() & (F.octet_length("value") > 0))


def cells_to_rows(cells: DataFrame, names: Sequence[str] = METRIC_NAMES,
                  families: Sequence[str] = METRIC_FAMILIES) -> DataFrame:
    """Typed per-day metric rows rebuilt from the newest cells.

    One row per row key that holds a usable cell of the metric names and
    is a valid ``YYYY-MM-DD`` date; a missing name gives null. An all-digit
    count is decimal text, else 8 bytes are a big-endian long, else null.
    """
    raw = _newest(_usable(cells), names, families)
    return (raw.select(strict_day(F.col("row_key")).alias("day"),
                       count_from_bytes(F.col("article_count")).alias("article_count"),
                       double_from_bytes(F.col("avg_upvotes")).alias("avg_upvotes"),
                       double_from_bytes(F.col("avg_comments")).alias("avg_comments"))
            .filter(F.col("day").isNotNull()))


def cells_to_articles(cells: DataFrame, day=None) -> DataFrame:
    """Typed published article rows rebuilt from the newest cells by URL.

    Text is UTF-8 (invalid gives null), ``upvotes`` an all-digit text or an
    8-byte long, ``day`` a valid ``YYYY-MM-DD`` date, and a missing or
    empty ``url`` falls back to the row key. With ``day`` given, only row
    keys whose newest day cell names that day are decoded: the day cells
    are reduced first and the other cells semi-joined to them.
    """
    usable = cells.filter((F.col("row_key") != "") & (F.octet_length("value") > 0))
    if day is not None:
        day_rows = (_newest(usable, ["day"], ARTICLE_FAMILIES)
                    .filter(strict_day(utf8(F.col("day"))) == F.lit(day))
                    .select("row_key"))
        usable = usable.join(day_rows, "row_key", "left_semi")
    raw = _newest(usable, ARTICLE_NAMES, ARTICLE_FAMILIES)
    url = utf8(F.col("url"))
    return raw.select(
        "row_key",
        F.coalesce(F.when(url != "", url), F.col("row_key")).alias("url"),
        strict_day(utf8(F.col("day"))).alias("day"),
        utf8(F.col("author")).alias("author"),
        utf8(F.col("title")).alias("title"),
        count_from_bytes(F.col("upvotes")).alias("upvotes"),
        utf8(F.col("sentiment_label")).alias("sentiment_label"),
        double_from_bytes(F.col("classification_confidence")).alias("classification_confidence"),
    )
