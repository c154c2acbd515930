"""Serving views and lookups: per-day articles, one row per URL, lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.functions.text import validate_day
from storylens.operators.reports import with_day
from storylens.sources.tables import DAILY_ARTICLE_COLUMNS


def daily_articles(classified: DataFrame, ordered: bool = True) -> DataFrame:
    """One row per dated classified story, newest day first. Renames
    ``score`` to ``upvotes`` and ``sentiment_score`` to
    ``classification_confidence``; 'error' and 'unknown' rows stay."""
    out = with_day(classified).select(
        "day", "author", "title", F.col("score").alias("upvotes"), "sentiment_label",
        F.col("sentiment_score").alias("classification_confidence"), "url")
    return out.orderBy(F.desc("day")) if ordered else out


def _first_then(col: str, descending: bool = False) -> list[Column]:
    """Sort key parts putting nulls after every value."""
    c = F.col(col)
    return [c.isNull(), F.bitwise_not(c) if descending else c]


def unique_by_url(articles: DataFrame) -> DataFrame:
    """One row per exact URL text, with a defined winner.

    The latest day wins, then the most upvotes, then the smallest author,
    title, label and confidence (strings by code point); nulls lose every
    comparison. Empty and null URLs are dropped. Written as a ``min_by``
    aggregate rather than a window so partial aggregation shrinks a URL
    shared by very many rows before the shuffle.
    """
    key = F.struct(
        F.col("day").isNull(), -F.unix_date("day"),
        *_first_then("upvotes", descending=True),
        *_first_then("author"), *_first_then("title"),
        *_first_then("sentiment_label"), *_first_then("classification_confidence"),
    )
    row = F.struct(*[F.col(c) for c in DAILY_ARTICLE_COLUMNS if c != "url"])
    return (articles.filter(F.col("url").isNotNull() & (F.col("url") != ""))
            .groupBy("url")
            .agg(F.min_by(row, key).alias("w"))
            .select(*[F.col(f"w.{c}").alias(c) if c != "url" else F.col("url")
                      for c in DAILY_ARTICLE_COLUMNS]))


def stats_for_day(daily: DataFrame, day) -> DataFrame:
    """The metrics row of one day, or no row for an unknown day.

    ``day`` is validated before anything is read: a ``date`` or strict
    ``YYYY-MM-DD`` text naming a real date, else ``ValueError``.
    """
    d = validate_day(day)
    return daily.filter(F.col("day") == F.lit(d))


def articles_for_day(articles: DataFrame, day, columns: Sequence[str] | None = None,
                     limit: int | None = None) -> DataFrame:
    """Every article of one day in URL order (code point order), with no
    hidden cap. A column list and a row limit, when given, apply after the
    ordering. ``day`` is validated before anything is read."""
    d = validate_day(day)
    out = articles.filter(F.col("day") == F.lit(d)).orderBy("url", *[c for c in ("row_key",) if c in articles.columns])
    if columns is not None:
        out = out.select(*columns)
    if limit is not None:
        out = out.limit(limit)
    return out


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """First ``n`` rows in a stated order; give a total order so the result
    repeats (Spark plans it as a top-n per task, then a merge)."""
    if not order_by:
        raise ValueError("preview needs an order")
    return df.orderBy(*order_by).limit(n)
