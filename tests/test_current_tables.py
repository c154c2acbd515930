"""Current stories from repeated landings, current articles from the stream,
and the audit of what is published."""

import datetime as dt
import json

from storylens.operators.audit import disagreements
from storylens.operators.landing import current_stories, unusable_lines
from storylens.plans import batch, stream
from storylens.sources.landed import read_items
from storylens.sources.tables import EVENT_MESSAGE_SCHEMA

# Made-up landed lines: story 1 comes back three times, the last line is no JSON.
LINES = [
    {"id": 1, "type": "story", "time": 86399, "score": 9, "scraped_at": "2025-12-01T10:00:00.5"},
    {"id": 1, "type": "story", "time": 86400, "score": 3, "scraped_at": "2025-12-01T10:00:00.50"},
    {"id": 1, "type": "story", "score": 99, "scraped_at": "yesterday"},
    {"id": 2, "type": "job", "time": -1},
    {"type": "story"},
    "not json",
]


def landed(spark):
    rows = [("a.jsonl", i, x if isinstance(x, str) else json.dumps(x)) for i, x in enumerate(LINES, 1)]
    return spark.createDataFrame(rows, "file_name string, line_number int, line string")


def test_newest_landing_wins(spark):
    found = {r.id: r for r in current_stories(read_items(landed(spark))).collect()}
    assert set(found) == {1, 2}
    assert (found[1].score, found[1].day, found[1].landings) == (9, dt.date(1970, 1, 1), 3)
    assert (found[2].type, found[2].day, found[2].landings) == ("job", dt.date(1969, 12, 31), 1)


def test_unusable_lines_are_kept_as_written(spark):
    rows = unusable_lines(landed(spark)).orderBy("line_number").collect()
    assert [(r.line_number, r.line) for r in rows] == [(5, json.dumps(LINES[4])), (6, LINES[5])]


def test_compacting_again_replaces_both_tables(spark, scratch):
    landed(spark).write.parquet(f"{scratch}/landed_articles.parquet")
    for _ in range(2):
        assert batch.compact_landing(spark, scratch).count() == 2
        assert spark.table("unusable_lines").count() == 2


def test_compacting_nothing_gives_empty_tables(spark, scratch):
    landed(spark).limit(0).write.parquet(f"{scratch}/landed_articles.parquet")
    stories = batch.compact_landing(spark, scratch)
    assert stories.count() == 0 and dict(stories.dtypes)["day"] == "date"
    assert spark.table("unusable_lines").count() == 0


def test_audit_names_what_differs(spark):
    schema = "row_key string, label string, mean double"
    expected = spark.createDataFrame([("a", "x", 1.0), ("b", "x", 1.0), ("c", None, None), ("d", "x", 2.0)], schema)
    published = spark.createDataFrame([("a", "x", 1.0000001), ("b", "X", None), ("c", None, None), ("e", "x", 2.0)], schema)
    found = {r.row_key: (r.finding, r.differing) for r in disagreements(expected, published).collect()}
    assert found == {"b": ("differs", ["label", "mean"]), "d": ("missing", []), "e": ("orphan", [])}


def test_articles_follow_their_latest_update_across_a_restart(spark, scratch):
    def land(updates):
        rows = [("story-updates", 0, offset, dt.datetime(2025, 12, 6, hour), key,
                 json.dumps({"day": "2025-12-06", "upvotes": upvotes, "comments": 1}).encode())
                for offset, hour, key, upvotes in updates]
        (spark.createDataFrame(rows, EVENT_MESSAGE_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{scratch}/event_messages.parquet"))

    cells = [("http://a", "day", 1, b"2025-12-05"), ("http://a", "upvotes", 1, b"50"), ("http://b", "upvotes", 1, b"7")]
    spark.createDataFrame(cells, "row_key string, column string, version long, value binary").write.parquet(
        f"{scratch}/article_cells.parquet")
    items = [(1, "story", "http://a"), (1, "story", "http://a"), (2, "story", "http://a"), (3, "comment", "http://b")]
    spark.createDataFrame(items, "id long, type string, url string").write.parquet(f"{scratch}/story_items.parquet")

    def served():
        rows = stream.article_speed_layer(spark, scratch, folder=f"{scratch}/run").collect()
        return {r.row_key: (r.upvotes, r.comments, r.updates) for r in rows}

    land([(0, 9, b"1", 40), (1, 8, b"2", 60), (2, 9, b"3", 1), (3, 9, b"x", 1)])
    assert served() == {"http://a": (40, 1, 2), "http://b": (7, None, 0)}
    land([(4, 7, b"1", 99)])          # older than what is known
    assert served() == {"http://a": (40, 1, 3), "http://b": (7, None, 0)}
    land([(5, 10, b"2", 30)])
    assert served() == {"http://a": (30, 1, 4), "http://b": (7, None, 0)}
