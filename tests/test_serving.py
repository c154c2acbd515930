"""Cells, keyed snapshots, stored tables and landed files."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from storylens.operators.serving import articles_for_day, unique_by_url
from storylens.sources import store as ST
from storylens.sources.cells import cells_to_articles, cells_to_rows, rows_to_cells
from storylens.sources.landed import read_items_dir, read_landed_lines, write_items
from storylens.sources.tables import ITEM_COLUMNS, ITEM_FIELDS

CELL_SCHEMA = "row_key string, column string, version bigint, value binary"


def test_cells_decode_by_the_rules(spark):
    cells = spark.createDataFrame([
        ("2025-11-27", "metrics:article_count", 1, bytes.fromhex("0000000000000002")),
        ("2025-11-27", "metrics:avg_comments", 1, b"84.5"),
        ("2025-11-28", "metrics:article_count", 1, b"3"),
        ("2025-11-29", "metrics:article_count", 1, b"12345678"),
        ("2025-11-30", "stats:avg_upvotes", 1, b"1.5"),
        ("2025-11-30", "daily:avg_upvotes", 9, b"9.5"),
        ("2025-12-01", "metrics:article_count", 1, b"5"),
        ("2025-12-01", "metrics:article_count", 2, b"6"),
        ("2025-12-01", "article_count", 0, b"7"),
        ("2025-12-02", "metrics:article_count", 1, b""),
        ("", "metrics:article_count", 1, b"1"),
        ("2025-02-30", "metrics:article_count", 1, b"1"),
        ("2025-12-03", "metrics:avg_upvotes", 1, b"abc"),
    ], CELL_SCHEMA)
    got = {r.day.isoformat(): (r.article_count, r.avg_upvotes, r.avg_comments)
           for r in cells_to_rows(cells).collect()}
    assert got == {"2025-11-27": (2, None, 84.5), "2025-11-28": (3, None, None),
                   "2025-11-29": (12345678, None, None), "2025-11-30": (None, 1.5, None),
                   "2025-12-01": (7, None, None), "2025-12-03": (None, None, None)}


def test_article_cells(spark):
    # made-up cells; the title bytes are deliberately invalid UTF-8
    cells = spark.createDataFrame([
        ("a", "metrics:upvotes", 1, bytes.fromhex("FFFFFFFFFFFFFFFB")),
        ("a", "metrics:day", 1, b"2025-11-20"),
        ("a", "metrics:title", 1, b"\xff\xfe"),
        ("b", "metrics:url", 1, b"https://b"),
        ("b", "metrics:author", 1, "Zoë".encode()),
        ("b", "metrics:day", 1, b"2025-11-20"),
        ("b", "metrics:day", 2, b"2025-11-21"),
        ("c", "metrics:url", 1, b""),
        ("c", "metrics:day", 1, b"2025-11-20"),
    ], CELL_SCHEMA)
    got = {r.row_key: r for r in cells_to_articles(cells).collect()}
    assert got["a"].upvotes == -5 and got["a"].url == "a" and got["a"].title is None
    assert got["b"].url == "https://b" and got["b"].author == "Zoë" and got["b"].day == dt.date(2025, 11, 21)
    assert got["c"].url == "c"
    only = cells_to_articles(cells, day=dt.date(2025, 11, 20))
    assert sorted(r.row_key for r in only.collect()) == ["a", "c"]


def test_cells_round_trip(spark):
    rows = spark.createDataFrame([
        (dt.date(2025, 11, 1), 3, 1.0 / 3, 1e7),
        (dt.date(2025, 11, 2), -2, None, 0.1 + 0.2),
        (dt.date(2025, 11, 3), None, 5.0, None),
        (dt.date(2025, 11, 4), 2 ** 62, -0.0, 123456789.123456789),
    ], "day date, article_count bigint, avg_upvotes double, avg_comments double")
    cells = rows_to_cells(rows, "day", "metrics", 1767225600000, binary_cols=["article_count"],
                          key_format=F.date_format("day", "yyyy-MM-dd"))
    assert cells.filter(F.col("value").isNull()).count() == 0
    assert cells.count() == 9
    back = cells_to_rows(cells)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    count_cell = cells.filter("row_key = '2025-11-01' AND column = 'metrics:article_count'").first()
    assert bytes(count_cell.value) == bytes.fromhex("0000000000000003")


def test_publish_is_idempotent_and_upserts(spark, scratch):
    store = os.path.join(scratch, "store")
    seed = spark.createDataFrame([("2025-11-01", 1, 1.0, 1.0), ("2025-11-02", 2, 2.0, 2.0)],
                                 "day string, article_count bigint, avg_upvotes double, avg_comments double")
    new = spark.createDataFrame([("2025-11-02", 5, None, 3.0), ("2025-11-03", 1, 1.0, 1.0)], seed.schema)
    first = sorted(map(tuple, ST.publish(new, store, "day", seed=seed).collect()))
    assert first == [("2025-11-01", 1, 1.0, 1.0), ("2025-11-02", 5, None, 3.0), ("2025-11-03", 1, 1.0, 1.0)]
    second = sorted(map(tuple, ST.publish(new, store, "day", seed=seed).collect()))
    assert second == first
    assert ST.latest_snapshot_id(spark, store) == 1
    replaced = ST.publish(new, store, "day", mode="replace")
    assert sorted(map(tuple, replaced.collect())) == sorted(map(tuple, new.collect()))


def test_unfinished_snapshots_and_batches_are_not_read(spark, scratch):
    store = os.path.join(scratch, "store")
    one, two = (spark.createDataFrame([("a", n)], "k string, n bigint") for n in (1, 2))
    assert ST.read_snapshot(spark, store) is None and ST.read_changes(spark, store, "k") is None
    for write, part in ((ST.write_snapshot, "snapshot"), (ST.write_changes, "batch")):
        write(one, store + part, 0)
        write(two, store + part, 1)
        os.remove(f"{store}{part}/{part}=1/_SUCCESS")       # as if the job had ended before its commit
    assert ST.latest_snapshot_id(spark, store + "snapshot") == 0
    assert ST.read_snapshot(spark, store + "snapshot").collect() == one.collect()
    assert ST.read_changes(spark, store + "batch", "k").collect() == one.collect()


def test_a_failed_write_leaves_the_named_table(spark, scratch):
    before = ST.save_table(spark.range(3), "replaced_table", location=scratch)
    with pytest.raises(Exception, match="made to fail"):
        ST.save_table(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "replaced_table", location=scratch)
    assert spark.table("replaced_table").count() == 3
    assert ST.save_table(spark.range(7), "replaced_table", location=scratch).count() == 7
    assert spark.table("replaced_table").count() == 7 and before.count() == 3


def test_url_moves_between_days(spark, scratch):
    cols = "day date, author string, title string, upvotes bigint, sentiment_label string, " \
           "classification_confidence double, url string"
    arts = spark.createDataFrame([
        (dt.date(2025, 11, 1), "a", "t", 5, "optimistic", 0.6, "u1"),
        (dt.date(2025, 11, 2), "a", "t", 1, "optimistic", 0.6, "u1"),
        (dt.date(2025, 11, 2), None, "t", 1, "optimistic", 0.6, "u1"),
        (dt.date(2025, 11, 2), "b", "t", None, "optimistic", 0.6, "u2"),
        (dt.date(2025, 11, 2), "a", "t", 0, "optimistic", 0.6, "u2"),
        (dt.date(2025, 11, 2), "a", "t", 0, "optimistic", 0.6, ""),
        (dt.date(2025, 11, 2), "a", "t", 0, "optimistic", 0.6, None),
    ], cols)
    got = {r.url: (r.day, r.author, r.upvotes) for r in unique_by_url(arts).collect()}
    assert got == {"u1": (dt.date(2025, 11, 2), "a", 1), "u2": (dt.date(2025, 11, 2), "a", 0)}


def test_articles_table_is_pruned_by_day(spark, data_dir):
    from storylens.plans import batch

    root = os.path.join(data_dir, "sf0.01")
    saved = batch.materialize_views(spark, root)
    stored = spark.table("serving_daily_articles")
    plan = articles_for_day(stored, "2025-11-20")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert saved.count() == stored.count()


def test_landing_round_trip(spark, scratch):
    rows = []
    for i in range(250):
        rows.append((i, "story", f"by{i}", 1764892800 + i, f"Tïtle {i} \t", None if i % 7 == 0 else f"https://x/{i}",
                     i, None if i % 5 == 0 else i % 3, None if i % 4 == 0 else [i, i + 1],
                     "text ü ✓ \U0001F600 \"quoted\" \\ back\nline", 42, "2026-01-05T00:00:00", None))
    df = spark.createDataFrame(rows, ITEM_FIELDS)
    out1 = write_items(df.repartition(1), scratch)
    out2 = write_items(df.repartition(1), scratch)
    assert out1 != out2
    back = read_items_dir(spark, out1)
    assert sorted(map(tuple, back.select(*ITEM_COLUMNS).collect()), key=lambda r: r[0]) == \
        sorted(map(tuple, df.collect()), key=lambda r: r[0])
    per_file = back.groupBy("file_name").count().collect()
    assert sorted(r["count"] for r in per_file) == [50, 100, 100]
    raw = spark.read.text(out1).first().value
    assert "ü" in raw and json.loads(raw)["text"].startswith("text ü")


def test_lines_of_split_files_keep_their_numbers(spark, scratch):
    expected = []
    for name, count in (("a", 0), ("b", 7), ("c", 20_000)):
        lines = [f"{name}{i} " * (i % 10) for i in range(count)]
        with open(os.path.join(scratch, f"{name}.jsonl"), "w") as file:
            file.writelines(f"{line}\n" for line in lines)
        expected += [(f"{name}.jsonl", i + 1, line) for i, line in enumerate(lines)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = read_landed_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() > 4
        found = [(os.path.basename(r.file_name), r.line_number, r.line) for r in lines.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found) == expected


def test_classified_table_without_text(spark, data_dir):
    from storylens.plans import batch

    root = os.path.join(data_dir, "sf0.001")
    saved = ST.save_classified(batch.classified(spark, root), name="classified_no_text", keep_text=False)
    assert "text" not in saved.columns and saved.count() == batch.classified(spark, root).count()
