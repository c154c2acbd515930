"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("feed_snapshots", "story_items", "web_pages", "landed_articles", "scorer_replies",
          "event_messages", "metric_cells", "article_cells", "stance_annotations")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    """Equal as multisets; doubles agree within rounding (rows left over
    after exact matching are paired up tolerating float differences)."""
    g, e = Counter(got), Counter(expected)
    extra, missing = list((g - e).elements()), list((e - g).elements())
    if len(extra) != len(missing):
        return False
    for row in extra:
        match = next((m for m in missing if _close(row, m)), None)
        if match is None:
            return False
        missing.remove(match)
    return True


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    if ordered:
        assert len(got) == len(expected) and all(_close(a, b) for a, b in zip(got, expected)), \
            _diff(got, expected)
    else:
        assert _same_rows(got, expected), _diff(got, expected)


def _diff(got, expected) -> str:
    g, e = Counter(got), Counter(expected)
    extra = list((g - e).elements())[:5]
    missing = list((e - g).elements())[:5]
    return f"{len(got)} rows vs {len(expected)} expected; extra {extra}; missing {missing}"
