"""The landed-line reader against Python's own JSON parser, field by field."""

import json
import os

import pytest

from storylens.plans import batch
from storylens.sources.tables import ITEM_COLUMNS

INTEGER = {"id", "time", "score", "descendants", "text_length"}


def _expected(obj, field):
    v = obj.get(field)
    if field in INTEGER:
        return v if type(v) is int and -2 ** 63 <= v < 2 ** 63 else None
    if field == "kids":
        ok = isinstance(v, list) and all(type(x) is int and -2 ** 63 <= x < 2 ** 63 for x in v)
        return v if ok else None
    return v if isinstance(v, str) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reader_matches_python_json(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    lines = {(r.file_name, r.line_number): r.line for r in
             spark.read.parquet(os.path.join(root, "landed_articles.parquet")).collect()}
    rows = batch.read_items(spark, root).collect()
    assert len(rows) == len(lines)
    for r in rows:
        try:
            obj = json.loads(lines[(r.file_name, r.line_number)])
        except ValueError:
            obj = None
        assert r.valid == isinstance(obj, dict)
        for field in ITEM_COLUMNS:
            assert r[field] == (_expected(obj, field) if r.valid else None), (r.file_name, r.line_number, field)
