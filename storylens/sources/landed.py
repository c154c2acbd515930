"""Landed JSON Lines: reading with an explicit item schema, and writing.

Every line keeps its place: a line that is not a JSON object becomes a row
of nulls flagged ``valid = false`` instead of disappearing, so malformed
input is counted rather than silently lost. Each field takes its JSON
member only when the JSON type fits (an integer for counts and ids, a
string for text, an array of integers for ``kids``); nothing is inferred.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storylens.functions import json as J
from storylens.sources.tables import ITEM_COLUMNS, ITEM_FIELDS, spread_for_cpu
from storylens.operators.observe import observe_counts
from storylens.sources.workspace import stored

_INTEGER_FIELDS = {"id", "time", "score", "descendants", "text_length"}
_ARRAY_FIELDS = {"kids"}


def parse_item_lines(lines: DataFrame, line_col: str = "line", observation=None) -> DataFrame:
    """Typed item fields of each JSON line, plus ``valid``.

    Keeps all other columns of ``lines`` (for example ``file_name`` and
    ``line_number``) in front of ``valid`` and the 13 item fields.
    """
    keep = [c for c in lines.columns if c != line_col]
    # Parse each line once; every field below reads the same variant.
    parsed = lines.select(*keep, F.col(line_col), J.parse(F.col(line_col)).alias("_v"))
    parsed = parsed.select(*keep, "_v", J.is_object_text(F.col(line_col), F.col("_v")).alias("_obj"))
    v = F.col("_v")
    obj = F.col("_obj")
    fields = []
    for f in ITEM_FIELDS.fields:
        if f.name in _INTEGER_FIELDS:
            e = J.integer(v, f.name)
        elif f.name in _ARRAY_FIELDS:
            e = J.integer_array(v, f.name)
        else:
            e = J.string(v, f.name)
        fields.append(F.when(obj, e).cast(f.dataType).alias(f.name))
    out = parsed.select(*keep, obj.alias("valid"), *fields)
    return observe_counts(out, "landed_lines", ~F.col("valid"), "malformed", observation)


def read_items(landed: DataFrame, observation=None) -> DataFrame:
    """Items of a landed-lines table ``(file_name, line_number, line)``.

    An ``Observation`` given here receives the number of lines (``rows``)
    and of malformed lines (``malformed``) once the job has run.
    """
    return parse_item_lines(spread_for_cpu(landed.select("file_name", "line_number", "line")),
                            observation=observation)


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every JSON Lines file under ``path`` with their positions:
    ``file_name, line_number, line``.

    A large file is read by several tasks, a block each. The lines of every
    block are counted first; the blocks before it then tell which number its
    first line has.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    blocks = lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    # stored, so that Spark knows how small it is when it plans the join
    numbers = stored(blocks.select("file_name", "block", (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("shift")), "line-numbers")
    return (lines.join(numbers, ["file_name", "block"])
            .select("file_name", (F.col("at") + F.col("shift")).cast("int").alias("line_number"), "line"))


def read_items_dir(spark: SparkSession, path: str) -> DataFrame:
    """``read_items`` over a folder of landed JSON Lines files."""
    return read_items(read_landed_lines(spark, path))


def write_items(items: DataFrame, root: str, records_per_file: int = 100, by: str | None = None) -> str:
    """Land items as UTF-8 JSON Lines, at most ``records_per_file`` per file.

    Every run writes to its own new folder under ``root`` (named by a
    fresh id), so a rerun never overwrites an earlier run's files. Text is
    written unescaped; null fields are written as absent members. With
    ``by``, each value of that column gets a folder of its own, such as
    ``run_id=7``. Returns the folder written.
    """
    out = f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"
    (items.select(*[by] if by else [], *ITEM_COLUMNS)
     .write.partitionBy(*[by] if by else []).mode("errorifexists")
     .option("maxRecordsPerFile", records_per_file)
     .option("encoding", "UTF-8")
     .option("ignoreNullFields", "true")
     .json(out))
    return out
