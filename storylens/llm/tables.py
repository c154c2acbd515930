"""Intermediate tables in the shared work folder.

A written table cuts the lineage: when an executor is lost, later steps read
the table again instead of running everything before it once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.sources.tables import load
from storylens.sources.workspace import new_folder

__all__ = ["load", "new_name", "saved", "without"]


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back."""
    spark: SparkSession = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Largest table of ids that is sent to every task (about 50 MB).
BROADCAST_IDS = 1_000_000


def without(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` is not among ``ids``; null keys stay.

    A short list goes to where the rows are; a long one is joined by shuffle.
    """
    ids = saved(ids, "left-out")
    return table.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_anti").select(table.columns)
