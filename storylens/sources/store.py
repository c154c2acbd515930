"""Stored tables: the classified table, the serving views and the keyed
serving store.

The keyed store holds one key per row (a day, or a URL). Publishing never
overwrites the data being read: each publish writes a complete new
snapshot into its own ``snapshot=N`` folder, and readers take the newest
snapshot that Spark's job commit finished. Re-publishing the same rows
gives the same snapshot content, so a rerun changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.operators.reports import daily_metrics
from storylens.operators.serving import daily_articles
from storylens.sources.tables import DAILY_ARTICLE_COLUMNS
from storylens.sources.workspace import ensure_checkpoint_dir, shared_root


# ------------------------------------------------------------ named tables

def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of all versions of a named table."""
    return f"{shared_root(spark)}/tables/{name}"


def save_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by: list[str] | None = None,
               location: str | None = None) -> DataFrame:
    """Replace the named table with ``df`` and return it read back by name.

    Every version is written to a new folder below ``location`` (by default
    under the shared folder), and the name is switched to it once it is
    complete. A failed write leaves the table as it was, and results that
    still read an earlier version keep their rows. Earlier folders are left
    in place; removing them is a storage retention decision. A managed table
    of that name is refused, since dropping it would delete its data.
    """
    spark = df.sparkSession
    if partition_by:
        # rebalance by the partition columns so each folder gets few files,
        # while adaptive execution splits a folder holding very many rows
        df = df.hint("rebalance", *partition_by)
    path = f"{location or table_location(spark, name)}/{uuid.uuid4().hex}"
    df.write.format(fmt).partitionBy(*partition_by or []).save(path)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; choose another name")
        spark.sql(f"DROP TABLE {name}")
    if partition_by:
        # the columns are stated, since a table without rows leaves no file that has them
        columns = ", ".join(f"`{c}` {kind}" for c, kind in df.dtypes)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{place}'")
        spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.createTable(name, path, fmt)
    return spark.table(name)


def save_classified(classified: DataFrame, name: str = "classified_stories", fmt: str = "parquet",
                    keep_text: bool = True) -> DataFrame:
    """Replace the stored classified table, which later steps read by name.

    With ``keep_text=False`` the article text is left out: the serving
    views and reports never read it, and it is already kept in the landed
    files.
    """
    return save_table(classified if keep_text else classified.drop("text"), name, fmt)


def materialize_views(classified: DataFrame, prefix: str = "serving", fmt: str = "parquet") -> DataFrame:
    """Store the per-day metrics and the per-day articles (split by day)
    as tables, replacing earlier versions; return the articles table."""
    save_table(daily_metrics(classified, ordered=False), f"{prefix}_daily_metrics", fmt)
    saved = save_table(daily_articles(classified, ordered=False), f"{prefix}_daily_articles", fmt,
                       partition_by=["day"])
    return saved.select(*DAILY_ARTICLE_COLUMNS)


# ------------------------------------------------------- snapshot key store

def _committed_ids(spark: SparkSession, store: str, part: str) -> list[int]:
    """Ids of the ``part=N`` folders of ``store`` that Spark's job commit
    finished. Only the commit markers are looked up, not the data files. A
    missing store has none; a store that cannot be read raises an error."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/{part}=*/_SUCCESS")
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    found = markers.getFileSystem(conf).globStatus(markers) or []
    names = [marker.getPath().getParent().getName() for marker in found]
    return sorted(int(name.split("=")[1]) for name in names)


def latest_snapshot_id(spark: SparkSession, store: str, below: int | None = None) -> int | None:
    """Id of the newest committed snapshot (optionally below ``below``)."""
    ids = [i for i in _committed_ids(spark, store, "snapshot") if below is None or i < below]
    return ids[-1] if ids else None


def read_snapshot(spark: SparkSession, store: str, snapshot: int | None = None) -> DataFrame | None:
    """Rows of one snapshot (default the newest), or None for an empty store."""
    sid = latest_snapshot_id(spark, store) if snapshot is None else snapshot
    if sid is None:
        return None
    return spark.read.parquet(f"{store}/snapshot={sid}")


def write_snapshot(df: DataFrame, store: str, snapshot: int) -> DataFrame:
    """Write ``df`` as snapshot ``snapshot``; rewriting the same id with the
    same rows is a no-op in effect (used for replayed stream batches)."""
    path = f"{store}/snapshot={snapshot}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def upsert(old: DataFrame | None, new: DataFrame, key: str | list[str]) -> DataFrame:
    """Every new row, plus each old row whose key has no new row; a new row
    replaces the old one whole, nulls included."""
    if old is None:
        return new
    keys = [key] if isinstance(key, str) else list(key)
    kept = old.select(*new.columns).join(new.select(*keys), keys, "left_anti")
    return new.unionByName(kept)


def publish(new: DataFrame, store: str, key: str | list[str], mode: str = "upsert",
            seed: DataFrame | None = None) -> DataFrame:
    """Publish ``new`` into a keyed snapshot store and return the snapshot.

    ``mode='upsert'`` merges with the newest snapshot (or with ``seed``
    when the store is still empty, for example rows decoded from exported
    cells); ``mode='replace'`` publishes ``new`` alone.
    """
    if mode not in ("upsert", "replace"):
        raise ValueError("mode must be 'upsert' or 'replace'")
    spark = new.sparkSession
    current = latest_snapshot_id(spark, store)
    old = None
    if mode == "upsert":
        old = read_snapshot(spark, store, current) if current is not None else seed
    rows = upsert(old, new, key)
    return write_snapshot(rows, store, 0 if current is None else current + 1)


def day_text(df: DataFrame, col: str = "day") -> DataFrame:
    """Replace a date column by its ``YYYY-MM-DD`` text (the store key)."""
    return df.withColumn(col, F.date_format(F.col(col), "yyyy-MM-dd"))


# ------------------------------------------------------ keyed change log

def write_changes(df: DataFrame, store: str, batch: int) -> None:
    """Write one batch of changed rows (absolute values per key) as
    ``batch=N``; rewriting the same batch replaces it, so replays are safe."""
    df.write.mode("overwrite").parquet(f"{store}/batch={batch}")


def _latest_base(spark: SparkSession, store: str, below: int | None = None) -> int | None:
    ids = [i for i in _committed_ids(spark, f"{store}/_base", "upto") if below is None or i < below]
    return ids[-1] if ids else None


def read_changes(spark: SparkSession, store: str, key: str | list[str], below: int | None = None) -> DataFrame | None:
    """The newest row of every key: the latest compacted base (if any)
    plus the batches written after it (optionally only those below ``below``).

    Merge-on-read: each key's row from its latest batch, chosen with a
    ``max_by`` aggregate so a hot key is reduced before the shuffle. Batches
    already folded into the base are not read, so the read cost follows the changes since the last compaction.
    """
    base_id = _latest_base(spark, store, below)
    later = [i for i in _committed_ids(spark, store, "batch") if (base_id is None or i > base_id) and (below is None or i < below)]
    log = (spark.read.option("basePath", store).parquet(*[f"{store}/batch={i}" for i in later])
           if later else None)
    if base_id is not None:
        base = spark.read.parquet(f"{store}/_base/upto={base_id}").withColumn("batch", F.lit(base_id))
        log = base if log is None else log.unionByName(base.select(*log.columns))
    if log is None:
        return None
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact_changes(spark: SparkSession, store: str, key: str | list[str], below: int | None = None) -> int | None:
    """Fold every written batch (optionally only those below ``below``) into a
    new base, ``_base/upto=N`` for the newest of them, and return N. Later
    reads start from that base. Older batch folders are left in place (readers
    skip them); removing them is a storage retention decision. Safe to rerun:
    the same N gives the same base."""
    ids = [i for i in _committed_ids(spark, store, "batch") if below is None or i < below]
    if not ids:
        return None
    upto = ids[-1]
    ensure_checkpoint_dir(spark)
    merged = read_changes(spark, store, key, below)
    merged = merged.checkpoint() if merged is not None else None
    if merged is not None:
        merged.write.mode("overwrite").parquet(f"{store}/_base/upto={upto}")
    return upto
