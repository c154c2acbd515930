"""Where jobs keep their intermediate and published data.

Jobs write stores, stream checkpoints and landed files below the shared
folder the cluster names in ``spark.checkpoint.dir``. A local session
without that setting gets a private temporary folder, as in tests; a
cluster session without it is refused, since a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has no local
    handle on it (a Spark Connect client)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if root:
        return root.rstrip("/")
    master = (sc.master if sc else "") or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running storylens jobs")
    root = tempfile.mkdtemp(prefix="storylens-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (it needs a checkpoint folder)."""
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder path for one run of a job."""
    return f"{shared_root(spark)}/storylens/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a fresh folder and read it back, so
    that several readers don't compute it several times."""
    return stored_at(df, new_folder(df.sparkSession, name))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """The rows stored at ``path``; ``df`` is written there first unless an
    earlier run has done so."""
    df.write.mode("ignore").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
