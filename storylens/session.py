"""Session settings for running the jobs at scale.

The jobs never change session settings themselves; these are the settings
a deployment is expected to start with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(total_cores: int) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores.

    Adaptive execution coalesces small shuffle partitions, splits skewed
    ones in joins, and turns joins into broadcasts only when the runtime
    size of a side is under the broadcast threshold. Shuffle partitions
    start at three per core and are coalesced toward 256 MB; input splits
    are 256 MB. Arrow batches are kept small because one story text can
    hold 100,000 characters.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app_name: str = "storylens", total_cores: int | None = None,
                  master: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (``extra`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = recommended_conf(total_cores or 8)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
