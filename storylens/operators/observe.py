"""Per-run metrics attached to a DataFrame with ``observe``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_counts(df: DataFrame, name: str, flag: Column, flag_name: str,
                   observation: Observation | None = None) -> DataFrame:
    """Attach per-run (per micro-batch, in a stream) metrics: rows seen and
    rows with ``flag``. They show up in the query progress under a name
    starting with ``name``, or, for a batch job, in ``observation`` when one
    is given. The observation point also keeps later filters from being
    pushed into, and re-running, the parsing below it."""
    target = observation if observation is not None else f"{name}_{uuid.uuid4().hex[:8]}"
    return df.observe(target, F.count(F.lit(1)).alias("rows"), F.count_if(flag).alias(flag_name))
