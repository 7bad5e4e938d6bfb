"""Materialising an intermediate result that several later steps read.

When one intermediate feeds several branches of a plan, each branch prunes it
differently, so Spark cannot reuse a single exchange for all of them and
recomputes the whole sub-plan per branch.  ``materialize`` writes the result
once as Parquet under the session's checkpoint folder (``spark.checkpoint.dir``,
shared storage on a cluster) and continues from the written files.  Reads of
it keep column pruning and filter pushdown, and the lineage is cut, so a lost
executor does not replay the upstream work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from deskpulse.session import checkpoint_dir


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` under the checkpoint folder and return a DataFrame reading it back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/deskpulse-{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

