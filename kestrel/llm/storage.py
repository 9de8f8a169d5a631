"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import state_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name for one run under the session's shared folder."""
    return os.path.join(state_root(spark), "kestrel-llm", f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result no longer depends on the work behind ``df``: it is computed once,
    survives lost executors, and Spark knows its size when it plans later joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
