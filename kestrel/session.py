"""Session helpers: a tuned local session for tests and scripts, and the shared
folder where jobs keep state, checkpoints and written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_FALLBACK_ROOT: str | None = None


def get_spark(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "kestrel") -> SparkSession:
    """Return (or create) a session with the settings the library expects.

    On a cluster, pass the cluster master and size ``shuffle_partitions`` so one
    shuffle partition holds roughly 128-256 MB; AQE then coalesces small ones.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def state_root(spark: SparkSession) -> str:
    """The shared folder for state and written tables.

    This is the cluster's ``spark.checkpoint.dir``. Only when the session has none
    (a local run or a test) is a private folder made and registered as the
    checkpoint folder, so that ``DataFrame.checkpoint`` works too; on a cluster
    executors couldn't share such a folder, so there the setting is required.
    """
    global _FALLBACK_ROOT
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if _FALLBACK_ROOT is None:
        _FALLBACK_ROOT = tempfile.mkdtemp(prefix="kestrel-state-")
        spark.sparkContext.setCheckpointDir(_FALLBACK_ROOT)
    return _FALLBACK_ROOT


def state_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for one job's state, keyed by the job and its inputs.

    The same inputs map to the same folder, so a re-run or a restart finds the
    state (stream checkpoints, merged tables) of the previous run.
    """
    key = hashlib.sha1("|".join(parts).encode()).hexdigest()[:12] if parts else "default"
    return os.path.join(state_root(spark), "kestrel", job, key)


def right_sized(df, rows_per_partition: int = 50_000):
    """Cache ``df`` in about one partition per ``rows_per_partition`` rows and
    return it with its row count.

    Iterative fitters (MLlib solvers, tuning loops) run one Spark job per
    iteration; on a small training set most of each job is task overhead, while
    on a large one the partition count still grows with the data.
    """
    import math

    n = df.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    sized = df.coalesce(parts) if parts < df.rdd.getNumPartitions() else df
    sized = sized.cache()
    sized.count()
    return sized, n
