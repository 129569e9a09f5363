"""Session settings and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Trip times are UTC wall-clock values, so the session time zone must be
    UTC.  Adaptive execution re-plans joins and shuffle sizes from runtime
    statistics, which keeps small lookup joins broadcast and splits skewed
    partitions.  ANSI casts fail on values that do not fit instead of
    changing them.  Tasks write up to 100 partitions side by side, which spares
    them sorting, and often spilling, all their rows first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "100")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local folder, because executors on other hosts could not see it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jsc_dir.get() if jsc_dir.isDefined() else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder that every "
            "executor can reach"
        )
    root = root.rstrip("/")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        # DataFrame.checkpoint() writes to the context's folder; use the same one.
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder under the work root, one per run."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
