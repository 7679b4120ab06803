"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written for.  Adaptive execution
# re-plans joins from runtime sizes (a side is broadcast only when its measured
# size is under the threshold, otherwise the join stays sort-merge) and splits
# skewed shuffle partitions, which matters because one company can own a large
# share of the crawled rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files once their DataFrames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stored pages can be hundreds of kilobytes; smaller Arrow batches keep
    # the page-parsing tasks' memory bounded.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def build_session(master: str | None = None, app_name: str = "corpfacts",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``, else from the checkpoint folder
    already set on the SparkContext.  Only a local-mode session with neither
    gets a fresh folder of its own (set with ``setCheckpointDir``); a cluster
    must name a shared folder, since executors on other hosts cannot see a
    local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach")
        root = tempfile.mkdtemp(prefix="corpfacts-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work root."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Cuts the lineage: later plans start from the stored rows instead of
    re-planning (and re-running) everything upstream, and a lost executor
    only costs the work after the checkpoint.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
