"""Session setup and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the planner's jobs rely on: adaptive execution re-plans joins and
# coalesces small shuffles at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoint files of materialized intermediates are removed once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

RESULTS_SETTING = "spark.reusekit.results.dir"


def build_session(master: str = "local[*]", app_name: str = "reusekit", shuffle_partitions: int = 8) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for working tables, named by `spark.checkpoint.dir`.

    On a cluster this setting names storage every executor can reach, and it must be
    set: a folder on one machine would be lost with that machine. Only in local mode
    (a laptop or a unit test) is a private folder created when it is unset. The path
    comes back with its scheme, so that readers outside Spark find the same storage.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not context.master.startswith("local"):
                raise ValueError(
                    "spark.checkpoint.dir is not set; name a folder on storage that every executor can reach"
                )
            root = tempfile.mkdtemp(prefix="reusekit-checkpoints-")
        context.setCheckpointDir(root)
    return context.getCheckpointDir()


def materialize(df: DataFrame, purpose: str = "intermediate") -> DataFrame:
    """Write a reused intermediate once as Parquet in the shared checkpoint folder and read it back.

    For tables bounded by the catalogue (surplus rows, requested items) that several
    later stages read: they are computed once instead of once per use, a lost
    executor re-reads the files instead of recomputing the inputs behind them, and
    the file sizes give adaptive execution real statistics for its join choices.
    """
    path = os.path.join(work_dir(df.sparkSession, purpose), "table")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint root for one run's tables."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def results_dir(spark: SparkSession, purpose: str) -> str:
    """Where a job keeps tables that its next run must find, such as snapshots and the ledger.

    That is a folder under the one that the setting `spark.reusekit.results.dir` names.
    Without the setting nothing outlasts the run: each call gets a working folder.
    """
    lasting = spark.conf.get(RESULTS_SETTING, None)
    return os.path.join(lasting, purpose) if lasting else work_dir(spark, purpose)
