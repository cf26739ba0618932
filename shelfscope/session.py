"""Spark session settings and the shared work folder.

Jobs that write (audit tables, catalog versions, snapshots, streaming
checkpoints) put their output under the folder named by the session setting
``spark.checkpoint.dir``.  On a cluster that setting names shared storage and
is read as is.  Only a local session without the setting gets a fresh
temporary folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Work folders made for local sessions that lack the setting, by application id.
_LOCAL_WORK_DIRS: dict[str, str] = {}

# Settings every job relies on: UTC timestamps, ANSI semantics, AQE with
# skew-join splitting and partition coalescing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows hold whole texts and pages, so batches handed to Python stay small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}

# Rows of the price and catalog tables are short and compress well: a usual part of a file
# (128 MB) or shuffle (64 MB) holds millions, and sorting or grouping them takes gigabytes in one
# task.  So files are read in smaller parts, and shuffles start with many partitions of which
# small ones are merged up to this size only.  Small files still share a task.
TABLE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Snapshots are kept as a folder each; by default every folder is listed by a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def build_session(master: str | None = None, app_name: str = "shelfscope",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession, more: dict | None = None) -> None:
    """Set the runtime SQL settings the jobs depend on, and ``more``, on an existing session."""
    for key, value in {**SESSION_DEFAULTS, **(more or {})}.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change at runtime
            pass


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a new temporary folder is created and remembered for the
    application, so later calls return the same folder.  A cluster session without the
    setting is an error: a machine-local folder would not be shared.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_WORK_DIRS.get(
        spark.sparkContext.applicationId)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="shelfscope-")
    _LOCAL_WORK_DIRS[spark.sparkContext.applicationId] = folder
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    return folder


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder under the work folder for one job run."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared work folder (never a local one)."""
    spark = df.sparkSession
    folder = work_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{folder}/rdd-checkpoints")
    return df.checkpoint(eager=True)


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the frame
    is returned unchanged and the planner picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
