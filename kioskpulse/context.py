"""Spark session settings and the shared working folder of the jobs.

Jobs that write tables, snapshots or models put them under the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system every executor
and the driver can reach, which also survives the loss of an executor. Only a
local session with no such setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

# Settings the jobs rely on. UTC makes displayed timestamps match the stored
# instants; the jobs themselves never depend on the session zone.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "kioskpulse", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**SESSION_DEFAULTS, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="kioskpulse-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/kioskpulse/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise a DataFrame reliably in the shared checkpoint folder.

    Used where a result is read by several later actions (model fitting,
    multiple outputs): the plan above it is computed once and its blocks are
    on the shared file system, so a lost executor does not force a recompute.
    """
    checkpoint_root(df.sparkSession)
    # Cached first, so the checkpoint files are written from the cached blocks
    # instead of computing the plan a second time.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
