"""Spark session defaults and the shared working folder.

Jobs that write (bronze, silver, gold, checkpoints) need a folder every
executor can reach. It comes from ``spark.checkpoint.dir``; only a local
session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "starload",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which
    also becomes its checkpoint folder. A cluster session without it is an
    error: a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that all "
            "executors share (for example on HDFS or object storage)")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/starload/{label}-{uuid.uuid4().hex[:12]}"
