"""Spark session settings and the shared working folder of a job run."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every storeline job relies on: UTC so that date parts and formatted
# times do not depend on the machine, adaptive execution so that shuffle sizes,
# join strategies and skewed partitions are re-planned from runtime statistics.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "storeline", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stored tables and stream progress.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  Only when a local session has none is a fresh
    temporary folder created and registered; on a cluster each executor would
    write to its own disk, so there the setting is required.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="storeline-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared working folder."""
    return f"{work_dir(spark)}/storeline/{job}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, name: str, target: str | None = None) -> str:
    """Folder of the stored table ``name``: ``target``, or the same place below the shared folder in every run.

    A later run finds the table there and replaces or extends it.
    """
    return target.rstrip("/") if target else f"{work_dir(spark)}/storeline/tables/{name}"
