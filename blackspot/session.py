"""Spark session and storage settings shared by jobs and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "blackspot",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    AQE stays on: it coalesces small shuffles, turns joins against small
    sides into broadcasts only after measuring them, and splits skewed join
    partitions (one file or one junction can hold a third of all lines).
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if master and master.startswith("local"):
        # In local mode the driver JVM runs every task.
        conf["spark.driver.memory"] = "16g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Read from ``spark.checkpoint.dir`` (set by the cluster).  Only a local
    session without the setting gets a fresh private folder, so unit tests
    and single-machine runs work; a cluster session without it is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="blackspot-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_dir(spark: SparkSession, name: str) -> str:
    """A folder for job outputs: ``spark.blackspot.output.dir``/name.

    Without the setting each call gets a fresh folder, below the shared
    checkpoint folder if the session names one; a session within one process
    may use a private temporary folder.
    """
    base = spark.conf.get("spark.blackspot.output.dir", None)
    if base:
        return base.rstrip("/") + "/" + name
    if spark.conf.get("spark.checkpoint.dir", None):
        return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    if spark.sparkContext.master != "local" and not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("spark.blackspot.output.dir must name a shared folder on a cluster")
    return tempfile.mkdtemp(prefix=f"blackspot-{name}-")
