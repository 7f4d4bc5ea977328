"""Spark session helpers: a local session for development and the shared
folder for checkpoints and intermediate tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "pitlane") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on,
    UTC session time zone, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (a folder every executor can reach). Only a
    local session without it gets a fresh temporary folder, which is then set
    as the checkpoint folder for the rest of the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="pitlane-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one job's output.

    On a local file system the folder gets a unique name; on a cluster file
    system (a URI with a scheme) the name carries the application id and a
    counter, and Spark's writers create it.
    """
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        global _counter
        _counter += 1
        return f"{base}/work/{name}-{spark.sparkContext.applicationId}-{_counter}"
    root = os.path.join(base, "work")
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=root)


_counter = 0
