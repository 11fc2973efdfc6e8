"""Session helpers: a tuned local session and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tickerpulse") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local session without one gets a fresh folder of its own; on a cluster a
    missing setting is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tickerpulse jobs")
        root = tempfile.mkdtemp(prefix="tickerpulse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh path for one run of a job, under the shared checkpoint folder.

    The path is not created here: the first write into it creates it, so a writer in
    ``errorifexists`` mode can use the path itself.
    """
    root = checkpoint_root(spark)
    return os.path.join(root, "tickerpulse", name, uuid.uuid4().hex[:12])
