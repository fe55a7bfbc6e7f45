"""Spark session settings the jobs rely on, and the checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "aerocast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Session for local runs: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write lineage cuts and their stored outputs under it, so any
    executor (and a restarted job) can read them. It must be set on the
    session; the library never picks a machine-local folder itself.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """Name of a new folder that every executor reaches, for a job's stored results."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df):
    """Cut the lineage of a frame that several fits will read.

    With ``spark.checkpoint.dir`` set this is a reliable checkpoint in that
    shared folder (survives lost executors without recomputation); without it
    the frame is persisted and lost blocks are recomputed from lineage.
    """
    if spark.conf.get(CHECKPOINT_CONF, None):
        checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    return df.persist()
