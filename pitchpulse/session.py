"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job assumes: UTC instants, adaptive execution with skew
# splitting, runtime bloom filters for selective joins, ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below it. It must be
    set by the cluster (or by the caller, for local tests).
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return d.rstrip("/")


def checkpoint_ready(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it writes to.

    The folder is the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint folder). A local-mode session without one -- a single machine,
    where a local folder is shared by every task -- gets a fresh scratch
    folder; a cluster session without one is an error, since checkpoints must
    live on shared storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitchpulse-checkpoints-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def local_session(app: str = "pitchpulse", cores: int | None = None, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trials and tests (UI off, UTC, adaptive execution)."""
    cores = cores or int(os.environ.get("SPARK_LOCAL_CORES", "8"))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
