"""Session helpers: a tuned local session and the shared scratch location."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster run (tens of terabytes): start with many shuffle
# partitions and let adaptive execution coalesce them to ~256 MB each, split
# skewed join partitions, read 256 MB file splits, and keep streaming join
# state in RocksDB rather than on the executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_builder(app_name: str = "quayside") -> SparkSession.Builder:
    """A session builder carrying ``CLUSTER_SETTINGS``; the master and
    ``spark.checkpoint.dir`` (shared storage) come from the deployment."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "quayside") -> SparkSession:
    """A local session with adaptive execution on, for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions",
                             str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own;
    a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="quayside-checkpoint-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).removeprefix("file:")
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
