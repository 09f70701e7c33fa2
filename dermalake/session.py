"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (coalescing, skew joins, runtime
# broadcast decisions), Arrow for the few Python batch steps, and RocksDB for streaming state (the
# once-per-prediction state grows with the stream, so it must live off-heap and spill to disk).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "dermalake", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``). Only a
    local-mode session without one gets a fresh private folder, which is then registered as its
    checkpoint folder; on a cluster a missing setting is an error, because a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="dermalake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one output of one run."""
    return f"{shared_dir(spark).rstrip('/')}/dermalake/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a path on a shared POSIX mount.

    Any other scheme is refused: Python would take ``hdfs://...`` for a folder on the local disk.
    """
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"{path} is not on a mounted filesystem")
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def ensure_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path
