"""Spark session configuration and the shared staging directory used by jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Optimize skewed joins even when followed by an aggregation on the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Partitions are sized by compressed bytes; rows of IDs need far more memory to sort and group.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Arrow batches are held both off-heap and in the Python worker, and documents are large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    # Streams accept late data, so state grows with the source tables and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_NEW_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single report exceeds the default codegen cache of 100 classes, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "3000",
    # Recording the Python call site of every expression doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; the master and resources come from `conf` or spark-submit."""
    options = {**_NEW_SESSION_DEFAULTS, **(conf or {})}
    spark = SparkSession.builder.appName("lanewise").config(map=options).getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply `RUNTIME_DEFAULTS` without overriding values already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    This is the cluster's `spark.checkpoint.dir`. It may be unset only in local mode, which falls
    back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lanewise-"))
    return sc.getCheckpointDir()


def make_unique_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/lanewise-{purpose}-{uuid.uuid4().hex}"
