"""Session settings the engine relies on, and where it may write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of the engine expects; safe on a cluster and locally.
# Adaptive execution picks broadcast joins from measured sizes, coalesces
# small shuffle partitions toward the advisory size and splits skewed ones.
# Rows take about seven times their shuffled size once a task groups or sorts
# them, so tasks are kept small: their memory must not follow the input's size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Extra settings for very large inputs, applied only on request: many initial
# shuffle partitions (adaptive execution merges the small ones) and the RocksDB
# state store so stream state lives on disk.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession, large_scale: bool = False) -> SparkSession:
    """Apply the recommended SQL settings to a running session (and, with
    `large_scale`, the settings for very large inputs)."""
    conf = dict(RECOMMENDED_CONF, **(LARGE_SCALE_CONF if large_scale else {}))
    for k, v in conf.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Tables that cut lineage, stream checkpoints and keyed tables live under
    it, so they survive the loss of any executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
