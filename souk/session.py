"""Spark session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing,
# skew-join splitting and size-checked broadcast conversion), timestamps
# without zone shifts, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (de-duplication keys, per-key balances and carts) lives in
    # RocksDB on local disk with changelog checkpoints, not in executor heaps.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Session property naming where jobs write their output tables. When unset,
# a folder under the session's warehouse directory is used.
STORE_CONF = "spark.souk.store.dir"


def build_session(master: str | None = None, app_name: str = "souk",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def store_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write the tables they produce."""
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = _join(warehouse, "souk_store")
    return root


def fresh_location(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the store root."""
    return _join(store_root(spark), f"{job}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The cluster's ``spark.checkpoint.dir`` is used when set; otherwise a
    folder under the store root is registered, so that ``DataFrame.checkpoint``
    writes to shared storage rather than executor-local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(store_root(spark), "checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def stream_checkpoint(location: str, name: str) -> str:
    """Checkpoint folder of a streaming query writing under ``location``."""
    return _join(location, "_checkpoints", name)
