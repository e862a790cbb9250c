"""Spark session and working-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session needs for correct results: dates are UTC calendar dates.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that help at scale; callers may override them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (deduplicated users per bucket and day) can be large; RocksDB
    # keeps it off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "feedpulse", conf: dict | None = None) -> SparkSession:
    """Return a session configured for the jobs (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {}), **REQUIRED_CONF}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the settings the operators rely on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it so that every
    executor can reach them and a lost executor loses nothing. Only a session that runs
    on one machine gets a new temporary folder when none is named.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base and spark.sparkContext.master.split("[")[0] == "local":
        base = tempfile.mkdtemp(prefix="feedpulse-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the shared folder; return that folder."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared working folder."""
    return os.path.join(shared_dir(spark), "feedpulse", job, uuid.uuid4().hex)
