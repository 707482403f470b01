"""Session settings and the shared working folder for checkpoints and staged tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# The reference time zone for event times.  Producers send zone-less local
# text that is defined to be UTC, so every job pins the session to UTC.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so that parsing, dates and hours are UTC."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and staged tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or the
    one given to ``SparkContext.setCheckpointDir``), which every executor can
    reach.  Only when neither is set, as in a local test session, a new
    temporary folder is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="txnscope-checkpoints-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# Settings for large inputs: adaptive execution re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions; scan splits
# and post-shuffle partitions are sized to fit executor memory.
LARGE_DATA_SETTINGS = {
    "spark.sql.session.timeZone": SESSION_TIME_ZONE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def default_session(app_name: str = "txnscope", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, adaptive execution,
    RocksDB stream state, no UI."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in LARGE_DATA_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
