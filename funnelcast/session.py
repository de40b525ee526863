"""Spark session and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "funnelcast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for funnel jobs.

    UTC session time (dates and hours are reported in UTC), adaptive query
    execution with partition coalescing and skew-join splitting (one
    placeholder user id can hold a large share of all events), RocksDB for
    streaming state, and no UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Per-user streaming state lives in RocksDB, off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and state written by jobs.

    This is the folder named by ``spark.checkpoint.dir``, or the one given to
    ``SparkContext.setCheckpointDir``. It has to be reachable from the driver
    and every executor, so there is no fallback to a machine-local folder:
    without either setting the call fails.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share; "
            "jobs write their tables and checkpoints there."
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
