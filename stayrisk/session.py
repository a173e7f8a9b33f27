"""Spark session set-up for the command line and for tests."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

# HotSpot does not JIT-compile methods over 8,000 bytes, and whole-stage codegen for all features is four times that.
_CODEGEN_LIMITS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "32",
}
# An encounter takes about 20 bytes in Parquet and 300 in a sort, so the default 128 MB split would spill 2 GB per task.
_SPLIT_SIZE_LIMIT = {"spark.sql.files.maxPartitionBytes": "16m"}
STORED_BYTES_PER_PARTITION = 2**23
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    **_CODEGEN_LIMITS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("stayrisk").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_task_limits(spark: SparkSession) -> None:
    """Set codegen and split size limits, unless already configured, to allow JIT compilation and avoid sort spills."""
    for key, value in (_CODEGEN_LIMITS | _SPLIT_SIZE_LIMIT).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def scale_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Increase the initial shuffle partition count if the table size requires it. AQE coalesces small partitions."""
    required_partitions = math.ceil(stored_bytes / STORED_BYTES_PER_PARTITION)
    if required_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, required_partitions)
