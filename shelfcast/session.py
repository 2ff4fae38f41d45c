"""SparkSession setup with configuration tuned for the jobs. The jobs also run with Spark's defaults."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

START_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Boosting broadcasts a few kilobytes for every tree level, and each broadcast allocates a whole block.
    "spark.broadcast.blockSize": "512k",
    # Recording the Python call site of every expression dominates the cost of building a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The JVM won't JIT-compile methods above this size, and codegen for a wide feature table easily exceeds it.
WIDE_ROW_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Concurrent writers let a task write a few partitions, such as valid and rejected, without sorting all rows first.
WRITE_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "6"}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **WIDE_ROW_DEFAULTS,
    **WRITE_DEFAULTS,
}

# Spark sizes tasks by compressed bytes. A sales row is about 4 bytes compressed, but over 100 in an aggregate or sort.
SMALL_TASK_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

INPUT_BYTES_PER_PARTITION = 4 << 20

# Late sales are never dropped, so streaming state grows without bound; keep it on disk rather than on the heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Omit `master` when running under `spark-submit`.

    `settings` override all defaults in this module, and the cluster configuration overrides `SQL_DEFAULTS`.
    """
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**START_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default to the session unless its config key is already set."""
    for key, value in defaults.items():
        spark.conf.set(key, spark.conf.get(key, value))


def tune_task_size(spark: SparkSession, input_bytes: int) -> None:
    """Scale the task count with input size to keep tasks small, for data that is far larger in memory than on disk.

    Explicitly configured task sizes are preserved. The initial shuffle partition count is raised if needed, and
    adaptive query execution then coalesces the small partitions.
    """
    apply_defaults(spark, SMALL_TASK_DEFAULTS)
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    min_partitions = math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
    if min_partitions > int(
        spark.conf.get(config_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(config_key, min_partitions)
