"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, also put to use for Spark ML's checkpoints.

    Only a local session gets a temporary folder in its place: on a cluster, other machines could not see it.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="shelfcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return files.join(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer accurate size statistics, so
    that only tables that really are small get broadcast. The table is deleted when the application exits.
    """
    return _write_scratch(
        rows, new_scratch_path(rows.sparkSession, "scratch"), partition_by
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Like `materialize`, but preserves partitioning and row order within each partition.

    Spark deletes the files once they are unreferenced, if `spark.cleaner.referenceTracking.cleanCheckpoints` is on.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block. The table is deleted on exit and can't be read later."""
    path = new_scratch_path(rows.sparkSession, "scratch")
    try:
        yield _write_scratch(rows, path, ())
    finally:
        files.remove(rows.sparkSession, path)


def _write_scratch(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by))
    files.remove_at_exit(rows.sparkSession, path)
    scratch_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return scratch_df.select(*rows.columns) if partition_by else scratch_df
