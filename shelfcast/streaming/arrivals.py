"""A streaming file source for daily sales, and helpers for running queries over all available data."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.scratch import temporary_table
from shelfcast.session import STREAM_DEFAULTS, apply_defaults
from shelfcast.sources import files
from shelfcast.sources.csv_files import read_csv_stream
from shelfcast.sources.store import VersionedOutput
from shelfcast.sources.tables import SCHEMAS, cast_csv_columns, read_table

MIN_BATCHES = 3
"""Minimum number of micro-batches per backlog, given enough files, so that an interruption loses only some progress."""

MAX_BATCH_FILES = 10_000


def read_sales_stream(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Stream the raw rows of `daily_sales`, oldest file first.

    A directory of Parquet or CSV files is streamed in place, so the next run picks up new files. A single file can't
    be a streaming source, so whenever it changes, its new rows are first landed in `output_dir` as several Parquet files.
    """
    sales_df = read_table(spark, data_dir, "daily_sales")
    source_path = files.join(data_dir, "daily_sales.parquet")
    is_csv = not files.exists(spark, source_path)
    source_path = files.join(data_dir, "daily_sales.csv") if is_csv else source_path
    if not files.is_directory(spark, source_path):
        source_path = _append_to_landing(
            sales_df, files.get_file_version(spark, source_path), output_dir
        )
        is_csv = False

    num_files = spark.read.format("binaryFile").load(source_path).count()
    reader = spark.readStream.option(
        "maxFilesPerTrigger", min(max(num_files // MIN_BATCHES, 1), MAX_BATCH_FILES)
    )
    if is_csv:
        return cast_csv_columns(
            read_csv_stream(reader, spark, source_path), "daily_sales"
        )
    return reader.schema(SCHEMAS["daily_sales"].ddl).parquet(source_path)


def for_each_batch(
    stream_df: DataFrame, output_mode: str, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls `write_batch` per micro-batch. A restart may replay the last one with the same rows."""
    return stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )


def for_each_new_batch(
    stream_df: DataFrame,
    table: VersionedOutput,
    write_batch: Callable[[DataFrame, int, str], None],
) -> DataStreamWriter:
    """Return a writer that calls `write_batch(batch_df, batch_id, commit_name)` for micro-batches not yet in `table`."""

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so include the query ID, which is stable per checkpoint.
        commit_name = f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}.{batch_id}"
        if not table.has(commit_name):
            write_batch(batch_df, batch_id, commit_name)

    return stream_df.writeStream.foreachBatch(write_if_uncommitted)


def catch_up(spark: SparkSession, output_dir: str, **writers: DataStreamWriter) -> None:
    """Run the named queries from their checkpoints in `output_dir` and block until all available data is processed."""
    apply_defaults(spark, STREAM_DEFAULTS)
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint_dir = files.join(output_dir, "checkpoints", name)
            queries.append(
                writer.trigger(availableNow=True)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _append_to_landing(sales_df: DataFrame, version: str, output_dir: str) -> str:
    """Append new rows, preserving duplicates, to the append-only landing directory and return its path."""
    spark = sales_df.sparkSession
    landing_dir = files.join(output_dir, "landed_sales")
    marker_path = files.join(landing_dir, "_versions", version)
    if not files.exists(spark, marker_path):
        if files.exists(spark, landing_dir):
            landed_df = spark.read.schema(sales_df.schema).parquet(landing_dir)
            if not landed_df.exceptAll(sales_df).isEmpty():
                raise ValueError(
                    "daily_sales has lost or changed rows that were streamed; start a new output folder"
                )
            sales_df = sales_df.exceptAll(landed_df)
        with temporary_table(sales_df) as new_df:
            new_df.write.option(
                "maxRecordsPerFile", math.ceil(new_df.count() / MIN_BATCHES)
            ).parquet(landing_dir, mode="append")
        files.touch(spark, marker_path)
    return landing_dir
