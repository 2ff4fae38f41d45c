"""Parallel record reader for CSV files of any size or file name, with support for multiline fields.

A line break ends a record unless it is inside a quoted field. Files are split into byte ranges, and a first pass
computes each range's quote state transition. A window over those transitions determines whether each range starts
inside a quoted field, so the second pass can read every range independently. Only a small amount of metadata per range
is shuffled, never the file contents.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lag,
    least,
    lit,
    max_by,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.functions.numbers import total
from shelfcast.sources import files
from shelfcast.sources.task_files import ByteRange, FolderListingDataSource, open_file

MAX_LISTING_TASKS = 32
"""Every listing task lists the top-level directory, so more tasks would mostly duplicate that work."""

_OPEN_COST_BYTES = 1 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "header": pa.binary(),
        "position": pa.int64(),
        "record": pa.binary(),
        "is_header": pa.bool_(),
    }
)


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list all files, including hidden and empty ones, as relative `file_path`, `size` and full `path`."""
    if not files.is_directory(spark, directory):
        raise FileNotFoundError(f"{directory} is not a folder")
    root = files.qualify_path(spark, directory)
    n_tasks = min(spark.sparkContext.defaultParallelism, MAX_LISTING_TASKS)
    spark.dataSource.register(FolderListingDataSource)
    files_df = (
        spark.read.format(FolderListingDataSource.name())
        .option("tasks", n_tasks)
        .load(root)
    )
    return files_df.withColumn("path", concat(lit(files.join(root, "")), "file_path"))


def read_records(files_df: DataFrame) -> DataFrame:
    """Read each `record` of the given UTF-8 files, with its `file_path`, byte `position` and the file's `header`.

    `files_df` has the schema returned by `list_files` and is evaluated twice. The header is a file's first record and
    is flagged by `is_header`. Byte-order marks and empty lines are skipped. A quote inside an unquoted field is treated
    as a literal, and an unterminated quote corrupts only its own line. Byte ranges are sized by
    `spark.sql.files.maxPartitionBytes`, and small files share a task.
    """
    spark, size = files_df.sparkSession, col("size")
    split_size = files.get_split_bytes(spark)
    starts = explode(sequence(lit(0), size - 1, lit(split_size))).alias("start")
    ranges = (
        files_df.where(size > 0)
        .select("*", starts)
        .withColumn("end", least(col("start") + split_size, size))
    )
    n_ranges, n_bytes = ranges.agg(count("*"), total(col("end") - col("start"))).first()
    n_tasks = min(
        max(
            (n_bytes + n_ranges * _OPEN_COST_BYTES) // split_size,
            spark.sparkContext.defaultParallelism,
        ),
        n_ranges,
    )

    def scan_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                with open_file(row["path"]) as file:
                    row.update(
                        ByteRange(row["start"], row["end"]).quoting(file)._asdict()
                    )
            yield pa.RecordBatch.from_pylist(rows)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            byte_range = ByteRange(
                row["start"], row["end"], row["in_quotes"], row["stray_quote"]
            )
            with open_file(row["path"]) as file:
                first_batch = next(
                    ByteRange(0, row["size"], False, byte_range.stray_quote).records(
                        file
                    ),
                    None,
                )
                for offsets, records in byte_range.records(file):
                    file_columns = (
                        pa.repeat(value, len(records))
                        for value in (row["file_path"], first_batch[1][0])
                    )
                    yield pa.record_batch(
                        [*file_columns, offsets, records, offsets == first_batch[0][0]],
                        _RECORD_SCHEMA,
                    )

    transitions = ranges.repartition(n_tasks or 1).mapInArrow(
        scan_quotes,
        f"{ranges.schema.toNullable().toDDL()}, resets boolean, toggles bigint, last_quote bigint",
    )
    records = (
        _with_quote_state(transitions)
        .repartition(n_tasks or 1)
        .mapInArrow(read_ranges, from_arrow_schema(_RECORD_SCHEMA))
    )
    return records.withColumns(
        {column: col(column).cast("string") for column in ("header", "record")}
    )


def _with_quote_state(ranges_df: DataFrame) -> DataFrame:
    """Add each `ByteRange`'s `in_quotes` and `stray_quote`, from the `QuoteStateTransition` of all its file's ranges."""
    file_window = Window.partitionBy("path")
    running_toggles = col("toggles_so_far")
    ordered_window = file_window.orderBy("start")
    toggles_before_reset = F.max(
        when(col("resets"), running_toggles - col("toggles")).otherwise(0)
    ).over(ordered_window)
    cumulative_df = ranges_df.withColumn(
        "toggles_so_far", F.sum("toggles").over(ordered_window)
    )
    has_unterminated_quote = max_by("ends_open", "start").over(file_window)
    return cumulative_df.withColumn(
        "ends_open", (running_toggles - toggles_before_reset) % 2 == 1
    ).withColumns(
        {
            "in_quotes": lag("ends_open", default=False).over(ordered_window),
            "stray_quote": when(
                has_unterminated_quote, F.max("last_quote").over(file_window)
            ).otherwise(-1),
        }
    )
