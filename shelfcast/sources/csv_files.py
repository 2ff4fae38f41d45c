"""Reading and writing UTF-8 CSV with a header row and quotes escaped by doubling, so that any string round-trips."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, from_csv, inline
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfcast.sources import files
from shelfcast.sources.csv_records import read_records
from shelfcast.sources.store import VersionedOutput
from shelfcast.sources.task_files import is_supported_path

logger = logging.getLogger(__name__)

NULL_TOKENS = ("", "NaN", "n/a")
"""Strings that represent a missing number or date in exported files."""

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
    keep_empty_text: bool = False,
    split_large_files: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, failing on a malformed record. Without `schema`, all columns are strings.

    Empty fields are read as null; with `keep_empty_text`, a quoted empty field (`""`) stays an empty string. If `path`
    was written by `publish_csv`, the latest version is read.

    Disable `multi_line` when no field contains a line break, so that Spark can split large files across tasks. Spark
    can't split multiline CSV, so if a file is too large for one task, `read_records` finds the record boundaries
    instead. That requires a second pass; disable `split_large_files` to avoid it.
    """
    paths = VersionedOutput(spark, path).current() or [files.qualify_path(spark, path)]
    options = (
        _CSV_OPTIONS
        | {"mode": "FAILFAST"}
        | ({"nullValue": "\0"} if keep_empty_text else {})
    )
    csv_df = spark.read.options(**options, multiLine=multi_line).csv(
        paths, schema=schema
    )
    if not (multi_line and split_large_files and is_supported_path(paths[0])):
        return csv_df

    files_df = (
        spark.read.format("binaryFile")
        .load(paths)
        .selectExpr("path AS file_path", "length AS size", "path")
    )
    should_split = (F.max("size") > files.get_split_bytes(spark)) & ~bool_or(
        col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    )
    if not files_df.agg(should_split).first()[0]:
        return csv_df
    fields = from_csv(
        "record",
        csv_df.schema.toDDL(),
        {name: str(value) for name, value in options.items()},
    )
    return (
        read_records(files_df).filter(~col("is_header")).select(inline(array(fields)))
    )


def read_csv_stream(
    reader: DataStreamReader, spark: SparkSession, directory: str
) -> DataFrame:
    """Stream a directory of CSV files with single-line records as string columns. A header mismatch fails the query."""
    csv_reader = reader.schema(scan_csv(spark, directory, multi_line=False).schema)
    return csv_reader.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False).csv(
        directory
    )


def publish_csv(df: DataFrame, path: str, name: str | None = None) -> None:
    """Write `df` as the latest version of the CSV output at `path`, and log its subdirectory for other CSV readers."""
    output = VersionedOutput(df.sparkSession, path)
    output.write(df.write.format("csv").options(**_CSV_OPTIONS), name)
    logger.info("wrote %s", output.latest())
