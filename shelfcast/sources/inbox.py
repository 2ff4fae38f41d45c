"""Readers for incoming CSV files with per-file headers, backed by a table of file contents or by a directory."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    left,
    length,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    substring_index,
    transform,
    when,
)

from shelfcast.functions.csv_text import (
    parse_header,
    split_fields,
    split_records,
    unquote,
)
from shelfcast.scratch import materialize
from shelfcast.sources import files
from shelfcast.sources.csv_records import list_files, read_records
from shelfcast.sources.tables import read_table

CSV_SUFFIX = ".csv"

RECORDS_PER_BLOCK = 2048
"""Number of records per block when a file stored in a single table cell is repartitioned across tasks."""


class Inbox(ABC):
    """A set of files identified by relative `file_path`. Every `path_filter` is a predicate on that column."""

    @abstractmethod
    def paths(self) -> DataFrame:
        """Return the `file_path` of every file, including empty files."""

    @abstractmethod
    def records(self, path_filter: Column) -> DataFrame:
        """Return each `record` with its `file_path`, file `header` names, increasing `position` and `is_header`."""

    def read(
        self,
        path_filter: Column,
        columns: Mapping[str, str],
        null_values: Sequence[str] = ("",),
    ) -> DataFrame:
        """Return the data records with one string column per entry in `columns` (output name to header name).

        Columns missing from a file are null. `is_ragged` flags records whose field count differs from the header's.
        """
        df = self._fields(path_filter).filter(~col("is_header"))
        field_exprs = {
            column: unquote(
                get("fields", array_position("header", header_name).cast("int") - 1)
            )
            for column, header_name in columns.items()
        }
        value_cols = [
            when(~col(column).isin(*null_values), col(column)).alias(column)
            for column in columns
        ]
        return df.withColumns(field_exprs).select(
            "file_path", "position", "record", "is_ragged", *value_cols
        )

    def cells(self, path_filter: Column) -> DataFrame:
        """Return each record with unquoted `fields` and a `reject_reason`: `field_count`, `repeated_header` or null."""
        df = self._fields(path_filter).withColumn(
            "fields", transform("fields", unquote)
        )
        is_repeated_header = ~col("is_header") & (col("fields") == col("header"))
        reason = when(col("is_ragged"), "field_count").when(
            is_repeated_header, "repeated_header"
        )
        return df.withColumn("reject_reason", reason)

    def locate(self, folder: str, stem: str) -> Column:
        """Return a predicate matching `folder/stem.csv`. Raise `FileNotFoundError` if the file does not exist."""
        path = files.join(folder, stem + CSV_SUFFIX).lstrip("/")
        if self.paths().filter(col("file_path") == path).isEmpty():
            raise FileNotFoundError(f"the inbox has no file {path}")
        return col("file_path") == path

    def table(self, folder: str, stem: str) -> DataFrame:
        """Read `folder/stem.csv` as a DataFrame of string columns. Unnamed columns are called `_c<index>`."""
        df = self._fields(self.locate(folder, stem))
        header_row = df.filter("is_header").select("header").first()
        columns = [
            nullif(unquote(get("fields", index)), lit("")).alias(name or f"_c{index}")
            for index, name in enumerate(header_row["header"] if header_row else [])
        ]
        return df.filter(~col("is_header")).select(*columns)

    def inventory(self) -> DataFrame:
        """Return the name, columns and record counts of every CSV file."""
        is_csv = col("file_path").endswith(CSV_SUFFIX)
        file_name = substring_index("file_path", "/", -1)
        by_file = self._fields(is_csv).groupBy("file_path", "header")
        counts = by_file.agg(
            count_if(~col("is_header")).alias("n_rows"),
            count_if("is_ragged").alias("n_ragged"),
        )
        file_stats = self.paths().filter(is_csv).join(counts, "file_path", "left")
        return file_stats.select(
            "file_path",
            left(file_name, length(file_name) - len(CSV_SUFFIX)).alias("table_name"),
            coalesce(array_size("header"), lit(0)).alias("n_columns"),
            concat_ws("|", "header").alias("column_names"),
            *(
                coalesce(column, lit(0)).alias(column)
                for column in ("n_rows", "n_ragged")
            ),
        )

    def _fields(self, path_filter: Column) -> DataFrame:
        df = self.records(path_filter).withColumn("fields", split_fields(col("record")))
        return df.withColumn("is_ragged", size("fields") != size("header"))


@dataclass(frozen=True)
class TableInbox(Inbox):
    """An inbox backed by a DataFrame with one `file_path` and `file_text` row per file."""

    contents: DataFrame

    def paths(self) -> DataFrame:
        return self.contents.select("file_path")

    def records(self, path_filter: Column) -> DataFrame:
        df = self.contents.filter(path_filter).select(
            "file_path", split_records(col("file_text")).alias("records")
        )
        block_starts = sequence(lit(1), size("records") + 1, lit(RECORDS_PER_BLOCK))
        # Slice before exploding to avoid copying a large file into every one of its block rows.
        block_expr = posexplode(
            transform(
                block_starts, lambda start: F.slice("records", start, RECORDS_PER_BLOCK)
            )
        )
        with_header = df.withColumn("header", parse_header(get("records", 0)))
        blocks = with_header.select(
            "file_path", "header", block_expr.alias("block_no", "block")
        )
        rows = blocks.repartition("file_path", "block_no").select(
            "*", posexplode("block").alias("at", "record")
        )
        position = col("block_no").cast("bigint") * RECORDS_PER_BLOCK + col("at")
        is_header = (position == 0).alias("is_header")
        return rows.select(
            "file_path", "header", position.alias("position"), "record", is_header
        )


@dataclass(frozen=True)
class FolderInbox(Inbox):
    """An inbox backed by the UTF-8 files under a directory, including hidden files.

    The directory is listed once on the executors and the listing is materialized, so all reads through one inbox see
    the same files. Files are read in place, and large files are split across tasks.
    """

    spark: SparkSession
    folder: str

    def paths(self) -> DataFrame:
        return self._listed.select("file_path")

    def records(self, path_filter: Column) -> DataFrame:
        return read_records(self._listed.filter(path_filter)).withColumn(
            "header", parse_header(col("header"))
        )

    @cached_property
    def _listed(self) -> DataFrame:
        return materialize(list_files(self.spark, self.folder))


def open_inbox(
    spark: SparkSession, data_dir: str, inbox_dir: str | None = None
) -> Inbox:
    """Return an inbox backed by `inbox_dir` if given, otherwise by the `inbox_files` table."""
    return (
        FolderInbox(spark, inbox_dir)
        if inbox_dir
        else TableInbox(read_table(spark, data_dir, "inbox_files"))
    )
