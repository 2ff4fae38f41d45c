"""Ingest delivered CSV files from the `inbox_files` table, or from `inbox_dir` when it is provided.

Rejected records are written to `quarantine/<kind>_files` with their file path, position in the file and reject reason.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from shelfcast.concurrency import run_concurrently
from shelfcast.operators.frames import with_label_columns
from shelfcast.scratch import materialize, resolve_output_dir
from shelfcast.sources.deliveries import (
    read_catalog_records,
    read_importance_records,
    read_sales_records,
)
from shelfcast.sources.inbox import CSV_SUFFIX, open_inbox
from shelfcast.sources.store import quarantine
from shelfcast.sources.tables import get_materialized_table, read_table
from shelfcast.sources.typed_files import describe_columns


def folder_inventory(
    spark: SparkSession, data_dir: str, inbox_dir: str | None = None
) -> DataFrame:
    """List each CSV file as a table named after its stem, with its columns, record count and ragged record count."""
    return open_inbox(spark, data_dir, inbox_dir).inventory()


def folder_typed_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Profile each column of each CSV file: inferred type, missing and distinct value counts, minimum and maximum.

    Ragged records and repeated headers are rejected. Use `read_typed_table` to read one file with the inferred types.
    """
    cells = open_inbox(spark, data_dir, inbox_dir).cells(
        col("file_path").endswith(CSV_SUFFIX)
    )
    is_rejected = col("reject_reason").isNotNull()
    masked_columns = {
        "record": when(is_rejected, col("record")),
        "header": when(col("is_header"), col("header")),
    }
    cells = materialize(cells.withColumns(masked_columns))
    _quarantine_rejected(cells, resolve_output_dir(spark, output_dir), "typed_files")
    return describe_columns(cells)


def load_sales_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Load typed sales records from all files under `sales/`, resolving columns by name in each file."""
    records = read_sales_records(open_inbox(spark, data_dir, inbox_dir))
    return _validate_records(
        records, resolve_output_dir(spark, output_dir), "sales_files"
    ).drop("position")


def load_importance_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    exp_ids: Collection[int] | None = None,
) -> DataFrame:
    """Load the importance files of all runs, or only `exp_ids`, into one table. Legacy-format files get a null fold."""
    records = read_importance_records(open_inbox(spark, data_dir, inbox_dir), exp_ids)
    valid_records = _validate_records(
        records, resolve_output_dir(spark, output_dir), "importance_files"
    )
    return valid_records.select("exp_id", "holdout", "feature", "importance")


def merge_catalog_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert the files under `catalog/` into a stored copy of `item_catalog` and return the merged table.

    Records are deduplicated per item, keeping the entire last record by file path and position. `origin` is `kept`,
    `inserted` or `replaced`, always relative to the initial catalog, so the merge is idempotent.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    initial_catalog = read_table(spark, data_dir, "item_catalog").withColumn(
        "origin", lit("kept")
    )
    target_table = get_materialized_table(spark, output_dir, "item_catalog")
    _, records = run_concurrently(
        spark,
        lambda: target_table.create_if_absent(initial_catalog),
        lambda: _validate_records(
            read_catalog_records(open_inbox(spark, data_dir, inbox_dir)),
            output_dir,
            "catalog_files",
        ),
    )

    latest_record = max_by(
        struct("item_name", "item_category_id"), struct("file_path", "position")
    )
    updates = (
        records.groupBy("item_id")
        .agg(latest_record.alias("latest"))
        .select("item_id", "latest.*")
    )
    initial_ids = with_label_columns(
        target_table.read().filter(col("origin") != "inserted").select("item_id"),
        origin="replaced",
    )
    target_table.upsert(
        updates.join(initial_ids, "item_id", "left").fillna("inserted", ["origin"])
    )
    return target_table.read()


def _validate_records(
    records: DataFrame, output_dir: str, dataset_name: str
) -> DataFrame:
    """Quarantine rejected records and return the valid ones, materializing first so they are parsed only once."""
    parsed = materialize(records)
    _quarantine_rejected(parsed, output_dir, dataset_name)
    return parsed.filter(col("reject_reason").isNull()).drop("record", "reject_reason")


def _quarantine_rejected(
    records: DataFrame, output_dir: str, dataset_name: str
) -> None:
    rejected = records.filter(col("reject_reason").isNotNull())
    quarantine(
        rejected.select("file_path", "position", "record", "reject_reason"),
        output_dir,
        dataset_name,
    )
