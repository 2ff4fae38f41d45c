"""Input table schemas and readers."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, when

from shelfcast.session import tune_task_size
from shelfcast.sources import files
from shelfcast.sources.csv_files import NULL_TOKENS, scan_csv
from shelfcast.sources.store import StoredTable


class SchemaError(ValueError):
    """Raised when an input is missing a declared column or has a column type that cannot be cast safely."""


@dataclass(frozen=True)
class TableSchema:
    """A table's column names and types, CSV read options, and materialized table settings."""

    columns: Mapping[str, str]
    csv_headers: Mapping[str, str] = field(default_factory=dict)
    optional_in_csv: tuple[str, ...] = ()
    has_free_text: bool = True
    stored_columns: Mapping[str, str] = field(default_factory=dict)
    stored_key: tuple[str, ...] = ()
    stored_partitions: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(map(" ".join, self.columns.items()))

    @property
    def stored_ddl(self) -> str:
        return ", ".join([self.ddl, *map(" ".join, self.stored_columns.items())])


SCHEMAS = {
    "daily_sales": TableSchema(
        {
            "sale_date": "string",
            "shop_id": "bigint",
            "item_id": "bigint",
            "item_price": "double",
            "item_cnt_day": "double",
            "load_date": "date",
        },
        csv_headers={"date": "sale_date"},
        optional_in_csv=("load_date",),
        has_free_text=False,
    ),
    "forecast_keys": TableSchema(
        {"id": "bigint", "shop_id": "bigint", "item_id": "bigint"},
        csv_headers={"ID": "id"},
        has_free_text=False,
    ),
    "item_catalog": TableSchema(
        {"item_id": "bigint", "item_name": "string", "item_category_id": "bigint"},
        stored_columns={"origin": "string"},
        stored_key=("item_id",),
    ),
    "shops": TableSchema({"shop_id": "bigint", "shop_name": "string"}),
    "item_categories": TableSchema(
        {"item_category_id": "bigint", "item_category_name": "string"}
    ),
    "shops_en": TableSchema({"shop_id": "bigint", "shop_name_en": "string"}),
    "item_categories_en": TableSchema(
        {"item_category_id": "bigint", "item_category_name_en": "string"}
    ),
    "name_translations": TableSchema(
        {"source_text": "string", "target_text": "string"}
    ),
    "run_ledger": TableSchema(
        {
            "exp_id": "bigint",
            "project_name": "string",
            "parent_id": "bigint",
            "description": "string",
            "start_time": "timestamp_ntz",
            "end_time": "timestamp_ntz",
            "score_type": "string",
            "score": "double",
            "benchmark_score": "double",
            "params": "string",
        },
        # Header names written by the experiment logger.
        csv_headers={
            "ProjectName": "project_name",
            "ExpID": "exp_id",
            "ParentID": "parent_id",
            "Description": "description",
            "StartTime": "start_time",
            "EndTime": "end_time",
            "ScoreType": "score_type",
            "Score": "score",
            "Benchmark": "benchmark_score",
            "Params": "params",
        },
        stored_columns={
            "run_name": "string",
            "status": "string",
            "error": "string",
            "fold_scores": "array<struct<fold: int, holdout_start: string, rmse: double>>",
            "forecast_path": "string",
        },
        stored_key=("exp_id",),
    ),
    "run_importances": TableSchema(
        {
            "exp_id": "bigint",
            "holdout": "int",
            "feature": "string",
            "importance": "double",
        },
        stored_columns={"from_file": "boolean", "exp_id_range": "bigint"},
        stored_key=("exp_id",),
        stored_partitions=("exp_id_range",),
    ),
    "inbox_files": TableSchema({"file_path": "string", "file_text": "string"}),
    "documents": TableSchema({"doc_id": "bigint", "text": "string"}),
}

# Source types that can be safely cast to each declared type.
_SAFE_SOURCE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp_ntz": {"timestamp"},
}


def table_exists(spark: SparkSession, directory: str, name: str) -> bool:
    """Return whether the table exists in any format that `read_table` supports."""
    has_file = any(
        files.exists(spark, files.join(directory, f"{name}.{ext}"))
        for ext in ("parquet", "csv")
    )
    return has_file or _is_materialized(spark, directory, name)


def get_materialized_table(
    spark: SparkSession, directory: str, name: str
) -> StoredTable:
    """Return the materialized copy of a table that jobs maintain in their output directory."""
    schema = SCHEMAS[name]
    path = files.join(directory, name)
    return StoredTable(
        spark,
        path,
        schema.stored_ddl,
        schema.stored_key,
        schema.stored_partitions,
        shared=True,
    )


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the declared columns from `directory/name.parquet`, falling back to `directory/name.csv` with a header.

    A materialized table (see `get_materialized_table`) takes precedence over both, so one job's output directory can
    be another's input. Reading `daily_sales` also calls `tune_task_size` on the session.
    """
    if _is_materialized(spark, directory, name):
        return conform_to_schema(
            get_materialized_table(spark, directory, name).read(), name
        )
    parquet_path = files.join(directory, f"{name}.parquet")
    csv_path = files.join(directory, f"{name}.csv")
    is_parquet = files.exists(spark, parquet_path)
    if not (is_parquet or files.exists(spark, csv_path)):
        raise FileNotFoundError(f"neither {parquet_path} nor {csv_path} exists")
    if name == "daily_sales":
        tune_task_size(
            spark, files.get_size_bytes(spark, parquet_path if is_parquet else csv_path)
        )
    return (
        conform_to_schema(spark.read.parquet(parquet_path), name)
        if is_parquet
        else read_csv_table(spark, directory, name)
    )


def read_csv_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the declared columns of `directory/name.csv` by header name, since Spark applies a schema by position."""
    raw_df = scan_csv(
        spark,
        files.join(directory, f"{name}.csv"),
        multi_line=SCHEMAS[name].has_free_text,
    )
    return cast_csv_columns(raw_df, name)


def cast_csv_columns(raw_df: DataFrame, name: str) -> DataFrame:
    """Rename and cast raw CSV string columns to the schema of table `name`. Also supports streaming DataFrames."""
    schema = SCHEMAS[name]
    raw_df = raw_df.withColumnsRenamed(dict(schema.csv_headers))
    raw_df = raw_df.withColumns(
        {
            column: lit(None)
            for column in schema.optional_in_csv
            if column not in raw_df.columns
        }
    )
    column_types = {
        column: data_type
        for column, data_type in schema.columns.items()
        if column in raw_df.columns
    }
    return conform_to_schema(
        raw_df.select(
            *(
                _cast_string_column(column, data_type)
                for column, data_type in column_types.items()
            )
        ),
        name,
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate `df` against the schema of table `name`, then select and cast the declared columns in order."""
    expected_types = SCHEMAS[name].columns
    actual_types = dict(df.dtypes)
    if missing := [column for column in expected_types if column not in actual_types]:
        raise SchemaError(f"{name} lacks the columns {missing}")
    for column, data_type in expected_types.items():
        if actual_types[column] not in {
            data_type,
            "void",
            *_SAFE_SOURCE_TYPES.get(data_type, ()),
        }:
            raise SchemaError(
                f"{name}.{column} is {actual_types[column]}, not {data_type}"
            )
    return df.select(
        *(col(column).cast(data_type) for column, data_type in expected_types.items())
    )


def _is_materialized(spark: SparkSession, directory: str, name: str) -> bool:
    return bool(
        SCHEMAS[name].stored_key
        and get_materialized_table(spark, directory, name).current()
    )


def _cast_string_column(column: str, data_type: str) -> Column:
    raw_value = col(column)
    if data_type == "string":
        return raw_value
    # Tools without nullable integer types write 7 as 7.0.
    value = (
        regexp_replace(raw_value, r"\.0\z", "")
        if data_type.endswith("int")
        else raw_value
    )
    return when(~raw_value.isin(*NULL_TOKENS), value.cast(data_type)).alias(column)
