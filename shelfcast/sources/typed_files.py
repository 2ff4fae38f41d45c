"""Schema inference and column profiling for CSV files, based on all values rather than a sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from shelfcast.functions.numbers import total
from shelfcast.functions.text import parse_decimal, parse_integer
from shelfcast.operators.joins import lookup
from shelfcast.scratch import materialize
from shelfcast.sources.csv_files import NULL_TOKENS
from shelfcast.sources.inbox import Inbox

_COLUMN_KEY = ["file_path", "position"]


def describe_columns(cells_df: DataFrame) -> DataFrame:
    """Profile each column of each file in `Inbox.cells`: header `position`, name, type, counts and numeric min/max.

    `n_distinct` counts typed values, so `1.0` equals `1` in a numeric column but not in a string column.
    """
    value_counts_df = materialize(_count_distinct_values(cells_df))
    typed_df = lookup(
        value_counts_df, _infer_column_types(value_counts_df), _COLUMN_KEY
    )
    data_type = col("data_type")
    numeric_value = when(col("data_type") != "string", col("double"))
    typed_value = struct(
        *(
            when(data_type == name, col(name)).alias(name)
            for name in ("bigint", "double", "string")
        )
    )
    stats_df = typed_df.groupBy(*_COLUMN_KEY, data_type).agg(
        F.sum("count").alias("n_rows"),
        total(when(col("string").isNull(), col("count"))).alias("n_missing"),
        count_distinct(when(col("string").isNotNull(), typed_value)).alias(
            "n_distinct"
        ),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
    profile_df = _extract_column_names(cells_df).join(stats_df, _COLUMN_KEY, "left")
    return profile_df.fillna(
        {"data_type": "string", "n_rows": 0, "n_missing": 0, "n_distinct": 0}
    )


def read_typed_table(inbox: Inbox, directory: str, stem: str) -> DataFrame:
    """Read the accepted records of `directory/stem.csv`, with the column names and types from `describe_columns`."""
    cells_df = materialize(inbox.cells(inbox.locate(directory, stem)).drop("record"))
    columns_df = (
        _extract_column_names(cells_df)
        .join(
            _infer_column_types(_count_distinct_values(cells_df)), _COLUMN_KEY, "left"
        )
        .orderBy("position")
    )
    return _filter_accepted_cells(cells_df).select(
        *(
            _null_if_missing(col("fields")[position])
            .cast(data_type or "string")
            .alias(name)
            for _, position, name, data_type in columns_df.collect()
        )
    )


def _extract_column_names(cells_df: DataFrame) -> DataFrame:
    header_df = cells_df.filter("is_header").select(
        "file_path", posexplode("header").alias("position", "column_name")
    )
    default_name = concat(lit("Unnamed: "), col("position").cast("string"))
    return header_df.withColumn(
        "column_name", coalesce(nullif("column_name", lit("")), default_name)
    )


def _count_distinct_values(cells_df: DataFrame) -> DataFrame:
    """Count each column's distinct strings and parse them as each numeric type, giving null where parsing fails."""
    fields_df = _filter_accepted_cells(cells_df).select(
        "file_path", posexplode("fields").alias("position", "field")
    )
    counts_df = fields_df.groupBy(
        *_COLUMN_KEY, _null_if_missing(col("field")).alias("string")
    ).count()
    return counts_df.withColumns(
        {"bigint": parse_integer(col("string")), "double": parse_decimal(col("string"))}
    )


def _infer_column_types(value_counts_df: DataFrame) -> DataFrame:
    non_null_count = nullif(count("string"), lit(0))
    narrowest_type = when(count("bigint") == non_null_count, "bigint").when(
        count("double") == non_null_count, "double"
    )
    return value_counts_df.groupBy(*_COLUMN_KEY).agg(
        narrowest_type.otherwise("string").alias("data_type")
    )


def _filter_accepted_cells(cells_df: DataFrame) -> DataFrame:
    return cells_df.filter(~col("is_header") & col("reject_reason").isNull())


def _null_if_missing(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)
