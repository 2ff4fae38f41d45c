"""Helpers for constructing and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_label_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify these rows after a `union_by_name`."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, evaluated only once. Catalyst would inline a plain projection into each filter on it."""
    return df.withColumn(name, explode(array(expr)))


def explode_records(records: Iterable[Sequence[object]], schema: str) -> Column:
    """Return a generator expression that repeats each row per record in a small list, adding its fields as columns."""
    structs = [
        struct(*(lit(value).alias(f"_{i}") for i, value in enumerate(record)))
        for record in records
    ]
    return inline(
        array(*structs).cast(f"array<{StructType.fromDDL(schema).simpleString()}>")
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local records. Using Arrow avoids starting Python workers to read them."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
