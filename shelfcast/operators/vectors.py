"""Sparse Spark ML vectors from long-format tables, for feature sets too large for one column per feature.

Features are indexed by a distributed sort, and the index remains a DataFrame. It is never collected, put into a schema
or attached as metadata, so the cost of a row depends only on its non-zero entries, not on the number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from shelfcast.operators.ordering import with_row_index


@dataclass(frozen=True)
class InputIndex:
    """A feature index: `inputs` maps each distinct value of the `names` columns to a `slot` below `width`, in sort order."""

    inputs: DataFrame
    names: Sequence[str]
    width: int

    @classmethod
    def fit(cls, entries_df: DataFrame, names: Sequence[str]) -> Self:
        """Index the distinct features in `entries_df`, ignoring rows with a null in any of the `names` columns."""
        index_df = with_row_index(
            entries_df.select(*names).dropna().distinct(), names, "slot"
        )
        return cls(index_df, names, index_df.count())

    def vectorize(
        self,
        df: DataFrame,
        entries_df: DataFrame,
        key: str,
        output_column: str = "features",
    ) -> DataFrame:
        """Add a sparse vector `output_column` built from `entries_df`, and `n_active`, its number of non-zero values.

        `entries_df` must have at most one `value` per key and feature. Unseen features are ignored, so the index can be
        applied to new data, and a row without entries gets a zero vector. Spark ML rejects empty vectors, so an empty
        index produces a single slot that is always 0.
        """
        indexed_df = entries_df.filter(col("value") != 0).join(
            self.inputs, list(self.names)
        )
        entry = struct(
            col("slot").cast("int").alias("slot"),
            col("value").cast("double").alias("value"),
        )
        grouped_df = indexed_df.groupBy(key).agg(
            sort_array(collect_list(entry)).alias("_entries")
        )
        row_entries = coalesce("_entries", array())
        size = max(self.width, 1)
        vector = sparse_vector(size, row_entries["slot"], row_entries["value"]).alias(
            output_column, metadata={"ml_attr": {"num_attrs": size}}
        )
        return df.join(grouped_df, key, "left").select(
            *df.columns, vector, F.size(row_entries).alias("n_active")
        )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending `indices` and their `values`. A JSON round trip avoids a Python UDF."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]
