"""Level counts and one-hot encoding for categorical columns. Levels are stored in DataFrames to allow any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from shelfcast.operators.ordering import with_row_index

# Each level is stored in the struct field that matches its type, preserving its exact value and natural sort order.
_LEVEL_TYPES = {"whole": "bigint", "real": "double", "text": "string"}
_LEVEL_KEY = ["column_no", "level"]


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct non-null value, returning `column_no`, the `level` struct, `n_rows` and `slot`.

    `slot` is a zero-based index over all levels, ordered by column, then by numeric value or string code point.
    """
    grouped = (
        _unpivot(df, columns).filter(col("level").isNotNull()).groupBy(*_LEVEL_KEY)
    )
    return with_row_index(grouped.agg(count("*").alias("n_rows")), _LEVEL_KEY, "slot")


@dataclass(frozen=True)
class OneHotEncoding:
    """A one-hot encoding with one slot for each level seen in the training data."""

    columns: Sequence[str]
    slots: DataFrame
    width: int

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Self:
        """Learn the levels of `columns`."""
        slots_df = count_levels(train_df, columns).select(*_LEVEL_KEY, "slot")
        return cls(columns, slots_df, slots_df.count())

    def encode(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return each row's `hot_slots` in ascending order and `n_unseen`, its count of null or unseen values."""
        joined_df = _unpivot(df, self.columns).join(self.slots, _LEVEL_KEY, "left")
        return joined_df.groupBy(*key_cols).agg(
            sort_array(collect_list("slot")).alias("hot_slots"),
            count_if(col("slot").isNull()).cast("int").alias("n_unseen"),
        )


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    dtypes, levels = dict(df.dtypes), []
    for column in columns:
        target_field = (
            "whole"
            if dtypes[column].endswith("int")
            else "real" if dtypes[column] in ("float", "double") else "text"
        )
        fields = [
            (col(column) if name == target_field else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in _LEVEL_TYPES.items()
        ]
        levels.append(when(col(column).isNotNull(), struct(*fields)))
    return df.select("*", posexplode(array(*levels)).alias(*_LEVEL_KEY))
