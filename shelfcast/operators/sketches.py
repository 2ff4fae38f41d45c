"""Approximate aggregations using fixed-size sketches. Each task builds its own, so input rows are never shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    substring,
    when,
    xxhash64,
)

from shelfcast.functions.periods import to_period
from shelfcast.functions.text import interaction_key
from shelfcast.settings import SERIES_KEY

HLL_PRECISION = 14
"""2 ** 14 registers give a standard error of 0.8%."""

QUANTILE_ACCURACY = 1000
"""Bounds the relative rank error of an approximate median at 0.1%."""

_MERGE_GROUPS = 256


def estimate_active_series(
    sales_df: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Count sales and estimate distinct series per `span` (each month, each year and `all`) from monthly sketches."""
    sketch = hll_sketch_agg(xxhash64(*keys), HLL_PRECISION)
    monthly_df = sales_df.groupBy("month_no").agg(
        count("*").alias("n_rows"), sketch.alias("sketch")
    )
    period = to_period(col("month_no"))
    spans_df = monthly_df.withColumn(
        "span", explode(array(period, substring(period, 1, 4), lit("all")))
    )
    return spans_df.groupBy("span").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("series_estimate"),
    )


def estimate_medians(df: DataFrame, value_column: str, group_column: str) -> DataFrame:
    """Count non-null values and estimate their median per `scope`: each non-null group as a string, and `all`."""
    rollup = df.filter(col(value_column).isNotNull()).rollup(group_column)
    medians_df = rollup.agg(
        when(grouping(group_column) == 1, "all")
        .otherwise(col(group_column).cast("string"))
        .alias("scope"),
        count("*").alias("n_values"),
        percentile_approx(value_column, 0.5, QUANTILE_ACCURACY).alias(
            "median_estimate"
        ),
    )
    return medians_df.filter(col("scope").isNotNull()).drop(group_column)


def find_frequent_keys(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Find every combination of the integer `keys` that accounts for more than `share` of `total_rows`.

    `rows_estimate` never undercounts, and overcounts by less than `share / 2` of all rows, so every reported key
    accounts for at least `share / 2` of them.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    # A frequent-items sketch that tracks m keys overcounts by at most 3.5 / m of the rows.
    max_items_tracked = lit(math.ceil(10 / share))
    top_k = lit(math.ceil(2 / share))
    keyed_df = df.select(
        interaction_key(*map(col, keys)).alias("key"),
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    # Merge in two stages so that a single task doesn't receive every sketch from a large scan.
    partial_df = keyed_df.groupBy("merge_group").agg(
        count("*").alias("n_rows"),
        call_function("approx_top_k_accumulate", col("key"), max_items_tracked).alias(
            "sketch"
        ),
    )
    # Unlike a global aggregate, grouping by a constant returns no row for empty input, which has no sketches to merge.
    merged_df = partial_df.groupBy(lit("all")).agg(
        F.sum("n_rows").alias("total_rows"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_k_df = merged_df.select(
        "total_rows",
        inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
    )
    return top_k_df.filter(col("count") > share * col("total_rows")).select(
        *(
            split("item", "_")[i].cast("bigint").alias(key)
            for i, key in enumerate(keys)
        ),
        col("count").alias("rows_estimate"),
        "total_rows",
    )
