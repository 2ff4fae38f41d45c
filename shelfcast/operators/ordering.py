"""Global row indices and exact medians, without moving a whole table or group into a single partition.

Rows are range-partitioned, and each partition is offset by the row count of the preceding ones. Range boundaries are
sampled, so the partitioned data is materialized first: a recomputed task could otherwise see different boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shelfcast.scratch import materialize


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add a consecutive row index beginning at `start`. `order_by` should have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    range_df = materialize(sorted_df.withColumns(position_cols))

    # Collects only one row per shuffle partition.
    stats = sorted(
        range_df.groupBy("_range")
        .agg(count("*").alias("size"), F.min("_serial").alias("first"))
        .collect()
    )
    offsets = [0] * (stats[-1]["_range"] + 1 if stats else 1)
    for partition, start_index in zip(
        stats, accumulate((partition["size"] for partition in stats), initial=start)
    ):
        offsets[partition["_range"]] = start_index - partition["first"]
    offset = lit(offsets).cast("array<bigint>")[col("_range")]
    return range_df.withColumn(output_col, col("_serial") + offset).drop(
        "_range", "_serial"
    )


def compute_exact_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's exact `median` of non-null values, averaging the middle two for an even count.

    Spark's built-in `median` holds all distinct values of a group in one task's memory; here a group can span any
    number of tasks. Null keys form a group too.
    """
    group_key = struct(*group_cols).alias("_group")
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(group_key, value_col)
        .agg(count("*").alias("_copies"))
    )
    range_df = materialize(
        counts.repartitionByRange("_group", value_col).withColumn(
            "_range", spark_partition_id()
        )
    )

    group_window = Window.partitionBy("_group")
    range_sizes = range_df.groupBy("_group", "_range").agg(
        F.sum("_copies").alias("_size")
    )
    offsets = range_sizes.withColumns(
        {
            "_before": F.sum("_size").over(group_window.orderBy("_range"))
            - col("_size"),
            "_half": F.sum("_size").over(group_window) / 2,
        }
    )
    midpoint = col("_half")
    median_ranges = offsets.filter(
        midpoint.between(col("_before"), col("_before") + col("_size"))
    )

    cum_count = col("_before") + F.sum("_copies").over(
        Window.partitionBy("_group", "_range").orderBy(value_col)
    )
    candidates = range_df.join(median_ranges, ["_group", "_range"]).withColumn(
        "_through", cum_count
    )
    median_rows = candidates.filter(
        midpoint.between(col("_through") - col("_copies"), col("_through"))
    )
    return (
        median_rows.groupBy("_group")
        .agg(avg(value_col).alias("median"))
        .select("_group.*", "median")
    )
