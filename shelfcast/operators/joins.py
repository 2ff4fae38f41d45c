"""Join helpers that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 256


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large `df` to a `lookup_df` that was aggregated by the join key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small at runtime, and otherwise splits the skewed
    partitions of `df` across tasks. Skew handling requires both sides to come directly from a shuffle, which an
    aggregate on the same key does not; rebalancing `lookup_df`, the smaller side, adds that shuffle.
    """
    return df.join(
        lookup_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def spread(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
    """Repartition a small DataFrame before it fans out. An explicit partition count prevents AQE from coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def salted_join(left: DataFrame, right: DataFrame, on: str, salt_by: str) -> DataFrame:
    """Perform a many-to-many inner join with salted keys.

    AQE detects skew from input size, so it misses keys with a large join output. Each key's `left` rows are hashed
    on `salt_by` into buckets of about `ROWS_PER_SALT` rows, and its `right` rows are replicated for each bucket.
    """
    salt_counts = left.groupBy(on).agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
    salted = lookup(left, salt_counts, on, "inner").withColumn(
        "_salt", pmod(xxhash64(salt_by), "_salts")
    )
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    replicated = lookup(right, salt_counts, on, "inner").withColumn("_salt", all_salts)
    return (
        spread(salted, on, "_salt")
        .join(spread(replicated, on, "_salt"), [on, "_salt"])
        .drop("_salt", "_salts")
    )
