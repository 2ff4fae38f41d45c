"""Exact-size uniform sampling that depends only on the seed and the data, not on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

BUCKETS = 4096
_RANDOM_BITS = 52


def sample_by_key(df: DataFrame, key: Sequence[str], size: int, seed: int) -> DataFrame:
    """Sample up to `size` rows from a table with a unique `key`. Each task emits only its top `size` rows."""
    return df.orderBy(xxhash64(lit(seed), *key), *key).limit(size)


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` rows from a table without a unique key, treating each duplicate as a separate candidate.

    Rows are hashed into buckets. The bucket sizes determine how many rows each bucket contributes, and only the few
    contributing buckets are shuffled to count their duplicates.
    """
    if size < 1:
        raise ValueError(f"size must be positive, not {size}")
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(
        lit(seed), *df.columns, *(col(column).isNull() for column in df.columns)
    )
    hashed_df = df.withColumns(
        {"_digest": row_hash, "_bucket": pmod(row_hash, lit(BUCKETS))}
    )

    lowest_draws_df = (
        _generate_lowest_draws(hashed_df, ["_bucket"], size, seed)
        .orderBy("_draw")
        .limit(size)
    )
    quotas_df = lowest_draws_df.groupBy("_bucket").agg(count("*").alias("_quota"))
    candidates_df = hashed_df.join(
        broadcast(quotas_df), "_bucket"
    )  # Safe to broadcast: at most BUCKETS rows.

    draws_df = _generate_lowest_draws(
        candidates_df, ["_digest", "_bucket", "_quota", *df.columns], size, seed
    )
    ranked_df = draws_df.withColumn(
        "_place", row_number().over(Window.partitionBy("_bucket").orderBy("_draw"))
    )
    # The constant bound enables window group limit pushdown, so each task keeps only its top rows before the shuffle.
    return ranked_df.filter(
        (col("_place") <= size) & (col("_place") <= col("_quota"))
    ).select(*df.columns)


def _generate_lowest_draws(
    df: DataFrame, group_by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Simulate one random draw per row and return the `size` lowest per group, seeded by the first grouping column.

    The gaps between exponential order statistics are themselves exponential, so the other draws are never generated.
    """
    group_size = col("_copies")
    rank = col("_rank")
    counts_df = df.groupBy(*group_by).agg(count("*").alias("_copies"))
    ranked_df = counts_df.withColumn(
        "_rank", explode(sequence(lit(0), least(group_size, lit(size)) - 1))
    )
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), group_by[0], rank), 64 - _RANDOM_BITS
    )
    gap = -log((random_bits + 0.5) / 2**_RANDOM_BITS) / (group_size - rank)
    return ranked_df.select(
        *group_by,
        F.sum(gap).over(Window.partitionBy(*group_by).orderBy(rank)).alias("_draw"),
    )
