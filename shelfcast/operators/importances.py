"""Aggregations over stored feature importances, with columns `exp_id`, `holdout`, `feature` and `importance`.

Null, NaN and infinite importances are treated as missing and ignored throughout.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from shelfcast.functions.numbers import finite_or_null, total
from shelfcast.operators.joins import lookup, salted_join
from shelfcast.scratch import materialize

ZERO_TOLERANCE = 1e-12
"""Importance sums within this distance of zero are treated as rounding error."""


def sum_importances(importances: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum `importance` per group and feature, returning 0 where all values are missing."""
    return importances.groupBy(*group_cols, "feature").agg(
        total(finite_or_null(col("importance"))).alias("importance")
    )


def with_shares(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add each value's fraction of its group's signed total, or null if that is zero. Null keys form a group too."""
    keyed_df = df.withColumn("_group", struct(*group_cols))
    totals = keyed_df.groupBy("_group").agg(F.sum(value_col).alias("_total"))
    share = when(F.abs("_total") > ZERO_TOLERANCE, col(value_col) / col("_total"))
    return lookup(keyed_df, totals, "_group").select(
        *df.columns, share.alias(output_col)
    )


def select_top_and_bottom_features(importances: DataFrame, n: int) -> DataFrame:
    """Return each run's `n` highest and lowest features by total importance, with `side` set to `top` or `bottom`.

    `position` is the rank from the top. The two sides are ranked separately, so no task sorts all of a run's features.
    """
    totals = materialize(sum_importances(importances, ["exp_id"]))
    # Round so that floating-point summation order does not break ties.
    run_window = Window.partitionBy("exp_id")
    rounded = F.round("importance", 9)
    top_rank = row_number().over(run_window.orderBy(rounded.desc(), asc("feature")))
    bottom_rank = row_number().over(run_window.orderBy(rounded.asc(), desc("feature")))
    top = totals.withColumns({"side": lit("top"), "position": top_rank}).filter(
        col("position") <= n
    )
    bottom = totals.withColumns({"side": lit("bottom"), "place": bottom_rank}).filter(
        col("place") <= n
    )

    counts = totals.groupBy("exp_id").agg(count("*").cast("int").alias("n_features"))
    ranked_bottom = bottom.join(counts, "exp_id").withColumn(
        "position", col("n_features") + 1 - col("place")
    )
    return top.unionByName(ranked_bottom.select(*top.columns))


def average_importances_by_run(importances: DataFrame) -> DataFrame:
    """Average `importance` per run and feature, so that runs with different numbers of folds are comparable."""
    valid_df = importances.filter(finite_or_null(col("importance")).isNotNull())
    return valid_df.groupBy("exp_id", "feature").agg(
        avg("importance").alias("importance")
    )


def compare_importances_to_parent(
    importances: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compare each feature's mean importance between a run and its parent, where both runs have importances."""
    means = materialize(average_importances_by_run(importances))
    parent_means = means.withColumnsRenamed(
        {"exp_id": "parent_id", "importance": "parent_importance"}
    )
    run_pairs = ledger.filter(col("parent_id") != col("exp_id")).select(
        "exp_id", "parent_id"
    )
    for means_df, join_key in ((means, "exp_id"), (parent_means, "parent_id")):
        run_pairs = lookup(
            run_pairs, means_df.select(join_key).distinct(), join_key, "left_semi"
        )

    run_pairs = materialize(run_pairs)
    parent_features = salted_join(
        run_pairs, parent_means, "parent_id", salt_by="exp_id"
    )
    joined_df = run_pairs.join(means, "exp_id").join(
        parent_features, ["exp_id", "feature", "parent_id"], "full"
    )
    run_value = col("importance")
    parent_value = col("parent_importance")
    return joined_df.withColumns(
        {
            "status": when(parent_value.isNull(), "added")
            .when(run_value.isNull(), "dropped")
            .otherwise("kept"),
            "delta": coalesce(run_value, lit(0)) - coalesce(parent_value, lit(0)),
        }
    )
