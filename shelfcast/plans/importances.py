"""Report on and update the stored feature importances of all runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from shelfcast.concurrency import run_concurrently
from shelfcast.operators.importances import (
    ZERO_TOLERANCE,
    select_top_and_bottom_features,
    average_importances_by_run,
    compare_importances_to_parent,
    sum_importances,
    with_shares,
)
from shelfcast.plans.deliveries import load_importance_files
from shelfcast.scratch import resolve_output_dir
from shelfcast.sources.run_outputs import ImportanceStore
from shelfcast.sources.tables import read_table


def importance_report(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each run's top and bottom `count` features, ranked by importance summed across folds."""
    top_and_bottom = select_top_and_bottom_features(
        read_table(spark, data_dir, "run_importances"), count
    )
    return top_and_bottom.select(
        "exp_id",
        "side",
        "position",
        "feature",
        col("importance").alias("total_importance"),
    )


def importance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's importance and its `share` of the fold's signed total. Shares sum to 1 within a fold."""
    fold_keys = ["exp_id", "holdout"]
    feature_totals = sum_importances(
        read_table(spark, data_dir, "run_importances"), fold_keys
    )
    return with_shares(feature_totals, "importance", fold_keys, "share")


def importance_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feature importance across equally weighted runs, to identify features that always or never help."""
    by_feature = average_importances_by_run(
        read_table(spark, data_dir, "run_importances")
    ).groupBy("feature")
    return by_feature.agg(
        F.count("*").alias("n_runs"),
        avg("importance").alias("mean_importance"),
        F.min("importance").alias("min_importance"),
        F.max("importance").alias("max_importance"),
        count_if(col("importance") > ZERO_TOLERANCE).alias("n_runs_helpful"),
    )


def importance_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features each run added, dropped or kept relative to its parent, with the change in importance."""
    ledger = read_table(spark, data_dir, "run_ledger")
    comparison = compare_importances_to_parent(
        read_table(spark, data_dir, "run_importances"), ledger
    )
    return comparison.select(
        "exp_id",
        "feature",
        "parent_id",
        "importance",
        "parent_importance",
        "status",
        "delta",
    )


def replace_run_importances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Overwrite the stored rows of each run that has delivered importance files, and return the full store.

    A new store is initialized from `run_importances`.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    store = ImportanceStore(spark, output_dir)
    _, new_importances = run_concurrently(
        spark,
        lambda: store.start_from(read_table(spark, data_dir, "run_importances")),
        lambda: load_importance_files(spark, data_dir, output_dir, inbox_dir),
    )
    store.replace_runs(new_importances, from_file=True)
    return store.read()
