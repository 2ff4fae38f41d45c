"""Time-based train/holdout splits, so that a model is never trained on the months it is evaluated on."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, when

from shelfcast.functions.periods import in_period_range
from shelfcast.operators.frames import explode_records, create_literal_df
from shelfcast.settings import Fold

_FOLD_SCHEMA = "fold int, train_start string, holdout_start string, holdout_end string"


def in_training(fold: Fold) -> Column:
    """Return whether the row is in the fold's training range."""
    return in_period_range(fold.train_start, fold.holdout_start)


def in_holdout(fold: Fold) -> Column:
    """Return whether the row is in the fold's holdout range."""
    return in_period_range(fold.holdout_start, fold.holdout_end)


def fold_role(fold: Fold, holdout_label: str = "holdout") -> Column:
    """Return the row's role in the fold: `train`, the `holdout_label` or `unused`."""
    return (
        when(in_training(fold), "train")
        .when(in_holdout(fold), holdout_label)
        .otherwise("unused")
    )


def assign_folds(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Replicate each row for every fold that uses it, adding `fold`, `holdout_start` and `role`."""
    exploded_df = df.select("*", explode_records(map(astuple, folds), _FOLD_SCHEMA))
    in_range_df = exploded_df.filter(
        in_period_range(col("train_start"), col("holdout_end"))
    ).drop("train_start", "holdout_end")
    return in_range_df.withColumn(
        "role", when(col("period") < col("holdout_start"), "train").otherwise("holdout")
    )


def build_fold_table(spark: SparkSession, folds: Sequence[Fold]) -> DataFrame:
    """Return one row per fold, with columns `fold` and `holdout_start`."""
    return create_literal_df(spark, map(astuple, folds), _FOLD_SCHEMA).select(
        "fold", "holdout_start"
    )


def with_mean_rmse(scores_df: DataFrame) -> DataFrame:
    """Add `mean_rmse` to a table with one row per fold. Folds are weighted equally, regardless of holdout size."""
    return scores_df.withColumn("mean_rmse", avg("rmse").over(Window.partitionBy()))
