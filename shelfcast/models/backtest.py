"""Walk-forward backtesting: train a model per fold, then compute metrics and feature importance on its holdout."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, lit, when

from shelfcast.concurrency import map_concurrently
from shelfcast.functions.numbers import actual_units, clip, rmse, from_log_scale
from shelfcast.models.forecaster import Forecaster, fit_forecasters
from shelfcast.models.importance import compute_permutation_importance
from shelfcast.operators.features import FeatureTable
from shelfcast.operators.frames import (
    with_label_columns,
    create_literal_df,
    union_by_name,
)
from shelfcast.operators.importances import with_shares
from shelfcast.operators.splits import with_mean_rmse
from shelfcast.settings import Experiment, Fold

logger = logging.getLogger(__name__)

# Map column names to the labels used in stored importance tables, for backward compatibility.
FEATURE_LABELS = {"year": "Year", "month": "Month"}

SCORE_SCHEMA = "fold int, holdout_start string, train_rows bigint, holdout_rows bigint, constant_rmse double, rmse double"

Forecasters = Mapping[Fold, Forecaster]
"""The fitted model for each fold. Fold numbers must be unique."""


class FoldScore(NamedTuple):
    """A row matching `SCORE_SCHEMA`. RMSE values are in units, or `None` if the training or holdout set is empty.

    `constant_rmse` is the RMSE of predicting the training mean for every row.
    """

    fold: int
    holdout_start: str
    train_rows: int
    holdout_rows: int = 0
    constant_rmse: float | None = None
    rmse: float | None = None


def fit_folds(
    features: FeatureTable,
    folds: Sequence[Fold],
    experiment: Experiment,
    examples: DataFrame | None = None,
) -> Forecasters:
    """Fit a model for each fold; see `fit_forecasters`."""
    return dict(
        zip(folds, fit_forecasters(features, folds, experiment, examples), strict=True)
    )


def run_backtest(
    features: FeatureTable,
    folds: Sequence[Fold],
    experiment: Experiment,
    examples: DataFrame | None = None,
) -> list[FoldScore]:
    """Fit and score each fold."""
    forecasters = fit_folds(features, folds, experiment, examples)
    return score_folds(
        build_prediction_table(features, forecasters, experiment), forecasters
    )


def build_prediction_table(
    features: FeatureTable, forecasters: Forecasters, experiment: Experiment
) -> DataFrame:
    """Return each `fold`'s holdout rows with `actual` and `predicted` units and the model's `train_rows` and `n_levels`.

    For the forecast month only, `actual` is null and `predicted` is clipped. `predicted` is null for folds with no
    training rows.
    """
    is_forecast = col("period") == experiment.calendar.forecast_period
    predicted = col("predicted")
    clipped = when(
        is_forecast, clip(predicted, experiment.series.target_bounds)
    ).otherwise(predicted)

    def predict_fold(fold: Fold) -> DataFrame:
        forecaster = forecasters[fold]
        return forecaster.predict(features.holdout(fold)).select(
            lit(fold.number).alias("fold"),
            *experiment.series.identity,
            "period",
            lit(forecaster.train_rows).cast("bigint").alias("train_rows"),
            lit(forecaster.encoding.n_levels).cast("bigint").alias("n_levels"),
            when(~is_forecast, actual_units()).alias("actual"),
            when(lit(forecaster.train_rows > 0), clipped).alias("predicted"),
        )

    return union_by_name(
        map_concurrently(features.series.sparkSession, predict_fold, forecasters)
    )


def score_folds(predictions_df: DataFrame, forecasters: Forecasters) -> list[FoldScore]:
    """Compute row counts and RMSE per fold in a single pass over the output of `build_prediction_table`."""
    train_means = {
        fold.number: model.encoding.overall_mean
        for fold, model in forecasters.items()
        if model.train_rows
    }
    mean_by_fold = create_map(
        *(lit(x) for entry in train_means.items() for x in entry)
    ).cast("map<int, double>")
    rmse_exprs = (
        rmse(predicted, col("actual"))
        for predicted in (from_log_scale(mean_by_fold[col("fold")]), col("predicted"))
    )
    metrics_by_fold = {
        number: metrics
        for number, *metrics in predictions_df.groupBy("fold")
        .agg(count("*"), *rmse_exprs)
        .collect()
    }
    scores = [
        FoldScore(
            fold.number,
            fold.holdout_start,
            forecaster.train_rows,
            *metrics_by_fold.get(fold.number, ()),
        )
        for fold, forecaster in forecasters.items()
    ]
    logger.info(
        "RMSE by holdout: %s", {score.holdout_start: score.rmse for score in scores}
    )
    return scores


def build_score_table(spark: SparkSession, scores: Sequence[FoldScore]) -> DataFrame:
    """Return one row per fold with its row counts, its RMSE values and the `mean_rmse` across all folds."""
    return with_mean_rmse(create_literal_df(spark, scores, SCORE_SCHEMA))


def build_importance_table(
    features: FeatureTable, forecasters: Forecasters, experiment: Experiment
) -> DataFrame:
    """Return the `score_drop` per fold (`holdout`) and `feature`, and its share of the fold total as `importance`."""

    def compute_fold_importance(fold: Fold) -> DataFrame:
        score_drops_df = compute_permutation_importance(
            forecasters[fold],
            features.holdout(fold),
            experiment.importance_sample,
            experiment.seed,
        )
        return with_label_columns(score_drops_df, holdout=fold.number)

    score_drops_df = union_by_name(
        map_concurrently(
            features.series.sparkSession, compute_fold_importance, forecasters
        )
    )
    labeled_df = score_drops_df.withColumnRenamed("input", "feature").replace(
        FEATURE_LABELS, subset=["feature"]
    )
    return with_shares(labeled_df, "score_drop", ["holdout"], "importance")
