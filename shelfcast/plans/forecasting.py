"""Backtesting, feature importance and forecasting with the boosted-tree model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfcast.functions.numbers import actual_units
from shelfcast.models.backtest import (
    fit_folds,
    build_importance_table,
    build_prediction_table,
    run_backtest,
    build_score_table,
)
from shelfcast.models.forecaster import fit_forecaster
from shelfcast.operators.features import FeatureTable
from shelfcast.scratch import resolve_output_dir
from shelfcast.settings import Experiment
from shelfcast.sources.forecasts import publish_forecast
from shelfcast.sources.inputs import load_features, load_fold_features
from shelfcast.sources.store import publish


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = Experiment(),
    experiment_name: str = "default",
) -> DataFrame:
    """Fit and score a new model for each fold, and write the scores and their mean to `backtests/<name>`."""
    folds = experiment.backtest_folds()
    scores = run_backtest(
        load_features(spark, data_dir, experiment, folds), folds, experiment
    )
    return publish(
        build_score_table(spark, scores),
        resolve_output_dir(spark, output_dir),
        "backtests",
        experiment_name,
    )


def full_grid_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = Experiment(),
) -> DataFrame:
    """Backtest on every key in every month, including keys that never sold, so recency does not leak the target."""
    return walk_forward_backtest(
        spark, data_dir, output_dir, replace(experiment, full_grid=True), "full_grid"
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, experiment: Experiment = Experiment()
) -> DataFrame:
    """Return the clipped `actual` units and unclipped `predicted` units for each row of the first holdout."""
    fold = experiment.first_fold()
    features = load_features(spark, data_dir, experiment, [fold])
    predictions = fit_forecaster(features, fold, experiment).predict(
        features.holdout(fold)
    )
    return predictions.select(
        "id", *experiment.series.key, actual_units().alias("actual"), "predicted"
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = Experiment(),
    experiment_name: str = "default",
) -> DataFrame:
    """Measure how much each fold's score degrades when a feature is permuted, and write it to `importances/<name>`."""
    folds = experiment.backtest_folds()
    features = load_features(spark, data_dir, experiment, folds)
    importances = build_importance_table(
        features, fit_folds(features, folds, experiment), experiment
    )
    return publish(
        importances,
        resolve_output_dir(spark, output_dir),
        "importances",
        experiment_name,
    )


def final_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = Experiment(),
    experiment_name: str = "default",
) -> DataFrame:
    """Refit on all training months, write each key's clipped forecast as CSV, and return the written data."""
    features = load_features(spark, data_dir, experiment, [experiment.final_fold()])
    return _fit_and_publish_forecast(features, experiment, output_dir, experiment_name)


def full_grid_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = Experiment(),
    experiment_name: str = "full_grid",
) -> DataFrame:
    """Forecast with a model also trained on the months before each key's first sale, to avoid overpredicting unsold keys.

    `sales_history` indicates whether a key sold last month (`recent`), only in earlier months (`lapsed`) or `never`.
    """
    if not experiment.features.recency:
        raise ValueError(
            "the sales history of a key is read from its recency, which the experiment leaves out"
        )
    experiment, id_columns = replace(experiment, full_grid=True), list(
        experiment.series.identity
    )
    features = load_fold_features(spark, data_dir, experiment, experiment.final_fold())
    forecast = _fit_and_publish_forecast(
        features, experiment, output_dir, experiment_name
    )

    recency = col("months_since_sale")
    sales_history = (
        when(recency == 0, "never")
        .when(recency == 1, "recent")
        .otherwise("lapsed")
        .alias("sales_history")
    )
    return (
        features.holdout(experiment.final_fold())
        .select(*id_columns, sales_history)
        .join(forecast, id_columns)
    )


def _fit_and_publish_forecast(
    features: FeatureTable, experiment: Experiment, output_dir: str | None, name: str
) -> DataFrame:
    predictions = build_prediction_table(
        features, fit_folds(features, [experiment.final_fold()], experiment), experiment
    )
    output_dir = resolve_output_dir(predictions.sparkSession, output_dir)
    return publish_forecast(predictions, output_dir, name, experiment.series.identity)
