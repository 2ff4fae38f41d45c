"""Jobs that train and save the forecaster once, then batch-score later months with the saved model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfcast.functions.numbers import actual_units, clip, from_log_scale
from shelfcast.models.forecaster import fit_forecaster
from shelfcast.models.storage import StoredForecaster, save_forecaster
from shelfcast.operators.features import FeatureTable
from shelfcast.scratch import resolve_output_dir
from shelfcast.settings import Calendar, Experiment
from shelfcast.sources.inputs import load_features

ONE_HOT_EXPERIMENT = Experiment(all_categorical=True, encoding="one_hot")
"""One-hot encodes every input, including lags and counts, with one indicator per distinct training value."""


def stored_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = ONE_HOT_EXPERIMENT,
    model_name: str = "default",
) -> DataFrame:
    """Train and save a model, then reload it and score every month after its training window."""
    output_dir = resolve_output_dir(spark, output_dir)
    features = train_model(spark, data_dir, output_dir, experiment, model_name)
    return _score(StoredForecaster(spark, output_dir, model_name), features, experiment)


def train_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    experiment: Experiment = ONE_HOT_EXPERIMENT,
    model_name: str = "default",
) -> FeatureTable:
    """Fit the experiment's learner on the months before its first holdout, and save it as `models/<model_name>`."""
    features = load_features(spark, data_dir, experiment)
    fold = replace(
        experiment.final_fold(), holdout_start=experiment.folds.holdout_start
    )
    if fold.holdout_start > experiment.calendar.forecast_period:
        raise ValueError(
            f"training reaches the forecast month {experiment.calendar.forecast_period}"
        )
    save_forecaster(
        fit_forecaster(features, fold, experiment), experiment, output_dir, model_name
    )
    return features


def score_with_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_name: str = "default",
    calendar: Calendar | None = None,
) -> DataFrame:
    """Score all rows after a saved model's training window, up to and including the forecast month.

    `calendar` defaults to the one saved with the model. Each row has clipped `actual` units (null in the forecast
    month) and clipped `predicted` units (null if the model had no training rows). `width` is the feature vector length.
    For a one-hot model, `n_unseen` counts the row's inputs that set no indicator. Nothing is refitted, and scoring
    fails if the data is missing one of the model's input columns.
    """
    stored_model = StoredForecaster(spark, output_dir, model_name)
    experiment = replace(
        stored_model.experiment, calendar=calendar or stored_model.experiment.calendar
    )
    return _score(stored_model, load_features(spark, data_dir, experiment), experiment)


def _score(
    stored_model: StoredForecaster, features: FeatureTable, experiment: Experiment
) -> DataFrame:
    forecaster = stored_model.load(features.name_tables)
    period = col("period")
    encoding = forecaster.encoding
    scoring_df = features.series.filter(period >= experiment.folds.holdout_start)
    predicted = clip(from_log_scale(col("prediction")), experiment.series.target_bounds)
    return forecaster.with_prediction(forecaster.with_unseen(scoring_df)).select(
        *experiment.series.identity,
        period,
        lit(encoding.width).cast("bigint").alias("width"),
        "n_unseen",
        when(period < experiment.calendar.forecast_period, actual_units()).alias(
            "actual"
        ),
        when(lit(forecaster.train_rows > 0), predicted).alias("predicted"),
    )
