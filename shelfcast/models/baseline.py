"""Baseline model: a least-squares regression of `y` on its one-month lag, computed with simple aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    explode,
    sqrt,
    struct,
    when,
)

from shelfcast.functions.numbers import (
    clip,
    total,
    from_log_scale,
    is_non_constant,
    weighted_mean,
)
from shelfcast.functions.periods import in_period_range
from shelfcast.operators.series import lag_name, with_lags
from shelfcast.operators.splits import assign_folds
from shelfcast.scratch import materialize
from shelfcast.settings import Fold

LAST_MONTH_COLUMN = lag_name(1)


def aggregate_fold_points(
    df: DataFrame,
    folds: Sequence[Fold],
    segments: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Aggregate rows into distinct (lag, `y`) points for each fold, with the row count as `weight`.

    Rows are aggregated before being replicated across folds, so the panel is scanned once for any number of folds.
    If the input is pre-aggregated, `weight` names the column that holds its row counts.
    """
    in_range_df = df.filter(
        in_period_range(folds[0].train_start, folds[-1].holdout_end)
    )
    # Segment breakdowns are only needed for holdout rows.
    segment_cols = [
        when(col("period") >= folds[0].holdout_start, col(column)).alias(column)
        for column in segments
    ]
    n_rows = F.sum(weight) if weight else count("*")
    return assign_folds(
        in_range_df.groupBy("period", LAST_MONTH_COLUMN, "y", *segment_cols).agg(
            n_rows.alias("weight")
        ),
        folds,
    )


def fit_linear_baselines(points_df: DataFrame) -> DataFrame:
    """Return `train_rows`, `slope` and `intercept` per fold with training rows. A constant lag gives a slope of 0."""
    x, y = col(LAST_MONTH_COLUMN), col("y")
    covariance = weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)
    variance = weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x)
    slope = when(is_non_constant(x) & (variance > 0), covariance / variance).otherwise(
        0.0
    )
    train_df = points_df.filter(col("role") == "train")
    return train_df.groupBy("fold").agg(
        F.sum("weight").alias("train_rows"),
        slope.alias("slope"),
        (weighted_mean(y) - slope * weighted_mean(x)).alias("intercept"),
    )


def predict_units(slope: Column, intercept: Column) -> Column:
    """Return the linear model's unclipped prediction in units."""
    return from_log_scale(intercept + slope * col(LAST_MONTH_COLUMN))


def forecast_linear_baseline(targets_df: DataFrame, fold: Fold) -> DataFrame:
    """Fit the fold's baseline on a scaled panel and return clipped `predicted` units per `id` for the forecast month.

    The panel is computed only once: a single pass aggregates its history into distinct points while keeping forecast
    rows separate.
    """
    lagged_df = with_lags(targets_df, [1]).withColumn(
        "id", when(col("is_forecast"), col("id"))
    )
    aggregated_df = materialize(
        lagged_df.groupBy("id", "is_forecast", "period", LAST_MONTH_COLUMN, "y").count()
    )
    coefficients = (
        fit_linear_baselines(
            aggregate_fold_points(aggregated_df, [fold], weight="count")
        )
        .select(struct("slope", "intercept"))
        .scalar()
    )
    predicted = clip(predict_units(col("line.slope"), col("line.intercept")))
    exploded_id = explode(array_repeat("id", col("count").cast("int"))).alias("id")
    return (
        aggregated_df.filter("is_forecast")
        .withColumn("line", coefficients)
        .select(exploded_id, predicted.alias("predicted"))
    )


def compute_holdout_errors(
    points_df: DataFrame, coefficients_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `rmse` and `bias` (mean error) on the holdout rows, grouped by fold and `group_cols`."""
    error = predict_units(col("slope"), col("intercept")) - from_log_scale(col("y"))
    holdout_df = points_df.filter(col("role") == "holdout").join(
        broadcast(coefficients_df), "fold", "left"
    )  # One model per fold.
    return holdout_df.groupBy("fold", *group_cols).agg(
        total("weight").alias("n_rows"),
        sqrt(weighted_mean(error * error)).alias("rmse"),
        weighted_mean(error).alias("bias"),
    )
