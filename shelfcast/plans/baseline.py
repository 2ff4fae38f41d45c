"""Backtests and forecasts for the baseline: a linear regression on last month's sales that other models must beat."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    when,
)

from shelfcast.models.baseline import (
    fit_linear_baselines,
    aggregate_fold_points,
    compute_holdout_errors,
    forecast_linear_baseline,
)
from shelfcast.operators.panel import scale_panel
from shelfcast.operators.series import with_lags
from shelfcast.operators.splits import build_fold_table, with_mean_rmse
from shelfcast.scratch import resolve_output_dir
from shelfcast.settings import Calendar, FoldPlan
from shelfcast.sources.forecasts import publish_forecast
from shelfcast.sources.inputs import load_panel, load_targets
from shelfcast.sources.run_outputs import Run, RunLedger, backtest_settings
from shelfcast.sources.tables import read_table


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    folds: FoldPlan = FoldPlan(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Return each fold's regression coefficients and RMSE in units sold, with the mean RMSE across folds."""
    validated_folds = folds.within(calendar)
    points_df = aggregate_fold_points(
        with_lags(load_targets(spark, data_dir, calendar), [1]), validated_folds
    )
    coefficients_df = fit_linear_baselines(points_df)
    errors_df = compute_holdout_errors(points_df, coefficients_df).withColumnRenamed(
        "n_rows", "holdout_rows"
    )
    scores_df = (
        build_fold_table(spark, validated_folds)
        .join(coefficients_df, "fold", "left")
        .join(errors_df, "fold", "left")
    )
    columns = (
        "fold",
        "holdout_start",
        "train_rows",
        "holdout_rows",
        "slope",
        "intercept",
        "rmse",
    )
    return with_mean_rmse(
        scores_df.select(*columns).fillna(0, ["train_rows", "holdout_rows"])
    )


def baseline_error_by_segment(
    spark: SparkSession,
    data_dir: str,
    folds: FoldPlan = FoldPlan(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Return each fold's error and bias per shop and per category. Uncategorized rows form the `no_category` segment."""
    panel_df = with_lags(scale_panel(load_panel(spark, data_dir, calendar)), [1])
    points_df = aggregate_fold_points(
        panel_df, folds.within(calendar), segments=("shop_id", "item_category_id")
    )
    category = col("item_category_id")
    segments = create_map(
        *(lit("shop"), col("shop_id")),
        *(
            when(category.isNull(), "no_category").otherwise("category"),
            coalesce(category, lit(0)),
        ),
    )
    segment_points_df = points_df.select(
        "*", explode(segments).alias("segment", "segment_id")
    )
    return compute_holdout_errors(
        segment_points_df, fit_linear_baselines(points_df), ["segment", "segment_id"]
    )


def baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment_name: str = "baseline",
    folds: FoldPlan = FoldPlan(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Fit the baseline on all training months, write each key's clipped forecast to CSV, and read the result back."""
    forecast_df = forecast_linear_baseline(
        load_targets(spark, data_dir, calendar), folds.final(calendar)
    )
    return publish_forecast(
        forecast_df, resolve_output_dir(spark, output_dir), experiment_name
    )


def record_baseline_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str | None = None,
    folds: FoldPlan = FoldPlan(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Append the baseline backtest to the run ledger as a child of the latest run, and return the ledger.

    Recording is idempotent per `run_name`, which defaults to a name derived from the settings. `is_new` flags the
    row with that name.
    """
    run_name = run_name or f"baseline {folds} {calendar}"
    ledger = RunLedger(spark, resolve_output_dir(spark, output_dir))
    ledger.start_from(read_table(spark, data_dir, "run_ledger"))
    settings = {"Model": "least squares"} | backtest_settings(folds, [1], [])
    run = Run(
        None,
        ledger.latest_id(),
        settings,
        description="Least squares on lag 1",
        run_name=run_name,
    )
    ledger.record_once(
        run, lambda: baseline_backtest(spark, data_dir, folds, calendar).collect()
    )
    return ledger.read().select(
        "exp_id",
        "parent_id",
        "score_type",
        "score",
        "benchmark_score",
        array_size("fold_scores").alias("n_folds"),
        col("run_name").eqNullSafe(run_name).alias("is_new"),
    )
