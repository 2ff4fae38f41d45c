"""Publish versioned monthly forecasts under one name and compare past versions with actual sales."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_sub, lit, when

from shelfcast.functions.numbers import clip
from shelfcast.functions.periods import date_to_month_no
from shelfcast.models.baseline import forecast_linear_baseline
from shelfcast.months import add_months, to_month_number, period_of
from shelfcast.operators.panel import build_panel, scale_panel
from shelfcast.operators.sales import aggregate_monthly_sales
from shelfcast.scratch import materialize, resolve_output_dir
from shelfcast.settings import SERIES_KEY, Calendar, FoldPlan
from shelfcast.sources.forecasts import LATEST_FORECAST, ForecastHistory, as_forecast
from shelfcast.sources.inputs import load_sales
from shelfcast.sources.tables import read_table


def publish_monthly_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    publish_as: str = LATEST_FORECAST,
    periods: Sequence[str] | None = None,
    folds: FoldPlan = FoldPlan(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Publish the baseline forecast for each period in order, and return all versions joined to `actual` sales.

    Each forecast uses only sales loaded by the first day of its month, so late-arriving data never changes it. By
    default, `periods` runs from the first holdout to the forecast month, then repeats the preceding month to simulate a
    late scheduler retry. Months that are already published are skipped. The `publish_as` view always points to the
    latest month's forecast, whose rows are flagged `is_current`. `actual` is clipped to the same range as forecasts,
    includes sales regardless of load date, and is null from the forecast month onward.
    """
    if periods is None:
        months = range(
            to_month_number(folds.holdout_start), calendar.forecast_month + 1
        )
        periods = list(map(period_of, [*months, *months[-2:-1]]))
    forecast_keys = read_table(spark, data_dir, "forecast_keys")
    history = ForecastHistory(spark, resolve_output_dir(spark, output_dir), publish_as)
    # Pre-aggregate by `known_from`, the first month starting on or after the load date, so all versions share one scan.
    sales = load_sales(spark, data_dir).withColumn(
        "known_from", date_to_month_no(date_sub("load_date", 1)) + 1
    )
    monthly_sales = aggregate_monthly_sales(sales, [*SERIES_KEY, "known_from"]).hint(
        "rebalance", *SERIES_KEY
    )
    series_sales = materialize(
        monthly_sales.join(forecast_keys, list(SERIES_KEY), "left_semi")
    )

    for period in periods:
        # The linear baseline uses only a one-month lag, so earlier months just indicate whether a series had started.
        history_start = max(
            calendar.history_start, add_months(min(folds.train_start, period), -1)
        )
        as_of_calendar = replace(
            calendar, history_start=history_start, forecast_period=period
        )
        as_of_sales = series_sales.filter(
            coalesce("known_from", col("month_no") + 1) <= as_of_calendar.forecast_month
        )
        # Partial aggregation barely reduces these rows, so repartition by series key to avoid a second shuffle in the
        # join to the forecast keys.
        panel = build_panel(
            as_of_sales.repartition(*SERIES_KEY), forecast_keys, as_of_calendar
        )
        predictions = forecast_linear_baseline(
            scale_panel(panel), folds.final(as_of_calendar)
        )
        history.publish(as_forecast(predictions), period, source="baseline")

    published_periods = [publication.period for publication in history.publications()]
    actual_sales = aggregate_monthly_sales(
        series_sales.filter(col("period").isin(published_periods))
    )
    actual = when(
        col("period") < calendar.forecast_period,
        clip(coalesce("item_cnt_day", lit(0.0))),
    )
    joined = (
        history.read()
        .join(forecast_keys, "id", "left")
        .join(actual_sales, [*SERIES_KEY, "period"], "left")
    )
    return joined.select(
        "version",
        "id",
        "period",
        "item_cnt_month",
        "is_current",
        actual.alias("actual"),
    )
