"""Lag, rolling mean and recency features. All use only months before the current row's, to avoid target leakage.

Window partitions hold one row per month, so their size is bounded by the calendar regardless of sales volume.
Row-based frames are equivalent to month-based ones because the panel has no gaps.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, last, lit, row_number, when

from shelfcast.functions.numbers import to_log_scale
from shelfcast.functions.periods import period_diff
from shelfcast.operators.panel import aggregate_monthly_history
from shelfcast.settings import FORECAST_KEY, SERIES_KEY, Calendar

LAG_PREFIX = "item_cnt_day"


def lag_name(lag: int, prefix: str = LAG_PREFIX) -> str:
    """Return the name of a lag column."""
    return f"{prefix}_lag{lag}"


def rolling_mean_name(months: int) -> str:
    """Return the name of a rolling mean column."""
    return f"rolling_mean_{months}"


def with_lags(
    panel_df: DataFrame,
    lags: Iterable[int],
    column: str = "y",
    series: Sequence[str] = FORECAST_KEY,
    prefix: str = LAG_PREFIX,
) -> DataFrame:
    """Add `<prefix>_lag<k>` for each k: the value k months earlier, or 0 before the series starts."""
    window = series_window(series)
    return panel_df.withColumns(
        {lag_name(lag, prefix): F.lag(column, lag, 0.0).over(window) for lag in lags}
    )


def with_rolling_means(
    panel_df: DataFrame,
    windows: Iterable[int],
    column: str = "y",
    series: Sequence[str] = FORECAST_KEY,
) -> DataFrame:
    """Add `rolling_mean_<n>` for each n: the mean of the previous n months, or 0 if there are fewer than n."""
    window = series_window(series)
    n_preceding = row_number().over(window) - 1
    means = {
        months: avg(column).over(window.rowsBetween(-months, -1)) for months in windows
    }
    return panel_df.withColumns(
        {
            rolling_mean_name(n): when(n_preceding >= n, mean).otherwise(0.0)
            for n, mean in means.items()
        }
    )


def with_recency(
    panel_df: DataFrame, column: str = "y", series: Sequence[str] = FORECAST_KEY
) -> DataFrame:
    """Add `last_sale_period`, the latest prior month with a positive value, and `months_since_sale` (0 if none)."""
    history_window = series_window(series).rowsBetween(Window.unboundedPreceding, -1)
    last_sale = last(when(col(column) > 0, col("period")), ignorenulls=True).over(
        history_window
    )
    months_since_sale = coalesce(
        period_diff(col("period"), col("last_sale_period")), lit(0)
    )
    return panel_df.withColumn("last_sale_period", last_sale).withColumn(
        "months_since_sale", months_since_sale
    )


def build_forecast_features(
    sales_df: DataFrame,
    universe_df: DataFrame,
    calendar: Calendar,
    lags: Iterable[int],
    windows: Iterable[int],
) -> DataFrame:
    """Compute lags, rolling means and recency for the forecast rows only, without building the full panel."""
    months_ago = calendar.forecast_month - col("month_no")
    y = to_log_scale(col("item_cnt_day"))
    features = {lag_name(lag): F.max(when(months_ago == lag, y)) for lag in lags}
    for months in windows:
        features[rolling_mean_name(months)] = when(
            F.max(months_ago) >= months, F.sum(when(months_ago <= months, y)) / months
        )
    features["months_since_sale"] = F.min(when(y > 0, months_ago))

    agg_exprs = [expr.alias(name) for name, expr in features.items()]
    features_df = (
        aggregate_monthly_history(sales_df, calendar)
        .groupBy(*SERIES_KEY)
        .agg(*agg_exprs)
    )
    return (
        universe_df.join(features_df, list(SERIES_KEY), "left")
        .select(*universe_df.columns, *features)
        .fillna(0, list(features))
    )


def series_window(series: Sequence[str] = FORECAST_KEY) -> WindowSpec:
    """Return a window partitioned by series and ordered by month."""
    return Window.partitionBy(*series).orderBy("period")
