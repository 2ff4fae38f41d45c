"""Gap-filled monthly time series built from daily sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.functions.periods import month_start_date
from shelfcast.months import add_months
from shelfcast.operators.panel import DEFAULT_SCALING, Scaling, build_panel, scale_panel
from shelfcast.operators.prices import with_imputed_price
from shelfcast.operators.series import lag_name, with_lags
from shelfcast.scratch import resolve_output_dir
from shelfcast.settings import SERIES_KEY, Calendar, FoldPlan, Series
from shelfcast.sources.inputs import (
    load_panel,
    load_sales,
    load_series_panel,
    quarantine_invalid_sales,
)
from shelfcast.sources.panel_store import PanelStore
from shelfcast.sources.tables import read_table

_PANEL_ID_COLUMNS = ("id", "period", *SERIES_KEY, "item_category_id")


def monthly_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Return one row per forecast key and month since its first sale, plus a placeholder row for the forecast month.

    Invalid sales are quarantined.
    """
    panel = load_panel(spark, data_dir, calendar)
    quarantine_invalid_sales(spark, data_dir, resolve_output_dir(spark, output_dir))
    return panel.select(
        *_PANEL_ID_COLUMNS, "year", "month", "item_cnt_day", "item_price", "is_forecast"
    )


def full_grid_panel(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return a row for every forecast key and month, so models also see series before their first sale."""
    panel = load_panel(spark, data_dir, calendar, full_grid=True)
    return panel.select(
        *_PANEL_ID_COLUMNS, "item_cnt_day", "item_price", "before_first_sale"
    )


def scaled_panel(
    spark: SparkSession,
    data_dir: str,
    scaling: Scaling = DEFAULT_SCALING,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Clip and log-scale the panel's numeric columns. `y`, derived from units sold, is the training target."""
    panel = build_panel(
        load_sales(spark, data_dir),
        read_table(spark, data_dir, "forecast_keys"),
        calendar,
    )
    return scale_panel(panel, scaling).select("id", "period", *scaling)


def shop_category_panel(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("shop_id", "item_category_id"),
    lags: Sequence[int] = (1, 12),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Build a panel of unclipped units and their lags, grouped by `keys` (any of shop, item and category).

    The forecast keys determine which series appear, but the totals also include items that are not being forecast.
    """
    panel = load_series_panel(
        spark, data_dir, calendar, Series(keys)
    ).withColumnRenamed("item_cnt_day", "units")
    lagged = with_lags(panel, lags, "units", keys, prefix="units")
    return lagged.select(
        *keys, "period", "units", *(lag_name(lag, "units") for lag in lags)
    )


def impute_price(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = FoldPlan.holdout_start,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Return each panel row's price and its one-month lag.

    Missing prices are forward-filled within the series, falling back to a median of prices before `cutoff`.
    """
    imputed = with_imputed_price(load_panel(spark, data_dir, calendar), cutoff)
    return imputed.select("id", "period", "price", "price_source", "price_lag1")


def panel_month_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Incrementally refresh the stored panel up to the calendar's forecast month, merging in newly loaded sales.

    An empty store is initialized with the previous month's panel, using sales loaded through the first day of that
    panel's forecast month. `status` indicates whether the refresh inserted, revised or kept each row.
    """
    sales = load_sales(spark, data_dir)
    forecast_keys = read_table(spark, data_dir, "forecast_keys")
    prev_calendar = Calendar(
        calendar.history_start, add_months(calendar.forecast_period, -1)
    )
    store = PanelStore(spark, resolve_output_dir(spark, output_dir))
    if not store.is_started():
        store.catch_up(
            sales.filter(
                col("load_date") <= month_start_date(lit(prev_calendar.forecast_month))
            ),
            forecast_keys,
            prev_calendar,
        )
    return store.read(store.catch_up(sales, forecast_keys, calendar)).drop(*SERIES_KEY)
