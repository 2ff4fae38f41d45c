"""A stored panel that is updated incrementally with each delivery, without reprocessing historical daily sales."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from shelfcast.functions.numbers import total
from shelfcast.functions.periods import to_period
from shelfcast.operators.panel import collapse_early_sales
from shelfcast.scratch import materialize
from shelfcast.settings import FORECAST_KEY, SERIES_KEY, Calendar
from shelfcast.sources import files
from shelfcast.sources.store import StoredTable

_SERIES_MONTH_KEY = [*SERIES_KEY, "month_no"]
_SUMS_SCHEMA = (
    "shop_id bigint, item_id bigint, month_no int, units double, price_sum double, n_prices bigint, n_rows bigint, "
    "open_day date, delivery string"
)
_PANEL_SCHEMA = (
    "shop_id bigint, item_id bigint, id bigint, slot int, month_no int, first_month int, item_cnt_day double, "
    "item_price double, status string, delivery string"
)
_FORECAST_SLOT = -1
_INITIAL_WATERMARK = date(1900, 1, 1)


class PanelStore:
    """Maintains an append-only table of monthly sums per delivery, and a panel table that changes are upserted into.

    A history row's `slot` is its month. The forecast row uses a reserved slot, so advancing a month overwrites it. Both
    writes use the delivery name as an idempotency key, so retrying a merge performs only the missing writes.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._sums = StoredTable(
            spark, files.join(output_dir, "panel_sums"), _SUMS_SCHEMA
        )
        self._panel = StoredTable(
            spark,
            files.join(output_dir, "panel"),
            _PANEL_SCHEMA,
            key=["id", "slot"],
            distinct_keys=True,
        )

    def is_started(self) -> bool:
        """Return whether an initial panel has been written."""
        return bool(self._panel.current())

    def merge(
        self,
        delivery: str,
        sales: DataFrame,
        series_keys: DataFrame,
        calendar: Calendar,
    ) -> None:
        """Merge a delivery of valid `sales` and advance the panel to the calendar's forecast month.

        `series_keys` and the start of the history must not change after the first delivery.
        """
        sums = _aggregate_monthly_sums(
            sales.withColumn("open_day", lit(None).cast("date")), calendar
        )
        self._sums.upsert(sums.withColumn("delivery", lit(delivery)), delivery)
        self._apply(delivery, series_keys, calendar)

    def catch_up(
        self, sales: DataFrame, series_keys: DataFrame, calendar: Calendar
    ) -> str:
        """Merge the unprocessed rows from the full set of valid `sales`, and return the generated delivery name.

        `load_date` serves as the watermark. The latest day may be incomplete, so its sums are stored separately, and
        the next call retracts them and reprocesses that day. Rows with a null load date always count towards that day.
        """
        deliveries = (
            self._sums.read().groupBy("delivery").agg(F.max("open_day")).collect()
        )  # One row per delivery.
        for delivery, _ in sorted(deliveries):
            self._apply(delivery, series_keys, calendar)
        watermark = max(
            (day for _, day in deliveries if day), default=_INITIAL_WATERMARK
        )

        load_date = col("load_date")
        recent_sales = sales.filter((load_date >= watermark) | load_date.isNull())
        row_counts = dict(
            recent_sales.groupBy(load_date)
            .count()
            .orderBy(load_date.desc_nulls_first())
            .take(2)
        )
        last_day = max(filter(None, row_counts), default=watermark)
        delivery = f"{calendar.forecast_period} {last_day} {row_counts.get(last_day, 0) + row_counts.get(None, 0)}"

        is_open = (load_date == last_day) | load_date.isNull()
        batch = recent_sales.filter(is_open | (load_date < last_day)).withColumn(
            "open_day", when(is_open, last_day)
        )
        net_sums = _aggregate_monthly_sums(batch, calendar)
        if deliveries:
            negated = {
                name: -col(name)
                for name in ("units", "price_sum", "n_prices", "n_rows")
            }
            retractions = (
                self._sums.read()
                .filter(col("open_day") == watermark)
                .withColumns(negated)
                .drop("delivery")
            )
            changes = net_sums.unionByName(retractions).groupBy(
                *_SERIES_MONTH_KEY, "open_day"
            )
            net_sums = changes.agg(*(F.sum(name).alias(name) for name in negated))
        self._sums.upsert(net_sums.withColumn("delivery", lit(delivery)), delivery)
        self._apply(delivery, series_keys, calendar)
        return delivery

    def read(self, delivery: str) -> DataFrame:
        """Read the panel. `status` is the latest `delivery`'s effect on each row: `inserted`, `revised` or `kept`."""
        return self._panel.read().select(
            *FORECAST_KEY,
            to_period(col("month_no")).alias("period"),
            "item_cnt_day",
            "item_price",
            (col("slot") == _FORECAST_SLOT).alias("is_forecast"),
            when(col("delivery") == delivery, col("status"))
            .otherwise("kept")
            .alias("status"),
        )

    def _apply(self, delivery: str, series_keys: DataFrame, calendar: Calendar) -> None:
        """Apply a delivery's stored sums to the panel. Does nothing if they have already been applied."""
        if self._panel.has(delivery):
            return
        forecast_rows = self._panel.read().filter(col("slot") == _FORECAST_SLOT)
        old_forecast = (
            forecast_rows.agg(F.max("month_no")).first()[0] or calendar.first_month - 1
        )
        if old_forecast > calendar.forecast_month:
            raise ValueError(
                f"the stored panel is already past {calendar.forecast_period}"
            )
        series = series_keys.join(
            forecast_rows.select("id", col("first_month").alias("old_first")),
            "id",
            "left",
        )
        totals = materialize(self._changed_totals(delivery, old_forecast, calendar))
        changes = _build_upsert_rows(
            series, totals, old_forecast, calendar.forecast_month
        )
        self._panel.upsert(changes.withColumn("delivery", lit(delivery)), delivery)

    def _changed_totals(
        self, delivery: str, old_forecast: int, calendar: Calendar
    ) -> DataFrame:
        """Return totals across all deliveries for the months that this delivery affects or moves into the history."""
        sums = self._sums.read().filter(col("month_no") < calendar.forecast_month)
        is_new = col("delivery") == delivery
        was_history = col("month_no") < old_forecast
        affected = sums.filter(was_history).join(
            sums.filter(is_new).select(*_SERIES_MONTH_KEY),
            _SERIES_MONTH_KEY,
            "left_semi",
        )
        changed = affected.unionByName(sums.filter(~was_history))
        return changed.groupBy(*_SERIES_MONTH_KEY).agg(
            F.sum("units").alias("item_cnt_day"),
            try_divide(F.sum("price_sum"), F.sum("n_prices")).alias("item_price"),
            (total(when(is_new, col("n_rows"))) > 0).alias("has_new_sales"),
        )


def _aggregate_monthly_sums(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate by month, using sums rather than means so deliveries are additive. Future months are kept for later."""
    by_month = collapse_early_sales(sales, calendar).groupBy(
        *_SERIES_MONTH_KEY, "open_day"
    )
    return by_month.agg(
        total("item_cnt_day").alias("units"),
        total("item_price").alias("price_sum"),
        count("item_price").alias("n_prices"),
        count_if(~col("is_early")).alias("n_rows"),
    )


def _build_upsert_rows(
    series: DataFrame, totals: DataFrame, old_forecast: int, new_forecast: int
) -> DataFrame:
    """Build panel rows for the months added at either end of each series, and for existing months with new sales."""
    month_no = col("month_no")
    first_month = col("first_month")
    old_first = col("old_first")
    by_series = totals.groupBy(*SERIES_KEY).agg(
        F.min(month_no).alias("earliest"),
        collect_list(when(col("has_new_sales"), month_no)).alias("revised"),
    )
    starts = series.join(by_series, list(SERIES_KEY), "left").withColumn(
        "first_month", least(old_first, "earliest")
    )
    start_month = coalesce(first_month, lit(new_forecast))
    backfill = _month_range(start_month, coalesce(old_first, lit(old_forecast)) - 1)
    new_months = concat(
        backfill,
        _month_range(greatest(start_month, lit(old_forecast)), lit(new_forecast)),
    )
    months = starts.withColumn(
        "month_no", explode(array_union(new_months, coalesce("revised", array())))
    )

    is_existing = (month_no == old_forecast) | month_no.between(old_first, old_forecast)
    return months.join(totals, _SERIES_MONTH_KEY, "left").select(
        *FORECAST_KEY,
        when(month_no == new_forecast, _FORECAST_SLOT)
        .otherwise(month_no)
        .alias("slot"),
        month_no,
        first_month,
        coalesce("item_cnt_day", lit(0.0)).alias("item_cnt_day"),
        "item_price",
        when(is_existing, "revised").otherwise("inserted").alias("status"),
    )


def _month_range(start: Column, end: Column) -> Column:
    """Return an array of the months from `start` to `end` inclusive, or an empty array if the range is empty."""
    return when(start <= end, sequence(start, end)).otherwise(array())
