"""Build the panel: one gap-filled monthly series per key, ending in a placeholder row for the forecast month."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from shelfcast.functions.numbers import to_log_scale
from shelfcast.functions.periods import (
    extract_month,
    to_month_no,
    to_period,
    extract_year,
)
from shelfcast.operators.sales import aggregate_monthly_sales
from shelfcast.settings import SERIES_KEY, UNIT_BOUNDS, Calendar

Scaling = Mapping[str, tuple[str, tuple[float, float]]]
"""Maps each output column to its source column and the bounds the source is clipped to."""

DEFAULT_SCALING: Scaling = {
    "y": ("item_cnt_day", UNIT_BOUNDS),
    "log_price": ("item_price", UNIT_BOUNDS),
}


def build_month_calendar(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per history month, with columns `month_no` and `period`."""
    month_no = col("id").cast("int")
    months = spark.range(calendar.first_month, calendar.forecast_month, numPartitions=1)
    return months.select(
        month_no.alias("month_no"), to_period(month_no).alias("period")
    )


def with_item_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each item's `item_category_id`, or null for items missing from the catalog."""
    return df.join(catalog.select("item_id", "item_category_id"), "item_id", "left")


def collapse_early_sales(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Move sales that predate the history into its first month, flagged `is_early` with null units and price.

    These rows only indicate that the series had already started.
    """
    is_early = col("month_no") < calendar.first_month
    return sales.drop("period").withColumns(
        {
            "is_early": is_early,
            "item_cnt_day": when(~is_early, col("item_cnt_day")),
            "item_price": when(~is_early, col("item_price")),
            "month_no": greatest("month_no", lit(calendar.first_month)),
        }
    )


def aggregate_monthly_history(
    sales: DataFrame, calendar: Calendar, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Apply `aggregate_monthly_sales` to sales before the forecast month, after collapsing early sales."""
    history = sales.filter(col("month_no") < calendar.forecast_month)
    return aggregate_monthly_sales(collapse_early_sales(history, calendar), keys).drop(
        "period", "n_rows"
    )


def build_panel(
    sales: DataFrame,
    universe: DataFrame,
    calendar: Calendar = Calendar(),
    keys: Sequence[str] = SERIES_KEY,
    full_grid: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Expand each row of `universe`, which must be distinct, to every month from its first sale to the forecast month.

    Months without sales, and the forecast month, have 0 units and a null price. A series with no sales has only its
    forecast row; with `full_grid`, every series has every month. Sales for keys not in `universe` are dropped.

    Each month with sales is exploded to fill the gap that follows it. This happens after the last shuffle, so empty
    months never cross the network, and downstream windows over the series need no extra shuffle. Neither does a write
    bucketed by series, if the bucket count is passed as `partitions`.
    """
    totals = aggregate_monthly_history(sales, calendar, keys).withColumnRenamed(
        "month_no", "sold_month"
    )
    # Use a sort-merge join: both sides grow with the data, and the window below needs its partitioning anyway.
    sparse_df = universe.join(totals.hint("merge"), list(keys), "left")
    sparse_df = sparse_df.repartition(partitions, *keys) if partitions else sparse_df

    attributes = [column for column in universe.columns if column not in keys]
    window = Window.partitionBy(*keys, *attributes).orderBy("sold_month")
    sold_month = col("sold_month")
    forecast_month = lit(calendar.forecast_month)
    month_no = col("month_no")
    anchor = coalesce(sold_month, forecast_month)
    start = (
        when(row_number().over(window) == 1, calendar.first_month).otherwise(anchor)
        if full_grid
        else anchor
    )
    end = coalesce(lead(sold_month).over(window) - 1, forecast_month)
    dense_df = sparse_df.withColumn("months", sequence(start, end)).withColumn(
        "month_no", explode("months")
    )

    return dense_df.select(
        *universe.columns,
        to_period(month_no).alias("period"),
        extract_year(month_no).alias("year"),
        extract_month(month_no).alias("month"),
        when(month_no == sold_month, col("item_cnt_day"))
        .otherwise(0.0)
        .alias("item_cnt_day"),
        when(month_no == sold_month, col("item_price")).alias("item_price"),
        (month_no == forecast_month).alias("is_forecast"),
        (month_no < anchor).alias("before_first_sale"),
    )


def extend_panel(panel: DataFrame, months: int) -> DataFrame:
    """Repeat each series' forecast placeholder row for `months` additional months."""
    steps = explode(sequence(lit(0), when(col("is_forecast"), months).otherwise(0)))
    month_no = to_month_no(col("period")) + col("step")
    shifted_cols = {
        "period": to_period(month_no),
        "year": extract_year(month_no),
        "month": extract_month(month_no),
    }
    return panel.withColumn("step", steps).withColumns(shifted_cols).drop("step")


def scale_panel(panel: DataFrame, scaling: Scaling = DEFAULT_SCALING) -> DataFrame:
    """Add clipped, log-scaled copies of numeric columns; by default the target `y` and `log_price`."""
    return panel.withColumns(
        {
            name: to_log_scale(col(source), bounds)
            for name, (source, bounds) in scaling.items()
        }
    )
