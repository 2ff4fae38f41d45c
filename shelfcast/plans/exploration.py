"""Exploratory sales reports covering trend, seasonality and series lifecycles."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfcast.concurrency import map_concurrently
from shelfcast.functions.numbers import total
from shelfcast.functions.periods import (
    extract_month,
    to_period,
    weekday_name,
    extract_year,
)
from shelfcast.operators.bitmaps import count_series, series_pages
from shelfcast.operators.frames import with_label_columns, union_by_name
from shelfcast.operators.ordering import with_row_index
from shelfcast.operators.panel import with_item_category, build_month_calendar
from shelfcast.operators.profiling import compute_column_correlations, filter_by_values
from shelfcast.operators.sales import (
    in_history,
    aggregate_monthly_sales,
    series_label,
    parse_sales,
)
from shelfcast.operators.sampling import sample_rows
from shelfcast.scratch import resolve_output_dir, temporary_table
from shelfcast.settings import DEFAULT_SEED, SERIES_KEY, Calendar
from shelfcast.sources import files
from shelfcast.sources.inputs import load_sales
from shelfcast.sources.store import publish
from shelfcast.sources.tables import read_table

PREVIEW_ROWS = 5


def sales_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly trend and supporting reports to `exploration/<report>` and return the trend.

    Sales are parsed once and shared across reports. One monthly aggregate is reused for the trend, the activity
    ranking and the drilldown into the most active series.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    raw_sales = read_table(spark, data_dir, "daily_sales")
    with temporary_table(
        parse_sales(raw_sales).drop(
            "sale_date", "load_date", "period", "weekday", "mkey"
        )
    ) as parsed_sales:
        sales = parsed_sales.filter(col("reject_reason").isNull())
        with temporary_table(
            aggregate_monthly_sales(sales).drop("item_price", "period")
        ) as monthly_sales:
            report_builders = {
                "monthly_trend": lambda: _build_monthly_trend(monthly_sales),
                "invalid_sales_counts": lambda: _count_invalid_sales(parsed_sales),
                "sales_preview": lambda: _build_preview(sales, PREVIEW_ROWS),
                "sample_sales": lambda: sample_sales(spark, data_dir),
                "sales_correlation": lambda: _build_correlation_report(sales),
                "series_activity_rank": lambda: _rank_series(
                    _count_sales_by_series(monthly_sales)
                ),
                "sales_drilldown": lambda: _build_drilldown(
                    sales,
                    _find_outlier_filters(sales, _count_sales_by_series(monthly_sales)),
                ),
            }
            report_dir = files.join(output_dir, "exploration")
            reports = map_concurrently(
                spark,
                lambda name: publish(report_builders[name](), report_dir, name),
                report_builders,
            )
    return reports[0]


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and active series per month, along with the overall distinct series count."""
    return _build_monthly_trend(aggregate_monthly_sales(load_sales(spark, data_dir)))


def invalid_sales_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the number of invalid sales rows, in total and by reject reason."""
    return _count_invalid_sales(parse_sales(read_table(spark, data_dir, "daily_sales")))


def sales_preview(
    spark: SparkSession, data_dir: str, size: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `size` valid sales ordered by day, shop and item, with their weekday and series label."""
    return _build_preview(load_sales(spark, data_dir), size)


def sample_sales(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample raw sales rows uniformly, including invalid ones. The result is deterministic for a seed and table."""
    return sample_rows(read_table(spark, data_dir, "daily_sales"), size, seed)


def sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the numeric sales columns in long format; `same` flags the diagonal."""
    return _build_correlation_report(load_sales(spark, data_dir))


def series_activity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all series by descending sales count, breaking ties by series key. The rank is in `position`."""
    return _rank_series(
        _count_sales_by_series(
            with_label_columns(load_sales(spark, data_dir), n_rows=1)
        )
    )


def sales_drilldown(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Return the valid sales matching each of the named `filters`, which map columns to required values.

    By default, `item_shop` selects the series with the most sales, and `item_price` selects that item's sales at its
    least frequent price.
    """
    sales = load_sales(spark, data_dir)
    return _build_drilldown(
        sales,
        filters
        or _find_outlier_filters(
            sales, _count_sales_by_series(with_label_columns(sales, n_rows=1))
        ),
    )


def series_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' first and last month, and the number of months in that range with and without sales."""
    first_month = F.min("month_no")
    last_month = F.max("month_no")
    active_months = count("*").cast("int")
    by_series = aggregate_monthly_sales(load_sales(spark, data_dir)).groupBy(
        *SERIES_KEY
    )
    return by_series.agg(
        to_period(first_month).alias("first_period"),
        to_period(last_month).alias("last_period"),
        active_months.alias("active_months"),
        (last_month - first_month + 1 - active_months).alias("empty_months"),
    )


def trailing_active_series(
    spark: SparkSession,
    data_dir: str,
    spans: Sequence[int] = (1, 3, 12),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """For each history month, count the distinct series sold in the trailing `span_months`, including that month.

    Counts are exact, and a larger gap between spans indicates more intermittent demand. Sales are aggregated into
    monthly bitmaps once and merged per span, which avoids shuffling each series for every window that contains it.
    """
    if min(spans, default=0) < 1:
        raise ValueError("spans must be at least one month")
    month_no = col("month_no")
    exploded_spans = explode(lit(sorted(set(spans))))
    bitmaps = series_pages(load_sales(spark, data_dir), ["month_no"]).withColumn(
        "span_months", exploded_spans
    )
    window_bitmaps = bitmaps.withColumn(
        "month_no", explode(sequence(month_no, month_no + col("span_months") - 1))
    )
    counts = count_series(
        window_bitmaps.filter(in_history(calendar)), ["month_no", "span_months"]
    )
    windows = build_month_calendar(spark, calendar).withColumn(
        "span_months", exploded_spans
    )
    window_counts = windows.join(counts, ["month_no", "span_months"], "left")
    return window_counts.select("period", "span_months", "active_series").fillna(0)


def series_turnover(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Count started, ended, active and dormant series per history month, to show how quickly history becomes stale."""
    sale_month = col("sold")
    month_no = col("month_no")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_no")
    # Each interval covers a month with sales and any dormant months before the series' next sale.
    intervals = aggregate_monthly_sales(
        load_sales(spark, data_dir).filter(in_history(calendar))
    ).select(
        month_no.alias("sold"),
        lag(month_no).over(series_window).isNull().alias("is_first"),
        lead(month_no).over(series_window).alias("next"),
    )
    interval_months = explode(
        sequence(sale_month, coalesce(col("next") - 1, sale_month))
    )
    monthly_counts = (
        intervals.groupBy(*intervals.columns)
        .count()
        .withColumn("month_no", interval_months)
    )
    conditions = {
        "n_started": (month_no == sale_month) & col("is_first"),
        "n_ended": col("next").isNull(),
        "n_active": month_no == sale_month,
        "n_dormant": month_no > sale_month,
    }
    by_period = (
        build_month_calendar(spark, calendar)
        .join(monthly_counts, "month_no", "left")
        .groupBy("period")
    )
    return by_period.agg(
        *(
            total(when(condition, col("count"))).alias(name)
            for name, condition in conditions.items()
        )
    )


def category_seasonality(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return each category's units and seasonal index (ratio to its average month) by calendar month, flagging the peak."""
    sales = load_sales(spark, data_dir).filter(in_history(calendar))
    by_item = sales.groupBy("item_id", extract_month(col("month_no")).alias("month"))
    catalog = read_table(spark, data_dir, "item_catalog")
    units_with_category = with_item_category(
        by_item.agg(F.sum("item_cnt_day").alias("units")), catalog
    )

    years_per_month = Counter(month_no % 12 + 1 for month_no in calendar.history_months)
    units_by_month = {
        month: total(when(col("month") == month, col("units")))
        for month in range(1, 13)
    }
    month_structs = [
        struct(
            lit(month).alias("month"),
            units.alias("units"),
            try_divide(units, lit(years_per_month[month])).alias("mean_units"),
        )
        for month, units in units_by_month.items()
    ]
    by_category = units_with_category.filter(
        col("item_category_id").isNotNull()
    ).groupBy("item_category_id")
    profiles = by_category.agg(
        array(*month_structs).alias("year"),
        (total("units") / years_per_month.total()).alias("average"),
    )

    monthly_means = col("year.mean_units")
    overall_mean = col("average")
    return profiles.select("*", inline("year")).select(
        "item_category_id",
        "month",
        "units",
        "mean_units",
        when(overall_mean > 0, col("mean_units") / overall_mean).alias(
            "seasonal_index"
        ),
        (col("month") == array_position(monthly_means, array_max(monthly_means))).alias(
            "is_peak"
        ),
    )


def _build_monthly_trend(monthly_sales: DataFrame) -> DataFrame:
    month_no = col("month_no")
    # Counting each series only in its first month gives the exact distinct count in the same pass.
    flagged_sales = monthly_sales.withColumn(
        "is_first", month_no == F.min(month_no).over(Window.partitionBy(*SERIES_KEY))
    )
    monthly_totals = flagged_sales.groupBy(month_no).agg(
        F.sum("item_cnt_day").alias("units"),
        count("*").alias("active_series"),
        count_if("is_first").alias("new"),
    )
    return monthly_totals.select(
        concat(lit("_"), to_period(month_no)).alias("label"),
        extract_year(month_no).alias("year"),
        extract_month(month_no).alias("month"),
        "units",
        "active_series",
        F.sum("new")
        .over(Window.partitionBy())
        .alias("total_series"),  # Unpartitioned window is safe: one row per month.
    )


def _count_invalid_sales(parsed_sales: DataFrame) -> DataFrame:
    reason_counts = (
        count_if(col("reject_reason") == reason).alias(f"n_{reason}")
        for reason in ("bad_date", "no_key")
    )
    return parsed_sales.agg(count("reject_reason").alias("n_invalid"), *reason_counts)


def _build_preview(sales: DataFrame, size: int) -> DataFrame:
    sort_columns = ["sale_day", *SERIES_KEY, "item_price", "item_cnt_day"]
    label_columns = weekday_name(col("sale_day")).alias(
        "weekday"
    ), series_label().alias("mkey")
    return (
        sales.orderBy(*sort_columns).limit(size).select(*sort_columns, *label_columns)
    )


def _build_correlation_report(sales: DataFrame) -> DataFrame:
    with_date_parts = sales.withColumns(
        {"year": extract_year(col("month_no")), "month": extract_month(col("month_no"))}
    )
    matrix = compute_column_correlations(
        with_date_parts, [*SERIES_KEY, "item_price", "item_cnt_day", "year", "month"]
    )
    return matrix.withColumn("same", col("left_column") == col("right_column"))


def _count_sales_by_series(sales_counts: DataFrame) -> DataFrame:
    return sales_counts.groupBy(*SERIES_KEY).agg(F.sum("n_rows").alias("n_rows"))


def _rank_series(series_counts: DataFrame) -> DataFrame:
    ranked = with_row_index(series_counts, [desc("n_rows"), *SERIES_KEY], "position", 1)
    return ranked.select(
        *SERIES_KEY, series_label().alias("mkey"), "n_rows", "position"
    )


def _build_drilldown(
    sales: DataFrame, filters: Mapping[str, Mapping[str, object]]
) -> DataFrame:
    matches = (
        with_label_columns(filter_by_values(sales, values), lookup=name)
        for name, values in filters.items()
    )
    return union_by_name(matches).select(
        "lookup", "sale_day", *SERIES_KEY, "item_price", "item_cnt_day"
    )


def _find_outlier_filters(
    sales: DataFrame, series_counts: DataFrame
) -> dict[str, dict[str, object]]:
    top_series = (
        series_counts.orderBy(desc("n_rows"), *SERIES_KEY).select(*SERIES_KEY).first()
    )
    series_filter = top_series.asDict() if top_series else dict.fromkeys(SERIES_KEY)
    item_filter = {"item_id": series_filter["item_id"]}
    price_counts = (
        filter_by_values(sales, item_filter)
        .filter(col("item_price").isNotNull())
        .groupBy("item_price")
        .count()
    )
    rarest_price = price_counts.orderBy("count", "item_price").first()
    return {"item_shop": series_filter} | (
        {"item_price": item_filter | {"item_price": rarest_price["item_price"]}}
        if rarest_price
        else {}
    )
