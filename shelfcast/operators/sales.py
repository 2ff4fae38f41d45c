"""Validation and monthly aggregation of daily sales."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    dayofmonth,
    explode,
    lit,
    month,
    raise_error,
    reverse,
    split,
    when,
    xxhash64,
    year,
)

from shelfcast.functions.numbers import finite_or_null, total
from shelfcast.functions.periods import (
    date_to_month_no,
    parse_sale_date,
    to_period,
    weekday_name,
)
from shelfcast.functions.text import interaction_key
from shelfcast.operators.frames import with_column_computed_once
from shelfcast.settings import SERIES_KEY, Calendar

DATE_LOOKUP_YEARS = range(2000, 2040)
"""Years covered by the date lookup table. Other dates fall back to parsing, which is slower but equivalent."""


def parse_sales(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add `sale_day`, `month_no`, `period`, `weekday`, the series label `mkey` and a `reject_reason`.

    The reason is `bad_date`, `no_key` or, for a valid sale, null. NaN and infinite values become null. With
    `strict`, the first unparseable date fails the job instead. Supports streaming DataFrames.
    """
    dated_df = _with_sale_day(raw_df, strict).withColumn(
        "month_no", date_to_month_no(col("sale_day"))
    )
    return dated_df.withColumns(
        {
            "period": to_period(col("month_no")),
            "weekday": weekday_name(col("sale_day")),
            "mkey": series_label(),
            "item_price": finite_or_null(col("item_price")),
            "item_cnt_day": finite_or_null(col("item_cnt_day")),
            "reject_reason": when(col("sale_day").isNull(), "bad_date").when(
                ~_has_key(), "no_key"
            ),
        }
    )


def get_valid_sales(raw_df: DataFrame) -> DataFrame:
    """Return the parsed sales with both IDs and a valid date. Duplicates, returns and unknown IDs are all valid."""
    return (
        parse_sales(raw_df)
        .filter(_has_key() & col("sale_day").isNotNull())
        .drop("reject_reason")
    )


def get_rejected_sales(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the parsed sales that fail validation, with their `reject_reason`."""
    return parse_sales(raw_df, strict).filter(col("reject_reason").isNotNull())


def build_date_lookup(spark: SparkSession) -> DataFrame:
    """Map date strings (`_spelling`), with and without zero padding, to each `_day` in `DATE_LOOKUP_YEARS`."""
    start_date = date(DATE_LOOKUP_YEARS.start, 1, 1)
    end_date = date(DATE_LOOKUP_YEARS.stop, 1, 1)
    day = date_add(lit(start_date), col("id").cast("int"))
    unpadded = concat_ws(".", dayofmonth(day), month(day), year(day))
    padded = concat_ws(".", reverse(split(day.cast("string"), "-")))
    date_strings = array_distinct(array(unpadded, padded))
    days_df = spark.range((end_date - start_date).days, numPartitions=1)
    return days_df.select(day.alias("_day"), explode(date_strings).alias("_spelling"))


def series_label() -> Column:
    """Return the series key as a single `shop_item` string."""
    return interaction_key(*map(col, SERIES_KEY))


def in_history(calendar: Calendar) -> Column:
    """Return whether `month_no` falls within the calendar's history months."""
    return col("month_no").between(calendar.first_month, calendar.forecast_month - 1)


def aggregate_monthly_sales(
    sales_df: DataFrame, keys: Sequence[str] = SERIES_KEY, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate net units, unweighted mean price and sale count per key and month. Supports streaming DataFrames.

    With map-side partial aggregation, even a hot key shuffles only one row per month and task. `extra` lists
    additional aggregate expressions.
    """
    monthly_df = sales_df.groupBy(*keys, "month_no").agg(
        total("item_cnt_day").alias("item_cnt_day"),
        avg("item_price").alias("item_price"),
        count("*").alias("n_rows"),
        *extra,
    )
    return monthly_df.withColumn("period", to_period(col("month_no")))


def _with_sale_day(raw_df: DataFrame, strict: bool) -> DataFrame:
    """Convert `sale_date` to `sale_day`. Parsing would dominate the scan cost, so common dates use a lookup table."""
    date_string = col("sale_date")
    day = coalesce(
        when(col("_spelling") == date_string, col("_day")), parse_sale_date(date_string)
    )
    if strict:
        day = coalesce(
            day, raise_error(concat_ws(" ", lit("unreadable sale_date:"), date_string))
        )
    # The lookup table is fixed at under 30,000 rows, so it is safe to broadcast. Join on a hash because Spark probes
    # numeric keys much faster than strings.
    joined_df = raw_df.join(
        broadcast(build_date_lookup(raw_df.sparkSession)),
        xxhash64(date_string) == xxhash64("_spelling"),
        "left",
    )
    return with_column_computed_once(joined_df, "sale_day", day).drop(
        "_day", "_spelling"
    )


def _has_key() -> Column:
    return col("shop_id").isNotNull() & col("item_id").isNotNull()
