"""Streaming updates of forecast features and errors, including arbitrarily late sales and returns.

The state holds one row per series with unclipped monthly sums, since a later return can offset a month's sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    sqrt,
    transform,
    when,
)

from shelfcast.functions.numbers import clip, to_log_scale, total
from shelfcast.operators.sales import get_valid_sales
from shelfcast.operators.series import lag_name
from shelfcast.scratch import materialize, resolve_output_dir, temporary_table
from shelfcast.settings import SERIES_KEY, Calendar
from shelfcast.sources import files
from shelfcast.sources.store import StoredTable
from shelfcast.sources.tables import read_table
from shelfcast.streaming.arrivals import catch_up, for_each_batch, read_sales_stream


def stream_forecast_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lags: Sequence[int] = (1, 2, 3, 12),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Update and return the `forecast_features` table: each key's lag and recency features for the forecast month.

    Every key is initialized with zeros, and each micro-batch upserts the keys it has sales for.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    keys_df = read_table(spark, data_dir, "forecast_keys")
    units_df = _aggregate_units_by_lag(
        read_sales_stream(spark, data_dir, output_dir),
        calendar,
        len(calendar.history_months),
    )

    lag_features = [
        to_log_scale(_get_units_at_lag(lag)).alias(lag_name(lag)) for lag in lags
    ]
    recency = array_position(transform("units", lambda units: units > 0), True).cast(
        "int"
    )
    columns = ["id", *lag_features, recency.alias("months_since_sale")]
    initial_df = keys_df.withColumn("units", array(lit(0.0))).select(*columns)
    features_table = StoredTable(
        spark,
        files.join(output_dir, "forecast_features"),
        initial_df.schema,
        key=["id"],
    )
    features_table.create_if_absent(initial_df)

    updates_df = units_df.join(keys_df, list(SERIES_KEY)).select(*columns)
    catch_up(
        spark,
        output_dir,
        forecast_features=for_each_batch(updates_df, "update", features_table.upsert),
    )
    return features_table.read()


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Update and return the `forecast_error` table: each shop's naive forecast error for the last history month.

    The naive forecast is the previous month's units. Forecasts and actuals are clipped per key, and keys without sales
    count as exact zeros. Each micro-batch upserts its changed keys into `forecast_error_keys`, then recomputes the
    error for the affected shops only.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    keys_df = read_table(spark, data_dir, "forecast_keys")
    units_df = _aggregate_units_by_lag(
        read_sales_stream(spark, data_dir, output_dir), calendar, months=2
    )
    clipped_columns = clip(_get_units_at_lag(2)).alias("forecast"), clip(
        _get_units_at_lag(1)
    ).alias("actual")
    updates_df = units_df.join(keys_df, list(SERIES_KEY)).select(
        "id", "shop_id", *clipped_columns
    )
    zero_columns = lit(0.0).alias("forecast"), lit(0.0).alias("actual")
    shops_df = materialize(
        keys_df.groupBy("shop_id").agg(count("*").alias("n_keys"), *zero_columns)
    )
    keys_table = StoredTable(
        spark,
        files.join(output_dir, "forecast_error_keys"),
        updates_df.schema,
        key=["id"],
    )
    error_table = StoredTable(
        spark,
        files.join(output_dir, "forecast_error"),
        _aggregate_shop_errors(shops_df).schema,
        key=["shop_id"],
    )
    error_table.create_if_absent(_aggregate_shop_errors(shops_df))

    def write_batch(batch_df: DataFrame) -> None:
        with temporary_table(batch_df) as changed_df:
            keys_table.upsert(changed_df)
            combined_df = shops_df.unionByName(
                keys_table.read(), allowMissingColumns=True
            )
            error_table.upsert(
                _aggregate_shop_errors(
                    combined_df.join(
                        changed_df.select("shop_id").distinct(), "shop_id", "left_semi"
                    )
                )
            )

    catch_up(
        spark,
        output_dir,
        forecast_error=for_each_batch(updates_df, "update", write_batch),
    )
    return error_table.read()


def _aggregate_units_by_lag(
    raw_df: DataFrame, calendar: Calendar, months: int
) -> DataFrame:
    """Sum each series' monthly units for the `months` before the forecast month into a `units` array, latest first."""
    months_ago = calendar.forecast_month - col("month_no")
    monthly_sums = [
        total(when(months_ago == lag, col("item_cnt_day")))
        for lag in range(1, months + 1)
    ]
    return (
        get_valid_sales(raw_df)
        .filter(months_ago.between(1, months))
        .groupBy(*SERIES_KEY)
        .agg(array(*monthly_sums).alias("units"))
    )


def _get_units_at_lag(lag: int) -> Column:
    return coalesce(get("units", lag - 1), lit(0.0))


def _aggregate_shop_errors(df: DataFrame) -> DataFrame:
    squared_error = F.pow(col("forecast") - col("actual"), 2)
    return df.groupBy("shop_id").agg(
        F.sum("n_keys").alias("n_keys"),
        F.sum("forecast").alias("forecast_units"),
        F.sum("actual").alias("actual_units"),
        sqrt(F.sum(squared_error) / F.sum("n_keys")).alias("rmse"),
    )
