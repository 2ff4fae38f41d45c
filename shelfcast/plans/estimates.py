"""Approximate reports for large sales tables where exact aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.months import to_month_number
from shelfcast.operators.panel import with_item_category
from shelfcast.operators.sketches import (
    estimate_active_series,
    estimate_medians,
    find_frequent_keys,
)
from shelfcast.settings import SERIES_KEY, FoldPlan
from shelfcast.sources.inputs import load_sales
from shelfcast.sources.tables import read_table


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact sales count and approximate distinct series count per month, per year and overall."""
    return estimate_active_series(load_sales(spark, data_dir))


def approx_price_medians(
    spark: SparkSession, data_dir: str, cutoff_period: str = FoldPlan.holdout_start
) -> DataFrame:
    """Estimate the median sale price per category and overall.

    Only months before `cutoff_period` are used. It defaults to the start of the first holdout.
    """
    sales = load_sales(spark, data_dir).filter(
        col("month_no") < to_month_number(cutoff_period)
    )
    sales_with_category = with_item_category(
        sales, read_table(spark, data_dir, "item_catalog")
    )
    return estimate_medians(
        sales_with_category, "item_price", "item_category_id"
    ).withColumnRenamed("n_values", "n_prices")


def approx_busiest_series(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the series that account for more than `share` of all sales (heavy hitters) without counting every series."""
    return find_frequent_keys(load_sales(spark, data_dir), SERIES_KEY, share)
