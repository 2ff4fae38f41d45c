"""Impute missing panel prices for months without sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    last,
    lit,
    row_number,
    when,
)

from shelfcast.operators.ordering import compute_exact_medians
from shelfcast.operators.series import series_window
from shelfcast.scratch import materialize
from shelfcast.settings import FORECAST_KEY


def with_imputed_price(
    panel: DataFrame,
    cutoff: str,
    group_col: str = "item_category_id",
    series_keys: Sequence[str] = FORECAST_KEY,
) -> DataFrame:
    """Add the imputed `price`, its `price_source`, and `price_lag1`, the previous month's imputed price.

    Sources in priority order: `observed`, `carried` (forward-filled within the series), the `category` median, the
    `overall` median. Medians use only months before `cutoff` to avoid leaking holdout data. Only the lagged price is
    safe as a model input: a month has an observed price if and only if it has a sale, which leaks the target.
    """
    medians = materialize(
        _compute_median_prices(panel.filter(col("period") < cutoff), group_col)
    )
    overall_median = medians.filter(col(group_col).isNull()).select("median").scalar()

    # Evaluate both windows before the join, while the panel is still partitioned by series.
    window = series_window(series_keys)
    last_price = last("item_price", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    df = panel.withColumns(
        {"_carried": last_price, "_is_first": row_number().over(window) == 1}
    )
    df = df.join(
        medians.withColumnRenamed("median", "_category"), group_col, "left"
    ).withColumn("_overall", overall_median)

    sources = {
        "observed": "item_price",
        "carried": "_carried",
        "category": "_category",
        "overall": "_overall",
    }
    source_labels = [
        when(col(column).isNotNull(), source) for source, column in sources.items()
    ]
    return df.select(
        *panel.columns,
        coalesce(*sources.values()).alias("price"),
        coalesce(*source_labels, lit("none")).alias("price_source"),
        when(~col("_is_first"), coalesce("_carried", "_category", "_overall")).alias(
            "price_lag1"
        ),
    )


def _compute_median_prices(panel: DataFrame, group_col: str) -> DataFrame:
    """Compute the median price per group, plus the overall median under a null group key."""
    group_keys = array_distinct(array(col(group_col), lit(None)))
    prices = panel.filter(col("item_price").isNotNull()).select(
        explode(group_keys).alias(group_col), "item_price"
    )
    return compute_exact_medians(prices, "item_price", [group_col])
