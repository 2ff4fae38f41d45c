"""Streaming monthly sales aggregates.

There is no watermark, because a sale may arrive months late and must still be counted. Running sums are kept between
micro-batches, so each sale is read only once and the write volume is proportional to the batch size.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitmap_count,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    lit,
    try_divide,
)

from shelfcast.functions.numbers import total
from shelfcast.functions.periods import date_to_month_no, to_period
from shelfcast.operators.bitmaps import PAGE_KEY, count_series, series_pages
from shelfcast.operators.sales import (
    aggregate_monthly_sales,
    get_rejected_sales,
    get_valid_sales,
)
from shelfcast.scratch import resolve_output_dir, temporary_table
from shelfcast.settings import SERIES_KEY
from shelfcast.sources import files
from shelfcast.sources.store import StoredTable
from shelfcast.streaming.arrivals import (
    catch_up,
    for_each_batch,
    for_each_new_batch,
    read_sales_stream,
)

LARGE_BATCH_ROWS = 100_000
LARGE_BATCH_SHARE = 0.25
"""A batch reaching both this row count and this fraction of the rollup's rows rewrites it, avoiding merge-on-read."""

_SERIES_MONTH_KEY = [*SERIES_KEY, "month_no"]
_SUM_COLUMNS = ("item_cnt_day", "n_rows", "price_sum", "n_prices")
_ROLLUP_SCHEMA = (
    "shop_id bigint, item_id bigint, period string, item_cnt_day double, item_price double, n_rows bigint, "
    "month_no int, price_sum double, n_prices bigint"
)
_TREND_SCHEMA = (
    "period string, units double, active_series bigint, n_rows bigint, n_late bigint"
)
_PAGES_SCHEMA = f"{_TREND_SCHEMA}, shop_id bigint, item_page bigint, items binary"


def stream_monthly_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the `monthly_rollup` table. Invalid rows are written to `quarantine/streamed_sales`.

    The table itself holds the running sums, so the query is stateless. Each micro-batch upserts the new totals of the
    affected months in a single commit named after the batch, which makes replays idempotent.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    raw_df = read_sales_stream(spark, data_dir, output_dir)
    rollup_table = StoredTable(
        spark,
        files.join(output_dir, "monthly_rollup"),
        _ROLLUP_SCHEMA,
        [*SERIES_KEY, "period"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int, commit_name: str) -> None:
        price_aggs = total("item_price").alias("price_sum"), count("item_price").alias(
            "n_prices"
        )
        totals_df = aggregate_monthly_sales(get_valid_sales(batch_df), extra=price_aggs)
        if batch_id == 0:
            rollup_table.replace(totals_df, commit_name)
            return
        existing_df = replace(rollup_table, spark=batch_df.sparkSession).read()
        n_sales = batch_df.count()
        if (
            n_sales >= LARGE_BATCH_ROWS
            and n_sales >= LARGE_BATCH_SHARE * existing_df.count()
        ):
            rollup_table.replace(_merge_totals(existing_df, totals_df), commit_name)
            return
        with temporary_table(totals_df) as new_df:
            rollup_table.upsert(
                _merge_totals(
                    existing_df.join(new_df, _SERIES_MONTH_KEY, "left_semi"), new_df
                ),
                commit_name,
            )

    quarantine_writer = get_rejected_sales(raw_df).writeStream.format("parquet")
    catch_up(
        spark,
        output_dir,
        monthly_sums=for_each_new_batch(raw_df, rollup_table, write_batch),
        rejected_sales=quarantine_writer.option(
            "path", files.join(output_dir, "quarantine", "streamed_sales")
        ),
    )
    return rollup_table.read().drop("month_no", "price_sum", "n_prices")


def stream_monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the `monthly_trend` table of units, active series and late sales.

    A sale is late if it was loaded after the first day of the next month. Distinct series counts are exact: Spark keeps
    the bitmaps from `shelfcast.operators.bitmaps` as state and merges each micro-batch into them. Each batch upserts
    the changed bitmap pages and re-aggregates the affected months, which makes replays idempotent.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    trend_table = StoredTable(
        spark, files.join(output_dir, "monthly_trend"), _TREND_SCHEMA
    )
    pages_table = _get_series_pages_table(spark, output_dir)

    def write_batch(batch_df: DataFrame) -> None:
        with temporary_table(
            batch_df.withColumn("active_series", bitmap_count("items"))
        ) as pages_df:
            is_affected = col("period").isin(
                [period for (period,) in pages_df.select("period").distinct().collect()]
            )
            pages_table.upsert(pages_df)
        unchanged_df = trend_table.read().filter(~is_affected)
        agg_exprs = (total(column).alias(column) for column in unchanged_df.columns[1:])
        trend_table.replace(
            unchanged_df.unionByName(
                pages_table.read().filter(is_affected).groupBy("period").agg(*agg_exprs)
            )
        )

    is_late = date_to_month_no(date_sub("load_date", 1)) > col("month_no")
    agg_exprs = (
        total("item_cnt_day").alias("units"),
        count("*").alias("n_rows"),
        count_if(is_late).alias("n_late"),
    )
    pages_df = series_pages(
        get_valid_sales(read_sales_stream(spark, data_dir, output_dir)),
        ["period"],
        *agg_exprs,
    )
    catch_up(
        spark, output_dir, series_pages=for_each_batch(pages_df, "update", write_batch)
    )
    return trend_table.read()


def count_active_series_between(
    spark: SparkSession, output_dir: str, first_period: str, last_period: str
) -> int:
    """Return the exact count of series with sales in an inclusive month range, as stored by `stream_monthly_trend`."""
    pages_df = (
        _get_series_pages_table(spark, output_dir)
        .read()
        .filter(col("period").between(first_period, last_period))
    )
    return count_series(pages_df, []).first()["active_series"] or 0


def _merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Add the new totals to the existing ones. The join key is unique on both sides, so the join has no key skew."""
    previous_df = existing_df.select(
        *_SERIES_MONTH_KEY,
        *(col(name).alias(f"earlier_{name}") for name in _SUM_COLUMNS),
    )
    joined_df = previous_df.join(new_df.hint("shuffle_hash"), _SERIES_MONTH_KEY, "full")
    sums = (
        (coalesce(name, lit(0)) + coalesce(f"earlier_{name}", lit(0))).alias(name)
        for name in _SUM_COLUMNS
    )
    derived_columns = {
        "period": to_period(col("month_no")),
        "item_price": try_divide("price_sum", "n_prices"),
    }
    return joined_df.select(*_SERIES_MONTH_KEY, *sums).withColumns(derived_columns)


def _get_series_pages_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark,
        files.join(output_dir, "series_pages"),
        _PAGES_SCHEMA,
        ["period", *PAGE_KEY],
    )
