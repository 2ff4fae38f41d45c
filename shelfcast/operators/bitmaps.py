"""Exact, mergeable distinct counts of series using bitmaps.

Each shop's items are bucketed into pages of 32,768 consecutive ids, and each page is a bitmap with one bit set per item
sold. Bitmaps from different batches, months or tasks merge with bitwise OR, which deduplicates series without storing
or searching a list of them. A page takes 4 KB uncompressed, so this works best when ids are mostly consecutive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    shiftright,
)

PAGE_KEY = ("shop_id", "item_page")

_PAGE_BITS = 15


def series_pages(
    sales: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the `items` bitmap and any extra aggregates per `group_cols` and `PAGE_KEY`. Supports streaming."""
    page = shiftright("item_id", _PAGE_BITS).alias("item_page")
    item_bitmap = bitmap_construct_agg(
        col("item_id").bitwiseAND((1 << _PAGE_BITS) - 1)
    ).alias("items")
    return sales.groupBy(*group_cols, "shop_id", page).agg(item_bitmap, *aggregates)


def count_series(pages: DataFrame, group_cols: Sequence[str | Column]) -> DataFrame:
    """Roll up `series_pages` bitmaps to an exact `active_series` count per `group_cols`."""
    counts = pages.groupBy(*group_cols, *PAGE_KEY).agg(
        bitmap_count(bitmap_or_agg("items")).alias("active_series")
    )
    return counts.groupBy(*counts.columns[: len(group_cols)]).agg(
        F.sum("active_series").alias("active_series")
    )
