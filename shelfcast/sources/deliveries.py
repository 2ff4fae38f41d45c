"""Readers that parse and validate incoming sales, catalog and feature importance files.

Each reader returns every data record with its `file_path`, `position`, typed columns and a `reject_reason`, which is
null for valid records. Rejected records also keep their raw text in `record`.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, regexp_extract, when

from shelfcast.functions.periods import parse_sale_date
from shelfcast.functions.text import parse_decimal, parse_integer
from shelfcast.sources.csv_files import NULL_TOKENS
from shelfcast.sources.inbox import CSV_SUFFIX, Inbox

_IMPORTANCE_PATH_PATTERN = r"\Aruns/exp_([0-9]{1,18})/importance\.csv\z"


def read_sales_records(inbox: Inbox) -> DataFrame:
    """Read `sales/*.csv`. The date, `shop_id` and `item_id` are required; price and quantity are nullable."""
    headers = {"sale_day": "date"} | {
        name: name for name in ("shop_id", "item_id", "item_price", "item_cnt_day")
    }
    raw_df = inbox.read(_is_csv_in_folder("sales"), headers, NULL_TOKENS)
    cast_exprs = {
        "sale_day": parse_sale_date(col("sale_day")),
        "shop_id": parse_integer(col("shop_id")),
        "item_id": parse_integer(col("item_id")),
        "item_price": parse_decimal(col("item_price")),
        "item_cnt_day": parse_decimal(col("item_cnt_day")),
    }
    return _cast_and_validate(
        raw_df, cast_exprs, required=("sale_day", "shop_id", "item_id")
    )


def read_catalog_records(inbox: Inbox) -> DataFrame:
    """Read `catalog/*.csv`. `item_id` is required."""
    cast_exprs = {
        "item_id": parse_integer(col("item_id")),
        "item_name": col("item_name"),
        "item_category_id": parse_integer(col("item_category_id")),
    }
    raw_df = inbox.read(
        _is_csv_in_folder("catalog"), {name: name for name in cast_exprs}
    )
    return _cast_and_validate(raw_df, cast_exprs, required=("item_id",))


def read_importance_records(
    inbox: Inbox, exp_ids: Collection[int] | None = None
) -> DataFrame:
    """The records of `runs/exp_N/importance.csv`, for all runs or just `exp_ids`. The oldest files have no fold."""
    exp_id = regexp_extract("file_path", _IMPORTANCE_PATH_PATTERN, 1).try_cast("bigint")
    file_filter = exp_id.isNotNull() if exp_ids is None else exp_id.isin(list(exp_ids))
    raw_df = inbox.read(
        file_filter,
        {"holdout": "Holdout", "feature": "Feature", "importance": "Importance"},
    )
    cast_exprs = {
        "holdout": parse_integer(col("holdout"), "int"),
        "feature": col("feature"),
        "importance": parse_decimal(col("importance")),
    }
    raw_df = raw_df.withColumn("importance", nullif(col("importance"), lit("NaN")))
    return _cast_and_validate(raw_df, cast_exprs, required=("feature",)).withColumn(
        "exp_id", exp_id
    )


def _is_csv_in_folder(folder: str) -> Column:
    return col("file_path").startswith(f"{folder}/") & col("file_path").endswith(
        CSV_SUFFIX
    )


def _cast_and_validate(
    raw_df: DataFrame, cast_exprs: Mapping[str, Column], required: Collection[str]
) -> DataFrame:
    """Cast string columns using `cast_exprs`, and set `reject_reason` to each record's first validation failure."""
    typed_df = raw_df.select(
        "*", *(expr.alias(f"typed_{name}") for name, expr in cast_exprs.items())
    )
    reject_reason = when(col("is_ragged"), "field_count")
    for name in cast_exprs:
        must_parse = lit(name in required) | col(name).isNotNull()
        reject_reason = reject_reason.when(
            must_parse & col(f"typed_{name}").isNull(), f"bad_{name}"
        )
    return typed_df.select(
        "file_path",
        "position",
        *(col(f"typed_{name}").alias(name) for name in cast_exprs),
        reject_reason.alias("reject_reason"),
        when(reject_reason.isNotNull(), col("record")).alias("record"),
    )
