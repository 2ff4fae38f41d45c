"""Daily sales cleaning, monthly aggregation and data quality reports on the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shelfcast.functions.numbers import clip, total
from shelfcast.operators.frames import with_label_columns, union_by_name
from shelfcast.operators.joins import lookup
from shelfcast.operators.profiling import count_missing_values
from shelfcast.operators.sales import in_history, aggregate_monthly_sales, parse_sales
from shelfcast.scratch import resolve_output_dir
from shelfcast.session import WRITE_DEFAULTS, apply_defaults
from shelfcast.settings import SERIES_KEY, Calendar
from shelfcast.sources.inputs import load_keys, load_panel, load_sales
from shelfcast.sources.store import publish, quarantine
from shelfcast.sources.tables import read_table

AUDITED_TABLES = (
    "daily_sales",
    "item_catalog",
    "shops",
    "item_categories",
    "forecast_keys",
)


def clean_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the `typed_sales` table, copy invalid rows to quarantine, and return all rows with their `reject_reason`.

    The sales are read and parsed once. The table is partitioned by `validity`, so partition pruning lets readers of
    `valid` sales skip the `rejected` files, and the quarantine step scans only the `rejected` ones.

    With `strict`, an unparseable date fails the job instead, before either table is published.
    """
    apply_defaults(spark, WRITE_DEFAULTS)
    raw_df = read_table(spark, data_dir, "daily_sales")
    output_dir = resolve_output_dir(spark, output_dir)
    validity = when(col("reject_reason").isNull(), "valid").otherwise("rejected")
    parsed_df = parse_sales(raw_df, strict).withColumn("validity", validity)
    published_df = publish(
        parsed_df, output_dir, "typed_sales", partition_by=["validity"]
    )
    quarantine(
        published_df.filter(col("validity") == "rejected").drop("validity"),
        output_dir,
        "daily_sales",
    )
    return published_df.select(
        "sale_date",
        "sale_day",
        "period",
        "weekday",
        *SERIES_KEY,
        "mkey",
        "item_price",
        "item_cnt_day",
        "reject_reason"
    )


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net units, mean price and sales count for each shop, item and month with at least one sale."""
    monthly_df = aggregate_monthly_sales(load_sales(spark, data_dir))
    return monthly_df.select(
        *SERIES_KEY, "period", "item_cnt_day", "item_price", "n_rows"
    )


def panel_reconciliation(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Reconcile sales with the panel: count rows, units and clipped units by outcome (`in_panel` or a drop reason)."""
    parsed_df = parse_sales(read_table(spark, data_dir, "daily_sales"))
    drop_reason = coalesce(
        "reject_reason", when(~in_history(calendar), "outside_history")
    )
    group_keys = [
        when(drop_reason.isNull(), col(column)).alias(column)
        for column in (*SERIES_KEY, "month_no")
    ]
    monthly_df = parsed_df.groupBy(drop_reason.alias("dropped"), *group_keys).agg(
        count("*").alias("n_rows"), total("item_cnt_day").alias("units")
    )

    keys_df = (
        read_table(spark, data_dir, "forecast_keys")
        .groupBy(*SERIES_KEY)
        .agg(lit("in_panel").alias("listed"))
    )
    outcome = coalesce("dropped", "listed", lit("not_forecast")).alias("outcome")
    by_outcome = monthly_df.join(keys_df, list(SERIES_KEY), "left").groupBy(outcome)
    return by_outcome.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("units").alias("units"),
        F.sum(when(col("listed").isNotNull(), clip(col("units")))).alias(
            "clipped_units"
        ),
    )


def forecast_key_coverage(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Count each shop's forecast keys that sold in that shop, only in other shops or never, or that lack a category."""
    history_df = load_sales(spark, data_dir).filter(
        col("month_no") < calendar.forecast_month
    )
    pair_counts = history_df.groupBy(*SERIES_KEY).agg(count("*").alias("here"))
    item_counts = pair_counts.groupBy("item_id").agg(F.sum("here").alias("anywhere"))
    keys_df = lookup(load_keys(spark, data_dir), item_counts, "item_id").join(
        pair_counts, list(SERIES_KEY), "left"
    )
    return keys_df.groupBy("shop_id").agg(
        count("*").alias("n_keys"),
        count("here").alias("n_sold_here"),
        (count("anywhere") - count("here")).alias("n_sold_elsewhere"),
        (count("*") - count("anywhere")).alias("n_never_sold"),
        (count("*") - count("item_category_id")).alias("n_without_category"),
    )


def missing_value_audit(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return the row count, column count and per-column missing value count for each input table and the panel."""
    tables = {name: read_table(spark, data_dir, name) for name in AUDITED_TABLES}
    tables["monthly_panel"] = load_panel(spark, data_dir, calendar).drop(
        "before_first_sale"
    )
    return union_by_name(
        with_label_columns(count_missing_values(df), table_name=name)
        for name, df in tables.items()
    )
