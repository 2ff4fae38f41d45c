"""Cold-start demand estimation from item names and categories, since items with no sales have no lag features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p, min_by, when

from shelfcast.concurrency import run_concurrently
from shelfcast.models.ridge import fit_ridge
from shelfcast.operators import terms
from shelfcast.operators.frames import with_label_columns, union_by_name
from shelfcast.operators.sales import aggregate_monthly_sales
from shelfcast.operators.vectors import InputIndex
from shelfcast.scratch import materialize
from shelfcast.settings import Calendar, FoldPlan
from shelfcast.sources.inputs import load_sales
from shelfcast.sources.tables import read_table


def new_item_demand(
    spark: SparkSession,
    data_dir: str,
    penalty: float = 10.0,
    folds: FoldPlan = FoldPlan(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Estimate each catalog item's first-month demand from its category and the terms in its name.

    Fits a ridge regression on items whose `first_period` falls in the training window. The label `y` is log1p of that
    month's net units across all shops. Every item gets a `predicted_y` on the same scale, which is null only if the
    training set is empty. `width` is the total number of features and `n_active` is the item's non-zero feature count.
    """
    catalog = read_table(spark, data_dir, "item_catalog")
    item_features, first_month_sales = run_concurrently(
        spark,
        lambda: materialize(build_item_features(catalog)),
        lambda: materialize(
            aggregate_first_month_sales(load_sales(spark, data_dir), calendar)
        ),
    )
    y = when(
        col("first_period") >= folds.train_start, log1p(greatest("units", lit(0.0)))
    )
    items = catalog.join(first_month_sales, "item_id", "left").select(
        "item_id", "first_period", y.alias("y")
    )
    feature_index = InputIndex.fit(item_features, ["kind", "name"])
    vectors = materialize(feature_index.vectorize(items, item_features, "item_id"))

    model = fit_ridge(vectors.dropna(subset="y"), penalty)
    predictions = (
        model.transform(vectors)
        if model
        else vectors.withColumn("prediction", lit(None).cast("double"))
    )
    width = lit(feature_index.width).cast("bigint").alias("width")
    return predictions.select(
        "item_id",
        "first_period",
        width,
        "n_active",
        "y",
        col("prediction").alias("predicted_y"),
    )


def build_item_features(catalog: DataFrame) -> DataFrame:
    """Return each item's non-zero features, keyed by `kind` and `name`: bag-of-words counts and a one-hot category."""
    term_counts = terms.build_bag_of_words(
        terms.count_terms(terms.to_corpus(catalog, "item_id", "item_name"))
    )
    categories = catalog.select(
        "item_id", col("item_category_id").cast("string"), lit(1)
    ).dropna()
    features_by_kind = {"term": term_counts, "category": categories}
    return union_by_name(
        with_label_columns(df.toDF("item_id", "name", "value"), kind=kind)
        for kind, df in features_by_kind.items()
    )


def aggregate_first_month_sales(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each item's first sales month (`first_period`) and its net `units` across all shops in that month.

    Only sales before the forecast month are included.
    """
    monthly_sales = aggregate_monthly_sales(
        sales.filter(col("month_no") < calendar.forecast_month), ["item_id"]
    )
    return monthly_sales.groupBy("item_id").agg(
        F.min("period").alias("first_period"),
        min_by("item_cnt_day", "month_no").alias("units"),
    )
