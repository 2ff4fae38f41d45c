"""Build model features, individually or as one table, and report on their predictive value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, count, lit, posexplode, when

from shelfcast.concurrency import map_concurrently
from shelfcast.functions.numbers import actual_units, pearson_corr
from shelfcast.months import add_months
from shelfcast.operators.features import FeatureTable
from shelfcast.operators.frames import create_literal_df, union_by_name
from shelfcast.operators.names import DIMENSIONS, Dimension, build_name_matrix
from shelfcast.operators.series import (
    build_forecast_features,
    lag_name,
    rolling_mean_name,
    with_lags,
    with_recency,
    with_rolling_means,
)
from shelfcast.operators.splits import in_training, fold_role
from shelfcast.operators.terms import format_terms, encode_texts
from shelfcast.scratch import materialize, resolve_output_dir
from shelfcast.settings import Calendar, Experiment
from shelfcast.sources.feature_store import FeatureStore, choose_num_buckets
from shelfcast.sources.inputs import (
    count_panel_series,
    load_english_names,
    load_keys,
    load_sales,
    load_series_features,
    load_targets,
)
from shelfcast.sources.store import publish, read_published
from shelfcast.sources.tables import read_table


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = Experiment(),
    buckets: int | None = None,
) -> DataFrame:
    """Write the wide table (one column per term) to the `FeatureStore` and its missing value counts to `feature_audit`.

    The result has the same rows, but lists each dimension's terms in a single string column so that the schema does
    not depend on the vocabulary. By default, the number of `buckets` scales with the number of series.
    """

    def encode_dimension(dimension: Dimension) -> tuple[DataFrame, DataFrame]:
        texts = load_english_names(spark, data_dir, dimension)
        term_values = materialize(encode_texts(texts, experiment.features.text))
        term_lists = format_terms(texts, term_values).toDF(
            dimension.id_column, f"{dimension.label}_terms"
        )
        # Materialize so Spark knows these tables are small and can broadcast them instead of shuffling the series.
        return materialize(
            build_name_matrix(dimension, texts, term_values)
        ), materialize(term_lists)

    dimensions = [
        dimension
        for dimension in DIMENSIONS
        if dimension.id_column in experiment.series.attributes
    ]
    encoded_names = map_concurrently(
        spark,
        encode_dimension,
        () if experiment.features.text == "none" else dimensions,
    )
    buckets = buckets or choose_num_buckets(
        spark, count_panel_series(spark, data_dir, experiment.series)
    )
    series_features = load_series_features(spark, data_dir, experiment, buckets)
    output_dir = resolve_output_dir(spark, output_dir)
    wide_features = FeatureTable.of(
        series_features, [matrix for matrix, _ in encoded_names], experiment.features
    ).wide()
    store = FeatureStore(spark, output_dir)
    publish(
        store.replace(wide_features, experiment.series.key, buckets),
        output_dir,
        "feature_audit",
    )
    return (
        FeatureTable(
            store.read().select(*series_features.columns),
            [term_lists for _, term_lists in encoded_names],
        )
        .wide()
        .drop("log_price")
    )


def feature_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = Experiment(),
) -> DataFrame:
    """Build the wide feature table and return its shape and the missing value count for each column."""
    output_dir = resolve_output_dir(spark, output_dir)
    feature_table(spark, data_dir, output_dir, experiment)
    return read_published(spark, output_dir, "feature_audit")


def year_on_year_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = Experiment(),
) -> DataFrame:
    """Return each series' clipped units for the last history month, the same month a year earlier and the 12-month peak.

    This shows which series are growing or declining. It reads 13 months of the feature table in `output_dir`, building
    the table first if it is missing, and requires no shuffle. `units_year_before` is null for series that had not
    started a year earlier, and series that have not started at all are omitted.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    store = FeatureStore(spark, output_dir)
    key_columns = list(experiment.series.key)
    period = col("period")
    if not store.exists():
        feature_table(spark, data_dir, output_dir, experiment)
    last_period, prior_year_period = (
        add_months(experiment.calendar.forecast_period, -months) for months in (1, 13)
    )
    conditions = {
        "units": period == last_period,
        "units_year_before": period == prior_year_period,
        "peak_units": period > prior_year_period,
    }
    by_series = (
        store.read()
        .filter(period.between(prior_year_period, last_period))
        .groupBy("id", *key_columns)
    )
    return by_series.agg(
        *(
            F.max(when(condition, actual_units())).alias(name)
            for name, condition in conditions.items()
        )
    )


def sparse_lag_features(
    spark: SparkSession,
    data_dir: str,
    lags: Sequence[int] = (1, 2, 3, 6),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Return the target `y` and its requested lags for each panel row."""
    return with_lags(load_targets(spark, data_dir, calendar), lags).select(
        "id", "period", "y", *map(lag_name, lags)
    )


def rolling_mean_features(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = (3, 6, 12),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Return each panel row's rolling mean of `y` over the preceding months, for each window length."""
    rolling_means = with_rolling_means(load_targets(spark, data_dir, calendar), windows)
    return rolling_means.select("id", "period", *map(rolling_mean_name, windows))


def months_since_sale(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return each panel row's most recent prior month with net sales and the number of months since then."""
    recency = with_recency(load_targets(spark, data_dir, calendar))
    return recency.select("id", "period", "last_sale_period", "months_since_sale")


def forecast_month_features(
    spark: SparkSession,
    data_dir: str,
    lags: Sequence[int] = (1, 2, 3),
    windows: Sequence[int] = (3,),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Return each key's lags, rolling means and months since last sale, as of the forecast month."""
    keys = read_table(spark, data_dir, "forecast_keys")
    return build_forecast_features(
        load_sales(spark, data_dir), keys, calendar, lags, windows
    )


def series_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF `weight` of every term in each forecast key's English shop and category names."""
    keys = load_keys(spark, data_dir)

    def compute_term_weights(dimension: Dimension) -> DataFrame:
        weights = materialize(
            encode_texts(load_english_names(spark, data_dir, dimension), "tfidf")
        )
        feature_name = concat(lit(dimension.feature_prefix), "term").alias("feature")
        weights_by_id = weights.select(
            col("doc_id").alias(dimension.id_column),
            feature_name,
            col("value").alias("weight"),
        )
        return keys.join(weights_by_id, dimension.id_column).select(
            "id", "feature", "weight"
        )

    return union_by_name(map_concurrently(spark, compute_term_weights, DIMENSIONS))


def lag_correlation(
    spark: SparkSession, data_dir: str, experiment: Experiment = Experiment()
) -> DataFrame:
    """Correlate each of the experiment's lags with the target over the training months, to guide lag selection."""
    lags = experiment.features.lags
    lagged = with_lags(load_targets(spark, data_dir, experiment.calendar), lags)
    training_rows = lagged.filter(in_training(experiment.final_fold()))
    unpivoted = training_rows.select(
        "y",
        posexplode(array(*map(lag_name, lags)).cast("array<double>")).alias(
            "at", "lagged"
        ),
    )
    correlations = unpivoted.groupBy("at").agg(
        count("*").alias("n_rows"), pearson_corr(col("y"), col("lagged")).alias("corr")
    )
    lag_lookup = create_literal_df(spark, enumerate(lags), "at int, lag_months int")
    return lag_lookup.join(correlations, "at", "left").fillna(0, ["n_rows"]).drop("at")


def recency_leak_audit(
    spark: SparkSession, data_dir: str, experiment: Experiment = Experiment()
) -> DataFrame:
    """Compare the training and forecast distributions of `months_since_sale`, with the sale rate for each value.

    A series starts at its first sale, so in training a recency of 0 almost always indicates a month with sales. At
    forecast time it indicates a key that has never sold, so a model that learns this target leakage overpredicts
    those keys.
    """
    recency = with_recency(load_targets(spark, data_dir, experiment.calendar))
    split_rows = recency.withColumn(
        "role", fold_role(experiment.final_fold(), "forecast")
    ).filter(col("role") != "unused")
    y_train = when(col("role") == "train", col("y"))
    recency_stats = split_rows.groupBy("role", "months_since_sale").agg(
        count("*").alias("n_rows"),
        avg((y_train > 0).cast("int")).alias("selling_share"),
        avg(y_train).alias("mean_y"),
    )
    row_share = (
        col("n_rows") / F.sum("n_rows").over(Window.partitionBy("role"))
    ).alias("row_share")
    return recency_stats.select(
        "role", "months_since_sale", "n_rows", row_share, "selling_share", "mean_y"
    )
