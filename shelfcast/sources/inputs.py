"""Shared loaders that build sales, panels, names and features from the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from shelfcast.concurrency import map_concurrently, run_concurrently
from shelfcast.functions.periods import in_period_range
from shelfcast.operators.features import FeatureTable, build_series_features
from shelfcast.operators.names import DIMENSIONS, Dimension, build_name_features
from shelfcast.operators.panel import with_item_category, build_panel, scale_panel
from shelfcast.operators.sales import (
    aggregate_monthly_sales,
    get_rejected_sales,
    get_valid_sales,
)
from shelfcast.operators.terms import to_corpus
from shelfcast.operators.translation import filter_dictionary, translate
from shelfcast.scratch import materialize
from shelfcast.settings import (
    SERIES_KEY,
    BoostedTrees,
    Calendar,
    Experiment,
    Fold,
    Series,
)
from shelfcast.sources.store import quarantine
from shelfcast.sources.tables import table_exists, read_table


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid daily sales."""
    return get_valid_sales(read_table(spark, data_dir, "daily_sales"))


def quarantine_invalid_sales(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Quarantine and return the rows that `load_sales` rejects, along with their reject reason."""
    return quarantine(
        get_rejected_sales(read_table(spark, data_dir, "daily_sales")),
        output_dir,
        "daily_sales",
    )


def load_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forecast keys joined with their item category."""
    return with_item_category(
        read_table(spark, data_dir, "forecast_keys"),
        read_table(spark, data_dir, "item_catalog"),
    )


def load_panel(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar,
    full_grid: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Build the panel for the forecast keys, including item categories."""
    sales = load_sales(spark, data_dir)
    keys = load_keys(spark, data_dir)
    return build_panel(
        sales, keys, calendar, full_grid=full_grid, partitions=partitions
    )


def load_series_panel(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar,
    series: Series,
    full_grid: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Build the panel for any series key. A coarser series aggregates all its sales and uses its key's hash as `id`."""
    if series.key == SERIES_KEY:
        return load_panel(spark, data_dir, calendar, full_grid, partitions)
    series_keys = _load_coarse_series(spark, data_dir, series).withColumn(
        "id", xxhash64(*series.key)
    )
    # Aggregate by month first to keep the daily rows of high-volume items out of the catalog join.
    sales = with_item_category(
        aggregate_monthly_sales(load_sales(spark, data_dir)),
        read_table(spark, data_dir, "item_catalog"),
    )
    return build_panel(sales, series_keys, calendar, series.key, full_grid, partitions)


def count_panel_series(spark: SparkSession, data_dir: str, series: Series) -> int:
    """Return the number of series in the panel for the given series key."""
    if series.key == SERIES_KEY:
        return read_table(spark, data_dir, "forecast_keys").count()
    return _load_coarse_series(spark, data_dir, series).count()


def load_targets(spark: SparkSession, data_dir: str, calendar: Calendar) -> DataFrame:
    """Build the panel with its target `y`, skipping the item catalog for jobs that don't need categories."""
    return scale_panel(
        build_panel(
            load_sales(spark, data_dir),
            read_table(spark, data_dir, "forecast_keys"),
            calendar,
        )
    )


def load_translated(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Load a dimension table with English names looked up in the translation dictionary."""
    dim_df = read_table(spark, data_dir, dimension.table)
    dictionary = read_table(spark, data_dir, "name_translations")
    return translate(
        dim_df,
        dimension.name_column,
        filter_dictionary(dictionary, dim_df, dimension.name_column),
    )


def load_english_names(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Load a dimension's English names as a corpus, reusing the `translate_names` output in `data_dir` if present."""
    if table_exists(spark, data_dir, dimension.english_table):
        translated_df = read_table(spark, data_dir, dimension.english_table)
    else:
        translated_df = materialize(load_translated(spark, data_dir, dimension))
    return to_corpus(translated_df, dimension.id_column, dimension.english_column)


def load_name_tables(
    spark: SparkSession, data_dir: str, encoding: str
) -> Sequence[DataFrame]:
    """Build the term features for each dimension using the given text encoding."""
    return map_concurrently(
        spark,
        lambda dimension: build_name_features(
            dimension, load_english_names(spark, data_dir, dimension), encoding
        ),
        () if encoding == "none" else DIMENSIONS,
    )


def load_series_features(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment,
    partitions: int | None = None,
) -> DataFrame:
    """Build the experiment's panel with its target and all features except the name features."""
    panel = load_series_panel(
        spark,
        data_dir,
        experiment.calendar,
        experiment.series,
        experiment.full_grid,
        partitions,
    )
    return build_series_features(
        panel, experiment.features, experiment.folds.holdout_start, experiment.series
    )


def materialize_by_month(
    features_df: DataFrame, folds: Sequence[Fold] = ()
) -> DataFrame:
    """Materialize series features partitioned by month. If `folds` are given, keep only the months they span."""
    if folds:
        bounds = [
            period
            for fold in folds
            for period in (fold.train_start, fold.holdout_start, fold.holdout_end)
        ]
        features_df = features_df.filter(in_period_range(min(bounds), max(bounds)))
    return materialize(features_df, ["period"])


def load_features(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment,
    folds: Sequence[Fold] = (),
) -> FeatureTable:
    """Build the experiment's feature table, using `materialize_by_month` so that fits and holdouts can reuse it."""
    features_df, name_tables = run_concurrently(
        spark,
        lambda: materialize_by_month(
            load_series_features(spark, data_dir, experiment), folds
        ),
        lambda: load_name_tables(spark, data_dir, experiment.features.text),
    )
    return FeatureTable.of(features_df, name_tables, experiment.features)


def load_fold_features(
    spark: SparkSession, data_dir: str, experiment: Experiment, fold: Fold
) -> FeatureTable:
    """Like `load_features`, for one fit. Boosted trees train on aggregated rows, so raw rows are not materialized."""
    if not isinstance(experiment.learner, BoostedTrees):
        return load_features(spark, data_dir, experiment, [fold])
    features_df = load_series_features(spark, data_dir, experiment)
    name_tables = load_name_tables(spark, data_dir, experiment.features.text)
    return FeatureTable.of(features_df, name_tables, experiment.features).reduced_to(
        fold
    )


def compute_data_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of the feature source tables that changes with any row but ignores row order."""

    def hash_table(name: str) -> str:
        df = read_table(spark, data_dir, name)
        # xxhash64 skips nulls, so include null indicators to capture their positions.
        row_hash = xxhash64(
            *df.columns, *(col(column).isNull() for column in df.columns)
        )
        return f"{name}:{df.agg(F.sum(row_hash.cast('decimal(20)'))).first()[0]}"

    names = ["daily_sales", "forecast_keys", "item_catalog", "name_translations"]
    names += [
        name
        for dimension in DIMENSIONS
        for name in (dimension.table, dimension.english_table)
    ]
    return " ".join(
        map_concurrently(
            spark,
            hash_table,
            [name for name in names if table_exists(spark, data_dir, name)],
        )
    )


def _load_coarse_series(
    spark: SparkSession, data_dir: str, series: Series
) -> DataFrame:
    return (
        load_keys(spark, data_dir)
        .select(*series.attributes)
        .dropna(subset=series.key)
        .distinct()
    )
