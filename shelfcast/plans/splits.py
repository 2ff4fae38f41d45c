"""Model input preparation: time-based train/holdout splits and categorical encoding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, broadcast, col, lit

from shelfcast.concurrency import map_concurrently
from shelfcast.models.levels import OneHotEncoding, count_levels
from shelfcast.operators.features import FeatureTable
from shelfcast.operators.series import lag_name
from shelfcast.operators.splits import assign_folds, in_holdout, in_training, fold_role
from shelfcast.scratch import materialize, resolve_output_dir
from shelfcast.session import WIDE_ROW_DEFAULTS, WRITE_DEFAULTS, apply_defaults
from shelfcast.settings import Calendar, Experiment, FoldPlan
from shelfcast.sources import files
from shelfcast.sources.inputs import (
    load_features,
    load_name_tables,
    load_panel,
    load_series_features,
    load_targets,
)
from shelfcast.sources.store import StoredTable, read_published

SPLITS = {
    "train": ("role", "train"),
    "holdout": ("role", "holdout"),
    "final_train": ("final_role", "train"),
    "forecast": ("final_role", "forecast"),
}
PANEL_CATEGORIES = ("shop_id", "item_id", "year", "month", "item_category_id")
ONE_HOT_COLUMNS = (
    "shop_id",
    "item_category_id",
    "year",
    "month",
    "shop_category",
    "months_since_sale",
)


def time_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: Experiment = Experiment(),
) -> DataFrame:
    """Split the feature table for the first holdout and for the final refit, for use with any modelling tool.

    Writes the model inputs and the target as separate tables; load a split with `read_split`. Returns each row's `role`
    and `final_role` along with its longest lag feature, which may reference months outside both splits.
    """
    apply_defaults(spark, WIDE_ROW_DEFAULTS | WRITE_DEFAULTS)
    roles = {
        "role": fold_role(experiment.first_fold()),
        "final_role": fold_role(experiment.final_fold(), "forecast"),
    }
    features, output_dir = load_features(
        spark, data_dir, experiment
    ), resolve_output_dir(spark, output_dir)
    datasets = features.inputs_and_target(col("period") >= experiment.folds.train_start)

    def write_dataset(name: str) -> None:
        # The two training sets overlap; partitioning by both roles stores each row once.
        table = StoredTable(
            spark, files.join(output_dir, "splits", name), partition_by=list(roles)
        )
        table.replace(datasets[name].withColumns(roles))

    map_concurrently(spark, write_dataset, datasets)
    longest_lag = map(lag_name, experiment.features.lags[-1:])
    return features.series.withColumns(roles).select(
        "id", "period", *roles, "y", *longest_lag
    )


def read_split(
    spark: SparkSession, output_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Read the inputs and target, both keyed by `id` and `period`, for one of the `SPLITS` written by `time_split`."""
    role_column, role = SPLITS[name]
    inputs_df, target_df = (
        read_published(spark, output_dir, "splits", table)
        .filter(col(role_column) == role)
        .drop("role", "final_role")
        for table in ("inputs", "target")
    )
    return inputs_df, target_df


def walk_forward_folds(
    spark: SparkSession,
    data_dir: str,
    folds: FoldPlan = FoldPlan(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Return the panel rows of each expanding-window fold, labelled `train` or `holdout`."""
    folds_df = assign_folds(
        load_targets(spark, data_dir, calendar), folds.within(calendar)
    )
    return folds_df.select("fold", "id", "period", "holdout_start", "role", "y")


def category_levels(
    spark: SparkSession, data_dir: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return the levels of each categorical panel column, indexed from 0 in ascending order, with their row counts."""
    levels_df = count_levels(load_panel(spark, data_dir, calendar), PANEL_CATEGORIES)
    offsets_df = levels_df.groupBy("column_no").agg(F.min("slot").alias("first_slot"))
    return levels_df.join(
        broadcast(offsets_df), "column_no"
    ).select(  # Safe to broadcast: one row per column.
        lit(list(PANEL_CATEGORIES))[col("column_no")].alias("column_name"),
        col("level.whole").alias("level"),
        (col("slot") - col("first_slot")).alias("level_index"),
        "n_rows",
    )


def one_hot_holdout(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = ONE_HOT_COLUMNS,
    experiment: Experiment = Experiment(),
) -> DataFrame:
    """One-hot encode the first holdout using levels fitted on its training rows; `columns=None` encodes all inputs.

    `hot_slots` lists the non-zero indices in each row's vector of length `width`. A null or unseen value sets no
    indicator and is counted in `n_unseen`.
    """
    fold = experiment.first_fold()
    series_df = load_series_features(spark, data_dir, experiment)
    needs_name_tables = columns is None or not set(columns) <= set(series_df.columns)
    name_tables = (
        load_name_tables(spark, data_dir, experiment.features.text)
        if needs_name_tables
        else ()
    )
    features = FeatureTable(
        series_df.filter(in_training(fold) | in_holdout(fold)),
        name_tables,
        experiment.features,
    )
    columns = columns or features.inputs
    inputs_df = materialize(features.wide().select("id", "period", *columns))

    encoding = OneHotEncoding.fit(inputs_df.filter(in_training(fold)), columns)
    return encoding.encode(inputs_df.filter(in_holdout(fold)), ["id", "period"]).select(
        "id",
        lit(encoding.width).alias("width"),
        array_join(col("hot_slots").cast("array<string>"), ",").alias("hot_slots"),
        "n_unseen",
    )
