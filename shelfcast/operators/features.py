"""Build the feature table used to train and score models."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, sequence, when

from shelfcast.functions.text import interaction_key
from shelfcast.operators.names import DIMENSIONS
from shelfcast.operators.panel import scale_panel
from shelfcast.operators.prices import with_imputed_price
from shelfcast.operators.series import (
    lag_name,
    rolling_mean_name,
    with_lags,
    with_recency,
    with_rolling_means,
)
from shelfcast.operators.splits import in_holdout, in_training
from shelfcast.scratch import materialize
from shelfcast.settings import SCALED_NAMES, FeatureSet, Fold, Series

ROW_KEY = ("id", "period")

_INTERACTION = ("shop_id", "item_category_id")


def get_series_columns(features: FeatureSet, series: Series = Series()) -> list[str]:
    """Return the output column names of `build_series_features`."""
    optional_cols = {
        "shop_category": features.interaction
        and set(_INTERACTION) <= set(series.attributes),
        "months_since_sale": features.recency,
        "price_lag1": features.lagged_price,
    }
    return [
        *(*ROW_KEY, *series.attributes, "year", "month", *series.scaling),
        *(lag_name(lag, series.target) for lag in features.lags),
        *map(rolling_mean_name, features.windows),
        *(column for column, enabled in optional_cols.items() if enabled),
    ]


def get_history_columns(features: FeatureSet, series: Series = Series()) -> list[str]:
    """Return the subset of `get_series_columns` derived from a series' earlier months."""
    base_cols = get_series_columns(
        replace(features, lags=(), windows=(), recency=False, lagged_price=False),
        series,
    )
    return [
        column
        for column in get_series_columns(features, series)
        if column not in base_cols
    ]


def build_series_features(
    panel: DataFrame, features: FeatureSet, price_cutoff: str, series: Series = Series()
) -> DataFrame:
    """Compute the target `y` and all features except name terms from the panel. All windows share one sort.

    Fallback prices are computed from the months before `price_cutoff`.
    """
    series_keys = (*series.key, "id")
    df = with_lags(
        scale_panel(panel, series.scaling),
        features.lags,
        series=series_keys,
        prefix=series.target,
    )
    df = with_recency(
        with_rolling_means(df, features.windows, series=series_keys), series=series_keys
    )
    if features.lagged_price:
        df = with_imputed_price(df, price_cutoff, series.attributes[-1], series_keys)
    columns = {name: col(name) for name in get_series_columns(features, series)}
    if "shop_category" in columns:
        columns["shop_category"] = interaction_key(
            *map(col, _INTERACTION), missing="nan"
        ).alias("shop_category")
    return df.select(*columns.values())


def find_unknown_feature_names(
    features: FeatureSet, columns: Collection[str] | None = None
) -> list[str]:
    """Return the ignored and categorical names that match neither `columns` nor a known feature, enabled or not.

    If `columns` is None, the vocabulary is not yet known, so any name with a dimension's term prefix is accepted.
    """
    all_features = replace(features, recency=True, interaction=True, lagged_price=True)
    known = {
        *get_series_columns(all_features),
        *SCALED_NAMES.values(),
        *(columns or ()),
    }
    prefixes = tuple(
        dimension.feature_prefix for dimension in DIMENSIONS if columns is None
    )
    return sorted(
        name
        for name in {*features.ignored, *features.categorical} - known
        if not name.startswith(prefixes)
    )


@dataclass(frozen=True)
class FeatureTable:
    """Series features plus a separate table of term features per dimension, whose first column is the join key.

    Terms make up most of the inputs but depend only on the shop or category. Joining them last keeps them out of
    every shuffle and scratch table.

    If `merged_examples` is set, the table covers a single fold: `series` holds only the holdout rows, and
    `merged_examples` holds the aggregated training rows.
    """

    series: DataFrame
    name_tables: Sequence[DataFrame] = ()
    settings: FeatureSet = FeatureSet()
    merged_examples: DataFrame | None = None

    @classmethod
    def of(
        cls, series: DataFrame, name_tables: Sequence[DataFrame], settings: FeatureSet
    ) -> Self:
        """Build from the `name_tables` whose join key is in `series`. Raises if `settings` names unknown columns."""
        tables = [table for table in name_tables if table.columns[0] in series.columns]
        if unknown := find_unknown_feature_names(
            settings,
            [column for table in (series, *tables) for column in table.columns],
        ):
            raise ValueError(f"the settings name the unknown columns {unknown}")
        return cls(series, tables, settings)

    @property
    def inputs(self) -> list[str]:
        """The model's input columns: all except the target and the ignored columns."""
        columns = self.series.columns + [
            column for table in self.name_tables for column in table.columns[1:]
        ]
        return [
            column for column in columns if column not in ("y", *self.settings.ignored)
        ]

    def wide(self) -> DataFrame:
        """Left join the term features onto the series rows. Unmatched shops or categories get null terms."""
        df = self.series
        for table in self.name_tables:
            df = df.join(table, table.columns[0], "left").select(
                *df.columns, *table.columns[1:]
            )
        return df

    def holdout(self, fold: Fold) -> DataFrame:
        """Return the series rows in the fold's holdout set."""
        return self.series.filter(in_holdout(fold))

    def examples(self, fold: Fold, merged: bool = True) -> DataFrame:
        """Return the `period`, inputs, `y` and `weight` of the fold's training rows that have a non-null target.

        If `merged`, rows with the same month and inputs are aggregated into one weighted row with their mean `y`.
        This gives the same model under squared error, and collapses the many inactive series of a large panel.
        """
        if self.merged_examples is not None:
            if not merged:
                raise ValueError("this table holds its training rows only merged")
            return self.merged_examples.filter(in_training(fold))
        required_cols = {
            "period",
            *self.inputs,
            *(table.columns[0] for table in self.name_tables),
        }
        columns = [column for column in self.series.columns if column in required_cols]
        train_df = self.series.filter(in_training(fold) & col("y").isNotNull())
        if not merged:
            return train_df.select(*columns, "y", lit(1).cast("bigint").alias("weight"))
        return _aggregate_training_rows(train_df, columns)

    def reduced_to(self, fold: Fold) -> Self:
        """Return a table of only the fold's aggregated training rows and holdout, materialized in a single scan."""
        group_cols = self.examples(fold).drop("y", "weight").columns
        is_holdout = in_holdout(fold)
        other_cols = [
            column for column in self.series.columns if column not in group_cols
        ]
        fold_df = self.series.filter(
            is_holdout | in_training(fold) & col("y").isNotNull()
        )
        # Holdout rows are grouped by all columns, so only exact duplicates collapse; `weight` restores them.
        holdout_keys = {
            f"_own_{column}": when(is_holdout, col(column)) for column in other_cols
        }
        agg_df = materialize(
            _aggregate_training_rows(
                fold_df.withColumns(holdout_keys), [*group_cols, *holdout_keys]
            )
        )
        holdout = (
            agg_df.filter(is_holdout)
            .withColumn("_copy", explode(sequence(lit(1), "weight")))
            .drop("y")
        )
        return replace(
            self,
            series=holdout.withColumnsRenamed(
                dict(zip(holdout_keys, other_cols))
            ).select(*self.series.columns),
            merged_examples=agg_df.filter(~is_holdout).select(
                *group_cols, "y", "weight"
            ),
        )

    def inputs_and_target(self, condition: Column) -> dict[str, DataFrame]:
        """Split the rows matching `condition` into `inputs` and `target` tables, both keyed by `ROW_KEY`."""
        input_cols = [column for column in self.inputs if column not in ROW_KEY]
        return {
            "inputs": self.wide().filter(condition).select(*ROW_KEY, *input_cols),
            "target": self.series.filter(condition).select(*ROW_KEY, "y"),
        }


def _aggregate_training_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Round so that floating-point summation order does not affect the model.
    return df.groupBy(*group_cols).agg(
        F.round(avg("y"), 10).alias("y"), count("*").alias("weight")
    )
