"""Data profiling for any table: shape, missing values, column correlations and row filtering."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from shelfcast.functions.numbers import finite_or_null, total
from shelfcast.operators.frames import explode_records, create_literal_df


class MissingValueAudit:
    """Collect the `count_missing_values` metrics during an action on `rows`, such as a write, avoiding an extra scan.

    The action must consume all rows with no further shuffle. Spark then counts each task once, even if it is retried.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *_count_exprs(rows))

    def report(self) -> DataFrame:
        """Return the same report as `count_missing_values`. Blocks until the first action on `rows` finishes."""
        metrics = self._observation.get
        record = metrics["n_rows"], metrics["present"]
        counts_df = create_literal_df(
            self.rows.sparkSession, [record], "n_rows bigint, present array<bigint>"
        )
        return _unpivot_counts(counts_df, self.rows.columns)


def count_missing_values(rows: DataFrame) -> DataFrame:
    """Return one row per column with the table shape and its count of nulls, NaNs and infinities, in a single pass."""
    return _unpivot_counts(rows.agg(*_count_exprs(rows)), rows.columns)


def count_missing_values_after_join(
    rows: DataFrame, lookup_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Count missing values as if `rows` were left-joined to each lookup table on that table's first column.

    Rows are pre-aggregated by join key, so only the counts are joined.
    """
    joined_df, columns = rows.groupBy(
        *{lookup_df.columns[0] for lookup_df in lookup_dfs}
    ).agg(*_count_exprs(rows)), list(rows.columns)
    present_counts = [total(col("present")[i]) for i in range(len(columns))]
    for lookup_df in lookup_dfs:
        join_key, *value_columns = lookup_df.columns
        joined_df, columns = (
            joined_df.join(lookup_df, join_key, "left"),
            columns + value_columns,
        )
        present_counts += [
            total(when(value.isNotNull(), col("n_rows")))
            for value in _mask_non_finite(lookup_df)[1:]
        ]
    return _unpivot_counts(
        joined_df.agg(
            total("n_rows").alias("n_rows"), array(*present_counts).alias("present")
        ),
        columns,
    )


def filter_by_values(rows: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Return the rows that match all the given column values; `None` matches null."""
    for column, value in filters.items():
        rows = rows.filter(col(column).eqNullSafe(value))
    return rows


def compute_column_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `corr` for each `left_column` and `right_column`, over the `n_rows` where both are non-null.

    The correlation is null if either column is constant. Moments are computed once per null pattern, and each pair
    pools the patterns in which both of its columns are non-null. This avoids recomputing a column's moments for
    every pair.
    """
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    values = [col(column).cast("double") for column in columns]
    summaries = [
        struct(
            (F.sum(value) / count("*")).alias("mean"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        for value in values
    ]
    covariances = [
        var_pop(values[x]) if x == y else covar_pop(values[x], values[y])
        for x, y in index_pairs
    ]
    moments_df = rows.groupBy(xxhash64(*(value.isNull() for value in values))).agg(
        count("*").alias("n"),
        array(*summaries).alias("summaries"),
        array(*covariances).alias("covariances"),
    )

    cells = [
        (
            left,
            right,
            x,
            y,
            index_pairs.index((x, x)),
            index_pairs.index((y, y)),
            index_pairs.index((min(x, y), max(x, y))),
        )
        for (x, left), (y, right) in product(enumerate(columns), repeat=2)
    ]
    pair_key = ["left_column", "right_column"]
    key_schema = "left_column string, right_column string"
    pair_moments_df = moments_df.select(
        "*",
        explode_records(cells, f"{key_schema}, x int, y int, xx int, yy int, xy int"),
    ).select(
        *pair_key,
        "n",
        *(col("summaries")[col(axis)].alias(axis) for axis in ("x", "y")),
        *(col("covariances")[col(axes)].alias(axes) for axes in ("xx", "yy", "xy")),
    )
    pooled_df = _pooled_correlation(
        pair_moments_df.filter(col("xy").isNotNull()), pair_key
    )
    all_pairs_df = create_literal_df(
        rows.sparkSession, product(columns, repeat=2), key_schema
    )
    return all_pairs_df.join(pooled_df, pair_key, "left").fillna(0, ["n_rows"])


def _pooled_correlation(moments_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Combine subgroup moments into one correlation by summing the within-group and between-group covariances."""
    n = col("n")
    window = Window.partitionBy(*group_by)
    mean_deviations = {
        f"d{axis}": col(axis)["mean"]
        - F.sum(n * col(axis)["mean"]).over(window) / F.sum(n).over(window)
        for axis in "xy"
    }
    xx, yy, xy = (
        F.sum(n * (col(a + b) + col(f"d{a}") * col(f"d{b}")))
        for a, b in ("xx", "yy", "xy")
    )
    both_vary = (F.min("x.low") < F.max("x.high")) & (F.min("y.low") < F.max("y.high"))
    corr = when(both_vary, try_divide(xy, sqrt(xx) * sqrt(yy)))
    return (
        moments_df.withColumns(mean_deviations)
        .groupBy(*group_by)
        .agg(total(n).alias("n_rows"), corr.alias("corr"))
    )


def _mask_non_finite(rows: DataFrame) -> list[Column]:
    return [
        finite_or_null(col(name)) if dtype in ("float", "double") else col(name)
        for name, dtype in rows.dtypes
    ]


def _count_exprs(rows: DataFrame) -> tuple[Column, Column]:
    return count("*").alias("n_rows"), array(*map(count, _mask_non_finite(rows))).alias(
        "present"
    )


def _unpivot_counts(counts_df: DataFrame, columns: list[str]) -> DataFrame:
    column_counts = explode(map_from_arrays(lit(columns), "present")).alias(
        "column_name", "n_present"
    )
    return counts_df.select("n_rows", column_counts).select(
        "column_name",
        "n_rows",
        lit(len(columns)).alias("n_columns"),
        (col("n_rows") - col("n_present")).alias("n_missing"),
        (col("n_rows") > col("n_present")).alias("has_missing"),
    )
