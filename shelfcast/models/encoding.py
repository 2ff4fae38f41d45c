"""Numeric encoding of model features. All levels of a categorical feature are treated alike, whatever its cardinality.

`level_means` (target encoding) replaces each level with its mean target in the training rows, so trees can separate
high-selling from low-selling levels as they would with unordered splits (Wright and König, 2019). It uses one column
per feature. Training rows are split into parts, each encoded with the means of the others to prevent target leakage.

`nominal` indexes the levels and marks the feature as unordered, so Spark's trees split the levels into two sets at each
node by their mean target in that node. It also uses one column per feature, and captures levels that matter only in
interaction with another feature. Unseen values are treated as null if the training data had nulls, and otherwise follow
the larger set. Every node evaluates all levels, so a feature with more than `MAX_NOMINAL_LEVELS` raises an error.

`one_hot` creates an indicator per level. Spark's trees store every indicator for every row, so it costs far more.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow.compute as pc
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from shelfcast.functions.numbers import total
from shelfcast.operators.features import FeatureTable
from shelfcast.operators.frames import union_by_name
from shelfcast.scratch import materialize
from shelfcast.sources.catalog import quoted

ENCODED = "encoded"
VECTOR = "features"
PART = "part"

PARTS = 5
"""Number of cross-fitting parts. Training rows have `PART < PARTS`; others use part `PARTS`, fit on all of them."""

PRIOR_ROWS = 20
"""Smoothing strength: each level's mean is shrunk toward the overall mean as if it had this many extra average rows."""

FEW_LEVELS = 256
"""Encodings for features with up to this many levels are inlined as SQL literals; larger ones are joined."""

TASK_LEVELS = 1 << 14
"""Binning tasks keep an in-memory lookup for features with up to this many levels; larger ones are joined."""

MAX_NOMINAL_LEVELS = 1 << 20
"""Cardinality limit for `nominal`, since each task sends 32 bytes per level per node. `level_means` has no limit."""


class InputGroup(NamedTuple):
    """Features at consecutive indices (`places`) from one name `table`, or from the rows themselves if it is `None`.

    `expressions` holds each feature's SQL expression over that source. The table has one row per key and `PART`; these
    are its first two columns and form the join key. Unmatched keys get the `fallbacks`.
    """

    places: range
    expressions: list[str]
    fallbacks: list[float]
    table: DataFrame | None

    @property
    def numbers(self) -> Column:
        """The encoded values as an array. Uses one SQL string, since building hundreds of Columns takes seconds."""
        return expr(f"array({', '.join(self.expressions)})")

    def attach(self, rows: DataFrame, value_col: Column) -> tuple[DataFrame, Column]:
        """Compute `value_col` once per table row and left-join it to `rows`. Return the result and the new column."""
        join_keys = self.table.columns[:2]
        output_col = f"_terms{self.places.start}"
        return rows.join(
            self.table.select(*join_keys, value_col.alias(output_col)),
            join_keys,
            "left",
        ), col(output_col)

    def of(self, rows: DataFrame) -> tuple[DataFrame, Column]:
        """Return `rows` with any required join applied, and the array column of encoded values."""
        if self.table is None:
            return rows, self.numbers
        rows, values_col = self.attach(rows, self.numbers)
        return rows, coalesce(values_col, expr(_sql_array_literal(self.fallbacks)))


@dataclass(frozen=True)
class InputEncoding:
    """A fitted numeric encoding of the `inputs`. `sizes` holds the cardinality of each categorical feature.

    `levels` has one row per `input` and `level`, with its training `weight` and its encoded values by part in `numbers`:
    target means for `level_means`, or the level index for any other `kind`. Unseen values get the `overall_mean`, or
    the index after the last. Null counts as a level but has no one-hot indicator.
    """

    inputs: Sequence[str]
    sizes: Mapping[str, int]
    kind: str
    overall_mean: float
    levels: DataFrame

    @classmethod
    def fit(
        cls,
        features: FeatureTable,
        examples: DataFrame,
        categorical: Sequence[str],
        kind: str,
        overall_mean: float,
    ) -> Self:
        """Fit the encoding on `examples`, which are series rows with `weight` and `PART` columns."""
        return cls.of_sums(
            features,
            aggregate_level_sums(features, examples, categorical, kind),
            categorical,
            kind,
            overall_mean,
        )

    @classmethod
    def of_sums(
        cls,
        features: FeatureTable,
        sums_df: DataFrame,
        categorical: Sequence[str],
        kind: str,
        overall_mean: float,
    ) -> Self:
        """Fit the encoding from the output of `aggregate_level_sums`."""
        columns = [column for column in features.inputs if column in categorical]
        by_level = sums_df.groupBy("at", "level")

        def mean_excluding_part(part: int) -> Column:
            y, weight = (
                total(when(col(PART) != part, col(column)))
                for column in ("y", "weight")
            )
            # Round so that floating-point summation order does not affect the model.
            return F.round((y + PRIOR_ROWS * overall_mean) / (weight + PRIOR_ROWS), 8)

        means = array(*map(mean_excluding_part, range(PARTS + 1)))
        levels_df = by_level.agg(
            means.alias("numbers"), F.sum("weight").alias("weight")
        )
        levels_df = levels_df.select(
            lit(columns).cast("array<string>")[col("at")].alias("input"),
            *levels_df.columns[1:],
        )
        if kind != "level_means":
            # Every training task will hold all levels anyway, so it is safe to index a feature's levels in one task.
            index = (
                row_number().over(Window.partitionBy("input").orderBy("level")) - 1.0
            )
            levels_df = levels_df.withColumn("numbers", array_repeat(index, PARTS + 1))
        levels_df = materialize(levels_df)
        level_counts = dict(levels_df.groupBy("input").count().collect())
        if (
            kind == "nominal"
            and max(level_counts.values(), default=0) > MAX_NOMINAL_LEVELS
        ):
            raise ValueError(
                f"{max(level_counts, key=level_counts.get)} has too many levels to split; encode it by level means"
            )
        return cls(
            features.inputs,
            {name: level_counts.get(name, 0) for name in columns},
            kind,
            overall_mean,
            levels_df,
        )

    @property
    def one_hot(self) -> bool:
        return self.kind == "one_hot"

    @property
    def arities(self) -> dict[str, int]:
        """The cardinality of each nominal feature. Single-level features can't be split and are excluded."""
        return {
            column: size
            for column, size in self.sizes.items()
            if self.kind == "nominal" and size > 1
        }

    @property
    def n_levels(self) -> int:
        return sum(self.sizes.values())

    @property
    def width(self) -> int:
        """The length of the feature vector passed to the estimator."""
        return (
            len(self.inputs) - len(self.sizes) + self.n_levels
            if self.one_hot
            else len(self.inputs)
        )

    def transform(
        self, rows: DataFrame, name_tables: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Add the `encoded` array to series rows. Terms are encoded once per shop or category, not once per row."""
        (joined_df, input_groups), array_cols = self.runs(rows, name_tables), []
        for group in input_groups:
            joined_df, values_col = group.of(joined_df)
            array_cols.append(values_col)
        return joined_df.select(
            *rows.columns,
            concat(*array_cols or [array()]).cast("array<double>").alias(ENCODED),
        )

    def runs(
        self,
        rows: DataFrame,
        name_tables: Sequence[DataFrame],
        hash_only_cols: Collection[str] = (),
    ) -> tuple[DataFrame, list[InputGroup]]:
        """Return `rows` with `PART` and the joins for row-level features, and all features grouped by source.

        Row-level features in `hash_only_cols` yield their hashed level, leaving the lookup to the caller.
        """
        source_by_column = dict.fromkeys(rows.columns)
        source_by_column |= {
            column: idx
            for idx, table in enumerate(name_tables)
            for column in table.columns[1:]
        }
        if missing := [
            column for column in self.inputs if column not in source_by_column
        ]:
            raise ValueError(f"the rows lack the model's inputs {missing}")

        rows = rows if PART in rows.columns else rows.withColumn(PART, lit(PARTS))
        input_groups = []
        indices = range(0)
        for source, (*columns,) in groupby(self.inputs, source_by_column.get):
            indices, table = range(indices.stop, indices.stop + len(columns)), None
            if source is None:
                rows, expressions = self._numbers(rows, indices, hash_only_cols)
            else:
                name_table = name_tables[source]
                part_expr = f"explode(sequence(0, {PARTS})) AS {PART}"
                exploded_df = name_table.selectExpr(
                    quoted(name_table.columns[0]), part_expr, *map(quoted, columns)
                )
                table, expressions = self._numbers(exploded_df, indices)
            input_groups.append(
                InputGroup(indices, expressions, [*map(self._fallback, columns)], table)
            )
        return rows, input_groups

    def value_weights(
        self, examples: DataFrame, name_tables: Sequence[DataFrame]
    ) -> DataFrame:
        """Sum `weight` by feature index (`at`) and encoded `value`. Term features are pre-aggregated by name."""
        (joined_df, input_groups), long_dfs = self.runs(examples, name_tables), []
        for group in input_groups:
            name_weights_df = group.table and examples.groupBy(
                *group.table.columns[:2]
            ).agg(F.sum("weight").alias("weight"))
            source_df, values_col = group.of(name_weights_df or joined_df)
            exploded_df = source_df.select(
                posexplode(values_col).alias("at", "value"), "weight"
            )
            long_dfs.append(
                exploded_df.withColumn("at", col("at") + group.places.start)
            )
        return (
            union_by_name(long_dfs)
            .groupBy("at", "value")
            .agg(F.sum("weight").alias("weight"))
        )

    def with_vector(self, encoded_df: DataFrame) -> DataFrame:
        """Add the `features` vector column to encoded rows."""
        if not (self.one_hot and self.sizes):
            metadata = {
                "ml_attr": {"num_attrs": self.width}
                | ({"attrs": self._attributes()} if self.arities else {})
            }
            return encoded_df.select(
                "*", array_to_vector(col(ENCODED)).alias(VECTOR, metadata=metadata)
            )

        numeric_cols, index_cols = {}, {}
        for idx, column in enumerate(self.inputs):
            if column not in self.sizes:
                numeric_cols[f"_number{idx}"] = col(ENCODED)[idx].alias(f"_number{idx}")
            elif self.sizes[column]:
                # The extra last category represents null or unseen values, and is the one OneHotEncoder drops.
                nominal_metadata = {
                    "ml_attr": {"type": "nominal", "num_vals": self.sizes[column] + 1}
                }
                index_cols[f"_index{idx}"] = col(ENCODED)[idx].alias(
                    f"_index{idx}", metadata=nominal_metadata
                )
        wide_df = encoded_df.select("*", *numeric_cols.values(), *index_cols.values())
        one_hot_cols = [f"{name}_hot" for name in index_cols]
        one_hot_df = (
            OneHotEncoder(inputCols=list(index_cols), outputCols=one_hot_cols)
            .fit(wide_df)
            .transform(wide_df)
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols], outputCol=VECTOR
        )
        return assembler.transform(one_hot_df).select(*encoded_df.columns, VECTOR)

    def count_unseen(self) -> Column:
        """Count the categorical features in a one-hot `encoded` row that set no indicator."""
        unseen_indices = lit([self.sizes.get(column) for column in self.inputs]).cast(
            "array<double>"
        )
        return F.size(
            F.filter(ENCODED, lambda value, idx: value == unseen_indices[idx])
        )

    @cached_property
    def task_levels(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Levels and encoded values for features with up to `TASK_LEVELS` levels: a row per level, then a fallback."""
        lookup_cols = [
            column for column, size in self.sizes.items() if size <= TASK_LEVELS
        ]
        lookups = {}
        levels_table = self.levels.filter(col("input").isin(lookup_cols)).toArrow()
        for column in lookup_cols:
            feature_levels = levels_table.filter(pc.field("input") == column)
            values = np.append(
                pc.list_flatten(feature_levels["numbers"]).to_numpy(),
                [self._fallback(column)] * (PARTS + 1),
            )
            lookups[column] = feature_levels["level"].to_numpy(), values.reshape(
                -1, PARTS + 1
            )
        return lookups

    @cached_property
    def _constants(self) -> dict[str, tuple[str, str]]:
        """Two SQL array literals per low-cardinality feature: its levels, and their values by part (fallback first)."""
        low_cardinality_cols = [
            column for column, size in self.sizes.items() if size <= FEW_LEVELS
        ]
        lookups = {}
        for column, level, level_values in (
            self.levels.filter(col("input").isin(low_cardinality_cols))
            .drop("weight")
            .collect()
        ):
            levels, values = lookups.setdefault(
                column, ([], [self._fallback(column)] * (PARTS + 1))
            )
            levels.append(level)
            values += level_values
        return {
            column: (_sql_array_literal(levels, "bigint"), _sql_array_literal(values))
            for column, (levels, values) in lookups.items()
        }

    @cached_property
    def _null_indexes(self) -> dict[str, float]:
        null_levels_df = self.levels.filter(col("level") == xxhash64(lit(None))).select(
            "input", col("numbers")[0]
        )
        return {} if self.one_hot else dict(null_levels_df.collect())

    def _attributes(self) -> dict[str, list[dict]]:
        """Return Spark ML attribute metadata for each vector slot, grouped by attribute type."""
        attributes, arities = {}, self.arities
        for idx, column in enumerate(self.inputs):
            attr_type, extra_fields = (
                ("nominal", {"num_vals": arities[column]})
                if column in arities
                else ("numeric", {})
            )
            attributes.setdefault(attr_type, []).append(
                {"idx": idx, "name": column, **extra_fields}
            )
        return attributes

    def _numbers(
        self, rows: DataFrame, indices: range, hash_only_cols: Collection[str] = ()
    ) -> tuple[DataFrame, list[str]]:
        """Return `rows` with any required joins, and the SQL expressions that encode the features at `indices`.

        Fitted values appear only inside arrays, which Spark does not inline in codegen, so all folds run the same code.
        """
        expressions = []
        for idx, column in zip(indices, self.inputs[indices.start :]):
            if column not in self.sizes:
                expression = f"coalesce(try_cast({quoted(column)} AS double), {self._fallback(column)}D)"
            elif column in hash_only_cols:
                expression = f"xxhash64({quoted(column)})"
            elif column in self._constants:
                levels, values = self._constants[column]
                position_expr = f"map_from_arrays({levels}, sequence(1, size({levels})))[xxhash64({quoted(column)})]"
                expression = (
                    f"{values}[coalesce({position_expr}, 0) * {PARTS + 1} + {PART}]"
                )
            else:
                levels = self.levels.filter(col("input") == column).select(
                    "level", "numbers"
                )
                levels = levels.toDF(f"_level{idx}", f"_numbers{idx}")
                rows = rows.join(
                    levels, xxhash64(column) == col(f"_level{idx}"), "left"
                )
                expression = f"coalesce(_numbers{idx}, {_sql_array_literal([self._fallback(column)] * (PARTS + 1))})[{PART}]"
            expressions.append(expression)
        return rows, expressions

    def _fallback(self, column: str) -> float:
        if column not in self.sizes:
            return 0.0
        if self.kind == "level_means":
            return self.overall_mean
        return self._null_indexes.get(column, float(self.sizes[column]))


def aggregate_level_sums(
    features: FeatureTable,
    examples: DataFrame,
    categorical: Sequence[str],
    kind: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum weighted `y` and `weight` by categorical feature index (`at`), `level`, `PART` and `group_cols`."""
    columns = [column for column in features.inputs if column in categorical]
    weighted_df = examples.withColumn("y", col("y") * col("weight"))
    group_keys = [PART, *group_cols]
    source_dfs = [weighted_df]
    sum_exprs = [F.sum(column).alias(column) for column in ("y", "weight")]
    for table in features.name_tables:
        join_key, *term_cols = table.columns
        if set(term_cols) & set(columns):
            sums_by_id_df = weighted_df.groupBy(join_key, *group_keys).agg(*sum_exprs)
            # IDs with no name have null terms. Keep them for `nominal`, where every training value must be a known level.
            source_dfs.append(
                sums_by_id_df.join(
                    table, join_key, "left" if kind == "nominal" else "inner"
                ).drop(join_key)
            )
    long_df = union_by_name(
        _long_form(df, columns, group_keys, with_nulls=kind != "one_hot")
        for df in source_dfs
    )
    return long_df.groupBy("at", "level", *group_keys).agg(*sum_exprs)


def _sql_array_literal(values: Sequence[float], kind: str = "double") -> str:
    """Build a constant SQL array from a single string literal, so planning cost does not depend on its length."""
    return f"cast(split('{','.join(map(repr, values))}', ',') AS array<{kind}>)"


def _long_form(
    rows: DataFrame, columns: Sequence[str], kept: Sequence[str], with_nulls: bool
) -> DataFrame:
    """Unpivot the `columns` present in `rows` into a column index (`at`) and a 64-bit hash of the value (`level`)."""
    struct_exprs = [
        f"struct({idx}, if({quoted(column)} IS NOT NULL OR {with_nulls}, xxhash64({quoted(column)}), NULL))"
        for idx, column in enumerate(columns)
        if column in rows.columns
    ]
    exploded_levels = inline(
        expr(f"array({', '.join(struct_exprs)})").cast(
            "array<struct<at: int, level: bigint>>"
        )
    )
    return rows.select(*kept, "y", "weight", exploded_levels).filter(
        col("level").isNotNull()
    )
