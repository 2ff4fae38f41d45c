"""Fit a model on a fold's training rows and generate predictions.

A model is determined by its rows, settings and seed, regardless of core count, partitioning or concurrent jobs.
"""

import math
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)

from shelfcast.concurrency import MAX_CONCURRENT_JOBS, map_concurrently
from shelfcast.functions.numbers import total, from_log_scale, weighted_mean
from shelfcast.models.binning import with_column_from_bins
from shelfcast.models.boosting import (
    PackedTreesModel,
    fit_packed_trees,
    fit_bins,
    sample_for_split_points,
)
from shelfcast.models.encoding import (
    ENCODED,
    PART,
    PARTS,
    VECTOR,
    InputEncoding,
    aggregate_level_sums,
)
from shelfcast.models.histograms import INDICATORS, Bins
from shelfcast.operators.features import FeatureTable
from shelfcast.operators.splits import in_training
from shelfcast.scratch import checkpointed, temporary_table
from shelfcast.session import WIDE_ROW_DEFAULTS, apply_defaults
from shelfcast.settings import BoostedTrees, Experiment, Fold

MAX_BINS = 128

TASK_CELLS = 1 << 24
"""Target cells (rows x vector length) per task. Boosting runs a job per tree level, so overhead dominates below this."""

LIGHT_FIT_CELLS = 1 << 26
"""Spark ML fits the trees up to this value of cells x tree levels, where packing the rows is not worth its cost."""

CORE_CELLS = 1 << 29
"""Per-core budget of cells (rows x inputs) across concurrent fits. Packed rows do not store name-term features."""


@dataclass(frozen=True)
class Forecaster:
    """A fitted encoding and model that can score any series rows. Predicts 0 if there were no training rows."""

    encoding: InputEncoding
    model: Transformer | None
    train_rows: int
    name_tables: Sequence[DataFrame] = ()

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the `encoded` array column, with one numeric value per input."""
        return self.encoding.transform(rows, self.name_tables)

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add the `prediction` of `y` to rows that are already encoded."""
        if self.model is None:
            return encoded_df.withColumn("prediction", lit(self.encoding.overall_mean))
        input_df = (
            encoded_df
            if self._packed_trees()
            else self.encoding.with_vector(encoded_df)
        )
        return self.model.transform(input_df).select(*encoded_df.columns, "prediction")

    def with_prediction(self, rows: DataFrame) -> DataFrame:
        """Add the `prediction` of `y` to series rows."""
        if packed_model := self._packed_trees():
            return packed_model.with_prediction(rows, self.encoding, self.name_tables)
        return self.score(self.encode(rows)).select(*rows.columns, "prediction")

    def with_unseen(self, rows: DataFrame) -> DataFrame:
        """Add `n_unseen`, the number of inputs per row that set no one-hot indicator. Null without one-hot encoding."""
        encoding = self.encoding
        if not encoding.one_hot:
            return rows.withColumn("n_unseen", lit(None).cast("int"))
        bins = [
            Bins(INDICATORS, [encoding.sizes[name]] if name in encoding.sizes else [])
            for name in encoding.inputs
        ]

        def count_unseen(get_bins: Callable[[int], np.ndarray]) -> np.ndarray:
            return np.sum(
                [get_bins(input_idx) for input_idx in range(len(bins))],
                axis=0,
                dtype=np.int32,
            )

        counted_df = with_column_from_bins(
            rows, encoding, self.name_tables, bins, "n_unseen", count_unseen
        )
        return counted_df.withColumn("n_unseen", col("n_unseen").cast("int"))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `predicted`, the unclipped prediction converted from log scale back to units."""
        return self.with_prediction(rows).select(
            *rows.columns, from_log_scale(col("prediction")).alias("predicted")
        )

    def _packed_trees(self) -> PackedTreesModel | None:
        first_stage = (
            self.model.stages[0]
            if isinstance(self.model, PipelineModel)
            else self.model
        )
        return first_stage if isinstance(first_stage, PackedTreesModel) else None


def build_training_examples(
    features: FeatureTable, folds: Sequence[Fold], experiment: Experiment
) -> DataFrame:
    """Build examples for all folds' training months, with `PART` and `order` hashes that are independent of `y`."""
    start = min(fold.train_start for fold in folds)
    end = max(fold.holdout_start for fold in folds)
    covering_fold = replace(folds[0], train_start=start, holdout_start=end)
    examples = features.examples(
        covering_fold, merged=isinstance(experiment.learner, BoostedTrees)
    )
    bucketed_df = examples.withColumn(
        PART, pmod(F.hash(*examples.drop("y", "weight").columns), lit(PARTS))
    )
    return bucketed_df.withColumn("order", xxhash64(*bucketed_df.drop("y").columns))


def fit_forecasters(
    features: FeatureTable,
    folds: Sequence[Fold],
    experiment: Experiment,
    examples: DataFrame | None = None,
) -> list[Forecaster]:
    """Fit an encoding and a model for each fold, using only that fold's training rows.

    Training rows are prepared once for all folds, and folds with the same training months share a model. Fits run
    concurrently because a small fit leaves cores idle between tree levels. Pass `examples` to reuse the materialized
    output of `build_training_examples` for these folds or a superset of them.
    """
    apply_defaults(features.series.sparkSession, WIDE_ROW_DEFAULTS)
    spans = {(fold.train_start, fold.holdout_start): fold for fold in folds}
    with (
        (
            nullcontext(examples)
            if examples
            else temporary_table(build_training_examples(features, folds, experiment))
        ) as rows,
        _aggregate_level_sums_by_span(features, rows, spans, experiment) as sums,
    ):
        forecasters = map_concurrently(
            rows.sparkSession,
            lambda fold: _fit(
                features,
                rows.filter(in_training(fold)),
                sums.filter(in_training(fold)),
                experiment,
            ),
            spans.values(),
            balance_concurrency(len(spans), max_concurrent_fits(features, experiment)),
        )
    forecasters_by_span = dict(zip(spans, forecasters, strict=True))
    return [forecasters_by_span[fold.train_start, fold.holdout_start] for fold in folds]


def fit_forecaster(
    features: FeatureTable, fold: Fold, experiment: Experiment
) -> Forecaster:
    """Fit a forecaster for a single fold. See `fit_forecasters`."""
    return fit_forecasters(features, [fold], experiment)[0]


def max_concurrent_fits(features: FeatureTable, experiment: Experiment) -> int:
    """Estimate how many models the cluster can fit concurrently. The result does not affect the fitted models."""
    is_packed = isinstance(experiment.learner, BoostedTrees)
    columns = [
        column
        for column in _get_categorical_inputs(features, experiment)
        if column in features.series.columns
    ]
    distinct_counts = map(
        approx_count_distinct,
        columns if experiment.encoding == "one_hot" and not is_packed else [],
    )
    n_rows, *cardinalities = features.series.agg(count("*"), *distinct_counts).first()
    capacity = (
        features.series.sparkSession.sparkContext.defaultParallelism
        * CORE_CELLS
        // (1 if is_packed else 8)
    )
    stored_inputs = [
        name
        for name in features.inputs
        if not is_packed or name in features.series.columns
    ]
    return min(
        math.ceil(
            capacity / max(n_rows * (len(stored_inputs) + sum(cardinalities)), 1)
        ),
        MAX_CONCURRENT_JOBS,
    )


def balance_concurrency(n_jobs: int, limit: int) -> int:
    """Return a concurrency that spreads equal-length jobs evenly, so the last wave does not leave most cores idle."""
    return math.ceil(n_jobs / math.ceil(n_jobs / limit))


def build_gbt_regressor(
    settings: BoostedTrees, train_rows: int, seed: int
) -> GBTRegressor:
    """Configure a `GBTRegressor` for weighted examples that represent `train_rows` rows in total."""
    min_leaf_fraction = (settings.min_leaf_rows - 0.5) / train_rows
    can_split = min_leaf_fraction < 0.5
    return GBTRegressor(
        weightCol="weight",
        maxIter=settings.trees if can_split else 1,
        # Spark fits each tree to twice the residual, so halve the step size to get a conventional learning rate.
        stepSize=settings.learning_rate / 2,
        maxDepth=settings.max_depth if can_split else 0,
        minWeightFractionPerNode=min_leaf_fraction if can_split else 0.0,
        maxBins=MAX_BINS,
        # Every task is serialized with all trees fitted since the last checkpoint.
        checkpointInterval=5,
        seed=seed,
    )


def describe_learner(learner: BoostedTrees | Estimator | Transformer) -> str:
    """Describe the learner and its parameters as a string that is stable across sessions."""
    if isinstance(learner, BoostedTrees):
        return repr(learner)
    if isinstance(learner, Pipeline):
        return f"Pipeline({', '.join(map(describe_learner, learner.getStages()))})"
    explicit_params = (
        f"{param.name}={learner.getOrDefault(param)}"
        for param in learner.params
        if learner.isSet(param)
    )
    return f"{type(learner).__name__}({', '.join(explicit_params)})"


def _aggregate_level_sums_by_span(
    features: FeatureTable,
    examples: DataFrame,
    spans: Collection[tuple[str, str]],
    experiment: Experiment,
) -> AbstractContextManager[DataFrame]:
    """Aggregate level sums for all training spans in one pass. Months between two span boundaries share a `period`."""
    bounds = sorted({bound for span in spans for bound in span}, reverse=True)
    bucketed_df = examples.withColumn(
        "since", coalesce(*(when(col("period") >= bound, bound) for bound in bounds))
    )
    sums = aggregate_level_sums(
        features,
        bucketed_df,
        _get_categorical_inputs(features, experiment),
        experiment.encoding,
        ["since"],
    )
    return (temporary_table if len(spans) > 1 else nullcontext)(
        sums.withColumnRenamed("since", "period")
    )


def _fit(
    features: FeatureTable, examples: DataFrame, sums: DataFrame, experiment: Experiment
) -> Forecaster:
    mean_expr = coalesce(F.round(weighted_mean(col("y")), 10), lit(0.0))
    n_examples, train_rows, mean_y, max_abs_y = examples.agg(
        count("*"), total("weight"), mean_expr, F.max(F.abs("y"))
    ).first()
    encoding = InputEncoding.of_sums(
        features,
        sums,
        _get_categorical_inputs(features, experiment),
        experiment.encoding,
        mean_y,
    )
    untrained = Forecaster(encoding, None, train_rows, features.name_tables)
    if not train_rows:
        return untrained

    learner = experiment.learner

    def build_vectors(slicer: VectorSlicer | None = None) -> DataFrame:
        encoded_df = untrained.encode(examples).select(
            ENCODED, col("y").alias("label"), "weight", "order"
        )
        return _materialize_training_vectors(encoded_df, n_examples, encoding, slicer)

    if not isinstance(learner, BoostedTrees):
        return replace(untrained, model=learner.fit(build_vectors()))

    slicer = (
        _possible_splits(encoding.levels, encoding, learner.min_leaf_rows)
        if encoding.one_hot
        else None
    )
    n_cells = _count_matrix_cells(n_examples, encoding, slicer)
    max_bins = max([MAX_BINS, *encoding.arities.values()])
    if n_cells * learner.trees * learner.max_depth > LIGHT_FIT_CELLS:
        n_bins = min(max_bins, n_examples)
        fraction = min(n_bins**2 / n_examples, 1.0)
        sample_df = sample_for_split_points(
            examples, fraction, math.ceil(n_cells / TASK_CELLS), experiment.seed
        )
        bins = fit_bins(
            encoding.value_weights(sample_df, features.name_tables),
            encoding,
            n_bins,
            fraction * train_rows,
        )
        max_abs_sum = train_rows * max_abs_y
        model = fit_packed_trees(
            examples,
            encoding,
            features.name_tables,
            bins,
            learner,
            n_examples,
            max_abs_sum,
        )
        return replace(untrained, model=model)

    regressor = build_gbt_regressor(learner, train_rows, experiment.seed).setMaxBins(
        max_bins
    )
    if not slicer:
        return replace(untrained, model=regressor.fit(build_vectors()))
    gbt_model = regressor.setFeaturesCol(slicer.getOutputCol()).fit(
        build_vectors(slicer)
    )
    return replace(untrained, model=PipelineModel([slicer, gbt_model]))


def _count_matrix_cells(
    n_examples: int, encoding: InputEncoding, slicer: VectorSlicer | None
) -> int:
    return n_examples * (len(slicer.getIndices()) if slicer else encoding.width)


def _materialize_training_vectors(
    encoded_df: DataFrame,
    n_examples: int,
    encoding: InputEncoding,
    slicer: VectorSlicer | None = None,
) -> DataFrame:
    """Checkpoint the feature vectors with their `label` and `weight`, in the layout the learner will read.

    A learner makes several passes before it caches anything, and each of its hundreds of jobs ships the input's query
    plan. Checkpointing encodes the rows once, reduces that plan to a scan, and lets Spark reread the partitions of a
    lost executor.
    """
    n_partitions = max(
        math.ceil(_count_matrix_cells(n_examples, encoding, slicer) / TASK_CELLS), 1
    )
    # Split points are sampled per partition, so partitioning and sort order must depend only on the data.
    vectors_df = encoding.with_vector(
        encoded_df.repartition(n_partitions, "order").sortWithinPartitions(
            "order", "label"
        )
    )
    vectors_df = vectors_df.select(VECTOR, "label", "weight")
    return checkpointed(
        slicer.transform(vectors_df).drop(VECTOR) if slicer else vectors_df
    )


def _possible_splits(
    levels: DataFrame, encoding: InputEncoding, min_leaf_rows: int
) -> VectorSlicer:
    """Build a slicer that drops one-hot indicators too rare to split on, saving work without changing the trees.

    Splitting on an indicator that is set in fewer than `min_leaf_rows` training rows always leaves one child too small.
    """
    sizes = [encoding.sizes.get(name, 0) for name in encoding.inputs]
    first_indicator = encoding.width - encoding.n_levels
    offsets = dict(zip(encoding.inputs, accumulate(sizes, initial=first_indicator)))
    frequent_df = levels.filter(col("weight") >= min_leaf_rows).select(
        "input", col("numbers")[0].cast("int")
    )
    indices = [
        *range(first_indicator),
        *sorted(offsets[name] + index for name, index in frequent_df.collect()),
    ]
    return VectorSlicer(inputCol=VECTOR, outputCol="splittable", indices=indices or [0])


def _get_categorical_inputs(
    features: FeatureTable, experiment: Experiment
) -> list[str]:
    return [
        name
        for name in features.inputs
        if experiment.all_categorical or name in features.settings.categorical
    ]
