"""Gradient boosting over blocks of packed rows, for training sets that are too expensive for Spark ML's trees.

Spark ML stores four bytes per feature or indicator per row, and scans all of them at every level of every tree. Here a
row takes about fifty bytes in total. Each task aggregates histograms over its blocks and sends only those histograms.
Split points, gains and leaf sizes follow Spark ML's rules, so the trees are identical except when splits are tied.

If all tasks can run concurrently, they keep their blocks in memory and train in barrier execution mode. Otherwise the
blocks are cached, and each level of each tree runs as a separate job.
"""

import json
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import count
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from shelfcast.concurrency import get_cores_per_job
from shelfcast.models.binning import prepare_binning_columns, with_column_from_bins
from shelfcast.models.encoding import ENCODED, InputEncoding
from shelfcast.models.histograms import (
    INDICATORS,
    NOMINAL,
    ORDERED,
    Bins,
    Block,
    Booster,
    Tree,
    pack,
)
from shelfcast.models.lockstep import AllReduceFn, count_barrier_slots, run_barrier_job
from shelfcast.scratch import materialize, get_shared_dir
from shelfcast.settings import BoostedTrees

BLOCK_ROWS = 1 << 19
BLOCK_CELLS = 1 << 25
"""Tasks pack `BLOCK_ROWS` rows per block, or fewer if the block would exceed `BLOCK_CELLS` feature values."""

TASK_ROWS, MAX_TASK_ROWS = 1 << 21, 1 << 23
"""A task holds at most `MAX_TASK_ROWS` rows. Multi-task fits spread across idle cores, down to `TASK_ROWS` per task."""

LOCKSTEP_ROWS = 1 << 18
"""Barrier mode has no per-level job overhead, so idle cores are worth using down to this many rows per task."""

CHECKPOINT_TREES = 25

# The JVM already sees blocks as byte arrays, so there is no need to serialize them again.
_CACHED = StorageLevel.MEMORY_AND_DISK_DESER


class PackedTreesModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Boosted tree model that computes `prediction` directly from the `encoded` array, avoiding one-hot expansion."""

    forest = Param(
        Params._dummy(),
        "forest",
        "the bins, the trees and the unit of their values, as JSON",
    )

    @classmethod
    def of(
        cls, bins: Sequence[Bins], trees: Sequence[tuple[dict, dict]], unit: float
    ) -> "PackedTreesModel":
        model = cls()
        model.set(
            model.forest,
            json.dumps(
                [
                    bins,
                    [[sorted(nodes.items()) for nodes in tree] for tree in trees],
                    unit,
                ]
            ),
        )
        return model

    def with_prediction(
        self, rows: DataFrame, encoding: InputEncoding, name_tables: Sequence[DataFrame]
    ) -> DataFrame:
        """Like `transform`, but for unencoded rows, which avoids building a full feature array for each row."""
        bins, predict_fn = self._predictor()
        return with_column_from_bins(
            rows, encoding, name_tables, bins, "prediction", predict_fn
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bins, predict_fn = self._predictor()

        @arrow_udf("double")
        def predict_udf(encoded: pa.Array) -> pa.Array:
            feature_matrix = (
                encoded.flatten().to_numpy().reshape(len(encoded), len(bins))
            )
            return pa.array(
                np.zeros(len(encoded))
                + predict_fn(cache(lambda idx: bins[idx].of(feature_matrix[:, idx])))
            )

        return dataset.withColumn("prediction", predict_udf(ENCODED))

    def _predictor(self) -> tuple[list[Bins], Callable]:
        """Return each feature's bins and the equivalent of `Tree.predict` for the whole ensemble."""
        bins, serialized_trees, unit = json.loads(self.getOrDefault(self.forest))
        trees = [Tree(*map(dict, fields)) for fields in serialized_trees]
        return [Bins(*fields) for fields in bins], lambda get_bins: sum(
            tree.predict(get_bins) for tree in trees
        ) * unit


def fit_packed_trees(
    examples: DataFrame,
    encoding: InputEncoding,
    name_tables: Sequence[DataFrame],
    bins: Sequence[Bins],
    settings: BoostedTrees,
    n_examples: int,
    max_weighted_sum: float,
) -> PackedTreesModel:
    """Fit boosted trees to `y` using each example's `weight`. `max_weighted_sum` bounds any weighted sum of `y`."""
    spark, slots = examples.sparkSession, count_barrier_slots(examples.sparkSession)
    n_tasks = _choose_num_tasks(spark, n_examples, slots)
    booster = Booster(
        bins,
        settings.trees,
        settings.learning_rate,
        settings.max_depth,
        settings.min_leaf_rows,
    )
    unit = 2.0 ** (math.frexp(max_weighted_sum)[1] - 52)

    def sum_histograms(
        blocks: Iterable[tuple], splits: dict, nodes: list[int]
    ) -> np.ndarray:
        return sum(Block(*block).histograms(splits, nodes) for block in blocks)

    def update_partition_residuals(
        blocks: Iterable[tuple], tree: Tree
    ) -> Iterator[tuple]:
        return (
            tuple(Block(*block).less(tree)._replace(columns={})) for block in blocks
        )

    def fit_partition(
        blocks: Iterable[tuple], all_reduce: AllReduceFn = lambda sums: sums
    ) -> Iterator[tuple]:
        trees = booster.fit(
            [Block(*block) for block in blocks],
            lambda local_blocks, splits, nodes: all_reduce(
                sum_histograms(local_blocks, splits, nodes)
            ),
            lambda local_blocks, tree: [block.less(tree) for block in local_blocks],
        )
        return map(tuple, trees)

    packed_df = packed_blocks(examples, encoding, name_tables, bins, unit)
    partitioned_df = packed_df.repartitionById(
        n_tasks, (col("turn") % n_tasks).cast("int")
    )
    blocks_rdd = partitioned_df.rdd.map(lambda row: pickle.loads(row["block"]))
    if n_tasks == 1:
        # A single partition needs no cross-partition histogram aggregation, so it avoids running a job per level.
        return PackedTreesModel.of(
            bins, blocks_rdd.mapPartitions(fit_partition).collect(), unit
        )
    if n_tasks <= slots:
        return PackedTreesModel.of(
            bins, run_barrier_job(spark, blocks_rdd, fit_partition), unit
        )

    get_shared_dir(spark)
    cached_rdds, n_trees = [blocks_rdd.persist(_CACHED)], 0

    def aggregate_histograms(rdd: RDD, splits: dict, nodes: list[int]) -> np.ndarray:
        sums = rdd.mapPartitions(
            lambda partition: [sum_histograms(partition, splits, nodes)]
        ).treeReduce(add)
        while len(cached_rdds) > 1:
            cached_rdds.pop(0).unpersist()
        return sums

    def update_residuals(rdd: RDD, tree: Tree) -> RDD:
        nonlocal n_trees
        cached_rdds.append(
            rdd.mapPartitions(
                lambda partition: update_partition_residuals(partition, tree)
            ).persist(_CACHED)
        )
        if (n_trees := n_trees + 1) % CHECKPOINT_TREES == 0:
            cached_rdds[-1].checkpoint()
        return cached_rdds[-1]

    try:
        # Truncate the lineage so the upstream query plan is not shipped with every job.
        blocks_rdd.checkpoint()
        return PackedTreesModel.of(
            bins, booster.fit(blocks_rdd, aggregate_histograms, update_residuals), unit
        )
    finally:
        for cached_rdd in cached_rdds:
            cached_rdd.unpersist()


def _choose_num_tasks(spark: SparkSession, n_examples: int, slots: int) -> int:
    """Choose a task count within this job's share of cores. Fits too large for their share take turns on all cores."""
    min_tasks = math.ceil(n_examples / MAX_TASK_ROWS)
    total_cores = spark.sparkContext.defaultParallelism
    if min_tasks > slots:
        return (
            min_tasks
            if min_tasks == 1
            else max(min(math.ceil(n_examples / TASK_ROWS), total_cores), min_tasks)
        )
    core_limit = (
        get_cores_per_job(spark) if min_tasks <= get_cores_per_job(spark) else slots
    )
    return max(min(math.ceil(n_examples / LOCKSTEP_ROWS), core_limit, slots), min_tasks)


def packed_blocks(
    examples: DataFrame,
    encoding: InputEncoding,
    name_tables: Sequence[DataFrame],
    bins: Sequence[Bins],
    unit: float,
) -> DataFrame:
    """Pack examples within each partition into rows with a serialized `block` and a round-robin index, `turn`."""
    examples, columns, reader = prepare_binning_columns(
        examples, encoding, name_tables, bins
    )
    rows_per_block = min(BLOCK_ROWS, BLOCK_CELLS // len(reader.readers))

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_block(buffer: list[tuple]) -> pa.RecordBatch:
            weights, labels, inputs = zip(*buffer)
            weights = np.concatenate(weights)
            labels = np.concatenate(labels)
            block = pack(
                bins, reader.groups(inputs), weights, np.rint(weights * labels / unit)
            )
            return pa.record_batch(
                {"block": [pickle.dumps(tuple(block))], "turn": [next(block_counter)]}
            )

        buffer, n_buffered, block_counter = (
            [],
            0,
            count(TaskContext.get().partitionId()),
        )
        for batch in batches:
            weights, labels, *inputs = batch.columns
            buffer.append(
                (
                    weights.to_numpy().copy(),
                    labels.to_numpy().copy(),
                    reader.read(inputs),
                )
            )
            if (n_buffered := n_buffered + len(batch)) >= rows_per_block:
                yield build_block(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield build_block(buffer)

    input_cols = [column.alias(f"input{idx}") for idx, column in enumerate(columns)]
    return examples.select("weight", "y", *input_cols).mapInArrow(
        pack_batches, "block binary, turn bigint"
    )


def sample_for_split_points(
    examples: DataFrame, fraction: float, n_partitions: int, seed: int
) -> DataFrame:
    """Reproduce Spark ML's split point sample for examples in `n_partitions`, partitioned and sorted by `order`."""
    if fraction >= 1:
        return examples
    spark = examples.sparkSession
    keys_df = examples.select("order").repartition(n_partitions, "order")
    sorted_jdf = keys_df.sortWithinPartitions("order")._jdf
    rng_class = spark._jvm.org.apache.spark.util.random.XORShiftRandom
    sampled_keys = sorted_jdf.javaRDD().sample(
        False, fraction, rng_class(seed).nextInt()
    )
    sampled_keys = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_keys, sorted_jdf.schema()), spark
    )
    return materialize(
        examples.join(
            materialize(sampled_keys.repartition(1)), "order", "left_semi"
        ).hint("rebalance")
    )


def fit_bins(
    counts: DataFrame, encoding: InputEncoding, n_bins: int, expected_rows: float
) -> list[Bins]:
    """Compute each feature's bins from the `value_weights` of a sample whose weights sum to about `expected_rows`."""
    bin_kinds = [
        (
            INDICATORS
            if encoding.one_hot and name in encoding.sizes
            else NOMINAL if name in encoding.arities else ORDERED
        )
        for name in encoding.inputs
    ]
    full_weight_threshold = expected_rows * (1 - 1e-12)

    def find_split_points(counts: pd.DataFrame) -> pd.DataFrame:
        idx = counts["at"].iloc[0]
        weights = counts.set_index("value")["weight"].sort_index()
        if bin_kinds[idx] != ORDERED:
            return pd.DataFrame(
                {
                    "at": [idx],
                    "points": [weights.index[weights < full_weight_threshold].tolist()],
                }
            )
        weights = weights[weights.index != 0].to_dict()
        if (non_zero_weight := sum(weights.values())) < full_weight_threshold:
            weights[0.0] = expected_rows - non_zero_weight
        values = sorted(weights)
        split_points = []
        stride = expected_rows / n_bins
        cumulative_weight = weights[values[0]]
        target_weight = stride
        for prev_value, value in zip(values, values[1:]):
            prev_weight = cumulative_weight
            cumulative_weight = cumulative_weight + weights[value]
            if len(values) <= n_bins or abs(prev_weight - target_weight) < abs(
                cumulative_weight - target_weight
            ):
                split_points.append((prev_value + value) / 2)
                target_weight += stride
        return pd.DataFrame({"at": [idx], "points": [split_points]})

    points_by_feature = dict(
        counts.groupBy("at")
        .applyInPandas(find_split_points, "at int, points array<double>")
        .collect()
    )
    return [
        Bins(
            kind,
            (
                list(range(encoding.sizes[name]))
                if kind == NOMINAL
                else points_by_feature[idx]
            ),
        )
        for idx, (name, kind) in enumerate(zip(encoding.inputs, bin_kinds))
    ]
