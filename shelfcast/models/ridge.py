"""Distributed ridge regression on sparse vectors of any size, using conjugate gradients with state on the executors.

Examples are partitioned into blocks, and features into the same number of shards (`_Share`). In each iteration, a
shard sends every block the vector entries for the features that block uses, and receives the block's partial product
with the normal equations matrix. Only two scalars per iteration reach the driver. The method is that of Chronopoulos
and Gear (1989), with a diagonal (Jacobi) preconditioner.
"""

import logging
import math
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    inline,
    lit,
    sha2,
    size,
    to_json,
    unhex,
    unwrap_udt,
)

from shelfcast.scratch import materialize, get_shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])
logger = logging.getLogger(__name__)

MAX_PASSES = 2000
TOLERANCE = 1e-16
"""The solver stops when the squared residual of the normal equations falls to this fraction of its initial value."""

TASK_ENTRIES = 1 << 20
"""Approximate maximum number of non-zero values per block."""

CHECKPOINT_PASSES = 10

_INTERCEPT = -1

BlockMessages = Iterable[tuple[int, np.ndarray]]
"""Messages received by a block or shard, as (sender index, array) pairs."""


@dataclass(frozen=True)
class RidgeModel:
    """A fitted `intercept` and a table with the `weight` of each feature index (`slot` < `width`) seen in training."""

    weights: DataFrame
    intercept: float
    width: int

    @property
    def coefficients(self) -> SparseVector:
        """All weights, collected to the driver for inspection. Not needed for scoring."""
        return SparseVector(self.width, dict(self.weights.collect()))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column computed from each row's `features`."""
        keyed_df = rows.withColumn(
            "_vector", unhex(sha2(to_json(unwrap_udt("features")), 256))
        )
        vectors = keyed_df.select("_vector", *_entries()).distinct()
        terms = vectors.select("_vector", inline(arrays_zip("slot", "value"))).join(
            self.weights, "slot"
        )
        dot_products = terms.groupBy("_vector").agg(
            F.sum(col("value") * col("weight")).alias("_sum")
        )
        prediction = coalesce("_sum", lit(0.0)) + self.intercept
        return keyed_df.join(dot_products, "_vector", "left").select(
            *rows.columns, prediction.alias("prediction")
        )


def fit_ridge(examples: DataFrame, penalty: float) -> RidgeModel | None:
    """Fit `y` on `features`, minimizing the sum of squared errors plus `penalty` times the squared weights.

    The intercept is not regularized, and features absent from every example get weight 0. Each iteration reads only
    the non-zero values, and the Gram matrix is never materialized. Returns None if there are no examples.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    spark = examples.sparkSession
    train_df = examples.select(*_entries(), "y", "features")
    vector_size = coalesce(unwrap_udt("features")["size"], size("value"))
    n_entries, width, y_mean = train_df.agg(
        F.sum(size("value") + 1), F.max(vector_size), avg("y")
    ).first()
    if not n_entries:
        return None

    get_shared_dir(spark)
    n_blocks = math.ceil(n_entries / TASK_ENTRIES)
    cached_rdds = []
    batches = (
        train_df.select("slot", "value", col("y") - y_mean)
        .repartition(n_blocks)
        .rdd.glom()
        .filter(len)
    )
    blocks = batches.mapPartitionsWithIndex(
        lambda i, part: [(i, _Block.of(i, batch, n_blocks)) for batch in part]
    )
    try:
        if n_blocks == 1:
            # A single block needs no shuffle, so solve in one task instead of running a job per iteration.
            shards = blocks.values().map(lambda block: _fit_local(block, penalty))
        else:
            shards = _fit_distributed(
                blocks.partitionBy(n_blocks), penalty, cached_rdds
            ).values()
        weights_rdd = shards.flatMap(
            lambda shard: zip(shard.slots.tolist(), shard.weights.tolist())
        )
        weights = materialize(
            spark.createDataFrame(weights_rdd, "slot int, weight double")
        )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    is_intercept = col("slot") == _INTERCEPT
    return RidgeModel(
        weights.filter(~is_intercept),
        y_mean + weights.filter(is_intercept).first()["weight"],
        width,
    )


class _Block(NamedTuple):
    """A partition of examples in COO format: non-zero `values` at row indices `rows` and column indices `places`.

    `places` indexes into the block's distinct `slots`. `owned` maps each shard to the column indices it owns.
    """

    number: int
    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray
    y: np.ndarray
    slots: np.ndarray
    owned: dict[int, np.ndarray]

    @classmethod
    def of(cls, number: int, examples: list[Row], n_shards: int) -> "_Block":
        slots, values, y = zip(*examples)
        row_indices = np.repeat(
            np.arange(len(y), dtype=np.int32), [len(row) + 1 for row in slots]
        )
        slots, col_indices = np.unique(
            [slot for row in slots for slot in (*row, _INTERCEPT)], return_inverse=True
        )
        values = np.array([value for row in values for value in (*row, 1.0)])
        shard_order = np.argsort(slots % n_shards, kind="stable")
        shard_ids, offsets = np.unique(slots[shard_order] % n_shards, return_index=True)
        indices_by_shard = dict(
            zip(shard_ids.tolist(), np.split(shard_order, offsets[1:]))
        )
        return cls(
            number,
            row_indices,
            col_indices.astype(np.int32),
            values,
            np.array(y),
            slots,
            indices_by_shard,
        )

    def introduce(self) -> Iterator[tuple]:
        """Emit each shard's slots in this block, with their sums of squares and sums of products with `y`."""
        sums = (
            np.bincount(self.places, self.values * factor)
            for factor in (self.values, self.y[self.rows])
        )
        return self._send(np.column_stack([self.slots, *sums]))

    def multiply(self, messages: BlockMessages) -> Iterator[tuple]:
        """Multiply the block's Gram matrix by the received vector and emit each shard's slice of the result."""
        vector = np.empty(len(self.slots))
        for shard_id, values in messages:
            vector[self.owned[shard_id]] = values
        row_products = np.bincount(self.rows, self.values * vector[self.places])
        return self._send(
            np.bincount(self.places, self.values * row_products[self.rows])
        )

    def _send(self, slot_values: np.ndarray) -> Iterator[tuple]:
        return (
            (shard_id, (self.number, slot_values[indices]))
            for shard_id, indices in self.owned.items()
        )


class _Share(NamedTuple):
    """A shard of the solver state, covering a subset of `slots`. `used` maps each block to the indices it needs.

    `product` is the matrix times the preconditioned `residual`, and `effect` is the matrix times the `direction`.
    """

    number: int
    slots: np.ndarray
    used: dict[int, np.ndarray]
    penalties: np.ndarray
    diagonal: np.ndarray
    residual: np.ndarray
    weights: np.ndarray
    direction: np.ndarray
    effect: np.ndarray
    product: np.ndarray

    @classmethod
    def of(cls, number: int, messages: BlockMessages, penalty: float) -> "_Share":
        block_ids, block_stats = zip(*sorted(messages))
        slots, squares, products = np.concatenate(block_stats).T
        slots, indices = np.unique(slots.astype(int), return_inverse=True)
        indices_by_block = dict(
            zip(block_ids, np.split(indices, np.cumsum([*map(len, block_stats)])))
        )
        penalties = np.where(slots == _INTERCEPT, 0.0, penalty)
        zeros = np.zeros((4, len(slots)))
        diagonal = np.bincount(indices, squares) + penalties
        return cls(
            number,
            slots,
            indices_by_block,
            penalties,
            diagonal,
            np.bincount(indices, products),
            *zeros,
        )

    def moved(self, step: float, momentum: float) -> "_Share":
        direction = self.residual / self.diagonal + momentum * self.direction
        direction_product = self.product + momentum * self.effect
        weights = self.weights + step * direction
        residual = self.residual - step * direction_product
        return self._replace(
            weights=weights,
            residual=residual,
            direction=direction,
            effect=direction_product,
        )

    def ask(self) -> Iterator[tuple]:
        preconditioned = self.residual / self.diagonal
        return (
            (block_id, (self.number, preconditioned[indices]))
            for block_id, indices in self.used.items()
        )

    def answered(self, messages: BlockMessages) -> "_Share":
        product = self.penalties * self.residual / self.diagonal
        for block_id, partial_product in sorted(messages):
            product[self.used[block_id]] += partial_product
        return self._replace(product=product)

    def sums(self) -> np.ndarray:
        return (
            np.array([self.residual, self.product]) * (self.residual / self.diagonal)
        ).sum(axis=1)


def _entries() -> tuple[Column, Column]:
    """Return the index (`slot`) and `value` arrays of a sparse or dense `features` vector."""
    vector = unwrap_udt("features")
    slots = coalesce(vector["indices"], F.transform(vector["values"], lambda _, i: i))
    return slots.alias("slot"), vector["values"].alias("value")


def _solve(
    shards: object, iterate: Callable[[object, float, float], tuple[object, np.ndarray]]
) -> object:
    """Solve on local or distributed shards. `iterate` updates them, multiplies by the matrix and totals `sums`."""
    step, momentum, squared_residuals = 0.0, 0.0, []
    while len(squared_residuals) < MAX_PASSES:
        shards, (squared_residual, curvature) = iterate(shards, step, momentum)
        squared_residuals.append(squared_residual)
        if squared_residual <= TOLERANCE * squared_residuals[0]:
            logger.info("the regression converged in %d passes", len(squared_residuals))
            return shards
        if step:
            momentum = squared_residual / squared_residuals[-2]
            curvature -= momentum * squared_residual / step
        step = squared_residual / curvature
    raise RuntimeError(
        f"the regression did not converge in {MAX_PASSES} passes; raise the penalty"
    )


def _fit_local(block: _Block, penalty: float) -> _Share:
    def iterate(
        shard: _Share, step: float, momentum: float
    ) -> tuple[_Share, np.ndarray]:
        shard = shard.moved(step, momentum)
        shard = shard.answered(
            dict(block.multiply(dict(shard.ask()).values())).values()
        )
        return shard, shard.sums()

    return _solve(_Share.of(0, dict(block.introduce()).values(), penalty), iterate)


def _fit_distributed(blocks: RDD, penalty: float, cached_rdds: list[RDD]) -> RDD:
    """Fit with blocks and shards fixed in place, shuffling only messages. `cached_rdds` tracks the persisted RDDs."""
    n_partitions, storage_level = (
        blocks.getNumPartitions(),
        StorageLevel.MEMORY_AND_DISK_DESER,
    )

    def dispatch(messages: RDD, receivers: RDD, handler: Callable) -> RDD:
        return receivers.cogroup(messages, n_partitions).flatMapValues(
            lambda pair: [handler(x, pair[1]) for x in pair[0]]
        )

    def iterate(shards: RDD, step: float, momentum: float) -> tuple[RDD, np.ndarray]:
        nonlocal n_iterations
        updated = shards.mapValues(lambda shard: shard.moved(step, momentum))
        partial_products = (
            dispatch(updated.values().flatMap(_Share.ask), blocks, _Block.multiply)
            .values()
            .flatMap(list)
        )
        cached_rdds.append(
            dispatch(partial_products, updated, _Share.answered).persist(storage_level)
        )
        if n_iterations % CHECKPOINT_PASSES == 0:
            cached_rdds[-1].checkpoint()
        sums, n_iterations = (
            cached_rdds[-1].values().map(_Share.sums).reduce(add),
            n_iterations + 1,
        )
        while len(cached_rdds) > 2:
            cached_rdds.pop(1).unpersist()
        return cached_rdds[-1], sums

    cached_rdds.append(blocks.persist(storage_level))
    # Truncate the blocks' lineage, which would otherwise be serialized with every job.
    blocks.checkpoint()
    blocks.count()
    slot_stats, n_iterations = (
        blocks.values().flatMap(_Block.introduce).groupByKey(n_partitions),
        0,
    )
    return _solve(
        slot_stats.map(
            lambda kv: (kv[0], _Share.of(*kv, penalty)), preservesPartitioning=True
        ),
        iterate,
    )
