"""Find connected components in a graph of document ids, labelling each component with its smallest id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from shelfcast.llm.arrays import mix_hash64
from shelfcast.operators.joins import lookup
from shelfcast.scratch import materialize

EDGES_PER_TASK = 1 << 19


def update_component_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return `labels`, the lowest index in each index's component, updated with the edges from `src` to `dst`."""
    labels = labels.copy()
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` linked to another by the two-column `edges`, with its `component`'s smallest node id.

    Each iteration hash-partitions by edge rather than by node, into partitions of about `edges_per_task`, so that
    high-degree nodes do not cause skew. Every node is merged into the lowest-hash node it is connected to in any
    partition. This contracts any graph by a constant factor on average, and the star graphs typical of near-duplicates
    much faster.
    """
    src, dst = col("one"), col("other")
    edges = materialize(edges.toDF("one", "other").filter(src != dst))
    label_maps = []
    while n_edges := edges.count():
        label_maps.append(
            materialize(
                _merge_within_partitions(
                    edges, n_edges // edges_per_task + 1, seed=len(label_maps)
                )
            )
        )
        edges = _relabel(
            _relabel(edges, "one", label_maps[-1]), "other", label_maps[-1]
        ).filter(src != dst)
        edges = materialize(
            edges.select(least(src, dst), greatest(src, dst))
            .toDF("one", "other")
            .distinct()
        )

    nodes = label_maps.pop() if label_maps else edges.toDF("node", "label")
    while label_maps:
        nodes = _relabel(label_maps.pop(), "label", nodes)
    component_ids = nodes.groupBy("label").agg(F.min("node").alias("component"))
    return lookup(nodes, component_ids, "label").select("node", "component")


def _merge_within_partitions(
    edges: DataFrame, n_partitions: int, seed: int
) -> DataFrame:
    def label_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["one"].to_numpy(), partition["other"].to_numpy()]
        )
        hashes, first_idx, inverse = np.unique(
            mix_hash64(mix_hash64(endpoints) + seed).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        roots = update_component_labels(np.arange(len(hashes)), *np.split(inverse, 2))
        return pa.table(
            {
                "node": endpoints[first_idx],
                "label": endpoints[first_idx][roots],
                "hash": hashes[roots],
            }
        )

    partitioned = edges.withColumn(
        "share", pmod(xxhash64("one", "other"), lit(n_partitions))
    )
    local_labels = partitioned.groupBy("share").applyInArrow(
        label_partition, "node bigint, label bigint, hash bigint"
    )
    return local_labels.groupBy("node").agg(min_by("label", "hash").alias("label"))


def _relabel(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    labels = label_map.select(col("node").alias(column), col("label").alias("merged"))
    return (
        df.join(labels, column, "left")
        .withColumn(column, coalesce("merged", column))
        .select(*df.columns)
    )
