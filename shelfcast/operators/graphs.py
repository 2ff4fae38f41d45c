"""Graph traversal to arbitrary depth, in a number of iterations logarithmic in that depth.

Each iteration is materialized to a scratch table, so query plans stay short and losing an executor costs at most one
iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfcast.operators.frames import union_by_name
from shelfcast.operators.joins import lookup
from shelfcast.scratch import materialize

JUMPS_PER_PASS = 3
"""Pointer jumps per iteration of `find_roots`. Each iteration multiplies the distance covered by this plus one."""


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the `root`, `depth`, `root_value` and minimum ancestor value (`lowest_above`) of each `node` in a forest.

    `nodes` has a unique `node`, its `parent` and a `value`. A node with a null or unknown parent is a root; the graph
    must be acyclic. Uses pointer jumping: each node repeatedly replaces its ancestor pointer with that ancestor's own.
    """
    parents = nodes.select(col("node").alias("parent"), struct("value").alias("above"))
    is_root = col("above").isNull()
    pending = materialize(
        nodes.join(parents, "parent", "left").select(
            "node",
            "value",
            when(is_root, col("node")).otherwise(col("parent")).alias("root"),
            when(is_root, col("value"))
            .otherwise(col("above.value"))
            .alias("root_value"),
            when(is_root, 0).otherwise(1).alias("depth"),
            col("above.value").alias("lowest_above"),
            is_root.alias("arrived"),
        )
    )
    resolved = []
    while True:
        pointers = union_by_name([*resolved, pending]).select(
            col("node").alias("root"), struct("*").alias("next")
        )
        resolved.append(pending.filter("arrived"))
        pending = pending.filter(~col("arrived"))
        if pending.isEmpty():
            return union_by_name(resolved).drop("arrived")
        pending = materialize(
            reduce(_jump_pointers, [pointers] * JUMPS_PER_PASS, pending)
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to another in the two-column `edges` with a `component`, the id of one of its members.

    Uses randomized contraction: each iteration merges every node into the lowest-hash node among itself and its
    neighbours. This shrinks any graph by a constant factor on average and needs only `min` aggregates, so adjacency
    lists are never collected.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges.toDF("one", "other")))
    while not mappings or not edges.isEmpty():
        mappings.append(_contract_nodes(edges, seed=len(mappings)))
        edges = materialize(
            _normalize_edges(
                _relabel(_relabel(edges, "one", mappings[-1]), "other", mappings[-1])
            )
        )
    return reduce(
        lambda acc, mapping: _relabel(mapping, "component", acc), reversed(mappings)
    )


def _jump_pointers(climbing: DataFrame, reached: DataFrame) -> DataFrame:
    return climbing.join(reached, "root").select(
        "node",
        "value",
        "next.root",
        "next.root_value",
        (col("depth") + col("next.depth")).alias("depth"),
        least("lowest_above", "next.lowest_above").alias("lowest_above"),
        "next.arrived",
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("one") != col("other"))
    return non_loops.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    ).distinct()


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), c).alias("hash"), col(c).alias("node"))
        for c in ("one", "other")
    ]
    candidates = edges.select(
        explode(array("one", "other")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(col("node").alias(column), col("component").alias("_label"))
    return (
        lookup(df, labels, column)
        .withColumn(column, coalesce("_label", column))
        .select(*df.columns)
    )
