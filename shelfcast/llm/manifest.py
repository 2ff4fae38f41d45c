"""Build a Merkle manifest of a dataset: one root hash that commits to every row, and an inclusion proof for each row.

Each group of rows has its own tree, and the group subroots are the leaves of a top-level tree. Sorted leaves are split
into aligned blocks, and each block hashes its own subtree. The blocks then run a butterfly all-reduce: in round r,
blocks whose indices differ only in digit r (base `fanout`) exchange their current roots, and each computes the parent
hash and records its siblings. After the last round every block holds the root and its complete upper proof, so no
top-down pass is needed, and no task handles more than one block or `fanout` roots at a time, regardless of group size.

Digests are lowercase hex SHA-256, and a parent is the digest of its children's concatenated hex strings. On any level
with several nodes, the last sibling group is hashed even if it has only one node. All logic uses column expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    nullif,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.llm.expressions import bind_once
from shelfcast.operators.joins import lookup, spread
from shelfcast.operators.ordering import with_row_index
from shelfcast.scratch import materialize, temporary_table

BLOCK_LEAVES = 1024
"""Maximum leaves per block, rounded down to a power of the fanout. The block size does not affect results."""

_PROOF_TYPE = "array<struct<before: string, after: string>>"
_ADDED_COLUMNS = ("position", "subroot", "root", "proof")
_ROUNDS_PER_TABLE = 8


def leaf_digest(*fields: Column | str) -> Column:
    """Hash a row's fields, encoding each as `-` if null, and otherwise as its UTF-8 byte length, `:` and its text."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return _digest(*(coalesce(field, lit("-")) for field in length_prefixed))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if neither was modified."""
    return aggregate(
        proof, leaf, lambda node, step: _digest(step["before"], node, step["after"])
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    return _digest(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        )
    )


def build_manifest(
    leaves: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    fanout: int = 2,
    block_leaves: int = BLOCK_LEAVES,
) -> DataFrame:
    """Add `position` within the group, `subroot`, `root` and `proof` to `leaves`, which has a `leaf` digest column.

    A proof has one step per level from the leaf to the root, holding the siblings `before` and `after` the row's own
    node. Groups and their leaves are sorted ascending, with nulls first and strings in byte order; ties are broken by
    digest. Duplicate rows become adjacent leaves. A single leaf is its own subroot, and a single subroot is the root.
    Other columns are passed through, so drop document text first; columns with the same name as an added one are
    replaced. Empty input produces an empty result.
    """
    if fanout < 2 or block_leaves < 1:
        raise ValueError("fanout must be at least 2, and block_leaves at least 1")
    sort_keys = {"group": struct(lit(0), *group_by), "order": struct(*order_by, "leaf")}
    keyed = leaves.select(
        *(key.alias(name) for name, key in sort_keys.items()), struct("*").alias("row")
    )
    # Materialize first, or computing the range boundaries for the sort would hash every text a second time.
    with temporary_table(keyed) as materialized:
        indexed = with_row_index(materialized, list(sort_keys), "serial")
    trees = materialize(
        indexed.groupBy("group").agg(
            F.min("serial").alias("tree"), count("*").alias("n_leaves")
        )
    )
    n_trees, max_leaves = trees.agg(
        count("*"), coalesce(F.max("n_leaves"), lit(1))
    ).first()

    block_height = _tree_height(block_leaves + 1, fanout) - 1
    max_height = _tree_height(max_leaves, fanout)
    tree_height = sum(
        ((col("n_leaves") > fanout**level).cast("int") for level in range(max_height)),
        lit(0),
    )
    tree_leaves = lookup(
        indexed, trees.withColumn("height", tree_height), "group", "inner"
    )
    blocks = materialize(_build_block_subtrees(tree_leaves, fanout, block_height))

    members = blocks.select(
        "tree",
        "member",
        "n_members",
        "node",
        (col("height") - block_height).alias("rounds"),
    )
    block_proofs = materialize(
        butterfly_all_reduce(members, fanout, max_height - block_height)
    ).withColumnRenamed("node", "subroot")
    upper_proofs = lookup(
        block_proofs, _merge_tree_roots(block_proofs, n_trees, fanout), "tree", "inner"
    )
    leaf_proofs = _explode_leaf_proofs(
        blocks.join(upper_proofs, ["tree", "member"]), fanout
    )
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in leaves.columns
        if name.lower() not in _ADDED_COLUMNS
    )
    return leaf_proofs.select(*passthrough_cols, *_ADDED_COLUMNS)


def audit_leaves(leaves: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Verify the current `leaves` against a stored manifest and its published `root`.

    Returns each `leaf` whose count in the data (`found`) differs from its count of valid proofs (`proven`), so an
    intact dataset returns no rows. A modified row appears twice: its new leaf has no proof, and its old one is missing.
    """
    verified = manifest.filter(
        compute_root_from_proof(col("leaf"), col("proof")) == root
    )
    tagged = leaves.select("leaf", lit(True).alias("is_found")).union(
        verified.select("leaf", lit(False))
    )
    counts = count_if("is_found").alias("found"), count_if(~col("is_found")).alias(
        "proven"
    )
    return tagged.groupBy("leaf").agg(*counts).filter(col("found") != col("proven"))


def butterfly_all_reduce(members: DataFrame, fanout: int, rounds: int) -> DataFrame:
    """All-reduce `node` across the members of each `tree`, so that every member gets the root and its own `proof`.

    Each row has a zero-based `member` index, its tree's `n_members`, and the `rounds` that tree needs, which must not
    exceed the `rounds` argument. Each tree is padded to a power of the fanout with placeholders that have a null node.
    They relay the roots of incomplete subtrees, so no member has to send to more than its own exchange group.
    """
    member = col("member")
    n_members = col("n_members")
    padded_width = lit(
        [fanout**round_idx for round_idx in range(max(rounds, 0) + 1)]
    )[greatest("rounds", lit(0))]
    # Each member generates fewer than `fanout` placeholders, so row size does not grow with the tree.
    slots = sequence(member, padded_width - 1, n_members)
    state = members.withColumn("seat", explode(slots)).select(
        "tree",
        col("seat").alias("member"),
        "n_members",
        when(col("seat") == member, col("node")).alias("node"),
        array().cast(_PROOF_TYPE).alias("proof"),
    )
    for round_idx in range(rounds):
        state = _run_exchange_round(
            (
                materialize(state)
                if round_idx and not round_idx % _ROUNDS_PER_TABLE
                else state
            ),
            fanout,
            fanout**round_idx,
        )
    return state.filter(member < n_members).drop("n_members")


def _run_exchange_round(state: DataFrame, fanout: int, stride: int) -> DataFrame:
    """Run one exchange among members that are `stride` apart. Trees whose root is already known are unchanged."""
    member = col("member")
    digit = (_int_div(member, stride) % fanout).cast("int")
    peer_window = Window.partitionBy("tree", member - digit.cast("bigint") * stride)
    exchanged = state.withColumn(
        "run",
        sort_array(collect_list(struct(member, "node")).over(peer_window))["node"],
    )
    is_active = col("n_members") > stride
    children = nullif(array_join("run", ""), lit(""))
    extended_proof = array_append("proof", _get_siblings(col("run"), digit, fanout))
    updates = {"node": _digest(children), "proof": extended_proof}
    updates = {
        name: when(is_active, new_value).otherwise(col(name))
        for name, new_value in updates.items()
    }
    return exchanged.withColumns(updates).drop("run")


def _build_block_subtrees(
    tree_leaves: DataFrame, fanout: int, block_height: int
) -> DataFrame:
    """Return one row per block with its sorted `entries`, all `levels` of its subtree, and the subtree root `node`."""
    block_size = fanout**block_height
    position = col("serial") - col("tree")
    block_cols = {
        "member": _int_div(position, block_size),
        "n_members": _int_div(col("n_leaves") + block_size - 1, block_size),
    }
    entries = collect_list(struct(position.alias("position"), "row"))
    sorted_entries = array_sort(
        entries, lambda left, right: (left["position"] - right["position"]).cast("int")
    )
    repartitioned = spread(tree_leaves.withColumns(block_cols), "tree", "member")
    blocks = repartitioned.groupBy("tree", *block_cols, "height").agg(
        sorted_entries.alias("entries")
    )

    def compute_parents(nodes: Column) -> Column:
        starts = sequence(lit(1), size(nodes), lit(fanout))
        return transform(
            starts, lambda start: _digest(array_join(F.slice(nodes, start, fanout), ""))
        )

    steps = array_repeat(lit(0), least("height", lit(block_height)))
    initial_levels = array("entries.row.leaf")
    levels = aggregate(
        steps,
        initial_levels,
        lambda acc, _: array_append(
            acc, bind_once(element_at(acc, -1), compute_parents)
        ),
    )
    return blocks.withColumn("levels", levels).withColumn(
        "node", element_at("levels", -1)[0]
    )


def _merge_tree_roots(block_proofs: DataFrame, n_trees: int, fanout: int) -> DataFrame:
    """Compute `root` and `top_proof` for each `tree` with an all-reduce over the first block of every tree."""
    subroots = block_proofs.filter(col("member") == 0).select(
        col("tree").alias("own"), col("subroot").alias("node")
    )
    indexed = with_row_index(subroots, ["own"], "member")
    rounds = _tree_height(n_trees, fanout)
    members = indexed.withColumns(
        {"tree": lit(0), "n_members": lit(n_trees), "rounds": lit(rounds)}
    )
    joined = butterfly_all_reduce(members, fanout, rounds).join(
        indexed.select("member", "own"), "member"
    )
    return joined.select("own", "node", "proof").toDF("tree", "root", "top_proof")


def _explode_leaf_proofs(blocks: DataFrame, fanout: int) -> DataFrame:
    """Return one row per leaf. Lower proofs are built before exploding to avoid copying the whole block to each row."""
    non_root_levels = F.slice("levels", 1, size("levels") - 1)

    def with_lower_proof(entry: Column, leaf_idx: Column) -> Column:
        def get_proof_step(nodes: Column, level: Column) -> Column:
            return _get_siblings(
                nodes, floor(leaf_idx / F.pow(lit(fanout), level)).cast("int"), fanout
            )

        return entry.withField(
            "lower_proof", transform(non_root_levels, get_proof_step)
        )

    upper_proof = concat("proof", "top_proof").alias("upper_proof")
    exploded = blocks.select(
        "subroot", "root", upper_proof, inline(transform("entries", with_lower_proof))
    )
    return exploded.withColumn("proof", concat("lower_proof", "upper_proof"))


def _get_siblings(nodes: Column, node_idx: Column, fanout: int) -> Column:
    """Return the proof step for the node at `node_idx`: the other nodes in its aligned sibling group."""
    n_before = node_idx % fanout
    before = F.slice(nodes, node_idx - n_before + 1, n_before)
    after = F.slice(nodes, node_idx + 2, fanout - 1 - n_before)
    return struct(
        array_join(before, "").alias("before"), array_join(after, "").alias("after")
    )


def _tree_height(n_nodes: int, fanout: int) -> int:
    """Return the number of hashing levels needed to reduce `n_nodes` to a single root."""
    height = 0
    while fanout**height < n_nodes:
        height += 1
    return height


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("bigint"))


def _digest(*texts: Column) -> Column:
    return sha2(concat(*texts), 256)
