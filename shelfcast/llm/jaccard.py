"""Exact Jaccard self-join on word shingles that uses signature trees to group near-duplicate documents.

1. Count every shingle across the corpus. A document with too few shared shingles cannot match any other.
2. Collapse documents with identical shingle sets into one node, so exact duplicates need no comparisons.
3. Partition the nodes into tiles of bounded size, co-locating likely matches. Each tile is a signature tree's root.
4. Apply prefix filtering: two similar sets share one of their rarest shingles. A root's signature is stored sparsely,
   as its sets' rare shingles, so an equi-join finds the roots that a node overlaps and prunes all other root pairs.
5. Traverse the trees of each remaining root pair. A task returns link counts and a spanning forest, never pairs.

Unless link counts are requested, a group too large for one tile is first joined within tiles, using two different
tilings. This connects most of the group, and nodes already known to be connected are not shuffled for comparison with
each other. The cost for pages from one template is then linear instead of quadratic, and the components remain exact.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import (
    hash_spans,
    hash_windows,
    build_list_array,
    find_nonzero_runs,
    mix_hash64,
    sizes_to_offsets,
    find_range_indices,
    get_run_offsets,
    text_bytes,
)
from shelfcast.llm.blocks import Blocks, decode_global_counts
from shelfcast.llm.components import update_component_labels, find_connected_components
from shelfcast.llm.corpus import sanitize_text
from shelfcast.llm.signature_tree import Level, leaves, find_similar_pairs
from shelfcast.operators.frames import union_by_name
from shelfcast.operators.joins import lookup
from shelfcast.scratch import materialize

TILE_SHINGLES = 1 << 17
"""Average number of shingles per tile. A task holds at most two tiles."""

_LEAF_SHINGLES = 64
_SET_KEY = ["hash", "second_hash"]
_SET_SCHEMA = "doc_id bigint, size bigint, hash bigint, second_hash bigint, rarest array<bigint>, shared array<bigint>"


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_bytes: int | None = None,
    tile_shingles: int = TILE_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Group documents by linking those whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is a single
    shingle. Returns `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for each
    document. `count_links` adds `n_links`, the number of directly linked documents, at the cost of finding every link.

    A text that is null or has no words has no shingles or links. Rows with the same id are deduplicated, keeping the
    first text in byte order. A row with a null id has no links and a null `component_id`. Texts are never truncated.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1], and shingle_words at least 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    blocks = Blocks.of(docs, block_bytes, first_text_only=True)
    shingle_counts = blocks.census(partial(_count_shingles, width=shingle_words))
    shingle_sets = materialize(
        blocks.receive(
            shingle_counts,
            partial(_summarize_shingle_sets, width=shingle_words, share=min_similarity),
            _SET_SCHEMA,
        )
    )

    payload = [first(column).alias(column) for column in ("size", "rarest", "shared")]
    candidates_by_set = shingle_sets.filter(size("rarest") > 0).groupBy(*_SET_KEY)
    nodes = materialize(
        candidates_by_set.agg(
            F.min("doc_id").alias("node"), count("*").alias("copies"), *payload
        )
    )

    def join_tiles(tiles: pa.Table) -> pa.Table:
        return _join_tiles(tiles, min_similarity)

    def build_spanning_forest(routes: DataFrame) -> DataFrame:
        routed_nodes = routes.join(
            nodes.select("node", "copies", "size", "shared"), "node"
        )
        by_tile_pair = routed_nodes.groupBy("low_tile", "high_tile")
        return materialize(
            by_tile_pair.applyInArrow(
                join_tiles, "node bigint, root bigint, links bigint"
            )
        )

    postings = _build_postings(nodes)
    node_anchors = _with_anchor_totals(
        postings.groupBy("node", "load").agg(F.min("anchor").alias("anchor"))
    )
    skewed_nodes = node_anchors.filter(col("total") > tile_shingles)
    local_forests = []
    if count_links or skewed_nodes.isEmpty():
        node_anchors = node_anchors.withColumn("component", lit(None).cast("bigint"))
    else:
        local_forests.append(
            build_spanning_forest(_local_routes(skewed_nodes, tile_shingles))
        )
        node_anchors = _retile_large_components(
            node_anchors,
            find_connected_components(local_forests[0].select("node", "root")),
            tile_shingles,
        )
    forest = union_by_name(
        [
            *local_forests,
            build_spanning_forest(_routes(postings, node_anchors, tile_shingles)),
        ]
    )

    components = find_connected_components(forest.select("node", "root"))
    assignments = nodes.select(*_SET_KEY, "node", "copies").join(
        components, "node", "left"
    )
    output_cols = [
        col("size").alias("n_shingles"),
        coalesce("component", "node", "doc_id").alias("component_id"),
    ]
    if count_links:
        assignments = assignments.join(
            forest.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        output_cols.append(
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            )
        )
    return shingle_sets.join(assignments, _SET_KEY, "left").select(
        "doc_id", *output_cols
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each group from `group_near_duplicates`, preserving all columns.

    Among rows with the same id, only the one that was compared is kept. All rows with a null id are kept.
    """
    groups = group_near_duplicates(docs, threshold, shingle_words)
    dropped_ids = materialize(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )

    retained_docs = docs.select(
        "doc_id", sanitize_text().alias("text"), struct("*").alias("row")
    ).join(dropped_ids, "doc_id", "anti")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("text", to_json("row"))
    )
    first_rows = (
        retained_docs.join(duplicate_ids, "doc_id", "semi")
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )
    return (
        retained_docs.join(duplicate_ids, "doc_id", "anti")
        .unionByName(first_rows)
        .select("row.*")
    )


def _deduplicate_block(block: pa.Table) -> pa.Table:
    is_new_id = (
        pc.not_equal(block["doc_id"][1:], block["doc_id"][:-1])
        .fill_null(True)
        .to_numpy()
    )
    return block.filter(np.concatenate([[True], is_new_id]))


def _extract_shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, row index) pairs as two arrays, sorted by shingle hash."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    starts, lengths = find_nonzero_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_hashes = hash_spans(data, starts, lengths)
    row_idx = find_range_indices(starts, offsets)

    window_hashes = hash_windows(word_hashes, width)
    valid_windows = np.flatnonzero(
        row_idx[: len(window_hashes)] == row_idx[width - 1 :]
    )
    word_counts = np.bincount(row_idx, minlength=len(texts))
    short_rows = np.flatnonzero((word_counts > 0) & (word_counts < width))
    shingles = np.concatenate(
        [
            window_hashes[valid_windows],
            hash_spans(
                word_hashes,
                sizes_to_offsets(word_counts)[short_rows],
                word_counts[short_rows],
            ),
        ]
    )

    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    row_idx = np.concatenate([row_idx[valid_windows], short_rows])[order]
    is_new_pair = np.ones(len(row_idx), bool)
    is_new_pair[1:] = (shingles[1:] != shingles[:-1]) | (row_idx[1:] != row_idx[:-1])
    return shingles[is_new_pair], row_idx[is_new_pair]


def _count_shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, _ = _extract_shingles(_deduplicate_block(block)["text"], width)
    run_offsets = get_run_offsets(shingles)
    return shingles[run_offsets[:-1]], np.diff(run_offsets)


def _summarize_shingle_sets(
    block: pa.Table, census: pa.Table, width: int, share: Fraction
) -> pa.Table:
    """Return each document's set size and, for match candidates, the set hashes, shared shingles and rarest prefix."""
    block = _deduplicate_block(block)
    shingles, row_idx = _extract_shingles(block["text"], width)
    doc_freqs = np.repeat(
        decode_global_counts(census), np.diff(get_run_offsets(shingles))
    )
    sizes = np.bincount(row_idx, minlength=len(block))
    shared_counts = np.bincount(row_idx[doc_freqs > 1], minlength=len(block))
    min_overlap = -(-sizes * share.numerator // share.denominator)
    is_candidate = (
        (sizes > 0)
        & (shared_counts >= min_overlap)
        & block["doc_id"].is_valid().to_numpy()
    )

    # Key non-candidates by a hash of their id to avoid false matches and skew in the join with the nodes.
    hashes = np.where(
        is_candidate, 0, mix_hash64(block["doc_id"].fill_null(0).to_numpy())
    )
    second_hashes = np.zeros_like(hashes)
    candidate_mask = is_candidate[row_idx]
    np.add.at(hashes, row_idx[candidate_mask], shingles[candidate_mask])
    np.add.at(
        second_hashes, row_idx[candidate_mask], mix_hash64(shingles[candidate_mask])
    )

    shared_idx = np.flatnonzero(candidate_mask & (doc_freqs > 1))
    shared_idx = shared_idx[np.lexsort((doc_freqs[shared_idx], row_idx[shared_idx]))]
    shared_counts, prefix_lengths = (
        shared_counts * is_candidate,
        (shared_counts - min_overlap + 1) * is_candidate,
    )
    in_prefix = (
        np.arange(len(shared_idx))
        - sizes_to_offsets(shared_counts)[row_idx[shared_idx]]
        < prefix_lengths[row_idx[shared_idx]]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "hash": hashes.view(np.int64),
            "second_hash": second_hashes.view(np.int64),
            "rarest": build_list_array(
                shingles[shared_idx[in_prefix]].view(np.int64), prefix_lengths
            ),
            "shared": build_list_array(
                shingles[shared_idx].view(np.int64), shared_counts
            ),
        }
    )


def _build_postings(nodes: DataFrame) -> DataFrame:
    """Build an inverted index of the prefix shingles (`token`) that occur in more than one node.

    Each posting includes the node's `load` and the token's `anchor`, the smallest node id with that token.
    """
    load = (col("size") + _LEAF_SHINGLES).alias("load")
    postings = nodes.select("node", load, explode("rarest").alias("token"))
    node_ranges = postings.groupBy("token").agg(
        F.min("node").alias("anchor"), F.max("node").alias("last")
    )
    return materialize(
        lookup(
            postings,
            node_ranges.filter("anchor != last").drop("last"),
            "token",
            "inner",
        )
    )


def _with_anchor_totals(node_anchors: DataFrame) -> DataFrame:
    """Add the `total` load of all nodes with the same `anchor`."""
    return materialize(
        lookup(
            node_anchors,
            node_anchors.groupBy("anchor").agg(F.sum("load").alias("total")),
            "anchor",
        )
    )


def _local_routes(skewed_nodes: DataFrame, tile_shingles: int) -> DataFrame:
    """Route each node to two tiles within its anchor group. The tiles overlap, which connects their results."""
    tile = xxhash64(
        "anchor",
        "tiling",
        pmod(xxhash64("node", "tiling"), ceil(col("total") / tile_shingles)),
    )
    return skewed_nodes.withColumn("tiling", explode(lit([0, 1]))).select(
        "node",
        "anchor",
        tile.alias("low_tile"),
        tile.alias("high_tile"),
        lit(False).alias("is_high"),
    )


def _retile_large_components(
    node_anchors: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Give each component larger than a tile its own anchor and set `component` on its nodes. Other nodes get null."""
    members = node_anchors.join(components, "node").select(
        "node", "load", col("component").alias("anchor")
    )
    large_components = _with_anchor_totals(members).filter(col("total") > tile_shingles)
    large_components = large_components.select("node", col("anchor").alias("component"))
    new_anchor = when(col("component").isNull(), col("anchor")).otherwise(
        xxhash64("component")
    )
    return _with_anchor_totals(
        node_anchors.drop("total")
        .join(large_components, "node", "left")
        .withColumn("anchor", new_anchor)
    )


def _routes(
    postings: DataFrame, node_anchors: DataFrame, tile_shingles: int
) -> DataFrame:
    """Pair each node with every tile, including its own, that shares a prefix shingle and could add a connection.

    For each shingle, `is_inside` flags the nodes of its most common component. Two such nodes need no comparison.
    """
    # Co-locate nodes with the same anchor, salting across several tiles when they do not fit in one.
    tile_count = (node_anchors.agg(F.sum("load")).first()[0] or 0) // tile_shingles + 1
    salt = pmod(xxhash64("node"), ceil(col("total") / tile_shingles))
    tile = (pmod(xxhash64("anchor"), lit(tile_count)) + salt) % tile_count
    tiled_postings = postings.select("node", "token").join(
        node_anchors.withColumn("tile", tile), "node"
    )

    component_counts = (
        tiled_postings.dropna(subset="component").groupBy("token", "component").count()
    )
    main_components = component_counts.groupBy("token").agg(
        F.max(struct("count", "component"))["component"].alias("main")
    )
    is_inside = coalesce(col("component") == col("main"), lit(False)).alias("is_inside")
    flagged_postings = materialize(
        lookup(tiled_postings, main_components, "token").select(
            "node", "token", "anchor", "tile", is_inside
        )
    )
    matching_flags = explode(
        array_distinct(array(lit(False), ~col("is_inside")))
    ).alias("is_inside")
    root_signatures = flagged_postings.select(
        "token", matching_flags, col("tile").alias("other_tile")
    ).distinct()
    return (
        lookup(flagged_postings, root_signatures, ["token", "is_inside"], "inner")
        .select(
            "node",
            "anchor",
            least("tile", "other_tile").alias("low_tile"),
            greatest("tile", "other_tile").alias("high_tile"),
            (col("tile") > col("other_tile")).alias("is_high"),
        )
        .distinct()
    )


def _join_tiles(tiles: pa.Table, threshold: Fraction) -> pa.Table:
    """Run the similarity join within one tile or between two.

    Returns each matched `node`, the `root` of its local component, and its number of linked documents (`links`).
    """
    tiles = tiles.sort_by(
        [(column, "ascending") for column in ("is_high", "anchor", "size")]
    )
    nodes, copies, sizes, is_high = (
        tiles[column].to_numpy() for column in ("node", "copies", "size", "is_high")
    )
    row_idx = np.repeat(
        np.arange(len(tiles)), pc.list_value_length(tiles["shared"]).to_numpy()
    )
    _, token_idx, token_counts = np.unique(
        pc.list_flatten(tiles["shared"]).to_numpy(),
        return_inverse=True,
        return_counts=True,
    )

    is_self_join = tiles["low_tile"][0] == tiles["high_tile"][0]
    high_counts = np.bincount(token_idx, is_high[row_idx])
    has_bit = (
        token_counts > 1
        if is_self_join
        else (high_counts > 0) & (high_counts < token_counts)
    )
    row_idx, bit_idx = (
        row_idx[has_bit[token_idx]],
        (np.cumsum(has_bit) - 1)[token_idx[has_bit[token_idx]]],
    )

    def build_leaves(start: int, end: int) -> Level:
        in_range = (row_idx >= start) & (row_idx < end)
        return leaves(
            sizes[start:end],
            row_idx[in_range] - start,
            bit_idx[in_range],
            has_bit.sum(),
        )

    high_start = 0 if is_self_join else len(tiles) - is_high.sum()
    high_leaves = build_leaves(high_start, len(tiles))
    roots = np.arange(len(tiles))
    link_counts = np.zeros(len(tiles), np.int64)
    for left, right in find_similar_pairs(
        high_leaves if is_self_join else build_leaves(0, high_start),
        high_leaves,
        threshold,
    ):
        right = right + high_start
        roots = update_component_labels(roots, left, right)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )
