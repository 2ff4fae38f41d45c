"""Tests for the Jaccard similarity join, verified against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from shelfcast.llm import jaccard, jobs, signature_tree
from shelfcast.llm.components import find_connected_components
from shelfcast.llm.jaccard import drop_near_duplicates, group_near_duplicates
from shelfcast.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, edited, generate_text, table
from tests.support import assert_rows, run_duckdb_query


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.mark.parametrize(
    ("threshold", "width", "sizes"),
    [
        ("0.8", 5, {"count_links": True}),
        ("0.8", 5, {"count_links": True, "block_bytes": 20_000, "tile_shingles": 3000}),
        ("0.55", 2, {"count_links": True, "tile_shingles": 6000}),
        ("0.8", 5, {"tile_shingles": 1500}),
    ],
)
def test_groups_and_link_counts_match_brute_force_for_any_partitioning(
    spark, threshold, width, sizes
):
    rng = random.Random(width)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    texts = [edited(rng, base_text, rng.randrange(6)) for _ in range(120)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(20))}" for _ in range(60)
    ]
    texts += [make_numbered_words(start, start + 60) for start in range(0, 200, 5)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO\n",
        "two one",
        "É a",
        "é a",
        "a " * 5,
        "a " * 7,
        "a " * 4,
    ]
    docs = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    groups_df = group_near_duplicates(
        table(spark, docs), float(threshold), width, **sizes
    )
    n_columns = 4 if sizes.get("count_links") else 3
    assert_rows(
        groups_df,
        [
            row[:n_columns]
            for row in brute_force.cluster_by_jaccard(docs, threshold, width)
        ],
    )


def test_large_near_duplicate_group_is_routed_twice_instead_of_to_every_tile(
    spark, monkeypatch
):
    route_dfs = []
    for name in ("_local_routes", "_routes"):
        route_fn = getattr(jaccard, name)
        monkeypatch.setattr(
            jaccard,
            name,
            lambda *args, route_fn=route_fn: route_dfs.append(route_fn(*args))
            or route_dfs[-1],
        )
    docs = [(i, f"{make_numbered_words(0, 60)} page{i}") for i in range(3000)]
    groups_df = group_near_duplicates(table(spark, docs), tile_shingles=6000)
    assert_rows(groups_df, [(i, 57, 0) for i in range(3000)])
    assert [df.count() for df in route_dfs] == [2 * len(docs), 0]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    docs = [
        (1, make_numbered_words(0, 104)),
        (2, make_numbered_words(0, 84)),
        (3, make_numbered_words(200, 304)),
        (4, make_numbered_words(200, 283)),
    ]
    docs += [
        (5, make_numbered_words(1000, 101_000)),
        (6, make_numbered_words(3000, 103_000)),
        (7, make_numbered_words(1000, 61_000)),
    ]
    groups_df = group_near_duplicates(table(spark, docs)).select(
        "doc_id", "component_id"
    )
    assert_rows(groups_df, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7)])


def test_handles_duplicate_and_null_ids(spark):
    text = make_numbered_words(0, 30)
    other_text = make_numbered_words(50, 60)
    docs_df = table(
        spark,
        [
            (2, text),
            (2, text),
            (2, other_text),
            (4, text),
            (None, text),
            (None, text),
            (5, None),
            (6, None),
        ],
    )
    null_id_rows = [(None, 26, None, 0)] * 2
    groups_df = group_near_duplicates(docs_df, count_links=True)
    assert_rows(
        groups_df,
        [(2, 26, 2, 1), (4, 26, 2, 1), *null_id_rows, (5, 0, 5, 0), (6, 0, 6, 0)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, text), (None, text), (None, text), (5, None), (6, None)],
    )


def test_handles_skewed_ids_that_exceed_block_size(spark):
    text = make_numbered_words(0, 30)
    docs = [(2, make_numbered_words(start, start + 30)) for start in range(60)] + [
        (4, text),
        (None, text),
    ] * 40
    groups_df = group_near_duplicates(
        table(spark, docs), block_bytes=2000, count_links=True
    )
    assert_rows(groups_df, [(2, 26, 2, 1), (4, 26, 2, 1), *[(None, 26, None, 0)] * 40])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_data):
    docs = run_duckdb_query(small_data, "SELECT doc_id, text FROM documents").fetchall()
    assert_rows(
        jobs.near_copy_groups(spark, small_data),
        [row[:3] for row in brute_force.cluster_by_jaccard(docs)],
    )


def test_tree_traversal_prunes_most_dissimilar_pairs(monkeypatch):
    set_ids, offsets = np.divmod(np.arange(1000 * 20), 20)
    leaves = signature_tree.leaves(
        np.full(1000, 20), set_ids, set_ids // 2 * 20 + offsets, 500 * 20
    )
    candidate_counts = []
    could_link = signature_tree._could_link
    monkeypatch.setattr(
        signature_tree,
        "_could_link",
        lambda *args: candidate_counts.append(len(args[2])) or could_link(*args),
    )
    pairs = [
        pair
        for batch in signature_tree.find_similar_pairs(leaves, leaves, Fraction(4, 5))
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [(i, i + 1) for i in range(0, 1000, 2)]
    assert sum(candidate_counts) < 4000


def test_connected_components_of_chain_and_star_graphs_spanning_multiple_tasks(spark):
    edges = (
        [(node + 1, node) for node in range(60)]
        + [(500, node) for node in range(100, 160)]
        + [(7, 7), (900, 900)]
    )
    components_df = find_connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint"), edges_per_task=25
    )
    assert_rows(
        components_df,
        [(node, 0) for node in range(61)]
        + [(node, 100) for node in (*range(100, 160), 500)],
    )
