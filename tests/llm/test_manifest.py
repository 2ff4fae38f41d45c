"""Tests for the Merkle manifest, verified against reference trees hashed level by level in plain Python."""

import zlib
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from shelfcast.llm import jobs
from shelfcast.llm.manifest import (
    audit_leaves,
    build_manifest,
    butterfly_all_reduce,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
)
from shelfcast.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, get_executed_plan, table
from tests.support import assert_rows, run_duckdb_query

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def compute_leaf_digest(fields) -> str:
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def build_reference_manifest(rows, fanout: int):
    """Yield each `DOCUMENTS_SCHEMA` row with its position, subroot, root and Merkle proof."""

    def language_key(row) -> tuple:
        return row[2] is not None, (row[2] or "").encode()

    sorted_rows = sorted(
        rows,
        key=lambda row: (
            language_key(row),
            row[0] is not None,
            row[0] or 0,
            compute_leaf_digest(row),
        ),
    )
    groups = [list(group) for _, group in groupby(sorted_rows, language_key)]
    trees = [
        build_reference_merkle_tree([compute_leaf_digest(row) for row in group], fanout)
        for group in groups
    ]
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for position, (row, proof) in enumerate(zip(group, proofs)):
            yield row, position, subroot, root, proof + subroot_proof


def run_reference_tamper_check(rows):
    for row, _, subroot, root, proof in build_reference_manifest(rows, 2):
        is_tampered = (
            None not in (row[0], row[3]) and zlib.crc32(str(row[0]).encode()) % 7 == 0
        )
        node = compute_leaf_digest(
            (*row[:3], row[3] + 1, row[4]) if is_tampered else row
        )
        for left_siblings, right_siblings in proof:
            node = digest(left_siblings, node, right_siblings)
        yield row[0], compute_leaf_digest(row), subroot, root, digest(
            *map("".join, proof)
        ), node, not is_tampered


def make_df_with_leaf_digests(spark, rows):
    return table(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "leaf", leaf_digest("doc_id", "source", "lang", "n_chars", "text")
    )


@pytest.mark.parametrize(
    ("fanout", "block_leaves", "sizes"),
    [
        (2, 4, [1, 2, 3, 4, 5, 8, 9, 17, 21, 44, 64, 65]),
        (3, 4, [1, 3, 4, 9, 10, 28, 40]),
        (2, 1, [300]),
        (5, 1024, [1]),
    ],
)
def test_proofs_match_reference_tree_for_any_block_size(
    spark, fanout, block_leaves, sizes
):
    rows = [
        (7 * i - 20, "web", f"l{size}", i, f"text {i}")
        for size in sizes
        for i in range(size)
    ]
    manifest_df = build_manifest(
        make_df_with_leaf_digests(spark, rows),
        ["lang"],
        ["doc_id"],
        fanout,
        block_leaves,
    )
    recomputed_root = compute_root_from_proof(col("leaf"), col("proof"))
    assert_rows(
        manifest_df.select(
            "leaf",
            "position",
            "subroot",
            "root",
            recomputed_root,
            proof_digest(col("proof")),
            "`odd.name`",
        ),
        [
            (
                compute_leaf_digest(row),
                position,
                subroot,
                root,
                root,
                digest(*map("".join, proof)),
                "extra",
            )
            for row, position, subroot, root, proof in build_reference_manifest(
                rows, fanout
            )
        ],
    )


@pytest.mark.parametrize(("fanout", "rounds"), [(2, 6), (4, 3)])
def test_all_reduce_builds_every_proof_when_tree_is_heavily_padded(
    spark, fanout, rounds
):
    nodes = [digest(str(member)) for member in range(fanout ** (rounds - 1) + 1)]
    rows = [(0, member, len(nodes), node, rounds) for member, node in enumerate(nodes)]
    members_df = table(
        spark,
        rows,
        "tree bigint, member bigint, n_members bigint, node string, rounds int",
    )
    root, proofs = build_reference_merkle_tree(nodes, fanout)
    result_df = butterfly_all_reduce(members_df, fanout, rounds).select(
        "member", "node", proof_digest(col("proof"))
    )
    assert_rows(
        result_df,
        [
            (member, root, digest(*map("".join, proof)))
            for member, proof in enumerate(proofs)
        ],
    )


def test_job_matches_reference_implementation(spark, small_data):
    result_df = jobs.dataset_manifest(spark, small_data)
    rows = run_duckdb_query(
        small_data, "SELECT doc_id, source, lang, n_chars, text FROM documents"
    ).fetchall()
    assert_rows(result_df, run_reference_tamper_check(rows))
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_handles_nulls_ties_duplicates_and_long_texts(spark, tmp_path):
    languages = [None, "", "en", "EN", "é", "￿", "😀"]
    rows = [
        (i % 40, None, languages[i % 7], i if i % 3 else None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS * 9)
    ]
    rows += [
        *rows[:5],
        (None,) * 5,
        (None, "-", "en", 0, "-"),
        (2, "web", "en", -1, "long " * 500_000),
    ]
    rows += [(i, "web", "en", 2**63 - 1, "") for i in range(100, 120)]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(
        jobs.dataset_manifest(spark, str(tmp_path)), run_reference_tamper_check(rows)
    )


def test_empty_input_produces_empty_manifest(spark):
    assert (
        build_manifest(
            make_df_with_leaf_digests(spark, []), ["lang"], ["doc_id"]
        ).collect()
        == []
    )


def test_audit_detects_modified_missing_and_duplicate_rows_and_tampered_manifest(spark):
    rows = [(i, "web", "en", 4, f"text {i}") for i in range(6)]
    modified_row = (0, "web", "en", 4, "forged")
    manifest_df = materialize(
        build_manifest(
            make_df_with_leaf_digests(spark, rows).select("doc_id", "leaf"),
            [],
            ["doc_id"],
        )
    )
    root = manifest_df.first()["root"]
    assert (
        audit_leaves(
            make_df_with_leaf_digests(spark, rows), manifest_df, root
        ).collect()
        == []
    )

    current_df = make_df_with_leaf_digests(
        spark, [modified_row, rows[1], rows[1], *rows[3:]]
    )
    expected = [
        (compute_leaf_digest(modified_row), 1, 0),
        (compute_leaf_digest(rows[1]), 2, 1),
        (compute_leaf_digest(rows[2]), 0, 1),
    ]
    assert_rows(
        audit_leaves(current_df, manifest_df, root),
        [*expected, (compute_leaf_digest(rows[0]), 0, 1)],
    )
    assert_rows(
        audit_leaves(
            current_df,
            manifest_df.replace(
                compute_leaf_digest(rows[0]), compute_leaf_digest(modified_row), "leaf"
            ),
            root,
        ),
        expected,
    )
