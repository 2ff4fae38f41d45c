"""Test whitening against exact Python integer arithmetic and a reference covariance computation."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from shelfcast.llm import jobs
from shelfcast.llm.bit_planes import BLOCK_ROWS, Moments, pack_bit_planes
from shelfcast.llm.whitening import (
    MAX_STEPS,
    QuantizationGrid,
    compute_exact_moments,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.corpus import get_executed_plan, table
from tests.support import run_duckdb_query

SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1.0, None, 2.0]),
    (92, [math.nan, 0.0, 0.0]),
    (93, [0.0, -math.inf, 0.0]),
]


def compute_reference_moments(vectors) -> list[list[int]]:
    augmented = np.insert(np.array(vectors, object), 0, 1, axis=1)
    return (augmented.T @ augmented).tolist()


def run_job(spark, tmp_path, rows):
    table(spark, rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    return jobs.whitened_embeddings(spark, str(tmp_path))


@given(
    st.sampled_from([1, 200, 1 << 27, MAX_STEPS]).flatmap(
        lambda bound: arrays(
            np.int64,
            array_shapes(min_dims=2, max_dims=2),
            elements=st.integers(-bound, bound),
        )
    )
)
def test_popcount_cross_products_are_exact(vectors):
    assert Moments.of(vectors).matrix.tolist() == compute_reference_moments(vectors)


def test_moments_are_exact_across_blocks_with_different_shifts():
    vectors = np.random.default_rng(0).integers(
        10**12 - 50, 10**12 + 50, (2 * BLOCK_ROWS + 65, 5)
    )
    vectors[BLOCK_ROWS + 3, 2] = -MAX_STEPS
    assert Moments.of(vectors).matrix.tolist() == compute_reference_moments(vectors)


def test_bit_planes_pack_64_rows_per_word():
    planes = pack_bit_planes(np.array([[5, 0]] * 70, np.uint64))
    assert np.bitwise_count(planes).tolist() == [
        [[64, 6], [0, 0], [64, 6]],
        [[0, 0]] * 3,
    ]


def test_job_matches_numpy_reference(spark, small_data):
    ids, embeddings = zip(
        *run_duckdb_query(
            small_data, "SELECT vec_id, embedding FROM embeddings ORDER BY 1"
        ).fetchall()
    )
    x = np.floor(64 * np.array(embeddings, float)).astype(np.int64) + 1_000_000
    centred = (len(x) * x - x.sum(axis=0)) / len(x)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ eigenvectors / np.sqrt(variances))[:, :-33:-1]

    result_df = jobs.whitened_embeddings(spark, small_data)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert "Exchange" not in get_executed_plan(result_df)
    arrow_table = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: arrow_table[name].to_numpy().reshape(len(x), 32)
        for name in arrow_table.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == range(1, 33)
    ).all()
    assert (actual["n"] == len(x)).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"][0], variances[:-33:-1] / variances.sum(), rtol=1e-10
    )
    assert (
        len(set(actual["identity_error"].flat)) == 1
        and 0 < actual["identity_error"].max() < 1e-10
    )


def test_drops_invalid_embeddings_and_zero_pads_short_ones(spark):
    rows = [
        (1, [0.5, -0.26, 2.0]),
        (1, [0.5, -0.26, 2.0]),
        (None, [3e38, 1.0, -3e38]),
        (2, [1.0]),
        (3, []),
        *INVALID_EMBEDDINGS,
    ]
    grid = QuantizationGrid(4.0, 1000)
    embeddings_df = table(spark, rows, SCHEMA)
    quantized = [
        [2, -2, 8],
        [2, -2, 8],
        [MAX_STEPS, 4, -MAX_STEPS],
        [4, 0, 0],
        [0, 0, 0],
    ]
    assert compute_exact_moments(
        grid.vectors(embeddings_df), grid
    ).matrix.tolist() == compute_reference_moments(quantized)

    actual = whiten(embeddings_df, fit_whitening(embeddings_df, 2, grid)).collect()
    sums = [sum(column) for column in zip(*quantized)]
    deviations = [
        sum((5 * x - total) ** 2 for x, total in zip(vector, sums))
        for vector in quantized
    ]
    assert sorted((row.deviation, str(row.vec_id)) for row in actual) == sorted(
        (deviation, str(vec_id)) for deviation, (vec_id, _) in zip(deviations, rows)
    )


def test_large_mean_does_not_lose_precision(spark):
    vectors = np.random.default_rng(1).integers(-9, 9, (300, 4)).astype(float)
    dfs = [
        table(
            spark,
            enumerate((vectors + shift).tolist()),
            "vec_id bigint, embedding array<double>",
        )
        for shift in (0, 1e15)
    ]
    baseline, shifted = (
        sorted(whiten(df, fit_whitening(df, 4, QuantizationGrid(1.0))).collect())
        for df in dfs
    )
    assert [row.deviation for row in baseline] == [row.deviation for row in shifted]
    np.testing.assert_allclose(
        [row.whitened for row in baseline],
        [row.whitened for row in shifted],
        atol=1e-12,
    )


def test_identity_error_detects_distribution_drift(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 3))
    train_df, scaled_df = (
        table(spark, enumerate((vectors * scale).tolist()), SCHEMA) for scale in (1, 2)
    )
    whitening = fit_whitening(train_df, 3)
    assert identity_error(whiten(scaled_df, whitening), whitening) == pytest.approx(
        3, abs=0.01
    )


def test_handles_tied_and_zero_variances(spark, tmp_path):
    square_corners = [
        (vec_id, [x, y, 0.5])
        for vec_id, (x, y) in enumerate(
            [(1.0, 1.0), (1.0, -1.0), (-1.0, 1.0), (-1.0, -1.0)]
        )
    ]
    actual = run_job(spark, tmp_path, square_corners).collect()
    assert len(actual) == 12 and {row.identity_error for row in actual} == {0.0}
    assert {(row.component, row.explained, abs(row.whitened)) for row in actual} == {
        (1, 0.5, 1),
        (2, 0.5, 1),
        (3, 0, 0),
    }


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (INVALID_EMBEDDINGS, []),
        ([(1, [])], []),
        ([(7, [0.25])], [(7, 1, 1, 0, 0.0, 0.0, 0.0)]),
    ],
    ids=["no rows", "no usable rows", "no dimensions", "one row"],
)
def test_handles_input_without_variance(spark, tmp_path, rows, expected):
    assert run_job(spark, tmp_path, rows).collect() == expected
