"""Test pattern-based packing against lower bounds, best-fit decreasing and full-text tokenization."""

import math
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.length_patterns import (
    enumerate_exact_patterns,
    fit_repeat_counts,
    plan_packing,
)
from shelfcast.llm.pattern_packing import assemble_sequences, pack_by_patterns
from shelfcast.llm.pretokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.llm.test_tokens import encoded
from tests.support import run_duckdb_query

histograms = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24
).map(lambda counts: np.array([0, *counts]))


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(idx)
                if idx < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def expected_pieces(rows, seq_length: int) -> Counter:
    pieces = Counter()
    for (doc_id, _), ids in zip(
        rows, encoded(jobs.PACKING_TOKENIZER, [text for _, text in rows])
    ):
        ids, start = [*ids, 0], 0
        for piece_idx in range(math.ceil(len(ids) / seq_length)):
            size = seq_length if piece_idx else len(ids) % seq_length or seq_length
            pieces[
                doc_id,
                piece_idx,
                start,
                size,
                np.array(ids[start : start + size], "<u4").tobytes(),
            ] += 1
            start += size
    return pieces


@given(histograms)
def test_all_exact_patterns_are_enumerated_once(histogram):
    lengths = [*np.flatnonzero(histogram)[::-1].tolist(), 0]
    expected = [
        triple
        for triple in combinations_with_replacement(lengths, 3)
        if sum(triple) == len(histogram) - 1
    ]
    assert sorted(map(tuple, enumerate_exact_patterns(histogram).T.tolist())) == sorted(
        expected
    )


@given(histograms)
@settings(deadline=None, max_examples=25)
def test_plan_assigns_each_piece_once_within_capacity(histogram):
    plan = plan_packing(histogram)
    assigned_counts = np.zeros_like(histogram)
    for lengths, repeats in plan.layouts:
        assert repeats > 0 and sum(lengths) < len(histogram)
        np.add.at(assigned_counts, list(lengths), repeats)
    assert assigned_counts.tolist() == histogram.tolist()
    assert all(sum(lengths) == len(histogram) - 1 for lengths, _ in plan.fitted)


def test_fit_satisfies_least_squares_optimality_conditions():
    histogram = np.array([0, *np.random.default_rng(0).integers(1, 500, 40)])
    patterns = enumerate_exact_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    design = (patterns[:, :, None] == np.arange(1, 41)).sum(axis=0)
    gradient = design @ ((repeats @ design - histogram[1:]) / histogram[1:])
    assert (
        repeats.min() == 0
        and gradient.min() > -1e-4
        and np.abs(gradient[repeats > 0]).max() < 1e-4
    )


def test_plan_finds_perfect_packing_missed_by_best_fit():
    lengths = [51, 26, 23] * 600 + [44, 28, 28] * 600
    plan = plan_packing(np.bincount(lengths, minlength=101))
    assert (plan.n_sequences, plan.residual) == (1200, []) and best_fit_decreasing(
        lengths, 100
    ) > 1300


@pytest.mark.parametrize(
    "shape", ["long tail", "short", "uniform", "one common length"]
)
def test_plan_is_as_efficient_as_best_fit(shape):
    rng = np.random.default_rng(1)
    samples = (
        rng.integers(0, 512, 9000)
        if shape == "uniform"
        else rng.lognormal(3.5 if shape == "short" else 5, 1, 9000)
    )
    lengths = (samples.astype(int) % 512 + 1).tolist() + [190] * (
        4500 if shape == "one common length" else 0
    )
    assert plan_packing(
        np.bincount(lengths, minlength=513)
    ).n_sequences <= 1.001 * best_fit_decreasing(lengths, 512)


def test_sequences_preserve_all_document_tokens(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randint(1, 30)) for _ in range(150)),
        *["a b c"] * 80,
    ]
    rows = [
        *enumerate(texts),
        (0, None),
        (None, "no id"),
        (500, " a" * 63),
        (501, " a" * 64),
        (502, " a" * 127),
    ]
    pieces_df = pack_by_patterns(
        table(spark, rows),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        end_id=0,
        length=64,
    )
    sequences = assemble_sequences(pieces_df).collect()
    actual = Counter()
    for sequence in sequences:
        next_offset = 0
        for doc_id, piece_idx, start, length, _, offset in sequence.pieces:
            assert offset == next_offset
            next_offset += length
            actual[
                doc_id,
                piece_idx,
                start,
                length,
                bytes(sequence.ids[4 * offset : 4 * next_offset]),
            ] += 1
        assert next_offset == sequence.n_tokens == len(sequence.ids) // 4 <= 64
    assert actual == expected_pieces(rows, 64)
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert (
        len(sequences)
        <= math.ceil(sum(sequence.n_tokens for sequence in sequences) / 64) + 2
    )


def test_job_matches_tokenizer_and_minimizes_sequence_count(spark, small_data):
    pieces = jobs.best_fit_pieces(spark, small_data).orderBy("offset").collect()
    sequence_lengths = defaultdict(int)
    expected = expected_pieces(
        run_duckdb_query(small_data, "SELECT doc_id, text FROM documents").fetchall(),
        2048,
    )
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048 and len(
        sequence_lengths
    ) == math.ceil(sum(sequence_lengths.values()) / 2048)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = pack_by_patterns(
        table(spark, []), resolve_tokenizer_path(jobs.PACKING_TOKENIZER), end_id=0
    )
    assert assemble_sequences(pieces_df).collect() == []
