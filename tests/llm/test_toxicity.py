"""Test toxicity scoring on held-out rows. The insults and group names are made-up placeholder words."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from shelfcast.llm import jobs, toxicity
from shelfcast.llm.factorization import Examples, FactorizationMachine
from shelfcast.llm.toxicity import (
    DENSITIES,
    STEM_LENGTHS,
    TrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_rows, run_duckdb_query

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(3, 6)))
    features = [0, 2, 3, 5]
    interactions = sum(
        model.factors[:, i] @ model.factors[:, j] for i, j in combinations(features, 2)
    )
    log_odds = np.array([0.3 + model.weights[features].sum() + interactions, 0.3])
    actual = model.probabilities(Examples(2, np.zeros(4, int), np.array(features)))
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    rows = [[0, 1, 3], [2], [], [1, 2, 3]]
    labels = np.array([1, 0, 1, 0])

    def compute_loss(params: np.ndarray) -> float:
        weights = params[1:5]
        factors = params[5:].reshape(2, 4)
        interactions = [
            sum(factors[:, i] @ factors[:, j] for i, j in combinations(row, 2))
            for row in rows
        ]
        odds = np.exp(
            [
                params[0] + weights[row].sum() + interaction
                for row, interaction in zip(rows, interactions)
            ]
        )
        return (np.log(1 + odds) - labels * np.log(odds)).sum()

    params = rng.normal(size=13)
    examples = Examples(
        4, np.repeat(range(4), list(map(len, rows))), np.array(sum(rows, []))
    )
    gradient = FactorizationMachine(
        params[0], params[1:5], params[5:].reshape(2, 4)
    ).gradient(examples, labels)
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(13)
    ]
    assert [gradient.bias, *gradient.weights, *gradient.factors.flat] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_hashed_term_overlap_matches_unhashed_reference():
    def extract_reference_terms(text: str) -> set:
        words = re.findall("[a-z]+", text.lower())
        counts = Counter(
            words
            + [
                f"{word[:size]}-"
                for word in words
                for size in STEM_LENGTHS
                if len(word) > size
            ]
        )
        densities = {
            term: count / len(words) if count > 1 else 0
            for term, count in counts.items()
        }
        return {
            (term, threshold)
            for term, density in densities.items()
            for threshold in (0, *DENSITIES)
            if density >= threshold
        }

    texts = [
        generate_text(random.Random(n_words), n_words)
        for n_words in (0, 1, 40, 400, 2500)
    ]
    row_indices, hashes = toxicity._terms(texts)
    actual = [set(hashes[row_indices == i]) for i in range(len(texts))]
    expected = list(map(extract_reference_terms, texts))
    assert [[len(left & right) for right in actual] for left in actual] == [
        [len(left & right) for right in expected] for left in expected
    ]


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    # Each insult is toxic for only one of the two groups, so no single term is predictive.
    rng = random.Random(2)
    target_by_insult = {"grubby": "zorbs", "wonky": "quibs"}
    pairs = [
        (rng.choice([*target_by_insult]), rng.choice([*target_by_insult.values()]))
        for _ in range(1500)
    ]
    docs_df = table(
        spark,
        [
            (
                doc_id,
                f"{generate_text(rng, 9)} {pair[0]} {generate_text(rng, 9)} {pair[1]}",
            )
            for doc_id, pair in enumerate(pairs)
        ],
    )
    labels = [int(target_by_insult.get(insult) == group) for insult, group in pairs]

    def evaluate_accuracy(rank: int) -> float:
        model = fit_toxicity_model(
            docs_df,
            table(spark, enumerate(labels[:1000]), LABELS_SCHEMA),
            TrainingConfig(rank=rank),
        )
        return fmean(
            (score >= 0.5) == labels[doc_id]
            for doc_id, score in score_toxicity(docs_df, model).collect()
            if doc_id >= 1000
        )

    assert (
        evaluate_accuracy(TrainingConfig.rank) > 0.99
        and evaluate_accuracy(rank=0) < 0.6
    )


def test_dropout_improves_recall_on_weaker_signals_than_in_training():
    rng = np.random.default_rng(4)
    is_toxic = np.arange(1000) < 300

    def generate_examples(insult_rate: float) -> Examples:
        return Examples(
            len(is_toxic),
            *np.nonzero(
                rng.random((len(is_toxic), 10)) < insult_rate * is_toxic[:, None]
            ),
        )

    def count_flagged(dropout: float) -> int:
        model = FactorizationMachine.fit(
            strong_examples,
            is_toxic,
            10,
            rank=4,
            steps=150,
            penalty=0.2,
            dropout=dropout,
            seed=0,
        )
        is_flagged = model.probabilities(weak_examples) >= 0.5
        assert not is_flagged[~is_toxic].any()
        return is_flagged.sum()

    strong_examples = generate_examples(0.8)
    weak_examples = generate_examples(0.3)
    assert count_flagged(0) < count_flagged(TrainingConfig.dropout) < count_flagged(0.9)


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(3)
    train_docs = [
        (doc_id, f"{generate_text(rng, 20)} {'Grubby' * (doc_id % 4 == 0)}")
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (300, 0),
    ]
    edge_case_docs = [
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, "GRUBBY!"),
        (400, generate_text(rng, 200_000) + " grubby"),
        *train_docs[:2],
    ]
    model = fit_toxicity_model(
        table(spark, train_docs + edge_case_docs),
        table(spark, labels, LABELS_SCHEMA),
        TrainingConfig(max_documents=180),
    )
    actual = [
        (doc_id, score >= 0.5)
        for doc_id, score in score_toxicity(
            table(spark, edge_case_docs), model
        ).collect()
    ]
    assert_rows(
        actual,
        [(doc_id, "grubby" in (text or "").lower()) for doc_id, text in edge_case_docs],
    )
    assert score_toxicity(table(spark, []), model).isEmpty()


def test_training_sample_is_bounded_when_labelled_id_has_many_texts(spark, monkeypatch):
    sample_sizes = []
    original_fit = FactorizationMachine.fit
    monkeypatch.setattr(
        FactorizationMachine,
        "fit",
        lambda *args: sample_sizes.append(args[0].count) or original_fit(*args),
    )
    docs_df = table(spark, [(1, f"text {i}") for i in range(1000)])
    fit_toxicity_model(
        docs_df,
        table(spark, [(1, 0)], LABELS_SCHEMA),
        TrainingConfig(max_documents=100),
    )
    assert sample_sizes == [pytest.approx(100, abs=30)]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0)], 0.25), ([(1, 1)], 0.75)]
)
def test_falls_back_to_prior_with_too_few_labels(spark, labels, score):
    docs_df = table(spark, [(1, "a text"), (2, None)])
    assert_rows(
        score_toxicity(
            docs_df, fit_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))
        ),
        [(1, score), (2, score)],
    )


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_data, tmp_path
):
    rows_by_id = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, medium_data).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = run_duckdb_query(
        medium_data, "SELECT doc_id, toxic FROM labels"
    ).fetchall()
    assert (
        fmean(
            rows_by_id[doc_id].predicted == toxic
            for doc_id, toxic in labels
            if rows_by_id[doc_id].held_out
        )
        > 0.97
    )

    flipped_labels = [
        (doc_id, toxic ^ rows_by_id[doc_id].held_out) for doc_id, toxic in labels
    ]
    table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    run_duckdb_query(
        medium_data,
        f"COPY (SELECT doc_id, text FROM documents) TO '{tmp_path}/documents.parquet'",
    )
    assert_rows(jobs.toxicity_scores(spark, str(tmp_path)), rows_by_id.values())
