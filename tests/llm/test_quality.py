"""Test quality statistics against a pure Python reference, and the label model against synthetic ground truth."""

import random

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm import jobs
from shelfcast.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from shelfcast.llm.quality import filter_by_quality, score_quality
from shelfcast.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, get_executed_plan, generate_text, table
from tests.support import assert_rows, run_duckdb_query

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    ngram = " ".join("abcdefgh")
    long_text = generate_text(rng, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram}",
        "a\n \na\n \na\r\n#*$%&|<>!",
    ]
    texts += [f"{long_text} {long_text[:900]}"]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "é<\t"], k=rng.randrange(200)))
        for _ in range(100)
    ]
    docs = [*enumerate(texts), (0, ngram), (0, ngram), (None, ngram)]
    actual_df = score_quality(table(spark, docs)).select("doc_id", *COUNT_COLUMNS)
    assert_rows(
        actual_df,
        [(doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in docs],
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracies = [0.97, 0.9, 0.8, 0.65, 0.6, 0.6]
    true_labels = rng.choices([GOOD, BAD], [3, 1], k=20_000)
    vote_weights = [[accuracy, 1 - accuracy, 0.3] for accuracy in accuracies]
    rows = [
        [rng.choices([label, -label, ABSTAIN], weights)[0] for weights in vote_weights]
        for label in true_labels
    ]
    votes_df = create_literal_df(
        spark, rows, ", ".join(f"rule{i} int" for i in range(len(accuracies)))
    )
    model = fit_label_model(votes_df, list(map(col, votes_df.columns)))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    one_strong_vs_three_weak_votes = map(lit, [GOOD, ABSTAIN, ABSTAIN, BAD, BAD, BAD])
    assert (
        spark.range(1)
        .select(model.probability(list(one_strong_vs_three_weak_votes)))
        .first()[0]
        > 0.9
    )


def test_filter_drops_low_quality_docs_but_tolerates_one_failed_rule(spark):
    rng = random.Random(3)
    good_texts = [generate_text(rng, rng.randrange(25, 400)) for _ in range(300)] + [
        generate_text(rng, 200) + "\nAgain." * 8
    ]
    # Deliberately corrupted texts.
    bad_texts = [
        generate_text(rng, 80).replace(" ", separator)
        for separator in (" | ", "### ") * 10
    ]
    bad_texts += [generate_text(rng, 80).upper().replace(" ", "!! ") for _ in range(10)]
    docs_df = table(
        spark,
        enumerate(
            [
                *good_texts,
                *bad_texts,
                None,
                generate_text(rng, 19),
                generate_text(rng, 30) * 3,
            ]
        ),
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), enumerate(good_texts))
    assert (
        filter_by_quality(table(spark, enumerate(good_texts[:-1]))).count()
        == len(good_texts) - 1
    )
    assert filter_by_quality(table(spark, enumerate(bad_texts))).isEmpty()
    assert filter_by_quality(table(spark, [])).isEmpty()


def test_job_matches_labels_without_python_udfs_or_shuffle(spark, medium_data):
    verdicts_df = jobs.quality_verdicts(spark, medium_data)
    rows_by_id = {row.doc_id: row for row in verdicts_df.collect()}
    labels = run_duckdb_query(
        medium_data, "SELECT doc_id, quality FROM labels"
    ).fetchall()
    matches = [
        rows_by_id[doc_id].kept == quality
        for doc_id, quality in labels
        if not rows_by_id[doc_id].base_failed
    ]
    assert sum(matches) > 0.99 * len(matches)
    assert not any(
        node in get_executed_plan(verdicts_df)
        for node in ("Exchange", "Python", "Arrow")
    )
