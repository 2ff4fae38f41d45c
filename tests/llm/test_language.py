"""Tests for character n-gram models (against reference Kneser-Ney) and language identification on held-out texts."""

import math
import random
import string
import zlib
from collections import Counter
from dataclasses import replace
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import jobs
from shelfcast.llm.kneser_ney import extract_char_ngrams
from shelfcast.llm.language import fit_language_identifier, identify_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text, table
from tests.support import assert_rows, run_duckdb_query

SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages; the first two share an alphabet.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": "жу ка ли 한 글 𝒜 дом".split(),
}


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    docs = [
        (i, generate_text(rng, rng.randrange(5, 80), LANGUAGES[lang]), lang)
        for i, lang in enumerate([*LANGUAGES] * 400)
    ]
    docs += [docs[0], (None, "unknown", None), (-1, None, "aa"), (-2, "123", "dd")]
    return fit_language_identifier(table(spark, docs, SCHEMA))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return training data skewed toward one of three languages, test texts, a baseline model and its predictions.

    The baseline broadcasts all n-grams.
    """
    rng = random.Random(5)
    langs = ["aa"] * 200 + ["bb"] * 3 + ["cc"]
    train_df = table(
        spark,
        [
            (i, generate_text(rng, 40, LANGUAGES[lang]), lang)
            for i, lang in enumerate(langs)
        ],
        SCHEMA,
    )
    texts = [
        *enumerate(
            [generate_text(rng, 6, LANGUAGES[lang]) for lang in [*LANGUAGES] * 10]
            + EDGE_CASE_TEXTS
        )
    ]
    texts = table(spark, [*texts, (99, "el on 한글"), (99, "el on 한글"), (99, "no")])
    baseline = fit_language_identifier(train_df)
    return (
        train_df,
        texts,
        baseline,
        sorted(identify_languages(texts, baseline).collect()),
    )


def test_tied_models_resolve_to_first_language(spark, identifier):
    tied_identifier = replace(
        identifier, models=dict.fromkeys(("first", "second"), identifier.models["aa"])
    )
    prediction = identify_languages(
        table(spark, [(1, "take rimo")]), tied_identifier
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("first", 0.5)


def test_probabilities_match_interpolated_kneser_ney(spark):
    def extract_ngrams(text: str) -> list[str]:
        return [f"   {text} "[i : i + 4] for i in range(len(text) + 1)]

    texts = ["the cat sat on the mat", "that hat", "é"]
    counts = {4: Counter(ngram for text in texts for ngram in extract_ngrams(text))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = compute_probability(ngram[1:])
        return (
            (
                max(order_counts[ngram] - discount, 0)
                + discount * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    model = fit_language_identifier(
        table(spark, [(0, text, "aa") for text in texts], SCHEMA)
    ).models["aa"]
    actual = model.bits(extract_char_ngrams(pa.array(["  The rat, 12 hats é!"]))[0])
    assert actual == pytest.approx(
        [
            -math.log2(compute_probability(ngram))
            for ngram in extract_ngrams("the rat hats é")
        ]
    )


def test_pruned_model_respects_size_limit_and_stays_normalized(spark):
    train_df = table(spark, [(0, generate_text(random.Random(2), 2000), "aa")], SCHEMA)
    model = fit_language_identifier(train_df, max_grams=200).models["aa"]
    assert 100 < len(model.grams) <= 200
    for ngram in extract_char_ngrams(pa.array(["take sanver qq"]))[0]:
        continuations = ngram >> 16 << 16 | np.arange(1, 2**16, dtype=np.uint64)
        assert np.exp2(-model.bits(continuations)).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("max_grams", [1, 400])
def test_broadcast_size_does_not_affect_predictions(spark, skewed, max_grams):
    train_df, test_df, baseline, expected = skewed
    pruned = fit_language_identifier(train_df, max_grams=max_grams)
    assert sum(len(model.grams) for model in pruned.models.values()) <= max_grams
    predictions = sorted(identify_languages(test_df, pruned).collect())
    assert [row.lang_pred for row in predictions[:30]] == [*LANGUAGES] * 10
    assert [tuple(row) for row in predictions] == [
        pytest.approx(tuple(row), abs=1e-6) for row in expected
    ]
    assert (pruned.typical, pruned.tolerated) == (baseline.typical, baseline.tolerated)
    assert identify_languages(table(spark, []), pruned).isEmpty()


def test_identifies_unseen_texts_and_rejects_gibberish(spark, identifier):
    rng, langs = random.Random(3), [*LANGUAGES] * 100
    texts = [
        generate_text(rng, rng.randrange(5, 80), LANGUAGES[lang]) for lang in langs
    ]
    gibberish = [
        "".join(rng.choices(string.ascii_lowercase + "   ", k=80)) for _ in range(20)
    ]
    predictions = sorted(
        identify_languages(
            table(spark, enumerate(texts + gibberish)), identifier
        ).collect()
    )
    assert [row.lang_pred for row in predictions[:300]] == langs and sum(
        row.rejected for row in predictions[:300]
    ) <= 6
    assert all(row.rejected and row.lang_pred in LANGUAGES for row in predictions[300:])
    assert all(0 < row.score <= 1 for row in predictions)


def test_handles_edge_case_rows(spark, identifier):
    long_text = generate_text(random.Random(4), 1000) + generate_text(
        random.Random(4), 300_000, LANGUAGES["bb"]
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "12 ½ 😀 !"),
        (None, "ЖУКА"),
        (4, "한글"),
        (4, "한글"),
        (5, long_text),
    ]
    predictions = identify_languages(table(spark, docs), identifier).collect()
    assert_rows(
        [row[:2] for row in predictions],
        zip([doc_id for doc_id, _ in docs], ["und"] * 3 + ["cc"] * 3 + ["bb"]),
    )
    assert {row[2:] for row in predictions if row.lang_pred == "und"} == {
        (0.0, None, True)
    }
    assert identify_languages(table(spark, []), identifier).isEmpty()
    untrained = fit_language_identifier(table(spark, [], SCHEMA))
    assert_rows(
        identify_languages(table(spark, [(1, "text")]), untrained),
        [(1, "und", 0.0, None, True)],
    )


def test_job_is_accurate_on_held_out_documents(spark, medium_data):
    labels = dict(
        run_duckdb_query(medium_data, "SELECT doc_id, lang FROM documents").fetchall()
    )
    predictions = jobs.language_predictions(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert len(predictions) == len(labels)
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
        )
        > 0.98
    )
