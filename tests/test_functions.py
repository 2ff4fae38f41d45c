"""Tests for column expressions and settings, using hand-computed expected values."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from shelfcast import BoostedTrees, Calendar, Experiment, FeatureSet, FoldPlan
from shelfcast.functions import numbers, periods, text
from shelfcast.months import add_months
from shelfcast.operators.frames import create_literal_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_literal_df(spark, [[value] for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_parse_sale_date_accepts_only_valid_dates_in_expected_format(spark):
    assert evaluate(spark, periods.parse_sale_date, ["7.3.2014", "29.02.2012"]) == [
        date(2014, 3, 7),
        date(2012, 2, 29),
    ]
    invalid_dates = [
        "29.02.2014",
        "7.3.14",
        "7.3.2014 ",
        "7.3.2014\n",
        "2014-03-07",
        "007.3.2014",
        "",
        None,
    ]
    assert evaluate(spark, periods.parse_sale_date, invalid_dates) == [None] * len(
        invalid_dates
    )


@pytest.mark.parametrize(
    ("period", "months", "moved"),
    [("201512", 1, "201601"), ("201501", -1, "201412"), ("201512", 13, "201701")],
)
def test_month_arithmetic_crosses_year_boundaries(spark, period, months, moved):
    assert add_months(period, months) == moved
    assert evaluate(
        spark, lambda value: periods.shift_period(value, months), [period]
    ) == [moved]
    assert evaluate(
        spark, lambda value: periods.period_diff(lit(moved), value), [period]
    ) == [months]


def test_clip_preserves_nulls(spark):
    clipped = evaluate(
        spark,
        lambda value: numbers.clip(numbers.finite_or_null(value)),
        [-1, 3, 25, None, nan, -inf],
        "double",
    )
    assert clipped == [0, 3, 20, None, None, None]


def test_tokens_are_lowercase_sequences_of_two_or_more_word_characters(spark):
    actual = evaluate(
        spark, text.tokens, ['A Red-apple, "Дом" 12m² x_1 Café', "", None]
    )
    assert actual == [["red", "apple", "дом", "12m²", "x_1", "café"], [], None]


def test_interaction_key_propagates_or_fills_nulls(spark):
    assert evaluate(
        spark, lambda value: text.interaction_key(lit(1), value), [2, None], "int"
    ) == ["1_2", None]
    assert evaluate(
        spark, lambda value: text.interaction_key(lit(1), value, missing="nan"), [None]
    ) == ["1_nan"]


def test_folds_expand_and_must_end_before_forecast_month():
    folds = FoldPlan("201401", "201411", count=3, holdout_months=2, shift=5).within(
        Calendar()
    )
    assert [(fold.holdout_start, fold.holdout_end) for fold in folds] == [
        ("201411", "201501"),
        ("201504", "201506"),
        ("201509", "201511"),
    ]
    too_many_folds = Experiment(folds=FoldPlan(count=6))
    assert too_many_folds.first_fold().holdout_start == "201506"
    with pytest.raises(ValueError, match="reaches the forecast month"):
        too_many_folds.backtest_folds()


def test_settings_round_trip_through_json():
    features = FeatureSet(lags=(), windows=(3,), text="tfidf", ignored=("id", "period"))
    experiment = Experiment(
        Calendar("201201"),
        FoldPlan(count=2),
        features,
        BoostedTrees(trees=7),
        full_grid=True,
    )
    assert Experiment.from_json(experiment.to_json()) == experiment


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (Calendar, {"forecast_period": "201513"}),
        (Calendar, {"history_start": "201511"}),
        (FoldPlan, {"shift": 0}),
        (FoldPlan, {"train_start": "201506"}),
        (FeatureSet, {"lags": (0, 1)}),
        (FeatureSet, {"text": "hashing"}),
        (BoostedTrees, {"learning_rate": 0}),
    ],
)
def test_invalid_settings_raise_value_error(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
