"""Check reports on small datasets against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from shelfcast import Calendar, Experiment, FeatureSet, FoldPlan
from shelfcast.plans import (
    baseline,
    exploration,
    features,
    importances,
    ledger,
    names,
    panels,
    sales,
    splits,
)
from tests.support import assert_rows, make_sale

SUMMER_CALENDAR = Calendar("201507", "201511")


def run(
    exp_id: int, parent_id: int | None, params: str = "{}", score: float | None = 1.0
) -> tuple:
    return (
        exp_id,
        "p",
        parent_id,
        "",
        datetime(2016, 1, 1),
        None,
        "Average RMSE",
        score,
        1.0,
        params,
    )


def test_price_imputation_forward_fills_before_falling_back_to_medians(
    spark, make_data
):
    data = make_data(
        daily_sales=[
            *(
                make_sale("1.8.2015", 1, 1, 1, 10.0),
                make_sale("1.10.2015", 1, 1, 1, 99.0),
            ),
            *(
                make_sale("1.9.2015", 1, 2, 1, 20.0),
                make_sale("1.9.2015", 1, 3, 1, 60.0),
            ),
        ],
        forecast_keys=[(item_id, 1, item_id) for item_id in range(1, 6)],
        item_catalog=[(1, "", 7), (2, "", 7), (4, "", 7), (5, "", 8)],
    )
    prices_df = panels.impute_price(spark, data, "201510", SUMMER_CALENDAR).filter(
        "id NOT IN (2, 3)"
    )
    observed_rows = [
        (1, "201508", 10.0, "observed", None),
        (1, "201510", 99.0, "observed", 10.0),
    ]
    forward_filled_rows = [
        (1, "201509", 10.0, "carried", 10.0),
        (1, "201511", 99.0, "carried", 99.0),
    ]
    median_rows = [
        (4, "201511", 15.0, "category", None),
        (5, "201511", 20.0, "overall", None),
    ]
    assert_rows(prices_df, observed_rows + forward_filled_rows + median_rows)


def test_baseline_error_by_segment_with_constant_prediction_of_three(spark, make_data):
    data = make_data(
        daily_sales=[
            make_sale("1.9.2015", 1, 1, 3),
            make_sale("1.9.2015", 1, 2, 3),
            make_sale("1.10.2015", 1, 1, 7),
        ],
        forecast_keys=[(1, 1, 1), (2, 1, 2)],
        item_catalog=[(1, "", 7)],
    )
    errors_df = baseline.baseline_error_by_segment(
        spark, data, FoldPlan("201509", "201510", 1), SUMMER_CALENDAR
    ).drop("fold")
    category_rows = [("category", 7, 1, 4.0, -4.0), ("no_category", 0, 1, 3.0, 3.0)]
    assert_rows(errors_df, [("shop", 1, 2, math.sqrt(12.5), -0.5), *category_rows])


def test_seasonality_averages_each_month_over_years_in_history(spark, make_data):
    sale_rows = [
        make_sale("1.1.2013", 1, 1, 12),
        make_sale("1.1.2015", 2, 1, 6),
        make_sale("1.12.2014", 1, 1, 16),
    ]
    data = make_data(
        daily_sales=[*sale_rows, make_sale("1.11.2015", 1, 1, 99)],
        item_catalog=[(1, "", 7)],
    )
    zero_sales_rows = [(7, month, 0.0, 0.0, 0.0, False) for month in range(2, 12)]
    expected = [
        (7, 1, 18.0, 6.0, 6.0, False),
        *zero_sales_rows,
        (7, 12, 16.0, 8.0, 8.0, True),
    ]
    assert_rows(exploration.category_seasonality(spark, data), expected)


def test_series_is_dormant_only_between_first_and_last_sale(spark, make_data):
    data = make_data(
        daily_sales=[
            make_sale("1.7.2015", 1, 1, 1),
            make_sale("1.9.2015", 1, 1, -1),
            make_sale("1.8.2015", 1, 2, 0),
        ]
    )
    expected = [
        ("201507", 1, 0, 1, 0),
        ("201508", 1, 1, 1, 1),
        ("201509", 0, 1, 1, 0),
        ("201510", 0, 0, 0, 0),
    ]
    assert_rows(exploration.series_turnover(spark, data, SUMMER_CALENDAR), expected)


def test_reconciliation_assigns_each_sale_to_first_matching_outcome(spark, make_data):
    invalid_sales = [
        ("31.2.2015", None, 1, None, 2.0, date(2015, 3, 1)),
        ("1.2.2015", None, 1, None, None, date(2015, 3, 1)),
    ]
    in_panel_sales = [
        make_sale("1.8.2015", 1, 1, 15),
        make_sale("2.8.2015", 1, 1, 15),
        make_sale("1.9.2015", 1, 1, -4),
    ]
    out_of_scope_sales = [
        make_sale("1.11.2015", 1, 2, 8),
        make_sale("1.9.2015", 1, 2, 16),
    ]
    data = make_data(
        daily_sales=invalid_sales + in_panel_sales + out_of_scope_sales,
        forecast_keys=[(1, 1, 1)],
    )
    excluded_units = [
        ("bad_date", 2.0),
        ("no_key", 0.0),
        ("outside_history", 8.0),
        ("not_forecast", 16.0),
    ]
    expected = [
        *((outcome, 1, units, None) for outcome, units in excluded_units),
        ("in_panel", 3, 26.0, 20.0),
    ]
    assert_rows(sales.panel_reconciliation(spark, data), expected)


def test_term_correlation_for_partially_cooccurring_words(spark, make_data):
    data = make_data(
        item_categories=list(
            enumerate(["red", "red tea", "Tea, red", "tea", "other", None])
        )
    )
    report_df = (
        names.category_text_report(spark, data)
        .filter("variant = 'words'")
        .drop("variant")
    )
    diagonal_rows = [(word, word, 1.0, True, False) for word in ("red", "tea")]
    assert_rows(
        report_df,
        [
            *diagonal_rows,
            ("red", "tea", 1 / 3, False, False),
            ("tea", "red", 1 / 3, False, False),
        ],
    )


def test_importance_shares_and_shifts(spark, make_data):
    parent_rows = [(1, None, "a", 1.0), (1, None, "a", 2.0), (1, None, "b", -1.0)]
    child_rows = [(2, 1, "a", 0.5), (2, 1, "b", math.nan), (2, 1, "c", -0.5)]
    data = make_data(
        run_importances=parent_rows + child_rows, run_ledger=[run(2, 1), run(3, 2)]
    )
    shares_df = importances.importance_shares(spark, data).select(
        "exp_id", "feature", "importance", "share"
    )
    null_share_rows = [(2, "a", 0.5, None), (2, "b", 0.0, None), (2, "c", -0.5, None)]
    assert_rows(shares_df, [(1, "a", 3.0, 1.5), (1, "b", -1.0, -0.5), *null_share_rows])
    expected_shifts = [
        ("a", 0.5, 1.5, "kept", -1.0),
        ("b", None, -1.0, "dropped", 1.0),
        ("c", -0.5, None, "added", -0.5),
    ]
    assert_rows(
        importances.importance_shift(spark, data).drop("exp_id", "parent_id"),
        expected_shifts,
    )


def test_run_fold_plan_counts_panel_rows_per_fold(spark, make_data):
    params = "{'trainstart': '201504', 'holdstart': '201507', 'folds': 3, 'holdoutmonths': 2, 'holdoutshift': 3}"
    runs = [run(1, None, params)]
    data = make_data(
        daily_sales=[make_sale("1.5.2015", 1, 1, 1)],
        forecast_keys=[(1, 1, 1)],
        run_ledger=runs,
    )
    folds_past_history = [
        (1, 2, "201510", "201512", 5, 1, True),
        (1, 3, "201601", "201603", 6, 0, True),
    ]
    assert_rows(
        ledger.run_fold_plan(spark, data),
        [(1, 1, "201507", "201509", 2, 2, False), *folds_past_history],
    )


def test_fold_scores_join_to_parent_on_month_not_fold_number(spark, make_data):
    parent_run = run(
        1, None, "{'Holdout Scores': {(1, '201506'): 1.5, (2, '201507'): 1.25}}"
    )
    child_run = run(
        2,
        1,
        "{'Holdout Scores': {(1, '201507'): 1.0, (1, '201506'): 9, (2, '201508'): 2}}",
    )
    scores_df = ledger.run_fold_scores(
        spark, make_data(run_ledger=[parent_run, child_run])
    ).filter("exp_id = 2")
    assert_rows(
        scores_df,
        [(2, 1, "201507", 1.0, 1.25, -0.25), (2, 2, "201508", 2.0, None, None)],
    )


@pytest.fixture
def one_series(make_data):
    """Only key 1 has sales history: 1, 0 and 3 units from August to October, so its `y` is ln 2, 0 and 2 ln 2."""
    sale_rows = [
        make_sale("1.8.2015", 1, 10, 1),
        make_sale("1.10.2015", 1, 10, 3, math.nan),
    ]
    return make_data(
        daily_sales=[*sale_rows, make_sale("1.11.2015", 2, 9, 5, 2.0)],
        forecast_keys=[(1, 1, 10), (2, 2, 10), (3, 2, 9)],
        item_catalog=[(10, "", 7), (9, None, None)],
        shops=[
            (1, "mall mall old"),
            (2, "kiosk"),
            (3, "mall"),
            (4, "mall"),
            (5, "old"),
            (6, "old"),
            (7, None),
        ],
    )


def test_key_coverage_missing_values_and_trend_for_one_series(spark, one_series):
    assert_rows(
        sales.forecast_key_coverage(spark, one_series),
        [(1, 1, 1, 0, 0, 0), (2, 2, 0, 1, 1, 1)],
    )
    assert_rows(
        sales.missing_value_audit(spark, one_series)
        .filter("has_missing")
        .drop("has_missing"),
        [
            ("daily_sales", "item_price", 3, 6, 2),
            ("item_catalog", "item_name", 2, 3, 1),
            ("item_catalog", "item_category_id", 2, 3, 1),
            ("shops", "shop_name", 7, 2, 1),
            ("monthly_panel", "item_category_id", 6, 10, 1),
            ("monthly_panel", "item_price", 6, 10, 6),
        ],
    )
    expected_trend = [
        (f"_2015{month:02d}", 2015, month, units, 1, 2)
        for month, units in ((8, 1.0), (10, 3.0), (11, 5.0))
    ]
    assert_rows(exploration.monthly_trend(spark, one_series), expected_trend)


def test_rolling_means_lag_correlation_and_recency_for_one_series(spark, one_series):
    ln2 = math.log(2)
    means_df = (
        features.rolling_mean_features(spark, one_series, [2])
        .filter("id = 1")
        .drop("id")
    )
    assert_rows(
        means_df,
        [("201508", 0.0), ("201509", 0.0), ("201510", ln2 / 2), ("201511", ln2)],
    )
    correlations_df = features.lag_correlation(
        spark, one_series, Experiment(features=FeatureSet(lags=(1, 2, 3)))
    )
    assert_rows(
        correlations_df,
        [(1, 3, -math.sqrt(0.75)), (2, 3, math.sqrt(0.75)), (3, 3, None)],
    )
    train_rows = [("train", 0, 1, 1 / 3, 1.0, ln2), ("train", 1, 1, 1 / 3, 0.0, 0.0)]
    train_rows += [("train", 2, 1, 1 / 3, 1.0, 2 * ln2)]
    forecast_rows = [
        ("forecast", 0, 2, 2 / 3, None, None),
        ("forecast", 1, 1, 1 / 3, None, None),
    ]
    assert_rows(
        features.recency_leak_audit(spark, one_series), train_rows + forecast_rows
    )


def test_folds_category_levels_and_tfidf_weights_for_one_series(spark, one_series):
    folds_df = splits.walk_forward_folds(spark, one_series).select(
        "fold", "period", "role"
    )
    train_rows = [
        (4, "201508", "train"),
        (5, "201508", "train"),
        (5, "201509", "train"),
    ]
    assert_rows(
        folds_df,
        [
            *train_rows,
            (3, "201508", "holdout"),
            (4, "201509", "holdout"),
            (5, "201510", "holdout"),
        ],
    )
    levels_df = splits.category_levels(spark, one_series).filter(
        "column_name LIKE 'item%'"
    )
    assert_rows(
        levels_df,
        [("item_id", 9, 0, 1), ("item_id", 10, 1, 5), ("item_category_id", 7, 0, 5)],
    )
    expected_weights = [
        (1, "shop_name_en_mall", 2 / math.sqrt(5)),
        (1, "shop_name_en_old", 1 / math.sqrt(5)),
    ]
    assert_rows(features.series_tfidf_features(spark, one_series), expected_weights)


def test_lineage_best_run_score_audit_and_importances_for_four_runs(spark, make_data):
    params = "{'trainstart': '201401', 'laglist': [], 'Holdout Scores': {(1, '201506'): 1.0, (2, '201507'): 2.0}}"
    data = make_data(
        run_ledger=[
            run(1, 4, params, 2.25),
            run(2, 1, params, 1.5),
            run(3, 2, params, None),
            run(4, 3, params, 1.5),
        ],
        run_importances=[
            (1, 1, "lag", 1.0),
            (1, 2, "lag", 3.0),
            (1, 3, "lag", math.nan),
            (9, None, "lag", -1.0),
        ],
    )
    expected_lineage = [
        (1, 1, 0, None, 0.0),
        (2, 1, 1, 2.25, -0.75),
        (3, 1, 2, 1.5, None),
        (4, 1, 3, 1.5, -0.75),
    ]
    assert_rows(ledger.run_lineage(spark, data), expected_lineage)
    assert_rows(
        ledger.best_run_per_setting(spark, data), [("p", "201401", "", 3, 1.75, 1.5, 2)]
    )
    assert_rows(
        ledger.run_score_audit(spark, data),
        [(1, 2, 1.5, 2.25, 0.75), (3, 2, 1.5, None, None)],
    )
    assert_rows(
        importances.importance_across_runs(spark, data), [("lag", 2, 0.5, -1.0, 2.0, 1)]
    )
