"""Tests for the model training jobs. Except for the accuracy tests, a few shallow trees suffice to check each step."""

import math
from dataclasses import replace
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct

from shelfcast import BoostedTrees, Experiment, FeatureSet, FoldPlan, Series, cli
from shelfcast.models import forecaster
from shelfcast.plans import forecasting, replay, stored_models
from shelfcast.plans.baseline_sql import BASELINE_BACKTEST
from shelfcast.plans.importances import replace_run_importances
from shelfcast.plans.names_sql import NAME_BAG_OF_WORDS
from shelfcast.plans.panels_sql import SHOP_CATEGORY_PANEL
from shelfcast.sources.inputs import load_features
from shelfcast.sources.inputs_sql import PANEL
from shelfcast.sources.store import StoredTable, read_published
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_rows,
    read_csv_records,
    make_ledger_rows,
    run_duckdb_query,
    settings,
    stop_at_call,
)

SMALL_EXPERIMENT = Experiment(
    folds=FoldPlan(count=2), learner=BoostedTrees(trees=2, max_depth=2)
)
SINGLE_FOLD_EXPERIMENT = replace(SMALL_EXPERIMENT, folds=FoldPlan(count=1))


def query_panel_scalar(data_dir: str, sql: str) -> object:
    return run_duckdb_query(data_dir, f"WITH {PANEL} {sql}").fetchall()[0][0]


def count_default_features(data_dir: str) -> int:
    return (
        18
        + run_duckdb_query(
            data_dir, f"SELECT count(DISTINCT feature) FROM ({NAME_BAG_OF_WORDS})"
        ).fetchall()[0][0]
    )


@pytest.mark.slow
def test_full_grid_backtest_beats_constant_baseline(spark, medium_data):
    scores = forecasting.full_grid_backtest(spark, medium_data)
    assert scores.agg(avg("rmse") / avg("constant_rmse")).first()[0] < 0.85


@pytest.mark.slow
def test_full_grid_forecast_ranks_unsold_keys_lowest(spark, medium_data):
    forecast = forecasting.full_grid_forecast(spark, medium_data)
    means = dict(forecast.groupBy("sales_history").avg("item_cnt_month").collect())
    assert means["recent"] >= max(3 * means["lapsed"], 10 * means["never"])


@pytest.mark.slow
def test_stored_one_hot_model_beats_constant_baseline(spark, medium_data):
    rows = stored_models.stored_model_scoring(spark, medium_data).dropna().collect()
    mean = query_panel_scalar(
        medium_data,
        "SELECT exp(avg(y)) - 1 FROM panel WHERE period BETWEEN '201401' AND '201505'",
    )
    model_mse = fmean((row.predicted - row.actual) ** 2 for row in rows)
    assert model_mse < 0.85**2 * fmean((mean - row.actual) ** 2 for row in rows)


def test_stored_model_scores_all_later_months_without_refitting(
    spark, awkward_data, output_dir
):
    experiment = replace(
        stored_models.ONE_HOT_EXPERIMENT, learner=SMALL_EXPERIMENT.learner
    )
    rows = stored_models.stored_model_scoring(
        spark, awkward_data, output_dir, experiment
    ).collect()
    with stop_at_call(forecaster, "_fit"):
        assert_rows(
            stored_models.score_with_model(spark, awkward_data, output_dir), rows
        )

    features = load_features(spark, awkward_data, experiment)
    pdf = features.wide().toPandas().set_index(["id", "period"], drop=False)
    train_pdf = pdf[pdf.period.between("201401", "201505")]
    scoring_pdf = pdf[pdf.period >= "201506"]
    unseen_counts = sum(
        ~scoring_pdf[column].isin(train_pdf[column].dropna())
        for column in features.inputs
    )
    one_hot_width = int(train_pdf[features.inputs].nunique().sum())
    assert_rows(
        [row[:4] for row in rows],
        [(*key, one_hot_width, count) for key, count in unseen_counts.items()],
    )


def test_backtest_scores_match_holdout_predictions(spark, awkward_data, output_dir):
    fold1, fold2 = sorted(
        forecasting.walk_forward_backtest(
            spark, awkward_data, output_dir, SMALL_EXPERIMENT
        ).collect()
    )
    assert [fold1[:4], fold2[:4]] == [
        row[:4]
        for row in sorted(run_duckdb_query(awkward_data, BASELINE_BACKTEST).fetchall())[
            :2
        ]
    ]
    assert (
        fold1.mean_rmse
        == fold2.mean_rmse
        == pytest.approx((fold1.rmse + fold2.rmse) / 2)
    )
    assert read_published(spark, output_dir, "backtests", "default").count() == 2

    rows = forecasting.holdout_predictions(
        spark, awkward_data, SMALL_EXPERIMENT
    ).collect()
    mean = query_panel_scalar(
        awkward_data,
        "SELECT exp(avg(y)) - 1 FROM panel WHERE period BETWEEN '201401' AND '201505'",
    )
    assert fold1.rmse == pytest.approx(
        math.sqrt(fmean((row.predicted - row.actual) ** 2 for row in rows))
    )
    assert fold1.constant_rmse == pytest.approx(
        math.sqrt(fmean((mean - row.actual) ** 2 for row in rows))
    )


def test_full_grid_scores_every_key(spark, awkward_data):
    n_keys = query_panel_scalar(awkward_data, "SELECT count(*) FROM forecast_keys")
    scores = forecasting.full_grid_backtest(
        spark, awkward_data, experiment=SMALL_EXPERIMENT
    )
    assert_rows(
        scores.select("train_rows", "holdout_rows"),
        [(17 * n_keys, n_keys), (18 * n_keys, n_keys)],
    )

    last_sale = "max(period) FILTER (y > 0)"
    history_sql = f"SELECT id, if({last_sale} = '201510', 'recent', if({last_sale} < '201510', 'lapsed', 'never'))"
    forecast = forecasting.full_grid_forecast(
        spark, awkward_data, experiment=SMALL_EXPERIMENT
    ).drop("item_cnt_month")
    assert_rows(
        forecast,
        run_duckdb_query(
            awkward_data, f"WITH {PANEL} {history_sql} FROM panel GROUP BY id"
        ).fetchall(),
    )


def test_importances_sum_to_one_per_fold(spark, small_data):
    experiment = replace(SMALL_EXPERIMENT, importance_sample=100)
    importances = forecasting.permutation_importance(
        spark, small_data, experiment=experiment
    )
    by_fold = importances.groupBy("holdout", "n_scored").agg(
        count_distinct("feature"), F.sum("importance")
    )
    assert_rows(
        by_fold,
        [(fold, 100, count_default_features(small_data), 1.0) for fold in (1, 2)],
    )
    assert_rows(
        importances.where(col("feature").isin("Year", "Month")).select("score_drop"),
        [(0.0,)] * 4,
    )


def test_every_key_has_clipped_forecast(spark, any_data, output_dir):
    forecast = forecasting.final_forecast(
        spark, any_data, output_dir, SMALL_EXPERIMENT
    ).collect()
    assert_rows(
        [(row.id,) for row in forecast],
        run_duckdb_query(any_data, "SELECT id FROM forecast_keys").fetchall(),
    )
    assert all(0 <= row.item_cnt_month <= 20 for row in forecast)
    header, *records = read_csv_records(spark, f"{output_dir}/forecasts/default.csv")
    assert header == ["ID", "item_cnt_month"] and len(records) == len(forecast)


def make_data_with_runs(make_data, *params: str, **tables: list) -> str:
    return make_data(
        **generate_edge_case_tables()
        | {"run_ledger": make_ledger_rows(*params)}
        | tables
    )


def test_replay_fits_each_model_once_and_resumes_only_on_same_data(
    spark, make_data, output_dir, monkeypatch
):
    fit_calls, original_fit = [], forecaster._fit
    monkeypatch.setattr(
        forecaster,
        "_fit",
        lambda *args: fit_calls.append(args[-1]) or original_fit(*args),
    )
    monkeypatch.setattr(replay, "TRIALS_AT_ONCE", 2)
    params = [
        "{'folds': 1}",
        "{'folds': 1}",
        "{'folds': 2}",
        "{'folds': 1, 'seed': 12345678901}",
    ]
    data_dir = make_data_with_runs(make_data, *params)
    with stop_at_call(StoredTable, "upsert", after=True), pytest.raises(SimulatedCrash):
        replay.replay_recorded_runs(spark, data_dir, output_dir, SMALL_EXPERIMENT)
    runs = sorted(
        replay.replay_recorded_runs(
            spark, data_dir, output_dir, SMALL_EXPERIMENT
        ).collect()
    )
    assert [experiment.seed for experiment in fit_calls] == [123, 123, 12345678901]
    assert runs[0].replayed_score == runs[1].replayed_score != runs[2].replayed_score

    subset_dir = make_data_with_runs(
        make_data,
        params[0],
        daily_sales=generate_edge_case_tables()["daily_sales"][::2],
    )
    rerun = replay.replay_recorded_runs(
        spark, subset_dir, output_dir, SMALL_EXPERIMENT
    ).first()
    assert rerun.replayed_score != runs[0].replayed_score


def test_replay_uses_recorded_column_roles_and_reports_skip_reasons(spark, make_data):
    ignored_cols = ["ID", "period", "item_price", "Year"]
    column_roles = str(
        {
            "mkey_cols": ["shop_id"],
            "ignorecols": ignored_cols,
            "categoricalcols": ["Month"],
        }
    )
    expected_statuses = {
        column_roles: "replayed",
        "{'folds': 1": "unreadable_settings",
        "{'laglist': [0]}": "invalid_settings",
        "{'ignorecols': ['colour']}": "invalid_settings",
        "{'folds': 6}": "reaches_forecast_month",
        "{'trainstart': '200001', 'holdstart': '200002'}": "no_rows_in_folds",
    }
    data_dir = make_data_with_runs(make_data, *expected_statuses)
    runs = sorted(
        replay.replay_recorded_runs(
            spark, data_dir, experiment=SINGLE_FOLD_EXPERIMENT
        ).collect()
    )
    assert [run.status for run in runs] == list(expected_statuses.values())
    features = FeatureSet(
        ignored=("id", "period", "log_price", "year"), categorical=("month",)
    )
    per_shop_experiment = replace(
        SINGLE_FOLD_EXPERIMENT, series=Series(("shop_id",)), features=features
    )
    backtest = forecasting.walk_forward_backtest(
        spark, data_dir, experiment=per_shop_experiment
    )
    assert runs[0].replayed_score == round(backtest.first().rmse, 4)


def test_replayed_score_matches_backtest_with_recorded_settings(spark, awkward_data):
    (run,) = replay.replay_best_runs(
        spark, awkward_data, experiment=SINGLE_FOLD_EXPERIMENT
    ).collect()
    assert (run.folds, run.lags) == (2, "3,1")
    recorded_experiment = replace(SMALL_EXPERIMENT, features=FeatureSet(lags=(1, 3)))
    backtest = forecasting.walk_forward_backtest(
        spark, awkward_data, experiment=recorded_experiment
    )
    assert run.replayed_score == round(backtest.first().mean_rmse, 4)
    assert run.change == pytest.approx(run.replayed_score - run.recorded_score)


def test_replay_skips_runs_with_missing_or_invalid_settings(spark, make_data):
    malformed = [
        "{'trainstart': 201413}",
        "{'folds': 2.5}",
        "{'laglist': None}",
        "{'folds': 1, 'mkey_cols': 7}",
    ]
    data_dir = make_data_with_runs(
        make_data, "{}", "{'Model': 'trees', 'seed': None}", *malformed, "{'folds': 1}"
    )
    with stop_at_call(forecaster, "_fit"):
        runs = replay.replay_recorded_runs(spark, data_dir, exp_ids=range(6)).select(
            "exp_id", "status", "replayed_score"
        )
    assert_rows(
        runs,
        [
            (exp_id, "no_settings" if exp_id < 2 else "invalid_settings", None)
            for exp_id in range(6)
        ],
    )


def test_replay_uses_recorded_hyperparameters_and_reports_defaults(
    spark, make_data, output_dir
):
    depth_limited = "Booster(learning_rate=0.5,\n max_depth=2, max_leaf_nodes=None, min_samples_leaf=1, n_estimators=2)"
    leaf_limited = (
        "Booster(max_depth=-1, min_child_samples=5, n_estimators=1, num_leaves=7)"
    )
    params = (
        f"{{'Model': {model}, 'folds': 1, 'Lags': [1]}}"
        for model in (depth_limited, leaf_limited)
    )
    data_dir = make_data_with_runs(make_data, "{}", *params)
    dir_args = ["--data-dir", data_dir, "--output-dir", output_dir]
    cli.main(
        [
            "job",
            "replay_recorded_runs",
            *dir_args,
            "--exp-ids",
            "1-2,9",
            "--text",
            "none",
        ]
    )
    runs = (
        read_published(spark, output_dir, "results", "replay_recorded_runs")
        .orderBy("exp_id")
        .collect()
    )
    assert [run.learner for run in runs] == [
        repr(BoostedTrees(2, 0.5, 2, 1)),
        repr(BoostedTrees(1, 0.1, 3, 5)),
    ]
    assert runs[0].defaults_used.startswith(
        "train_start,hold_start,holdout_months,holdout_shift,rolling_windows,"
    )
