"""Tests for encodings, learners and feature importance on synthetic data with a known signal."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql.functions import col, when

from shelfcast import BoostedTrees, Experiment, FeatureSet
from shelfcast.models import encoding
from shelfcast.models import forecaster as fitting
from shelfcast.models.backtest import fit_folds, build_prediction_table, score_folds
from shelfcast.models.encoding import (
    ENCODED,
    FEW_LEVELS,
    PRIOR_ROWS,
    VECTOR,
    InputEncoding,
)
from shelfcast.models.forecaster import fit_forecaster
from shelfcast.models.importance import compute_permutation_importance
from shelfcast.models.levels import OneHotEncoding
from shelfcast.models.storage import StoredForecaster, save_forecaster
from shelfcast.operators.features import FeatureTable
from shelfcast.operators.frames import create_literal_df
from shelfcast.settings import Fold
from tests.support import assert_rows, get_executed_plan

FOLD = Fold(1, "201401", "201403", "201404")
SMALL_EXPERIMENT = Experiment(learner=BoostedTrees(trees=4, max_depth=3))


@pytest.fixture(scope="module")
def planted(spark):
    """Build features where `y` depends strongly on `signal`, weakly on `mall`, and not on `noise` or `constant`."""
    rng, rows = np.random.default_rng(1), []
    for row_id in range(1500):
        signal, noise, shop_id = (
            int(rng.integers(4)),
            rng.random(),
            int(rng.integers(30)),
        )
        y = 0.6 * signal + 0.3 * (shop_id % 2) + 0.05 * rng.random()
        rows.append((row_id, f"20140{row_id % 3 + 1}", shop_id, signal, noise, 1.0, y))
    schema = "id bigint, period string, shop_id bigint, signal int, noise double, constant double, y double"
    shops_df = create_literal_df(
        spark,
        [(shop_id, shop_id % 2) for shop_id in range(1, 30)],
        "shop_id bigint, mall int",
    )
    return FeatureTable(
        create_literal_df(spark, rows, schema),
        [shops_df],
        FeatureSet(ignored=("id", "period", "shop_id")),
    )


def test_one_hot_indices_come_from_training_rows_only(spark):
    schema = "id int, size int, name string"
    train_df = create_literal_df(
        spark, [(0, 10, "b"), (1, 9, "a"), (2, None, "a")], schema
    )
    encoder = OneHotEncoding.fit(train_df, ["size", "name"])
    encoded_df = encoder.encode(
        create_literal_df(spark, [(0, 9, "b"), (1, 10, "z"), (2, None, None)], schema),
        ["id"],
    )
    assert encoder.width == 4
    assert_rows(encoded_df, [(0, [0, 3], 0), (1, [1], 1), (2, [], 2)])


def fit_encoding(
    spark, rows: list[tuple], dtype: str = "string", encoded_as: str = "level_means"
) -> tuple:
    train_df = create_literal_df(
        spark, rows, f"kind {dtype}, size int, y double, weight bigint, part int"
    )
    features = FeatureTable(train_df.drop("weight", "part"))
    return (
        InputEncoding.fit(features, train_df, ["kind"], encoded_as, overall_mean=1.0),
        train_df,
    )


def fit_and_score(features: FeatureTable, experiment: Experiment) -> tuple:
    forecasters = fit_folds(features, [FOLD], experiment)
    return (
        forecasters[FOLD],
        score_folds(
            build_prediction_table(features, forecasters, experiment), forecasters
        )[0],
    )


@pytest.mark.parametrize("inline_levels", [0, 256], ids=["joined", "inline"])
def test_target_encoding_smooths_means_and_maps_unseen_levels_to_global_mean(
    spark, monkeypatch, inline_levels
):
    monkeypatch.setattr(encoding, "FEW_LEVELS", inline_levels)
    encoder, _ = fit_encoding(
        spark, [("a", 0, 3.0, 9 * PRIOR_ROWS, 0), (None, 0, 0.0, 7 * PRIOR_ROWS, 1)]
    )
    df = create_literal_df(
        spark, [("a", 5), (None, 6), ("new", None)], "kind string, size int"
    )
    assert_rows(
        [row[ENCODED] for row in encoder.transform(df).collect()],
        [(2.8, 5.0), (1 / 8, 6.0), (1.0, 0.0)],
    )


@pytest.mark.parametrize("n_levels", [FEW_LEVELS, FEW_LEVELS + 1])
def test_rare_levels_are_target_encoded_out_of_fold_at_any_cardinality(spark, n_levels):
    train_rows = [
        (level, 0, y, 5, part)
        for level in range(n_levels)
        for part, y in enumerate((6.0, 11.0))
    ]
    encoder, train_df = fit_encoding(spark, train_rows, "int")
    assert_rows(
        encoder.transform(train_df).select("y", col(ENCODED)[0]).distinct(),
        [(6.0, 3.0), (11.0, 2.0)],
    )
    assert_rows(
        encoder.transform(train_df.drop("part")).select(col(ENCODED)[0]).distinct(),
        [(3.5,)],
    )


def test_model_learns_signal_from_rare_levels(spark):
    rows = [
        (i, f"20140{i // 400 % 3 + 1}", i % 400, i // 400, float(i % 400 % 7 < 3))
        for i in range(400 * 15)
    ]
    series_df = create_literal_df(
        spark, rows, "id bigint, period string, shop_id bigint, noise int, y double"
    )
    _, score = fit_and_score(FeatureTable(series_df), SMALL_EXPERIMENT)
    assert score.rmse < 0.01 * score.constant_rmse


def test_categorical_split_separates_many_levels_at_one_node(
    spark, output_dir, monkeypatch
):
    levels = [None, *range(1, 600)]
    rows = [("201401", level, 7, float(i % 7 < 3)) for i, level in enumerate(levels)]
    features = FeatureTable(
        create_literal_df(
            spark, rows, "period string, shop_id int, month int, y double"
        )
    )
    experiment = Experiment(
        learner=BoostedTrees(trees=1, max_depth=1), encoding="nominal"
    )
    save_forecaster(
        fit_forecaster(features, FOLD, experiment), experiment, output_dir, "stump"
    )
    stump = StoredForecaster(spark, output_dir, "stump").load()
    assert (stump.encoding.width, stump.encoding.arities) == (2, {"shop_id": 600})

    # An unseen shop_id is treated as the null level, whose target is 1.
    unseen_df = create_literal_df(
        spark, [("201403", 999, 8, 1.0)], features.series.schema
    )
    predictions_df = stump.predict(features.series.union(unseen_df))
    assert_rows(
        predictions_df.select("y", "predicted").distinct(),
        [(0.0, 0.0), (1.0, math.e - 1)],
    )
    monkeypatch.setattr(encoding, "MAX_NOMINAL_LEVELS", 599)
    with pytest.raises(ValueError, match="shop_id has too many levels"):
        fit_forecaster(features, FOLD, experiment)


def test_categorical_splits_separate_levels_with_equal_target_means(spark):
    # The shop effect flips sign with `offer` and averages out, so shops are only separable after a split on `offer`.
    combinations = [
        (month, shop, offer)
        for month in (1, 2, 3)
        for shop in range(40)
        for offer in (0, 1)
    ]
    rows = [
        (0, f"20140{month}", shop, offer, offer + (shop + offer) % 2 / 2)
        for month, shop, offer in combinations
    ]
    features = FeatureTable(
        create_literal_df(
            spark, rows, "id bigint, period string, shop_id int, offer int, y double"
        )
    )
    experiment = Experiment(learner=BoostedTrees(trees=1, max_depth=2))
    level_means_score, nominal_score = (
        fit_and_score(features, replace(experiment, encoding=kind))[1]
        for kind in ("level_means", "nominal")
    )
    assert (
        nominal_score.rmse == pytest.approx(0, abs=1e-9)
        and level_means_score.rmse > 0.1
    )


def test_one_hot_vectors_have_an_indicator_for_each_training_value(spark):
    train_rows = [("a", 0, 1.0, 99, 0), ("b", 0, 1.0, 1, 1), (None, 0, 1.0, 9, 2)]
    encoder, _ = fit_encoding(spark, train_rows, encoded_as="one_hot")
    df = create_literal_df(
        spark, [("a", 5), ("b", 6), ("new", 7), (None, 8)], "kind string, size int"
    )
    vectors = (
        encoder.with_vector(encoder.transform(df))
        .orderBy("size")
        .select(VECTOR, encoder.count_unseen())
        .collect()
    )
    assert encoder.width == 3 and [
        (vector[0], n_unseen) for vector, n_unseen in vectors
    ] == [(5, 0), (6, 0), (7, 1), (8, 1)]
    indicators = [list(vector)[1:] for vector, _ in vectors]
    assert sorted(indicators[:2]) == [[0, 1], [1, 0]] and indicators[2:] == [[0, 0]] * 2


def test_pruning_indicators_below_min_leaf_size_preserves_predictions(
    spark, monkeypatch
):
    rows = [
        ("201401", size, size**2 / 100) for size in range(17, 24) for _ in range(size)
    ]
    features = FeatureTable(
        create_literal_df(spark, rows, "period string, shop_id int, y double")
    )
    experiment = replace(SMALL_EXPERIMENT, encoding="one_hot")
    shops_df = features.series.distinct()
    possible_splits = fitting._possible_splits
    pruned_predictions = (
        fit_forecaster(features, FOLD, experiment).predict(shops_df).collect()
    )
    monkeypatch.setattr(
        fitting,
        "_possible_splits",
        lambda vectors_df, encoder, _: possible_splits(vectors_df, encoder, 0),
    )
    assert_rows(
        fit_forecaster(features, FOLD, experiment).predict(shops_df), pruned_predictions
    )
    assert len({row.predicted for row in pruned_predictions}) == 5


def test_saved_model_preserves_predictions_and_rejects_missing_features(
    spark, planted, output_dir
):
    scaler = StandardScaler(inputCol=VECTOR, outputCol="scaled")
    stages = [scaler, LinearRegression(featuresCol="scaled", regParam=1e-6)]
    experiment = Experiment(learner=Pipeline(stages=stages), encoding="one_hot")
    features = replace(
        planted, settings=replace(planted.settings, categorical=("signal", "mall"))
    )
    forecaster, score = fit_and_score(features, experiment)
    assert score.rmse < 0.1 * score.constant_rmse

    save_forecaster(forecaster, experiment, output_dir, "staged")
    saved_model = StoredForecaster(spark, output_dir, "staged")
    holdout_df = planted.holdout(FOLD)
    assert_rows(
        saved_model.load(planted.name_tables).predict(holdout_df),
        forecaster.predict(holdout_df).collect(),
    )
    with pytest.raises(ValueError, match="'noise', 'mall'"):
        saved_model.load().predict(holdout_df.drop("noise"))


@pytest.mark.parametrize(
    "experiment",
    [
        SMALL_EXPERIMENT,
        replace(SMALL_EXPERIMENT, all_categorical=True),
        replace(SMALL_EXPERIMENT, encoding="nominal"),
        None,
    ],
    ids=["trees", "all_categorical", "nominal", "own_regressor"],
)
def test_model_and_permutation_importance_recover_known_signal(planted, experiment):
    if experiment and experiment.encoding == "nominal":
        planted = replace(
            planted,
            settings=replace(
                planted.settings, categorical=("signal", "mall", "constant")
            ),
        )
    forecaster, score = fit_and_score(
        planted, experiment or Experiment(learner=LinearRegression(regParam=1e-6))
    )
    assert (score.train_rows, score.holdout_rows) == (1000, 500)
    assert score.rmse < 0.1 * score.constant_rmse

    importances = compute_permutation_importance(
        forecaster, planted.holdout(FOLD), sample_size=400, seed=1
    ).collect()
    assert {row.n_scored for row in importances} == {400}
    score_drops = {row.input: row.score_drop for row in importances}
    # Permuting a feature lowers the score by twice the fraction of variance it explains.
    assert score_drops == {
        "signal": pytest.approx(2 * 0.95, rel=0.15),
        "mall": pytest.approx(2 * 0.048, rel=0.2),
        "noise": pytest.approx(0, abs=0.001),
        "constant": 0,
    }


def test_training_ignores_future_targets_and_row_order(planted):
    modified_y = when(col("period") < FOLD.holdout_start, col("y")).otherwise(9.0)
    modified = replace(
        planted, series=planted.series.repartition(5).withColumn("y", modified_y)
    )
    original_df, modified_df = (
        fit_forecaster(features, FOLD, SMALL_EXPERIMENT).predict(planted.holdout(FOLD))
        for features in (planted, modified)
    )
    assert_rows(original_df, modified_df.collect())


@pytest.mark.parametrize("kind", ["level_means", "nominal", "one_hot"])
def test_checkpointing_truncates_training_lineage_and_preserves_predictions(
    planted, monkeypatch, kind
):
    plans, original_fit = [], GBTRegressor.fit
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda estimator, df: plans.append(get_executed_plan(df))
        or original_fit(estimator, df),
    )
    monkeypatch.setattr(fitting, "TASK_CELLS", 1500)
    features = replace(
        planted, settings=replace(planted.settings, categorical=("signal", "mall"))
    )
    experiment = replace(SMALL_EXPERIMENT, encoding=kind)
    holdout_df = planted.holdout(FOLD)
    checkpointed_predictions = (
        fit_forecaster(features, FOLD, experiment).predict(holdout_df).collect()
    )
    monkeypatch.setattr(fitting, "checkpointed", lambda df: df)
    assert_rows(
        fit_forecaster(features, FOLD, experiment).predict(holdout_df),
        checkpointed_predictions,
    )
    assert [
        [operator in plan for operator in ("Exchange", "Join", "UDF")] for plan in plans
    ] == [[False] * 3, [True] * 3]


def test_min_leaf_size_counts_rows_and_learning_rate_scales_residuals(spark):
    def fit_and_predict(group_sizes: list[int], **tree_params: float) -> list[float]:
        rows = [
            ("201401", x, y)
            for x, (y, size) in enumerate(zip((0.0, 1.0, 3.0), group_sizes))
            for _ in range(size)
        ]
        features = FeatureTable(
            create_literal_df(spark, rows, "period string, x int, y double")
        )
        forecaster = fit_forecaster(
            features, FOLD, Experiment(learner=BoostedTrees(max_depth=1, **tree_params))
        )
        return [
            math.log1p(row.predicted)
            for row in forecaster.predict(features.series.distinct())
            .orderBy("x")
            .collect()
        ]

    assert fit_and_predict([60, 20], trees=1) == pytest.approx([0, 1])
    assert fit_and_predict([57, 19], trees=1) == pytest.approx([0.25, 0.25])
    assert fit_and_predict([3, 1], trees=1) == pytest.approx([0.25, 0.25])
    assert fit_and_predict([20, 20, 20], trees=2, learning_rate=0.1) == pytest.approx(
        [0.45, 0.525, 3.025]
    )
