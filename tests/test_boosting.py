"""Tests for gradient boosting on packed row blocks, compared against Spark ML's GBTRegressor."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, posexplode

from shelfcast import BoostedTrees, Experiment, FeatureSet
from shelfcast.models import boosting, histograms
from shelfcast.models import forecaster as fitting
from shelfcast.models.encoding import ENCODED, PART, PARTS, InputEncoding
from shelfcast.models.forecaster import fit_forecaster
from shelfcast.models.storage import StoredForecaster, save_forecaster
from shelfcast.operators.features import FeatureTable
from shelfcast.operators.frames import create_literal_df
from shelfcast.settings import Fold
from tests.support import assert_rows, get_executed_plan, stop_at_call

FOLD = Fold(1, "201401", "201403", "201404")
SMALL_EXPERIMENT = Experiment(learner=BoostedTrees(trees=3, max_depth=3))


@pytest.fixture(scope="module")
def features(spark):
    """Build a table with duplicates, null and unseen shops, and more distinct rows than the split-point sample size."""
    rng, rows = np.random.default_rng(2), []
    for row_id in range(20_000):
        period = "201403" if row_id % 20 == 0 else f"20140{row_id % 2 + 1}"
        shop, lag, price = (
            int(rng.integers(32 if period == "201403" else 30)),
            int(rng.poisson(1)),
            rng.normal(),
        )
        y = (
            0.3 * lag
            + np.sin(2 * price)
            + (shop % 7 == 3)
            + 2 * (shop == 4)
            + 0.1 * rng.random()
        )
        rows += [(row_id, period, shop or None, lag, price, float(y))] * (
            1 + (row_id % 9 == 0)
        )
    series = create_literal_df(
        spark,
        rows,
        "id bigint, period string, shop_id bigint, lag int, price double, y double",
    )
    shops = create_literal_df(
        spark, [(shop, shop % 3) for shop in range(2, 32)], "shop_id bigint, mall int"
    )
    return FeatureTable(series, [shops], FeatureSet())


@pytest.mark.parametrize("kind", ["level_means", "nominal", "one_hot"])
def test_packed_model_matches_spark_ml_after_save_and_load(
    spark, features, output_dir, monkeypatch, kind
):
    monkeypatch.setattr(fitting, "TASK_CELLS", 60_000)
    experiment = replace(SMALL_EXPERIMENT, encoding=kind)
    holdout = features.holdout(FOLD)
    expected = fit_forecaster(features, FOLD, experiment).predict(holdout).collect()
    monkeypatch.setattr(fitting, "LIGHT_FIT_CELLS", 0)
    with stop_at_call(GBTRegressor, "fit"):
        save_forecaster(
            fit_forecaster(features, FOLD, experiment), experiment, output_dir, "packed"
        )
    predicted = (
        StoredForecaster(spark, output_dir, "packed")
        .load(features.name_tables)
        .predict(holdout)
    )
    assert_rows(predicted, expected)
    assert "_hot" not in get_executed_plan(predicted)


def test_model_is_independent_of_task_block_and_pass_sizes(features, monkeypatch):
    monkeypatch.setattr(fitting, "LIGHT_FIT_CELLS", 0)
    baseline_model = fit_forecaster(features, FOLD, SMALL_EXPERIMENT).model
    for name, value in {
        "MAX_TASK_ROWS": 4000,
        "BLOCK_ROWS": 1000,
        "CHECKPOINT_TREES": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    monkeypatch.setattr(histograms, "MAX_PASS_SLOTS", 1)
    partitioned_model = fit_forecaster(features, FOLD, SMALL_EXPERIMENT).model
    assert partitioned_model.getOrDefault("forest") == baseline_model.getOrDefault(
        "forest"
    )


def test_small_table_fit_runs_fewer_spark_jobs_than_trees(spark, features):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "hundred trees")
    try:
        fit_forecaster(features, FOLD, Experiment(encoding="one_hot"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("hundred trees"))
        < BoostedTrees.trees
    )


def test_incremental_histogram_matches_recomputation_and_skips_largest_leaf(
    monkeypatch,
):
    rng = np.random.default_rng(5)
    bins = [histograms.Bins(histograms.ORDERED, [0.5, 1.5, 2.5])] * 3
    row_bins = rng.integers(4, size=900)
    name_ids = rng.integers(7, size=900)
    term_bins = rng.integers(4, size=(7, 2))
    weights = rng.integers(1, 4, size=900)
    residuals = rng.integers(-99, 99, size=900).astype(float)
    block = histograms.pack(
        bins,
        [(row_bins, np.arange(4)[:, None]), (name_ids, term_bins)],
        weights,
        residuals,
    )
    scan_sizes = []
    by_code = histograms.Block._by_code
    monkeypatch.setattr(
        histograms.Block,
        "_by_code",
        lambda *args: scan_sizes.append(len(args[1])) or by_code(*args),
    )
    (actual,) = block.less(histograms.Tree({1: (0, 3)}, {2: 5.0, 3: -7.0})).histograms(
        {}, [1]
    )
    sums = residuals - weights * np.where(row_bins >= 3, -7, 5) + 1j * weights
    expected = [
        sums[column == value].sum()
        for column in (row_bins, *term_bins[name_ids].T)
        for value in (1, 2, 3)
    ]
    assert actual.tolist() == [*expected, sums.sum()] and scan_sizes == [
        (row_bins >= 3).sum()
    ]


@pytest.mark.parametrize("kind", ["level_means", "nominal", "one_hot"])
def test_value_weights_match_row_level_aggregation(features, kind):
    examples = (
        features.examples(FOLD)
        .filter("price > 1.5")
        .withColumn(PART, col("lag") % PARTS)
    )
    encoding = InputEncoding.fit(features, examples, ["shop_id", "mall"], kind, 1.0)
    exploded = encoding.transform(examples, features.name_tables).select(
        posexplode(ENCODED), "weight"
    )
    assert_rows(
        encoding.value_weights(examples, features.name_tables),
        exploded.groupBy(1, 2).sum("weight").collect(),
    )


def test_high_cardinality_split_uses_one_bit_per_level():
    levels = np.arange(1, 4001)
    bins = [histograms.Bins(histograms.NOMINAL, list(range(4000)))]
    block = histograms.pack(
        bins,
        [(levels, np.arange(4001)[:, None])],
        np.ones(4000, int),
        8.0 * (levels % 2),
    )
    (tree,) = histograms.Booster(bins, 1, 0.1, 1, 1).fit(
        block, histograms.Block.histograms, histograms.Block.less
    )
    assert (
        tree.predict(lambda _: levels).tolist() == (8 * (levels % 2)).tolist()
        and len(repr(tree)) < 1100
    )
