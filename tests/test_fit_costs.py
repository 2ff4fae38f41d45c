"""Tests that fitting and scoring optimizations avoid work without changing models or predictions."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, when

from shelfcast import BoostedTrees, Experiment, FeatureSet
from shelfcast.models import binning, boosting, encoding, histograms
from shelfcast.models import forecaster as fitting
from shelfcast.operators.features import FeatureTable
from shelfcast.operators.profiling import (
    count_missing_values,
    count_missing_values_after_join,
)
from shelfcast.settings import Fold, FoldPlan
from tests.support import assert_rows, get_executed_plan, make_sale, stop_at_call

FOLD = Fold(1, "201401", "201404", "201405")
SMALL_EXPERIMENT = Experiment(learner=BoostedTrees(trees=3, max_depth=3))
STUMP_EXPERIMENT = Experiment(
    folds=FoldPlan(count=1),
    features=FeatureSet((1,), text="none"),
    learner=BoostedTrees(1, 0.1, 1, 1),
)


@pytest.fixture(scope="module")
def features(spark):
    """Shop 9 is rare, shop 8 appears only in the last month, shop 1 has no lookup row, and some shop IDs are null."""
    series = spark.range(1200, numPartitions=2).selectExpr(
        "id",
        "string(201401 + id % 4) AS period",
        "CASE WHEN id < 8 THEN 9 WHEN id % 44 = 3 THEN 8 ELSE nullif(id % 7, 0) END AS shop_id",
        "nullif(id % 11, 0) AS lag",
        "id % 7 % 3 + sqrt(id % 11) + sin(id) AS y",
    )
    return FeatureTable(
        series,
        [
            spark.range(2, 10, numPartitions=1).selectExpr(
                "id AS shop_id", "id % 3 AS mall"
            )
        ],
    )


def test_drops_rare_indicators_without_extra_scan(features):
    with stop_at_call(encoding.InputEncoding, "value_weights"):
        fitted = fitting.fit_forecaster(
            features, FOLD, replace(SMALL_EXPERIMENT, encoding="one_hot")
        )
    (rare_index,) = (
        fitted.encoding.levels.filter("level = xxhash64(9L)")
        .selectExpr("int(numbers[0])")
        .first()
    )
    assert fitted.model.stages[0].getIndices() == [
        slot for slot in range(9) if slot != 2 + rare_index
    ]


@pytest.mark.parametrize("kind", ["level_means", "nominal", "one_hot"])
def test_in_task_level_lookup_and_join_produce_same_trees(features, monkeypatch, kind):
    packed_dfs = []
    original_pack = boosting.packed_blocks
    monkeypatch.setattr(
        boosting,
        "packed_blocks",
        lambda *args: packed_dfs.append(original_pack(*args)) or packed_dfs[-1],
    )
    monkeypatch.setattr(fitting, "LIGHT_FIT_CELLS", 0)
    monkeypatch.setattr(encoding, "FEW_LEVELS", 0)
    lookup_model = fitting.fit_forecaster(
        features, FOLD, replace(SMALL_EXPERIMENT, encoding=kind)
    ).model
    assert "_numbers" not in get_executed_plan(packed_dfs[0])
    monkeypatch.setattr(encoding, "TASK_LEVELS", 0)
    join_model = fitting.fit_forecaster(
        features, FOLD, replace(SMALL_EXPERIMENT, encoding=kind)
    ).model
    assert "_numbers" in get_executed_plan(packed_dfs[1]) and lookup_model.getOrDefault(
        "forest"
    ) == join_model.getOrDefault("forest")


@pytest.mark.parametrize("task_levels", [0, 100])
def test_scoring_does_not_build_full_feature_array(features, monkeypatch, task_levels):
    monkeypatch.setattr(fitting, "LIGHT_FIT_CELLS", 0)
    monkeypatch.setattr(encoding, "TASK_LEVELS", task_levels)
    fitted = fitting.fit_forecaster(
        features,
        FOLD,
        replace(SMALL_EXPERIMENT, encoding="one_hot", all_categorical=True),
    )
    holdout = features.holdout(FOLD)
    expected = (
        fitted.score(fitted.encode(holdout))
        .select("id", fitted.encoding.count_unseen(), "prediction")
        .collect()
    )
    with stop_at_call(encoding.InputEncoding, "transform"):
        assert_rows(
            fitted.with_prediction(fitted.with_unseen(holdout)).select(
                "id", "n_unseen", "prediction"
            ),
            expected,
        )
    assert {n_unseen for _, n_unseen, _ in expected} == {0, 1, 2, 3}


def test_levels_are_counted_in_one_pass_without_leakage_across_folds(features):
    folds = [
        FOLD,
        replace(FOLD, train_start="201402"),
        replace(FOLD, holdout_start="201403"),
    ]
    with patch.object(
        encoding, "_long_form", wraps=encoding._long_form
    ) as long_form_spy:
        forecasters = fitting.fit_forecasters(features, folds, STUMP_EXPERIMENT)
    assert long_form_spy.call_count == 1
    for fold, fitted in zip(folds, forecasters):
        standalone = fitting.fit_forecaster(features, fold, STUMP_EXPERIMENT)
        assert sorted(fitted.encoding.levels.collect()) == sorted(
            standalone.encoding.levels.collect()
        )


def test_binning_column_count_does_not_grow_with_feature_count(spark):
    input_cols = [f"input{i}" for i in range(12)]
    df = spark.range(9).selectExpr(
        "1D AS y", *(f"(id + {i}) % 3 AS {name}" for i, name in enumerate(input_cols))
    )
    examples = df.selectExpr("*", "1L AS weight", "0 AS part")
    fitted = encoding.InputEncoding.fit(
        FeatureTable(df), examples, [], "level_means", 1.0
    )
    bins = [histograms.Bins(histograms.ORDERED, [1.5])] * 12
    joined, columns, reader = binning.prepare_binning_columns(df, fitted, [], bins)
    actual = reader.read(
        [
            column.combine_chunks()
            for column in joined.select(*columns).toArrow().columns
        ]
    )
    assert [codes.tolist() for codes in actual] == [
        [(row + i) % 3 // 2 for row in range(9)] for i in range(12)
    ]
    assert len(columns) == 2


@pytest.fixture
def few_sales(make_data):
    days = ("1.2.2013", "1.3.2014", "1.4.2014", "1.5.2015", "1.6.2015")
    sales = [
        make_sale(day, 1, item, float(item + i))
        for item in (1, 2)
        for i, day in enumerate(days)
    ]
    return make_data(daily_sales=sales, forecast_keys=[(0, 1, 1), (1, 1, 2)])


def test_single_fold_table_deduplicates_examples_and_preserves_holdout_rows(
    spark, features
):
    duplicates = features.series.filter("id < 40").withColumn(
        "y", when(col("id") < 20, col("y"))
    )
    full_table = replace(features, series=features.series.union(duplicates))
    reduced_table = full_table.reduced_to(FOLD)
    assert_rows(
        reduced_table.examples(FOLD), examples := full_table.examples(FOLD).collect()
    )
    assert_rows(reduced_table.holdout(FOLD), full_table.holdout(FOLD).collect())
    n_stored = spark.read.parquet(*reduced_table.series.inputFiles()).count()
    assert n_stored == len(examples) + full_table.holdout(FOLD).distinct().count() < 600


@pytest.mark.parametrize("kept", ["true", "false"])
def test_missing_value_counts_from_lookup_tables_match_wide_table(features, kept):
    name_tables = [
        features.name_tables[0].selectExpr(
            "*", "if(shop_id = 3, double('NaN'), nullif(mall, 1)) AS share"
        )
    ]
    table = FeatureTable(features.series.filter(kept), name_tables)
    assert_rows(
        count_missing_values_after_join(table.series, name_tables),
        count_missing_values(table.wide()).collect(),
    )
