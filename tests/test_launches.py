"""Tests for sparse vectors over a distributed index, and for new-item demand against a closed-form solution."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from shelfcast.models import ridge
from shelfcast.models.ridge import fit_ridge
from shelfcast.operators import terms
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.vectors import InputIndex
from shelfcast.plans.item_terms_sql import ITEM_BAG_OF_WORDS
from shelfcast.plans.launches import new_item_demand
from shelfcast.sources.inputs_sql import SALES
from tests.support import assert_rows, get_executed_plan, run_duckdb_query, make_sale

LAUNCHES_SQL = f"""WITH {SALES},
totals AS (SELECT item_id, period, sum(item_cnt_day) AS units FROM monthly WHERE period < '201511' GROUP BY ALL)
SELECT item_id, item_category_id, period, if(period >= '201401', ln(1 + greatest(units, 0)), NULL)
FROM item_catalog LEFT JOIN (FROM totals QUALIFY period = min(period) OVER (PARTITION BY item_id)) USING (item_id)
ORDER BY item_id"""


def test_predictions_match_normal_equation_solution(spark, any_data):
    items, entries = (
        run_duckdb_query(any_data, LAUNCHES_SQL).fetchall(),
        run_duckdb_query(any_data, ITEM_BAG_OF_WORDS).fetchall(),
    )
    entries += [
        (item, category, 1) for item, category, *_ in items if category is not None
    ]
    row_index = {item[0]: i for i, item in enumerate(items)}
    column_index = {name: i for i, name in enumerate({entry[1] for entry in entries})}
    x = np.zeros((len(items), len(column_index)))
    for item, name, value in entries:
        x[row_index[item], column_index[name]] = value

    result_df = new_item_demand(spark, any_data)
    actual = sorted(result_df.collect())
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "int",
        "double",
        "double",
    ]
    expected = [
        (item, first_period, len(row), len(row.nonzero()[0]), y)
        for (item, _, first_period, y), row in zip(items, x)
    ]
    assert_rows([row[:-1] for row in actual], expected)
    if train_idx := [i for i, item in enumerate(items) if item[3] is not None]:
        centred = x - x[train_idx].mean(axis=0)
        y = np.array([items[i][3] for i in train_idx])
        weights = np.linalg.solve(
            centred[train_idx].T @ centred[train_idx] + 10 * np.eye(x.shape[1]),
            centred[train_idx].T @ y,
        )
        assert [row.predicted_y for row in actual] == pytest.approx(
            centred @ weights + y.mean(), abs=1e-5
        )


@pytest.mark.parametrize(("day", "y"), [("1.12.2013", None), ("1.1.2014", math.log(4))])
def test_new_item_demand_with_zero_or_one_training_launch(spark, make_data, day, y):
    sales = [
        make_sale(day, 1, 1, 5),
        make_sale(day, 2, 1, -2),
        make_sale("1.3.2014", 1, 1, 9),
        make_sale("1.11.2015", 1, 2, 9),
    ]
    data = make_data(
        daily_sales=sales, item_catalog=[(1, None, None), (2, "rare", None)]
    )
    assert_rows(
        new_item_demand(spark, data).drop("first_period"),
        [(1, 0, 0, y, y), (2, 0, 0, None, y)],
    )


def test_vectorize_preserves_exact_values_and_skips_unseen_features(spark):
    schema = "key int, name string, value double"
    index = InputIndex.fit(
        create_literal_df(spark, [(0, name, 1.0) for name in (*"caba", None)], schema),
        ["name"],
    )
    entries_df = create_literal_df(
        spark,
        [(1, "c", 0.1 + 0.2), (1, "a", -1e-300), (1, "b", 0.0), (2, "new", 1.0)],
        schema,
    )
    actual = (
        index.vectorize(
            create_literal_df(spark, [(1,), (2,)], "key int"), entries_df, "key"
        )
        .orderBy("key")
        .collect()
    )
    assert [(list(row.features), row.n_active) for row in actual] == [
        ([-1e-300, 0, 0.1 + 0.2], 2),
        ([0, 0, 0], 0),
    ]


def test_large_vocabulary_is_vectorized_without_a_column_per_term(spark):
    # Each document has ten unique terms. Even-numbered documents also share one term that fully determines the target.
    unique_terms_df = spark.range(100_000).selectExpr(
        "id div 10 AS doc_id", "'term' || id AS term", "1 AS value"
    )
    entries_df = unique_terms_df.union(
        spark.range(0, 10_000, 2).selectExpr("id", "'telling'", "1")
    )
    docs_df = spark.range(10_000).select(
        col("id").alias("doc_id"), (1.0 - col("id") % 2).alias("y")
    )
    with pytest.raises(ValueError, match="InputIndex"):
        terms.build_term_matrix(docs_df, entries_df, "")

    index = InputIndex.fit(entries_df, ["term"])
    vectors_df = index.vectorize(docs_df, entries_df, "doc_id")
    assert (
        index.width == 100_001
        and len(vectors_df.schema.json()) < 2000
        and "Python" not in get_executed_plan(vectors_df)
    )
    model = fit_ridge(vectors_df, penalty=10.0)
    assert model.coefficients[0] == pytest.approx(1250 / 1260, abs=1e-5)


@pytest.mark.parametrize("task_entries", [150, 10**6], ids=["spread", "one_block"])
def test_ridge_weight_table_matches_closed_form_regardless_of_partitioning(
    spark, monkeypatch, task_entries
):
    monkeypatch.setattr(ridge, "TASK_ENTRIES", task_entries)
    monkeypatch.setattr(ridge, "CHECKPOINT_PASSES", 3)
    rng = np.random.default_rng(4)
    x = rng.poisson([0.2, 1, 0, 3, 0.5], (80, 5)).astype(float)
    y = rng.normal(2, 1, 80)
    sparse_vectors = [
        Vectors.sparse(5, {i: value for i, value in enumerate(row) if value})
        for row in x[:60]
    ]
    train_df = spark.createDataFrame(
        zip([*sparse_vectors, *map(Vectors.dense, x[60:])], y.tolist()),
        ["features", "y"],
    )
    model = fit_ridge(train_df, 10.0)
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + 10 * np.eye(5), centred.T @ y)
    assert dict(model.weights.collect()) == pytest.approx(
        dict(enumerate(weights)), abs=1e-8
    )
    predictions = dict(model.transform(train_df).select("y", "prediction").collect())
    assert [predictions[target] for target in y] == pytest.approx(
        centred @ weights + y.mean(), abs=1e-8
    )
