"""Tests for panel construction, time series features and incremental panel refresh."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from shelfcast import Calendar, Experiment, FeatureSet, FoldPlan
from shelfcast.months import add_months
from shelfcast.operators.panel import build_panel
from shelfcast.plans import features, panels, sales, splits
from shelfcast.plans.panels_sql import PANEL_MONTH_REFRESH
from shelfcast.sources.feature_store import FeatureStore
from shelfcast.sources.inputs import load_sales, load_series_features
from shelfcast.sources.panel_store import PanelStore
from shelfcast.sources.store import StoredTable, read_published
from shelfcast.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    make_sale,
    stop_at_call,
)

CALENDAR = Calendar("201506", "201511")
KEYS = [(0, 1, 10), (1, 1, 11), (2, 2, 10)]
SALES = [
    make_sale("03.07.2015", 1, 10, 2, 100),
    make_sale("20.07.2015", 1, 10, 1, 200),
    make_sale("05.09.2015", 1, 10, 25, 300),
    make_sale("09.10.2015", 1, 10, -1, 300),
    make_sale("15.10.2015", 1, 11, 4, 10),
    make_sale("01.06.2015", 3, 10, 7, 100),
]


@pytest.fixture
def data(make_data):
    return make_data(daily_sales=SALES, forecast_keys=KEYS)


def test_series_start_at_first_sale_and_end_with_forecast_placeholder(spark, data):
    panel_df = panels.monthly_panel(spark, data, calendar=CALENDAR)
    assert_rows(
        panel_df.select("id", "period", "item_cnt_day", "item_price", "is_forecast"),
        [
            (0, "201507", 3.0, 150.0, False),
            (0, "201508", 0.0, None, False),
            (0, "201509", 25.0, 300.0, False),
            (0, "201510", -1.0, 300.0, False),
            (0, "201511", 0.0, None, True),
            (1, "201510", 4.0, 10.0, False),
            (1, "201511", 0.0, None, True),
            (2, "201511", 0.0, None, True),
        ],
    )


def test_features_use_only_history_of_same_series(spark, data):
    features_df = load_series_features(
        spark,
        data,
        Experiment(CALENDAR, features=FeatureSet(lags=(1, 2), windows=(2,))),
    )
    lag_cols = "item_cnt_day_lag1", "item_cnt_day_lag2"
    log1p_3 = math.log(4)
    log1p_4 = math.log(5)
    log1p_20 = math.log(21)
    assert_rows(
        features_df.select(
            "id", "period", "y", *lag_cols, "rolling_mean_2", "months_since_sale"
        ),
        [
            (0, "201507", log1p_3, 0.0, 0.0, 0.0, 0),
            (0, "201508", 0.0, log1p_3, 0.0, 0.0, 1),
            (0, "201509", log1p_20, 0.0, log1p_3, log1p_3 / 2, 2),
            (0, "201510", 0.0, log1p_20, 0.0, log1p_20 / 2, 1),
            (0, "201511", 0.0, 0.0, log1p_20, log1p_20 / 2, 2),
            (1, "201510", log1p_4, 0.0, 0.0, 0.0, 0),
            (1, "201511", 0.0, log1p_4, 0.0, 0.0, 1),
            (2, "201511", 0.0, 0.0, 0.0, 0.0, 0),
        ],
    )


def test_features_do_not_leak_current_or_future_months(spark, data, make_data):
    experiment = Experiment(
        CALENDAR,
        FoldPlan("201506", "201508"),
        FeatureSet(windows=(1, 2), lagged_price=True),
    )
    modified_data = make_data(
        daily_sales=[*SALES, make_sale("1.8.2015", 1, 10, 9, 55)], forecast_keys=KEYS
    )
    before_df, after_df = (
        load_series_features(spark, data_dir, experiment).drop("y", "log_price")
        for data_dir in (data, modified_data)
    )
    through_august = col("period") <= "201508"
    assert_rows(
        after_df.where(through_august), before_df.where(through_august).collect()
    )
    assert not after_df.exceptAll(before_df).isEmpty()


def test_lags_bounds_and_series_keys_are_configurable(spark, data):
    assert features.sparse_lag_features(spark, data, lags=()).columns == [
        "id",
        "period",
        "y",
    ]
    scaled_df = panels.scaled_panel(
        spark, data, {"price": ("item_price", (0.0, 200.0))}
    )
    assert scaled_df.agg(F.max("price")).first()[0] == pytest.approx(math.log(201))
    item_panel_df = panels.shop_category_panel(
        spark, data, ["item_id"], [1], CALENDAR
    ).where("period <= '201507'")
    assert_rows(item_panel_df, [(10, "201506", 7.0, 0.0), (10, "201507", 3.0, 7.0)])


def test_invalid_sales_are_quarantined_or_raise_in_strict_mode(
    spark, make_data, output_dir
):
    # Synthetic invalid rows: an impossible date and a null shop_id.
    data = make_data(
        daily_sales=[
            SALES[0],
            ("31.02.2015", *SALES[0][1:]),
            (SALES[0][0], None, *SALES[0][2:]),
        ]
    )
    with pytest.raises(Exception, match="unreadable sale_date: 31.02.2015"):
        sales.clean_sales(spark, data, output_dir, strict=True)
    with pytest.raises(FileNotFoundError):
        read_published(spark, output_dir, "typed_sales")

    panels.monthly_panel(spark, data, output_dir)
    rejected_df = read_published(spark, output_dir, "quarantine", "daily_sales")
    assert_rows(rejected_df.select("reject_reason"), [("bad_date",), ("no_key",)])


def test_wide_feature_table_matches_term_lists_and_audit(
    spark, awkward_data, output_dir
):
    features_df = features.feature_table(spark, awkward_data, output_dir)
    wide_df = FeatureStore(spark, output_dir).read()
    term_cols = [
        column for column in wide_df.columns if column.startswith("shop_name_en_")
    ]
    for shop_terms, *counts in (
        features_df.join(wide_df, ["id", "period"])
        .select("shop_terms", *term_cols)
        .distinct()
        .collect()
    ):
        entries = [
            f"{term.removeprefix('shop_name_en_')}={count}"
            for term, count in zip(term_cols, counts)
            if count
        ]
        assert shop_terms == (None if None in counts else ";".join(entries))

    wide_pdf = wide_df.toPandas()
    expected = [
        (name, *wide_pdf.shape, n_missing, n_missing > 0)
        for name, n_missing in wide_pdf.isna().sum().items()
    ]
    assert_rows(features.feature_audit(spark, awkward_data), expected)


def test_time_split_separates_features_from_target(spark, data, output_dir):
    experiment = Experiment(
        CALENDAR, FoldPlan("201508", "201510"), FeatureSet(lags=(1,))
    )
    splits.time_split(spark, data, output_dir, experiment)
    features_df, target_df = splits.read_split(spark, output_dir, "train")
    assert features_df.drop("id", "period").columns == (
        [
            "shop_id",
            "item_category_id",
            "year",
            "month",
            "item_cnt_day_lag1",
            "shop_category",
            "months_since_sale",
        ]
    )
    assert_rows(target_df, [(0, "201508", 0.0), (0, "201509", math.log(21))])
    assert [
        splits.read_split(spark, output_dir, name)[0].count() for name in splits.SPLITS
    ] == [2, 2, 4, 3]
    with pytest.raises(ValueError, match="reaches the forecast month"):
        splits.time_split(
            spark, data, experiment=Experiment(folds=FoldPlan(holdout_months=6))
        )


def test_all_features_can_be_one_hot_encoded(spark, awkward_data):
    rows = splits.one_hot_holdout(
        spark, awkward_data, None, Experiment(features=FeatureSet(lags=(1,)))
    ).collect()
    (n_features,) = {len(row.hot_slots.split(",")) + row.n_unseen for row in rows}
    assert n_features > 7


@pytest.mark.parametrize("write", [2, 3, 4])
def test_refresh_recovers_from_crash_and_is_idempotent(
    spark, awkward_data, output_dir, write
):
    with stop_at_call(StoredTable, "upsert", write), pytest.raises(SimulatedCrash):
        panels.panel_month_refresh(spark, awkward_data, output_dir)
    for _ in range(2):
        refreshed_df = panels.panel_month_refresh(spark, awkward_data, output_dir)
        assert_matches_sql(refreshed_df, awkward_data, PANEL_MONTH_REFRESH)


def test_incremental_merges_match_full_rebuild(spark, awkward_data, output_dir):
    sales_df = load_sales(spark, awkward_data)
    keys_df = read_table(spark, awkward_data, "forecast_keys")
    store = PanelStore(spark, output_dir)
    calendar = Calendar("201303", "201409")
    month_steps = [0, 1, 7, 0]
    for batch_id, months in enumerate(month_steps):
        calendar = Calendar(
            calendar.history_start, add_months(calendar.forecast_period, months)
        )
        batch_df = sales_df.where(
            pmod(F.hash("sale_date"), len(month_steps)) == batch_id
        )
        store.merge(f"part {batch_id}", batch_df, keys_df, calendar)
    stored_df = store.read("part 3").drop("status")
    assert_rows(
        stored_df,
        build_panel(sales_df, keys_df, calendar).select(*stored_df.columns).collect(),
    )
    with pytest.raises(ValueError, match="already past"):
        store.merge("stale", sales_df, keys_df, Calendar("201303", "201409"))


def test_successive_refreshes_count_each_sale_exactly_once(
    spark, make_data, output_dir
):
    batches = [
        (
            "201511",
            [
                make_sale("3.9.2015", 1, 1, 2),
                make_sale("1.10.2015", 1, 1, 4),
                make_sale("5.11.2015", 1, 1, 8, 3.0),
            ],
        ),
        (
            "201511",
            [
                make_sale("5.11.2015", 1, 2, 1),
                ("4.8.2015", *make_sale("5.11.2015", 1, 1, 16)[1:]),
            ],
        ),
        ("201512", []),
        (
            "201601",
            [make_sale("20.11.2015", 1, 1, 32, 5.0), make_sale("2.12.2015", 1, 2, 64)],
        ),
    ]
    loaded_sales = []
    for period, new_sales in batches:
        loaded_sales = loaded_sales + new_sales
        calendar = Calendar(forecast_period=period)
        data = make_data(daily_sales=loaded_sales, forecast_keys=[(0, 1, 1), (1, 1, 2)])
        refreshed_df = panels.panel_month_refresh(
            spark, data, output_dir, calendar
        ).drop("status")
        rebuilt_df = panels.monthly_panel(spark, data, calendar=calendar)
        assert_rows(refreshed_df, rebuilt_df.select(*refreshed_df.columns).collect())
