"""Tests for publishing forecasts under a stable table name."""

from datetime import date
from pathlib import Path

import pytest

from shelfcast import FoldPlan
from shelfcast.models.baseline import forecast_linear_baseline
from shelfcast.operators.frames import create_literal_df
from shelfcast.plans.publishing import publish_monthly_forecasts
from shelfcast.settings import Calendar
from tests.support import assert_rows, make_sale


def forecast(spark, units: float):
    return create_literal_df(
        spark, [(1, units), (2**60 + 1, 0.0)], "id bigint, item_cnt_month double"
    )


def contents(directory: str) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(directory).rglob("part-*.csv")}


def test_forecast_uses_only_sales_loaded_by_first_day_of_month(
    spark, make_data, output_dir
):
    on_time_sale, late_sale = (
        make_sale("30.9.2015", 1, 1, units)[:-1] + (date(2015, 10, day),)
        for units, day in ((3, 1), (4, 2))
    )
    data = make_data(
        daily_sales=[on_time_sale, late_sale, make_sale("5.10.2015", 1, 1, 30)],
        forecast_keys=[(0, 1, 1), (1, 1, 2)],
    )
    result_df = publish_monthly_forecasts(
        spark, data, output_dir, "monthly", folds=FoldPlan(holdout_start="201510")
    )
    october_rows = [
        (1, 0, "201510", 3.0, False, 20.0),
        (1, 1, "201510", 3.0, False, 0.0),
    ]
    assert_rows(
        result_df,
        [
            *october_rows,
            (2, 0, "201511", 20.0, True, None),
            (2, 1, "201511", 7.0, True, None),
        ],
    )
    assert_rows(spark.table("monthly"), [(0, 20.0), (1, 7.0)])


def test_linear_baseline_fits_and_forecasts_in_one_panel_scan(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    rows = [
        (key, 1, key, period, 0.0, period == "201511")
        for key in (1, None)
        for period in ("201510", "201511")
    ]
    panel_df = create_literal_df(
        spark,
        rows,
        "id int, shop_id int, item_id int, period string, y double, is_forecast boolean",
    )
    predictions_df = forecast_linear_baseline(
        panel_df.mapInArrow(count_rows, panel_df.schema), FoldPlan().final(Calendar())
    )
    assert_rows(predictions_df, [(1, 0.0), (None, 0.0)])
    assert rows_scanned.value == len(rows)
