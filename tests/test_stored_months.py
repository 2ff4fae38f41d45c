"""Tests for which months of the feature table are materialized for a job's folds."""

from shelfcast import Experiment, FeatureSet
from shelfcast.sources.inputs import load_features
from tests.support import assert_rows, make_sale


def test_only_fold_months_are_materialized_but_lags_use_earlier_history(
    spark, make_data
):
    sales = [
        make_sale(day, 1, 2, 3.0)
        for day in ("1.2.2013", "1.12.2013", "1.6.2015", "1.9.2015")
    ]
    data = make_data(daily_sales=sales, forecast_keys=[(0, 1, 2)])
    experiment = Experiment(features=FeatureSet(text="none"))
    full_df, fold_df = (
        load_features(spark, data, experiment, folds).series
        for folds in ([], [experiment.first_fold()])
    )
    assert_rows(
        fold_df, full_df.filter("period BETWEEN '201401' AND '201506'").collect()
    )
    assert (
        len(fold_df.inputFiles()) == 18
        and fold_df.filter("period = '201401' AND item_cnt_day_lag11 > 0").count() == 1
    )
