"""Tests for the limit on concurrent model fits."""

from shelfcast import Experiment
from shelfcast.models import forecaster
from shelfcast.operators.features import FeatureTable


def test_text_features_do_not_reduce_fit_concurrency(spark, monkeypatch):
    monkeypatch.setattr(forecaster, "CORE_CELLS", 100)
    df = spark.range(10 * spark.sparkContext.defaultParallelism).selectExpr(
        "id AS shop_id", "id AS lag", "1D AS y"
    )
    shops = spark.range(3).selectExpr(
        "id AS shop_id", *(f"1 AS term{i}" for i in range(40))
    )
    assert forecaster.max_concurrent_fits(FeatureTable(df, [shops]), Experiment()) == 5
