"""Tests for the feature store's partitioning and bucketing, and the missing-value audit collected during writes."""

import math
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, input_file_name, lag, lit, raise_error

from shelfcast.operators.profiling import MissingValueAudit, count_missing_values
from shelfcast.plans.features import feature_table, year_on_year_demand
from shelfcast.settings import SERIES_KEY
from shelfcast.sources.feature_store import FeatureStore
from shelfcast.sources.store import read_published
from tests.support import assert_rows, get_executed_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def stored_in(spark, small_data, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("feature store"))
    feature_table(spark, small_data, output_dir, buckets=3)
    return output_dir


@pytest.fixture(params=["as_written", "declared_again"])
def stored(spark, stored_in, request):
    for table in (
        spark.catalog.listTables(pattern="features_*")
        if request.param == "declared_again"
        else ()
    ):
        spark.sql(f"DROP TABLE {table.name}")
    return FeatureStore(spark, stored_in).read()


def test_windows_and_joins_on_series_key_avoid_shuffle(spark, stored):
    lagged_y = lag("y", 1, 0.0).over(Window.partitionBy(*SERIES_KEY).orderBy("period"))
    with settings(spark, NO_BROADCAST_CONF):
        windowed = stored.select(lagged_y == col("item_cnt_day_lag1"))
        june, may = (
            stored.filter(col("period") == period) for period in ("201506", "201505")
        )
        joined = (
            june.drop("y")
            .join(may.select(*SERIES_KEY, "y"), list(SERIES_KEY))
            .selectExpr("y = item_cnt_day_lag1")
        )
        assert "SortMergeJoin" in get_executed_plan(joined)
        for comparison_df in (windowed, joined):
            assert "Exchange" not in get_executed_plan(comparison_df) and set(
                comparison_df.collect()
            ) == {(True,)}


def test_period_filter_prunes_partitions(stored):
    month_df = stored.filter("period = '201506'").select(
        input_file_name().alias("file"), *SERIES_KEY
    )
    rows = month_df.collect()
    scan = month_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numFiles").value() == len({row.file for row in rows}) == 3
    )
    assert sorted(rows, key=lambda row: row.file) == sorted(rows)


def test_year_on_year_report_reads_store_without_shuffle(spark, stored_in):
    report = year_on_year_demand(spark, "no such folder", stored_in)
    assert "Exchange" not in get_executed_plan(report) and not report.isEmpty()


def test_audit_matches_missing_value_counts_of_stored_rows(spark, stored_in):
    audit = read_published(spark, stored_in, "feature_audit")
    assert_rows(
        audit, count_missing_values(FeatureStore(spark, stored_in).read()).collect()
    )


def test_write_and_audit_share_single_scan(spark, output_dir):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    price = lit([1.0, None, math.nan, -math.inf])[(col("id") % 4).cast("int")]
    df = (
        spark.range(100)
        .mapInArrow(count_rows, "id bigint")
        .withColumns({"period": lit("201506"), "price": price})
    )
    store = FeatureStore(spark, output_dir)
    audit = store.replace(df, ["id"], buckets=2)
    assert_rows(
        audit,
        [
            ("id", 100, 3, 0, False),
            ("period", 100, 3, 0, False),
            ("price", 100, 3, 75, True),
        ],
    )
    assert rows_scanned.value == 100 and audit.inputFiles() == []

    previous_df = store.read()
    store.replace(df.filter("id < 7"), ["id"], buckets=5)
    assert (previous_df.count(), store.read().count()) == (100, 7)


def test_failed_write_preserves_previous_table(spark, output_dir):
    store = FeatureStore(spark, output_dir)
    df = spark.range(4).withColumn("period", lit("201506"))
    assert not store.exists()
    store.replace(df, ["id"])
    with pytest.raises(Exception, match="disk full"):
        store.replace(
            df.withColumn("price", raise_error("disk full").cast("double")), ["id"]
        )
    assert_rows(store.read(), df.collect())
    assert list(Path(output_dir).glob("features/*/period=201506"))


def test_audit_handles_empty_input(spark):
    audit = MissingValueAudit(spark.range(5).filter("id > 9"))
    audit.rows.write.format("noop").mode("append").save()
    assert_rows(audit.report(), [("id", 0, 1, 0, False)])
