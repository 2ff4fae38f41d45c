"""With default Spark settings, larger inputs increase the task count, not per-task sort, aggregate or shuffle size."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from shelfcast import session
from shelfcast.operators import terms
from shelfcast.plans import exploration, features, panels, sales, splits
from shelfcast.sources import feature_store
from shelfcast.sources.store import StoredTable
from tests.support import get_executed_plan, make_sale


@pytest.fixture
def untuned(spark):
    """Return a new session that has not been configured by `build_session`."""
    return spark.newSession()


@pytest.fixture
def sales_data(make_data):
    dates = ("3.2.2014", "4.6.2015", "5.9.2015", "6.10.2015")
    rows = [
        make_sale(sale_date, 1, item_id, 2.0)
        for item_id in range(40)
        for sale_date in dates
    ]
    keys = [(item_id, 1, item_id) for item_id in range(40)]
    return make_data(
        daily_sales=[*rows, make_sale(dates[0], None, 1, 1.0)],
        forecast_keys=keys,
        shops=[(1, "Old mill")],
    )


@pytest.mark.parametrize(
    "job",
    [
        exploration.series_lifespan,
        features.forecast_month_features,
        panels.panel_month_refresh,
    ],
)
def test_sales_aggregation_limits_partition_size(untuned, sales_data, monkeypatch, job):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 200)
    untuned.conf.set("spark.sql.shuffle.partitions", "2")
    assert not job(untuned, sales_data).isEmpty()
    assert {untuned.conf.get(conf_key) for conf_key in session.SMALL_TASK_DEFAULTS} == {
        "16m"
    }
    assert (
        int(
            untuned.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
        )
        > 5
    )


def test_preserves_user_configured_max_partition_bytes(untuned, sales_data):
    untuned.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    assert (
        exploration.series_lifespan(untuned, sales_data)
        .agg(F.sum("active_months"))
        .first()[0]
        == 160
    )
    assert untuned.conf.get("spark.sql.files.maxPartitionBytes") == "64m"


def test_term_count_partitions_scale_with_text_size(untuned, monkeypatch):
    monkeypatch.setattr(terms, "TASK_TEXT_BYTES", 700)
    documents_df = untuned.range(3000).select(
        col("id").alias("doc_id"), concat(lit("red "), "id").alias("text")
    )
    term_counts_df = terms.count_document_terms(documents_df).filter("term = 'red'")
    partition_sizes = [
        size
        for _, size in term_counts_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 150


@pytest.mark.parametrize(
    "job",
    [features.feature_table, features.year_on_year_demand, features.feature_audit],
)
def test_wide_rows_are_not_shuffled_and_buckets_scale_with_series_count(
    untuned, sales_data, monkeypatch, job
):
    plans = []
    audit_cls = feature_store.MissingValueAudit
    monkeypatch.setattr(
        feature_store,
        "MissingValueAudit",
        lambda df: plans.append(get_executed_plan(df)) or audit_cls(df),
    )
    monkeypatch.setattr(feature_store, "SERIES_PER_BUCKET", 14)
    untuned.conf.set("spark.sql.shuffle.partitions", "1")
    assert not job(untuned, sales_data).isEmpty()
    post_explode_plan, _, pre_explode_plan = plans[0].partition(
        "Generate explode(months"
    )
    assert (
        "Exchange" not in post_explode_plan
        and ", 3), REPARTITION_BY_NUM" in pre_explode_plan
    )


@pytest.mark.parametrize("job", [sales.clean_sales, splits.time_split])
def test_writes_to_few_partitions_use_concurrent_writers_to_avoid_sort(
    untuned, sales_data, output_dir, monkeypatch, job
):
    spare_writer_counts = []
    original_replace = StoredTable.replace

    def replace_spy(table, df):
        n_partitions = df.select(lit(0), *table.partition_by).distinct().count()
        spare_writer_counts.append(
            int(untuned.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            - n_partitions
        )
        original_replace(table, df)

    monkeypatch.setattr(StoredTable, "replace", replace_spy)
    job(untuned, sales_data, output_dir)
    assert min(spare_writer_counts) > 0


def test_refresh_shuffles_history_once_and_does_not_aggregate_changed_keys(
    untuned, sales_data, monkeypatch
):
    plans, original_upsert = [], StoredTable.upsert
    monkeypatch.setattr(
        StoredTable,
        "upsert",
        lambda *args: plans.append(get_executed_plan(args[1]))
        or original_upsert(*args),
    )
    panel_df = panels.panel_month_refresh(untuned, sales_data)
    assert plans[0].count("Exchange hashpartitioning") == 1
    assert (
        "Aggregate" not in get_executed_plan(panel_df) and panel_df.count() == 40 * 22
    )
