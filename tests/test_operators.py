"""Tests for ordering, graph, sampling and sketch operators against brute-force results."""

import random
import statistics
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.graphs import connected_components, find_roots
from shelfcast.operators.ordering import compute_exact_medians, with_row_index
from shelfcast.operators.sampling import sample_rows
from shelfcast.operators.sketches import find_frequent_keys
from shelfcast.plans import estimates, exploration, exploration_sql, ledger, ledger_sql
from shelfcast.sources.inputs_sql import SALES
from shelfcast.sources.store import read_published
from shelfcast.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_duckdb_query,
    make_sale,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_indices_are_contiguous_across_range_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        indexed_df = with_row_index(
            spark.range(500).repartition(5), [desc("id")], "place", start=1
        )
        assert_rows(indexed_df, [(i, 500 - i) for i in range(500)])


def test_medians_are_exact_for_groups_spanning_range_partitions(spark):
    rng = random.Random(3)
    group_sizes = {"hot": 1000, "odd": 301, "pair": 2, "single": 1, None: 40}
    values_by_group = {
        group: [float(rng.randrange(-50, 400)) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    values_by_group["tied"] = [1.0] * 50 + [2.0] * 50
    rows = [
        (group, value)
        for group, values in values_by_group.items()
        for value in (*values, None)
    ]
    with settings(spark, NO_COALESCE_CONF):
        medians_df = compute_exact_medians(
            create_literal_df(spark, rows, "kind string, value double"),
            "value",
            ["kind"],
        )
        assert_rows(
            medians_df,
            [
                (group, statistics.median(values))
                for group, values in values_by_group.items()
            ],
        )


def test_find_roots_resolves_long_chain(spark):
    nodes_df = (
        spark.range(3000)
        .select("id", col("id") - 1, F.abs(col("id") - 1000.0))
        .toDF("node", "parent", "value")
    )
    roots_df = find_roots(nodes_df).select(
        "node", "root", "depth", "root_value", "lowest_above"
    )
    assert_rows(
        roots_df,
        [
            (node, 0, node, 1000.0, max(1001.0 - node, 0.0) if node else None)
            for node in range(3000)
        ],
    )


def test_connected_components_handles_chains_stars_and_cliques(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    clique = [(src, dst) for src in range(2000, 2010) for dst in range(2000, 2010)]
    edges_df = create_literal_df(
        spark, chain + star + clique + [(3000, 3000)], "one bigint, other bigint"
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
    )
    assert_rows(
        components_df.drop("component"),
        [(0, 200, 201), (1000, 1299, 300), (2000, 2009, 10)],
    )


def test_sample_depends_on_seed_but_not_row_order(spark, small_data):
    sales_df = read_table(spark, small_data, "daily_sales")
    sample_df = exploration.sample_sales(spark, small_data)
    assert sample_df.count() == 10 and sample_df.exceptAll(sales_df).isEmpty()
    assert_rows(
        sample_rows(
            sales_df.repartition(7).sortWithinPartitions("item_price"), 10, 123
        ),
        sample_df.collect(),
    )
    assert (
        not exploration.sample_sales(spark, small_data, seed=1)
        .exceptAll(sample_df)
        .isEmpty()
    )


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(60_000).select(when(col("id") >= 20_000, col("id")).alias("value"))
    sample_counts = Counter(
        value for (value,) in sample_rows(df, 900, seed=4).collect()
    )
    assert (
        sample_counts.total() == 900
        and 250 < sample_counts.pop(None) < 350
        and set(sample_counts.values()) == {1}
    )


def test_sample_larger_than_table_returns_all_rows(spark):
    rows = [(1, None), (1, None), (None, 1), (None, None)]
    assert_rows(
        sample_rows(create_literal_df(spark, rows, "a int, b int"), 10, seed=1), rows
    )


def test_active_series_are_estimated_within_five_percent(spark, any_data):
    query = f"""WITH {SALES} SELECT span, [count(*), count(DISTINCT (shop_id, item_id))]
        FROM (SELECT *, unnest([period, period[1:4], 'all']) AS span FROM sales) GROUP BY span"""
    exact_counts = dict(run_duckdb_query(any_data, query).fetchall())
    for span, n_rows, estimate in estimates.approx_active_series(
        spark, any_data
    ).collect():
        expected_rows, expected_series = exact_counts.pop(span)
        assert n_rows == expected_rows and abs(estimate - expected_series) <= max(
            2, 0.05 * expected_series
        )
    assert not exact_counts


def test_approx_medians_are_within_rank_error_bound(spark, any_data):
    query = f"""WITH {SALES} SELECT scope, list(item_price) FROM (
        SELECT *, unnest([item_category_id::VARCHAR, 'all']) AS scope FROM sales LEFT JOIN item_catalog USING (item_id)
    ) WHERE period < '201506' AND item_price IS NOT NULL AND scope IS NOT NULL GROUP BY scope"""
    prices_by_scope = dict(run_duckdb_query(any_data, query).fetchall())
    for scope, n_prices, median in estimates.approx_price_medians(
        spark, any_data
    ).collect():
        prices = prices_by_scope.pop(scope)
        n_below = sum(price < median for price in prices)
        n_above = sum(price > median for price in prices)
        assert n_prices == len(prices) and max(n_below, n_above) <= 0.51 * len(prices)
    assert not prices_by_scope


def test_approx_busiest_series_finds_all_heavy_hitters(spark, any_data):
    count_rows = run_duckdb_query(
        any_data,
        f"WITH {SALES} SELECT shop_id, item_id, count(*) FROM sales GROUP BY ALL",
    ).fetchall()
    exact_counts = Counter(
        {(shop_id, item_id): n_rows for shop_id, item_id, n_rows in count_rows}
    )
    total = exact_counts.total()
    for shop_id, item_id, estimate, total_rows in estimates.approx_busiest_series(
        spark, any_data
    ).collect():
        n_rows = exact_counts.pop((shop_id, item_id))
        assert (
            total_rows == total
            and n_rows >= 0.0005 * total
            and abs(estimate - n_rows) <= 0.0005 * total
        )
    assert all(n_rows <= 0.001 * total for n_rows in exact_counts.values())


def test_frequent_key_is_detected_among_many_rare_keys(spark):
    key = when(col("id") % 99 == 0, -1).when(col("id") < 900, -2).otherwise(col("id"))
    df = spark.range(200_000, numPartitions=16).select(key.alias("key"))
    ((frequent_key, estimate, _),) = find_frequent_keys(df, ["key"], 0.01).collect()
    assert frequent_key == -1 and 2021 <= estimate <= 3021


def test_exploration_job_writes_auxiliary_reports(spark, awkward_data, output_dir):
    trend_df = exploration.sales_exploration_report(spark, awkward_data, output_dir)
    assert_matches_sql(trend_df, awkward_data, exploration_sql.MONTHLY_TREND)
    assert (
        read_published(spark, output_dir, "exploration", "sample_sales").count() == 10
    )
    exact_reports = (
        "invalid_sales_counts",
        "sales_preview",
        "sales_correlation",
        "series_activity_rank",
        "sales_drilldown",
    )
    for name in exact_reports:
        report_df = read_published(spark, output_dir, "exploration", name)
        assert_matches_sql(
            report_df, awkward_data, getattr(exploration_sql, name.upper())
        )


def test_drilldown_accepts_arbitrary_equality_filters(spark, make_data):
    data = make_data(
        daily_sales=[
            make_sale("1.6.2015", 1, 2, 3),
            make_sale("1.6.2015", 1, 3, 4, 9),
            make_sale("2.6.2015", 1, 4, 5),
        ]
    )
    result_df = exploration.sales_drilldown(
        spark, data, {"unpriced": {"weekday": "Monday", "item_price": None}}
    )
    assert_rows(result_df.select("lookup", "item_id"), [("unpriced", 2)])


def test_ledger_timestamps_ignore_session_time_zone_dst(spark, awkward_data):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert_matches_sql(
            ledger.run_deltas(spark, awkward_data), awkward_data, ledger_sql.RUN_DELTAS
        )
        round_trip_df = ledger.ledger_csv_round_trip(spark, awkward_data)
        assert_matches_sql(
            round_trip_df, awkward_data, ledger_sql.LEDGER_CSV_ROUND_TRIP
        )
