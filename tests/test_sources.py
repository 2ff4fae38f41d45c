"""Tests for reading inputs with declared schemas and for atomic, idempotent writes."""

import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from shelfcast.operators.frames import create_literal_df
from shelfcast.plans import names, names_sql
from shelfcast.scratch import get_shared_dir
from shelfcast.session import build_session
from shelfcast.sources import store
from shelfcast.sources.store import StoredTable, read_published
from shelfcast.sources.tables import SchemaError, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_csv_records,
    run_duckdb_query,
    settings,
)

SCHEMA = "key int, value string"


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "daily_sales.csv").write_text(
        "item_id,till,date,item_cnt_day,shop_id,item_price\n2,x,7.3.2014,1.5,1,"
    )
    assert_rows(
        read_table(spark, str(tmp_path), "daily_sales"),
        [("7.3.2014", 1, 2, None, 1.5, None)],
    )


def test_reads_ledger_csv_in_native_logger_format(spark, tmp_path):
    (tmp_path / "run_ledger.csv").write_text(
        "ProjectName,ExpID,ParentID,Description,StartTime,EndTime,Duration,ScoreType,Score,Benchmark,Params\n"
        'Shelf,2,1.0,n/a,2016-01-02 03:04:05,,,RMSE,n/a,1,"{""folds"":\n 5}"\n'
    )
    expected_run = (
        2,
        "Shelf",
        1,
        "n/a",
        datetime(2016, 1, 2, 3, 4, 5),
        None,
        "RMSE",
        None,
        1.0,
        '{"folds":\n 5}',
    )
    assert_rows(read_table(spark, str(tmp_path), "run_ledger"), [expected_run])


def test_read_table_raises_on_missing_table_missing_column_or_wrong_type(
    spark, tmp_path
):
    (tmp_path / "shops.csv").write_text("shop_id\n1\n")
    pq.write_table(
        pa.table({"id": [1], "shop_id": [1.5], "item_id": [1]}),
        tmp_path / "forecast_keys.parquet",
    )
    with pytest.raises(SchemaError, match="shop_name"):
        read_table(spark, str(tmp_path), "shops")
    with pytest.raises(SchemaError, match="shop_id is double"):
        read_table(spark, str(tmp_path), "forecast_keys")
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "daily_sales")


def test_upserts_replace_by_key_and_are_compacted(spark, output_dir, monkeypatch):
    monkeypatch.setattr(store, "MAX_DELTAS", 2)
    table = StoredTable(spark, output_dir, SCHEMA, key=["key"])
    expected = {}
    for changes in ({1: "a", 2: "a"}, {2: "b", 3: "b"}, {3: None}, {}, {1: "e"}):
        table.upsert(create_literal_df(spark, changes.items(), SCHEMA))
        expected |= changes
        assert_rows(table.read(), expected.items())
    assert len(table.current()) == 3 and len(table.superseded()) == 3


def test_failed_write_is_not_committed_and_named_write_is_idempotent(spark, output_dir):
    table = StoredTable(spark, output_dir, SCHEMA)
    df = create_literal_df(spark, [(1, "a")], SCHEMA)
    table.replace(df)
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            df.repartition(1).withColumn(
                "value", raise_error("disk full").cast("string")
            ),
            "May/{1}*",
        )
    assert table.read().count() == 1
    for _ in range(2):
        table.upsert(df, "May/{1}*")
    assert table.read().count() == 2


def test_named_write_stays_idempotent_after_compaction_and_expiry(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), SCHEMA)
    df = create_literal_df(spark, [(1, "a")], SCHEMA)
    table.upsert(df, "May")
    table.replace(table.read())
    ignore_expired = shutil.ignore_patterns(
        *(Path(directory).name for directory in table.superseded())
    )
    vacuumed_table = StoredTable(
        spark,
        str(shutil.copytree(table.path, tmp_path / "retained", ignore=ignore_expired)),
        SCHEMA,
    )
    vacuumed_table.upsert(df, "May")
    assert (
        table.superseded()
        and not vacuumed_table.superseded()
        and vacuumed_table.read().count() == 1
    )


def test_session_defaults_do_not_override_existing_config(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert build_session().conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_enriched_dimensions_are_written_as_csv_with_expected_index(
    spark, awkward_data, output_dir
):
    names.translate_names(spark, awkward_data, output_dir)
    names.translate_item_names(spark, awkward_data, output_dir)
    for table, key_col, name_col in (
        ("shops", "shop_id", "shop_name"),
        ("item_catalog", "item_id", "item_name"),
    ):
        rows = run_duckdb_query(
            awkward_data,
            f"SELECT {key_col}, coalesce({name_col}, '') FROM {table} ORDER BY {key_col}",
        ).fetchall()
        expected = [
            ["", key_col, name_col],
            *([str(i), str(row[0]), row[1]] for i, row in enumerate(rows)),
        ]
        assert [
            record[:3]
            for record in read_csv_records(spark, f"{output_dir}/{table}_en.csv")
        ] == expected
    assert (
        read_csv_records(spark, f"{output_dir}/item_categories_en.csv")[0][0]
        == "item_category_id"
    )


def test_feature_jobs_read_enriched_dimensions_without_translation_table(
    spark, awkward_data, output_dir
):
    names.translate_names(spark, awkward_data, output_dir)
    counts_df = names.name_bag_of_words(
        spark, data_dir=output_dir, output_dir=output_dir
    )
    assert_matches_sql(counts_df, awkward_data, names_sql.NAME_BAG_OF_WORDS)
    assert not list(Path(output_dir).glob("name_translations*"))
    wide_df = read_published(spark, output_dir, "shop_terms")
    assert (
        wide_df.count() * (len(wide_df.columns) - 1)
        == counts_df.filter("dimension = 'shop'").count()
    )
