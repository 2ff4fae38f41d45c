"""Tests that compare the file loaders with Python's CSV reader, using both the inbox table and a real folder."""

import csv
import io
import math
import re
from collections.abc import Callable, Iterator
from datetime import date
from pathlib import Path, PurePosixPath

import pytest
from pyspark.sql.functions import col

from shelfcast.plans.deliveries import (
    folder_inventory,
    folder_typed_tables,
    load_importance_files,
    load_sales_files,
    merge_catalog_files,
)
from shelfcast.plans.importances import replace_run_importances
from shelfcast.scratch import get_shared_dir
from shelfcast.sources.inbox import FolderInbox, open_inbox
from shelfcast.sources.store import StoredTable, read_published
from shelfcast.sources.typed_files import read_typed_table
from tests.support import (
    SimulatedCrash,
    assert_rows,
    run_duckdb_query,
    settings,
    stop_at_call,
)


def inbox_files(data_dir: str) -> list[tuple[str, str]]:
    return sorted(
        run_duckdb_query(
            data_dir, "SELECT file_path, file_text FROM inbox_files"
        ).fetchall()
    )


def parse_csv(text: str) -> list[list[str]]:
    lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [record for record in csv.reader(lines) if record]


def load(
    data_dir: str, path_pattern: str, parse_record: Callable[[dict], tuple]
) -> Iterator[tuple[str, tuple | None]]:
    """Yield each data record's file path and parsed values. The values are `None` if the record should be rejected."""
    for path, text in inbox_files(data_dir):
        header, *records = (
            parse_csv(text) or [[]] if re.fullmatch(path_pattern, path) else [[]]
        )
        for record in records:
            try:
                yield path, parse_record(dict(zip(header, record, strict=True)))
            except (KeyError, ValueError):
                yield path, None


def require_match(pattern: str, text: str) -> str:
    if not re.fullmatch(pattern, text, re.ASCII | re.DOTALL):
        raise ValueError(text)
    return text


def integer(text: str, bits: int = 64) -> int:
    if (
        not -(2 ** (bits - 1))
        <= int(require_match(r"[+-]?\d+", text))
        < 2 ** (bits - 1)
    ):
        raise ValueError(text)
    return int(text)


def parse_nullable_float(text: str, null_values: tuple[str, ...]) -> float | None:
    if text not in null_values and not math.isfinite(
        float(require_match(r"[-+.\deE]+", text))
    ):
        raise ValueError(text)
    return None if text in null_values else float(text)


def sale(record: dict) -> tuple:
    day = date(
        *map(
            int,
            reversed(require_match(r"\d\d?\.\d\d?\.\d{4}", record["date"]).split(".")),
        )
    )
    numbers = (
        parse_nullable_float(record.get(name, ""), ("", "NaN", "n/a"))
        for name in ("item_price", "item_cnt_day")
    )
    return day, integer(record["shop_id"]), integer(record["item_id"]), *numbers


def item(record: dict) -> tuple:
    category = record.get("item_category_id")
    return (
        integer(record["item_id"]),
        record.get("item_name") or None,
        integer(category) if category else None,
    )


def expected_delivered_importances(data_dir: str) -> list[tuple]:
    def parse_importance(record: dict) -> tuple:
        fold = integer(record["Holdout"], 32) if record.get("Holdout") else None
        return (
            fold,
            require_match(".+", record["Feature"]),
            parse_nullable_float(record.get("Importance", ""), ("", "NaN")),
        )

    records = load(data_dir, r"runs/exp_[0-9]{1,18}/importance\.csv", parse_importance)
    return [
        (int(re.search("[0-9]+", path)[0]), *values)
        for path, values in records
        if values
    ]


def expected_merged_catalog(data_dir: str) -> list[tuple]:
    existing = {
        row[0]: (*row, "kept")
        for row in run_duckdb_query(data_dir, "FROM item_catalog").fetchall()
    }
    valid_rows = (
        values for _, values in load(data_dir, r"catalog/.*\.csv", item) if values
    )
    upserts = {
        row[0]: (*row, "replaced" if row[0] in existing else "inserted")
        for row in valid_rows
    }
    return list((existing | upserts).values())


def write_inbox_folder(data_dir: str, folder: Path) -> str:
    folder.mkdir()
    for path, text in inbox_files(data_dir):
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


@pytest.fixture(params=["table", "folder"])
def inbox_dir(request, any_data, tmp_path):
    return (
        write_inbox_folder(any_data, tmp_path / "in box+é")
        if request.param == "folder"
        else None
    )


def test_sales_files(spark, any_data, inbox_dir, output_dir):
    records = list(load(any_data, r"sales/.*\.csv", sale))
    loaded = load_sales_files(spark, any_data, output_dir, inbox_dir)
    assert_rows(loaded, [(path, *values) for path, values in records if values])
    rejected = read_published(spark, output_dir, "quarantine", "sales_files").dropna()
    assert_rows(
        rejected.select("file_path"),
        [(path,) for path, values in records if not values],
    )


def test_importance_files(spark, any_data, inbox_dir):
    assert_rows(
        load_importance_files(spark, any_data, inbox_dir=inbox_dir),
        expected_delivered_importances(any_data),
    )


def test_catalog_files(spark, any_data, inbox_dir):
    assert_rows(
        merge_catalog_files(spark, any_data, inbox_dir=inbox_dir),
        expected_merged_catalog(any_data),
    )


def test_inventory(spark, any_data, inbox_dir):
    expected = []
    for path, text in inbox_files(any_data):
        if path.endswith(".csv"):
            header, *records = parse_csv(text) or [[]]
            n_ragged = sum(len(record) != len(header) for record in records)
            expected.append(
                (
                    path,
                    PurePosixPath(path).stem,
                    len(header),
                    "|".join(header),
                    len(records),
                    n_ragged,
                )
            )
    assert_rows(folder_inventory(spark, any_data, inbox_dir), expected)


def infer_type_and_values(fields: list[str]) -> tuple[str, list]:
    non_null = [field for field in fields if field not in ("", "NaN", "n/a")]
    for data_type, parse in (
        (("bigint", integer), ("double", lambda field: parse_nullable_float(field, ())))
        if non_null
        else ()
    ):
        try:
            return data_type, list(map(parse, non_null))
        except ValueError:
            continue
    return "string", non_null


def test_inferred_column_types(spark, any_data, inbox_dir, output_dir):
    expected, rejected = [], []
    for path, text in inbox_files(any_data):
        header, *records = (parse_csv(text) if path.endswith(".csv") else []) or [[]]
        valid_records = [
            record
            for record in records
            if len(record) == len(header) and record != header
        ]
        rejected += [(path,)] * (len(records) - len(valid_records))
        for i, name in enumerate(header):
            data_type, values = infer_type_and_values(
                [record[i] for record in valid_records]
            )
            min_max = (
                (None, None)
                if data_type == "string"
                else (float(min(values)), float(max(values)))
            )
            counts = (
                len(valid_records),
                len(valid_records) - len(values),
                len(set(values)),
            )
            expected.append(
                (path, i, name or f"Unnamed: {i}", data_type, *counts, *min_max)
            )
    assert_rows(folder_typed_tables(spark, any_data, output_dir, inbox_dir), expected)
    assert_rows(
        read_published(spark, output_dir, "quarantine", "typed_files").select(
            "file_path"
        ),
        rejected,
    )


def test_reads_files_with_underscore_or_dot_prefix(spark, make_data, tmp_path):
    paths = ["a.csv", "_b.csv", ".c d.csv", "_e=1.csv", "_old/.f/g.csv", "x/_h.csv"]
    data_dir = make_data(
        inbox_files=[
            (path, ',n,price,name\n0,+7,1e2,007\n1,n/a,"3",x\n2,8\n') for path in paths
        ]
    )
    folder = write_inbox_folder(data_dir, tmp_path / "inbox")
    assert_rows(
        folder_inventory(spark, data_dir, folder).select("file_path", "n_rows"),
        [(path, 3) for path in paths],
    )
    table = read_typed_table(FolderInbox(spark, folder), "x", "_h")
    assert table.dtypes == [
        ("Unnamed: 0", "bigint"),
        ("n", "bigint"),
        ("price", "double"),
        ("name", "string"),
    ]
    assert_rows(table, [(0, 7, 100.0, "007"), (1, None, 3.0, "x")])


def test_reads_hidden_files_in_splits_without_copying(spark, make_data, tmp_path):
    scratch_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    files_before = set(scratch_dir.rglob("*.csv"))
    expected = [[str(i), f"é\n{i}"] for i in range(40)]
    text = "n,name\n" + "".join(f'{n},"{name}"\n' for n, name in expected)
    files = {
        "_incoming/a %20+[1].csv": text,
        "_incoming/.b.csv": text,
        "_empty.csv": "",
    }
    inbox = FolderInbox(
        spark,
        write_inbox_folder(
            make_data(inbox_files=list(files.items())), tmp_path / "in box"
        ),
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "97",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_rows(
            inbox.inventory().select("file_path", "n_rows"), zip(files, [40, 40, 0])
        )
        df = inbox.read(inbox.locate("_incoming", ".b"), {"n": "n", "name": "name"})
        assert [
            list(row) for row in df.orderBy("position").select("n", "name").collect()
        ] == expected
    assert scratch_dir.is_dir() and set(scratch_dir.rglob("*.csv")) == files_before


def test_unclosed_quote_invalidates_only_its_own_line(spark, make_data, tmp_path):
    data_dir = make_data(
        inbox_files=[
            (
                "sales/a.csv",
                'date,shop_id,item_id\n"1.1.2014,1,1\n' + "2.1.2014,1,1\n" * 5,
            )
        ]
    )
    assert (
        load_sales_files(
            spark, data_dir, inbox_dir=write_inbox_folder(data_dir, tmp_path / "inbox")
        ).count()
        == 5
    )


def test_split_boundaries_inside_quoted_fields_preserve_records(
    spark, awkward_data, tmp_path
):
    inbox = FolderInbox(spark, write_inbox_folder(awkward_data, tmp_path / "inbox"))
    expected = parse_csv(dict(inbox_files(awkward_data))["catalog/drop_10.csv"])
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "97",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        df = inbox.read(
            col("file_path") == "catalog/drop_10.csv",
            {name: name for name in expected[0]},
            (),
        )
        assert [
            list(row) for row in df.orderBy("position").select(*expected[0]).collect()
        ] == expected[1:]


def test_large_file_does_not_exhaust_memory(spark, make_data):
    data_dir = make_data(
        inbox_files=[
            (
                "sales/year.csv",
                "date,shop_id,item_id\n" + '7.3.2014,"1",2\n' * 1_000_000,
            )
        ]
    )
    assert folder_inventory(spark, data_dir).first().n_rows == 1_000_000


@pytest.mark.parametrize("from_folder", [False, True])
def test_looks_up_file_by_folder_and_stem(spark, make_data, tmp_path, from_folder):
    data_dir = make_data(
        inbox_files=[
            ("a/shops.csv", ',name\n0,"Mill, ""old"""\n1,\n'),
            ("b/shops.csv", "other\nx\n"),
        ]
    )
    inbox = open_inbox(
        spark,
        data_dir,
        write_inbox_folder(data_dir, tmp_path / "inbox") if from_folder else None,
    )
    assert inbox.table("a", "shops").columns == ["_c0", "name"]
    assert_rows(inbox.table("a", "shops"), [("0", 'Mill, "old"'), ("1", None)])
    with pytest.raises(FileNotFoundError):
        inbox.table("c", "shops")


def test_reject_reason_is_first_validation_failure(spark, make_data, output_dir):
    # Synthetic malformed records, mapped to their expected reject reasons.
    records = {
        "1.1.2014,1": "field_count",
        "32.1.2014,x,1,1": "bad_sale_day",
        "1.1.2014,1,1,x": "bad_item_price",
    }
    data_dir = make_data(
        inbox_files=[
            ("sales/a.csv", "\n".join(["date,shop_id,item_id,item_price", *records]))
        ]
    )
    assert load_sales_files(spark, data_dir, output_dir).isEmpty()
    rejected = read_published(spark, output_dir, "quarantine", "sales_files")
    assert_rows(rejected.select("record", "reject_reason"), records.items())


def test_filters_importance_files_by_experiment_id(spark, awkward_data):
    expected = [
        row for row in expected_delivered_importances(awkward_data) if row[0] == 700
    ]
    assert expected
    assert_rows(load_importance_files(spark, awkward_data, exp_ids=[700, 8]), expected)


def test_catalog_merge_recovers_from_crash_and_is_idempotent(
    spark, awkward_data, output_dir
):
    with stop_at_call(StoredTable, "upsert"), pytest.raises(SimulatedCrash):
        merge_catalog_files(spark, awkward_data, output_dir)
    for _ in range(2):
        assert_rows(
            merge_catalog_files(spark, awkward_data, output_dir),
            expected_merged_catalog(awkward_data),
        )


def test_delivered_importances_overwrite_only_matching_runs(
    spark, any_data, output_dir
):
    delivered = [(*row, True) for row in expected_delivered_importances(any_data)]
    stored_sql = "SELECT exp_id, holdout, feature, if(isfinite(importance), importance, NULL), false FROM run_importances"
    replaced_ids = {row[0] for row in delivered}
    expected = delivered + [
        row
        for row in run_duckdb_query(any_data, stored_sql).fetchall()
        if row[0] not in replaced_ids
    ]

    assert_rows(replace_run_importances(spark, any_data, output_dir), expected)
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(output_dir).glob("run_importances/*/*/*.parquet")
    }
    assert {path.parent.name for path in mtimes} == {
        f"exp_id_range={row[0] // 1024}" for row in expected
    }
    assert_rows(replace_run_importances(spark, any_data, output_dir), expected)
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
