"""Test helpers for building input tables, comparing results and injecting failures."""

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.store import VersionedOutput
from shelfcast.sources.tables import SCHEMAS

INPUT_TABLES = [name for name in SCHEMAS if not name.endswith("_en")]

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def write_table(path: Path, name: str, rows: Iterable[Sequence[object]]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name].ddl))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[Sequence[object]]) -> str:
    assert set(tables) <= set(INPUT_TABLES)
    for name in INPUT_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_sale(
    day: str, shop_id: int, item_id: int, units: float, price: float | None = None
) -> tuple:
    """Build a `daily_sales` row whose load date is the sale date."""
    return (
        day,
        shop_id,
        item_id,
        price,
        units,
        datetime.strptime(day, "%d.%m.%Y").date(),
    )


def make_ledger_rows(*params: str | None) -> list[tuple]:
    """Build one `run_ledger` row per parameter string, numbered from 0."""
    return [
        (i, "p", None, "", datetime(2016, 1, 1), None, "RMSE", 1.0, 1.0, run_params)
        for i, run_params in enumerate(params)
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv_records(spark: SparkSession, path: str) -> list[list[str]]:
    """Return the header and records of a published CSV output, parsed with Python's `csv` module."""
    (version_dir,) = VersionedOutput(spark, path).current()
    parts = [
        part.read_bytes().decode()
        for part in sorted(Path(version_dir.removeprefix("file:")).glob("*.csv"))
    ]
    tables = [list(csv.reader(io.StringIO(part, newline=""))) for part in parts]
    return tables[0][:1] + [record for table in tables for record in table[1:]]


def run_duckdb_query(data_dir: str, sql: str):
    """Run `sql` in DuckDB with the Parquet tables in `data_dir` registered as views, and return the cursor."""
    # Import locally: Spark's callback threads can keep this module alive at exit, and DuckDB reports leaks if still referenced.
    import duckdb

    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(sql)


def assert_rows(
    actual: DataFrame | Iterable[Sequence[object]], expected: Iterable[Sequence[object]]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    result = run_duckdb_query(data_dir, sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"found {actual_df.dtypes}, expected {expected_dtypes}"
    assert_rows(actual_df, result.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends `BaseException` so that `except Exception` handlers do not catch it."""


@contextmanager
def stop_at_call(
    owner: object,
    name: str,
    call: int = 1,
    after: bool = False,
    error: type = SimulatedCrash,
) -> Iterator[None]:
    """Patch `owner.name` to raise `error` on its `call`th invocation, running the original first if `after` is set."""
    original = getattr(owner, name)
    call_counter = count(1)

    def failing_wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise error("stopped by the test")

    with patch.object(owner, name, failing_wrapper):
        yield


def _sort_key(row: Sequence[object]) -> tuple[list[str], list[float]]:
    non_float_keys = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_keys, [
        -math.inf if math.isnan(value) else round(value, 7)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
