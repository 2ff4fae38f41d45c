"""Tests that compare each SQL-expressible job with its reference query on typical, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfcast.cli import discover_jobs
from shelfcast.concurrency import map_concurrently
from tests.support import assert_matches_sql

JOBS = discover_jobs()
JOB_MODULES = sorted({job.__module__ for job in JOBS.values()})
SQL_MODULES = [
    import_module(f"{name}_sql") for name in JOB_MODULES if find_spec(f"{name}_sql")
]
STATEMENTS = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.lower() in JOBS
}


def test_every_reference_query_has_matching_job():
    shared_sql = vars(import_module("shelfcast.sources.inputs_sql"))
    query_names = {
        name
        for module in SQL_MODULES
        for name in vars(module)
        if name[0].isupper() and name not in shared_sql
    }
    assert query_names == {name.upper() for name in STATEMENTS}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_query(spark, small_data, awkward_data, empty_data, name):
    def check_job(data_dir: str) -> None:
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, STATEMENTS[name])

    map_concurrently(spark, check_job, [small_data, awkward_data, empty_data])
