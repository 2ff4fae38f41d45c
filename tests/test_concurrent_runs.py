"""Tests for concurrent jobs that share an output directory."""

import os
import threading
import time
from pathlib import Path

import pytest
from shelfcast.concurrency import map_concurrently
from shelfcast.operators.frames import create_literal_df
from shelfcast.sources import leases
from shelfcast.sources.leases import Lease
from shelfcast.sources.store import StoredTable

SCORES = [{"fold": 1, "holdout_start": "201506", "rmse": 1.0, "mean_rmse": 1.0}]


def run_simultaneously(spark, job, count: int) -> list:
    barrier = threading.Barrier(count)
    return map_concurrently(
        spark, lambda i: (barrier.wait(), job(i))[1], range(count), count
    )


def expire_lease(lease_dir: Path) -> None:
    """Backdate the lease files past their expiry to simulate a killed holder."""
    for path in lease_dir.iterdir():
        os.utime(path, (0, time.time() - leases.LEASE_SECONDS - 1))


def test_only_one_concurrent_attempt_acquires_lease(spark, output_dir):
    for _ in range(5):
        (lease,) = filter(
            None,
            run_simultaneously(spark, lambda _: Lease.attempt(spark, output_dir), 12),
        )
        with lease:
            assert Lease.attempt(spark, output_dir) is None


def test_active_holder_renews_lease(spark, output_dir, monkeypatch):
    monkeypatch.setattr(leases, "LEASE_SECONDS", 3.0)
    with Lease.attempt(spark, output_dir) as lease:
        time.sleep(4)
        assert Lease.attempt(spark, output_dir) is None
        lease.confirm()


def test_concurrent_table_overwrites_are_atomic(spark, output_dir):
    table = StoredTable(spark, output_dir, "writer int")
    run_simultaneously(
        spark,
        lambda i: table.replace(create_literal_df(spark, [(i,)] * 3, "writer int")),
        6,
    )
    assert [count for _, count in table.read().groupBy("writer").count().collect()] == [
        3
    ]
    assert len(table.superseded()) == 5
