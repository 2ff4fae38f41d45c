"""Lease-based distributed locks for jobs that coordinate only through a shared directory.

A lease is a directory of numbered lock files, held by the job that created the highest-numbered one. File creation is
exclusive, so only one of several concurrent attempts succeeds. The holder renews its lock file periodically and writes
a release marker when it is done; the lease of a killed job simply expires. Files are never deleted.
"""

import logging
import random
import threading
import time
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from shelfcast.sources import files

logger = logging.getLogger(__name__)

LEASE_SECONDS = 120.0
"""A lease expires if it is not renewed for this long. Clock skew between jobs and storage must be much smaller."""

_RENEWALS_PER_LEASE = 6
_FIRST_PAUSE, _LONGEST_PAUSE = 0.05, 2.0
_RELEASED = ".released"


class LeaseLostError(RuntimeError):
    """Raised when the holder stalled long enough for its lease to expire and be acquired by another job."""


class Lease:
    """An acquired lease. Use it as a context manager to renew it in the background and release it on exit."""

    def __init__(self, spark: SparkSession, folder: str, number: int) -> None:
        self._spark = spark
        self._ended = threading.Event()
        self._own = _lease_path(folder, number)
        self._successor = _lease_path(folder, number + 1)

    @classmethod
    def attempt(cls, spark: SparkSession, folder: str) -> Self | None:
        """Try to acquire the lease without blocking. Return None if another job holds it."""
        latest = max(files.glob(spark, folder, "[0-9]*"), default=f"0{_RELEASED}")
        if (
            not latest.endswith(_RELEASED)
            and time.time() - files.get_modification_time(spark, latest) < LEASE_SECONDS
        ):
            return None
        number = int(latest.rpartition("/")[2].removesuffix(_RELEASED)) + 1
        return (
            cls(spark, folder, number)
            if files.create_exclusive(spark, _lease_path(folder, number))
            else None
        )

    @classmethod
    def wait_for(cls, spark: SparkSession, folder: str) -> Self:
        """Block until the lease is acquired, retrying with exponential backoff and jitter."""
        backoff = _FIRST_PAUSE
        while (lease := cls.attempt(spark, folder)) is None:
            if backoff == _FIRST_PAUSE:
                logger.info("waiting for the job that holds %s", folder)
            time.sleep(random.uniform(backoff / 2, backoff))
            backoff = min(2 * backoff, _LONGEST_PAUSE)
        return lease

    def confirm(self) -> None:
        """Raise `LeaseLostError` if another job has acquired the lease. Call this before committing any output."""
        if files.exists(self._spark, self._successor):
            raise LeaseLostError(f"{self._own} ran out and was taken by another job")

    def __enter__(self) -> Self:
        threading.Thread(target=self._renew, name="lease renewal", daemon=True).start()
        return self

    def __exit__(self, *error: object) -> None:
        self._ended.set()
        files.touch(self._spark, self._own + _RELEASED)

    def _renew(self) -> None:
        while not self._ended.wait(LEASE_SECONDS / _RENEWALS_PER_LEASE):
            try:
                files.write_text(self._spark, self._own, "")
            except Py4JJavaError:
                logger.warning(
                    "could not renew %s, and will try again", self._own, exc_info=True
                )


def _lease_path(folder: str, number: int) -> str:
    return files.join(folder, f"{number:08d}")
