"""Submit independent Spark jobs concurrently to improve cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")

_concurrent_job_count = ContextVar("sharers", default=1)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run `job` on each item and return the results in order. Raise the first failure and cancel pending jobs.

    Set `max_workers` for heavy jobs: it limits concurrency and splits the caller's `get_cores_per_job` among them.
    """
    items = list(items)
    num_jobs = _concurrent_job_count.get() * min(max_workers or 1, len(items))
    pool = ThreadPoolExecutor(
        max_workers or MAX_CONCURRENT_JOBS,
        initializer=_concurrent_job_count.set,
        initargs=(num_jobs,),
    )
    try:
        # Each job gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def get_cores_per_job(spark: SparkSession) -> int:
    """Return the number of cores the calling job can occupy without starving concurrent jobs."""
    return max(spark.sparkContext.defaultParallelism // _concurrent_job_count.get(), 1)
