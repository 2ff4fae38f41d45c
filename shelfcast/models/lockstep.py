"""All-reduce across the tasks of a barrier stage, so an iterative fit can run as one job without moving its rows.

`BarrierTaskContext.allGather` takes a second per call, and a fit makes hundreds of calls, so sums are exchanged as
small files in the shared directory instead. If a task fails, Spark retries the whole stage.
"""

import pickle
import sys
import time
from collections.abc import Callable, Iterable
from itertools import count

import numpy as np
from pyarrow import fs
from pyspark import RDD, BarrierTaskContext, cloudpickle
from pyspark.sql import SparkSession

from shelfcast.scratch import new_scratch_path, get_shared_dir
from shelfcast.sources import files
from shelfcast.sources.task_files import locate

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_PAUSE, LONGEST_PAUSE = 0.0002, 0.05
"""Initial and maximum backoff, in seconds, when polling for another task's file."""

AllReduceFn = Callable[[np.ndarray], np.ndarray]
"""Returns the element-wise sum of the arrays passed by all tasks. Every task must call it the same number of times."""


def count_barrier_slots(spark: SparkSession) -> int:
    """Return the maximum concurrent barrier tasks, or 0 with dynamic allocation or an unmounted shared directory."""
    is_mounted = files.qualify_path(spark, get_shared_dir(spark)).startswith("file:")
    if (
        not is_mounted
        or spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    ):
        return 0
    jvm_context = spark.sparkContext._jsc.sc()
    return jvm_context.maxNumConcurrentTasks(
        jvm_context.resourceProfileManager().defaultResourceProfile()
    )


def run_barrier_job(
    spark: SparkSession, rdd: RDD, job: Callable[[Iterable, AllReduceFn], Iterable]
) -> list:
    """Run `job` on all partitions in a barrier stage and return partition 0's result. All results must be identical."""
    exchange_dir = files.qualify_path(spark, new_scratch_path(spark, "sums"))

    def run_partition(partition: Iterable) -> list:
        context = BarrierTaskContext.get()
        attempt_ids = context.allGather(str(context.taskAttemptId()))
        # Use a directory per attempt so that a retried stage does not read stale files.
        result = list(
            job(
                partition,
                _total(
                    f"{exchange_dir}/{min(attempt_ids)}",
                    context.partitionId(),
                    len(attempt_ids),
                ),
            )
        )
        return [] if context.partitionId() else result

    try:
        # Spark retries a failed barrier stage only if it ends in a shuffle.
        return rdd.barrier().mapPartitions(run_partition).repartition(1).collect()
    finally:
        files.remove(spark, exchange_dir)


def _total(exchange_dir: str, rank: int, n_tasks: int) -> AllReduceFn:
    (filesystem, root), step_counter = locate(exchange_dir), count()
    filesystem.create_dir(root)

    def send(step: int, sums: np.ndarray) -> None:
        with filesystem.open_output_stream(f"{root}/{rank}") as file:
            file.write(pickle.dumps(sums))
        filesystem.move(f"{root}/{rank}", f"{root}/{rank}-{step}")

    def receive(step: int, sender: int) -> np.ndarray:
        path = f"{root}/{sender}-{step}"
        backoff = FIRST_PAUSE
        while filesystem.get_file_info(path).type == fs.FileType.NotFound:
            time.sleep(backoff := min(1.1 * backoff, LONGEST_PAUSE))
        with filesystem.open_input_file(path) as file:
            return pickle.loads(file.read())

    def all_reduce(sums: np.ndarray) -> np.ndarray:
        step = next(step_counter)
        if rank:
            send(step, sums)
            sums = receive(step, 0)
        else:
            send(
                step,
                sums := sum(
                    (receive(step, sender) for sender in range(1, n_tasks)), sums
                ),
            )
        if step:
            filesystem.delete_file(f"{root}/{rank}-{step - 1}")
        return sums

    return all_reduce
