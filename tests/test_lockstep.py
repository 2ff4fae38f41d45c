"""Tests for distributed training across multiple Spark tasks."""

from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from shelfcast import BoostedTrees, Experiment
from shelfcast.concurrency import map_concurrently, get_cores_per_job
from shelfcast.models import boosting, forecaster
from shelfcast.models.lockstep import count_barrier_slots, run_barrier_job
from shelfcast.operators.features import FeatureTable
from shelfcast.scratch import get_shared_dir
from shelfcast.settings import Fold
from shelfcast.sources import files

FOLD = Fold(1, "201401", "201402", "201403")


@pytest.fixture
def forest(spark, monkeypatch):
    monkeypatch.setattr(forecaster, "LIGHT_FIT_CELLS", 0)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 1000)
    train_df = spark.range(25_000).selectExpr(
        "'201401' AS period", "id % 101 AS a", "id % 251 AS b", "sin(a) + b % 3 AS y"
    )

    def fit_forest(n_trees: int) -> str:
        experiment = Experiment(learner=BoostedTrees(n_trees, max_depth=3))
        return forecaster.fit_forecaster(
            FeatureTable(train_df), FOLD, experiment
        ).model.getOrDefault("forest")

    return fit_forest


def test_distributed_fit_matches_single_task_fit_without_a_job_per_tree(
    spark, forest, monkeypatch
):
    single_task_forest = forest(60)
    monkeypatch.setattr(boosting, "MAX_TASK_ROWS", 15_000)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "spread fit")
    try:
        assert forest(60) == single_task_forest
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("spread fit")) < 60
    )


def test_trees_are_unchanged_when_tasks_exceed_barrier_slots(
    spark, forest, monkeypatch
):
    single_task_forest = forest(3)
    monkeypatch.setattr(
        boosting, "MAX_TASK_ROWS", 25_000 // (count_barrier_slots(spark) + 1)
    )
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 2)
    assert forest(3) == single_task_forest


def test_task_failure_retries_barrier_stage_and_leaves_no_temp_files(spark, tmp_path):
    failure_marker = str(tmp_path / "failed")

    def run_task(partition, all_reduce):
        local_sum = np.array([sum(partition)])
        for factor in range(1, 4):
            if (
                factor == 3
                and TaskContext.get().partitionId()
                and not Path(failure_marker).exists()
            ):
                Path(failure_marker).touch()
                raise OSError("failed by the test")
            yield all_reduce(local_sum * factor).item()

    assert run_barrier_job(
        spark, spark.sparkContext.parallelize(range(5), 2), run_task
    ) == [10, 20, 30]
    assert Path(failure_marker).exists() and not files.glob(
        spark, get_shared_dir(spark), "sums-*/*/*"
    )


def test_concurrent_heavy_jobs_split_available_cores(spark):
    cores = spark.sparkContext.defaultParallelism

    def run_nested_jobs(_):
        return map_concurrently(spark, lambda _: get_cores_per_job(spark), range(3), 2)

    assert (
        map_concurrently(spark, run_nested_jobs, range(2), 5)
        == [[max(cores // 4, 1)] * 3] * 2
    )
    assert (
        map_concurrently(spark, lambda _: get_cores_per_job(spark), range(2))
        == [cores] * 2
    )
