"""Test that results are independent of row order and partitioning, since a retried task can receive reordered rows."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.corpus import read_corpus_table
from tests.support import assert_rows, settings

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def rearranged_data(spark, small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("rearranged")
    for table_name in ("documents", "labels", "benchmark", "embeddings"):
        df = read_corpus_table(spark, small_data, table_name)
        row_hash = F.hash(*df.columns)
        df.repartition(3, row_hash).sortWithinPartitions(row_hash).write.parquet(
            str(data_dir / f"{table_name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_passages,
        jobs.token_counts,
        jobs.quality_verdicts,
        jobs.secret_spans,
        jobs.benchmark_contamination,
        jobs.toxicity_scores,
        jobs.language_predictions,
        jobs.near_copy_groups,
        jobs.whitened_embeddings,
        jobs.dataset_manifest,
    ],
)
def test_result_is_independent_of_row_order_and_partitioning(
    spark, small_data, rearranged_data, job
):
    expected = job(spark, small_data).collect()
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert_rows(job(spark, rearranged_data), expected)
