"""Tests for partitioning a corpus into blocks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from shelfcast.llm import blocks as dealing
from shelfcast.llm.arrays import mix_hash64
from shelfcast.llm.blocks import (
    MAX_BLOCK_BYTES,
    MIN_BLOCK_BYTES,
    TEXT_BYTES_PER_MESSAGE,
    Blocks,
    choose_block_size,
)

GIGABYTE = 1 << 30


@pytest.mark.parametrize("gigabytes", [1, 2, 5, 32])
def test_block_size_maintains_min_bytes_per_message_as_corpus_grows(gigabytes):
    block_size = choose_block_size(gigabytes * GIGABYTE)
    assert block_size / (gigabytes * GIGABYTE // block_size) >= TEXT_BYTES_PER_MESSAGE


def test_block_size_is_clamped_to_bounds():
    assert (choose_block_size(0), choose_block_size(100_000 * GIGABYTE)) == (
        MIN_BLOCK_BYTES,
        MAX_BLOCK_BYTES,
    )


def test_duplicate_texts_are_evenly_partitioned_within_block_size(spark):
    duplicates_df = spark.range(10_000).select(
        col("id").alias("doc_id"), lit("x" * 100).alias("text")
    )
    blocks = Blocks.of(duplicates_df, block_bytes=50_000)
    sizes = [
        size
        for _, size in blocks.rows.groupBy("block").agg(F.sum(length("text"))).collect()
    ]
    assert (
        len(sizes) == blocks.count
        and sum(sizes) == 1_000_000
        and max(sizes) < blocks.size == 50_000
    )


@pytest.mark.parametrize("crowded_id", [7, None])
def test_skewed_id_does_not_overflow_any_block(spark, crowded_id):
    doc_id = (
        when(col("id") % 3 != 0, col("id")).otherwise(lit(crowded_id)).alias("doc_id")
    )
    blocks = Blocks.of(
        spark.range(10_000).select(doc_id, lit("x" * 100).alias("text")),
        block_bytes=50_000,
    )
    sizes = [
        size
        for _, size in blocks.rows.groupBy("block").agg(F.sum(length("text"))).collect()
    ]
    assert sum(sizes) == 1_000_000 and max(sizes) < blocks.size


def test_fan_out_limit_bounds_message_count_and_preserves_global_counts(
    spark, monkeypatch
):
    def count_keys(block):
        return np.unique(
            mix_hash64(np.sqrt(block["doc_id"].to_numpy()).astype(int)),
            return_counts=True,
        )

    def build_counts_table(block, messages):
        return pa.table(
            {
                "key": count_keys(block)[0].view(np.int64),
                "count": dealing.decode_global_counts(messages),
            }
        )

    monkeypatch.setattr(dealing, "MAX_FAN_OUT", 4)
    blocks = Blocks.of(
        spark.range(2500).select(col("id").alias("doc_id"), lit("").alias("text")),
        block_bytes=700,
    )
    messages_df = blocks.census(count_keys)
    actual = set(
        blocks.receive(
            messages_df, build_counts_table, "key bigint, count float"
        ).collect()
    )
    exact_counts = dict(
        zip(mix_hash64(np.arange(50)).view(np.int64).tolist(), range(1, 100, 2))
    )
    assert len(actual) == 50 and all(
        exact_counts[key] <= count < 1.2 * exact_counts[key] for key, count in actual
    )
    assert blocks.count == 58 and messages_df.count() <= 4 * blocks.count
