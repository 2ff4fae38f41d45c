"""Partition a corpus into blocks of bounded size and compute the global frequency of each block's keys.

Most shingles or passages in a corpus are unique and cannot match anything. Global counts identify them: each block
sends its distinct keys to buckets as packed arrays and receives one byte per key, in the same order. As in a partial
aggregation, a key adds only one entry per block to its bucket, regardless of its frequency.

A key costs about five bytes of shuffle as long as a block has many more keys than there are buckets. The block size
therefore grows with the corpus, up to what fits in a small executor's memory. Beyond that, each block writes to at most
`MAX_FAN_OUT` relays (intermediate aggregators). A relay merges the keys of a few blocks for a range of buckets, then
acts as a single block for the next level, which has narrower ranges. This keeps messages large, and their number grows
linearly rather than quadratically with the corpus size.

Block assignment depends only on stored values, so a task retried after an executor failure sends the same arrays.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from shelfcast.functions.numbers import total
from shelfcast.llm.arrays import build_binary_array, get_run_offsets, text_bytes
from shelfcast.llm.corpus import select_id_and_text
from shelfcast.scratch import materialize

MIN_BLOCK_BYTES = 1 << 21
MAX_BLOCK_BYTES = 1 << 23
"""Bounds on the default bytes of text per block. A task needs about 50 times the block size in memory."""

TEXT_BYTES_PER_MESSAGE = 1 << 11
"""Bytes of text whose keys make a message large enough to amortize the per-row shuffle overhead."""

MAX_FAN_OUT = MAX_BLOCK_BYTES // TEXT_BYTES_PER_MESSAGE
"""Supports 32 GB of text without relays, and 128 TB with one level of relays."""

MESSAGE_SCHEMA = "block bigint, bucket bigint, payload binary"

_KEYS_SCHEMA = "block bigint, bucket bigint, keys binary, counts binary"
_ROW_BYTES = 16
_STEPS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Blocks:
    """A corpus partitioned into `count` blocks of about `size` bytes, with the same number of buckets.

    `rows` has the columns `block`, `doc_id` and `text`. All passes within one query reuse the same shuffle of the texts.
    """

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        block_bytes: int | None = None,
        first_text_only: bool = False,
    ) -> "Blocks":
        """Hash-partition documents by id to spread duplicates and sources evenly.

        `block_bytes` defaults to `choose_block_size`. If any id (including null) is so skewed that its extra rows
        would overflow a block, all rows are numbered, materialized and partitioned by row number instead. Rows with
        the same id are then no longer co-located, so `first_text_only` deduplicates them to the first text beforehand.
        """
        row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
        id_sizes = docs.groupBy("doc_id").agg(
            F.sum(row_bytes).alias("bytes"), F.max(row_bytes).alias("longest")
        )
        corpus_bytes, max_extra_bytes = id_sizes.agg(
            total("bytes"), F.max(col("bytes") - col("longest"))
        ).first()
        block_size = block_bytes or choose_block_size(corpus_bytes)
        num_blocks = corpus_bytes // block_size + 1

        rows = select_id_and_text(docs)
        partition_key = "doc_id"
        if (max_extra_bytes or 0) > block_size:
            rows = _deduplicate_by_id(rows) if first_text_only else rows
            rows = materialize(rows.withColumn("number", monotonically_increasing_id()))
            partition_key = "number"
        return cls(
            rows.select(
                pmod(xxhash64(partition_key), lit(num_blocks)).alias("block"),
                "doc_id",
                "text",
            ),
            num_blocks,
            block_size,
        )

    def census(
        self, count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Count keys across all blocks and return the messages for `decode_global_counts`.

        `count_keys` must return a block's distinct 64-bit keys in ascending order, along with their counts.
        """
        levels = next(
            levels for levels in itertools.count(1) if MAX_FAN_OUT**levels >= self.count
        )
        fan_out = next(
            fan_out for fan_out in itertools.count(1) if fan_out**levels >= self.count
        )
        stage = _ShuffleStage(self.count, fan_out, stride=fan_out ** (levels - 1))

        def emit_counts(block: pa.Table) -> pa.Table:
            return stage.pack(
                block["block"][0].as_py(), *count_keys(_sort_block(block))
            )

        return stage.answer(
            self.rows.groupBy("block").applyInArrow(emit_counts, _KEYS_SCHEMA)
        ).repartition("block")

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its messages and apply `func`. Rows are sorted by id (nulls last), then by text."""

        def process_block(block: pa.Table, block_messages: pa.Table) -> pa.Table:
            return func(_sort_block(block), block_messages)

        return (
            self.rows.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


@dataclass(frozen=True)
class _ShuffleStage:
    """One level of the global count aggregation, in which a sender writes one message per range of `stride` buckets."""

    buckets: int
    fan_out: int
    stride: int

    @property
    def types(self) -> tuple[type, type]:
        """The key and count dtypes. Relays need wider ones: they route on a key's high bits and sum many blocks."""
        return (
            (np.uint32, np.uint16)
            if self.fan_out == self.buckets
            else (np.uint64, np.uint32)
        )

    def pack(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        (bucket_ids, offsets), (key_type, count_type) = (
            get_bucket_bounds(keys, self.buckets, self.stride),
            self.types,
        )
        return pa.table(
            {
                "block": np.full(len(bucket_ids), sender),
                "bucket": bucket_ids,
                "keys": build_binary_array(keys.astype(key_type), offsets),
                "counts": build_binary_array(
                    np.minimum(counts, np.iinfo(count_type).max).astype(count_type),
                    offsets,
                ),
            }
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return one response per request message, with each key's global count encoded as one byte."""

        def count_bucket(requests: pa.Table) -> pa.Table:
            _, inverse, totals = self._merge(requests)
            return self._reply(
                requests,
                np.ceil(np.log2(totals) * _STEPS_PER_DOUBLING).astype(np.uint8)[
                    inverse
                ],
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            keys, _, totals = self._merge(requests)
            return next_stage.pack(requests["relay"][0].as_py(), keys, totals)

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return self._reply(
                requests,
                text_bytes(responses.sort_by("bucket")["payload"])[0][
                    self._merge(requests)[1]
                ],
            )

        if self.stride == 1:
            return requests_df.groupBy("bucket").applyInArrow(
                count_bucket, MESSAGE_SCHEMA
            )
        next_stage = replace(self, stride=self.stride // self.fan_out)
        relay_id = col("bucket") * self.buckets + floor(
            col("block") % self.buckets / self.fan_out
        )
        relay_groups = requests_df.withColumn("relay", relay_id).groupBy("relay")
        responses_df = next_stage.answer(
            relay_groups.applyInArrow(forward_requests, _KEYS_SCHEMA)
        )
        return relay_groups.cogroup(responses_df.groupBy("block")).applyInArrow(
            route_responses, MESSAGE_SCHEMA
        )

    def _merge(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct keys, the index of each input key among them, and the total count per distinct key."""
        keys, counts = (
            text_bytes(requests[name])[0].view(dtype)
            for name, dtype in zip(("keys", "counts"), self.types)
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        return keys, inverse, np.bincount(inverse, counts)

    def _reply(self, requests: pa.Table, steps: np.ndarray) -> pa.Table:
        offsets = text_bytes(requests["keys"])[1] // np.dtype(self.types[0]).itemsize
        return requests.select(["block", "bucket"]).append_column(
            "payload", build_binary_array(steps, offsets)
        )


def choose_block_size(corpus_bytes: int) -> int:
    """Return the smallest block size with `TEXT_BYTES_PER_MESSAGE` per bucket, clamped to the block size bounds."""
    return min(
        max(math.isqrt(corpus_bytes * TEXT_BYTES_PER_MESSAGE), MIN_BLOCK_BYTES),
        MAX_BLOCK_BYTES,
    )


def decode_global_counts(messages: pa.Table) -> np.ndarray:
    """Decode the global count of each key in a block, rounded up by less than 20%. A count of 1 is exact.

    Keys with the same bucket and low 32 bits collide and are counted together. A count is therefore never an
    underestimate, and a key gets the same count in every block.
    """
    steps, _ = text_bytes(messages.sort_by("bucket")["payload"])
    return np.exp2(steps.astype(np.float32) / _STEPS_PER_DOUBLING)


def get_bucket_bounds(
    keys: np.ndarray, buckets: int, stride: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted 64-bit `keys` into ranges of `stride` buckets. Return the non-empty ranges' ids and key offsets."""
    bucket_ids = ((keys >> 32) * buckets >> 32).astype(np.int64) // stride
    offsets = get_run_offsets(bucket_ids)
    return bucket_ids[offsets[:-1]], offsets


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the first text in byte order for each id, along with all rows that have a null id."""
    has_id = col("doc_id").isNotNull()
    return (
        rows.filter(has_id)
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .unionByName(rows.filter(~has_id))
    )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
