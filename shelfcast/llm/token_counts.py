"""Count tokens without materializing per-document token ids, by encoding each distinct pre-token once.

Token counts for frequent pre-tokens are joined to the documents with a size-bounded broadcast. Only rare pre-tokens go
through a shuffle join, so there are no hot keys to cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from shelfcast.llm.arrays import SLICE_BYTES, build_list_array, slice_text_batches
from shelfcast.llm.corpus import select_id_and_text, filter_most_frequent
from shelfcast.llm.pretokens import SharedTokenizer
from shelfcast.scratch import materialize

MAX_BROADCAST_PRE_TOKENS = 1 << 19
MAX_BROADCAST_PRE_TOKEN_BYTES = 32
"""Together with `MAX_BROADCAST_PRE_TOKENS`, this limits the broadcast to 22 MB."""

_SLICE_BYTES = 4 * SLICE_BYTES
_PARTIAL_SCHEMA = "doc_id bigint, n_bytes bigint, known bigint, rare array<struct<pre_token string, frequency bigint>>"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_pre_tokens: int = MAX_BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row's full text, using a `tokenizers` JSON file.

    No special tokens are added; any that appear in a text are counted as the tokenizer encodes them. Null text is
    treated as empty and has no tokens. Duplicate rows and rows with a null id each produce an output row. Other columns
    are ignored, and empty input produces empty output.
    """
    tokenizer = SharedTokenizer.from_file(docs.sparkSession, tokenizer_path)
    docs = select_id_and_text(docs)
    vocabulary = materialize(compute_pre_token_stats(docs, tokenizer))
    short_pre_tokens = vocabulary.filter(
        octet_length("pre_token") <= MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    frequent_pre_tokens = filter_most_frequent(
        short_pre_tokens, "frequency", broadcast_pre_tokens
    ).select("pre_token", "pieces")
    partial_counts = materialize(
        _sum_frequent_token_counts(docs, tokenizer, frequent_pre_tokens).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    rare_pre_tokens = partial_counts.select("row", inline("rare")).join(
        vocabulary.select("pre_token", "pieces"), "pre_token"
    )
    rare_counts = rare_pre_tokens.groupBy("row").agg(
        F.sum(col("frequency") * col("pieces")).alias("rest")
    )
    n_tokens = col("known") + coalesce("rest", lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def compute_pre_token_stats(docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return each distinct `pre_token` with its corpus `frequency` and its encoded length in tokens (`pieces`)."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            pre_tokens = tokenizer.pre_tokenize(batch["text"])
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.distinct,
                    "frequency": np.bincount(pre_tokens.indexes),
                }
            )

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_tokenizer = tokenizer.load()
        for batch in batches:
            yield batch.append_column(
                "pieces",
                pc.list_value_length(
                    tokenizer.encode_each(loaded_tokenizer, batch["pre_token"])
                ),
            )

    batch_counts = docs.select("text").mapInArrow(
        count_pre_tokens, "pre_token string, frequency bigint"
    )
    total_counts = batch_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return total_counts.mapInArrow(
        add_piece_counts, "pre_token string, frequency bigint, pieces int"
    )


def _sum_frequent_token_counts(
    docs: DataFrame, tokenizer: SharedTokenizer, frequent_pre_tokens: DataFrame
) -> DataFrame:
    """Return each row's token count from frequent pre-tokens (`known`) and the frequencies of its `rare` pre-tokens."""
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        frequent_pre_tokens.toArrow().combine_chunks()
    )

    def join_piece_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            pre_tokens = tokenizer.pre_tokenize(batch["text"])
            lookup_idx = pc.index_in(
                pre_tokens.distinct, broadcast_lookup.value["pre_token"]
            )
            pieces = (
                broadcast_lookup.value["pieces"]
                .take(lookup_idx)
                .fill_null(-1)
                .to_numpy()[pre_tokens.indexes]
            )
            rows = np.repeat(np.arange(len(batch)), np.diff(pre_tokens.offsets))
            packed_keys, frequency = np.unique(
                rows[pieces < 0] << 32 | pre_tokens.indexes[pieces < 0],
                return_counts=True,
            )
            rare_pre_tokens = pa.record_batch(
                {
                    "pre_token": pre_tokens.distinct.take(packed_keys & 0xFFFFFFFF),
                    "frequency": frequency,
                }
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "known": np.bincount(
                        rows, np.maximum(pieces, 0), len(batch)
                    ).astype(np.int64),
                    "rare": build_list_array(
                        rare_pre_tokens.to_struct_array(),
                        np.bincount(packed_keys >> 32, minlength=len(batch)),
                    ),
                }
            )

    return docs.mapInArrow(join_piece_counts, _PARTIAL_SCHEMA)
