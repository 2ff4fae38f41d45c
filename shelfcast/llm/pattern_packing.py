"""Pack documents into as few sequences as possible without splitting any document that fits in one.

Texts are encoded once. Only the length histogram is collected, and `length_patterns` plans the sequences from it.
Pieces are then ranked within each length, and the rank determines a piece's sequence and offset. Ranks are derived
from per-task counts, which avoids skew even if a third of all documents have the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.corpus import select_id_and_text, configure_arrow_batch_size
from shelfcast.llm.length_patterns import PackingPlan, plan_packing
from shelfcast.llm.packing import Piece, encode_documents
from shelfcast.llm.pretokens import SharedTokenizer
from shelfcast.operators.frames import create_literal_df
from shelfcast.scratch import materialize

MAX_SEQUENCE_LENGTH = 8192
"""Maximum sequence length. There are about length ** 2 / 12 patterns, and they must fit in one process's memory."""

_PIECES_PER_BATCH = 512
_PIECE_FIELDS = ("doc_id", "piece", "start", "length", "doc_tokens")
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(_PIECE_FIELDS, pa.int64())
    | {
        "piece": pa.int32(),
        "ids": pa.binary(),
        "task": pa.int32(),
        "serial": pa.int64(),
    }
)
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, first_offset bigint, copies bigint"


def pack_by_patterns(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048
) -> DataFrame:
    """Encode each text with a `tokenizers` JSON file, append `end_id`, and assign it to a sequence of `length` tokens.

    Only documents longer than `length` are split: the first piece holds the remainder and the rest are full-length.
    Each row has a zero-based `piece` index, `doc_id`, `start` in the document, `length`, `doc_tokens`, `ids`
    (little-endian unsigned 32-bit integers), `sequence_id` and `offset`. Sequence ids and offsets are contiguous from
    0. See `assemble_sequences`.

    Null or empty text encodes to just `end_id`. Duplicate rows and rows with a null id are packed normally. Pieces of
    equal length are assigned in input order; the number of sequences does not depend on that order. Other columns are
    ignored, and empty input produces an empty result.
    """
    return assign_pieces_to_sequences(
        split_documents(docs, tokenizer_path, end_id, length), length
    )


def split_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int
) -> DataFrame:
    """Encode and split documents into unassigned pieces, numbered by `serial` within each `task` and length."""
    if not 1 <= length <= MAX_SEQUENCE_LENGTH:
        raise ValueError(f"length must be from 1 to {MAX_SEQUENCE_LENGTH}")
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    tokenizer = SharedTokenizer.from_file(spark, tokenizer_path)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_piece_records(
            encode_documents(batches, tokenizer, end_id),
            length,
            TaskContext.get().partitionId(),
        )
        while batch := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch))), _PIECE_SCHEMA)

    # Materialize so that the counts and serial numbers stay consistent even if a task is retried.
    return materialize(
        select_id_and_text(docs).mapInArrow(
            split_partition, from_arrow_schema(_PIECE_SCHEMA)
        )
    )


def assign_pieces_to_sequences(pieces: DataFrame, length: int) -> DataFrame:
    """Replace `task` and `serial` with `sequence_id` and `offset` in the complete output of `split_documents`.

    Other columns are passed through. If only the assignments are needed, drop `ids` first to avoid shuffling them.
    """
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    counts = materialize(
        pieces.groupBy("task", "length").count().withColumn("earlier", rank_offset)
    )
    histogram = np.zeros(length + 1, np.int64)
    for piece_length, count in counts.groupBy("length").sum("count").collect():
        histogram[piece_length] = count

    ranked = pieces.join(counts.drop("count"), ["task", "length"])
    # Safe to broadcast: the plan has only a few layouts per possible length, regardless of the document count.
    slots = broadcast(
        create_literal_df(
            pieces.sparkSession,
            _iter_slot_records(plan_packing(histogram)),
            _SLOT_SCHEMA,
        )
    )
    rank = col("earlier") + col("serial")
    assigned = ranked.join(slots, "length").where(
        (rank >= col("first_rank")) & (rank < col("end_rank"))
    )
    return assigned.withColumn("place", rank - col("first_rank")).select(
        *pieces.drop("task", "serial").columns,
        (col("first_sequence") + expr("place div copies")).alias("sequence_id"),
        (col("first_offset") + col("place") % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_by_patterns` output into one row per `sequence_id` with `n_tokens`, unpadded `ids` and `pieces`."""
    piece_metadata = struct(*_PIECE_FIELDS, "offset").alias("described")
    sorted_parts = sort_array(
        collect_list(struct("offset", "ids", piece_metadata))
    ).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        col("parts.described").alias("pieces"),
    )


def _iter_piece_records(
    documents: Iterable[Piece], length: int, partition_id: int
) -> Iterator[tuple]:
    """Yield `_PIECE_SCHEMA` records. `serial` is the number of preceding pieces of the same length in the partition."""
    length_counts = [0] * (length + 1)
    for doc_id, _, doc_tokens, ids in documents:
        for piece_idx, end in enumerate(
            range((doc_tokens - 1) % length + 1, doc_tokens + 1, length)
        ):
            piece_length = min(end, length)
            piece_bytes = (
                ids[end - piece_length : end].astype("<u4", copy=False).tobytes()
            )
            yield doc_id, piece_idx, end - piece_length, piece_length, doc_tokens, piece_bytes, partition_id, length_counts[
                piece_length
            ]
            length_counts[piece_length] += 1


def _iter_slot_records(plan: PackingPlan) -> Iterator[tuple]:
    """Yield `_SLOT_SCHEMA` records mapping a length's rank range to a layout, `copies` adjacent pieces per sequence."""
    next_rank, first_sequence = Counter(), 0
    for lengths, repeats in plan.layouts:
        offset = 0
        for length, copies in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * copies, first_sequence, offset, copies
            next_rank[length] += repeats * copies
            offset += length * copies
        first_sequence += repeats
