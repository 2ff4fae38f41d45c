"""Split texts larger than a block into overlapping byte chunks, distribute them across blocks, and merge the results.

Each byte is owned by exactly one chunk, which also includes a margin of context on both sides. Any computation that
only needs context within that margin can run on the owning chunk, so no Python task has to hold the full text.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    first,
    least,
    length,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from shelfcast.llm.blocks import Blocks
from shelfcast.llm.expressions import bind_once

CHUNK_COLUMN = "chunk"
CHUNK_TYPE = "struct<digest: string, text_bytes: bigint, start: bigint, lead: bigint, owned: bigint>"
"""A chunk begins at byte `start` of the text with this `digest`. It owns `owned` bytes, after `lead` margin bytes."""

_CHUNKS_PER_BLOCK = 4


def split_into_chunks(blocks: Blocks, margin: int) -> Blocks:
    """Cast texts to binary and chunk the oversized ones, adding a `CHUNK_COLUMN` that is null for unsplit texts."""
    stride = max(blocks.size // _CHUNKS_PER_BLOCK, margin, 1)

    def split_text(source: Column) -> Column:
        text_bytes = length(source["data"])

        def build_chunk(offset: Column) -> Column:
            lead = least(offset, lit(margin))
            owned = least(text_bytes - offset, lit(stride))
            metadata = struct(
                source["digest"], text_bytes, offset - lead, lead, owned
            ).cast(CHUNK_TYPE)
            data = substring(source["data"], offset - lead + 1, lead + owned + margin)
            return struct(data.alias("text"), metadata.alias(CHUNK_COLUMN))

        return transform(sequence(lit(0), text_bytes - 1, lit(stride)), build_chunk)

    def split_if_oversized(data: Column) -> Column:
        chunks = bind_once(
            struct(data.alias("data"), sha2(data, 256).alias("digest")), split_text
        )
        unsplit = array(
            struct(data.alias("text"), lit(None).cast(CHUNK_TYPE).alias(CHUNK_COLUMN))
        )
        return when(length(data) > blocks.size, chunks).otherwise(unsplit)

    exploded = blocks.rows.select(
        "block",
        "doc_id",
        posexplode_outer(bind_once(col("text").cast("binary"), split_if_oversized)),
    )
    block_id = ((col("block") + col("pos")) % blocks.count).alias("block")
    return replace(blocks, rows=exploded.select(block_id, "doc_id", "col.*"))


def get_owned_ranges(
    block: pa.Table, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end of each row's owned bytes, and where its full text would start, in `offsets` terms."""
    if CHUNK_COLUMN not in block.column_names:
        return offsets[:-1], offsets[1:], offsets[:-1]
    fields = (
        pc.struct_field(block[CHUNK_COLUMN], name)
        for name in ("start", "lead", "owned")
    )
    start, lead, owned = (field.fill_null(0).to_numpy() for field in fields)
    owned_start = offsets[:-1] + lead
    return (
        owned_start,
        np.where(owned > 0, owned_start + owned, offsets[1:]),
        offsets[:-1] - start,
    )


def collect_chunk_results(results: DataFrame) -> DataFrame:
    """Aggregate per-chunk rows (`doc_id`, `CHUNK_COLUMN` and any value columns) into one row per split text.

    The output has `doc_id`, `text_bytes`, and the value columns as a `parts` array in text order. Duplicate rows are
    collapsed before aggregation and restored afterwards, so a group is never larger than one text.
    """
    value_cols = results.drop("doc_id", CHUNK_COLUMN).columns
    owned_start = col(CHUNK_COLUMN)["start"] + col(CHUNK_COLUMN)["lead"]
    part = first(struct(owned_start.alias("first"), *value_cols)).alias("part")
    deduplicated = results.groupBy("doc_id", CHUNK_COLUMN).agg(
        part, count("*").alias("copies")
    )
    by_text = deduplicated.groupBy(
        "doc_id",
        *(col(CHUNK_COLUMN)[name].alias(name) for name in ("digest", "text_bytes"))
    )
    merged = by_text.agg(
        sort_array(collect_list("part")).alias("parts"), F.max("copies").alias("copies")
    )
    with_duplicates = merged.withColumn("copy", explode(sequence(lit(1), "copies")))
    return with_duplicates.select("doc_id", "text_bytes", "parts")
