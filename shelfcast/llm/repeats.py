"""Exact substring deduplication across documents, using suffix sorting over a prefix-free parse.

1. Parse each block of documents into phrases, and count triggers globally to find those that end multiple phrases.
2. Deduplicate those phrases within each block and shuffle them to buckets by trigger, along with the start of the
   parse that follows each one.
3. Sort the suffixes in each bucket. In each group that shares a match-length prefix, mark all suffixes except the
   earliest document's as duplicates and send their positions back to their source blocks.
4. Remove the duplicate bytes from each block.

A trigger that occurs in many different contexts, such as the end of a boilerplate line, is a hot key that would skew
its bucket. Its suffixes are instead partitioned individually by the hash of their full match. Texts larger than a block
are split into overlapping chunks so that no match is lost at a boundary. Chunks share their document's ID, so they are
not deduplicated against each other.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrays_zip,
    col,
    flatten,
    octet_length,
)

from shelfcast.llm.arrays import (
    build_binary_array,
    expand_ranges,
    build_list_array,
    find_nonzero_runs,
    sizes_to_offsets,
    find_range_indices,
    get_run_offsets,
    text_bytes,
)
from shelfcast.llm.blocks import Blocks, get_bucket_bounds, decode_global_counts
from shelfcast.llm.chunks import (
    CHUNK_COLUMN,
    CHUNK_TYPE,
    collect_chunk_results,
    get_owned_ranges,
    split_into_chunks,
)
from shelfcast.llm.post import POST_SCHEMA, Post
from shelfcast.llm.prefix_free import (
    MIN_MATCH_BYTES,
    MatchLayout,
    Parse,
    sort_corpus_suffixes,
)
from shelfcast.operators.frames import with_label_columns, union_by_name

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_BLOCK_BYTES_PER_HOT_KEY_ENTRY = 256
_RECORDS_PER_SORT = 1 << 13
_RUN_DTYPE = np.dtype([("first", "<u4"), ("length", "<u4")])


def remove_duplicate_substrings(
    docs: DataFrame, match_bytes: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Remove every substring of length `match_bytes` that also occurs in a document with a smaller `doc_id`.

    Texts are compared as UTF-8 bytes. Matches never span documents and are always evaluated against the original
    input. Returns one row per input row with `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, as end-exclusive
    byte offsets) and `kept` (the remaining bytes; a span boundary may fall inside a multibyte character).

    Null texts are treated as empty. Texts shorter than `match_bytes` and passages repeated only within one document are
    left unchanged. Rows with the same ID are not deduplicated against each other, and a null ID is treated as the
    largest possible ID. Texts larger than a block are split across tasks without affecting the result. Other columns
    are ignored, and empty input produces an empty result.
    """
    if match_bytes < MIN_MATCH_BYTES:
        raise ValueError(f"match_bytes must be at least {MIN_MATCH_BYTES}")
    layout = MatchLayout(match_bytes)
    blocks = Blocks.of(docs, block_bytes)
    hot_key_threshold = blocks.count + blocks.size // _BLOCK_BYTES_PER_HOT_KEY_ENTRY
    if has_long_texts := not docs.filter(octet_length("text") > blocks.size).isEmpty():
        blocks = split_into_chunks(blocks, margin=match_bytes - 1)

    phrase_exchange = Post.among(blocks.count, layout.record)
    run_exchange = Post.among(blocks.count, _RUN_DTYPE)

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        addresses, records = phrase_exchange.open(bucket)
        return run_exchange.send(
            bucket["receiver"][0].as_py(),
            *_find_duplicate_runs(records, addresses["sender"], layout),
        )

    counts_df = blocks.census(partial(_count_triggers, layout=layout))
    send_phrases = partial(
        _send_phrases,
        layout=layout,
        crowd=hot_key_threshold,
        buckets=blocks.count,
        post=phrase_exchange,
    )
    buckets = phrase_exchange.forward(
        blocks.receive(counts_df, send_phrases, POST_SCHEMA)
    ).groupBy("receiver")
    duplicates_df = run_exchange.forward(
        buckets.applyInArrow(find_bucket_duplicates, POST_SCHEMA)
    ).select("receiver", "sender", "payload")
    messages_df = union_by_name(
        [
            with_label_columns(counts_df, is_census=True),
            with_label_columns(duplicates_df.toDF(*counts_df.columns), is_census=False),
        ]
    )
    deduplicate = partial(
        _remove_block_duplicates,
        layout=layout,
        crowd=hot_key_threshold,
        post=run_exchange,
    )
    if not has_long_texts:
        return blocks.receive(messages_df, deduplicate, _RESULT_SCHEMA)

    def deduplicate_if_chunked(block: pa.Table, messages: pa.Table) -> pa.Table:
        return (
            deduplicate(block, messages)
            if block[CHUNK_COLUMN].null_count < len(block)
            else pa.table({})
        )

    # Only chunks are shuffled again. Processing their blocks twice is cheaper than persisting every block's result.
    schema = f"{_RESULT_SCHEMA}, {CHUNK_COLUMN} {CHUNK_TYPE}"
    is_unchunked = col(CHUNK_COLUMN).isNull()
    chunks_df = blocks.receive(messages_df, deduplicate_if_chunked, schema).filter(
        ~is_unchunked
    )
    return (
        blocks.receive(messages_df, deduplicate, schema)
        .filter(is_unchunked)
        .drop(CHUNK_COLUMN)
        .unionByName(_merge_chunk_results(chunks_df))
    )


def _merge_chunk_results(chunks_df: DataFrame) -> DataFrame:
    """Combine chunk results into one row per text, merging spans that meet at a chunk boundary."""
    texts_df = collect_chunk_results(chunks_df.drop("n_bytes")).withColumn(
        "spans", flatten("parts.spans")
    )
    starts = col("spans.start")
    ends = col("spans.end")
    spans = arrays_zip(
        array_except(starts, ends).alias("start"),
        array_except(ends, starts).alias("end"),
    )
    # Casting between binary and string preserves the bytes, even if a multibyte character was split.
    kept_bytes = array_join(col("parts.kept").cast("array<string>"), "").cast("binary")
    return texts_df.select(
        "doc_id",
        col("text_bytes").alias("n_bytes"),
        spans.alias("spans"),
        kept_bytes.alias("kept"),
    )


def _parse_block(block: pa.Table, layout: MatchLayout) -> Parse:
    doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    return Parse.of(*text_bytes(block["text"]), doc_ids, layout)


def _count_triggers(
    block: pa.Table, layout: MatchLayout
) -> tuple[np.ndarray, np.ndarray]:
    parse = _parse_block(block, layout)
    return np.unique(
        parse.keys[parse.leaders() == np.arange(len(parse.keys))], return_counts=True
    )


def _parse_with_global_counts(
    block: pa.Table, census: pa.Table, layout: MatchLayout, crowd: int
) -> tuple[Parse, np.ndarray]:
    """Return the block's parse with hot keys split, and a mask of the entries that may match another entry.

    `census` holds the global trigger counts. A trigger is a hot key if its count exceeds `crowd`.
    """
    parse = _parse_block(block, layout)
    counts = decode_global_counts(census)[np.unique(parse.keys, return_inverse=True)[1]]
    split_parse = parse.split(counts > crowd)
    return split_parse, counts[np.searchsorted(parse.at, split_parse.at)] > 1


def _send_phrases(
    block: pa.Table,
    census: pa.Table,
    layout: MatchLayout,
    crowd: int,
    buckets: int,
    post: Post,
) -> pa.Table:
    parse, is_candidate = _parse_with_global_counts(block, census, layout, crowd)
    entry_idx = np.flatnonzero(
        is_candidate & (parse.leaders() == np.arange(len(parse.keys)))
    )
    entry_idx = entry_idx[np.argsort(parse.keys[entry_idx])]
    bucket_ids, bounds = get_bucket_bounds(parse.keys[entry_idx], buckets)
    return post.send(
        block["block"][0].as_py(),
        np.repeat(bucket_ids, np.diff(bounds)),
        parse.records(entry_idx),
    )


def _find_duplicate_runs(
    records: np.ndarray, block_ids: np.ndarray, layout: MatchLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the start positions of duplicates. Return the block IDs (ascending) and `_RUN_DTYPE` runs."""
    shard_results = []
    shard_ids = records["shard"].astype(np.int64) % (
        len(records) // _RECORDS_PER_SORT + 1
    )
    for shard_id in np.unique(shard_ids):
        shard_rows = np.flatnonzero(shard_ids == shard_id)
        record_idx, positions, is_group_start = sort_corpus_suffixes(
            records[shard_rows], layout
        )
        doc_ids = records["doc"][shard_rows][record_idx]
        is_duplicate = (
            doc_ids
            > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
                np.cumsum(is_group_start) - 1
            ]
        )
        shard_results.append(
            block_ids[shard_rows][record_idx[is_duplicate]].astype(np.int64) << 32
            | positions[is_duplicate]
        )

    packed_positions = np.sort(np.concatenate(shard_results))
    bounds = get_run_offsets(packed_positions - np.arange(len(packed_positions)))
    run_starts = packed_positions[bounds[:-1]]
    runs = np.empty(len(bounds) - 1, _RUN_DTYPE)
    runs["first"], runs["length"] = run_starts.astype(np.uint32), np.diff(bounds)
    return run_starts >> 32, runs


def _remove_block_duplicates(
    block: pa.Table, messages: pa.Table, layout: MatchLayout, crowd: int, post: Post
) -> pa.Table:
    is_count_message = messages["is_census"].to_numpy()
    parse, _ = _parse_with_global_counts(
        block, messages.filter(is_count_message), layout, crowd
    )
    _, runs = post.open(messages.filter(~is_count_message))
    data, offsets = text_bytes(block["text"])

    starts, lengths = find_nonzero_runs(
        _resolve_duplicate_starts(
            parse, _build_coverage_mask(len(data), runs["first"], runs["length"])
        ),
        offsets,
    )
    owned_start, owned_end, origin = get_owned_ranges(block, offsets)
    is_owned = _build_coverage_mask(
        len(data),
        owned_start[owned_start < owned_end],
        (owned_end - owned_start)[owned_start < owned_end],
    )
    is_removed = _build_coverage_mask(len(data), starts, lengths + layout.match - 1)
    starts, lengths = find_nonzero_runs(is_removed & is_owned, offsets)
    row_idx = find_range_indices(starts, offsets)
    spans = pa.StructArray.from_arrays(
        [starts - origin[row_idx], starts - origin[row_idx] + lengths], ["start", "end"]
    )
    kept_sizes = (
        owned_end
        - owned_start
        - np.bincount(row_idx, lengths, len(block)).astype(np.int64)
    )
    results = pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": owned_end - owned_start,
            "spans": build_list_array(
                spans, np.bincount(row_idx, minlength=len(block))
            ),
            "kept": build_binary_array(
                data[is_owned & ~is_removed], sizes_to_offsets(kept_sizes)
            ),
        }
    )
    return (
        results.append_column(CHUNK_COLUMN, block[CHUNK_COLUMN])
        if CHUNK_COLUMN in block.column_names
        else results
    )


def _resolve_duplicate_starts(parse: Parse, reported_mask: np.ndarray) -> np.ndarray:
    """Extend the mask of duplicate start positions to the entries that were deduplicated before the shuffle.

    Such an entry is a duplicate wherever its canonical entry is, or if the canonical entry is in an earlier document.
    """
    canonical_idx = parse.leaders()
    non_canonical_idx = np.flatnonzero(canonical_idx != np.arange(len(canonical_idx)))
    entry_idx, offset = expand_ranges((parse.far - parse.near + 1)[non_canonical_idx])
    entry_idx = non_canonical_idx[entry_idx]
    trigger_dist = parse.far[entry_idx] - offset
    source_idx = canonical_idx[entry_idx]
    start_mask = reported_mask.copy()
    start_mask[parse.at[entry_idx] - trigger_dist] = reported_mask[
        parse.at[source_idx] - trigger_dist
    ] | (parse.docs[source_idx] < parse.docs[entry_idx])
    return start_mask


def _build_coverage_mask(
    size: int, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any run. No two runs may share a start or an end."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + lengths] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
