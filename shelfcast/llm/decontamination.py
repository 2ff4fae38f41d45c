"""Detect benchmark items in a corpus, including variants with different numbers, names or units.

Items and documents are converted to templates, whose sliding windows are hash-joined. Windows that align a document
with an item at the same offset must then fill the item's slots consistently: each name or number in the item maps to a
single value in the document, and distinct names stay distinct. A first pass counts the benchmark's words in the corpus,
to distinguish names from nouns and informative templates from those that would match by chance.

A size-bounded Bloom filter drops nearly all windows of clean documents before the join. The benchmark itself is never
collected to the driver, so it can be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import (
    distinct,
    lookup_sorted,
    build_list_array,
    sizes_to_offsets,
    slice_text_batches,
)
from shelfcast.llm.corpus import (
    select_id_and_text,
    configure_arrow_batch_size,
    sanitize_text,
)
from shelfcast.llm.templates import (
    NOUN_RATIO_THRESHOLD,
    TYPE_MASK,
    VIEWS,
    Lexicon,
    SlotType,
    Templates,
    TemplateView,
    to_word_buckets,
)
from shelfcast.llm.words import Tokens
from shelfcast.operators.joins import salted_join
from shelfcast.scratch import materialize

FILTER_BITS_PER_WINDOW = 64
MIN_FILTER_BITS = 1 << 25
MAX_FILTER_BITS = 1 << 29
"""4 to 64 MB. False positives stay under 2% for up to eight million benchmark windows, and are dropped by the join."""

PRIOR_TOKENS = 1 << 20
"""Smoothing term added to the total token count, so that words do not appear common just because a corpus is small."""

PLACEHOLDER_BITS = 3
"""Information content, in bits, of a number, name or unit placeholder."""

_WINDOW_SCHEMA = "text_hash bigint, window bigint, start bigint, values array<bigint>"
_ITEM_SCHEMA = "item_tokens bigint, first_token bigint, last_token bigint, view bigint"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item to a document.

    An item matches if its consistently aligned windows cover at least `enough_tokens` tokens, or a fraction
    `enough_share` of its tokens. A window spans `window_tokens` words and placeholders, or the whole item if shorter.
    A verbatim window of `sure_tokens` tokens, or a template window with `sure_literals` words, always counts. A shorter
    one counts only if its words are rare enough in the corpus that the probability of a chance match is below one in
    2 ** `min_bits`, which excludes items like "Yes." An alignment is consistent if at least `min_consistency` of its
    distinct (slot value, replacement) pairs are one-to-one, or if it matches `enough_share` of the item verbatim.
    """

    window_tokens: int = 8
    sure_tokens: int = 3
    sure_literals: int = 4
    min_bits: float = 30.0
    enough_tokens: int = 13
    enough_share: float = 0.7
    min_consistency: float = 0.9


@dataclass(frozen=True)
class _WordStats:
    """A `lexicon` with the benchmark's nouns, its sorted word `buckets`, and their information content in `bits`."""

    lexicon: Lexicon
    buckets: np.ndarray
    bits: np.ndarray


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) found in it.

    The columns are `doc_id`, `text_hash` (to distinguish rows that share an id), `item_id`, `coverage` (the fraction of
    the item's tokens that matched) and `changed_slots` (how many of its numbers, names and units were replaced).

    Matching ignores case, punctuation and whitespace. Null or empty texts never match, and long texts are searched in
    full. Duplicate rows count once, and null is a valid id. Extra columns are ignored. If either input is empty, the
    result is empty.
    """
    configure_arrow_batch_size(docs.sparkSession)
    documents = select_id_and_text(docs).select("doc_id", _text_hash(), "text")
    items = benchmark.select(
        col("item_id").cast("bigint"), _text_hash(), sanitize_text().alias("text")
    )
    word_stats = _compute_word_stats(documents, items, Lexicon.english())
    item_windows = materialize(_build_item_windows(items, word_stats, config))
    # Salt the join: a prompt shared by many items and quoted by many documents is a hot key on both sides.
    hits = salted_join(
        materialize(_build_document_windows(documents, item_windows, word_stats)),
        item_windows,
        "window",
        "doc_id",
    )

    pair_keys = ["doc_id", "text_hash", "item_id", "item_hash", "item_tokens"]
    filled_slots = col("filled")
    slots = F.filter(
        arrays_zip("slots", "values"), lambda slot: slot["slots"].isNotNull()
    )
    tokens = sequence("first_token", "last_token")
    # These sets hold at most one entry per item window, regardless of duplicate rows.
    agg_inputs = {
        "filled": slots,
        "tokens": tokens,
        "verbatim": when(col("view") == 0, tokens),
    }
    alignments = hits.groupBy(*pair_keys, col("start") - col("item_start")).agg(
        *(
            array_distinct(flatten(collect_set(column))).alias(name)
            for name, column in agg_inputs.items()
        )
    )
    n_one_to_one = least(
        *(
            size(array_distinct(side))
            for side in (filled_slots["slots"], transform(filled_slots, _target))
        )
    )
    is_verbatim = size("verbatim") / col("item_tokens") >= config.enough_share
    consistent = alignments.filter(
        is_verbatim | (n_one_to_one >= config.min_consistency * size(filled_slots))
    )

    n_changed = size(
        F.filter(filled_slots, lambda slot: slot["slots"] != slot["values"])
    )
    covered = consistent.select(
        *pair_keys, n_changed.alias("changed"), explode("tokens").alias("token")
    ).groupBy(*pair_keys)
    covered = covered.agg(
        size(collect_set("token")).alias("covered"),
        F.max("changed").alias("changed_slots"),
    )
    coverage = col("covered") / col("item_tokens")
    matches = covered.filter(
        (col("covered") >= config.enough_tokens) | (coverage >= config.enough_share)
    )
    return matches.select(
        "doc_id", "text_hash", "item_id", coverage.alias("coverage"), "changed_slots"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the number of matched items (`n_items`) for each row of `docs`.

    `item_id`, `coverage` and `changed_slots` describe the item with the highest coverage, with ties going to the
    highest id. They are null if nothing matched.
    """
    best_match = F.max(struct("coverage", "item_id", "changed_slots")).alias("best")
    matches = find_benchmark_items(docs, benchmark, config).groupBy(
        struct("doc_id", "text_hash").alias("key")
    )
    matches = materialize(matches.agg(F.count("*").alias("n_items"), best_match))
    return (
        docs.select(_row_key())
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            "best.coverage",
            "best.changed_slots",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` that have no match in `find_benchmark_items`, preserving all columns."""
    matches = find_benchmark_items(docs, benchmark, config)
    matches = materialize(
        matches.select(struct("doc_id", "text_hash").alias("key")).distinct()
    )
    return (
        docs.select(_row_key(), struct("*").alias("row"))
        .join(matches, "key", "anti")
        .select("row.*")
    )


def _target(slot: Column) -> Column:
    """Return the value that must be unique across slots: a name's replacement, or else the slot's original value.

    Different numbers or units are allowed to share a replacement.
    """
    return when(
        slot["slots"].bitwiseAND(TYPE_MASK) == int(SlotType.NAME), slot["values"]
    ).otherwise(slot["slots"])


def _row_key() -> Column:
    return struct(col("doc_id").cast("bigint").alias("doc_id"), _text_hash()).alias(
        "key"
    )


def _text_hash() -> Column:
    return xxhash64(sanitize_text()).alias("text_hash")


def _compute_word_stats(
    documents: DataFrame, items: DataFrame, lexicon: Lexicon
) -> _WordStats:
    """Count the benchmark's words in both tables. Each task emits one row per word, plus one for all other words."""

    def extract_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"bucket": distinct(to_word_buckets(Tokens.of(batch["text"]).hashes()))}
            )

    buckets = np.sort(
        items.mapInArrow(extract_buckets, "bucket bigint")
        .distinct()
        .toArrow()["bucket"]
        .to_numpy()
    )
    broadcast_buckets = items.sparkSession.sparkContext.broadcast(buckets)
    n_bins = len(buckets) + 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_counts, noun_counts = np.zeros((2, n_bins), np.int64)
        for batch in slice_text_batches(batches):
            tokens = Tokens.of(batch["text"])
            hashes = tokens.hashes()
            capital_idx = np.flatnonzero(tokens.is_capitalised[1:]) + 1
            bin_idx = (
                lookup_sorted(broadcast_buckets.value, to_word_buckets(hashes)) + 1
            )
            capital_idx = capital_idx[
                tokens.rows[capital_idx] == tokens.rows[capital_idx - 1]
            ]
            np.add.at(word_counts, bin_idx, 1)
            np.add.at(
                noun_counts,
                bin_idx[
                    capital_idx[
                        lookup_sorted(lexicon.articles, hashes[capital_idx - 1]) >= 0
                    ]
                ],
                1,
            )
        yield pa.record_batch(
            {"place": np.arange(n_bins), "uses": word_counts, "as_noun": noun_counts}
        ).filter(word_counts > 0)

    partial_counts = (
        documents.union(items)
        .select("text")
        .mapInArrow(count_words, "place bigint, uses bigint, as_noun bigint")
    )
    bin_idx, *sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("place")
        .sum("uses", "as_noun")
        .toArrow()
        .columns
    )
    word_counts, noun_counts = (np.bincount(bin_idx, counts, n_bins) for counts in sums)
    nouns = buckets[noun_counts[1:] >= NOUN_RATIO_THRESHOLD * word_counts[1:]]
    return _WordStats(
        replace(lexicon, nouns=nouns),
        buckets,
        np.log2((word_counts.sum() + PRIOR_TOKENS) / word_counts[1:]),
    )


def _build_item_windows(
    items: DataFrame, word_stats: _WordStats, config: MatchConfig
) -> DataFrame:
    """Return each informative `window` per item and `view`, with its `item_start` and `slots` (null for literals)."""

    def extract_view_windows(
        batch: pa.RecordBatch, templates: Templates, view_id: int
    ) -> Iterator[pa.RecordBatch]:
        view = templates.view(VIEWS[view_id])
        widths = np.minimum(np.bincount(view.rows), config.window_tokens)
        word_bits = word_stats.bits[
            lookup_sorted(
                word_stats.buckets, to_word_buckets(templates.values[view.bounds[:-1]])
            )
        ]
        bits = np.where(view.is_placeholder, PLACEHOLDER_BITS, word_bits)
        slots = pa.array(view.values.view(np.int64), mask=~view.is_placeholder)
        literal_threshold = (
            config.sure_literals if VIEWS[view_id] else config.sure_tokens
        )
        for width in set(widths[widths > 0].tolist()):
            starts, hashes = view.windows(width)
            element_idx = starts[:, None] + np.arange(width)
            n_literals = (~view.is_placeholder[element_idx]).sum(axis=1)
            is_informative = (n_literals >= literal_threshold) | (
                bits[element_idx].sum(axis=1) >= config.min_bits
            )
            # A window without placeholders is identical in every view, so emit it only for the first view.
            is_usable = (
                is_informative
                & (widths[view.rows[starts]] == width)
                & ((n_literals < width) | (view_id == 0))
            )
            starts, rows = starts[is_usable], view.rows[starts[is_usable]]
            window_batch = _build_window_batch(
                batch, view, starts, hashes[is_usable] + view_id, width, slots
            )
            for name, column in {
                "item_tokens": np.diff(templates.offsets)[rows],
                "first_token": view.bounds[starts] - templates.offsets[rows],
                "last_token": view.bounds[starts + width] - 1 - templates.offsets[rows],
                "view": np.full(len(rows), view_id),
            }.items():
                window_batch = window_batch.append_column(name, pa.array(column))
            yield window_batch

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            templates = Templates.of(batch["text"], word_stats.lexicon)
            for view_id in range(len(VIEWS)):
                yield from extract_view_windows(batch, templates, view_id)

    windows = items.mapInArrow(
        extract_windows, f"item_id bigint, {_WINDOW_SCHEMA}, {_ITEM_SCHEMA}"
    ).distinct()
    return windows.withColumnsRenamed(
        {"text_hash": "item_hash", "start": "item_start", "values": "slots"}
    )


def _build_document_windows(
    documents: DataFrame, item_windows: DataFrame, word_stats: _WordStats
) -> DataFrame:
    """Return each document `window` that passes the Bloom filter, with its `start` and its elements' `values`."""
    shapes = [
        tuple(shape)
        for shape in item_windows.groupBy("view", size("slots")).count().collect()
    ]
    n_bits = min(
        max(
            FILTER_BITS_PER_WINDOW * sum(count for *_, count in shapes), MIN_FILTER_BITS
        ),
        MAX_FILTER_BITS,
    )
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_bits)
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            templates = Templates.of(batch["text"], word_stats.lexicon)
            views = {
                view_id: templates.view(VIEWS[view_id])
                for view_id in {shape[0] for shape in shapes}
            }
            for view_id, width, _ in shapes:
                starts, hashes = views[view_id].windows(width)
                hashes = hashes + view_id
                values = pa.array(views[view_id].values.view(np.int64))
                bit_idx = (hashes >> 1) % n_bits
                is_candidate = (
                    broadcast_filter.value[bit_idx >> 6] >> (bit_idx & 63) & 1
                ).astype(bool)
                yield _build_window_batch(
                    batch,
                    views[view_id],
                    starts[is_candidate],
                    hashes[is_candidate],
                    width,
                    values,
                )

    return documents.mapInArrow(extract_windows, f"doc_id bigint, {_WINDOW_SCHEMA}")


def _build_window_batch(
    batch: pa.RecordBatch,
    view: TemplateView,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
    values: pa.Array,
) -> pa.RecordBatch:
    rows = view.rows[starts]
    window_values = build_list_array(
        values.take((starts[:, None] + np.arange(width)).ravel()),
        np.full(len(starts), width),
    )
    keys = batch.drop_columns("text").take(rows)
    columns = [*keys.columns, hashes.view(np.int64), view.places[starts], window_values]
    return pa.record_batch(
        columns, names=[*keys.column_names, "window", "start", "values"]
    )


def _build_bloom_filter(item_windows: DataFrame, n_bits: int) -> np.ndarray:
    bit_indices = item_windows.select(
        (shiftrightunsigned("window", 1) % n_bits).cast("int").alias("bit")
    )
    word_mask = bit_or(expr("shiftleft(1L, bit % 64)")).alias("word")
    nonzero_words = (
        bit_indices.groupBy(shiftright("bit", 6).alias("place"))
        .agg(word_mask)
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return bitset.view(np.uint64)
