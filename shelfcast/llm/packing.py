"""Pack tokenised documents into training sequences with online, bounded-space bin packing.

Each partition is packed as it is read, using a fixed number of open windows, so no text is shuffled. Only the windows
still open at the end of a partition are shuffled, to be merged with those from a bounded number of other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, floor, inline, shiftright, substr
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.arrays import (
    SLICE_BYTES,
    lookup_sorted,
    hash_spans,
    release_memory,
    text_bytes,
    slice_text_batches,
)
from shelfcast.llm.corpus import select_id_and_text, configure_arrow_batch_size
from shelfcast.llm.pretokens import SharedTokenizer
from shelfcast.scratch import materialize

ID_BYTES = 4
PARTITIONS_PER_MERGE = 8
REMEMBERED_BYTES = 1 << 25
"""A task clears its pre-token cache once the cache exceeds this many bytes."""

_SERIAL_BITS = 32
_SEQUENCES_PER_BATCH = 256
_PIECE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of token `ids`, at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class OpenSequence:
    """A sequence that is being filled."""

    sequence_id: int
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece | None:
        """Append as much of the piece as fits and return the remainder, if any."""
        n_tokens = min(self.room, len(piece.ids))
        self.pieces.append(piece._replace(ids=piece.ids[:n_tokens].copy()))
        self.room -= n_tokens
        return (
            piece._replace(start=piece.start + n_tokens, ids=piece.ids[n_tokens:])
            if n_tokens < len(piece.ids)
            else None
        )


@dataclass(frozen=True)
class BestFitPacker:
    """Best-fit packing into sequences of `length` tokens, with at most `open_windows` open at a time.

    A window is full when its remaining capacity is at most `max_padding` tokens. A document that fits in one sequence
    is split only to fill a window that would otherwise be emitted before it is full.
    """

    length: int = 2048
    open_windows: int = 128
    max_padding: int = 8

    def __post_init__(self) -> None:
        if self.open_windows < 1 or not 0 <= self.max_padding < self.length:
            raise ValueError(
                "open_windows must be at least 1, and max_padding from 0 to below length"
            )

    def pack(
        self, documents: Iterable[Piece], sequence_ids: Iterator[int]
    ) -> Iterator[OpenSequence]:
        """Yield each window as it becomes full, then the remaining partial windows."""
        sort_key, windows = attrgetter("room"), []
        for piece in documents:
            while piece:
                best_idx = bisect_left(windows, len(piece.ids), key=sort_key)
                if best_idx < len(windows):
                    window = windows.pop(best_idx)
                elif (
                    len(windows) < self.open_windows
                    or len(piece.ids) >= self.length - self.max_padding
                ):
                    window = OpenSequence(next(sequence_ids), self.length)
                else:
                    window = windows.pop(0)
                piece = window.take(piece)
                if window.room <= self.max_padding:
                    yield window
                else:
                    insort(windows, window, key=sort_key)
        yield from windows

    def merge(self, partial_windows: Iterable[OpenSequence]) -> Iterator[OpenSequence]:
        """Move pieces from the emptiest windows into the fullest, leaving at most one partial window."""
        windows = sorted(partial_windows, key=attrgetter("room", "sequence_id"))
        while windows:
            window = windows.pop(0)
            while windows and window.room > self.max_padding:
                source = windows[-1]
                if remainder := window.take(source.pieces.pop()):
                    source.pieces.append(remainder)
                source.room += len(window.pieces[-1].ids)
                if not source.pieces:
                    windows.pop()
            yield window


class PreTokenCache:
    """A cache of token `ids` by pre-token. Lookups search a sorted hash index, then compare text to rule out collisions.

    Only the queried pre-tokens are hashed. Arrow's `index_in` would rehash every cached entry on each call.
    """

    def __init__(self) -> None:
        self.ids = pa.array([], pa.list_(pa.uint32()))
        self._texts = pa.array([], pa.string())
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes
            for array in (self.ids, self._texts, self._hashes, self._places)
        )

    def places_of(
        self, pre_tokens: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> np.ndarray:
        """Return the index in `ids` of each pre-token, encoding and caching any misses. Inputs must be distinct."""
        data, offsets = text_bytes(pre_tokens)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        hash_order = np.argsort(hashes)
        indices = np.full(len(hashes), -1)
        matches = lookup_sorted(self._hashes, hashes[hash_order])
        hash_hits = hash_order[matches >= 0]
        candidates = self._places[matches[matches >= 0]]
        is_text_match = pc.equal(
            self._texts.take(candidates), pre_tokens.take(hash_hits)
        ).to_numpy(False)
        indices[hash_hits[is_text_match]] = candidates[is_text_match]

        misses = pre_tokens.filter(indices < 0)
        miss_order = hash_order[indices[hash_order] < 0]
        indices[indices < 0] = len(self._texts) + np.arange(len(misses))
        insert_positions = np.searchsorted(self._hashes, hashes[miss_order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[miss_order])
        self._places = np.insert(self._places, insert_positions, indices[miss_order])
        self._texts, self.ids = pa.concat_arrays(
            [self._texts, misses]
        ), pa.concat_arrays([self.ids, encode(misses)])
        return indices


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packer: BestFitPacker = BestFitPacker(),
) -> DataFrame:
    """Encode each text with a `tokenizers` JSON file, append `end_id`, and pack all token ids into sequences.

    Each row has a unique `sequence_id`, `n_tokens`, the unpadded `ids` as little-endian unsigned 32-bit integers, and
    its `pieces`: `doc_id`, `start` in the document, `length`, `doc_tokens` and `offset` in the sequence. Each token is
    in exactly one piece. All sequences are full, except at most one per `PARTITIONS_PER_MERGE` partitions.

    Null or empty text encodes to just `end_id`, and long text spans multiple sequences. Duplicate rows and rows with a
    null id are packed normally. Which documents share a sequence depends on input order and partitioning. Other
    columns are ignored, and empty input produces an empty result.
    """
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer = SharedTokenizer.from_file(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << _SERIAL_BITS)
        return _to_sequence_batches(
            packer.pack(encode_documents(batches, tokenizer, end_id), sequence_ids)
        )

    def merge_partial_sequences(partial_sequences: pa.Table) -> pa.Table:
        release_memory()
        windows = (
            _reopen_sequence(sequence, packer.length)
            for sequence in partial_sequences.to_pylist()
        )
        return pa.Table.from_batches(
            _to_sequence_batches(packer.merge(windows)), _SEQUENCE
        )

    # Materialize so that both branches below see the same packing even if a task is retried.
    packed = materialize(
        select_id_and_text(docs).mapInArrow(
            pack_partition, from_arrow_schema(_SEQUENCE)
        )
    )
    is_full = col("n_tokens") >= packer.length - packer.max_padding
    merge_key = floor(shiftright("sequence_id", _SERIAL_BITS) / PARTITIONS_PER_MERGE)
    merged = (
        packed.where(~is_full)
        .groupBy(merge_key.alias("group"))
        .applyInArrow(merge_partial_sequences, packed.schema)
    )
    return packed.where(is_full).unionByName(merged)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, adding `ids_crc32`, the checksum of its stored token ids."""
    ids = substr(
        "ids",
        (col("offset") * ID_BYTES + 1).cast("int"),
        (col("length") * ID_BYTES).cast("int"),
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, end_id: int
) -> Iterator[Piece]:
    """Yield each row's token ids as one piece. Only pre-tokens missing from the task's cache go to the tokenizer."""
    loaded_tokenizer = tokenizer.load()
    cache = PreTokenCache()
    for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
        if cache.nbytes > REMEMBERED_BYTES:
            cache = PreTokenCache()
        release_memory()
        pre_tokens = tokenizer.pre_tokenize(batch["text"])
        cache_indices = cache.places_of(
            pre_tokens.distinct,
            lambda misses: tokenizer.encode_each(loaded_tokenizer, misses),
        )
        encoded = cache.ids.take(cache_indices[pre_tokens.indexes])
        ids = encoded.values.to_numpy()
        doc_offsets = encoded.offsets.to_numpy()[pre_tokens.offsets].tolist()
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), doc_offsets, doc_offsets[1:]
        ):
            yield Piece(
                doc_id, 0, end - start + 1, np.append(ids[start:end], np.uint32(end_id))
            )


def _to_sequence_batches(windows: Iterator[OpenSequence]) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(windows, _SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(
            [_finalize_sequence(window) for window in batch], _SEQUENCE
        )


def _finalize_sequence(window: OpenSequence) -> dict:
    pieces, n_tokens = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    ids = np.concatenate([piece.ids for piece in window.pieces]).astype("<u4").tobytes()
    return {
        "sequence_id": window.sequence_id,
        "n_tokens": n_tokens,
        "ids": ids,
        "pieces": pieces,
    }


def _reopen_sequence(sequence: dict, length: int) -> OpenSequence:
    window = OpenSequence(sequence["sequence_id"], length)
    ids = np.frombuffer(sequence["ids"], "<u4")
    for piece in sequence["pieces"]:
        piece_ids = ids[piece["offset"] : piece["offset"] + piece["length"]]
        window.take(
            Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], piece_ids)
        )
    return window
