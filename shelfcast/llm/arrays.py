"""Vectorized helpers for executor-side code: flat text buffers, ragged array indexing and hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
"""Target bytes of text that a task processes at a time. A longer text is never split across slices."""

_SPANS_PER_BATCH = 1 << 14

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into non-empty batches with about `slice_bytes` bytes in their `text` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            get_run_offsets(sizes_to_offsets(sizes)[:-1] // slice_bytes)
        ):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers are reused and would otherwise retain their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their boundary offsets."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), sizes_to_offsets(
        [len(text) for text in texts]
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element i contains the bytes of `data[offsets[i]:offsets[i + 1]]`."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def build_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of consecutive ranges to start offsets, followed by the end offset of the last range."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_range_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the `offsets` range that contains each position. `positions` must be sorted ascending."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
    )


def expand_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, k) with 0 <= k < `sizes[i]`, in order, as two parallel arrays."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) - sizes_to_offsets(sizes)[range_idx]


def get_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def find_nonzero_runs(
    labels: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of equal non-zero `labels`. Runs are also split at `offsets`."""
    is_boundary = np.ones(len(labels) + 1, bool)
    is_boundary[1:-1] = labels[1:] != labels[:-1]
    is_boundary[offsets] = True
    is_nonzero = labels.astype(bool, copy=False)
    starts = np.flatnonzero(is_boundary[:-1] & is_nonzero)
    return starts, np.flatnonzero(is_boundary[1:] & is_nonzero) + 1 - starts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[get_run_offsets(values)[:-1]]


def lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in `keys`, or -1 if it is missing. `keys` must be sorted ascending."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective 64-bit SplitMix64 mixing function."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN
    hashes ^= hashes >> 30
    hashes *= _FIRST_MIX
    hashes ^= hashes >> 27
    hashes *= _SECOND_MIX
    hashes ^= hashes >> 31
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of `data`, reading eight bytes at a time."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    word_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPANS_PER_BATCH):
        batch = slice(batch_start, batch_start + _SPANS_PER_BATCH)
        sizes = lengths[batch] * data.itemsize
        word_counts = (sizes + 7) >> 3
        span_idx, word_idx = expand_ranges(word_counts)
        remaining = (sizes[span_idx] - 8 * word_idx).view(np.uint64)
        words = word_view[starts[batch][span_idx] * data.itemsize + 8 * word_idx] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        hashes[batch] = np.add.reduceat(
            mix_hash64(words + remaining * _GOLDEN), sizes_to_offsets(word_counts)[:-1]
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` hashes, indexed by window start."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        window_hashes *= _GOLDEN
        window_hashes += hashes[offset : offset + num_windows]
    return mix_hash64(window_hashes)
