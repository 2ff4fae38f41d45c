"""Executor-side directory listing and CSV record splitting, for files that Spark's built-in readers handle poorly.

The built-in readers skip names starting with `.` or `_`, and read a multiline CSV file in a single task.
Tasks access files through PyArrow, which supports shared disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import codecs
import os
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20
"""Number of bytes a task reads at a time."""

MAX_RECORD_BYTES = 1 << 28
"""Maximum record size. A longer record is an error, most likely from an unclosed quote consuming much of the file."""

# Supported URI schemes, mapped to their PyArrow equivalents.
_SCHEMES = {
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_QUOTE, _COMMA, _LINE_FEED, _RETURN = b'",\n\r'


class FolderListingDataSource(DataSource):
    """The `folder_listing` data source: recursively lists the relative `file_path` and `size` of a directory's files.

    All listing happens on executors, in `tasks` partitions. Every task lists the top `shared_levels` levels, whose
    entries are hash-partitioned by path. Only the assigned task fetches a file's size or walks a deeper subtree.
    """

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return "file_path string, size bigint"

    def reader(self, schema: object) -> DataSourceReader:
        num_tasks = int(self.options.get("tasks", 8))
        shared_levels = int(self.options.get("shared_levels", 2))
        if min(num_tasks, shared_levels) < 1:
            raise ValueError("tasks and shared_levels must be at least 1")
        return _FolderListingReader(self.options["path"], num_tasks, shared_levels)


@dataclass
class _FolderListingReader(DataSourceReader):
    folder: str
    tasks: int
    shared_levels: int

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(partition_id) for partition_id in range(self.tasks)]

    def read(self, partition: InputPartition) -> Iterator[tuple[str, int]]:
        filesystem, root = locate(self.folder)

        def walk(prefix: str, level: int) -> Iterator[tuple[str, int]]:
            for name, is_directory, size in _entries(filesystem, f"{root}/{prefix}"):
                path = prefix + name
                is_assigned = (
                    level > self.shared_levels
                    or zlib.crc32(os.fsencode(path)) % self.tasks == partition.value
                )
                if is_directory and (is_assigned or level < self.shared_levels):
                    yield from walk(f"{path}/", level + 1)
                elif is_assigned:
                    yield path, (
                        filesystem.get_file_info(f"{root}/{path}").size
                        if size is None
                        else size
                    )

        return walk("", 1)


class QuoteStateTransition(NamedTuple):
    """How a byte range changes the parser's quote state, independent of the state at its start.

    `resets` is true if the range contains a position after which the parser is always outside quotes. `toggles` counts
    the state flips since the last reset, or since the start of the range if there is none. `last_quote` is the offset
    of the last quote that resets or toggles the state, or -1.
    """

    resets: bool = False
    toggles: int = 0
    last_quote: int = -1


@dataclass(frozen=True)
class ByteRange:
    """The byte range `[start, end)` of a CSV file.

    `in_quotes` is true if the range starts inside a quoted field. `stray_quote` is the offset of an opening quote that
    is never closed. It is treated as a literal character, so that it corrupts only its own line.
    """

    start: int
    end: int
    in_quotes: bool = False
    stray_quote: int = -1

    def quoting(self, file: pa.NativeFile) -> QuoteStateTransition:
        """Compute this range's quote state transition, independently of all other ranges."""
        resets, toggles, last_quote = QuoteStateTransition()
        for offset in range(self.start, self.end, CHUNK_BYTES):
            quote_offsets, is_field_start = _find_odd_quote_runs(
                file, file.read_at(min(CHUNK_BYTES, self.end - offset), offset), offset
            )
            if len(quote_offsets):
                resets = resets or not is_field_start.all()
                last_quote = int(quote_offsets[-1])
                toggles = int(_count_toggles_since_reset(is_field_start, toggles)[-1])
        return QuoteStateTransition(resets, toggles, last_quote)

    def records(self, file: pa.NativeFile) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield batches of record offsets and bytes, excluding line terminators, empty lines and a leading BOM.

        A record belongs to the range containing the preceding line terminator, and is read in full even if it extends
        past the end of that range.
        """
        record_start = None if self.start else _get_offset_after_bom(file)
        buffer = b""
        buffer_offset = record_start or self.start
        range_end = max(self.end, record_start or 0)
        for chunk, record_ends in self._chunks(file, buffer_offset):
            buffer += chunk
            bounds = (
                record_ends
                if record_start is None
                else np.concatenate([[record_start], record_ends])
            )
            bounds = bounds[: np.searchsorted(bounds, range_end, side="right") + 1]
            offsets, records = (
                _split_records(buffer, bounds - buffer_offset)
                if len(bounds) > 1
                else ((), None)
            )
            if len(offsets):
                yield offsets + buffer_offset, records
            record_start = bounds[-1] if len(bounds) else None
            next_offset = (
                buffer_offset + len(buffer) if record_start is None else record_start
            )
            if next_offset > range_end:
                return
            buffer = buffer[next_offset - buffer_offset :]
            buffer_offset = next_offset
            if len(buffer) > MAX_RECORD_BYTES:
                raise ValueError(
                    f"the record at byte {record_start} is over {MAX_RECORD_BYTES} bytes long"
                )

    def _chunks(
        self, file: pa.NativeFile, start: int
    ) -> Iterator[tuple[bytes, np.ndarray]]:
        """Yield chunks from `start` with the offset after each unquoted line feed. EOF is the final record boundary."""
        toggles, size = [int(self.in_quotes)], file.size()
        for offset in range(start, size, CHUNK_BYTES):
            chunk = file.read_at(min(CHUNK_BYTES, size - offset), offset)
            quote_offsets, is_field_start = _find_odd_quote_runs(file, chunk, offset)
            toggles = _count_toggles_since_reset(
                is_field_start & (quote_offsets != self.stray_quote), toggles[-1]
            )
            newline_offsets = (
                np.flatnonzero(np.frombuffer(chunk, np.uint8) == _LINE_FEED) + offset
            )
            yield chunk, newline_offsets[
                toggles[np.searchsorted(quote_offsets, newline_offsets)] % 2 == 0
            ] + 1
        yield b"", np.array([size])


def is_supported_path(path: str) -> bool:
    """Return whether a fully qualified path has a scheme that tasks can open."""
    return path.partition(":")[0] in ("file", *_SCHEMES)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to a PyArrow filesystem and a path within it."""
    scheme, _, remainder = path.partition(":")
    if not is_supported_path(path):
        raise ValueError(
            f"tasks can't open {path}; they know the schemes file, {', '.join(_SCHEMES)}"
        )
    if scheme == "file":
        return fs.LocalFileSystem(), remainder
    return fs.FileSystem.from_uri(f"{_SCHEMES[scheme]}:{quote(remainder, safe='/:@')}")


def open_file(path: str) -> pa.NativeFile:
    """Open the file at a fully qualified path for random-access reads."""
    filesystem, fs_path = locate(path)
    return filesystem.open_input_file(fs_path)


def _entries(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[tuple[str, bool, int | None]]:
    """Yield `(name, is_directory, size)` for each directory entry. `size` is None if the listing doesn't provide it."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(directory) as entries:
            yield from (
                (entry.name, entry.is_dir(), None)
                for entry in entries
                if entry.is_dir() or entry.is_file()
            )
    else:
        for entry in filesystem.get_file_info(fs.FileSelector(directory.rstrip("/"))):
            yield entry.base_name, entry.type == fs.FileType.Directory, entry.size


def _get_offset_after_bom(file: pa.NativeFile) -> int:
    """Return the offset after the UTF-8 byte-order mark (BOM), or 0 if there is none."""
    return len(codecs.BOM_UTF8) * (
        file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
    )


def _find_odd_quote_runs(
    file: pa.NativeFile, chunk: bytes, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the file offset of each odd-length quote run starting in `chunk`, and whether it is at a field start.

    `offset` is the chunk's position in the file. Even-length runs don't change the quote state. An odd-length run
    closes an open quoted field. Otherwise, it opens one if it directly follows a comma or line feed, and is literal
    text if not, as in `12" vinyl`.
    """
    parts = [file.read_at(1, offset - 1) if offset else b"\n", chunk]
    end = offset + len(chunk)
    while parts[-1].endswith(b'"') and end < file.size():
        lookahead = file.read_at(min(CHUNK_BYTES, file.size() - end), end)
        parts.append(lookahead[: len(lookahead) - len(lookahead.lstrip(b'"')) + 1])
        end += len(lookahead)
    byte_values = np.frombuffer(b"".join(parts), np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(byte_values == _QUOTE, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    starts = starts[(starts > 0) & ((ends - starts) % 2 == 1)]
    quote_offsets = starts - 1 + offset
    is_field_start = np.isin(byte_values[starts - 1], (_COMMA, _LINE_FEED))
    return quote_offsets, (
        is_field_start
        if offset > len(codecs.BOM_UTF8)
        else is_field_start | (quote_offsets == _get_offset_after_bom(file))
    )


def _count_toggles_since_reset(
    is_field_start: np.ndarray, initial_count: int
) -> np.ndarray:
    """Return the toggle count before the first run from `_find_odd_quote_runs` and after each. Odd means in quotes."""
    running_count = np.arange(len(is_field_start) + 1) + initial_count
    return running_count - np.maximum.accumulate(
        np.where(np.insert(is_field_start, 0, True), 0, running_count)
    )


def _split_records(data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Split `data` at `bounds` and return the offsets and bytes of the non-empty records, without line terminators."""
    starts = bounds[:-1]
    ends = bounds[1:].copy()
    byte_values = np.frombuffer(data + b"\0", np.uint8)
    for byte in (_LINE_FEED, _RETURN):
        ends -= (ends > starts) & (byte_values[ends - 1] == byte)
    offsets = np.stack([starts, ends], axis=1).ravel().astype(np.int32)
    non_empty_indices = np.flatnonzero(ends > starts)
    records_and_terminators = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return starts[non_empty_indices], records_and_terminators.take(
        2 * non_empty_indices
    )
