"""Versioned output tables that stay consistent when a job is interrupted or retried.

Each write is a regular Spark write to a new numbered version directory, and is committed once Spark writes the
`_SUCCESS` marker there. Writes are therefore atomic for readers, and nothing is ever deleted. A write can have a name,
such as a delivery name, that acts as an idempotency key: names already committed are skipped, so retries are safe.
Concurrent writers get separate directories, and a lease serializes changes to tables marked as `shared`.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfcast.operators.frames import create_literal_df, union_by_name
from shelfcast.sources import files
from shelfcast.sources.leases import Lease

MAX_DELTAS = 16
"""Reads merge the deltas since the last full snapshot. This many deltas trigger compaction into a new snapshot."""

MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
"""Writer option that enables the `_SUCCESS` marker regardless of the cluster default."""

_FULL, _DELTA = "full", "delta"
_NUMBERED = "[0-9]" * 8
_EARLIER_NAMES = "_names"


@dataclass(frozen=True)
class VersionedOutput:
    """An output stored as numbered version directories, in any file format."""

    spark: SparkSession
    path: str

    def has(self, name: str) -> bool:
        """Return whether a write with this name was committed, even if its directory has since expired."""
        is_recorded = files.exists(
            self.spark,
            files.join(self.path, _EARLIER_NAMES, _escape_path_segment(name)),
        )
        return is_recorded or bool(
            self._finished(
                f"{_NUMBERED}-{{{_FULL},{_DELTA}}}-{_escape_path_segment(name)}"
            )
        )

    def write(
        self, writer: DataFrameWriter, name: str | None = None, delta: bool = False
    ) -> None:
        """Save `writer` to the next version directory, unless a write with this name is already committed."""
        if name is None or not self.has(name):
            writer.options(**MARK_SUCCESS).save(self.begin(name, delta))

    def begin(self, name: str | None = None, delta: bool = False) -> str:
        """Reserve and return the next version directory. The caller's write must create the `_SUCCESS` marker there."""
        for superseded_path in [] if delta else self.current():
            for write_name in _split_file_name(superseded_path)[2:]:
                files.create_exclusive(
                    self.spark, files.join(self.path, _EARLIER_NAMES, write_name)
                )
        existing_paths = files.glob(self.spark, self.path, f"{_NUMBERED}-*")
        version = (
            int(_split_file_name(existing_paths[-1])[0]) + 1 if existing_paths else 1
        )
        while not files.create_exclusive(
            self.spark, files.join(self.path, "_numbers", str(version))
        ):
            version += 1
        parts = [
            f"{version:08d}",
            _DELTA if delta else _FULL,
            *([] if name is None else [_escape_path_segment(name)]),
        ]
        return files.qualify_path(self.spark, files.join(self.path, "-".join(parts)))

    def exclusive(self, *scope: str) -> Lease:
        """Wait for and acquire the output's writer lease, or an independent lease for `scope` if given."""
        return Lease.wait_for(self.spark, self.lease_folder(*scope or ["writer"]))

    def lease_folder(self, *scope: str) -> str:
        """Return the lease directory for `scope`."""
        return files.join(self.path, "_leases", *scope)

    def named(self) -> dict[str, str]:
        """Map the name of each committed, named write to its directory, oldest first."""
        folders = self._finished(f"{_NUMBERED}-*-*")
        return {
            unquote(_split_file_name(folder)[2].replace("~", "%")): folder
            for folder in folders
        }

    def current(self) -> list[str]:
        """Return the directories of the current output: the latest full snapshot and the deltas after it."""
        committed = self._finished(f"{_NUMBERED}-*")
        snapshot_index = max(
            (
                i
                for i, path in enumerate(committed)
                if _split_file_name(path)[1] == _FULL
            ),
            default=0,
        )
        return committed[snapshot_index:]

    def latest(self) -> str:
        """Return the directory of the latest committed write."""
        if not (current := self.current()):
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return current[-1]

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer use, which a retention policy can expire."""
        current = self.current()
        return [
            path
            for path in files.glob(self.spark, self.path, f"{_NUMBERED}-*")
            if current and path < current[0]
        ]

    def _finished(self, pattern: str) -> list[str]:
        return [
            path.rpartition("/")[0]
            for path in files.glob(self.spark, self.path, f"{pattern}/_SUCCESS")
        ]


@dataclass(frozen=True)
class StoredTable(VersionedOutput):
    """A Parquet table that supports overwrite, append and, if it has a `key`, upsert.

    A `shared` table supports concurrent creation and upserts; other tables assume a single writer. Set `distinct_keys`
    if each write is expected to have unique keys, so reads skip deduplicating them. The result is the same either way.
    """

    schema: StructType | str | None = None
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    shared: bool = False
    distinct_keys: bool = False

    def replace(self, rows: DataFrame, name: str | None = None) -> None:
        """Overwrite the table with `rows`."""
        self.write(self._writer(rows), name)

    def create_if_absent(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` if it has no committed writes."""
        with self._turn():
            if not self.current():
                self.replace(rows)

    def upsert(self, rows: DataFrame, name: str | None = None) -> None:
        """Upsert `rows`, replacing all existing rows with a matching key. Only `rows` are written, as a delta."""
        with self._turn():
            if len(self.current()) > MAX_DELTAS:
                self.replace(self.read().hint("rebalance", *self.partition_by))
            self.write(self._writer(rows), name, delta=True)

    def read(self) -> DataFrame:
        """Read a snapshot that later writes don't affect. An unwritten table reads as empty if it has a `schema`."""
        parts = [self._scan(path) for path in self.current()]
        if not parts:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return create_literal_df(self.spark, [], self.schema)
        if len(parts) == 1 or not self.key:
            return union_by_name(parts)

        # Resolve the latest write per key among the deltas, so the usually much larger base only needs an anti join.
        base, key = parts[0], list(self.key)
        deltas = union_by_name(
            part.withColumn("_write", lit(index))
            for index, part in enumerate(parts[1:])
        )
        latest_writes = deltas.groupBy(*key).agg(F.max("_write").alias("_write"))
        upserts = (
            deltas
            if len(parts) == 2
            else deltas.join(latest_writes, [*key, "_write"], "left_semi")
        )
        upsert_keys = deltas.select(*key) if self.distinct_keys else latest_writes
        return (
            base.join(upsert_keys, key, "left_anti")
            .unionByName(upserts.drop("_write"))
            .select(*base.columns)
        )

    def _turn(self) -> AbstractContextManager:
        """Lock a shared table for writing. Otherwise a full snapshot could supersede a concurrent, unseen change."""
        return self.exclusive() if self.shared else nullcontext()

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet").partitionBy(*self.partition_by)

    def _scan(self, path: str) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(path)


def publish(
    rows: DataFrame, folder: str, *names: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `folder/names` with `rows`, and return the table read back from storage."""
    table = StoredTable(
        rows.sparkSession,
        files.join(folder, *names),
        rows.schema,
        partition_by=partition_by,
    )
    table.replace(rows)
    return table.read()


def quarantine(rejected_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish rows that failed input validation to `quarantine/name`."""
    return publish(rejected_df, folder, "quarantine", name)


def read_published(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Read the latest version of a table written by `publish`."""
    return StoredTable(spark, files.join(folder, *names)).read()


def _split_file_name(path: str) -> list[str]:
    return path.rpartition("/")[2].split("-", 2)


def _escape_path_segment(name: str) -> str:
    return quote(name, safe="").replace("~", "%7E").replace("%", "~")
