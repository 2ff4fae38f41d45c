"""File system helpers built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import re
from collections.abc import Sequence
from contextlib import closing
from pathlib import Path

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host, in the same format as `glob`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match `pattern`."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def get_split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input split size in bytes."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return a file's modification time in seconds since the Unix epoch."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version string built from a file's size and modification time."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def create_exclusive(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file and return whether this call created it. Only one concurrent caller succeeds.

    This guarantee requires storage with exclusive file creation, such as POSIX file systems and HDFS.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        # Hadoop's local file system uses a non-atomic check-then-create, so two callers could both succeed.
        if fs.getUri().getScheme() == "file":
            local_path = Path(fs.makeQualified(hadoop_path).toUri().getPath())
            local_path.parent.mkdir(parents=True, exist_ok=True)
            local_path.touch(exist_ok=False)
        else:
            fs.create(hadoop_path, False).close()
    except (FileExistsError, Py4JJavaError):
        if fs.exists(hadoop_path):
            return False
        raise
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Assumes no concurrent access."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a scratch directory created by this application for deletion on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(folder))
    fs, hadoop_path = _get_filesystem_and_path(spark, join(escaped_folder, pattern))
    return fs.globStatus(hadoop_path) or []


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
