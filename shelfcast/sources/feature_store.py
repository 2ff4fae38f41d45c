"""Feature table storage, partitioned and bucketed so that downstream jobs avoid shuffles and unnecessary reads.

The table is partitioned by month, with one file per bucket in each partition, sorted by the series key. Filters on
`period` therefore prune partitions, and windows or joins on the series key need no shuffle. Spark stores bucketing
metadata in the catalog rather than in the files, so each write also saves its layout next to the data, which lets any
session register the table again.
"""

import hashlib
import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.operators.profiling import MissingValueAudit
from shelfcast.sources import files
from shelfcast.sources.catalog import quoted
from shelfcast.sources.store import MARK_SUCCESS, VersionedOutput

SERIES_PER_BUCKET = 50_000
"""Target series per bucket, low enough for a task to sort its bucket's wide rows by month without spilling."""


def choose_num_buckets(spark: SparkSession, n_series: int = 0) -> int:
    """Return the smaller of the core and shuffle partition counts, or a multiple of it if `n_series` needs more."""
    n_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return n_tasks * max(math.ceil(n_series / SERIES_PER_BUCKET / n_tasks), 1)


class FeatureStore:
    """The `features` table in an output directory. As with other outputs, each overwrite creates a new version."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._versions = VersionedOutput(spark, files.join(output_dir, "features"))

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(
            files.exists(self._spark, _layout_path(folder))
            for folder in self._versions.current()
        )

    def replace(
        self, rows: DataFrame, key: Sequence[str], buckets: int | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and return their `count_missing_values` report, computed during the write.

        `buckets` limits the parallelism of bucketed reads and defaults to the smaller of the core and shuffle
        partition counts. Input that is already partitioned this way is not shuffled again.
        """
        buckets = buckets or choose_num_buckets(self._spark)
        folder = self._versions.begin()
        audit = MissingValueAudit(rows.repartition(buckets, *key))
        layout = {
            "schema": rows.schema.jsonValue(),
            "key": list(key),
            "buckets": buckets,
        }
        files.write_text(self._spark, _layout_path(folder), json.dumps(layout))

        writer = (
            audit.rows.write.format("parquet")
            .partitionBy("period")
            .bucketBy(buckets, *key)
            .sortBy(*key)
        )
        writer.options(**MARK_SUCCESS, path=folder).saveAsTable(_table_name(folder))
        return audit.report()

    def read(self) -> DataFrame:
        """Read the latest version with its layout registered in the catalog. Later writes don't affect the result."""
        folder = self._versions.latest()
        layout = json.loads(files.read_text(self._spark, _layout_path(folder)))
        table_name = _table_name(folder)
        schema = StructType.fromJson(layout["schema"])
        key = ", ".join(map(quoted, layout["key"]))
        if not self._spark.catalog.tableExists(table_name):
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"PARTITIONED BY (period) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout['buckets']:d} BUCKETS "
                "LOCATION :folder",
                args={"folder": folder},
            )
            self._spark.catalog.recoverPartitions(table_name)
        return self._spark.table(table_name).select(*map(quoted, schema.names))


def _table_name(folder: str) -> str:
    return f"features_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def _layout_path(folder: str) -> str:
    table_dir, _, version = folder.rpartition("/")
    return files.join(table_dir, "_layouts", f"{version}.json")
