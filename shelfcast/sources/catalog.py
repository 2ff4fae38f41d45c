"""Catalog views that give a stable name to outputs whose directory changes with every write.

With a shared metastore, the views are also visible to other sessions and SQL tools. They only reference files:
dropping a view deletes no data, and it can be recreated from the output directory.
"""

import re
import threading

from pyspark.sql import SparkSession

_catalog_lock = threading.Lock()


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Define the view `name` (or `database.name`) as `query`. Alters it in place, so readers never find it missing."""
    view = ".".join(map(quoted, name.split(".")))
    with _catalog_lock:
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
        )


def sanitize_identifier(text: str) -> str:
    """Replace each character that is invalid in a catalog identifier with an underscore."""
    return re.sub(r"\W", "_", text, flags=re.ASCII)


def quoted(identifier: str) -> str:
    """Quote a SQL identifier with backticks, escaping any that it contains."""
    return "`" + identifier.replace("`", "``") + "`"
