"""Read corpus tables and prepare the standard document input shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, log2, make_valid_utf8

from shelfcast.session import apply_defaults
from shelfcast.sources import files

LEVELS_PER_DOUBLING = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `data_dir/name.parquet`."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the sanitized `text`, so that input columns cannot collide with an operator's own."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since several copies of each batch are held off-heap."""
    apply_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def filter_most_frequent(df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Keep the rows whose positive `count_col` meets the lowest threshold that leaves at most `limit` rows.

    The threshold comes from a histogram of a few hundred bins, which avoids sorting or collecting the data itself.
    """
    level = floor(log2(count_col) * LEVELS_PER_DOUBLING)
    for bin_level, n_rows in sorted(df.groupBy(level).count().collect(), reverse=True):
        limit -= n_rows
        if limit < 0:
            return df.filter(level > bin_level)
    return df
