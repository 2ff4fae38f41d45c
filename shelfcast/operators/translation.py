"""Translation of names to English by exact-match lookup in a dictionary table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shelfcast.operators.joins import lookup


def translate(df: DataFrame, column: str, dictionary_df: DataFrame) -> DataFrame:
    """Add `<column>_en` and a `translated` flag, falling back to the original name if there is no exact match.

    Empty translations are ignored. If a name has several, the first in code point order is used to avoid join fan-out.
    """
    non_empty_df = dictionary_df.filter(col("target_text") != "")
    translations_df = non_empty_df.groupBy(col("source_text").alias(column)).agg(
        F.min("target_text").alias("_target")
    )
    return lookup(df, translations_df, column).select(
        *df.columns,
        coalesce("_target", column).alias(f"{column}_en"),
        col("_target").isNotNull().alias("translated"),
    )


def filter_dictionary(
    dictionary_df: DataFrame, df: DataFrame, column: str
) -> DataFrame:
    """Filter the dictionary to the names in `df`. If `df` is small, this avoids shuffling the full dictionary."""
    return dictionary_df.join(
        df.select(col(column).alias("source_text")), "source_text", "left_semi"
    )
