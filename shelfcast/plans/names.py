"""English translations of shop, category and item names, and text features for shop and category names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from shelfcast.concurrency import map_concurrently
from shelfcast.operators import terms
from shelfcast.operators.frames import with_label_columns, union_by_name
from shelfcast.operators.names import (
    CATEGORIES,
    DIMENSIONS,
    SHOPS,
    Dimension,
    build_name_matrix,
)
from shelfcast.operators.ordering import with_row_index
from shelfcast.operators.term_pairs import (
    is_strong_correlation,
    build_term_correlation_matrix,
)
from shelfcast.operators.translation import translate
from shelfcast.scratch import materialize, resolve_output_dir
from shelfcast.sources import files
from shelfcast.sources.csv_files import publish_csv, scan_csv
from shelfcast.sources.inputs import load_english_names, load_translated
from shelfcast.sources.store import publish
from shelfcast.sources.tables import read_table

# Maps each variant to its text encoding and maximum document frequency.
TEXT_REPORT_VARIANTS = {
    "rare_words": ("words", terms.MIN_DOCS),
    "words": ("words", None),
    "distinct_terms": ("distinct_terms", None),
    "tfidf": ("tfidf", None),
}


def translate_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `shops_en.csv`, with a row index, and `item_categories_en.csv`; return both as they are read back.

    Where these two lie beside the input tables, the feature jobs read them instead of the dictionary.
    """
    output_dir = resolve_output_dir(spark, output_dir)

    def translate_dimension(dimension: Dimension) -> DataFrame:
        translated_df = load_translated(spark, data_dir, dimension)
        index_by = dimension.id_column if dimension is SHOPS else None
        reloaded_df = _round_trip_csv(
            translated_df,
            files.join(output_dir, f"{dimension.english_table}.csv"),
            index_by,
        )
        renamed_df = reloaded_df.select(*translated_df.columns).toDF(
            "dim_id", "name", "name_en", "translated"
        )
        return with_label_columns(renamed_df, dimension=dimension.label)

    return union_by_name(map_concurrently(spark, translate_dimension, DIMENSIONS))


def translate_item_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the items with their English names and a row index to `item_catalog_en.csv`, then read it back."""
    items = read_table(spark, data_dir, "item_catalog")
    translated_df = translate(
        items, "item_name", read_table(spark, data_dir, "name_translations")
    )
    reloaded_df = _round_trip_csv(
        translated_df,
        files.join(resolve_output_dir(spark, output_dir), "item_catalog_en.csv"),
        "item_id",
    )
    return reloaded_df.select(
        "item_id", "row_index", "item_name", "item_name_en", "translated"
    )


def name_bag_of_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `shop_terms` and `category_terms` with one count column per term, and return them in long format."""
    output_dir = resolve_output_dir(spark, output_dir)

    def publish_term_counts(dimension: Dimension) -> DataFrame:
        texts = load_english_names(spark, data_dir, dimension)
        matrix = build_name_matrix(
            dimension, texts, materialize(terms.encode_texts(texts, "distinct_terms"))
        )
        long_df = terms.melt_matrix(
            publish(matrix, output_dir, f"{dimension.label}_terms"),
            "feature",
            "term_count",
        )
        return long_df.select(
            lit(dimension.label).alias("dimension"),
            col(dimension.id_column).alias("dim_id"),
            substr("feature", lit(len(dimension.feature_prefix) + 1)).alias("term"),
            "feature",
            col("term_count").cast("int"),
        )

    return union_by_name(map_concurrently(spark, publish_term_counts, DIMENSIONS))


def category_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a term correlation matrix of the English category names per text encoding, flagging `strong` pairs.

    The extra `rare_words` variant covers words exactly at the minimum document frequency.
    """
    texts = load_english_names(spark, data_dir, CATEGORIES)
    term_counts = materialize(terms.count_terms(texts))
    n_texts = texts.count()

    def compute_correlations(variant: str) -> DataFrame:
        encoded_df = terms.encode_counts(
            term_counts, texts, *TEXT_REPORT_VARIANTS[variant]
        )
        return with_label_columns(
            build_term_correlation_matrix(materialize(encoded_df), n_texts),
            variant=variant,
        )

    is_diagonal = col("left_term") == col("right_term")
    matrices = union_by_name(
        map_concurrently(spark, compute_correlations, TEXT_REPORT_VARIANTS)
    )
    return matrices.withColumns(
        {
            "same": is_diagonal,
            "strong": ~is_diagonal & is_strong_correlation(col("corr")),
        }
    )


def _round_trip_csv(df: DataFrame, path: str, index_by: str | None) -> DataFrame:
    """Write `df` to CSV and read it back.

    If `index_by` is set, sort by that column and write `row_index` as an unnamed first column.
    """
    if index_by:
        indexed_df = with_row_index(df, [index_by], "row_index").select(
            "row_index", *df.columns
        )
        df = indexed_df.orderBy("row_index")
    export_df = df.withColumnRenamed("row_index", "")
    publish_csv(export_df, path)
    return scan_csv(df.sparkSession, path, export_df.schema, keep_empty_text=True).toDF(
        *df.columns
    )
