"""Bag-of-words features in long format: one row per document and term, so corpus and vocabulary size are unbounded.

A corpus has the columns `doc_id` and `text`. Term counts have `doc_id`, `term` and `term_count`.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    octet_length,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.functions.numbers import total
from shelfcast.functions.text import ngram_order, split_text_chunks, tokens
from shelfcast.operators.joins import lookup
from shelfcast.session import tune_task_size

MIN_DOCS = 3
"""Default minimum document frequency for a term to be included in the vocabulary."""

WORDS, WORDS_AND_PAIRS = (1, 1), (1, 2)
PIECE_CHARS = 250_000

TASK_TEXT_BYTES = 6 << 20
"""Target text bytes per task. Counting needs about 100 times the input size in memory, so much more would spill."""

MAX_TERM_COLUMNS = 20_000
"""Spark can't plan queries on a table much wider than this."""


def to_corpus(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select a unique ID column and a text column as `doc_id` and `text`."""
    return rows.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))


def count_terms(
    corpus_df: DataFrame,
    ngram_range: tuple[int, int] = WORDS_AND_PAIRS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count the n-grams in each document, for every n within `ngram_range`."""
    # Repartition first: documents are smaller than their exploded terms, and the aggregation then needs no shuffle.
    partitioned_df = (
        corpus_df.repartition(num_partitions, "doc_id")
        if num_partitions
        else corpus_df.repartition("doc_id")
    )
    return _count_ngrams(partitioned_df.withColumn("following", lit("")), ngram_range)


def count_document_terms(
    corpus_df: DataFrame, ngram_range: tuple[int, int] = WORDS_AND_PAIRS
) -> DataFrame:
    """Count terms like `count_terms`, but split very long documents into chunks that are processed in parallel.

    The corpus size is measured first to scale the partition count, both here and in downstream shuffles of the counts.
    """
    spark = corpus_df.sparkSession
    text_bytes = octet_length("text")
    is_long = text_bytes > PIECE_CHARS
    byte_totals = corpus_df.agg(
        total(when(~is_long, text_bytes)), total(when(is_long, text_bytes))
    ).first()
    tune_task_size(spark, sum(byte_totals))
    short_partitions, long_partitions = (
        max(math.ceil(n_bytes / TASK_TEXT_BYTES), spark.sparkContext.defaultParallelism)
        for n_bytes in byte_totals
    )

    exploded_chunks = posexplode(
        split_text_chunks(col("text"), PIECE_CHARS, overlap=max(ngram_range) - 1)
    )
    chunks_df = corpus_df.filter(is_long).select(
        "doc_id", exploded_chunks.alias("piece_no", "piece")
    )
    long_counts_df = _count_ngrams(
        chunks_df.repartition(long_partitions, "doc_id", "piece_no").select(
            "doc_id", "piece.*"
        ),
        ngram_range,
    )
    return count_terms(
        corpus_df.filter(~is_long), ngram_range, short_partitions
    ).unionByName(long_counts_df)


def build_vocabulary(
    counts: DataFrame, min_docs: int = MIN_DOCS, max_docs: int | None = None
) -> DataFrame:
    """Return terms in `min_docs` to `max_docs` documents, with `n_words`, `doc_count`, `total_count` and `fingerprint`.

    Terms with identical counts in every document share a fingerprint. It is an order-independent 128-bit hash, so
    duplicate terms can be detected without collecting a term's documents in one task.
    """
    hashes = [
        bit_xor(xxhash64(lit(half), "doc_id", "term_count")).alias(half)
        for half in ("high", "low")
    ]
    term_stats_df = counts.groupBy("term").agg(
        count("*").alias("doc_count"),
        F.sum("term_count").alias("total_count"),
        struct(*hashes).alias("fingerprint"),
    )
    doc_count = col("doc_count")
    vocabulary_df = term_stats_df.filter(
        doc_count >= min_docs
        if max_docs is None
        else doc_count.between(min_docs, max_docs)
    )
    return vocabulary_df.withColumn("n_words", ngram_order(col("term")))


def distinct_terms(vocabulary_df: DataFrame) -> DataFrame:
    """Deduplicate terms with identical count vectors, keeping the longest n-gram and breaking ties by code point."""
    canonical_term = F.min(struct(-col("n_words"), "term"))["term"]
    groups = vocabulary_df.groupBy("fingerprint", "doc_count")
    return groups.agg(
        canonical_term.alias("term"), count("*").cast("int").alias("group_size")
    )


def with_canonical_term(vocabulary_df: DataFrame) -> DataFrame:
    """Add each term's canonical term from `distinct_terms` as `kept_term`, along with its `group_size`."""
    canonical_df = distinct_terms(vocabulary_df).withColumnRenamed("term", "kept_term")
    return lookup(
        vocabulary_df, canonical_df, ["fingerprint", "doc_count"], "inner"
    ).drop("fingerprint")


def filter_by_vocabulary(counts: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Filter the term counts to terms in the vocabulary."""
    return lookup(counts, vocabulary_df.select("term"), "term", "left_semi").select(
        *counts.columns
    )


def build_bag_of_words(counts: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Return the term counts with rare and duplicate terms removed."""
    return filter_by_vocabulary(
        counts, distinct_terms(build_vocabulary(counts, min_docs))
    )


def tfidf(counts: DataFrame, vocabulary_df: DataFrame, n_docs: int) -> DataFrame:
    """Compute the TF-IDF `weight` of each vocabulary term: count times smoothed IDF, L2-normalized per document.

    `n_docs` includes documents without any terms.
    """
    idf = log((1 + n_docs) / (1 + col("doc_count"))) + 1
    idf_df = vocabulary_df.select("term", idf.alias("idf"))
    raw_weight = col("term_count") * col("idf")
    l2_norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy("doc_id")))
    return lookup(counts, idf_df, "term", "inner").select(
        "doc_id", "term", (raw_weight / l2_norm).alias("weight")
    )


def encode_texts(
    corpus_df: DataFrame, encoding: str, max_docs: int | None = None
) -> DataFrame:
    """Encode each document as one row per term with a non-zero `value`, excluding rare terms.

    `words` counts unigrams. `distinct_terms` counts unigrams and bigrams, with duplicate terms removed. `tfidf`
    computes TF-IDF weights for unigrams and bigrams.
    """
    counts = count_terms(corpus_df, WORDS if encoding == "words" else WORDS_AND_PAIRS)
    return encode_counts(counts, corpus_df, encoding, max_docs)


def encode_counts(
    counts: DataFrame, corpus_df: DataFrame, encoding: str, max_docs: int | None = None
) -> DataFrame:
    """Encode like `encode_texts`, from precomputed unigram and bigram `counts` that can be reused across encodings."""
    if encoding not in ("words", "distinct_terms", "tfidf"):
        raise ValueError(f"unknown text encoding {encoding!r}")
    vocabulary_df = build_vocabulary(counts, max_docs=max_docs)
    if encoding == "tfidf":
        return tfidf(counts, vocabulary_df, corpus_df.count()).withColumnRenamed(
            "weight", "value"
        )
    selected_terms_df = (
        distinct_terms(vocabulary_df)
        if encoding == "distinct_terms"
        else vocabulary_df.filter(col("n_words") == 1)
    )
    return filter_by_vocabulary(counts, selected_terms_df).withColumnRenamed(
        "term_count", "value"
    )


def build_term_matrix(
    corpus_df: DataFrame, values: DataFrame, prefix: str
) -> DataFrame:
    """Pivot encoded `values` to one row per document and one zero-filled column `<prefix><term>` per term.

    The vocabulary becomes the schema, so this suits small corpora such as names in dimension tables, and more than
    `MAX_TERM_COLUMNS` terms raise an error. Use `shelfcast.operators.vectors` for any number of model features.
    """
    vocabulary = sorted(
        term for (term,) in values.select("term").distinct().take(MAX_TERM_COLUMNS + 1)
    )
    if len(vocabulary) > MAX_TERM_COLUMNS:
        raise ValueError(
            f"over {MAX_TERM_COLUMNS} terms can't have a column each; use an InputIndex instead"
        )
    doc_values_df = values.groupBy("doc_id").agg(
        map_from_entries(_entries()).alias("values")
    )
    term_columns = [
        coalesce(col("values")[term], lit(0)).alias(prefix + term)
        for term in vocabulary
    ]
    return corpus_df.join(doc_values_df, "doc_id", "left").select(
        "doc_id", *term_columns
    )


def melt_matrix(matrix_df: DataFrame, name: str, value_column: str) -> DataFrame:
    """Unpivot a matrix keyed by its first column to one row per cell, with the source column's name in `name`."""
    key, *columns = matrix_df.columns
    cells = map_from_arrays(lit(columns).cast("array<string>"), array(*columns))
    return matrix_df.select(key, explode(cells).alias(name, value_column))


def format_terms(corpus_df: DataFrame, values: DataFrame) -> DataFrame:
    """Format each document's encoded `values` as a `terms` string, such as `mill=1;old=2`; empty if it has none."""
    formatted_terms = array_join(
        transform(_entries(), lambda entry: concat_ws("=", entry.term, entry.value)),
        ";",
    )
    doc_terms_df = values.groupBy("doc_id").agg(formatted_terms.alias("terms"))
    return (
        corpus_df.select("doc_id")
        .join(doc_terms_df, "doc_id", "left")
        .fillna("", ["terms"])
    )


def _count_ngrams(pieces: DataFrame, ngram_range: tuple[int, int]) -> DataFrame:
    """Count the n-grams that start in each chunk's `text`; they may extend into the `following` overlap."""
    min_n, max_n = ngram_range
    if not 1 <= min_n <= max_n:
        raise ValueError(
            f"ngram_range must be two lengths in ascending order, not {ngram_range}"
        )
    tokens_df = pieces.select(
        "doc_id",
        tokens(col("text")).alias("word1"),
        tokens(col("following")).alias("more"),
    )
    shifted_tokens = [
        F.slice(concat("word1", "more"), i, size("word1")).alias(f"word{i}")
        for i in range(2, max_n + 1)
    ]
    token_windows_df = tokens_df.select(
        "doc_id", inline(arrays_zip("word1", *shifted_tokens))
    )
    ngrams = [
        when(
            col(f"word{n}").isNotNull(),
            concat_ws(" ", *token_windows_df.columns[1 : n + 1]),
        )
        for n in range(min_n, max_n + 1)
    ]
    terms_df = token_windows_df.select(
        "doc_id", explode(array(*ngrams)).alias("term")
    ).filter(col("term").isNotNull())
    return terms_df.groupBy("doc_id", "term").agg(
        count("*").cast("int").alias("term_count")
    )


def _entries() -> Column:
    return sort_array(collect_list(struct("term", "value")))
