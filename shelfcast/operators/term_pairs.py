"""Pearson correlations between terms across documents, from sparse rows of `doc_id`, `term` and a positive `value`.

A term missing from a document counts as 0, so a correlation needs only each term's moments and the dot product over
the documents in which both terms occur.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from shelfcast.operators.frames import union_by_name
from shelfcast.operators.joins import lookup, salted_join, spread
from shelfcast.scratch import materialize

STRONG_CORRELATION = 0.7
TERM_PAIR_KEY = ("left_term", "right_term")

TERMS_PER_BLOCK = 64
"""Pair generation for a long document is distributed across tasks in blocks of this many left-hand terms."""

SHORT_TEXT_TERMS = 16
"""Documents with up to this many terms form the first length class; each subsequent class doubles the limit."""

_ROUNDING_TOLERANCE = 1e-9


def is_strong_correlation(
    corr: Column, threshold: float = STRONG_CORRELATION
) -> Column:
    """Return whether a correlation exceeds `threshold` by more than rounding error; false for null."""
    return coalesce(F.round(corr, 9) > threshold, lit(False))


def compute_term_moments(values_df: DataFrame, n_docs: int) -> DataFrame:
    """Compute each term's `total` and `spread`, the L2 norm of its mean-centred vector (null for a constant term)."""
    doc_count, mean = count("*"), avg("value")
    sum_of_squares = doc_count * (
        var_pop("value") + mean * mean * (1 - doc_count / n_docs)
    )
    has_variance = (doc_count < n_docs) | (
        F.max("value") - F.min("value") > 1e-12 * mean
    )
    return values_df.groupBy("term").agg(
        F.sum("value").cast("double").alias("total"),
        when(has_variance, sqrt(sum_of_squares)).alias("spread"),
    )


def correlate_co_occurring_terms(values_df: DataFrame, n_docs: int) -> DataFrame:
    """Compute `corr` and `shared_texts` for each pair of co-occurring terms, with `left_term` < `right_term`."""
    pairs_df = _join_term_stats(
        _compute_dot_products(values_df), compute_term_moments(values_df, n_docs)
    )
    return pairs_df.select(
        *TERM_PAIR_KEY,
        "shared_texts",
        _correlation(col("products"), n_docs).alias("corr"),
    )


def build_term_correlation_matrix(values_df: DataFrame, n_docs: int) -> DataFrame:
    """Compute `corr` for every ordered pair of terms, including the diagonal. Tasks build the matrix in row blocks.

    The output is quadratic in the vocabulary size; use `find_correlated_pairs` if only high correlations are needed.
    """
    moments_df = materialize(
        compute_term_moments(values_df, n_docs).select(
            lit(0).alias("matrix"), struct("*").alias("left")
        )
    )
    all_pairs_df = salted_join(
        moments_df,
        moments_df.withColumnRenamed("left", "right"),
        "matrix",
        salt_by="left.term",
    )

    left = col("left.term")
    right = col("right.term")
    join_condition = (least(left, right) == col("left_term")) & (
        greatest(left, right) == col("right_term")
    )
    diagonal_corr = when(col("left.spread").isNotNull(), 1.0)
    corr = when(left == right, diagonal_corr).otherwise(
        _correlation(coalesce("products", lit(0)), n_docs)
    )
    matrix_df = all_pairs_df.join(
        _compute_dot_products(values_df), join_condition, "left"
    )
    return matrix_df.select(
        left.alias("left_term"), right.alias("right_term"), corr.alias("corr")
    )


def find_correlated_pairs(
    values_df: DataFrame, n_docs: int, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Find exactly the pairs whose `corr` exceeds `threshold`, including the diagonal, with `left_term` <= `right_term`.

    Uses prefix filtering (Bayardo, Ma and Srikant, 2007). A term's suffix holds as many of its longest documents as
    possible such that they alone cannot push any correlation above the threshold. Candidate pairs are generated from
    the remaining documents (the prefix), and suffixes are read only for candidates that could still pass.
    """
    if not 0 <= threshold < 1:
        raise ValueError(f"threshold must be at least 0 and below 1, not {threshold}")
    doc_length = greatest(
        count("*").over(Window.partitionBy("doc_id")), lit(SHORT_TEXT_TERMS)
    )
    binned_df = materialize(
        values_df.withColumn("length_class", ceil(log2(doc_length)))
    )
    term_stats_df = materialize(
        _with_prefix_cutoffs(
            binned_df, compute_term_moments(binned_df, n_docs), threshold
        )
    )
    with_cutoff_df = binned_df.join(term_stats_df.select("term", "cutoff"), "term")
    in_suffix = col("length_class") > col("cutoff")

    # A pair's dot product is exact up to the lower of its two cutoffs; Cauchy-Schwarz bounds the remainder.
    prefix_pairs_df = _join_term_stats(
        _compute_dot_products(with_cutoff_df.filter(~in_suffix)), term_stats_df
    )
    is_left_first = struct("left.cutoff", "left.rest") <= struct(
        "right.cutoff", "right.rest"
    )
    first = when(is_left_first, col("left")).otherwise(col("right"))
    second = when(is_left_first, col("right")).otherwise(col("left"))
    upper_bound = _correlation(
        col("products") + first["rest"] * second["length"], n_docs
    )
    filtered_pairs_df = prefix_pairs_df.filter(
        upper_bound > threshold - _ROUNDING_TOLERANCE
    )
    candidates_df = materialize(
        filtered_pairs_df.select(
            *TERM_PAIR_KEY,
            "products",
            first["term"].alias("term"),
            second["term"].alias("partner"),
        )
    )

    partners_df = binned_df.select(
        "doc_id", col("term").alias("partner"), col("value").alias("partner_value")
    )
    suffix_candidates_df = salted_join(
        with_cutoff_df.filter(in_suffix), candidates_df, "term", salt_by="doc_id"
    )
    suffix_pairs_df = suffix_candidates_df.join(partners_df, ["doc_id", "partner"])
    partial_dfs = [
        candidates_df,
        suffix_pairs_df.withColumn(
            "products", col("value").cast("double") * col("partner_value")
        ),
    ]
    dot_products_df = (
        union_by_name(df.select(*TERM_PAIR_KEY, "products") for df in partial_dfs)
        .groupBy(*TERM_PAIR_KEY)
        .agg(F.sum("products").alias("whole"))
    )
    pairs_df = _join_term_stats(dot_products_df, term_stats_df).select(
        *TERM_PAIR_KEY, _correlation(col("whole"), n_docs).alias("corr")
    )
    diagonal_df = term_stats_df.select(
        *(col("term").alias(key) for key in TERM_PAIR_KEY), lit(1.0).alias("corr")
    )
    return pairs_df.filter(is_strong_correlation(col("corr"), threshold)).unionByName(
        diagonal_df
    )


def _with_prefix_cutoffs(
    binned_df: DataFrame, moments_df: DataFrame, threshold: float
) -> DataFrame:
    """Return non-constant terms with their L2 norm (`length`), last prefix class (`cutoff`) and suffix norm (`rest`)."""
    class_squares_df = binned_df.groupBy("term", "length_class").agg(
        F.sum(F.pow("value", 2)).alias("squares")
    )
    cumulative_squares = F.sum("squares").over(
        Window.partitionBy("term").orderBy(desc("length_class"))
    )
    non_constant_df = class_squares_df.join(
        moments_df.filter(col("spread").isNotNull()), "term"
    )
    flagged_df = non_constant_df.withColumn(
        "needed",
        sqrt(cumulative_squares) > (threshold - _ROUNDING_TOLERANCE) * col("spread"),
    )
    return flagged_df.groupBy(*moments_df.columns).agg(
        sqrt(F.sum("squares")).alias("length"),
        F.max(when(col("needed"), col("length_class"))).alias("cutoff"),
        sqrt(F.sum(when(col("needed"), 0).otherwise(col("squares")))).alias("rest"),
    )


def _compute_dot_products(values_df: DataFrame) -> DataFrame:
    """Compute `shared_texts` and the dot product (`products`) for each pair of co-occurring terms.

    Identical documents are deduplicated before pair generation and weighted by their count.
    """
    entries = col("entries")
    docs_df = values_df.groupBy("doc_id").agg(
        sort_array(collect_list(struct("term", "value"))).alias("entries")
    )
    distinct_docs_df = (
        docs_df.filter(size(entries) > 1)
        .groupBy(entries)
        .agg(count("*").alias("copies"))
    )

    block_starts_df = distinct_docs_df.withColumn(
        "start", explode(sequence(lit(1), size(entries), lit(TERMS_PER_BLOCK)))
    )
    blocks_df = block_starts_df.select(
        "copies", F.slice(entries, col("start"), size(entries)).alias("entries")
    )
    left_terms_df = spread(blocks_df, entries).select(
        "*", posexplode(F.slice(entries, 1, TERMS_PER_BLOCK)).alias("at", "left")
    )
    pairs_df = left_terms_df.select(
        "copies",
        "left",
        explode(F.slice(entries, col("at") + 2, size(entries))).alias("right"),
    )
    return pairs_df.groupBy(
        col("left.term").alias("left_term"), col("right.term").alias("right_term")
    ).agg(
        F.sum("copies").alias("shared_texts"),
        F.sum(
            col("copies").cast("double") * col("left.value") * col("right.value")
        ).alias("products"),
    )


def _join_term_stats(pairs_df: DataFrame, term_stats_df: DataFrame) -> DataFrame:
    """Join the statistics of both terms to each pair, as the structs `left` and `right`."""
    for side in ("left", "right"):
        join_key = f"{side}_term"
        pairs_df = lookup(
            pairs_df,
            term_stats_df.select(col("term").alias(join_key), struct("*").alias(side)),
            join_key,
        )
    return pairs_df


def _correlation(dot_product: Column, n_docs: int) -> Column:
    covariance = dot_product - col("left.total") * col("right.total") / n_docs
    return covariance / (col("left.spread") * col("right.spread"))
