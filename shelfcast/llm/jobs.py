"""Jobs that run each corpus operator with production settings over the full tables in a data directory.

The tables are `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels` (`doc_id`, `toxic`), `benchmark`
(`item_id`, `text`) and `embeddings` (`vec_id`, `embedding`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
    when,
)

from shelfcast.llm.corpus import read_corpus_table
from shelfcast.llm.decontamination import flag_contaminated
from shelfcast.llm.jaccard import group_near_duplicates
from shelfcast.llm.language import fit_language_identifier, identify_languages
from shelfcast.llm.manifest import (
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
)
from shelfcast.llm.packing import BestFitPacker, pack_documents, explode_sequence_pieces
from shelfcast.llm.pattern_packing import split_documents, assign_pieces_to_sequences
from shelfcast.llm.pretokens import resolve_tokenizer_path
from shelfcast.llm.quality import score_quality
from shelfcast.llm.repeats import remove_duplicate_substrings
from shelfcast.llm.secret_scan import CANDIDATE_PATTERN, KNOWN_PATTERNS, scan_secrets
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfcast.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)

SEQUENCE_TOKENS = 2048
PACKING_END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
BEST_FIT_END_ID = 0
EMBEDDING_GRID = QuantizationGrid(scale=64.0, origin=1_000_000)
WHITENED_COMPONENTS = 32


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 50+ bytes and return per-document counts and a digest of the remaining text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), match_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return explode_sequence_pieces(
        build_training_sequences(
            read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
        )
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of `SEQUENCE_TOKENS` token ids using the production tokenizer."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        docs, tokenizer_path, PACKING_END_ID, BestFitPacker(SEQUENCE_TOKENS)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the sequence length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, quality filter result and probability of being high quality."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(read_corpus_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, their counts by kind, and a digest of the known-kind spans.

    A known-kind span covers the full pattern match, so the span of an assignment includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    return scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_secrets, known_kinds),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(CANDIDATE_PATTERN.kind),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the ids are `held_out` from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are `held_out` from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.8, shingle_words=5
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's `whitened` value for each leading `component`, with fit diagnostics.

    `explained` is the component's explained variance ratio, and `identity_error` is the distance of the whitened
    covariance from the identity matrix. `deviation` comes from `whiten` and is null if it overflows 64 bits.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    whitening = fit_whitening(embeddings, WHITENED_COMPONENTS, EMBEDDING_GRID)
    whitened = whiten(embeddings, whitening)
    vectors = whitened.withColumn("deviation", col("deviation").try_cast("bigint"))
    return vectors.select(
        "vec_id", "deviation", posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(whitening.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        lit(whitening.explained).cast("array<double>")[col("at")].alias("explained"),
        lit(identity_error(whitened, whitening)).alias("identity_error"),
    )


def best_fit_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position and token id checksum, splitting only documents that exceed the sequence length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_documents(docs, tokenizer_path, BEST_FIT_END_ID, SEQUENCE_TOKENS)
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids", "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree per language and check that each document's inclusion proof detects tampering.

    For a seventh of the ids, the root is recomputed from a row with `n_chars` incremented by one. `verified` must be
    false for those rows, unless `n_chars` is null, and true for all others.
    """

    def hash_row(n_chars: Column) -> Column:
        return leaf_digest("doc_id", "source", "lang", n_chars, "text")

    tampered_leaf = when(
        _in_fold(0, folds=7), hash_row(col("n_chars").cast("decimal(20)") + 1)
    ).alias("changed_leaf")
    docs = read_corpus_table(spark, data_dir, "documents")
    leaves = docs.select(
        "doc_id", "lang", hash_row(col("n_chars")).alias("leaf"), tampered_leaf
    )
    manifest = build_manifest(
        leaves, group_by=["lang"], order_by=["doc_id"], fanout=2
    ).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(col("proof")).alias("proof_sha256"),
        compute_root_from_proof(coalesce("changed_leaf", "leaf"), col("proof")).alias(
            "folded_root"
        ),
    )
    return manifest.withColumn("verified", col("folded_root") == col("root"))


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
