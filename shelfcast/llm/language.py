"""Language identification that picks the character n-gram model with the lowest cross-entropy per symbol.

Even gibberish has a best-scoring language, so a prediction is rejected if its cross-entropy is higher than that of
nearly all texts in that language. The threshold is calibrated on texts held out from a provisional model.

N-grams with frequent contexts are broadcast, up to a size limit. The rest are looked up with a shuffle join.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import (
    SLICE_BYTES,
    distinct,
    build_list_array,
    find_range_indices,
    slice_text_batches,
)
from shelfcast.llm.corpus import select_id_and_text, sanitize_text
from shelfcast.llm.kneser_ney import (
    ORDER,
    CharNgramModel,
    extract_char_ngrams,
    get_covered_orders,
    fit_ngram_models,
    compute_rare_ngram_adjustments,
)
from shelfcast.scratch import materialize

UNDETERMINED_LANG = "und"

MAX_NGRAMS = 1 << 21
"""Limits the broadcast models to 64 MB in total across all languages."""

CALIBRATION_FOLDS = 10
LENGTH_DISCOUNT_SYMBOLS = 200
"""Text length at which sampling noise and topic contribute about equally to the variance of cross-entropy."""

MIN_TOLERANCE_BITS = 0.25

_HISTOGRAM_BINS_PER_BIT = 1000
_FIXED_POINT_SCALE = 1 << 24
"""Score adjustments are summed as fixed-point integers so that results do not depend on row order."""

_PARTIAL_SCHEMA = "symbols bigint, bits array<double>, rare array<struct<gram bigint, covered int, frequency bigint>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with the median cross-entropy (`typical`) and allowed excess (`tolerated`) per symbol.

    N-grams that don't fit in `models` are stored in the scratch table `rare`, which lasts until the application ends.
    """

    models: Mapping[str, CharNgramModel]
    typical: Mapping[str, float] = field(default_factory=dict)
    tolerated: Mapping[str, float] = field(default_factory=dict)
    rare: DataFrame | None = None


def fit_language_identifier(
    docs: DataFrame, reject_rate: float = 0.005, max_grams: int = MAX_NGRAMS
) -> LanguageIdentifier:
    """Fit a model for each non-null `lang` on all of its texts.

    Thresholds are calibrated to reject at most about `reject_rate` of a language's own texts. A language with too few
    texts to calibrate is never rejected, and one whose texts have no letters gets no model. `max_grams` limits how many
    n-grams are broadcast, not how many are learned and used.
    """
    is_calibration = (pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0).alias(
        "calibrates"
    )
    texts = docs.select(
        col("lang").cast("string"), is_calibration, sanitize_text().alias("text")
    ).dropna(subset="lang")
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, calibrates boolean, gram bigint, count bigint"
    )
    agg_exprs = F.sum("count").alias("count"), F.sum(
        when(~col("calibrates"), col("count"))
    ).alias("provisional")
    counts = materialize(partial_counts.groupBy("lang", "gram").agg(*agg_exprs))

    provisional_fit = fit_ngram_models(
        counts.withColumn("count", col("provisional")).dropna(), max_grams
    )
    held_out = _predict_languages(
        texts.where("calibrates").select("lang", "text"), *provisional_fit
    )
    held_out = materialize(held_out.where(col("lang") == col("lang_pred")))
    median_entropies = _compute_quantiles_by_language(
        held_out, col("cross_entropy"), 0.5
    )
    tolerances = _compute_quantiles_by_language(
        held_out,
        greatest(_excess_entropy(median_entropies), lit(MIN_TOLERANCE_BITS)),
        1 - reject_rate,
    )
    models, rare_ngrams = fit_ngram_models(counts, max_grams)
    return LanguageIdentifier(models, median_entropies, tolerances, rare_ngrams)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score`, `cross_entropy` (bits per symbol) and a `rejected` flag for each row.

    `score` is the prediction's confidence, from 0 to 1, normalised over the fitted languages. Ties are broken by name.
    A text that is null or has no letters is rejected as `und` with score 0, as is every text if there are no models.
    Texts are never truncated. Duplicate rows and rows with a null id each get their own result. Other columns are
    ignored, and empty input produces an empty result.
    """
    is_outlier = _excess_entropy(identifier.typical) > _lookup_by_language(
        identifier.tolerated
    )
    rejected = coalesce(is_outlier, col("cross_entropy").isNull()).alias("rejected")
    predictions = _predict_languages(
        select_id_and_text(docs), identifier.models, identifier.rare
    )
    return predictions.select("doc_id", "lang_pred", "score", "cross_entropy", rejected)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
        groups = batch.drop_columns("text").to_pandas().groupby(["lang", "calibrates"])
        for (lang, is_calibration), row_idx in groups.indices.items():
            ngrams, counts = np.unique(
                extract_char_ngrams(batch["text"].take(row_idx))[0], return_counts=True
            )
            key_cols = {
                "lang": pa.repeat(lang, len(ngrams)),
                "calibrates": np.full(len(ngrams), is_calibration),
            }
            yield pa.record_batch(
                {**key_cols, "gram": ngrams.view(np.int64), "count": counts}
            )


def _predict_languages(
    texts: DataFrame,
    models: Mapping[str, CharNgramModel],
    rare_ngrams: DataFrame | None,
) -> DataFrame:
    """Replace the `text` column with `lang_pred`, `score`, `cross_entropy` and the number of `symbols`."""
    broadcast_models = texts.sparkSession.sparkContext.broadcast(
        {lang: tuple(model) for lang, model in models.items()}
    )
    scored = _score_frequent_ngrams(
        texts, broadcast_models, lists_rare=rare_ngrams is not None
    )
    if rare_ngrams is not None:
        scored = _add_rare_ngram_scores(scored, broadcast_models, rare_ngrams)

    n_symbols = col("symbols")
    min_entropy = col("cross_entropy")
    scored = scored.withColumn(
        "entropies", transform("bits", lambda bits: try_divide(bits, n_symbols))
    )
    scored = scored.withColumn("cross_entropy", array_min("entropies"))
    best_lang = get(
        lit([*models, UNDETERMINED_LANG]),
        array_position("entropies", min_entropy).cast("int") - 1,
    )
    # Symbols are strongly correlated, so scale the log-likelihood ratio by the square root of the symbol count.
    likelihood_ratios = transform(
        "entropies",
        lambda entropy: F.pow(2.0, (min_entropy - entropy) * sqrt(n_symbols)),
    )
    ratio_sum = aggregate(likelihood_ratios, lit(0.0), lambda acc, x: acc + x)
    score = when(min_entropy.isNull(), 0.0).otherwise(1 / ratio_sum)
    prediction_cols = (
        coalesce(best_lang, lit(UNDETERMINED_LANG)).alias("lang_pred"),
        score.alias("score"),
        min_entropy,
        n_symbols,
    )
    return scored.select(*texts.drop("text").columns, *prediction_cols)


def _score_frequent_ngrams(
    texts: DataFrame, broadcast_models: Broadcast, lists_rare: bool
) -> DataFrame:
    """Return each text's `symbols` count, `bits` under each broadcast model, and `rare` n-grams not fully covered."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [CharNgramModel(*arrays) for arrays in broadcast_models.value.values()]
        context_hashes = (
            distinct(np.concatenate([model.contexts for model in models]))
            if lists_rare
            else None
        )
        for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
            ngrams, offsets = extract_char_ngrams(batch["text"])
            ngram_codes, ngrams = pd.factorize(ngrams, size_hint=1 << 16)
            n_symbols = np.diff(offsets)
            bits = np.zeros((len(batch), len(models)))
            nonempty_rows = np.flatnonzero(n_symbols)
            for model_idx, model in enumerate(models):
                bits[nonempty_rows, model_idx] = np.add.reduceat(
                    model.bits(ngrams)[ngram_codes], offsets[nonempty_rows]
                )

            covered_orders = (
                get_covered_orders(context_hashes, ngrams)
                if lists_rare
                else np.full(len(ngrams), ORDER, np.int32)
            )
            rare_positions = np.flatnonzero((covered_orders < ORDER)[ngram_codes])
            row_ngram_keys, frequency = np.unique(
                find_range_indices(rare_positions, offsets) << 32
                | ngram_codes[rare_positions],
                return_counts=True,
            )
            rare_codes = row_ngram_keys & 0xFFFFFFFF
            rare_ngrams = pa.record_batch(
                {
                    "gram": ngrams[rare_codes].view(np.int64),
                    "covered": covered_orders[rare_codes],
                    "frequency": frequency,
                }
            )
            rare_ngrams = build_list_array(
                rare_ngrams.to_struct_array(),
                np.bincount(row_ngram_keys >> 32, minlength=len(batch)),
            )
            score_cols = [
                n_symbols,
                build_list_array(bits.ravel(), np.full(len(batch), len(models))),
                rare_ngrams,
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *score_cols], names=schema.names
            )

    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_PARTIAL_SCHEMA)]
    )
    return texts.mapInArrow(score_batches, schema)


def _add_rare_ngram_scores(
    partial_scores: DataFrame, broadcast_models: Broadcast, rare_ngrams: DataFrame
) -> DataFrame:
    """Update `bits` to the full-model scores by joining each row's uncovered n-grams with `rare_ngrams`."""

    def compute_bit_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lang_to_idx = {
            lang: model_idx for model_idx, lang in enumerate(broadcast_models.value)
        }
        for batch in batches:
            for lang, rows in batch.to_pandas().groupby("lang"):
                ngrams, scale, offset = (
                    rows[name].to_numpy() for name in ("gram", "scale", "added")
                )
                bits = CharNgramModel(*broadcast_models.value[lang]).bits(
                    ngrams.view(np.uint64)
                )
                delta = np.rint(
                    -np.log2(scale + offset * np.exp2(bits)) * _FIXED_POINT_SCALE
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "gram": ngrams,
                        "place": np.full(len(rows), lang_to_idx[lang]),
                        "change": delta,
                    }
                )

    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    occurrences = partial_scores.select("row", inline("rare"))
    adjustments = compute_rare_ngram_adjustments(
        occurrences.select("gram", "covered").distinct(), rare_ngrams
    )
    adjustments = occurrences.join(
        adjustments.mapInArrow(
            compute_bit_deltas, "gram bigint, place bigint, change bigint"
        ),
        "gram",
    )
    totals = adjustments.groupBy("row", "place").agg(
        F.sum(col("frequency") * col("change")).alias("change")
    )
    deltas_by_model = map_from_entries(
        collect_list(struct("place", col("change") / _FIXED_POINT_SCALE))
    )
    joined = partial_scores.drop("rare").join(
        totals.groupBy("row").agg(deltas_by_model.alias("changes")), "row", "left"
    )

    def apply_delta(bits: Column, model_idx: Column) -> Column:
        return bits + coalesce(
            try_element_at("changes", model_idx.cast("bigint")), lit(0.0)
        )

    return joined.withColumn("bits", transform("bits", apply_delta))


def _excess_entropy(median_entropies: Mapping[str, float]) -> Column:
    """Return the cross-entropy above the predicted language's median, discounted for short texts, which are noisier."""
    n_symbols = col("symbols")
    return (col("cross_entropy") - _lookup_by_language(median_entropies)) * sqrt(
        n_symbols / (n_symbols + LENGTH_DISCOUNT_SYMBOLS)
    )


def _lookup_by_language(values: Mapping[str, float]) -> Column:
    lookup_map = create_map(
        *(lit(part) for item in values.items() for part in item)
    ).cast("map<string, double>")
    return try_element_at(lookup_map, col("lang_pred"))


def _compute_quantiles_by_language(
    predictions: DataFrame, value: Column, share: float
) -> dict[str, float]:
    """Return the `share` quantile of `value` for each predicted language, rounded up to a histogram bin edge."""
    histogram = predictions.groupBy(
        "lang_pred", ceil(value * _HISTOGRAM_BINS_PER_BIT).alias("step")
    ).count()
    lang_window = Window.partitionBy("lang_pred")
    reaches_quantile = F.sum("count").over(
        lang_window.orderBy("step")
    ) >= share * F.sum("count").over(lang_window)
    quantile_bins = (
        histogram.withColumn("reached", reaches_quantile)
        .where("reached")
        .groupBy("lang_pred")
        .agg(F.min("step"))
    )
    return {
        lang: bin_idx / _HISTOGRAM_BINS_PER_BIT
        for lang, bin_idx in quantile_bins.collect()
    }
