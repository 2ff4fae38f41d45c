"""Interpolated Kneser-Ney character language models (Chen and Goodman, 1998), estimated with Spark aggregations.

An n-gram is up to four 16-bit symbols packed into one integer, with the last symbol in the lowest bits. No symbol is 0,
so n-grams of different orders never collide. A bit mask drops the first symbol, and a right shift drops the last.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
)

from shelfcast.llm.arrays import (
    to_code_points,
    lookup_sorted,
    mix_hash64,
    sizes_to_offsets,
)
from shelfcast.llm.corpus import filter_most_frequent
from shelfcast.operators.frames import with_label_columns, union_by_name
from shelfcast.scratch import materialize

ORDER = 4

_SYMBOL_BITS = 16
_WORD_BOUNDARY = ord(" ")
_SURROGATES = range(0xD800, 0xE000)


class CharNgramModel(NamedTuple):
    """Model for one language, stored as sorted n-gram and context hashes with parallel arrays of weights.

    An n-gram's probability is its discounted probability (`shares`) plus its context's backoff weight (`backoffs`)
    times the probability of the lower-order n-gram.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last symbol given its context."""
        probability = np.full(len(ngrams), 2.0**-_SYMBOL_BITS)
        for order in range(1, ORDER + 1):
            suffixes = ngrams & np.uint64((1 << order * _SYMBOL_BITS) - 1)
            ngram_idx = lookup_sorted(self.grams, mix_hash64(suffixes))
            context_idx = lookup_sorted(
                self.contexts, mix_hash64(suffixes >> _SYMBOL_BITS)
            )
            probability[context_idx >= 0] *= self.backoffs[
                context_idx[context_idx >= 0]
            ]
            probability[ngram_idx >= 0] += self.shares[ngram_idx[ngram_idx >= 0]]
        return -np.log2(probability)


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, and the offsets that delimit each text's n-grams.

    The symbols are the lowercased letters plus a boundary marker after each word. A text without letters has none.
    """
    code_points, offsets = to_code_points(
        [f"{text.lower()} " for text in texts.to_pylist()]
    )
    code_point_counts = np.bincount(code_points)
    symbol_lookup = np.full(len(code_point_counts), _WORD_BOUNDARY, np.uint16)
    for code_point in np.flatnonzero(code_point_counts).tolist():
        if chr(code_point).isalpha():
            symbol_lookup[code_point] = (
                code_point
                if code_point >> _SYMBOL_BITS == 0
                else _SURROGATES[code_point % len(_SURROGATES)]
            )
    symbols = symbol_lookup[code_points]
    keep_mask = symbols != _WORD_BOUNDARY
    keep_mask[1:] |= keep_mask[:-1].copy()
    symbols = symbols[keep_mask]
    offsets = sizes_to_offsets(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64))

    reversed_symbols = np.append(symbols[::-1], np.zeros(ORDER, np.uint16)).astype(
        "<u2"
    )
    ngrams = np.ndarray(len(symbols), "<u8", reversed_symbols, strides=2)[::-1].copy()
    for prefix_len in range(1, ORDER):
        indices = (offsets[:-1] + prefix_len - 1)[np.diff(offsets) >= prefix_len]
        padding = sum(
            _WORD_BOUNDARY << _SYMBOL_BITS * position
            for position in range(prefix_len, ORDER)
        )
        ngrams[indices] = ngrams[indices] % (1 << _SYMBOL_BITS * prefix_len) | padding
    return ngrams, offsets


def fit_ngram_models(
    counts: DataFrame, max_grams: int
) -> tuple[dict[str, CharNgramModel], DataFrame | None]:
    """Fit a model per `lang` from the `count` of each highest-order `gram`, and return the models and rare n-grams.

    The models hold at most `max_grams` n-grams, from the most frequent contexts. Each context is included in full and
    for all languages. A context is never more frequent than its suffix, so the models are exact up to the longest
    context they hold. The remaining n-grams are returned as a DataFrame for `compute_rare_ngram_adjustments`, or None
    if there are none.
    """
    counts_by_order = [
        with_label_columns(
            counts.select("lang", "gram", "count", col("count").alias("frequency")),
            order=ORDER,
        )
    ]
    for order in range(ORDER - 1, 0, -1):
        suffix = col("gram").bitwiseAND((1 << order * _SYMBOL_BITS) - 1).alias("gram")
        continuation_count = count("*").alias("count")
        lower_order = (
            counts_by_order[-1]
            .groupBy("lang", suffix)
            .agg(continuation_count, F.sum("frequency").alias("frequency"))
        )
        counts_by_order.append(with_label_columns(lower_order, order=order))
    ngrams = materialize(
        union_by_name(counts_by_order).withColumn(
            "context", shiftrightunsigned("gram", _SYMBOL_BITS)
        )
    )

    n1, n2 = (count_if(col("count") == k) + 1 for k in (1, 2))
    # Materialize so Spark sees how small this table is and doesn't shuffle all n-grams by language and order to join it.
    discounts = materialize(
        ngrams.groupBy("lang", "order").agg((n1 / (n1 + 2 * n2)).alias("discount"))
    )
    context_totals = ngrams.groupBy("lang", "context").agg(
        F.sum("count").alias("total"), count("*").alias("followers")
    )
    context_freqs = ngrams.groupBy("context").agg(F.sum("frequency").alias("uses"))
    joined = (
        ngrams.join(discounts, ["lang", "order"])
        .join(context_totals, ["lang", "context"])
        .join(context_freqs, "context")
    )

    discounted_prob = ((col("count") - col("discount")) / col("total")).alias("share")
    backoff = (col("discount") * col("followers") / col("total")).alias("backoff")
    weights = materialize(
        joined.select("lang", "gram", "context", "uses", discounted_prob, backoff)
    )
    frequent = filter_most_frequent(weights, "uses", max_grams).toArrow()

    def build_model(rows: pa.Table) -> CharNgramModel:
        ngram_hashes, ngram_idx = np.unique(
            mix_hash64(rows["gram"].to_numpy()), return_index=True
        )
        context_hashes, context_idx = np.unique(
            mix_hash64(rows["context"].to_numpy()), return_index=True
        )
        return CharNgramModel(
            ngram_hashes,
            rows["share"].to_numpy()[ngram_idx],
            context_hashes,
            rows["backoff"].to_numpy()[context_idx],
        )

    sizes_by_lang = dict(weights.groupBy("lang").count().collect())
    models = {
        lang: build_model(frequent.filter(pc.equal(frequent["lang"], lang)))
        for lang in sorted(sizes_by_lang)
    }
    if len(frequent) == sum(sizes_by_lang.values()):
        return models, None
    rare_ngrams = (
        weights.filter(col("uses") < pc.min(frequent["uses"]).as_py())
        if len(frequent)
        else weights
    )
    return models, rare_ngrams.drop("uses")


def get_covered_orders(context_hashes: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return, for each n-gram, the highest order whose context is in the sorted `context_hashes`."""
    suffixes = (
        ngrams & np.uint64((1 << order * _SYMBOL_BITS) - 1)
        for order in range(1, ORDER + 1)
    )
    return np.sum(
        [
            lookup_sorted(context_hashes, mix_hash64(suffix >> _SYMBOL_BITS)) >= 0
            for suffix in suffixes
        ],
        axis=0,
        dtype=np.int32,
    )


def compute_rare_ngram_adjustments(
    query_ngrams: DataFrame, rare_ngrams: DataFrame
) -> DataFrame:
    """Compute how `rare_ngrams` adjust the probability of each queried `gram` beyond its `covered` order.

    The full probability is `scale` times the probability at the covered order, plus `added`. No row is returned for a
    `lang` that has none of the longer contexts.
    """
    missing_orders = query_ngrams.select(
        "gram", explode(sequence(col("covered") + 1, lit(ORDER))).alias("order")
    )
    mask = call_function(
        "shiftrightunsigned",
        lit(-1).cast("bigint"),
        (ORDER - col("order")) * _SYMBOL_BITS,
    )
    suffixes = missing_orders.withColumn("suffix", col("gram").bitwiseAND(mask))
    suffixes = suffixes.withColumn(
        "context", shiftrightunsigned("suffix", _SYMBOL_BITS)
    )
    matched = suffixes.join(
        rare_ngrams.select("lang", "context", "backoff").distinct(), "context"
    )
    matched = matched.join(
        rare_ngrams.select("lang", col("gram").alias("suffix"), "share"),
        ["lang", "suffix"],
        "left",
    )

    steps = sort_array(collect_list(struct("order", "backoff", "share"))).alias("steps")
    scale = aggregate("steps", lit(1.0), lambda acc, step: acc * step["backoff"]).alias(
        "scale"
    )
    offset = aggregate(
        "steps", lit(0.0), lambda acc, step: acc * step["backoff"] + step["share"]
    ).alias("added")
    return (
        matched.fillna(0.0, "share")
        .groupBy("gram", "lang")
        .agg(steps)
        .select("gram", "lang", scale, offset)
    )
