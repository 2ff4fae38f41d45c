"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a latent factor vector, so the model can learn that two individually harmless terms are toxic
in combination, such as an insult and the name of a group. Spark samples and hashes the labelled documents. The model is
fitted on all terms in the sample and scores the corpus in a single pass without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    pmod,
    size,
    xxhash64,
)

from shelfcast.llm.arrays import (
    distinct,
    expand_ranges,
    lookup_sorted,
    hash_spans,
    build_list_array,
    mix_hash64,
    slice_text_batches,
)
from shelfcast.llm.corpus import select_id_and_text
from shelfcast.llm.factorization import Examples, FactorizationMachine
from shelfcast.llm.words import TokenKind, Tokens
from shelfcast.scratch import materialize

STEM_LENGTHS = (3, 4, 5)
"""Prefix lengths for stemming. Longer words also emit these prefixes as terms, so inflected forms share features."""

DENSITIES = (1 / 1000, 1 / 300, 1 / 100)
"""Thresholds on term frequency relative to a text's token count. A repeated term emits an extra term for each one met."""

_TERM_BITS = 31


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    At most `max_documents` labelled documents are sampled by id hash. If they contain more than `max_entries` terms in
    total, or duplicate ids yield more than `max_documents` texts, whole documents are downsampled to roughly those
    limits, starting with the majority class. All terms of the remaining documents are used. The other settings are
    passed to `FactorizationMachine.fit`; higher `dropout` detects subtler cases but produces more false positives.
    """

    max_documents: int = 50_000
    max_entries: int = 4_000_000
    rank: int = 4
    steps: int = 300
    penalty: float = 1.0
    dropout: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization `machine` whose features are the sorted hashes in `terms`. All other terms are ignored."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model using only the texts in `docs` that have a label in `labels` (`doc_id`, `toxic` as 0 or 1).

    Label rows containing a null are dropped, and the maximum is used if an id has several labels. Examples are
    deduplicated by text and label. If no term is informative, the model predicts the fraction of toxic labels for every
    text, or 0.5 if there are no labels.
    """
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("boolean").cast("int")
    ).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id")).limit(
        config.max_documents
    )
    labelled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    labelled_docs = labelled_docs.select(xxhash64("text").alias("key"), "toxic", "text")

    def hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows, terms = _terms(batch["text"])
            sizes = np.bincount(rows, minlength=len(batch))
            yield batch.set_column(
                2, "terms", build_list_array(terms.astype(np.int32), sizes)
            )

    hashed_docs = labelled_docs.mapInArrow(
        hash_terms, "key bigint, toxic int, terms array<int>"
    )
    hashed_docs = materialize(hashed_docs.dropDuplicates(["key", "toxic"]))
    fractions = _compute_sampling_fractions(hashed_docs, config)
    is_sampled = pmod("key", lit(1 << 20)) < lit(fractions)[col("toxic")] * (1 << 20)
    terms, examples, targets = _sample_to_examples(
        hashed_docs.filter(is_sampled).toArrow()
    )
    hyperparameters = (
        config.rank,
        config.steps,
        config.penalty,
        config.dropout,
        config.seed,
    )
    machine = FactorizationMachine.fit(examples, targets, len(terms), *hyperparameters)
    # Correct the bias: downsampling the classes at different rates scales the odds by the ratio of their fractions.
    machine = replace(
        machine, bias=machine.bias + math.log(fractions[0] / fractions[1])
    )
    return ToxicityModel(terms[machine.in_use()], machine.restricted(machine.in_use()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the text as a whole is toxic, for each row.

    Null or empty text gets the same score as text with no informative terms. Duplicate rows and rows with a null id
    each produce an output row. Other columns are ignored, and empty input produces empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            examples = _build_examples(len(batch), *_terms(batch["text"]), model.terms)
            yield batch.set_column(
                1, "score", pa.array(model.machine.probabilities(examples))
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each distinct term in each text, sorted by row."""
    tokens = Tokens.of(texts)
    is_word = tokens.kinds == TokenKind.WORD
    rows = [tokens.rows[is_word]]
    hashes = [tokens.hashes()[is_word]]
    for length in STEM_LENGTHS:
        long_word_idx = np.flatnonzero(is_word & (tokens.lengths > length))
        rows.append(tokens.rows[long_word_idx])
        hashes.append(
            mix_hash64(
                hash_spans(
                    tokens.folded,
                    tokens.starts[long_word_idx],
                    np.broadcast_to(length, len(long_word_idx)),
                )
            )
        )
    terms = (np.concatenate(hashes) >> 64 - _TERM_BITS).view(np.int64)
    packed_keys, counts = np.unique(
        np.concatenate(rows) << _TERM_BITS | terms, return_counts=True
    )

    density = counts / np.bincount(tokens.rows)[packed_keys >> _TERM_BITS]
    key_idx, density_level = expand_ranges(
        1 + (counts > 1) * np.searchsorted(DENSITIES, density, side="right")
    )
    return packed_keys[key_idx] >> _TERM_BITS, (
        packed_keys[key_idx] + density_level
    ) % (1 << _TERM_BITS)


def _build_examples(
    num_rows: int, rows: np.ndarray, terms: np.ndarray, vocabulary: np.ndarray
) -> Examples:
    features = lookup_sorted(vocabulary, terms)
    packed_keys = distinct((rows << _TERM_BITS | features)[features >= 0])
    return Examples(
        num_rows, packed_keys >> _TERM_BITS, packed_keys % (1 << _TERM_BITS)
    )


def _compute_sampling_fractions(
    hashed_docs: DataFrame, config: TrainingConfig
) -> list[float]:
    """Return the clean and toxic sampling fractions that fit the limits. Each class is guaranteed half the budget."""
    budget_usage = greatest(
        count("*") / config.max_documents, F.sum(size("terms")) / config.max_entries
    )
    usage_by_label = {0: 0.0, 1: 0.0} | dict(
        hashed_docs.groupBy("toxic").agg(budget_usage).collect()
    )
    budgets = [max(1 - usage_by_label[1 - label], 0.5) for label in (0, 1)]
    return [
        budget / max(usage_by_label[label], budget)
        for label, budget in enumerate(budgets)
    ]


def _sample_to_examples(sample: pa.Table) -> tuple[np.ndarray, Examples, np.ndarray]:
    """Return the sample's sorted vocabulary, its documents as examples in deterministic order, and their labels."""
    sample = sample.sort_by([("key", "ascending"), ("toxic", "ascending")])
    rows = np.repeat(
        np.arange(len(sample)), pc.list_value_length(sample["terms"]).to_numpy()
    )
    terms = pc.list_flatten(sample["terms"]).to_numpy()
    vocabulary = distinct(terms)
    return (
        vocabulary.astype(np.int64),
        _build_examples(len(sample), rows, terms, vocabulary),
        sample["toxic"].to_numpy(),
    )
