"""Weak supervision label model that combines rule votes, estimating rule accuracies by expectation-maximisation (EM).

Based on Dawid and Skene (1979). Rules may abstain, and no labels are needed. Rows with identical votes are
interchangeable, so one aggregation reduces the corpus to at most 3 ** rules vote patterns, and EM runs on their counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

BAD, ABSTAIN, GOOD = -1, 0, 1
MAX_RULES = 12
"""Limits the number of vote patterns to about half a million."""

PRIOR_ROWS = 10
PRIOR_ACCURACY = 0.9
"""Prior accuracy of each rule, applied as pseudo-counts of `PRIOR_ROWS` rows per class."""

MIN_UNOPPOSED_SHARE = 0.1
"""Minimum fraction of good rows assumed to pass every rule."""

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Prior log-odds of a good row, with each rule's (bad, good) vote weights in log-odds and its accuracy."""

    prior: float
    weights: tuple[tuple[float, float], ...]
    accuracies: tuple[float, ...]

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a row with these votes is good."""
        log_odds_terms = (
            array(lit(bad_weight), lit(0.0), lit(good_weight))[vote - BAD]
            for vote, (bad_weight, good_weight) in zip(votes, self.weights, strict=True)
        )
        return 1 / (1 + exp(-sum(log_odds_terms, lit(self.prior))))


def fit_label_model(df: DataFrame, votes: Sequence[Column]) -> LabelModel:
    """Estimate each rule's vote probabilities for good and bad rows, using all rows of `df`.

    An unconstrained fit would split even an all-good or all-bad corpus into two classes. To prevent this, a vote never
    favours the opposite class, abstentions have zero weight, a row with no bad votes is at least as likely good as bad,
    and the number of good rows is capped according to `MIN_UNOPPOSED_SHARE`.
    """
    if len(votes) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    pattern_counts = sorted(df.groupBy(array(*votes)).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        len(pattern_counts), len(votes)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    one_hot_votes = np.stack([patterns == BAD, patterns == GOOD], axis=2).astype(float)
    pseudo_counts = PRIOR_ROWS * np.array([1 - PRIOR_ACCURACY, PRIOR_ACCURACY])

    max_good_rows = counts[(patterns != BAD).all(axis=1)].sum() / MIN_UNOPPOSED_SHARE
    posterior = _sigmoid(patterns.sum(axis=1))
    for _ in range(_MAX_ITERATIONS):
        good_counts = (
            counts
            * posterior
            * min(1, max_good_rows / max(counts @ posterior, _TOLERANCE))
        )
        bad_counts = counts - good_counts
        votes_on_good = np.tensordot(good_counts, one_hot_votes, 1) + pseudo_counts
        votes_on_bad = np.tensordot(bad_counts, one_hot_votes, 1) + pseudo_counts[::-1]
        log_odds = np.log(
            (good_counts.sum() + PRIOR_ROWS) / (bad_counts.sum() + PRIOR_ROWS)
        )
        prior = max(log_odds, 0.0)
        weights = np.clip(
            np.log(votes_on_good / votes_on_bad) - log_odds, [-np.inf, 0], [0, np.inf]
        )
        prev_posterior = posterior
        posterior = _sigmoid(prior + np.tensordot(one_hot_votes, weights, 2))
        if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
    accuracies = (votes_on_bad[:, 0] + votes_on_good[:, 1]) / (
        votes_on_bad + votes_on_good
    ).sum(axis=1)
    return LabelModel(
        float(prior), tuple(map(tuple, weights.tolist())), tuple(accuracies.tolist())
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
