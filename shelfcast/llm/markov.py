"""Character-level Markov models of random strings and ordinary identifiers, trained and scored with column expressions."""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    lit,
    position,
    split,
    transform,
)

from shelfcast.llm.expressions import bind_once

ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_=-"
"""Each of these characters is a state. State 0 represents any other character and the start of a token."""

SMOOTHING = 0.5

_NUM_STATES = len(ALPHABET) + 1


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each state transition in secrets versus identifiers."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of a token being a secret rather than an identifier."""
        # Catalyst constant-folds this into one array literal; `lit` on a list would create thousands of expressions.
        lookup_table = split(
            lit(" ".join(f"{ratio:.4f}" for ratio in self.log_ratios)), " "
        ).cast("array<double>")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, transition: acc + lookup_table[transition],
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both first-order models from `samples`, which has a `token` column and an `is_secret` label.

    Samples with a null in either column are skipped. With no samples, every token scores 0. At most one count per
    class and transition is collected, regardless of the number of samples.
    """
    transitions = samples.dropna(subset=["token", "is_secret"]).select(
        "is_secret", explode(_transition_indices(col("token")))
    )
    counts = Counter(
        {
            (is_secret, transition): count
            for is_secret, transition, count in transitions.groupBy(*transitions)
            .count()
            .collect()
        }
    )
    state_totals = Counter()
    for (is_secret, transition), count in counts.items():
        state_totals[is_secret, transition // _NUM_STATES] += count

    def estimate_probability(is_secret: bool, transition: int) -> float:
        return (counts[is_secret, transition] + SMOOTHING) / (
            state_totals[is_secret, transition // _NUM_STATES] + SMOOTHING * _NUM_STATES
        )

    return RandomnessModel(
        tuple(
            math.log(
                estimate_probability(True, transition)
                / estimate_probability(False, transition)
            )
            for transition in range(_NUM_STATES**2)
        )
    )


def _transition_indices(token: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, idx: coalesce(get(states, idx - 1), lit(0)) * _NUM_STATES
            + state,
        )

    characters = array_remove(split(token, ""), "")
    return bind_once(
        transform(characters, lambda character: position(character, lit(ALPHABET))),
        encode_transitions,
    )
