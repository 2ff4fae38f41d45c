"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

A pattern is a small set of lengths that fills a sequence exactly. Pattern repeat counts are fitted so that the total
usage of each length matches the histogram, then rounded. The remaining pieces are packed by best fit. Time and memory
depend on the sequence length, not on the number of documents.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

from shelfcast.llm.arrays import expand_ranges, get_run_offsets

Layout = tuple[tuple[int, ...], int]
"""The piece lengths in a sequence, and the number of sequences with that layout."""

_ROUNDS = 40
_STEPS_PER_ROUND = 120
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PackingPlan:
    """The padding-free `fitted` layouts and the `residual` layouts, which together cover each piece exactly once."""

    fitted: list[Layout]
    residual: list[Layout]

    @property
    def layouts(self) -> list[Layout]:
        return self.fitted + self.residual

    @property
    def n_sequences(self) -> int:
        return sum(repeats for _, repeats in self.layouts)


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Plan sequences of `len(histogram) - 1` tokens, given `histogram[n]` pieces of each length n >= 1.

    When short pieces are scarce, three-piece patterns consume the ones needed to pair with long pieces. So unless the
    first plan has less than one sequence of total padding, refit with two-piece patterns and return the better plan.
    """
    patterns = enumerate_exact_patterns(histogram)
    capacity = len(histogram) - 1
    plans = []
    for candidates in (patterns, patterns[:, patterns[-1] == 0]):
        fitted, remaining = _round_repeat_counts(
            candidates, fit_repeat_counts(candidates, histogram), histogram
        )
        plans += [
            PackingPlan(fitted, list(_pack_residual(remaining.copy(), fill_fn)))
            for fill_fn in (_fill_by_subset_sum, _fill_longest_first)
        ]
        best_plan = min(plans, key=attrgetter("n_sequences"))
        if (best_plan.n_sequences - 1) * capacity < histogram @ np.arange(capacity + 1):
            break
    return best_plan


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return one column per way to fill a sequence with up to three observed lengths, longest first and zero-padded."""
    capacity = len(histogram) - 1
    is_usable = np.concatenate([[True], histogram[1:] > 0])
    longest = np.flatnonzero(is_usable & (3 * np.arange(capacity + 1) >= capacity))
    min_middle = (capacity - longest + 1) // 2
    longest_idx, middle_offset = expand_ranges(
        np.minimum(longest, capacity - longest) - min_middle + 1
    )
    longest = longest[longest_idx]
    middle = min_middle[longest_idx] + middle_offset
    patterns = np.stack([longest, middle, capacity - longest - middle])
    return patterns[:, is_usable[patterns].all(axis=0)]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the sum over lengths of (usage - count) ** 2 / count.

    Dividing by the count stops one very common length from demanding complementary pieces that don't exist. The solver
    optimises only an active set of patterns. Each round groups the patterns by their longest length, adds the one with
    the steepest descent in each group and drops unused ones. This keeps the solution sparse, so rounding loses little.
    """
    weights = np.concatenate([[0], 1 / np.maximum(histogram[1:], 1)])
    repeats = np.zeros(patterns.shape[1])
    group_offsets = get_run_offsets(patterns[0])
    for _ in range(_ROUNDS):
        used = np.flatnonzero(repeats)
        neg_grad = (
            weights
            * (
                histogram
                - _count_length_usage(patterns[:, used], repeats[used], len(histogram))
            )
        )[patterns].sum(axis=0)
        if max(neg_grad.max(initial=0), -neg_grad[used].min(initial=0)) <= _TOLERANCE:
            break
        steepest = np.flatnonzero(
            neg_grad
            == np.repeat(
                np.maximum.reduceat(neg_grad, group_offsets[:-1]),
                np.diff(group_offsets),
            )
        )
        tie_offsets = get_run_offsets(patterns[0, steepest])
        candidates = steepest[(tie_offsets[:-1] + tie_offsets[1:]) // 2]
        active_set = np.union1d(used, candidates[neg_grad[candidates] > _TOLERANCE])
        repeats[active_set] = _descend(
            patterns[:, active_set], repeats[active_set], histogram, weights
        )
    return repeats


def _descend(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent (Beck and Teboulle, 2009), bounding steps by per-pattern curvature."""
    patterns = np.ascontiguousarray(patterns)
    lookahead = repeats
    step_sizes = 1 / (
        weights * _count_length_usage(patterns, np.ones(len(repeats)), len(histogram))
    )[patterns].sum(axis=0)
    for step in range(_STEPS_PER_ROUND):
        neg_grad = (
            weights
            * (histogram - _count_length_usage(patterns, lookahead, len(histogram)))
        )[patterns].sum(axis=0)
        repeats, prev_repeats = (
            np.maximum(lookahead + step_sizes * neg_grad, 0),
            repeats,
        )
        lookahead = repeats + step / (step + 3) * (repeats - prev_repeats)
    return repeats


def _count_length_usage(
    patterns: np.ndarray, repeats: np.ndarray, n_lengths: int
) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, n_lengths) for lengths in patterns)


def _round_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Layout], list[int]]:
    """Round repeats, largest first and capped by the available pieces. Return the layouts and the residual histogram."""
    remaining, fitted = histogram.tolist(), []
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        lengths = tuple(length for length in patterns[:, idx].tolist() if length)
        if n_sequences := _consume_pieces(remaining, lengths, round(repeats[idx])):
            fitted.append((lengths, n_sequences))
    return fitted, remaining


def _consume_pieces(left: list[int], lengths: tuple[int, ...], max_repeats: int) -> int:
    """Subtract the pieces of up to `max_repeats` sequences from the histogram `left` and return the sequence count."""
    required_counts = Counter(lengths)
    repeats = min(
        max_repeats,
        *(left[length] // copies for length, copies in required_counts.items()),
    )
    for length, copies in required_counts.items():
        left[length] -= repeats * copies
    return repeats


def _pack_residual(
    left: list[int], fill_fn: Callable[[list[int], int], list[int]]
) -> Iterator[Layout]:
    """Yield layouts until no pieces remain, starting each with the longest piece and completing it with `fill_fn`."""
    capacity = len(left) - 1
    for longest in range(capacity, 0, -1):
        while left[longest]:
            lengths = (
                longest,
                *fill_fn([*left[:longest], left[longest] - 1], capacity - longest),
            )
            yield lengths, _consume_pieces(left, lengths, left[longest])


def _fill_by_subset_sum(left: list[int], room: int) -> list[int]:
    """Select the lengths that best fill `room`, for many short pieces. Bit n of `reachable` marks the subset sum n."""
    reachable = 1
    room_mask = (2 << room) - 1
    history = []
    for length in _iter_fitting_lengths(left, room):
        for _ in range(min(left[length], room // length)):
            history.append((length, reachable))
            reachable |= reachable << length & room_mask
        if reachable >> room:
            break
    target_sum = reachable.bit_length() - 1
    selected = []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> target_sum & 1:
            selected.append(length)
            target_sum -= length
    return selected[::-1]


def _fill_longest_first(left: list[int], room: int) -> list[int]:
    """Greedily select the longest length that still fits, which conserves short pieces."""
    selected = []
    for length in _iter_fitting_lengths(left, room):
        copies = min(left[length], room // length)
        selected += [length] * copies
        room -= length * copies
    return selected


def _iter_fitting_lengths(left: list[int], room: int) -> Iterator[int]:
    return filter(left.__getitem__, range(min(len(left) - 1, room), 0, -1))
