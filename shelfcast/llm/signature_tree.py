"""Signature trees over sets, with a dual-tree traversal that finds all pairs with high Jaccard similarity."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 4

_WORDS_AT_ONCE = 1 << 18


class Level(NamedTuple):
    """One tree level. Each node stores the bitwise OR of its leaves' token bitmaps and their min and max set size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        first_children = np.arange(0, len(self.bitmaps), FANOUT)
        bitmaps = self.bitmaps[first_children]
        for child in range(1, FANOUT):
            children = self.bitmaps[child::FANOUT]
            bitmaps[: len(children)] |= children
        return Level(
            bitmaps,
            np.minimum.reduceat(self.smallest, first_children),
            np.maximum.reduceat(self.largest, first_children),
        )


def leaves(
    sizes: np.ndarray, member: np.ndarray, bit_indices: np.ndarray, num_bits: int
) -> Level:
    """Build one leaf per set, where set `member[i]` contains token `bit_indices[i]`.

    `sizes` also includes tokens that have no bit assigned.
    """
    bitmaps = np.zeros((len(sizes), num_bits // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (member, bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return Level(bitmaps, sizes, sizes)


def find_similar_pairs(
    left: Level, right: Level, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (`left`, `right`) leaf index pairs whose Jaccard similarity is at least `threshold`.

    If both sides are the same object (a self-join), each pair of distinct leaves is yielded once. Both trees are
    traversed together, and a node pair is pruned if the upper bound on its overlap, derived from bitmaps and set sizes,
    is too small. Every token shared by two sets has its own bit, so the bound is exact at the leaves.
    """
    is_self_join = left is right
    levels = [(left, right)]
    while len(left.bitmaps) > 1 or len(right.bitmaps) > 1:
        left = left.parents()
        right = left if is_self_join else right.parents()
        levels.append((left, right))

    batch_size = max(_WORDS_AT_ONCE // left.bitmaps.shape[1], 1)
    left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, left_idx, right_idx = stack.pop()
        is_candidate = _could_link(*levels[height], left_idx, right_idx, threshold)
        if is_self_join and not height:
            is_candidate &= left_idx != right_idx
        left_idx, right_idx = left_idx[is_candidate], right_idx[is_candidate]
        if not height:
            yield left_idx, right_idx
            continue
        left_idx, right_idx = (left_idx[:, None] * FANOUT + left_child).ravel(), (
            right_idx[:, None] * FANOUT + right_child
        ).ravel()
        left, right = levels[height - 1]
        is_valid = (
            (left_idx < len(left.bitmaps))
            & (right_idx < len(right.bitmaps))
            & ((left_idx <= right_idx) | (not is_self_join))
        )
        left_idx, right_idx = left_idx[is_valid], right_idx[is_valid]
        stack += [
            (height - 1, left_idx[i : i + batch_size], right_idx[i : i + batch_size])
            for i in range(0, len(left_idx), batch_size)
        ]


def _could_link(
    left: Level, right: Level, one: np.ndarray, other: np.ndarray, threshold: Fraction
) -> np.ndarray:
    shared_bits = np.bitwise_count(left.bitmaps[one] & right.bitmaps[other]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(
        shared_bits, np.minimum(left.largest[one], right.largest[other])
    )
    min_union = (
        np.maximum(left.smallest[one], max_overlap)
        + np.maximum(right.smallest[other], max_overlap)
        - max_overlap
    )
    return max_overlap * threshold.denominator >= min_union * threshold.numerator
