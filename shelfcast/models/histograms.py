"""Histogram-based gradient boosting of regression trees over blocks of rows.

Inputs are binned, and correlated inputs, such as a shop and the terms in its name, are bundled into one code. Each row
is therefore aggregated once per code instead of once per input. Only the smaller of two sibling nodes is aggregated;
the other's histogram is obtained by subtraction from the parent. The root histogram is reused across trees and updated
from the weights of those same smaller siblings, so only the ones in a tree's last level need extra aggregation.

Each sum is a complex number, with weighted residuals in the real part and weights in the imaginary part. Residuals are
fixed-point values, so sums are exact and the model is independent of row order and partitioning.
Node 1 is the root, and the children of node n are 2n and 2n + 1.
"""

import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDERED = "ordered"
INDICATORS = "indicators"
NOMINAL = "nominal"

ROWS_PER_CODE = 100
"""Inputs are bundled into one code as long as the block has this many rows per distinct code value."""

MAX_PASS_SLOTS = 1 << 20
"""Maximum histogram slots per pass, unless a single node needs more. Wider tree levels take multiple passes."""

MASK_SHARE = 0.1
"""Nodes with more than this fraction of a block's rows store them as a boolean mask; others store row indices."""

KEPT_COLUMNS = 20
"""Number of decoded bin columns cached per block. Comparing these is much faster than looking up each row's code."""

SLICE_ROWS = 1 << 14
"""Number of rows aggregated per batch, chosen so that their codes stay in the CPU cache."""

Split = tuple[int, int | list[int] | str]
"""An input index and the bins that go right, given as an inclusive lower bound, a list or a hexadecimal bitmap."""

Group = tuple[np.ndarray, np.ndarray]
"""Dictionary-encoded bins for a group of inputs: a key per row, and a lookup table of shape (keys, inputs)."""


class Bins(NamedTuple):
    """Thresholds of an ordered input, or levels of an unordered one. Bin 0 is below all thresholds or unmatched."""

    kind: str
    points: Sequence[float]

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value."""
        indices = np.searchsorted(self.points, values)
        if self.kind != ORDERED:
            indices = np.where(
                np.append(self.points, np.nan)[indices] == values, indices + 1, 0
            )
        return indices.astype(np.min_scalar_type(len(self.points)))


class Tree(NamedTuple):
    """A regression tree, stored as the split of each internal node and the value of each leaf."""

    splits: dict[int, Split]
    leaves: dict[int, float]

    def predict(self, get_bins: Callable[[int], np.ndarray]) -> np.ndarray:
        """Return each row's prediction, or a scalar if the tree has no splits. `get_bins` returns an input's bins."""
        leaf_indices = dict(zip(self.leaves, _downcast(np.arange(len(self.leaves)))))
        for node, split in sorted(self.splits.items(), reverse=True):
            left = leaf_indices.pop(2 * node)
            right = leaf_indices.pop(2 * node + 1)
            # Branchless select: unlike `np.where`, this does not branch on each row.
            leaf_indices[node] = left ^ goes_right(split, get_bins(split[0])) * (
                left ^ right
            )
        return np.array([*self.leaves.values()]).take(leaf_indices[1])


class Block(NamedTuple):
    """Packed training rows. `lookups` maps each input to its column in `codes` and a code-to-bin lookup table.

    A histogram has one slot per bin, excluding each input's first bin, plus a final slot for the total over all rows.
    Code values are indexed globally using the offsets in `starts`, and `totals` holds their sums over all rows. Bins
    are indexed likewise using the offsets in `firsts`. Each entry of `slots` sums the segment of `cells` that begins at
    its offset in `bounds`, and each input's `commonest` bin is derived by subtraction from the total.

    The remaining fields are caches. `reached` holds the rows of the current tree's frontier nodes. `counted` holds the
    rows of directly aggregated nodes and, for large nodes, their weights by code. `columns` is an LRU cache of decoded
    bin columns.
    """

    codes: np.ndarray
    lookups: list[tuple[int, np.ndarray]]
    starts: np.ndarray
    cells: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray
    commonest: np.ndarray
    weights: np.ndarray
    residuals: np.ndarray
    totals: np.ndarray
    reached: dict[int, np.ndarray]
    counted: dict[int, tuple[np.ndarray, np.ndarray | None]]
    columns: dict[int, np.ndarray]

    def histograms(self, splits: dict[int, Split], nodes: Sequence[int]) -> np.ndarray:
        """Compute a histogram for each of `nodes`, given the tree's splits so far."""
        sums = np.zeros((len(nodes), self.firsts[-1] + 1), complex)
        for node, histogram in zip(nodes, sums):
            if node == 1:
                code_sums = self.totals
            else:
                rows = _to_row_indices(self._rows(splits, node))
                self.counted[node] = rows, None
                if not len(rows):
                    continue
                values = np.empty(len(rows), complex)
                values.real, values.imag = self.residuals.take(rows), self.weights.take(
                    rows
                )
                code_sums = self._by_code(rows, values)
                if 4 * len(rows) > len(code_sums):
                    self.counted[node] = rows, code_sums.imag.copy()
            histogram[self.slots] = np.add.reduceat(
                code_sums.take(self.cells), self.bounds
            )
            histogram[-1] = code_sums[: self.starts[1]].sum()
        sums[:, self.commonest] = (
            sums[:, -1:] - np.add.reduceat(sums, self.firsts, axis=1)[:, :-1]
        )
        return np.delete(sums, self.firsts[:-1], axis=1)

    def less(self, tree: Tree) -> "Block":
        """Return a block with the tree's predictions subtracted from the residuals. Mutates and reuses these arrays."""
        smaller_children = [
            self._lesser_child(tree.splits, node) for node in sorted(tree.splits)
        ]
        values = dict(tree.leaves)
        # Each node inherits the value of its larger child, so only the smaller child's rows need a correction.
        for child in reversed(smaller_children):
            values[child // 2] = values[child ^ 1]
        totals = self.totals - values[1] * self.totals.imag
        pending_updates = []
        value_indices = np.zeros(
            len(self.weights), np.min_scalar_type(len(smaller_children))
        )
        for value_idx, child in enumerate(smaller_children, 1):
            (rows, weights), delta = (
                self.counted[child],
                values[child] - values[child // 2],
            )
            value_indices[rows] = value_idx
            if weights is None:
                pending_updates.append((rows, self.weights.take(rows) * delta))
            else:
                totals.real -= delta * weights
        if pending_updates:
            totals.real -= self._by_code(*map(np.concatenate, zip(*pending_updates)))
        node_values = np.array([values[node] for node in (1, *smaller_children)])
        for batch in _row_slices(len(value_indices)):
            self.residuals[batch] -= (
                node_values.take(value_indices[batch]) * self.weights[batch]
            )
        self.reached.clear()
        self.counted.clear()
        return self._replace(totals=totals)

    def _lesser_child(self, splits: dict[int, Split], node: int) -> int:
        """Return the child that is in `counted`. If neither is, add the one with fewer rows first."""
        children = 2 * node, 2 * node + 1
        if self.counted.keys().isdisjoint(children):
            child = min(
                children,
                key=lambda child: _count_selected_rows(self._rows(splits, child)),
            )
            self.counted[child] = _to_row_indices(self._rows(splits, child)), None
        return next(child for child in children if child in self.counted)

    def _by_code(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.starts[-1], values.dtype)
        views = [sums[start:] for start in self.starts[:-1]]
        for batch in _row_slices(len(rows)):
            for view, code in zip(views, self.codes.take(rows[batch], axis=0).T):
                np.add.at(view, code.astype(np.intp), values[batch])
        return sums

    def _rows(self, splits: dict[int, Split], node: int) -> np.ndarray:
        if node == 1:
            return np.ones(len(self.weights), bool)
        if node not in self.reached:
            split = splits[node // 2]
            parent_rows = self._rows(splits, node // 2)
            if parent_rows.dtype == bool:
                is_right = goes_right(split, self._column(split[0])) & parent_rows
                child_rows = [
                    (
                        mask
                        if _count_selected_rows(mask) > MASK_SHARE * len(parent_rows)
                        else _to_row_indices(mask)
                    )
                    for mask in (parent_rows ^ is_right, is_right)
                ]
            else:
                is_right = goes_right(split, self._bins(split[0], parent_rows))
                child_rows = [
                    parent_rows.compress(~is_right),
                    parent_rows.compress(is_right),
                ]
            self.reached.pop(node // 2, None)
            self.reached[node & ~1], self.reached[node | 1] = child_rows
        return self.reached[node]

    def _column(self, at: int) -> np.ndarray:
        code_idx, bin_lookup = self.lookups[at]
        self.columns[at] = (
            self.columns.pop(at)
            if at in self.columns
            else bin_lookup.take(self.codes[:, code_idx])
        )
        if len(self.columns) > KEPT_COLUMNS:
            del self.columns[next(iter(self.columns))]
        return self.columns[at]

    def _bins(self, at: int, rows: np.ndarray) -> np.ndarray:
        code_idx, bin_lookup = self.lookups[at]
        return (
            self.columns[at].take(rows)
            if at in self.columns
            else bin_lookup.take(self.codes[:, code_idx][rows])
        )


class Booster:
    """Squared-error boosting as in Spark ML: the first tree has weight 1, and later trees use the learning rate."""

    def __init__(
        self,
        bins: Sequence[Bins],
        trees: int,
        learning_rate: float,
        max_depth: int,
        min_leaf_rows: int,
    ) -> None:
        self._bins = bins
        self._trees = trees
        self._rate = learning_rate
        self._depth = max_depth
        self._min_rows = min_leaf_rows
        sizes = [len(input_bins.points) for input_bins in bins]
        self._starts = np.cumsum([0, *sizes])
        self._inputs = np.repeat(np.arange(len(bins)), sizes)
        self._is_indicator = np.repeat(
            [input_bins.kind == INDICATORS for input_bins in bins], sizes
        )
        self._nominal = [
            input_idx
            for input_idx, input_bins in enumerate(bins)
            if input_bins.kind == NOMINAL
        ]

    def fit(
        self,
        rows: object,
        compute_histograms: Callable[..., np.ndarray],
        update_residuals: Callable[..., object],
    ) -> list[Tree]:
        """Fit trees to `rows` of any type, given callbacks equivalent to `Block.histograms` and `Block.less`."""
        trees = [self._grow(rows, compute_histograms, 1.0)]
        while len(trees) < self._trees:
            rows = update_residuals(rows, trees[-1])
            trees.append(self._grow(rows, compute_histograms, self._rate))
        return trees

    def _grow(
        self,
        rows: object,
        compute_histograms: Callable[..., np.ndarray],
        learning_rate: float,
    ) -> Tree:
        splits, leaves, batch_size = (
            {},
            {},
            max(MAX_PASS_SLOTS // (len(self._inputs) + 1), 1),
        )
        pending = [(1, compute_histograms(rows, splits, [1])[0])]
        while pending:
            batch = pending[-batch_size:]
            pending = pending[:-batch_size]
            parent_hists = {}
            for node, sums in batch:
                if not (best_split := self._best_split(sums)):
                    leaves[node] = sums[-1]
                    continue
                splits[node], left, right = best_split
                if node.bit_length() == self._depth:
                    leaves |= {2 * node: left, 2 * node + 1: right}
                else:
                    parent_hists[2 * node + int(right.imag < left.imag)] = sums
            for (child, parent_hist), child_hist in zip(
                parent_hists.items(),
                (
                    compute_histograms(rows, splits, [*parent_hists])
                    if parent_hists
                    else ()
                ),
            ):
                pending += [(child, child_hist), (child ^ 1, parent_hist - child_hist)]
        return Tree(
            splits,
            {
                leaf: float(round(learning_rate * sums.real / sums.imag))
                for leaf, sums in leaves.items()
            },
        )

    def _best_split(self, sums: np.ndarray) -> tuple[Split, complex, complex] | None:
        """Return the first split with the highest gain and its left and right sums, or None if no split has a gain."""
        order = np.arange(len(self._inputs))
        for start, end in (
            self._starts[input_idx : input_idx + 2] for input_idx in self._nominal
        ):
            bin_sums = sums[start:end]
            means = np.divide(
                bin_sums.real,
                bin_sums.imag,
                out=np.full(len(bin_sums), np.inf),
                where=bin_sums.imag > 0,
            )
            order[start:end] = start + np.argsort(means, kind="stable")
        # The cumulative sums may overflow int64, but their differences remain exact.
        bin_sums = np.array([sums.real[order], sums.imag[order]], np.int64)
        cumulative = bin_sums.cumsum(axis=1)
        right = np.where(
            self._is_indicator,
            bin_sums,
            cumulative[:, self._starts[self._inputs + 1] - 1] - cumulative + bin_sums,
        )
        left = np.array([[sums[-1].real], [sums[-1].imag]]) - right
        mean_diffs = left[0] / np.maximum(left[1], 1) - right[0] / np.maximum(
            right[1], 1
        )
        gains = np.where(
            np.minimum(left[1], right[1]) >= self._min_rows,
            left[1] * right[1] * mean_diffs**2,
            0.0,
        )
        if not gains.any():
            return None

        tied_slots = np.flatnonzero(gains == gains.max())
        slot = tied_slots[np.argmin(self._is_indicator[tied_slots])]
        input_idx = int(self._inputs[slot])
        (start, end), kind = (
            self._starts[input_idx : input_idx + 2],
            self._bins[input_idx].kind,
        )
        right_bins = int(slot - start + 1)
        if kind == NOMINAL:
            is_right = np.zeros(end - start + 1, bool)
            is_right[order[slot:end] - start + 1] = True
            # Route unseen values to the side with more levels.
            is_right[0] = slot - start <= (end - start) // 2
            right_bins = np.packbits(is_right).tobytes().hex()
        return (
            (input_idx, [right_bins] if kind == INDICATORS else right_bins),
            complex(*left[:, slot]),
            complex(*right[:, slot]),
        )


def pack(
    bins: Sequence[Bins],
    groups: Sequence[Group],
    weights: np.ndarray,
    residuals: np.ndarray,
) -> Block:
    """Pack binned inputs into a block. Each group is bundled into the code whose cardinality grows least, or a new one."""
    max_cardinality, codes, sizes, code_idx_by_group = (
        max(len(weights) // ROWS_PER_CODE, 256),
        [],
        [],
        {},
    )
    for group_idx, (keys, table) in sorted(
        enumerate(groups), key=lambda group: -group[1][1].shape[1]
    ):
        n_keys = len(table)
        code_idx = len(codes)
        min_growth = np.inf
        merged_keys = keys.astype(np.intp)
        for candidate in reversed(range(len(codes))):
            if min_growth > 1 and max(sizes[candidate], n_keys) <= max_cardinality:
                composite_keys = codes[candidate] * n_keys + keys
                size = np.count_nonzero(np.bincount(composite_keys))
                if size <= max_cardinality and size / sizes[candidate] < min_growth:
                    code_idx = candidate
                    min_growth = size / sizes[candidate]
                    merged_keys = composite_keys
        if min_growth > 1:
            ranks = np.cumsum(np.bincount(merged_keys) > 0) - 1
            codes[code_idx : code_idx + 1], sizes[code_idx : code_idx + 1] = [
                ranks[merged_keys]
            ], [int(ranks[-1]) + 1]
        code_idx_by_group[group_idx] = code_idx

    starts = np.cumsum([0, *sizes])
    representative_rows = [np.empty(size, np.intp) for size in sizes]
    for code, row_by_value in zip(codes, representative_rows):
        row_by_value[code] = np.arange(len(code))
    lookups = []
    for group_idx, (keys, table) in enumerate(groups):
        lookups += [
            (code_idx_by_group[group_idx], _downcast(bin_lookup))
            for bin_lookup in table[
                keys[representative_rows[code_idx_by_group[group_idx]]]
            ].T
        ]
    bin_offsets = np.cumsum([0, *(len(input_bins.points) + 1 for input_bins in bins)])
    cells, slots, mode_bins = [], [], []
    for offset, (code_idx, bin_lookup) in zip(bin_offsets, lookups):
        mode_bins.append(offset + np.bincount(bin_lookup).argmax())
        non_mode_values = np.flatnonzero(offset + bin_lookup != mode_bins[-1])
        cells.append(starts[code_idx] + non_mode_values)
        slots.append(offset + bin_lookup[non_mode_values])
    cells = np.concatenate(cells)
    slots = np.concatenate(slots)
    mode_bins = np.array(mode_bins)
    slot_order = np.argsort(slots, kind="stable")
    slots, bounds = np.unique(slots[slot_order], return_index=True)
    totals = np.concatenate(
        [
            np.bincount(code, residuals) + 1j * np.bincount(code, weights)
            for code in codes
        ]
    )
    cells, weights, *codes = map(_downcast, [cells[slot_order], weights, *codes])
    layout = lookups, starts, cells, slots, bounds, bin_offsets, mode_bins
    # Similar rows reach the same nodes, so sorting by code improves memory locality.
    row_order = np.lexsort(codes)
    return Block(
        np.column_stack(codes)[row_order],
        *layout,
        weights[row_order],
        residuals[row_order],
        totals,
        {},
        {},
        {},
    )


def goes_right(split: Split, bins: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the `bins` that the split routes to the right child."""
    if isinstance(right_bins := split[1], str):
        return (
            np.unpackbits(np.frombuffer(bytes.fromhex(right_bins), np.uint8))
            .view(bool)
            .take(bins)
        )
    if isinstance(right_bins, int):
        return bins >= right_bins
    return bins == right_bins[0] if len(right_bins) == 1 else np.isin(bins, right_bins)


def _row_slices(n_rows: int) -> list[slice]:
    return [slice(start, start + SLICE_ROWS) for start in range(0, n_rows, SLICE_ROWS)]


def _count_selected_rows(rows: np.ndarray) -> int:
    return np.count_nonzero(rows) if rows.dtype == bool else len(rows)


def _to_row_indices(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(rows) if rows.dtype == bool else rows


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
