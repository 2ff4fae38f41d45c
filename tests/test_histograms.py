"""Tests for incremental updates of a block's cached histograms between trees."""

import numpy as np

from shelfcast.models.histograms import ORDERED, Bins, Block, Tree, pack


def test_cached_node_histogram_is_reused_for_next_root(monkeypatch):
    rng = np.random.default_rng(7)
    bins = [Bins(ORDERED, [0.5, 1.5, 2.5])] * 2
    inputs = rng.integers(4, size=(2, 900))
    weights = rng.integers(1, 4, size=900)
    groups = [(codes, np.arange(4)[:, None]) for codes in inputs]
    residuals = rng.integers(-99, 99, size=900).astype(float)
    tree = Tree({1: (0, 3), 2: (1, 1), 3: (1, 3)}, {4: 5.0, 5: -7.0, 6: 2.0, 7: 11.0})
    block, expected = (
        pack(bins, groups, weights, residuals - weights * y)
        for y in (0, tree.predict(inputs.__getitem__))
    )
    block.histograms(tree.splits, [3])

    scan_sizes, by_code = [], Block._by_code
    monkeypatch.setattr(
        Block,
        "_by_code",
        lambda *args: scan_sizes.append(len(args[1])) or by_code(*args),
    )
    updated = block.less(tree)
    assert scan_sizes == [
        np.where(inputs[0] == 3, inputs[1] == 3, inputs[1] == 0).sum()
    ]
    assert (
        updated.histograms({1: (1, 2)}, [1, 2, 3]).tolist()
        == expected.histograms({1: (1, 2)}, [1, 2, 3]).tolist()
    )
