"""Tests comparing histogram-based split search with a brute-force search over the rows."""

import numpy as np
import pytest

from actigrade.learning import histograms
from actigrade.learning.histograms import GAIN, TreeParams, TreeState
from tests.trees import BIN_COUNTS, IS_CATEGORY, grow_tree_locally, make_random_block

WEIGHTS = np.array([0.5, 1.0, 1.5, 4.0])


def test_selects_max_gain_split_for_each_node():
    block = make_random_block(900)
    params = TreeParams(BIN_COUNTS, IS_CATEGORY, 3, 15, 99, [0], 1, False)
    splits, stats = grow_tree_locally(block, params, TreeState(0, 1, None, WEIGHTS))
    residuals = 2 * (block["target"] - block["scores"][0])
    weights = WEIGHTS[block["label"]]

    def weighted_sse(mask):
        return (
            weights[mask]
            @ (residuals[mask] - np.average(residuals[mask], weights=weights[mask]))
            ** 2
        )

    for node in np.flatnonzero(splits[:, 0] >= 0).tolist():
        in_node = (
            histograms.descend(
                block["bins"], IS_CATEGORY, splits, node.bit_length() - 1
            )
            == node
        )
        gains = {}
        for feature, bins in enumerate(block["bins"]):
            for split_bin in range(BIN_COUNTS[feature] - 1):
                right = in_node & (
                    bins == split_bin if IS_CATEGORY[feature] else bins > split_bin
                )
                if min(right.sum(), (left := in_node & ~right).sum()) >= 15:
                    gains[feature, split_bin] = (
                        weighted_sse(in_node) - weighted_sse(left) - weighted_sse(right)
                    ) / weights[in_node].sum()
        assert [stats[node, GAIN], gains[tuple(splits[node, :2])]] == pytest.approx(
            [max(gains.values())] * 2
        )


def test_running_totals_cover_only_non_empty_bins_of_sampled_features(monkeypatch):
    original_running_totals = histograms._running_totals
    bin_counts = []
    monkeypatch.setattr(
        histograms,
        "_running_totals",
        lambda *args: bin_counts.append(len(args[1])) or original_running_totals(*args),
    )
    grow_tree_locally(
        make_random_block(20),
        TreeParams(BIN_COUNTS, IS_CATEGORY, 1, 1, 1, [0], 1, False),
        TreeState(0, 1, None, WEIGHTS),
    )
    assert len(bin_counts) == 1 and bin_counts[0] <= 20


def test_tree_with_no_sampled_rows_has_no_splits():
    params = TreeParams(BIN_COUNTS, IS_CATEGORY, 1, 1, 99, [2**32 - 1], 1, False)
    splits, stats = grow_tree_locally(
        make_random_block(20), params, TreeState(0, 1, None, WEIGHTS)
    )
    assert (splits == -1).all() and not stats.any()
