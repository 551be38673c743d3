"""Tests for aggregating a block's rows into histograms."""

import numpy as np
import pytest

from actigrade.learning import histograms
from actigrade.learning.binning import BinnedRows
from actigrade.learning.growing import init_tree_state
from actigrade.learning.histograms import TreeParams, TreeState, compute_level_histogram
from actigrade.learning.learners import Boosting, FitSpec
from actigrade.operators.folds import ClassCounts
from tests.trees import BIN_COUNTS, IS_CATEGORY, grow_tree_locally, make_random_block

RULES = TreeParams(BIN_COUNTS, IS_CATEGORY, 3, 1, 99, [0], 1, False)


def test_unweighted_booster_merges_class_histograms_without_changing_tree():
    block = make_random_block(2_000)
    class_counts = ClassCounts({(2, label): 1 for label in range(4)})
    state = init_tree_state(
        BinnedRows(None, [], IS_CATEGORY, class_counts),
        FitSpec("m", Boosting(3, 5), 1),
        1,
    )
    splits, stats = grow_tree_locally(block, RULES, state)
    splits_by_class, stats_by_class = grow_tree_locally(
        block, RULES, state._replace(class_weights=np.ones(4))
    )
    assert np.array_equal(splits, splits_by_class) and stats == pytest.approx(
        stats_by_class, rel=1e-9
    )
    assert compute_level_histogram(block, RULES, state, 0)[0].shape == (
        1,
        1,
        BIN_COUNTS.sum(),
    )


@pytest.mark.parametrize("level", [6, 7, 9])
def test_deep_levels_avoid_per_node_scans_and_match_masked_histogram(
    level, monkeypatch
):
    block = make_random_block(3_000)
    params = RULES._replace(depth=level, min_leaf_rows=5, draw_steps=[2**30])
    splits, _ = grow_tree_locally(
        block, params, state := TreeState(0, 1, 2, np.ones(4))
    )
    original_descend = histograms.descend
    depths = []
    state = state._replace(splits=splits[: 1 << level])
    monkeypatch.setattr(
        histograms,
        "descend",
        lambda *args: depths.append(args[-1]) or original_descend(*args),
    )
    lookup_histogram = compute_level_histogram(block, params, state, level)
    monkeypatch.setattr(histograms, "MASKED_LEVELS", level)
    assert all(
        map(
            np.array_equal,
            lookup_histogram,
            compute_level_histogram(block, params, state, level),
        )
    ) and depths == [5, level]
