"""Synthetic subjects with a known labelling rule, and helpers for inspecting tree learners."""

import uuid

import numpy as np
import pyarrow as pa

from actigrade.learning.histograms import (
    MEAN,
    find_best_splits,
    compute_level_histogram,
)

BIN_COUNTS = np.array([64, 3, 5, 64, 1, 12])
IS_CATEGORY = np.array([False, False, True, False, False, True])


def outputs(model, df):
    return np.array(
        model.score(df, "pred").select("pred").toArrow()["pred"].to_pylist()
    )


def make_random_block(num_rows):
    """Generate a block of random binned rows, including a booster's running scores."""
    rng = np.random.default_rng(3)
    bins = rng.integers(0, BIN_COUNTS[:, None], (len(BIN_COUNTS), num_rows), np.uint8)
    labels = (bins[0] // 32 + (bins[2] == 1) + rng.integers(0, 2, num_rows)).astype(
        np.uint8
    )
    return {
        "bins": bins,
        "label": labels,
        "target": labels.astype(np.int8),
        "fold": rng.integers(1, 6, num_rows, np.uint8),
        "withheld": np.zeros(num_rows, bool),
        "draw": rng.integers(0, 2**32, num_rows, np.uint32),
        "scores": {0: rng.random(num_rows)},
    }


def grow_tree_locally(block, params, state):
    """Grow a tree on a single block and return its splits and node statistics."""
    splits = np.full((2 << params.depth, 3), -1)
    stats = np.zeros((2 << params.depth, MEAN + 1))
    level_histograms = []
    for level in range(params.depth):
        state = state._replace(splits=splits[: 1 << level])
        level_histograms.append([compute_level_histogram(block, params, state, level)])
        nodes, *splits_and_stats = find_best_splits(level_histograms, params, state)
        splits[nodes], stats[nodes] = splits_and_stats
    return splits, stats
