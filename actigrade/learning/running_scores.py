"""Incremental updates of each block's predicted scores during boosting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from actigrade.learning.growing import Tree
from actigrade.learning.histograms import FEATURE, MEAN, TreeParams, descend

CHECKPOINT_LOST_ERROR = "CHECKPOINT_RDD_BLOCK_ID_NOT_FOUND"

ScoreUpdate = tuple[np.ndarray, np.ndarray]

# Maps each model ID to its new tree and its (sum, count) validation loss before that tree is added.
BoostingRound = Mapping[int, tuple[Tree, Sequence[float]]]


def tree_weight(learning_rate: float, tree_index: int) -> float:
    """Return 1.0 for the first tree and the learning rate for all later trees, as in MLlib."""
    return float(learning_rate) if tree_index else 1.0


def build_score_update(
    splits: np.ndarray, stats: np.ndarray, learning_rate: float, tree_index: int
) -> ScoreUpdate:
    """Return a tree's splits and per-node score increments, with leaf values propagated to their left descendants."""
    num_internal = len(splits) // 2
    values = tree_weight(learning_rate, tree_index) * stats[:, MEAN]
    for node in np.flatnonzero(splits[:num_internal, FEATURE] < 0):
        values[2 * node] = values[node]
    return splits[:num_internal], values


def advance(
    by_model: Mapping[int, TreeParams],
    own_share: bool,
    pending: Mapping[int, tuple[int, Sequence[ScoreUpdate]]],
    block: dict,
) -> dict:
    """Apply each model's pending trees to a block's scores and sum its validation loss.

    Scores are NaN until the first tree is applied.
    """
    scores, losses = {}, {}
    for model_id, (held_out, updates) in pending.items():
        params = by_model[model_id]
        score = (
            block["scores"][model_id]
            if "scores" in block
            else np.full(len(block["fold"]), np.nan)
        )
        for splits, values in updates:
            increment = values.take(
                descend(block["bins"], params.is_category, splits, params.depth)
            )
            score = increment if np.isnan(score[0]) else score + increment
        in_fold = block["fold"] == held_out
        val_rows = np.flatnonzero(
            block["withheld"] & ~in_fold if own_share else in_fold
        )
        if params.classify:
            # A subject's loss is the sum over its binary tasks. Every subject has task 0, so those rows count subjects.
            loss = (
                np.logaddexp(0, -2 * block["target"][val_rows] * score[val_rows]).sum(),
                (block["bins"][0][val_rows] == 0).sum(),
            )
        else:
            loss = np.square(block["target"][val_rows] - score[val_rows]).sum(), len(
                val_rows
            )
        scores[model_id], losses[model_id] = score, loss
    return block | {"scores": scores, "losses": losses}
