"""Executor-side steps for training one tree level: computing per-block histograms and finding splits from their sum.

A histogram holds row counts per class, node and bin; for boosting it also holds the weighted sum of residuals. The
root is node 1, and node k has children 2k and 2k + 1. Only the smaller child's histogram is computed, since its
sibling's can be derived by subtracting it from the parent's.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Column indices of a tree's `splits` (the feature is -1 for a leaf) and `stats` (the trailing columns are the means).
FEATURE, BIN, SMALLER = range(3)
GAIN, ROWS, WEIGHT, MEAN = range(4)

# Up to this depth, scanning all rows once per node is faster than looking up the split for each row.
MASKED_LEVELS = 5

Histogram = tuple[np.ndarray, ...]


class TreeParams(NamedTuple):
    """Tree training parameters for one learner.

    A row is sampled once for each threshold in `draw_steps` that its random value meets or exceeds.
    """

    sizes: np.ndarray
    is_category: np.ndarray
    depth: int
    min_leaf_rows: int
    slots_tried: int
    draw_steps: Sequence[int]
    seed: int
    classify: bool


class TreeState(NamedTuple):
    """Training state of a tree: its index (`number`) within its `model`, and the splits found so far.

    If `class_weights` has a single element, all rows are counted as one class.
    """

    model: int
    number: int
    held_out: int | None
    class_weights: np.ndarray
    splits: np.ndarray | None = None


def bin_layout(
    sizes: np.ndarray, is_category: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature, per-feature bin index and vector slot of each bin in the flattened layout."""
    feature = np.repeat(np.arange(len(sizes)), sizes)
    slot_counts = np.where(is_category, sizes - 1, 1)
    bin_index = np.arange(len(feature)) - (sizes.cumsum() - sizes)[feature]
    return (
        feature,
        bin_index,
        (slot_counts.cumsum() - slot_counts)[feature]
        + bin_index * is_category[feature],
    )


def descend(
    bins: np.ndarray, is_category: np.ndarray, splits: np.ndarray, depth: int
) -> np.ndarray:
    """Traverse the tree and return each row's node ID at `depth`.

    A row goes right if its bin exceeds the split bin or matches the split category. Below a leaf, rows always go left.
    """
    node_ids = np.ones(bins.shape[1], np.min_scalar_type(1 << depth))
    for level in range(depth):
        goes_right = np.zeros(len(node_ids), bool)
        for node, (feature, split_bin, _) in enumerate(
            splits[1 << level : 2 << level].tolist(), 1 << level
        ):
            if feature >= 0:
                goes_right |= (node_ids == node) & (
                    bins[feature] == split_bin
                    if is_category[feature]
                    else bins[feature] > split_bin
                )
        node_ids += node_ids + goes_right.view(np.uint8)
    return node_ids


def descend_levels(
    bins: np.ndarray,
    is_category: np.ndarray,
    splits: np.ndarray,
    rows: np.ndarray,
    node_ids: np.ndarray,
    num_levels: int,
) -> np.ndarray:
    """Route `rows` down `num_levels` more levels from `node_ids`. The per-row cost is independent of the node count."""
    feature = splits[:, FEATURE]
    split_bin = splits[:, BIN]
    # A row goes right if its bin is in [lower_bound, lower_bound + span). Lower bins underflow and exceed any span.
    lower_bound = (split_bin + ~is_category[feature]).astype(np.uint32)
    span = (np.where(is_category[feature], 1, 2**31) * (feature >= 0)).astype(np.uint32)
    offsets = feature.clip(0).astype(np.intp) * bins.shape[1]
    node_ids = node_ids.astype(np.intp)
    for _ in range(num_levels):
        node_ids += node_ids + (
            bins.take(offsets.take(node_ids) + rows) - lower_bound.take(node_ids)
            < span.take(node_ids)
        )
    return node_ids


def get_frontier_nodes(splits: np.ndarray, level: int) -> np.ndarray:
    """Return the node IDs at `level`: the smaller children first, then their siblings in the same order."""
    nodes = np.array([1])
    for _ in range(level):
        parents = nodes[splits[nodes, FEATURE] >= 0]
        smaller_children = 2 * parents + splits[parents, SMALLER]
        nodes = np.concatenate([smaller_children, smaller_children ^ 1])
    return nodes


def compute_level_histogram(
    block: dict, params: TreeParams, state: TreeState, level: int
) -> Histogram:
    """Compute one block's histogram for the root, or for the smaller children at `level`."""
    nodes = get_frontier_nodes(state.splits, level)
    smaller_nodes = nodes[: (len(nodes) + 1) // 2]
    node_positions = np.full(2 << level, -1)
    node_positions[smaller_nodes] = np.arange(len(smaller_nodes))
    node_ids = descend(
        block["bins"], params.is_category, state.splits, min(level, MASKED_LEVELS)
    )
    xor_mask, multiplier = np.random.SeedSequence(
        [params.seed, state.number]
    ).generate_state(2)
    random_values = (block["draw"] ^ xor_mask) * (multiplier | 1)
    train_mask = (
        (block["fold"] != (state.held_out or 0))
        & ~block["withheld"]
        & (random_values >= params.draw_steps[0])
    )
    if level <= MASKED_LEVELS:
        rows = np.flatnonzero(
            train_mask
            & (node_ids == smaller_nodes.astype(node_ids.dtype)[:, None]).any(axis=0)
        )
        node_ids = node_ids.take(rows)
    else:
        rows = np.flatnonzero(train_mask)
        node_ids = descend_levels(
            block["bins"],
            params.is_category,
            state.splits,
            rows,
            node_ids[rows],
            level - MASKED_LEVELS,
        )
        selected = np.flatnonzero((node_positions >= 0).take(node_ids))
        rows = rows.take(selected)
        node_ids = node_ids.take(selected)
    if is_boosting := "scores" in block:
        # Pack the residual and the row count into a complex number to accumulate both in one operation.
        increments = (
            residuals(
                block["target"][rows],
                block["scores"][state.model][rows],
                params.classify,
            )
            + 1j
        )
    else:
        increments = (
            random_values[rows] >= np.array(params.draw_steps, np.uint32)[:, None]
        ).sum(axis=0, dtype=np.int32)
    cells = np.zeros(
        (len(state.class_weights), len(smaller_nodes), params.sizes.sum()),
        increments.dtype,
    )
    classes = (
        block["label"][rows].astype(np.intp) if len(state.class_weights) > 1 else 0
    )
    offsets = (
        classes * len(smaller_nodes) + node_positions.take(node_ids)
    ) * cells.shape[2]
    for start, bins in zip(params.sizes.cumsum() - params.sizes, block["bins"]):
        np.add.at(cells.reshape(-1)[start:], offsets + bins.take(rows), increments)
    counts = cells.imag if is_boosting else cells
    counts = counts.astype(np.min_scalar_type(int(counts.max())))
    return (
        (counts, np.einsum("c,cnb->nb", state.class_weights, cells.real)[None])
        if is_boosting
        else (counts,)
    )


def residuals(targets: np.ndarray, scores: np.ndarray, classify: bool) -> np.ndarray:
    """Return the pseudo-residuals as in MLlib: the targets for the first tree, then the negative loss gradient."""
    if np.isnan(scores[:1]).any():
        return targets
    return 2 * (targets - np.tanh(scores) if classify else targets - scores)


def find_best_splits(
    level_histograms: Sequence[Sequence[Histogram]],
    params: TreeParams,
    state: TreeState,
) -> tuple[np.ndarray, ...]:
    """Find the best split for each node of the last level, given the per-block histograms of all levels so far.

    Returns the IDs, splits and stats of those nodes and their new children.

    The gain is the decrease in weighted variance or, for a forest classifier, in Gini impurity. It is computed only
    for the non-empty bins of a node's candidate slots, which are a small fraction of all bins deep in a tree.
    """
    cells = _merge_level_histograms(level_histograms, state.splits)
    nodes = get_frontier_nodes(state.splits, len(level_histograms) - 1)
    num_classes = len(state.class_weights)
    feature, bin_index, slot = bin_layout(params.sizes, params.is_category)
    non_empty = cells[:num_classes].any(axis=0)
    cells[num_classes:] *= non_empty
    node_totals = cells[:, :, : params.sizes[0]].sum(axis=2)
    stats = _compute_node_stats(node_totals, params, state)

    num_slots = np.where(params.is_category, params.sizes - 1, 1).sum()
    rng = np.random.default_rng([params.seed, state.number, len(level_histograms)])
    slot_mask = rng.permuted(
        np.tile(np.arange(num_slots) < params.slots_tried, (len(nodes), 1)), axis=1
    )
    is_candidate = (
        non_empty
        & slot_mask.take(slot, axis=1, mode="clip")
        & (bin_index < params.sizes[feature] - 1)
    )
    candidates = np.flatnonzero(is_candidate)
    node_index = candidates // len(feature)
    column = candidates - node_index * len(feature)
    prefix_sums = _running_totals(
        cells.reshape(len(cells), -1).take(candidates, axis=1),
        node_index * num_slots + slot.take(column),
    )
    rest_sums = node_totals.repeat(is_candidate.sum(axis=1), axis=1)
    rest_sums -= prefix_sums

    (weight, means), (rest_weight, rest_means) = _compute_node_means(
        prefix_sums, params, state
    ), _compute_node_means(rest_sums, params, state)
    gain = (
        weight
        * rest_weight
        / (weight + rest_weight) ** 2
        * ((means - rest_means) ** 2).sum(axis=0)
    )
    row_counts = prefix_sums[:num_classes].sum(axis=0)
    gains = np.zeros(is_candidate.shape)
    gains.reshape(-1)[candidates] = gain * (
        np.minimum(row_counts, stats[ROWS].take(node_index) - row_counts)
        >= params.min_leaf_rows
    )
    stats[GAIN] = gains.max(axis=1)
    parents = np.flatnonzero(stats[GAIN] > np.finfo(float).eps)
    best_bins = gains.argmax(axis=1)[parents]
    best_candidates = candidates.searchsorted(parents * len(feature) + best_bins)
    child_totals = np.stack(
        [prefix_sums[:, best_candidates], rest_sums[:, best_candidates]]
    )
    # Numeric bins up to the split bin go left, but a matching category goes right, so swap the categorical children.
    child_totals = np.where(
        params.is_category[feature[best_bins]], child_totals[::-1], child_totals
    )
    left_stats, right_stats = (
        _compute_node_stats(totals, params, state) for totals in child_totals
    )
    splits = np.full((len(nodes) + 2 * len(parents), 3), -1, np.int32)
    splits[parents] = np.column_stack(
        [feature[best_bins], bin_index[best_bins], right_stats[ROWS] < left_stats[ROWS]]
    )
    updated_nodes = np.concatenate([nodes, 2 * nodes[parents], 2 * nodes[parents] + 1])
    return updated_nodes, splits, np.hstack([stats, left_stats, right_stats]).T


def _running_totals(cells: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Compute a segmented cumulative sum across columns in place, resetting wherever the ID in `runs` changes."""
    starts = np.flatnonzero(np.diff(runs, prepend=-1))
    first_values = cells[:, starts]
    # Subtract the previous segment's sum so that the totals, and their rounding errors, stay at the scale of one node.
    cells[:, starts[1:]] -= np.add.reduceat(cells, starts, axis=1)[:, :-1]
    cells.cumsum(axis=1, out=cells)
    if cells.dtype.kind == "f":
        cells -= (cells[:, starts] - first_values).repeat(
            np.diff(starts, append=len(runs)), axis=1
        )
    return cells


def _merge_level_histograms(
    level_histograms: Sequence[Sequence[Histogram]], splits: np.ndarray
) -> np.ndarray:
    """Return the histograms of all nodes at the last level, summed across blocks."""
    cells, *deeper_levels = (
        np.concatenate([sum(parts, np.int64(0)) for parts in zip(*histograms)])
        for histograms in level_histograms
    )
    for level, smaller_cells in enumerate(deeper_levels):
        parent_cells = cells.compress(
            splits[get_frontier_nodes(splits, level), FEATURE] >= 0, axis=1
        )
        cells = np.concatenate([smaller_cells, parent_cells - smaller_cells], axis=1)
    return cells


def _compute_node_stats(
    totals: np.ndarray, params: TreeParams, state: TreeState
) -> np.ndarray:
    """Return the gain (initially zero), row count, weight and means for each column of histogram totals."""
    weight, means = _compute_node_means(totals, params, state)
    return np.vstack(
        [
            np.zeros_like(weight),
            totals[: len(state.class_weights)].sum(axis=0),
            weight,
            means,
        ]
    )


def _compute_node_means(
    totals: np.ndarray, params: TreeParams, state: TreeState
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight and the mean residual, class proportions or mean label for each column of histogram totals."""
    num_classes = len(state.class_weights)
    weighted_counts = totals[:num_classes] * state.class_weights[:, None]
    weight = weighted_counts.sum(axis=0)
    divisor = np.where(weight > 0, weight, 1)
    if len(totals) > num_classes:
        return weight, totals[num_classes:] / divisor
    weighted_counts /= divisor
    return weight, (
        weighted_counts
        if params.classify
        else (np.arange(num_classes) @ weighted_counts)[None]
    )
