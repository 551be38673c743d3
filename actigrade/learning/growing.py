"""Level-wise training of multiple trees in shared passes over binned rows.

Each Spark job adds one level to every tree in the batch: it computes histograms per block of rows, shuffles them by
tree, and collects only the best splits to the driver. No state is stored per row and tree, and the shuffle files are
cleaned up as soon as the trees are complete.

Building a job takes the driver about as long as running one of its stages. The next level's job is therefore built
while the current one runs, and receives the splits found in the meantime through a Spark local property.
"""

from __future__ import annotations

import base64
import math
import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark import RDD, TaskContext

from actigrade.learning.binning import BinnedRows
from actigrade.learning.histograms import (
    FEATURE,
    MEAN,
    TreeParams,
    TreeState,
    find_best_splits,
    compute_level_histogram,
)
from actigrade.learning.learners import Boosting, FitSpec
from actigrade.operators.folds import ClassWeighting
from actigrade.runtime import FrequentTask
from actigrade.study import CLASSES

# Forests are trained in batches that shuffle at most roughly this many histogram counts, mostly 1-2 bytes each.
COUNTS_PER_BATCH = 50_000_000
MIN_TREES_PER_PASS = 10

# With fewer histograms than this, the task launch overhead exceeds the time spent merging and searching them.
HISTOGRAMS_PER_TASK = 20

SPLITS_PROPERTY = "actigrade.splits"

# Bootstrap sample counts per row follow a Poisson(1) distribution. This is its CDF, scaled to 32-bit integers.
BOOTSTRAP_THRESHOLDS = [
    int(2**32 * cdf)
    for cdf in accumulate(1 / math.e / math.factorial(n) for n in range(12))
]


class Tree(NamedTuple):
    """A decision tree with one row of `splits` and `stats` per node ID, down to the maximum depth."""

    splits: np.ndarray
    stats: np.ndarray


def create_empty_tree(depth: int, num_outputs: int = 1) -> Tree:
    """Create a tree with no splits."""
    return Tree(
        np.full((2 << depth, 3), -1, np.int32),
        np.zeros((2 << depth, MEAN + num_outputs)),
    )


def has_nodes_to_split(rules: TreeParams, splits: np.ndarray, level: int) -> bool:
    """Return whether a tree with these splits has nodes to split at `level`."""
    return level < rules.depth and (
        not level or (splits[1 << level - 1 : 1 << level, FEATURE] >= 0).any()
    )


def grow_trees(
    blocks: RDD,
    rules: TreeParams | Mapping[int, TreeParams],
    sprouts: Sequence[TreeState],
    num_outputs: int = 1,
) -> tuple[list[Tree], np.ndarray]:
    """Train one tree per initial state in `sprouts`.

    Returns the trees and, if the blocks contain it, the (sum, count) validation loss of each tree's model. `rules` is
    either a single set of parameters for all trees or a mapping from model ID to parameters.
    """
    rules = {
        state.model: rules if isinstance(rules, TreeParams) else rules[state.model]
        for state in sprouts
    }
    depths = [rules[state.model].depth for state in sprouts]
    num_partitions = blocks.getNumPartitions()
    trees = [create_empty_tree(depth, num_outputs) for depth in depths]
    num_tasks = min(
        num_partitions,
        len(sprouts),
        math.ceil(num_partitions * len(sprouts) / HISTOGRAMS_PER_TASK),
    )
    losses = np.zeros((len(sprouts), 2))
    shuffled_rdds = []

    def build_splits_rdd(level: int) -> RDD:
        histograms = blocks.mapPartitionsWithIndex(
            partial(_compute_histograms, rules, sprouts, level)
        ).partitionBy(num_tasks, int)
        # All levels are co-partitioned, so the union also gives each task the earlier histograms of its trees.
        shuffled_rdds.append(
            shuffled_rdds[-1].union(histograms) if level else histograms
        )
        return (
            shuffled_rdds[-1]
            .mapPartitions(partial(_choose_splits, rules, sprouts, level))
            .setName(f"splits of level {level}")
        )

    splits_rdd = build_splits_rdd(0)
    try:
        with ThreadPoolExecutor(1) as pool:
            for level in range(max(depths)):
                splits = [tree.splits[: 1 << level] for tree in trees]
                if not _get_active_trees(rules, sprouts, splits, level):
                    break
                serialized_splits = base64.b64encode(
                    zlib.compress(pickle.dumps(splits), 1)
                ).decode()
                blocks.context.setLocalProperty(SPLITS_PROPERTY, serialized_splits)
                next_rdd_future = (
                    pool.submit(build_splits_rdd, level + 1)
                    if level + 1 < max(depths)
                    else None
                )
                for tree_id, nodes, new_splits, stats, loss in splits_rdd.collect():
                    (
                        trees[tree_id].splits[nodes],
                        trees[tree_id].stats[nodes],
                        losses[tree_id],
                    ) = (new_splits, stats, loss)
                splits_rdd = next_rdd_future and next_rdd_future.result()
    finally:
        blocks.context.setLocalProperty(SPLITS_PROPERTY, None)
    shuffled_rdds[-1].cleanShuffleDependencies()
    return trees, losses


def _get_active_trees(
    rules: Mapping[int, TreeParams],
    sprouts: Sequence[TreeState],
    splits: Sequence[np.ndarray],
    level: int,
) -> dict[int, TreeState]:
    """Return the states of the trees with nodes to split at `level`, including their splits from earlier levels."""
    return {
        tree_id: state._replace(splits=tree_splits[: 1 << level])
        for tree_id, (state, tree_splits) in enumerate(zip(sprouts, splits))
        if has_nodes_to_split(rules[state.model], tree_splits, level)
    }


def _get_job_splits() -> list[np.ndarray]:
    """Deserialize the splits from the job's local property.

    Later jobs only append splits, so a task recomputed by a later job produces the same result as before.
    """
    return pickle.loads(
        zlib.decompress(
            base64.b64decode(TaskContext.get().getLocalProperty(SPLITS_PROPERTY))
        )
    )


@FrequentTask
def _compute_histograms(
    rules: Mapping[int, TreeParams],
    sprouts: Sequence[TreeState],
    level: int,
    partition: int,
    blocks: Iterable[dict],
) -> Iterator:
    for block in blocks:
        for tree_id, state in _get_active_trees(
            rules, sprouts, _get_job_splits(), level
        ).items():
            loss = block["losses"][state.model] if "losses" in block else (0, 0)
            yield tree_id, (
                level,
                partition,
                compute_level_histogram(block, rules[state.model], state, level),
                loss,
            )


@FrequentTask
def _choose_splits(
    rules: Mapping[int, TreeParams],
    sprouts: Sequence[TreeState],
    deepest: int,
    counted: Iterable,
) -> Iterator:
    """Merge each tree's histograms and yield its best splits at level `deepest`.

    Blocks are summed in partition order rather than arrival order to keep floating-point rounding deterministic.
    """
    histograms = defaultdict(lambda: defaultdict(list))
    losses = defaultdict(dict)
    for tree_id, (level, partition, histogram, loss) in sorted(
        counted, key=lambda entry: entry[1][:2]
    ):
        histograms[tree_id][level].append(histogram)
        losses[tree_id][partition] = loss
    active_trees = _get_active_trees(rules, sprouts, _get_job_splits(), deepest)
    for tree_id in active_trees.keys() & histograms.keys():
        result = find_best_splits(
            list(histograms[tree_id].values()),
            rules[active_trees[tree_id].model],
            active_trees[tree_id],
        )
        yield tree_id, *result, np.sum(list(losses[tree_id].values()), axis=0)


def init_tree_state(
    binned_rows: BinnedRows, spec: FitSpec, tree_index: int, model_id: int = 0
) -> TreeState:
    """Create the initial state of the tree at `tree_index`. Boosting tracks classes separately only to weight them."""
    ignore_classes = (
        isinstance(spec.learner, Boosting) and spec.weighting is ClassWeighting.NONE
    )
    weights = (
        [1.0]
        if ignore_classes
        else binned_rows.counts.weights(spec.held_out, spec.weighting)
    )
    return TreeState(model_id, tree_index, spec.held_out, np.array(weights))


def grow_forest(binned_rows: BinnedRows, spec: FitSpec) -> list[Tree]:
    """Train a random forest on bootstrap samples.

    Each split considers all n vector slots for regression, or sqrt(n) for classification. A tree's sample depends only
    on the seed, the tree index and the subject keys, so it is independent of batching and partitioning.
    """
    learner = spec.learner
    slots_per_split = (
        math.ceil(math.sqrt(binned_rows.slots)) if spec.classify else binned_rows.slots
    )
    seed = learner.seed % 2**64
    params = TreeParams(
        binned_rows.sizes,
        binned_rows.is_category,
        learner.depth,
        1,
        slots_per_split,
        BOOTSTRAP_THRESHOLDS,
        seed,
        spec.classify,
    )
    counts_per_tree = (
        binned_rows.blocks.getNumPartitions()
        * len(CLASSES)
        * int(binned_rows.sizes.sum())
        << learner.depth - 1
    )
    batch_size = max(MIN_TREES_PER_PASS, COUNTS_PER_BATCH // counts_per_tree)
    num_outputs = len(CLASSES) if spec.classify else 1
    states = [
        init_tree_state(binned_rows, spec, tree_index)
        for tree_index in range(learner.trees)
    ]
    batches = (
        states[start : start + batch_size]
        for start in range(0, len(states), batch_size)
    )
    return [
        tree
        for batch in batches
        for tree in grow_trees(binned_rows.blocks, params, batch, num_outputs)[0]
    ]
