"""Boosting many folds and learners in step, so that they share every job, and each stops when its loss stalls."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark import RDD

from actigrade.learning.binning import BLOCK_STORAGE, BinnedRows
from actigrade.learning.chaining import (
    MAX_CHAINED_BLOCKS,
    ROUNDS_PER_JOB,
    chained_rounds,
)
from actigrade.learning.early_stopping import find_best_round
from actigrade.learning.growing import Tree, grow_trees, init_tree_state
from actigrade.learning.histograms import TreeParams
from actigrade.learning.learners import Boosting, FitSpec
from actigrade.learning.running_scores import (
    CHECKPOINT_LOST_ERROR,
    BoostingRound,
    ScoreUpdate,
    advance,
    build_score_update,
    tree_weight,
)
from actigrade.runtime import FrequentTask

# The cached scores of a round derive from those of the last. That chain is cut after so many rounds.
ROUNDS_PER_CHECKPOINT = 5

_advance_task = FrequentTask(advance)


def tree_weights(learner: Boosting, trees: int) -> list[float]:
    """The weights of a booster's first so many trees."""
    return [tree_weight(learner.learning_rate, number) for number in range(trees)]


def can_chain(fits: Sequence[FitSpec], blocks: int) -> bool:
    """Whether there are levels and a whole job's rounds to chain, and few enough blocks for each to send to all."""
    long_enough = any(
        fit.learner.depth > 1 and fit.learner.max_rounds >= ROUNDS_PER_JOB
        for fit in fits
    )
    return long_enough and blocks <= MAX_CHAINED_BLOCKS


def train_boosters(
    rows: BinnedRows, fits: Sequence[FitSpec]
) -> Iterator[tuple[FitSpec, list[Tree], list[float]]]:
    """Give each fit's trees, and its validation loss after every round, as soon as it stops.

    Each block keeps its rows' running scores. A round's loss comes back with the next round's tree, so the last tree
    grown is never kept. If the scores are lost with an executor, they are worked out anew from the trees.
    All fits must have the same task, bins, seed and validation share.
    """
    classify = fits[0].classify
    running = dict(enumerate(fits))
    by_learner = {
        fit.learner: _build_tree_params(rows, fit.learner, classify) for fit in fits
    }
    rules = {model: by_learner[fit.learner] for model, fit in enumerate(fits)}
    trees, steps, curves = ([[] for _ in fits] for _ in range(3))
    rounds = (
        chained_rounds
        if can_chain(fits, rows.blocks.getNumPartitions())
        else _run_rounds_by_level
    )
    with closing(rounds(rows, rules, running, steps)) as grown_rounds:
        for number, grown in enumerate(grown_rounds):
            for model, fit in list(running.items()):
                learner, (tree, (loss, subjects)) = fit.learner, grown[model]
                kept = last = learner.max_rounds
                if number and subjects:
                    curves[model].append(
                        loss / subjects if classify else math.sqrt(loss / subjects)
                    )
                    best = find_best_round(curves[model], learner.patience)
                    kept, last = best if learner.keep_best else number, min(
                        last, best + learner.patience
                    )
                if number == last:
                    yield running.pop(model), trees[model][:kept], curves[model]
                else:
                    trees[model].append(tree)
                    steps[model].append(
                        build_score_update(*tree, learner.learning_rate, number)
                    )
            if not running:
                break


def _run_rounds_by_level(
    rows: BinnedRows,
    rules: Mapping[int, TreeParams],
    running: Mapping[int, FitSpec],
    steps: Sequence[Sequence[ScoreUpdate]],
) -> Iterator[BoostingRound]:
    """The same rounds as `chained_rounds` gives, for any number of blocks, at a job per tree level."""
    own_share = bool(running[0].learner.validation_share)
    cached = []

    def next_trees(blocks: RDD, applied: int, number: int) -> BoostingRound:
        pending = {
            model: (fit.held_out or 0, steps[model][applied:])
            for model, fit in running.items()
        }
        scored = blocks.map(partial(_advance_task, rules, own_share, pending))
        cached.append(scored.persist(BLOCK_STORAGE))
        if number % ROUNDS_PER_CHECKPOINT == 0:
            scored.localCheckpoint()
        trees, losses = grow_trees(
            scored,
            rules,
            [
                init_tree_state(rows, fit, number, model)
                for model, fit in running.items()
            ],
        )
        return dict(zip(running, zip(trees, losses.tolist())))

    try:
        for number in count():
            try:
                grown = next_trees(cached[-1] if cached else rows.blocks, -1, number)
            except Py4JJavaError as error:
                if CHECKPOINT_LOST_ERROR not in str(error):
                    raise
                grown = next_trees(rows.blocks, 0, number)
            while len(cached) > 1:
                cached.pop(0).unpersist()
            yield grown
    finally:
        for scored in cached:
            scored.unpersist()


def _build_tree_params(
    rows: BinnedRows, learner: Boosting, classify: bool
) -> TreeParams:
    tried = math.ceil(learner.column_share * rows.slots)
    drawn = [int(2**32 * (1 - learner.row_share))]
    seed = learner.seed % 2**64
    return TreeParams(
        rows.sizes,
        rows.is_category,
        learner.depth,
        learner.min_leaf_rows,
        tried,
        drawn,
        seed,
        classify,
    )
