"""Boosting several rounds in one job, in which a tree level is a single stage and the driver has no part.

A task holds one block of rows for one group of models. It gets the last level's histograms from all tasks of its
group, finds the same splits as they do, and counts the next level. That spares a stage and a trip to the driver per
level. But every block sends to every other, so it suits only a few blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark import RDD, Broadcast, StorageLevel

from actigrade.learning.binning import BLOCK_STORAGE, BinnedRows
from actigrade.learning.growing import (
    Tree,
    create_empty_tree,
    has_nodes_to_split,
    init_tree_state,
)
from actigrade.learning.histograms import (
    Histogram,
    TreeParams,
    TreeState,
    find_best_splits,
    compute_level_histogram,
)
from actigrade.learning.learners import FitSpec
from actigrade.learning.running_scores import (
    CHECKPOINT_LOST_ERROR,
    BoostingRound,
    ScoreUpdate,
    advance,
    build_score_update,
)
from actigrade.runtime import FrequentTask

MAX_CHAINED_BLOCKS = 5

# A job keeps the scores and the shuffle files of all its rounds until it ends.
ROUNDS_PER_JOB = 5

# A job's last scores have no lineage, so a second executor keeps a copy of them.
REPLICATED_STORAGE = StorageLevel(True, True, False, True, 2)

# The kinds of record that a task reads.
BLOCK, STATE, COUNTED, GROWTH = range(4)


class TaskLayout(NamedTuple):
    """Task `group * blocks + block` works for the models whose number leaves the remainder `group`."""

    blocks: int
    groups: int
    rules: Mapping[int, TreeParams]
    sprouts: Mapping[int, TreeState]
    learning_rates: Mapping[int, float]
    own_share: bool


class ChainedJob(NamedTuple):
    """The cached `states` from before its first round to after its last, each round's last shuffle, and its trees."""

    states: list[RDD]
    shuffles: list[RDD]
    grown: RDD


def chained_rounds(
    rows: BinnedRows,
    rules: Mapping[int, TreeParams],
    running: Mapping[int, FitSpec],
    steps: Sequence[Sequence[ScoreUpdate]],
) -> Iterator[BoostingRound]:
    """Round after round of the `running` fits. The caller takes out those that stop, and keeps their `steps` current.

    The next job is set up while one runs, so a fit may get a few rounds more than it needs.
    """
    context = rows.blocks.context
    layout = _plan_task_layout(rows, rules, running)
    tasks, cached = layout.blocks * layout.groups, {}
    # A worker unpacks a broadcast once, and a task's function every time.
    work = context.broadcast(FrequentTask(partial(_run_step, layout)))
    blocks = rows.blocks.mapPartitionsWithIndex(
        partial(_replicate_blocks, layout.blocks, tasks)
    ).partitionBy(tasks, int)
    last_storage = (
        BLOCK_STORAGE
        if context.master.partition("[")[0] == "local"
        else REPLICATED_STORAGE
    )

    def state_from(records: RDD, storage: StorageLevel, *arguments: object) -> RDD:
        # A union of RDDs with different serializers would start a second Python worker in every task.
        state = records.mapPartitionsWithIndex(
            _make_task_fn(work, *arguments), True
        )._reserialize(blocks._jrdd_deserializer)
        cached[state.id()] = state.persist(storage)
        return state

    def set_up(
        state: RDD | None, first: int, fits: Mapping[int, FitSpec]
    ) -> ChainedJob:
        if state is None:
            state = state_from(
                blocks,
                BLOCK_STORAGE,
                "resume",
                first,
                {model: steps[model] for model in fits},
            )
        states, shuffles = [state], []
        last = min(
            first + ROUNDS_PER_JOB - 1,
            max(fit.learner.max_rounds for fit in fits.values()),
        )
        for number in range(first, last + 1):
            models = [
                model for model, fit in fits.items() if number <= fit.learner.max_rounds
            ]
            # All these RDDs are partitioned alike, so a union gives a task its own records from each.
            scored = blocks.union(states[-1])
            counted = (
                states[-1]
                .mapPartitionsWithIndex(_make_task_fn(work, "send", number, models))
                .partitionBy(tasks, int)
            )
            for level in range(1, max(rules[model].depth for model in models)):
                deeper = scored.union(counted).mapPartitionsWithIndex(
                    _make_task_fn(work, "deepen", number, models, level)
                )
                counted = deeper.partitionBy(tasks, int)
            storage = last_storage if number == last else BLOCK_STORAGE
            states.append(
                state_from(
                    scored.union(counted), storage, "finish", number, models, first
                )
            )
            shuffles.append(counted)
        if shuffles:
            states[-1].localCheckpoint()
        return ChainedJob(
            states, shuffles, states[-1].flatMap(lambda record: record[1][1]["grown"])
        )

    def release(job: ChainedJob) -> None:
        for counted in job.shuffles:
            counted.cleanShuffleDependencies()
        for state in job.states[:-1]:
            cached.pop(state.id()).unpersist()

    try:
        blocks.persist(BLOCK_STORAGE)
        with ThreadPoolExecutor(1) as ahead:
            first, job = 0, set_up(None, 0, running)
            while True:
                following = ahead.submit(
                    set_up, job.states[-1], first + ROUNDS_PER_JOB, dict(running)
                )
                try:
                    grown = job.grown.collect()
                except Py4JJavaError as error:
                    if CHECKPOINT_LOST_ERROR not in str(error) or not first:
                        raise
                    following.result()
                    job = set_up(None, first, running)
                    following = ahead.submit(
                        set_up, job.states[-1], first + ROUNDS_PER_JOB, dict(running)
                    )
                    grown = job.grown.collect()
                ahead.submit(release, job)
                for number in range(first, first + len(job.shuffles)):
                    yield {
                        model: (Tree(*tree), loss)
                        for at, model, tree, loss in grown
                        if at == number
                    }
                first, job = first + ROUNDS_PER_JOB, following.result()
    finally:
        for kept in (*cached.values(), blocks):
            kept.unpersist()
        blocks.cleanShuffleDependencies()
        work.unpersist()


def _plan_task_layout(
    rows: BinnedRows, rules: Mapping[int, TreeParams], fits: Mapping[int, FitSpec]
) -> TaskLayout:
    """As many groups as there are cores for. Their number changes no result."""
    blocks = rows.blocks.getNumPartitions()
    learner = next(iter(fits.values())).learner
    groups = min(len(fits), max(1, rows.blocks.context.defaultParallelism // blocks))
    sprouts = {
        model: init_tree_state(rows, fit, 0, model) for model, fit in fits.items()
    }
    rates = {model: fit.learner.learning_rate for model, fit in fits.items()}
    return TaskLayout(
        blocks, groups, rules, sprouts, rates, bool(learner.validation_share)
    )


def _replicate_blocks(
    blocks: int, tasks: int, partition: int, found: Iterable[dict]
) -> Iterator[tuple]:
    return (
        (task, (BLOCK, block))
        for block in found
        for task in range(partition, tasks, blocks)
    )


def _make_task_fn(work: Broadcast, *arguments: object) -> Callable:
    return lambda task, records: work.value(task, records, *arguments)


def _run_step(
    layout: TaskLayout,
    task: int,
    records: Iterable[tuple],
    name: str,
    *arguments: object,
) -> Iterable[tuple]:
    """Run the named step on a task's records, which are sorted by kind. A task without rows has nothing to add."""
    given = {BLOCK: [], STATE: [], COUNTED: [], GROWTH: []}
    for _, (kind, value) in records:
        given[kind].append(value)
    step = {
        "resume": _resume_state,
        "send": _send_root_histograms,
        "deepen": _grow_level,
        "finish": _finish_round,
    }[name]
    return step(layout, task, given, *arguments) if given[BLOCK] or given[STATE] else ()


def _get_assigned_models(
    layout: TaskLayout, task: int, models: Iterable[int]
) -> list[int]:
    return [model for model in models if model % layout.groups == task // layout.blocks]


def _resume_state(
    layout: TaskLayout,
    task: int,
    given: dict,
    number: int,
    steps: Mapping[int, Sequence[ScoreUpdate]],
) -> list[tuple]:
    own = {model: steps[model] for model in _get_assigned_models(layout, task, steps)}
    return [
        (
            task,
            (
                STATE,
                _compute_state(layout, given[BLOCK][0], number, own) | {"grown": []},
            ),
        )
    ]


def _compute_state(
    layout: TaskLayout,
    block: dict,
    number: int,
    steps: Mapping[int, Sequence[ScoreUpdate]],
) -> dict:
    """A block's scores and losses after these further steps, and its histograms of the roots of round `number`."""
    pending = {
        model: (layout.sprouts[model].held_out or 0, added)
        for model, added in steps.items()
    }
    scored = advance(layout.rules, layout.own_share, pending, block)
    roots = {
        model: compute_level_histogram(
            scored,
            layout.rules[model],
            layout.sprouts[model]._replace(number=number, splits=()),
            0,
        )
        for model in steps
    }
    return {"scores": scored["scores"], "losses": scored["losses"], "roots": roots}


def _send_root_histograms(
    layout: TaskLayout, task: int, given: dict, number: int, models: Sequence[int]
) -> list[tuple]:
    (state,), own = given[STATE], _get_assigned_models(layout, task, models)
    return _send_to_group(
        layout, task, {model: state["roots"][model] for model in own}, state["losses"]
    )


def _send_to_group(
    layout: TaskLayout, task: int, histograms: Mapping[int, Histogram], losses: Mapping
) -> list[tuple]:
    first = task - task % layout.blocks
    return [
        (peer, (COUNTED, (task, histograms, losses)))
        for peer in range(first, first + layout.blocks)
    ]


def _resolve_splits(
    layout: TaskLayout, task: int, given: dict, number: int, models: Sequence[int]
) -> dict[int, tuple]:
    """Per model: its splits and stats, one level further if histograms came, and the summed ones of all levels.

    Blocks are added up in their own order, so that all tasks of a group round the same way.
    """
    counted = sorted(given[COUNTED], key=lambda entry: entry[0])
    growth = {}
    for model in _get_assigned_models(layout, task, models):
        rules = layout.rules[model]
        splits, stats, levels = (
            given[GROWTH][0][model]
            if given[GROWTH]
            else (*create_empty_tree(rules.depth), [])
        )
        if parts := [
            histograms[model] for _, histograms, _ in counted if model in histograms
        ]:
            counts, sums = (sum(arrays, np.int64(0)) for arrays in zip(*parts))
            sprout = layout.sprouts[model]._replace(number=number, splits=splits)
            levels = [
                *levels,
                [(counts.astype(np.min_scalar_type(int(counts.max()))), sums)],
            ]
            nodes, *found = find_best_splits(levels, rules, sprout)
            splits[nodes], stats[nodes] = found
        growth[model] = splits, stats, levels
    return growth


def _grow_level(
    layout: TaskLayout,
    task: int,
    given: dict,
    number: int,
    models: Sequence[int],
    level: int,
) -> list[tuple]:
    block = given[BLOCK][0] | given[STATE][0]
    growth = _resolve_splits(layout, task, given, number, models)
    histograms = {}
    for model, (splits, stats, _) in growth.items():
        if has_nodes_to_split(layout.rules[model], splits, level):
            sprout = layout.sprouts[model]._replace(
                number=number, splits=splits[: 1 << level]
            )
            histograms[model] = compute_level_histogram(
                block, layout.rules[model], sprout, level
            )
        else:
            growth[model] = splits, stats, []
    return [
        (task, (GROWTH, growth)),
        *_send_to_group(layout, task, histograms, block["losses"]),
    ]


def _finish_round(
    layout: TaskLayout,
    task: int,
    given: dict,
    number: int,
    models: Sequence[int],
    first: int,
) -> list[tuple]:
    """The state after a round. A group's first task with rows also keeps the job's trees and losses for the driver."""
    block = given[BLOCK][0] | given[STATE][0]
    counted = sorted(given[COUNTED], key=lambda entry: entry[0])
    grown = block["grown"] if number > first else []
    steps = {}
    for model, (splits, stats, _) in _resolve_splits(
        layout, task, given, number, models
    ).items():
        steps[model] = [
            build_score_update(splits, stats, layout.learning_rates[model], number)
        ]
        if task == counted[0][0]:
            loss = np.sum([losses[model] for *_, losses in counted], axis=0)
            grown.append((number, model, (splits, stats), loss.tolist()))
    return [
        (
            task,
            (
                STATE,
                _compute_state(layout, block, number + 1, steps) | {"grown": grown},
            ),
        )
    ]
