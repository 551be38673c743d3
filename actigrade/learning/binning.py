"""Discretize training data into cached blocks of bin indices that are reused across trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_prepend, col, lit, posexplode

from actigrade.learning.dataset import FEATURES, TrainingSet
from actigrade.learning.learners import Boosting, FitSpec
from actigrade.learning.sequential import (
    BINARY_TASK,
    BINARY_TASKS,
    expand_to_binary_tasks,
)
from actigrade.operators.folds import ClassCounts, shuffle_key
from actigrade.study import KEY, LABEL

# As in MLlib, bin edges are estimated from a sample of this many rows, or bins**2 if larger. All rows are binned.
MIN_ROWS_FOR_EDGES = 10_000

# Blocks are read once per tree level, so cache them deserialized to avoid repeated deserialization.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

_COLUMN_DTYPES = {
    "fold": "uint8",
    "label": "uint8",
    "target": "int8",
    "withheld": "bool",
    "draw": "uint32",
}


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data, stored as one block of arrays per partition.

    Numeric bins are right-closed: a value maps to the first edge greater than or equal to it.
    Categorical features have one bin per category, plus a final bin for all other values.
    """

    blocks: RDD
    edges: list[np.ndarray]
    is_category: np.ndarray
    counts: ClassCounts

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array([len(edges) + 1 for edges in self.edges])

    @property
    def slots(self) -> int:
        """The feature vector size after one-hot encoding."""
        return int(np.where(self.is_category, self.sizes - 1, 1).sum())


def is_validation_row(learner: Boosting) -> Column:
    """Return whether a subject belongs to the learner's internal validation split."""
    return shuffle_key(learner.seed, 2) / 2.0**64 + 0.5 < learner.validation_share


@contextmanager
def binned(
    training: TrainingSet, fit: FitSpec, bins: int, partitions: int
) -> Iterator[BinnedRows]:
    """Bin and cache the rows of all folds for reuse by any fit with the same learner and task.

    Neither the bin edges nor the sampling keys depend on the labels.
    """
    learner, space = fit.learner, training.space
    edges = _compute_bin_edges(training, bins, learner.seed)
    is_categorical = [name in space.categories for name in space.names]
    df = training.rows.withColumn("label", col(LABEL))
    target = col(LABEL)
    is_validation = lit(False)
    sampling_key = shuffle_key(learner.seed, 3)
    if isinstance(learner, Boosting):
        is_validation = is_validation_row(learner)
        if fit.classify:
            df = expand_to_binary_tasks(df).withColumn(
                FEATURES, array_prepend(FEATURES, col(BINARY_TASK).cast("double"))
            )
            edges = [np.add(BINARY_TASKS[:-1], 0.5), *edges]
            is_categorical = [False, *is_categorical]
            target = 2 * target - 1
            sampling_key = shuffle_key(learner.seed, 3, col(BINARY_TASK))
    df = df.withColumns(
        {"target": target, "withheld": is_validation, "draw": sampling_key}
    )
    blocks = _build_blocks(
        df.repartition(partitions, KEY).sortWithinPartitions(
            "draw", "fold", FEATURES, "label"
        ),
        edges,
    )
    try:
        yield BinnedRows(
            blocks.persist(BLOCK_STORAGE),
            edges,
            np.array(is_categorical),
            training.counts,
        )
    finally:
        blocks.unpersist()


def _compute_bin_edges(training: TrainingSet, bins: int, seed: int) -> list[np.ndarray]:
    sample_fraction = max(MIN_ROWS_FOR_EDGES, bins**2) / training.counts.rows()
    sample_df = training.rows.filter(
        shuffle_key(seed, 4) / 2.0**64 + 0.5 <= sample_fraction
    )
    value_counts = (
        sample_df.select(posexplode(FEATURES))
        .groupBy("pos", "col")
        .count()
        .toArrow()
        .sort_by("col")
    )
    feature_indices, values, counts = (
        column.to_numpy() for column in value_counts.columns
    )
    return [
        (
            np.arange(len(training.space.categories[name]), dtype=float)
            if name in training.space.categories
            else _compute_quantile_edges(
                values[feature_indices == index], counts[feature_indices == index], bins
            )
        )
        for index, name in enumerate(training.space.names)
    ]


def _compute_quantile_edges(
    values: np.ndarray, counts: np.ndarray, bins: int
) -> np.ndarray:
    """Return bin edges at the midpoints between adjacent distinct values.

    If there are more values than bins, select the midpoints that give approximately equal-frequency bins.
    """
    midpoints = (values[:-1] + values[1:]) / 2
    cum_counts = counts.cumsum().tolist()
    if len(values) <= bins:
        return midpoints
    edges, target_count = [], (stride := cum_counts[-1] / bins)
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(cum_count - target_count) < abs(next_cum_count - target_count):
            edges.append(midpoint)
            target_count += stride
    return np.array(edges)


def _build_blocks(df: DataFrame, edges: Sequence[np.ndarray]) -> RDD:
    types = _COLUMN_DTYPES | {"bins": np.min_scalar_type(max(map(len, edges))).name}
    schema = ", ".join(f"{name} binary" for name in types)
    packed_df = df.select(*_COLUMN_DTYPES, FEATURES).mapInArrow(
        partial(_pack_batches, edges, types), schema
    )
    return packed_df.rdd.mapPartitions(
        partial(_concat_packed_batches, len(edges), types)
    )


def _pack_batches(
    edges: Sequence[np.ndarray], types: dict, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch[FEATURES].flatten().to_numpy().reshape(-1, len(edges))
        arrays = {
            name: batch[name].to_numpy(zero_copy_only=False) for name in _COLUMN_DTYPES
        }
        arrays["bins"] = np.column_stack(list(map(np.searchsorted, edges, values.T)))
        yield pa.RecordBatch.from_pydict(
            {
                name: [arrays[name].astype(dtype).tobytes()]
                for name, dtype in types.items()
            }
        )


def _concat_packed_batches(
    features: int, types: dict, packed: Iterable[Sequence[bytes]]
) -> Iterator[dict]:
    if columns := list(zip(*packed)):
        block = {
            name: np.frombuffer(b"".join(chunks), types[name])
            for name, chunks in zip(types, columns)
        }
        yield block | {
            "bins": np.ascontiguousarray(block["bins"].reshape(-1, features).T)
        }
