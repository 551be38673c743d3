"""Vectorised prediction of scores and class probabilities from trees stored as arrays.

MLlib evaluates all trees for one row at a time, so most nodes are evicted from the CPU cache before they are reused.
Here each task evaluates one tree at a time over a whole batch of rows, for better cache locality.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from actigrade.learning.dataset import FEATURES
from actigrade.learning.histograms import MASKED_LEVELS, descend, descend_levels
from actigrade.learning.sequential import BINARY_TASKS


class TreeArrays(NamedTuple):
    """An ensemble's bin edges, plus each tree's `splits` and its output `values` for the nodes of the last level.

    A forest classifier outputs one proportion per class; all other models output a single score. The first feature of
    a GBT classifier is the binary task index.
    """

    edges: list[np.ndarray]
    is_category: np.ndarray
    splits: np.ndarray
    values: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the arrays to NumPy's compressed `.npz` format."""
        arrays = self._asdict() | {
            "edges": np.concatenate(self.edges),
            "ends": np.cumsum(list(map(len, self.edges))),
        }
        np.savez_compressed(buffer := io.BytesIO(), **arrays)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> TreeArrays:
        """Deserialize the output of `to_bytes`. Raise ValueError if the content is corrupt."""
        try:
            with np.load(io.BytesIO(content)) as archive:
                edges = np.split(archive["edges"], archive["ends"][:-1])
                return cls(
                    edges, archive["is_category"], archive["splits"], archive["values"]
                )
        except (EOFError, zipfile.BadZipFile, zlib.error) as error:
            raise ValueError("The arrays of these trees are damaged") from error


def regression_score(trees: TreeArrays, divisor: int) -> Column:
    """Return a column with the sum of the tree outputs for each row's `features`, divided by `divisor`."""
    return (
        arrow_udf(lambda features: _predict_scores(trees, features), "double")(FEATURES)
        / divisor
    )


def class_probabilities(trees: TreeArrays) -> Column:
    """Return a column with the four class probabilities predicted from each row's `features`."""
    return arrow_udf(
        lambda features: _predict_probabilities(trees, features), "array<double>"
    )(FEATURES)


def _to_feature_columns(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1).T


def _predict_scores(trees: TreeArrays, features: pa.Array) -> pa.Array:
    return pa.array(
        _sum_tree_values(
            trees, _bin_features(trees.edges, _to_feature_columns(features))
        ).ravel()
    )


def _predict_probabilities(trees: TreeArrays, features: pa.Array) -> pa.Array:
    columns = _to_feature_columns(features)
    if trees.values.shape[2] > 1:
        votes = _sum_tree_values(trees, _bin_features(trees.edges, columns))
        probs = votes / votes.sum(axis=1, keepdims=True)
    else:
        probs = _predict_sequential_probabilities(
            trees, _bin_features(trees.edges[1:], columns)
        )
    return pa.ListArray.from_arrays(
        np.arange(0, probs.size + 1, probs.shape[1], np.int32), probs.ravel()
    )


def _predict_sequential_probabilities(
    trees: TreeArrays, bins: np.ndarray
) -> np.ndarray:
    """Score all binary tasks in one batch and combine them as P(y = k) = P(y >= k) * (1 - P(y > k | y >= k))."""
    task_bins = np.vstack(
        [
            np.array(BINARY_TASKS, bins.dtype).repeat(bins.shape[1]),
            np.tile(bins, len(BINARY_TASKS)),
        ]
    )
    task_probs = 1 / (
        1
        + np.exp(
            -2 * _sum_tree_values(trees, task_bins).reshape(len(BINARY_TASKS), -1).T
        )
    )
    return np.pad(task_probs.cumprod(axis=1), [(0, 0), (1, 0)], constant_values=1) * (
        1 - np.pad(task_probs, [(0, 0), (0, 1)])
    )


def _bin_features(edges: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    return np.array(
        list(map(np.searchsorted, edges, columns)),
        np.min_scalar_type(max(map(len, edges))),
    )


def _sum_tree_values(trees: TreeArrays, bins: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    num_leaves = trees.splits.shape[1]
    rows = np.arange(bins.shape[1])
    depth = num_leaves.bit_length() - 1
    totals = np.zeros((len(rows), trees.values.shape[2]))
    for splits, values in zip(trees.splits, trees.values):
        node_ids = descend(bins, trees.is_category, splits, min(depth, MASKED_LEVELS))
        if depth > MASKED_LEVELS:
            node_ids = descend_levels(
                bins, trees.is_category, splits, rows, node_ids, depth - MASKED_LEVELS
            )
        totals += values.take(node_ids - num_leaves, axis=0)
    return totals
