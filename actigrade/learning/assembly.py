"""Grown trees as one of MLlib's ensembles, which scores, saves and loads like any that MLlib has fitted.

The trees are handed over in MLlib's saved format, since building them in the JVM would take several calls per node.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import Estimator
from pyspark.ml import classification as classifiers
from pyspark.ml import regression as regressors
from pyspark.sql import SparkSession

from actigrade.learning.binning import BinnedRows
from actigrade.learning.ensembles import load_ensemble
from actigrade.learning.growing import Tree
from actigrade.learning.histograms import (
    BIN,
    FEATURE,
    GAIN,
    MEAN,
    ROWS,
    WEIGHT,
    bin_layout,
)
from actigrade.learning.models import TreeModel
from actigrade.learning.tree_arrays import TreeArrays
from actigrade.runtime import run_folder
from actigrade.sources import files
from actigrade.study import CLASSES

_MODEL_CLASSES = {
    regressors.GBTRegressor: (
        regressors.GBTRegressionModel,
        regressors.DecisionTreeRegressionModel,
    ),
    classifiers.GBTClassifier: (
        classifiers.GBTClassificationModel,
        regressors.DecisionTreeRegressionModel,
    ),
    regressors.RandomForestRegressor: (
        regressors.RandomForestRegressionModel,
        regressors.DecisionTreeRegressionModel,
    ),
    classifiers.RandomForestClassifier: (
        classifiers.RandomForestClassificationModel,
        classifiers.DecisionTreeClassificationModel,
    ),
}


def assemble_model(
    spark: SparkSession,
    estimator: Estimator,
    rows: BinnedRows,
    trees: Sequence[Tree],
    weights: Sequence[float],
) -> TreeModel:
    """The estimator's kind of model, with its settings and these trees."""
    (kind, tree_kind), folder = _MODEL_CLASSES[type(estimator)], run_folder(
        spark, "trees"
    )
    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    header = {
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": estimator.uid,
        "defaultParamMap": {},
    }

    def describe(model: type, params: dict, **sizes: int) -> str:
        name = f"{model.__module__.replace('pyspark', 'org.apache.spark')}.{model.__name__}"
        return json.dumps({"class": name, **header, "paramMap": params, **sizes})

    listed = {
        "treeID": np.arange(len(trees), dtype=np.int32),
        "metadata": [describe(tree_kind, {"maxDepth": settings["maxDepth"]})]
        * len(trees),
        "weights": weights,
    }
    for name, table in {
        "data": _build_node_table(rows, trees),
        "treesMetadata": pa.table(listed),
    }.items():
        pq.write_table(table, content := pa.BufferOutputStream())
        files.write_bytes(
            spark,
            f"{folder}/{name}/part-00000.parquet",
            content.getvalue().to_pybytes(),
        )
    metadata = describe(
        kind,
        settings,
        numFeatures=rows.slots,
        numTrees=len(trees),
        numClasses=len(CLASSES),
    )
    files.write_text(spark, f"{folder}/metadata/part-00000", metadata)
    return TreeModel(
        load_ensemble(kind, folder),
        saved_at=folder,
        arrays=_build_tree_arrays(rows, trees, weights),
    )


def _prune_trees(trees: Sequence[Tree]) -> tuple[np.ndarray, ...]:
    """Per tree and node: the splits, the stats, the output, and whether it has children.

    As in MLlib, two leaves that predict the same are merged into their parent.
    """
    splits, stats = (np.stack(arrays) for arrays in zip(*trees))
    has_classes = stats.shape[2] > MEAN + 1
    outputs = (
        stats[:, :, MEAN:].argmax(axis=2).astype(float)
        if has_classes
        else stats[:, :, MEAN]
    )
    inner = splits[:, :, FEATURE] >= 0
    for node in range(inner.shape[1] // 2 - 1, 0, -1):
        left, right = 2 * node, 2 * node + 1
        inner[:, node] &= (
            inner[:, left] | inner[:, right] | (outputs[:, left] != outputs[:, right])
        )
    return splits, stats, outputs, inner


def _build_tree_arrays(
    rows: BinnedRows, trees: Sequence[Tree], weights: Sequence[float]
) -> TreeArrays:
    """The pruned trees, with each leaf's values handed down to the left as far as the last level."""
    splits, stats, _, inner = _prune_trees(trees)
    width = inner.shape[1] // 2
    values = stats[:, :, MEAN:] * np.array(weights)[:, None, None]
    splits[~inner] = -1
    for node in range(1, width):
        values[~inner[:, node], 2 * node] = values[~inner[:, node], node]
    return TreeArrays(
        rows.edges, rows.is_category, splits[:, :width].copy(), values[:, width:].copy()
    )


def _build_node_table(rows: BinnedRows, trees: Sequence[Tree]) -> pa.Table:
    """A row per node of the pruned trees.

    Scores and importances need only means, weights and gains, so sums of squares and impurities are left as NaN.
    """
    splits, stats, outputs, inner = _prune_trees(trees)
    has_classes = stats.shape[2] > MEAN + 1
    present = inner[:, np.arange(inner.shape[1]) // 2]
    present[:, 1] = True
    ids, (tree, node) = present.cumsum(axis=1, dtype=np.int32) - 1, np.nonzero(present)
    splits = splits[present]
    stats = stats[present]
    inner = inner[present]
    place = np.where(
        inner,
        (rows.sizes.cumsum() - rows.sizes)[splits[:, FEATURE]] + splits[:, BIN],
        0,
    )
    slot = bin_layout(rows.sizes, rows.is_category)[2][place]
    by_category = rows.is_category[splits[:, FEATURE]]
    # An indicator sends the rows with 0 to the left.
    edge = np.where(
        by_category,
        0,
        np.concatenate([[*edges, np.inf] for edges in rows.edges])[place],
    )
    totals = stats[:, MEAN:] * stats[:, [WEIGHT]]
    unknown = np.full(len(node), np.nan)
    totals = (
        totals if has_classes else np.column_stack([stats[:, WEIGHT], totals, unknown])
    )
    left_id = ids[tree, np.where(inner, 2 * node, 0)]
    split = _to_struct_array(
        featureIndex=np.where(inner, slot, -1).astype(np.int32),
        leftCategoriesOrThreshold=_to_list_array(inner, edge[inner]),
        numCategories=np.where(inner & by_category, 2, -1).astype(np.int32),
    )
    data = _to_struct_array(
        id=ids[present],
        prediction=outputs[present],
        impurity=unknown,
        impurityStats=_to_list_array(
            np.full(len(node), totals.shape[1]), totals.ravel()
        ),
        rawCount=stats[:, ROWS].astype(np.int64),
        gain=np.where(inner, stats[:, GAIN], -1),
        leftChild=np.where(inner, left_id, -1),
        rightChild=np.where(inner, left_id + 1, -1),
        split=split,
    )
    return pa.table({"treeID": tree.astype(np.int32), "nodeData": data})


def _to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )
