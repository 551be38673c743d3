"""Helpers for JVM functionality of MLlib tree models that PySpark doesn't expose."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import SparkSession

Booster = GBTRegressionModel | GBTClassificationModel
Regressor = GBTRegressionModel | RandomForestRegressionModel
ForestModel = RandomForestRegressionModel | RandomForestClassificationModel
Ensemble = Booster | ForestModel


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are represented as floats.

    A row goes `left` if its value at index `slot` is at most `threshold` or is in `left_values`.
    """

    slot: int
    threshold: float | None
    left_values: list[float] | None
    left: Split | float
    right: Split | float


def load_ensemble(model_cls: type[Ensemble], path: str) -> Ensemble:
    """Load an ensemble without evaluating its `trees` property.

    `model_cls.load` reads that property while discovering params, which costs 40 JVM calls per tree.
    """
    ensemble = model_cls.__new__(model_cls)
    vars(ensemble)["trees"] = None
    ensemble.__init__(model_cls.read()._jread.load(path))
    ensemble._transfer_params_from_java()
    del vars(ensemble)["trees"]
    return ensemble


def first_trees(booster: Booster, num_trees: int) -> Booster:
    """Return a booster truncated to its first `num_trees` trees and tree weights, with the same params."""
    if booster.getNumTrees <= num_trees:
        return booster
    jvm = SparkSession.active()._jvm
    java_model = booster._java_obj
    trees = java_model.trees()[:num_trees]
    weights = java_model.treeWeights()[:num_trees]
    truncated = getattr(jvm, java_model.getClass().getName())(
        booster.uid, trees, weights
    )
    return type(booster)(truncated).copy(booster.extractParamMap())


def merge_forests(forests: Sequence[ForestModel]) -> ForestModel:
    """Merge all trees into one forest, taking the remaining params from the first forest."""
    first, *others = forests
    if not others:
        return first
    spark = SparkSession.active()
    trees = [tree for forest in forests for tree in forest._java_obj.trees()]
    java_trees = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, trees[0].getClass().getName()), len(trees)
    )
    for index, tree in enumerate(trees):
        java_trees[index] = tree
    extra_args = (
        [first.numClasses] if isinstance(first, RandomForestClassificationModel) else []
    )
    merged = getattr(spark._jvm, first._java_obj.getClass().getName())(
        first.uid, java_trees, first.numFeatures, *extra_args
    )
    return type(first)(merged).copy(first.extractParamMap({first.numTrees: len(trees)}))


def get_first_tree(
    regressor: Regressor,
) -> tuple[DecisionTreeRegressionModel, Split | float]:
    """Return a regressor's first tree as both a PySpark model and a root node."""

    def convert_node(node) -> Split | float:
        if node.getClass().getSimpleName() == "LeafNode":
            return node.prediction()
        split = node.split()
        is_continuous = split.getClass().getSimpleName() == "ContinuousSplit"
        rule = (
            (split.threshold(), None)
            if is_continuous
            else (None, list(split.leftCategories()))
        )
        return Split(
            split.featureIndex(),
            *rule,
            convert_node(node.leftChild()),
            convert_node(node.rightChild()),
        )

    java_tree = regressor._java_obj.trees()[0]
    return DecisionTreeRegressionModel(java_tree), convert_node(java_tree.rootNode())
