"""Fit any combination of MLlib gradient-boosted trees, random forests and linear models on one training set."""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import TypeVar

from pyspark.ml.classification import (
    GBTClassifier,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, stddev_pop, when

from actigrade.learning.assembly import assemble_model
from actigrade.learning.binning import binned, is_validation_row
from actigrade.learning.boosting import train_boosters, can_chain, tree_weights
from actigrade.learning.dataset import VECTOR, TrainingSet
from actigrade.learning.early_stopping import Attempt, EarlyStopping
from actigrade.learning.ensembles import merge_forests
from actigrade.learning.growing import Tree, grow_forest
from actigrade.learning.learners import Boosting, FitSpec, Forest
from actigrade.learning.models import OUTPUT, LinearModel, Model, TreeModel
from actigrade.learning.sequential import (
    BINARY_TASK_VECTOR,
    expand_to_binary_tasks,
    compute_log_loss_curve,
)
from actigrade.runtime import concurrently, in_parallel, release_shuffles
from actigrade.study import CLASSES, LABEL

Result = TypeVar("Result")

COLUMN_PARAMS = {"featuresCol": VECTOR, "labelCol": LABEL, "weightCol": "weight"}

# Launching a partition's tasks for one tree level takes about as long as adding this many rows to the histograms.
ROWS_PER_LAUNCH = 10_000

# MLlib caches each partition as one block, which is about 100 MB at this size.
MAX_ROWS_PER_PARTITION = 400_000

# Forests are trained in batches of about this many (row, tree) pairs. Each batch bins the rows again, and that
# overhead would dominate below the minimum number of trees.
DRAWS_PER_BATCH = 4_000_000
MIN_TREES_PER_BATCH = 20

# MLlib adds the partition index to the seed, so batch seeds are spaced far apart to avoid overlap.
BATCH_SEED_STEP = 1_000_003

# Total training rows across fits at which shared passes outperform separate MLlib fits, whose jobs start faster.
MIN_ROWS_FOR_SHARED_FIT = 20_000

# Shared passes allocate space for every possible node, most of which would be unused in deeper trees.
MAX_SHARED_DEPTH = 10


def fit_models(
    training: TrainingSet,
    fits: Sequence[FitSpec],
    then: Callable[[FitSpec, Model], Result] = lambda spec, model: model,
) -> dict[FitSpec, Result]:
    """Fit models concurrently, passing each to the `then` callback as soon as it is ready, for example to save it."""
    if undersized_splits := [
        spec.held_out for spec in fits if training.counts.rows(spec.held_out) < 2
    ]:
        raise ValueError(
            f"There are fewer than two subjects outside fold {undersized_splits[0]} to learn from"
        )
    groups = _group_compatible_fits(training, fits)
    ungrouped = [spec for spec in fits if not any(spec in group for group in groups)]
    tasks = [partial(_fit_group, training, group, then) for group in groups]
    results = ChainMap(
        *concurrently(
            training.rows.sparkSession,
            *tasks,
            partial(_fit_individually, training, ungrouped, then),
        )
    )
    return {spec: results[spec] for spec in fits}


def _group_compatible_fits(
    training: TrainingSet, fits: Sequence[FitSpec]
) -> list[list[FitSpec]]:
    """Group forests by learner and early-stopping boosters by binning, if the workload justifies shared passes."""
    tree_specs = [
        spec
        for spec in fits
        if isinstance(spec.learner, Forest) or getattr(spec.learner, "patience", None)
    ]
    tree_specs = [
        spec for spec in tree_specs if 0 < spec.learner.depth <= MAX_SHARED_DEPTH
    ]
    groups = {}
    if (
        sum(training.counts.rows(spec.held_out) for spec in tree_specs)
        >= MIN_ROWS_FOR_SHARED_FIT
    ):
        for spec in tree_specs:
            learner = spec.learner
            key = (
                learner
                if isinstance(learner, Forest)
                else (learner.bins, learner.seed, learner.validation_share)
            )
            groups.setdefault((key, spec.classify), []).append(spec)
    return list(groups.values())


def _fit_group(
    training: TrainingSet,
    fits: Sequence[FitSpec],
    then: Callable[[FitSpec, Model], Result],
) -> dict[FitSpec, Result]:
    """Train a group of fits on shared binned data, following MLlib's algorithm and producing MLlib models."""
    spark = training.rows.sparkSession
    first_spec = fits[0]
    is_boosted = isinstance(fits[0].learner, Boosting)
    estimators = {
        learner: (
            _build_gbt_estimator(spec, learner.max_rounds)
            if is_boosted
            else _build_forest_estimator(spec)
        )
        for learner, spec in {spec.learner: spec for spec in fits}.items()
    }
    num_partitions = get_booster_partition_count(
        training.counts.rows() * len(estimators)
    )
    # Chained boosters parallelize across groups of models, so use as few partitions as memory allows.
    if is_boosted and can_chain(
        fits, min_partitions := get_forest_partition_count(training.counts.rows())
    ):
        num_partitions = min_partitions
    with binned(
        training,
        first_spec,
        estimators[first_spec.learner].getMaxBins(),
        num_partitions,
    ) as binned_rows:

        def build_forest(spec: FitSpec) -> tuple[FitSpec, Result]:
            trees = grow_forest(binned_rows, spec)
            return spec, then(
                spec,
                assemble_model(
                    spark,
                    estimators[spec.learner],
                    binned_rows,
                    trees,
                    [1.0] * len(trees),
                ),
            )

        def build_booster(
            trained: tuple[FitSpec, list[Tree], list[float]],
        ) -> tuple[FitSpec, Result]:
            spec, trees, losses = trained
            model = assemble_model(
                spark,
                estimators[spec.learner],
                binned_rows,
                trees,
                tree_weights(spec.learner, len(trees)),
            )
            return spec, then(spec, replace(model, losses=losses))

        if is_boosted:
            return dict(
                in_parallel(spark, build_booster, train_boosters(binned_rows, fits))
            )
        return dict(in_parallel(spark, build_forest, fits))


def _fit_individually(
    training: TrainingSet,
    fits: Sequence[FitSpec],
    then: Callable[[FitSpec, Model], Result],
) -> dict[FitSpec, Result]:
    """Fit each model separately with MLlib."""
    stopping_rules, dependent_specs = {}, set()
    for spec in fits:
        if (base_spec := replace(spec, held_out=None)) in stopping_rules:
            dependent_specs.add(spec)
        elif isinstance(spec.learner, Boosting) and spec.learner.patience:
            stopping_rules[base_spec] = EarlyStopping(
                spec.learner, training.counts.rows(spec.held_out)
            )
    learner_types = {type(spec.learner) for spec in fits}
    row_count = training.counts.rows()
    booster_training = (
        training.packed(get_booster_partition_count(row_count))
        if Boosting in learner_types
        else None
    )
    forest_training = (
        training.packed(get_forest_partition_count(row_count))
        if Forest in learner_types
        else None
    )

    def run_fit(spec: FitSpec) -> Result:
        if isinstance(spec.learner, Boosting):
            return then(
                spec,
                fit_boosted(
                    booster_training,
                    spec,
                    stopping_rules.get(replace(spec, held_out=None)),
                ),
            )
        if isinstance(spec.learner, Forest):
            return then(spec, fit_forest(forest_training, spec))
        return then(spec, fit_linear(training, spec))

    # A booster's remaining folds block on its first fold, so schedule them last.
    ordered_specs = sorted(fits, key=dependent_specs.__contains__)
    return dict(
        zip(
            ordered_specs,
            in_parallel(training.rows.sparkSession, run_fit, ordered_specs),
        )
    )


def get_booster_partition_count(row_count: int) -> int:
    """Return a partition count that balances scheduling overhead against work per task.

    Each of a booster's thousands of tree levels is a job whose tasks the driver launches and collects serially.
    More partitions add overhead but shrink each task, so the optimum scales with the square root of the row count.
    """
    return max(
        2,
        math.isqrt(row_count // ROWS_PER_LAUNCH),
        math.ceil(row_count / MAX_ROWS_PER_PARTITION),
    )


def get_forest_partition_count(row_count: int) -> int:
    """Return the smallest partition count that memory allows.

    Each partition, regardless of size, shuffles a histogram for every node of every tree.
    """
    return max(2, math.ceil(row_count / MAX_ROWS_PER_PARTITION))


def _class_weight(training: TrainingSet, spec: FitSpec) -> Column:
    return lit(training.counts.weights(spec.held_out, spec.weighting))[
        col(LABEL).cast("int")
    ]


def _set_output_columns(classifier: ProbabilisticClassifier) -> ProbabilisticClassifier:
    return (
        classifier.setProbabilityCol(OUTPUT)
        .setPredictionCol(f"{OUTPUT}_class")
        .setRawPredictionCol(f"{OUTPUT}_raw")
    )


def fit_boosted(
    training: TrainingSet, spec: FitSpec, early_stopping: EarlyStopping | None = None
) -> TreeModel:
    """Fit boosted trees on squared error or four-class log loss, with early stopping if there are validation rows.

    Validation uses the held-out fold or the learner's `validation_share` of the training split, always unweighted.
    """
    learner = spec.learner
    df = training.training_side(spec.held_out)
    is_validation = lit(False)
    if not learner.patience:
        can_stop_early = False
    elif learner.validation_share:
        is_validation = is_validation_row(learner)
        can_stop_early = not df.filter(is_validation).isEmpty()
    else:
        df = training.rows
        is_validation = col("fold").eqNullSafe(spec.held_out)
        can_stop_early = training.counts.rows(spec.held_out) < training.counts.rows()
    weight = when(is_validation, 1.0).otherwise(_class_weight(training, spec))
    examples_df = df.select(
        VECTOR, LABEL, weight.alias("weight"), is_validation.alias("validates")
    )
    examples_df = expand_to_binary_tasks(examples_df) if spec.classify else examples_df
    train_df = examples_df.filter("NOT validates")
    validation_df = examples_df.filter("validates")

    def train_and_evaluate(num_rounds: int) -> Attempt:
        booster = _build_gbt_estimator(spec, num_rounds).fit(train_df)
        if spec.classify:
            return booster, compute_log_loss_curve(booster, validation_df)
        return booster, list(
            map(math.sqrt, booster.evaluateEachIteration(validation_df, "squared"))
        )

    if not can_stop_early:
        return TreeModel(_build_gbt_estimator(spec, learner.max_rounds).fit(train_df))
    return (
        early_stopping or EarlyStopping(learner, training.counts.rows(spec.held_out))
    ).fit(train_and_evaluate)


def _build_gbt_estimator(
    spec: FitSpec, num_rounds: int
) -> GBTClassifier | GBTRegressor:
    learner = spec.learner
    params = {
        "maxIter": num_rounds,
        "maxDepth": learner.depth,
        "maxBins": learner.bins,
        "stepSize": learner.learning_rate,
        "subsamplingRate": learner.row_share,
        "featureSubsetStrategy": str(float(learner.column_share)),
        "minInstancesPerNode": learner.min_leaf_rows,
        "seed": learner.seed,
        **COLUMN_PARAMS,
    }
    if spec.classify:
        return _set_output_columns(GBTClassifier(**params)).setFeaturesCol(
            BINARY_TASK_VECTOR
        )
    return GBTRegressor(**params, predictionCol=OUTPUT)


def fit_forest(training: TrainingSet, spec: FitSpec) -> TreeModel:
    """Fit a random forest, considering all n features per split for regression or sqrt(n) for classification.

    MLlib caches a bootstrap count and a node ID per row and tree, and shuffle files remain after a fit. Trees are
    independent, so training them in batches keeps only one batch's caches and shuffle files at a time.
    """
    train_df = training.training_side(spec.held_out).withColumn(
        "weight", _class_weight(training, spec)
    )
    learner = spec.learner
    estimator = _build_forest_estimator(spec)
    if spec.classify:
        train_df = train_df.withMetadata(
            LABEL, {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
        )
    batch_size = max(
        MIN_TREES_PER_BATCH, DRAWS_PER_BATCH // training.counts.rows(spec.held_out)
    )
    forests = []
    for batch_index, offset in enumerate(range(0, learner.trees, batch_size)):
        if forests:
            release_shuffles(train_df.sparkSession)
        estimator.setNumTrees(min(batch_size, learner.trees - offset)).setSeed(
            learner.seed + batch_index * BATCH_SEED_STEP
        )
        forests.append(estimator.fit(train_df))
    return TreeModel(merge_forests(forests))


def _build_forest_estimator(
    spec: FitSpec,
) -> RandomForestClassifier | RandomForestRegressor:
    learner = spec.learner
    params = {
        "numTrees": learner.trees,
        "maxDepth": learner.depth,
        "seed": learner.seed,
        "cacheNodeIds": True,
    }
    if spec.classify:
        return _set_output_columns(
            RandomForestClassifier(
                featureSubsetStrategy="sqrt", **params, **COLUMN_PARAMS
            )
        )
    return RandomForestRegressor(
        featureSubsetStrategy="all", **params, **COLUMN_PARAMS, predictionCol=OUTPUT
    )


def fit_linear(training: TrainingSet, spec: FitSpec) -> LinearModel:
    """Fit a linear model to full precision using the normal equations, which Spark aggregates in one pass."""
    train_df = training.training_side(spec.held_out).select(VECTOR, LABEL)
    ridge = spec.learner.ridge
    lasso = spec.learner.lasso
    if ridge:
        # MLlib applies the L2 penalty relative to the mean error and divides it by the label's standard deviation.
        ridge *= train_df.agg(stddev_pop(LABEL)).first()[0] / training.counts.rows(
            spec.held_out
        )
    model = LinearRegression(
        featuresCol=VECTOR,
        labelCol=LABEL,
        regParam=ridge + lasso,
        elasticNetParam=lasso / (ridge + lasso) if lasso else 0.0,
        standardization=False,
        solver="normal",
        maxIter=10_000,
        tol=0.0,
    ).fit(train_df)
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())
