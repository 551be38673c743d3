"""Model diagnostics: feature importances, loss curves and learning curves."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from fractions import Fraction
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    first,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from actigrade.functions.ordinal import most_probable_class
from actigrade.learning.dataset import (
    FEATURES,
    VECTOR,
    FeatureSpace,
    TrainingSet,
    coalesce_for_classifier,
)
from actigrade.learning.fitting import fit_models
from actigrade.learning.learners import FitSpec, Learner
from actigrade.learning.models import Model, TreeModel
from actigrade.operators.folds import (
    ClassCounts,
    ClassWeighting,
    shuffle_key,
    explode_training_splits,
)
from actigrade.operators.ranking import with_global_row_number
from actigrade.runtime import in_parallel, small_table
from actigrade.study import FOLDS, KEY, LABEL, SEED

TOP_FEATURES = 20
PERMUTATION_REPEATS = 5
ROWS_PER_PERMUTATION_BUCKET = 20_000
TRAIN_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)


def get_feature_importances(
    spark: SparkSession,
    models: Mapping[str, Model],
    space: FeatureSpace,
    top_n: int | None = TOP_FEATURES,
) -> DataFrame:
    """Return each model's `top_n` features by its built-in importance, or all features if `top_n` is None.

    Output columns: `model, place, feature, importance`.
    """
    rows = []
    for name, model in models.items():
        importances = space.by_feature(model.importances(len(space.slots())))
        ranked = sorted(importances.items(), key=lambda entry: (-entry[1], entry[0]))
        rows += [(name, rank, *entry) for rank, entry in enumerate(ranked[:top_n], 1)]
    return small_table(
        spark, rows, "model string, place int, feature string, importance double"
    )


def get_loss_curves(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Return the validation RMSE or log loss per round for each boosted model.

    Output columns: `model, round_no, loss, is_best`, where `is_best` marks the first minimum.
    """
    curves = {
        name: model.losses
        for name, model in models.items()
        if isinstance(model, TreeModel) and model.losses
    }
    best_rounds = {
        name: losses.index(min(losses)) + 1 for name, losses in curves.items()
    }
    rows = [
        (name, round_no, loss, round_no == best_rounds[name])
        for name, losses in curves.items()
        for round_no, loss in enumerate(losses, 1)
    ]
    return small_table(
        spark, rows, "model string, round_no int, loss double, is_best boolean"
    )


def with_permuted_features(
    df: DataFrame, row_count: int, num_repeats: int, seed: int = SEED
) -> DataFrame:
    """For each `repeat`, add a `donor` column with another random row's features, using each row exactly once.

    Rows are hashed into randomly ordered buckets of bounded size, and features are shifted cyclically by one row
    within each bucket. This permutes the whole table with one shuffle and no global ranking or join.
    """
    num_buckets = max(1, math.ceil(row_count / ROWS_PER_PERMUTATION_BUCKET))
    bucketed_df = (
        df.withColumn("repeat", explode(sequence(lit(0), lit(num_repeats - 1))))
        .withColumn("draw", shuffle_key(seed, col("repeat")))
        .withColumn(
            "ring",
            (col("repeat") * num_buckets + pmod("draw", lit(num_buckets))).cast("int"),
        )
        .repartitionById(num_repeats * num_buckets, "ring")
    )
    bucket_window = Window.partitionBy("ring").orderBy("draw", KEY)
    donor_features = coalesce(
        lead(FEATURES).over(bucket_window), first(FEATURES).over(bucket_window)
    )
    return bucketed_df.withColumn("donor", donor_features).drop("draw", "ring")


def compute_permutation_importance(
    training: TrainingSet,
    spec: FitSpec,
    model: Model,
    num_repeats: int = PERMUTATION_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the increase in held-out error when each feature is permuted.

    The error is mean squared error for regressors and misclassification rate for classifiers. All features and
    repeats are scored in one job. Errors are subtracted per row, so an unused feature gets exactly 0, and rows
    whose value is unchanged by the permutation need no scoring.

    Output columns: `feature, place, importance, baseline`.
    """

    def compute_error(output_col: str) -> Column:
        if spec.classify:
            return (most_probable_class(col(output_col)) != col(LABEL)).cast("double")
        return (col(output_col) - col(LABEL)) ** 2

    fold_size = training.counts.rows() - training.counts.rows(spec.held_out)
    baseline_df = model.score(training.fold(spec.held_out), "intact").withColumn(
        "baseline", compute_error("intact")
    )
    indices_sql = f"sequence(0, {len(training.space.names) - 1})"
    changed_indices = expr(
        f"filter({indices_sql}, place -> donor[place] != {FEATURES}[place])"
    )
    variants_df = with_permuted_features(
        baseline_df.drop(VECTOR), fold_size, num_repeats, seed
    ).withColumn("swapped", explode(changed_indices))
    permuted_features = expr(
        f"concat(slice({FEATURES}, 1, swapped), array(donor[swapped]), slice({FEATURES}, swapped + 2, size(donor)))"
    )
    permuted_df = training.space.assemble(
        variants_df.select(
            "swapped", LABEL, "baseline", permuted_features.alias(FEATURES)
        )
    )
    by_feature = model.score(permuted_df, "shuffled").groupBy("swapped")
    error_deltas = dict(
        by_feature.agg(F.sum(compute_error("shuffled") - col("baseline"))).collect()
    )
    baseline_error = baseline_df.agg(avg("baseline")).first()[0]
    names = training.space.names if fold_size else []
    importances = {
        name: error_deltas.get(index, 0.0) / (fold_size * num_repeats)
        for index, name in enumerate(names)
    }
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, rank, importances[name], baseline_error)
        for rank, name in enumerate(ranked, 1)
    ]
    return small_table(
        baseline_df.sparkSession,
        rows,
        "feature string, place int, importance double, baseline double",
    )


def build_nested_subsets(
    training: TrainingSet, sizes: Sequence[int], seed: int = SEED
) -> dict[tuple[int, int], DataFrame]:
    """Build nested subsets of each fold's training split with exactly the given sizes, capped at the split size.

    Only the last sort key of each subset is collected, so a subset is a simple filter on the shared DataFrame.
    """
    sort_key = struct(shuffle_key(seed, 1).alias("draw"), KEY)
    splits_df = explode_training_splits(training.rows).select(
        "held_out_fold", sort_key.alias("order")
    )
    ranked_df, _ = with_global_row_number(
        splits_df, ["held_out_fold", "order"], "position"
    )
    last_positions, offset = {}, 0
    for fold in FOLDS:
        split_size = training.counts.rows(fold)
        last_positions |= {
            (fold, size): offset + min(size, split_size) - 1 for size in sizes
        }
        offset += split_size
    cutoffs = dict(
        ranked_df.filter(col("position").isin(*last_positions.values()))
        .select("position", "order")
        .collect()
    )

    def filter_to_cutoff(draw: int, key: str) -> DataFrame:
        return training.rows.filter(
            sort_key
            <= struct(lit(draw).cast("long").alias("draw"), lit(key).alias(KEY))
        )

    return {
        (fold, size): filter_to_cutoff(*cutoffs[position]).filter(col("fold") != fold)
        for (fold, size), position in last_positions.items()
    }


def compute_learning_curve(
    training: TrainingSet,
    learner: Learner,
    train_fractions: Sequence[float] = TRAIN_FRACTIONS,
) -> DataFrame:
    """Compute a class-balanced classifier's training and validation accuracy by training set size.

    Sizes are fractions of the first fold's training split. The mean and population standard deviation are
    computed across folds.
    """
    spark = training.rows.sparkSession
    sizes = [
        max(1, math.floor(Fraction(str(fraction)) * training.counts.rows(FOLDS[0])))
        for fraction in train_fractions
    ]
    subsets = build_nested_subsets(training, sizes)

    def compute_accuracies(
        fold_and_size: tuple[int, int],
    ) -> tuple[float, float | None]:
        fold = fold_and_size[0]
        train_df = subsets[fold_and_size]
        spec = FitSpec(
            "classifier", learner, fold, ClassWeighting.BALANCED, classify=True
        )
        combined_df = train_df.union(training.fold(fold))
        counts = ClassCounts.of(combined_df)
        model = fit_models(replace(training, rows=combined_df, counts=counts), [spec])[
            spec
        ]
        scored_df = model.score(
            coalesce_for_classifier(combined_df, counts.rows()), "probs"
        )
        is_correct = (most_probable_class(col("probs")) == col(LABEL)).cast("double")
        is_held_out = col("fold") == fold
        return scored_df.agg(
            avg(when(~is_held_out, is_correct)), avg(when(is_held_out, is_correct))
        ).first()

    largest_first = sorted(subsets, key=lambda fold_and_size: -fold_and_size[1])
    results = dict(
        zip(largest_first, in_parallel(spark, compute_accuracies, largest_first))
    )

    def aggregate_folds(size: int, split_index: int) -> tuple[float, float]:
        values = [
            results[fold, size][split_index]
            for fold in FOLDS
            if results[fold, size][split_index] is not None
        ]
        return fmean(values), pstdev(values)

    rows = [
        (size_no, fraction, size, *aggregate_folds(size, 0), *aggregate_folds(size, 1))
        for size_no, (fraction, size) in enumerate(zip(train_fractions, sizes), 1)
    ]
    metrics_ddl = ", ".join(
        f"{split}_{stat} double"
        for split in ("train", "valid")
        for stat in ("mean", "std")
    )
    return small_table(
        spark,
        rows,
        f"size_no int, train_share double, train_rows bigint, {metrics_ddl}",
    )
