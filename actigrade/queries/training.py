"""Queries for model training, evaluation and diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from actigrade.learning import diagnostics
from actigrade.learning.cross_validation import cross_validate_into, build_fold_fits
from actigrade.learning.dataset import TrainingSet
from actigrade.learning.fitting import fit_models
from actigrade.learning.learners import META_LEARNERS, ModelChoice, resolve_learners
from actigrade.learning.models import Model
from actigrade.learning.stacking import linear_terms
from actigrade.learning.store import ModelStore, SavedModel, fold_slot
from actigrade.learning.tree_rules import first_tree_rules
from actigrade.operators.cuts import CUT_COLUMNS
from actigrade.operators.folds import ClassWeighting
from actigrade.plans import explanation
from actigrade.plans import training as jobs
from actigrade.queries.inputs import load_prepared_table, table, table_path
from actigrade.runtime import run_folder
from actigrade.study import FOLDS, KEY, LABEL

SPLIT_IMPORTANCE_MODELS = (
    "gbt_subsampled",
    "gbt_min_leaf",
    "gbt_long",
    "random_forest",
)
FIRST_TREE_MODELS = ("gbt_subsampled", "gbt_min_leaf", "random_forest")


def train_base_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five level-1 regressors, save their fold models and return out-of-fold predictions."""
    return jobs.train_base_models(
        spark, load_prepared_table(spark, data_dir), run_folder(spark, "level1")
    ).table


def train_meta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the level-2 model on stored out-of-fold predictions and return in-sample scores, classes and thresholds."""
    predictions_df = jobs.train_meta_models(
        spark, table_path(data_dir, "holdout_preds"), run_folder(spark, "level2")
    ).table
    return predictions_df.select(KEY, LABEL, "pred", "pred_class", *CUT_COLUMNS)


def compare_meta_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all eight level-2 learners on the same stored out-of-fold predictions and return in-sample scores."""
    level1_path = table_path(data_dir, "holdout_preds")
    output_dir = run_folder(spark, "meta-learners")
    predictions_df = jobs.train_meta_models(
        spark, level1_path, output_dir, META_LEARNERS
    ).table
    return predictions_df.select(KEY, col("model").alias("learner"), LABEL, "pred")


def train_stack_one_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five base models and their stacked ensemble in one run and return scores, classes and thresholds."""
    predictions_df = jobs.train_stack(
        spark, load_prepared_table(spark, data_dir), run_folder(spark, "stack")
    ).table
    return predictions_df.select(
        KEY, "model", LABEL, "pred", "pred_class", *CUT_COLUMNS
    )


def validate_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out scores, classes and thresholds for the stored base models, their simple mean and their stack."""
    return jobs.validate_stack(
        spark, table_path(data_dir, "holdout_preds"), run_folder(spark, "validation")
    ).table


def cv_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate five unweighted regressors and return held-out scores and rounded classes."""
    return jobs.compare_regressors(
        spark, load_prepared_table(spark, data_dir), run_folder(spark, "regressors")
    ).table


def cv_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate five multiclass classifiers and return held-out class predictions."""
    predictions_df = jobs.compare_classifiers(
        spark, load_prepared_table(spark, data_dir), run_folder(spark, "classifiers")
    ).table
    return predictions_df.withColumn(LABEL, col(LABEL).cast("int")).drop("probs")


def cv_voting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out probabilities and classes for four class-balanced classifiers and their soft-voting ensemble."""
    predictions_df = jobs.compare_with_vote(
        spark, load_prepared_table(spark, data_dir), run_folder(spark, "voters")
    ).table
    return predictions_df.withColumn(LABEL, col(LABEL).cast("int"))


def train_with_sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out scores for the same random forest trained with and without sensor features."""
    series_path = table_path(data_dir, "series_train")
    output_dir = run_folder(spark, "sensor-gain")
    return jobs.compare_with_sensor_features(
        spark, load_prepared_table(spark, data_dir), series_path, output_dir
    ).table


def resume_fold_training(
    spark: SparkSession, data_dir: str, first_folds: Sequence[int] = FOLDS[:2]
) -> DataFrame:
    """Cross-validate a random forest over two runs and return held-out scores with the `attempt` that produced each.

    The first run stops after `first_folds`. The second requests all folds and fits only the missing ones.
    """
    training_set = TrainingSet.of(load_prepared_table(spark, data_dir))
    store = ModelStore(spark, run_folder(spark, "resumed"))
    learners = resolve_learners(["random_forest"])
    cross_validate_into(
        store,
        training_set,
        build_fold_fits(learners, ClassWeighting.SOFT, folds=first_folds),
    )
    resumed_run = cross_validate_into(
        store, training_set, build_fold_fits(learners, ClassWeighting.SOFT), resume=True
    )
    attempt = when(
        col("fold").isin([fit.held_out for fit in resumed_run.fitted]), 2
    ).otherwise(1)
    return resumed_run.scored.select(
        KEY, LABEL, "fold", "pred", attempt.alias("attempt")
    )


def _fit_first_fold_models(
    training_set: TrainingSet,
    models: ModelChoice,
    weighting: ClassWeighting = ClassWeighting.SOFT,
    classify: bool = False,
) -> dict[str, Model]:
    fitted_models = fit_models(
        training_set,
        build_fold_fits(resolve_learners(models), weighting, classify, FOLDS[:1]),
    )
    return {fit.name: model for fit, model in fitted_models.items()}


def early_stopping_curve(
    spark: SparkSession, data_dir: str, model: str = "gbt_subsampled"
) -> DataFrame:
    """Return a boosted regressor's RMSE per round on the first fold.

    The curve ends 50 rounds after the best round. The model is saved at the best round.
    """
    training_set = TrainingSet.of(load_prepared_table(spark, data_dir))
    fitted_models = _fit_first_fold_models(training_set, [model])
    store = ModelStore(spark, run_folder(spark, "early-stopping"))
    store.save(
        fold_slot(model, FOLDS[0]), SavedModel(fitted_models[model], training_set.space)
    )
    return diagnostics.get_loss_curves(spark, fitted_models).selectExpr(
        "round_no", "loss AS rmse", "is_best"
    )


def classifier_loss_curve(
    spark: SparkSession, data_dir: str, model: str = "gbt_subsampled"
) -> DataFrame:
    """Return an unweighted boosted classifier's four-class log loss per round on the first fold.

    The curve ends 50 rounds after the best round.
    """
    training_set = TrainingSet.of(load_prepared_table(spark, data_dir))
    fitted_models = _fit_first_fold_models(
        training_set, [model], ClassWeighting.NONE, classify=True
    )
    return diagnostics.get_loss_curves(spark, fitted_models).selectExpr(
        "round_no", "loss AS log_loss", "is_best"
    )


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by split gain for each tree model."""
    training_set = TrainingSet.of(load_prepared_table(spark, data_dir))
    return diagnostics.get_feature_importances(
        spark,
        _fit_first_fold_models(training_set, SPLIT_IMPORTANCE_MODELS),
        training_set.space,
    )


def first_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision rules of three models' first trees, with the subject count and mean label at each node."""
    training_set = TrainingSet.of(load_prepared_table(spark, data_dir))
    return first_tree_rules(
        training_set, _fit_first_fold_models(training_set, FIRST_TREE_MODELS)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increase in a boosted regressor's first-fold MSE when each feature is permuted."""
    return explanation.rank_features(
        spark, load_prepared_table(spark, data_dir)
    ).withColumnRenamed("baseline", "baseline_mse")


def classifier_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop in a boosted classifier's first-fold accuracy when each feature is permuted ten times."""
    importance_df = explanation.rank_features(
        spark, load_prepared_table(spark, data_dir), classify=True, repeats=10
    )
    return importance_df.selectExpr(
        "feature", "place", "importance", "1 - baseline AS baseline_accuracy"
    )


def sample_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forest classifier's learning curve: training and validation accuracy at five training set sizes."""
    return explanation.measure_sample_sizes(spark, load_prepared_table(spark, data_dir))


def _fit_meta_linear_terms(
    spark: SparkSession, data_dir: str, learner_name: str
) -> DataFrame:
    return linear_terms(
        table(spark, data_dir, "holdout_preds"), META_LEARNERS[learner_name]
    )


def meta_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge meta-learner's coefficients and in-sample RMSE."""
    return _fit_meta_linear_terms(spark, data_dir, "ridge").drop("objective")


def meta_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares meta-learner's coefficients and in-sample RMSE.

    The level-2 inputs are collinear, so the solution is not unique.
    """
    return _fit_meta_linear_terms(spark, data_dir, "least_squares").drop("objective")


def meta_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso meta-learner's coefficients (0 for unselected features) and final objective value."""
    return _fit_meta_linear_terms(spark, data_dir, "lasso").drop("rmse")
