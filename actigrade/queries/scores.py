"""Queries that blend, evaluate, threshold and relabel stored scores without training any models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from actigrade.functions.columns import replace_nan_with_null
from actigrade.functions.ordinal import class_by_cuts, class_by_rounding
from actigrade.learning.store import ModelStore
from actigrade.operators import blending, evaluation, relabelling
from actigrade.operators.cuts import fit_cuts
from actigrade.operators.folds import compute_training_weights
from actigrade.operators.ranking import with_global_row_number
from actigrade.plans.reports import relabel_submission
from actigrade.queries.inputs import CURRENT_RUN, table, table_path
from actigrade.runtime import materialize, run_folder
from actigrade.sources import side_files
from actigrade.sources.tables import ROW_NO
from actigrade.study import KEY, LABEL

STORED_MODELS = ("model_a", "model_b", "model_c", "model_d", "model_e")


def _load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.unpivot_scores(table(spark, data_dir, "holdout_preds"))


def _load_classified_scores(
    spark: SparkSession,
    data_dir: str,
    to_class: Callable[[Column], Column] = class_by_cuts,
) -> DataFrame:
    return _load_holdout_scores(spark, data_dir).withColumn(
        "pred_class", to_class(col("pred"))
    )


def _build_meta_features(
    spark: SparkSession, data_dir: str, cascading: bool
) -> DataFrame:
    scores = table(spark, data_dir, "holdout_preds")
    features_df = blending.with_meta_features(
        scores, evaluation.get_score_columns(scores), cascading
    )
    return features_df.select(KEY, LABEL, *blending.META_FEATURE_COLUMNS)


def evaluate_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, accuracy and quadratic weighted kappa per model and fold, using the default thresholds."""
    return evaluation.evaluate(_load_classified_scores(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the mean and spread of each model's fold metrics, with scores rounded to classes."""
    return evaluation.summarise_folds(
        evaluation.evaluate(_load_classified_scores(spark, data_dir, class_by_rounding))
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model and fold, including zero counts."""
    return evaluation.confusion_matrix(_load_classified_scores(spark, data_dir))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout score with its label, its residual and the combined range of scores and labels."""
    return evaluation.compute_residuals(_load_holdout_scores(spark, data_dir))


def evaluate_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and kappa per fold for the stored classifiers and their soft-voting ensemble."""
    labels_df = table(spark, data_dir, "holdout_preds").select(KEY, "fold", LABEL)
    return evaluation.evaluate(
        blending.append_soft_vote(table(spark, data_dir, "class_probs")).join(
            labels_df, KEY
        )
    )


def fit_fold_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit kappa-maximising thresholds per model and fold, and save the kappas as fold validation scores."""
    thresholds = materialize(
        fit_cuts(_load_holdout_scores(spark, data_dir), evaluation.MODEL_AND_FOLD)
    )
    ModelStore(spark, run_folder(spark, "fold-cuts")).save_fold_scores(thresholds)
    return thresholds


def fit_model_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit kappa-maximising thresholds per model across all folds, and save them for inference."""
    thresholds = materialize(fit_cuts(_load_holdout_scores(spark, data_dir), ["model"]))
    ModelStore(spark, run_folder(spark, "model-cuts")).save_cuts(thresholds)
    return thresholds


def fold_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and soft sample weights for each fold's training split."""
    return compute_training_weights(table(spark, data_dir, "holdout_preds"))


def meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four cascading level 2 meta features, each of which includes the previous ones as inputs."""
    return _build_meta_features(spark, data_dir, cascading=True)


def meta_features_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, sample standard deviation, minimum and maximum of each subject's base-model scores."""
    return _build_meta_features(spark, data_dir, cascading=False)


def read_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fold validation scores of all training runs, with the blending weight derived from each."""
    return side_files.parse_fold_scores(table(spark, data_dir, "model_files"))


def blend_folds_with_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's submission from its stored fold predictions and saved thresholds."""
    thresholds = side_files.get_run_thresholds(
        table(spark, data_dir, "model_files"), CURRENT_RUN
    )
    return blending.blend_with_saved_cuts(
        table(spark, data_dir, "fold_outputs"), thresholds
    )


def blend_folds_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend stored fold predictions into one column per base model, weighted by each fold's validation score."""
    fold_scores = side_files.get_run_fold_scores(
        table(spark, data_dir, "model_files"), CURRENT_RUN, STORED_MODELS
    )
    return blending.blend_by_fold_score(
        table(spark, data_dir, "fold_outputs"), fold_scores, STORED_MODELS
    )


def fold_confidence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot stored predictions by fold and add their confidence, mean and rounded mean."""
    return blending.compute_fold_details(
        blending.pivot_folds(table(spark, data_dir, "fold_outputs"))
    )


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one soft-voting prediction per subject from the classifiers' stored class probabilities."""
    return blending.soft_vote(table(spark, data_dir, "class_probs"))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number submission rows from 0 in file order, as fallback ids for a file with no usable key."""
    submission_df = replace_nan_with_null(
        table(spark, data_dir, "submissions").drop(KEY)
    )
    return with_global_row_number(submission_df, [ROW_NO], "fallback_id")[0].select(
        ROW_NO, "fallback_id", relabelling.SCORE_COLUMN
    )


def relabel_equal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel submission scores by rank into four equal-frequency classes."""
    return relabel_submission(
        spark, table_path(data_dir, "submissions"), run_folder(spark, "relabelled")
    ).table


def approx_equal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel submission scores by approximate quartiles, assigning tied scores to the same class."""
    return relabelling.relabel_by_quartiles(table(spark, data_dir, "submissions"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the submission's class distribution under the default thresholds and equal-frequency relabelling."""
    return relabelling.compare_labellings(table(spark, data_dir, "submissions"))
