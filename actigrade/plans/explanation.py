"""Model diagnostics jobs: evaluation metrics, feature importance and learning curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from actigrade.functions.columns import require_columns
from actigrade.functions.ordinal import class_by_cuts
from actigrade.learning import diagnostics
from actigrade.learning.fitting import fit_models
from actigrade.learning.learners import FitSpec, Learner, resolve_learner
from actigrade.operators import evaluation
from actigrade.operators.cuts import fit_cuts
from actigrade.operators.folds import ClassWeighting
from actigrade.plans.result import (
    JobResult,
    finalise_job,
    collect_records,
    write_tables,
)
from actigrade.plans.training import load_training_set
from actigrade.runtime import materialize
from actigrade.sources.tables import Source, load_table
from actigrade.study import FOLDS, KEY, LABEL


def evaluate_scores(
    spark: SparkSession, out_of_fold: Source, output_folder: str
) -> JobResult:
    """Write metrics, confusion matrices, residuals and optimal cut points for stored out-of-fold scores."""
    scores_df = load_table(spark, out_of_fold)
    require_columns(scores_df, [KEY, "fold", LABEL], "the out-of-fold table")
    predictions_df = evaluation.unpivot_scores(scores_df).withColumn(
        "pred_class", class_by_cuts(col("pred"))
    )
    metrics_df = materialize(evaluation.evaluate(predictions_df))
    tables = {
        "fold_metrics": metrics_df,
        "confusion": evaluation.confusion_matrix(predictions_df),
        "residuals": evaluation.compute_residuals(predictions_df),
        "model_cuts": fit_cuts(predictions_df, ["model"]),
    }
    write_tables(output_folder, tables)
    return finalise_job(
        metrics_df,
        output_folder,
        {
            "models": collect_records(
                evaluation.summarise_folds(metrics_df).orderBy("model")
            )
        },
    )


def rank_features(
    spark: SparkSession,
    subjects: Source,
    model: str | Learner = "gbt_histogram",
    classify: bool = False,
    repeats: int = diagnostics.PERMUTATION_REPEATS,
) -> DataFrame:
    """Rank features by permutation importance on the first fold.

    Regressors use soft class weights, as the level-1 models do. Classifiers are unweighted.
    """
    fit_spec = FitSpec(
        "ranked",
        resolve_learner(model),
        FOLDS[0],
        ClassWeighting.NONE if classify else ClassWeighting.SOFT,
        classify,
    )
    training_set = load_training_set(spark, subjects)
    return diagnostics.compute_permutation_importance(
        training_set, fit_spec, fit_models(training_set, [fit_spec])[fit_spec], repeats
    )


def measure_sample_sizes(
    spark: SparkSession, subjects: Source, model: str | Learner = "random_forest"
) -> DataFrame:
    """Compute a classifier's learning curve: training and validation accuracy at five training set sizes."""
    learner = resolve_learner(model)
    return diagnostics.compute_learning_curve(
        load_training_set(spark, subjects), learner
    )
