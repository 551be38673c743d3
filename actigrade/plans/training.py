"""Jobs that train and compare models on a prepared subject table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from actigrade.functions.columns import columns_except
from actigrade.functions.ordinal import class_by_cuts, class_by_rounding
from actigrade.learning.cross_validation import (
    CrossValidationResult,
    cross_validate,
    cross_validate_into,
    build_fold_fits,
)
from actigrade.learning.dataset import TrainingSet
from actigrade.learning.diagnostics import get_feature_importances, get_loss_curves
from actigrade.learning.learners import (
    BASE_MODELS,
    DEFAULT_META_LEARNER,
    META_LEARNERS,
    Learner,
    ModelChoice,
    resolve_learners,
    resolve_learner,
)
from actigrade.learning.stacking import STACK, cross_validate_stack, fit_meta_models
from actigrade.learning.store import ModelStore, get_meta_model_slot
from actigrade.learning.tree_rules import first_tree_rules
from actigrade.operators import evaluation
from actigrade.operators.blending import with_most_probable_class, append_soft_vote
from actigrade.operators.cuts import apply_cuts, fit_cuts
from actigrade.operators.evaluation import MODEL_AND_FOLD
from actigrade.operators.folds import ClassWeighting, with_stratified_folds
from actigrade.operators.merging import join_features
from actigrade.operators.ranking import ensure_id_column
from actigrade.operators.sensor_features import extract_sensor_features
from actigrade.plans.features import fit_cleaning
from actigrade.plans.prediction import predict_stacked
from actigrade.plans.result import (
    JobResult,
    finalise_job,
    collect_records,
    write_tables,
)
from actigrade.runtime import in_parallel, materialize
from actigrade.sources import files
from actigrade.sources.series_parquet import read_series
from actigrade.sources.tables import Source, load_table
from actigrade.study import FOLDS, KEY, LABEL

OUT_OF_FOLD_TABLE = "oof_predictions"

# Classifiers that the study compares with balanced class weights, and the members of its soft-voting ensemble.
BALANCED_CLASSIFIERS = ("gbt_min_leaf", "random_forest")
VOTING_CLASSIFIERS = ("gbt_subsampled", "gbt_min_leaf", "gbt_long", "random_forest")


def load_training_set(spark: SparkSession, subjects: Source) -> TrainingSet:
    """Load a prepared subject table as a training set, using row numbers as ids if it has none."""
    return TrainingSet.of(ensure_id_column(load_table(spark, subjects)))


def train_base_models(
    spark: SparkSession,
    subjects: Source,
    output_folder: str,
    models: ModelChoice = BASE_MODELS,
    resume: bool = False,
) -> JobResult:
    """Cross-validate level 1 regressors with soft class weights; save fold models, kappas and out-of-fold predictions.

    Each fold is evaluated with thresholds fitted on that same fold, so its accuracy and kappa are optimistic.
    """
    fits = build_fold_fits(resolve_learners(models), ClassWeighting.SOFT)
    training_set = load_training_set(spark, subjects)
    store = ModelStore(spark, output_folder)
    cv_result = cross_validate_into(store, training_set, fits, resume)
    thresholds = materialize(fit_cuts(cv_result.scored, MODEL_AND_FOLD))
    store.save_fold_scores(thresholds)
    oof_predictions = evaluation.pivot_scores(
        cv_result.scored, list(resolve_learners(models))
    )
    tables = {OUT_OF_FOLD_TABLE: oof_predictions, "fold_cuts": thresholds}
    report = _write_fold_results(
        output_folder,
        training_set,
        cv_result,
        apply_cuts(cv_result.scored, thresholds, MODEL_AND_FOLD),
        tables,
    )
    return finalise_job(oof_predictions, output_folder, report)


def _is_run_folder(spark: SparkSession, level1: Source) -> bool:
    return isinstance(level1, str) and files.exists(
        spark, f"{level1}/{OUT_OF_FOLD_TABLE}"
    )


def _load_oof_predictions(spark: SparkSession, level1: Source) -> DataFrame:
    return ensure_id_column(
        load_table(
            spark,
            (
                f"{level1}/{OUT_OF_FOLD_TABLE}"
                if _is_run_folder(spark, level1)
                else level1
            ),
        )
    )


def train_meta_models(
    spark: SparkSession,
    level1: Source,
    output_folder: str,
    learners: ModelChoice = (DEFAULT_META_LEARNER,),
    cascading: bool = True,
) -> JobResult:
    """Fit and save level 2 meta learners and their thresholds from a level 1 run folder or out-of-fold table.

    Each learner gets a folder with its model, `metrics.json` and `importances`. All metrics are in-sample.
    """
    meta_learners = resolve_learners(learners, META_LEARNERS)
    meta_result = fit_meta_models(
        _load_oof_predictions(spark, level1), meta_learners, cascading
    )
    scored = materialize(meta_result.scored)
    thresholds = materialize(fit_cuts(scored, ["model"]))
    predictions = apply_cuts(scored, thresholds, ["model"])
    metrics = {
        record.pop("model"): record
        for record in collect_records(evaluation.evaluate(predictions, ["model"]))
    }
    store = ModelStore(spark, output_folder)
    base_store = ModelStore(spark, level1) if _is_run_folder(spark, level1) else store

    def save_artifacts(name: str) -> None:
        meta_model = meta_result.models[name]
        model_folder = f"{output_folder}/{get_meta_model_slot(name)}"
        base_fingerprints = base_store.fingerprints(meta_model.notes["base_models"])
        store.save(
            get_meta_model_slot(name),
            replace(
                meta_model, notes={**meta_model.notes, "level1": base_fingerprints}
            ),
        )
        ModelStore(spark, model_folder).save_cuts(
            thresholds.filter(col("model") == name)
        )
        files.write_json(spark, f"{model_folder}/metrics.json", metrics[name])
        write_tables(
            model_folder,
            {
                "importances": get_feature_importances(
                    spark, {name: meta_model.model}, meta_model.space, None
                )
            },
        )

    in_parallel(spark, save_artifacts, meta_learners)
    return finalise_job(
        predictions, output_folder, {"in_sample": metrics}, "_meta_report.json"
    )


def train_stack(
    spark: SparkSession,
    subjects: Source,
    output_folder: str,
    models: ModelChoice = BASE_MODELS,
    level2: bool = True,
    test_subjects: Source | None = None,
) -> JobResult:
    """Train both stacking levels, with one set of thresholds per model, and optionally score a test table.

    Level 2 is saved as 'stack' and is trained with non-cascading summary statistics of the base models' scores.
    """
    if test_subjects is not None and not level2:
        raise ValueError("Scoring a test table needs level 2")
    level1 = train_base_models(spark, subjects, output_folder, models)
    oof_predictions = materialize(level1.table)
    scored = evaluation.unpivot_scores(oof_predictions)
    thresholds = materialize(fit_cuts(scored, ["model"]))
    ModelStore(spark, output_folder).save_cuts(thresholds)
    predictions = apply_cuts(scored, thresholds, ["model"])
    report = dict(level1.report)
    if level2:
        learners = {STACK: META_LEARNERS[DEFAULT_META_LEARNER]}
        stack_result = train_meta_models(
            spark, oof_predictions, output_folder, learners, cascading=False
        )
        predictions = predictions.unionByName(stack_result.table)
        report = report | stack_result.report
    if test_subjects is not None:
        predict_stacked(
            spark,
            test_subjects,
            output_folder,
            f"{output_folder}/submission",
            meta_learner=STACK,
        )
    return finalise_job(predictions, output_folder, report)


def validate_stack(
    spark: SparkSession,
    level1: Source,
    output_folder: str,
    meta_learner: str = DEFAULT_META_LEARNER,
) -> JobResult:
    """Compare the stack, unweighted mean and base models on subjects held out from level 2 and threshold fitting."""
    learner = resolve_learners([meta_learner], META_LEARNERS)[meta_learner]
    predictions = cross_validate_stack(_load_oof_predictions(spark, level1), learner)
    metrics = materialize(evaluation.evaluate(predictions))
    write_tables(output_folder, {"fold_metrics": metrics})
    return finalise_job(
        predictions,
        output_folder,
        {
            "models": collect_records(
                evaluation.summarise_folds(metrics).orderBy("model")
            )
        },
    )


def compare_regressors(
    spark: SparkSession,
    subjects: Source,
    output_folder: str,
    models: ModelChoice = BASE_MODELS,
) -> JobResult:
    """Cross-validate unweighted regressors, round their scores to classes, and save the fold models."""
    fits = build_fold_fits(resolve_learners(models), ClassWeighting.NONE)
    training_set = load_training_set(spark, subjects)
    cv_result = cross_validate_into(
        ModelStore(spark, output_folder), training_set, fits
    )
    predictions = cv_result.scored.withColumn(
        "pred_class", class_by_rounding(col("pred"))
    )
    tables = {
        "first_fold/residuals": evaluation.compute_residuals(
            _filter_first_fold(predictions)
        )
    }
    return finalise_job(
        predictions,
        output_folder,
        _write_fold_results(
            output_folder, training_set, cv_result, predictions, tables
        ),
    )


def compare_classifiers(
    spark: SparkSession,
    subjects: Source,
    output_folder: str,
    models: ModelChoice = BASE_MODELS,
    balanced: Sequence[str] = BALANCED_CLASSIFIERS,
) -> JobResult:
    """Cross-validate four-class classifiers. Models listed in `balanced` use balanced class weights."""
    fits = []
    for name, learner in resolve_learners(models).items():
        fits += build_fold_fits(
            {name: learner},
            ClassWeighting.BALANCED if name in balanced else ClassWeighting.NONE,
            classify=True,
        )
    training_set = load_training_set(spark, subjects)
    cv_result = cross_validate(training_set, fits)
    predictions = with_most_probable_class(cv_result.scored)
    return finalise_job(
        predictions,
        output_folder,
        _write_fold_results(output_folder, training_set, cv_result, predictions, {}),
    )


def compare_with_vote(
    spark: SparkSession,
    subjects: Source,
    output_folder: str,
    models: ModelChoice = VOTING_CLASSIFIERS,
) -> JobResult:
    """Cross-validate class-balanced classifiers and their soft-voting ensemble, reported as the model 'vote'."""
    fits = build_fold_fits(
        resolve_learners(models), ClassWeighting.BALANCED, classify=True
    )
    training_set = load_training_set(spark, subjects)
    cv_result = cross_validate(training_set, fits)
    predictions = materialize(append_soft_vote(cv_result.scored))
    return finalise_job(
        predictions,
        output_folder,
        _write_fold_results(output_folder, training_set, cv_result, predictions, {}),
    )


def compare_with_sensor_features(
    spark: SparkSession,
    subjects: Source,
    series: Source,
    output_folder: str,
    model: str | Learner = "random_forest",
) -> JobResult:
    """Cross-validate one regressor on the same folds with and without the cleaned sensor features.

    Subjects without a recording are kept, and their sensor features are mean-imputed.
    """
    learner = resolve_learner(model)
    subjects_df = load_table(spark, subjects)
    features = materialize(extract_sensor_features(read_series(spark, series)))
    cleaned = fit_cleaning(features).apply(features).withColumn("has_sensor", lit(True))
    enriched = with_stratified_folds(
        join_features(subjects_df, cleaned).fillna(False, ["has_sensor"])
    )
    feature_sets = {
        "pred_plain": columns_except(subjects_df, KEY, LABEL),
        "pred_enriched": columns_except(enriched, KEY, LABEL, "fold", "has_sensor"),
    }

    def predict_out_of_fold(name: str) -> DataFrame:
        training_set = TrainingSet.of(enriched, feature_sets[name])
        return cross_validate(
            training_set, build_fold_fits({name: learner}, ClassWeighting.SOFT)
        ).scored

    oof_predictions = evaluation.pivot_scores(
        DataFrame.union(*in_parallel(spark, predict_out_of_fold, feature_sets)),
        list(feature_sets),
    )
    comparison = materialize(
        oof_predictions.join(enriched.select(KEY, "has_sensor"), KEY).select(
            KEY, LABEL, "fold", "has_sensor", *feature_sets
        )
    )
    scored = comparison.unpivot(
        [LABEL, "has_sensor"], list(feature_sets), "model", "pred"
    )
    predictions = scored.withColumn("pred_class", class_by_cuts(col("pred")))
    write_tables(output_folder, {OUT_OF_FOLD_TABLE: comparison})
    return finalise_job(
        comparison,
        output_folder,
        {
            "metrics": collect_records(
                evaluation.evaluate(predictions, ["model", "has_sensor"])
            )
        },
    )


def _filter_first_fold(predictions: DataFrame) -> DataFrame:
    return predictions.filter(col("fold") == FOLDS[0])


def _write_fold_results(
    output_folder: str,
    training_set: TrainingSet,
    cv_result: CrossValidationResult,
    predictions: DataFrame,
    tables: Mapping[str, DataFrame],
) -> dict:
    """Write `tables`, the fold metrics and the first fold's diagnostics; return the summary per model."""
    spark = predictions.sparkSession
    metrics = materialize(evaluation.evaluate(predictions))
    diagnostics = {
        "fold_metrics": metrics,
        "first_fold/confusion": evaluation.confusion_matrix(
            _filter_first_fold(predictions)
        ),
    }
    if first_fold_models := cv_result.fold_models(FOLDS[0]):
        diagnostics["first_fold/importances"] = get_feature_importances(
            spark, first_fold_models, training_set.space
        )
        diagnostics["first_fold/loss_curves"] = get_loss_curves(
            spark, first_fold_models
        )
        if "pred" in predictions.columns:
            diagnostics["first_fold/first_trees"] = first_tree_rules(
                training_set, first_fold_models
            )
    write_tables(output_folder, {**tables, **diagnostics})
    summary = sorted(
        collect_records(evaluation.summarise_folds(metrics)),
        key=lambda record: record["model"],
    )
    return {"models": summary, "fits_run": len(cv_result.fitted)}
