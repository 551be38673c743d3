"""Resumable cross-validation that retains all out-of-fold predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from actigrade.learning.dataset import FEATURES, TrainingSet, coalesce_for_classifier
from actigrade.learning.fitting import fit_models
from actigrade.learning.learners import FitSpec, Learner
from actigrade.learning.models import Model
from actigrade.learning.store import ModelStore, SavedModel, fold_slot
from actigrade.operators.folds import ClassWeighting
from actigrade.runtime import materialize
from actigrade.study import FOLDS, KEY, LABEL


@dataclass(frozen=True)
class CrossValidationResult:
    """Out-of-fold predictions and the models fitted in this run.

    `scored` has the columns `id, model, fold, sii` and either `pred` or `probs`.
    """

    scored: DataFrame
    fitted: dict[FitSpec, Model]

    def fold_models(self, fold: int) -> dict[str, Model]:
        """Return the models fitted in this run with `fold` held out, keyed by name."""
        return {
            spec.name: model
            for spec, model in self.fitted.items()
            if spec.held_out == fold
        }


def build_fold_fits(
    learners: Mapping[str, Learner],
    weighting: ClassWeighting,
    classify: bool = False,
    folds: Sequence[int] = FOLDS,
) -> list[FitSpec]:
    """Build one fit spec per learner and held-out fold."""
    return [
        FitSpec(name, learner, fold, weighting, classify)
        for name, learner in learners.items()
        for fold in folds
    ]


def score_held_out_fold(
    training: TrainingSet, spec: FitSpec, model: Model
) -> DataFrame:
    """Return a model's predictions for its held-out fold."""
    fold_df = training.fold(spec.held_out)
    output_col = "probs" if spec.classify else "pred"
    if spec.classify or getattr(model, "arrays", None) is not None:
        fold_df = coalesce_for_classifier(
            fold_df, training.counts.rows() - training.counts.rows(spec.held_out)
        )
    scored_df = model.score(fold_df, output_col)
    return scored_df.select(
        KEY, lit(spec.name).alias("model"), "fold", LABEL, output_col
    )


def cross_validate(
    training: TrainingSet, fits: Sequence[FitSpec]
) -> CrossValidationResult:
    """Fit and score models for comparison, without saving them."""
    results = fit_models(
        training,
        fits,
        lambda spec, model: (
            model,
            materialize(score_held_out_fold(training, spec, model)),
        ),
    )
    scored_df = reduce(DataFrame.union, (fold_df for _, fold_df in results.values()))
    return CrossValidationResult(
        scored_df, {spec: model for spec, (model, _) in results.items()}
    )


def cross_validate_into(
    store: ModelStore,
    training: TrainingSet,
    fits: Sequence[FitSpec],
    resume: bool = False,
) -> CrossValidationResult:
    """Fit and score models, saving each with its out-of-fold predictions as soon as it completes.

    With `resume`, a fit is skipped if the store already holds its result for the same settings and data.
    """
    fingerprint = _fingerprint(training)

    def build_metadata(spec: FitSpec) -> dict:
        return {
            "fit": repr(spec),
            "features": training.space.names,
            "data": fingerprint,
        }

    def save_model(spec: FitSpec, model: Model) -> tuple[Model, str]:
        saved = SavedModel(model, training.space, build_metadata(spec))
        return model, store.save(
            fold_slot(spec.name, spec.held_out),
            saved,
            score_held_out_fold(training, spec, model),
        )

    existing_paths = {
        spec: path
        for spec in fits
        if resume
        and (
            path := store.finished_scores(
                fold_slot(spec.name, spec.held_out), build_metadata(spec)
            )
        )
    }
    results = fit_models(
        training, [spec for spec in fits if spec not in existing_paths], save_model
    )
    scored_df = store.spark.read.parquet(
        *existing_paths.values(), *(path for _, path in results.values())
    )
    return CrossValidationResult(
        scored_df, {spec: model for spec, (model, _) in results.items()}
    )


def _fingerprint(training: TrainingSet) -> list[int]:
    """Return the row count and an order-independent hash of the training data.

    Features are cast to single precision because recomputed imputation values may differ in their last digits.
    """
    row_hash = xxhash64(KEY, "fold", LABEL, col(FEATURES).cast("array<float>"))
    return [training.counts.rows(), training.rows.agg(bit_xor(row_hash)).first()[0]]
