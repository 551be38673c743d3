"""Ensemble fold model and base model outputs into one prediction per subject.

Scores use a wide format, with columns `fold1_pred` to `fold5_pred`. Newly scored rows are produced in this
format without a shuffle; stored long-format tables need a single shuffle to pivot.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    get,
    isnan,
    lit,
)

from actigrade.functions import ordinal
from actigrade.functions.columns import (
    columns_except,
    named,
    nan_to_null,
    replace_nan_with_null,
)
from actigrade.functions.rowwise import (
    row_count,
    row_max,
    row_mean,
    row_min,
    row_std,
    row_weighted_mean,
)
from actigrade.runtime import broadcast_if_small
from actigrade.study import CLASSES, DEFAULT_THRESHOLDS, FOLDS, KEY, LABEL

FoldScores = Mapping[str, Sequence[float | None] | None]

META_FEATURE_COLUMNS = ("pred_mean", "pred_std", "pred_min", "pred_max")
VOTE_MODEL_NAME = "vote"


def fold_column_name(fold: int) -> str:
    """Return the name of a fold model's score column."""
    return f"fold{fold}_pred"


def pivot_folds(predictions_df: DataFrame) -> DataFrame:
    """Pivot `id, model, fold, pred` to one row per subject and model, ignoring duplicate rows."""
    scored_df = predictions_df.filter(col("pred").isNotNull() & ~isnan("pred"))
    return scored_df.groupBy(KEY, "model").agg(
        *(
            expr(f"max(IF(fold = {fold}, pred, NULL)) AS {fold_column_name(fold)}")
            for fold in FOLDS
        )
    )


def with_fold_consensus(
    folds_df: DataFrame, cuts: ordinal.Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the count `folds`, mean `sii_raw`, standard deviation `sii_std`, class `sii` and `sii_confidence`."""
    scores = [col(fold_column_name(fold)) for fold in FOLDS]
    mean = col("sii_raw")
    return folds_df.withColumn("sii_raw", row_mean(scores)).withColumns(
        {
            "folds": row_count(scores),
            LABEL: ordinal.class_by_cuts(mean, cuts),
            "sii_std": row_std(scores, mean),
            "sii_confidence": ordinal.threshold_margin(mean, cuts),
        }
    )


def blend_with_saved_cuts(predictions_df: DataFrame, cuts_df: DataFrame) -> DataFrame:
    """Blend each model's folds using its thresholds from a `model, cuts` table, falling back to the defaults."""
    folds_df = pivot_folds(predictions_df).join(
        broadcast_if_small(cuts_df), "model", "left"
    )
    cuts = [
        coalesce(get("cuts", index), lit(cut))
        for index, cut in enumerate(DEFAULT_THRESHOLDS)
    ]
    return with_fold_consensus(folds_df, cuts).select(
        KEY, "model", "folds", LABEL, "sii_raw", "sii_std", "sii_confidence"
    )


def compute_fold_details(folds_df: DataFrame) -> DataFrame:
    """Return each fold's score and rounding confidence, the mean score, and the rounded (unclipped) mean."""
    scores = {fold: col(fold_column_name(fold)) for fold in FOLDS}
    fold_columns = (
        column
        for fold, score in scores.items()
        for column in (
            score,
            ordinal.rounding_confidence(score).alias(f"fold{fold}_conf"),
        )
    )
    averaged_df = folds_df.select(
        KEY,
        "model",
        *fold_columns,
        row_mean(list(scores.values())).alias("average_pred"),
    )
    return averaged_df.withColumn(
        "average_rounded", ordinal.nearest_integer(col("average_pred"))
    )


def compute_fold_weights(fold_scores: FoldScores, model: str) -> list[float]:
    """Return each fold's validation score as its weight: 0 if negative, None or NaN, and 1 if not listed."""
    validation_scores = (fold_scores.get(model) or [])[: len(FOLDS)]
    weights = [
        0.0 if score is None or math.isnan(score) else max(0.0, float(score))
        for score in validation_scores
    ]
    return weights + [1.0] * (len(FOLDS) - len(weights))


def blend_by_fold_score(
    predictions_df: DataFrame, fold_scores: FoldScores, models: Sequence[str]
) -> DataFrame:
    """Pivot `id, model, fold, pred` to one column per model, averaging folds weighted by validation score."""
    pivot_index = (array_position(lit(list(models)), col("model")) - 1) * len(
        FOLDS
    ) + col("fold")
    indexed_df = predictions_df.select(
        KEY, pivot_index.alias("slot"), nan_to_null(col("pred")).alias("pred")
    )

    def blend_folds(model_index: int, model: str) -> Column:
        scores = [
            expr(f"max(IF(slot = {model_index * len(FOLDS) + fold}, pred, NULL))")
            for fold in FOLDS
        ]
        return row_weighted_mean(
            scores, compute_fold_weights(fold_scores, model)
        ).alias(model)

    return indexed_df.groupBy(KEY).agg(
        *(blend_folds(model_index, model) for model_index, model in enumerate(models))
    )


def with_meta_features(
    df: DataFrame, models: Sequence[str], cascading: bool = True
) -> DataFrame:
    """Add the mean, standard deviation, minimum and maximum of base model scores as level-2 meta-features.

    If `cascading`, each statistic also includes the preceding ones in its input. Including the mean turns the
    sample standard deviation into the population one, which can itself become the minimum or maximum.
    """
    scores = [named(model) for model in models]
    min_max_inputs = [*scores, col("pred_std")] if cascading else scores
    return (
        replace_nan_with_null(df)
        .withColumn("pred_mean", row_mean(scores))
        .withColumn("pred_std", row_std(scores, col("pred_mean"), sample=not cascading))
        .withColumns(
            {"pred_min": row_min(min_max_inputs), "pred_max": row_max(min_max_inputs)}
        )
    )


def with_most_probable_class(predictions_df: DataFrame) -> DataFrame:
    """Add `pred_class`, the argmax of the class probabilities in `probs`."""
    return predictions_df.withColumn(
        "pred_class", ordinal.most_probable_class(col("probs"))
    )


def soft_vote(predictions_df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Return the number of `models` with probabilities, their mean `probs` and its `pred_class` per subject."""
    mean_probs = array(*(avg(get("probs", index)) for index in CLASSES))
    grouped = predictions_df.filter("probs IS NOT NULL").groupBy(*keys)
    return with_most_probable_class(
        grouped.agg(count("*").cast("int").alias("models"), mean_probs.alias("probs"))
    )


def append_soft_vote(predictions_df: DataFrame) -> DataFrame:
    """Add `pred_class` to `model, probs` predictions and append each subject's soft vote as an extra model.

    All other columns are used as grouping keys, so they must be subject-level attributes.
    """
    members_df = with_most_probable_class(predictions_df.filter("probs IS NOT NULL"))
    votes_df = soft_vote(
        predictions_df, columns_except(predictions_df, "model", "probs")
    ).withColumn("model", lit(VOTE_MODEL_NAME))
    return members_df.union(votes_df.select(*members_df.columns))
