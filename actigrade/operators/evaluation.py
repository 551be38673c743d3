"""Compute RMSE, accuracy, quadratic weighted kappa and confusion matrices per model and fold.

A scored table has the label `sii`, the predicted class `pred_class` and, for regressors, the raw score
`pred`. It is aggregated once into at most 16 confusion matrix cells per group, from which all metrics are derived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    stddev_pop,
    struct,
    when,
)

from actigrade.functions.columns import columns_except, named, replace_nan_with_null
from actigrade.runtime import broadcast_if_small
from actigrade.study import KEY, LABEL

MODEL_AND_FOLD = ("model", "fold")

_SEEN_CLASSES = "array_sort(array_union(cells.actual, cells.predicted)) AS classes"


def get_score_columns(oof_df: DataFrame) -> list[str]:
    """Return the score column names of an out-of-fold table, one per model."""
    return columns_except(oof_df, KEY, "fold", LABEL)


def unpivot_scores(oof_df: DataFrame) -> DataFrame:
    """Unpivot an out-of-fold table to one `model, pred` row per non-missing score."""
    models = get_score_columns(oof_df)
    long_df = replace_nan_with_null(oof_df).unpivot(
        columns_except(oof_df, *models), list(map(named, models)), "model", "pred"
    )
    return long_df.filter("pred IS NOT NULL")


def pivot_scores(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot a scored table to an out-of-fold table with `id`, `fold`, one score column per model and `sii`."""
    scores = (
        F.max(when(col("model") == model, col("pred"))).alias(model) for model in models
    )
    return (
        scored_df.groupBy(KEY, "fold", LABEL)
        .agg(*scores)
        .select(KEY, "fold", *map(named, models), LABEL)
    )


def count_confusion_cells(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to `actual, predicted, n` per group, plus `squared_error` given raw scores. Supports streaming."""
    aggregations = [count("*").alias("n")]
    if "pred" in scored_df.columns:
        error = col("pred") - col(LABEL)
        aggregations.append(F.sum(error * error).alias("squared_error"))
    cell_keys = (
        col(LABEL).cast("int").alias("actual"),
        col("pred_class").alias("predicted"),
    )
    return scored_df.groupBy(*keys, *cell_keys).agg(*aggregations)


def metrics_from_cells(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n`, `rmse` (if there are raw scores), `accuracy` and `qwk` per group.

    Kappa is 1 minus the ratio of observed to expected squared disagreement. Classes are ranked among those
    observed in either the labels or the predictions; kappa is null if only one class is observed.
    """

    def sum_cells(expr: str) -> str:
        return f"aggregate(cells, 0D, (total, cell) -> total + {expr})"

    actual = "array_position(classes, cell.actual)"
    predicted = "array_position(classes, cell.predicted)"
    observed = sum_cells(f"cell.n * pow({actual} - {predicted}, 2)")
    sum_of_squares = sum_cells(f"cell.n * (pow({actual}, 2) + pow({predicted}, 2))")
    expected = f"{sum_of_squares} - 2 * {sum_cells(f'cell.n * {actual}')} * {sum_cells(f'cell.n * {predicted}')} / n"
    rmse = (
        [f"sqrt({sum_cells('cell.squared_error')} / n) AS rmse"]
        if "squared_error" in cells_df.columns
        else []
    )
    return _collect_confusion_cells(cells_df, keys).selectExpr(
        *keys,
        "n",
        *rmse,
        f"{sum_cells('IF(cell.actual = cell.predicted, cell.n, 0)')} / n AS accuracy",
        f"IF(size(classes) > 1, 1 - try_divide({observed}, {expected}), NULL) AS qwk",
    )


def evaluate(scored_df: DataFrame, keys: Sequence[str] = MODEL_AND_FOLD) -> DataFrame:
    """Compute evaluation metrics for each group of a scored table."""
    return metrics_from_cells(count_confusion_cells(scored_df, keys), keys)


def confusion_matrix(
    scored_df: DataFrame, keys: Sequence[str] = MODEL_AND_FOLD
) -> DataFrame:
    """Return `actual, predicted, n` for every pair of classes observed in each group, including zero counts."""
    count_expr = "coalesce(get(filter(cells, cell -> cell.actual = a AND cell.predicted = p), 0).n, 0)"
    matrix_expr = f"transform(classes, a -> transform(classes, p -> struct(a AS actual, p AS predicted, {count_expr} AS n)))"
    return _collect_confusion_cells(
        count_confusion_cells(scored_df.drop("pred"), keys), keys
    ).selectExpr(*keys, f"inline(flatten({matrix_expr}))")


def _collect_confusion_cells(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cells_array = collect_list(struct(*columns_except(cells_df, *keys))).alias("cells")
    return (
        cells_df.groupBy(*keys)
        .agg(cells_array, F.sum("n").alias("n"))
        .selectExpr("*", _SEEN_CLASSES)
    )


def summarise_folds(fold_metrics_df: DataFrame) -> DataFrame:
    """Compute each metric's mean and population standard deviation per model; null if any fold lacks the metric."""
    aggregations = [
        when(count(metric) == count("*"), agg_func(metric)).alias(f"{metric}_{suffix}")
        for metric in ("rmse", "accuracy", "qwk")
        if metric in fold_metrics_df.columns
        for suffix, agg_func in (("mean", avg), ("std", stddev_pop))
    ]
    return fold_metrics_df.groupBy("model").agg(
        count("*").cast("int").alias("folds"), *aggregations
    )


def compute_residuals(
    scored_df: DataFrame, keys: Sequence[str] = MODEL_AND_FOLD
) -> DataFrame:
    """Return each score, label and residual, with per-group `axis_min, axis_max` spanning scores and labels."""
    axis_limits_df = scored_df.groupBy(*keys).agg(
        F.min(least(LABEL, "pred")).alias("axis_min"),
        F.max(greatest(LABEL, "pred")).alias("axis_max"),
    )
    return scored_df.join(broadcast_if_small(axis_limits_df), list(keys)).select(
        KEY,
        *keys,
        col(LABEL).alias("actual"),
        col("pred").alias("predicted"),
        (col("pred") - col(LABEL)).alias("residual"),
        "axis_min",
        "axis_max",
    )
