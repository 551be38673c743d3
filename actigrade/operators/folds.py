"""Assign stratified folds and compute class weights for each training split."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sqrt, struct, when, xxhash64

from actigrade.operators.ranking import with_global_row_number
from actigrade.study import CLASSES, FOLDS, KEY, LABEL, SEED


class ClassWeighting(Enum):
    """Exponent applied to the balanced class weight `rows / (classes * class rows)`."""

    NONE = 0.0
    SOFT = 0.5
    BALANCED = 1.0


def shuffle_key(*salts: int | Column) -> Column:
    """Return a pseudo-random hash per subject. Unlike `rand`, it is deterministic across retries and row orders."""
    return xxhash64(KEY, *map(lit, salts))


def with_stratified_folds(
    subjects_df: DataFrame, seed: int = SEED, num_folds: int = len(FOLDS)
) -> DataFrame:
    """Add `fold`, assigned round-robin to subjects sorted by class and pseudo-randomly within each class.

    Fold sizes differ by at most one, within each class and overall. The result depends only on the keys,
    the labels and the seed.
    """
    numbered_df, _ = with_global_row_number(
        subjects_df, [LABEL, shuffle_key(seed), KEY], "fold"
    )
    return numbered_df.withColumn("fold", (col("fold") % num_folds + 1).cast("int"))


def explode_training_splits(subjects_df: DataFrame) -> DataFrame:
    """Explode each row into one row per `held_out_fold`, excluding its own fold."""
    return subjects_df.withColumn("held_out_fold", explode(lit(list(FOLDS)))).filter(
        "held_out_fold != fold"
    )


@dataclass(frozen=True)
class ClassCounts:
    """Row counts per fold and class."""

    cells: Mapping[tuple[int, int], int]

    @classmethod
    def of(cls, subjects_df: DataFrame) -> ClassCounts:
        """Count rows by `fold` and `sii`, raising ValueError for folds or labels not defined by the study."""
        is_valid = col("fold").isin(*FOLDS) & col(LABEL).isin(*CLASSES)
        group_key = when(is_valid, struct("fold", col(LABEL).try_cast("int")))
        counts = dict(subjects_df.groupBy(group_key).count().collect())
        if None in counts:
            raise ValueError(
                f"{counts[None]} rows have a label outside {CLASSES} or a fold outside {FOLDS}"
            )
        return cls({tuple(group_key): count for group_key, count in counts.items()})

    def training_side(self, held_out_fold: int | None) -> list[int]:
        """Return row counts per class excluding `held_out_fold`, or across all folds if it is None."""
        return [
            sum(
                self.cells.get((fold, label), 0)
                for fold in FOLDS
                if fold != held_out_fold
            )
            for label in CLASSES
        ]

    def rows(self, held_out_fold: int | None = None) -> int:
        """Return the row count of a training split."""
        return sum(self.training_side(held_out_fold))

    def weights(
        self, held_out_fold: int | None, weighting: ClassWeighting
    ) -> list[float]:
        """Return the sample weight of each class in a training split; 0 for classes with no rows."""
        class_counts = self.training_side(held_out_fold)
        num_classes = sum(count > 0 for count in class_counts)
        return [
            (
                (sum(class_counts) / (num_classes * count)) ** weighting.value
                if count
                else 0.0
            )
            for count in class_counts
        ]


def compute_training_weights(subjects_df: DataFrame) -> DataFrame:
    """Return `held_out_fold, id, sii, balanced_weight, soft_weight` for each fold's training split."""
    counts = ClassCounts.of(subjects_df)
    weights_by_fold_and_class = lit(
        [counts.weights(fold, ClassWeighting.BALANCED) for fold in FOLDS]
    )
    label = col(LABEL).cast("int")
    balanced_weight = weights_by_fold_and_class[col("held_out_fold") - 1][label]
    return explode_training_splits(subjects_df).select(
        "held_out_fold",
        KEY,
        label,
        balanced_weight.alias("balanced_weight"),
        sqrt(balanced_weight).alias("soft_weight"),
    )
