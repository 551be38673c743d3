"""Convert raw scores and class probabilities to ordinal classes, and measure prediction confidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    get,
    lit,
    rint,
    when,
)

from actigrade.study import CLASSES, DEFAULT_THRESHOLDS

Thresholds = Sequence[float | Column]

# Averaged probabilities within this tolerance are ties: they differ only due to floating-point summation order.
TIE_TOLERANCE = 1e-13


def class_by_cuts(score: Column, cuts: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the index of the first threshold strictly above the score, else the top class. `cuts` may be unsorted."""
    cases = [when(score < threshold, index) for index, threshold in enumerate(cuts)]
    return coalesce(*cases, when(score.isNotNull(), len(cuts)))


def threshold_margin(score: Column, cuts: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the distance from the score to the nearest threshold."""
    return array_min(array(*(F.abs(score - threshold) for threshold in cuts)))


def nearest_integer(score: Column) -> Column:
    """Round the score half to even. The result may fall outside the class range."""
    return rint(score).try_cast("int")


def class_by_rounding(score: Column) -> Column:
    """Round the score half to even and clip it to the class range."""
    lowest, highest = CLASSES[0], CLASSES[-1]
    return (
        when(score < lowest, lowest)
        .when(score > highest, highest)
        .otherwise(nearest_integer(score))
    )


def rounding_confidence(score: Column) -> Column:
    """Return a confidence of 1 for an integer score, decreasing linearly to 0 halfway between integers."""
    return 1 - 2 * F.abs(score - rint(score))


def class_by_rank(
    rank: Column, num_rows: int, num_classes: int = len(CLASSES)
) -> Column:
    """Return the right-closed quantile bucket for a zero-based rank among `num_rows` rows."""
    boundaries = [(num_rows - 1) * i // num_classes for i in range(1, num_classes)]
    return count_limits_below(rank, boundaries)


def count_limits_below(value: Column, thresholds: Sequence[float]) -> Column:
    """Count the thresholds strictly below the value. Intended for short threshold lists."""
    return sum(((value > threshold).cast("int") for threshold in thresholds), lit(0))


def most_probable_class(probabilities: Column) -> Column:
    """Return the argmax of a probability array, breaking ties in favor of the lowest class."""
    tie_threshold = array_max(probabilities) - TIE_TOLERANCE
    return coalesce(
        *(when(get(probabilities, index) >= tie_threshold, index) for index in CLASSES)
    )
