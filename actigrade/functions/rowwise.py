"""Statistics across a few columns of one row, such as the scores of several folds. Nulls are skipped.

They are spelled out as plain arithmetic, which stays in generated code and adds up in a fixed order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, sqrt, try_divide, when


def row_sum(values: Iterable[Column]) -> Column:
    """The sum of the present values, 0 without any."""
    zero = lit(0.0)
    return reduce(add, (coalesce(value, zero) for value in values))


def row_count(values: Sequence[Column]) -> Column:
    """The number of present values."""
    return reduce(add, (value.isNotNull().cast("int") for value in values))


def row_mean(values: Sequence[Column]) -> Column:
    """The mean of the present values, null without any."""
    return try_divide(row_sum(values), row_count(values))


def row_std(values: Sequence[Column], mean: Column, sample: bool = False) -> Column:
    """The population or sample standard deviation around the values' `mean`; null if undefined."""
    freedom = row_count(values) - int(sample)
    deviations = (value - mean for value in values)
    return when(
        freedom > 0, sqrt(row_sum(step * step for step in deviations) / freedom)
    )


def row_min(values: Sequence[Column]) -> Column:
    """The least present value."""
    return least(*values) if len(values) > 1 else values[0]


def row_max(values: Sequence[Column]) -> Column:
    """The greatest present value."""
    return greatest(*values) if len(values) > 1 else values[0]


def row_weighted_mean(values: Sequence[Column], weights: Sequence[float]) -> Column:
    """The weighted mean of the present values, or their plain mean if their weights add up to 0."""
    pairs = [
        (value, weight)
        for value, weight in zip(values, weights, strict=True)
        if weight > 0
    ]
    if not pairs:
        return row_mean(values)
    total_weight = row_sum(when(value.isNotNull(), weight) for value, weight in pairs)
    weighted = try_divide(
        row_sum(value * weight for value, weight in pairs), total_weight
    )
    return (
        weighted if len(pairs) == len(values) else coalesce(weighted, row_mean(values))
    )
