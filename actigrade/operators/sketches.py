"""Approximate statistics for a sensor series, using sketches whose size is independent of the data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    stddev_samp,
    struct,
)

from actigrade.functions.columns import quoted, replace_nan_with_null
from actigrade.functions.sensor import is_worn
from actigrade.study import KEY

SIGNALS = ("enmo", "anglez", "light")
SKETCH_BUCKETS = 1024


def summarise_signals(
    samples: DataFrame, signals: Sequence[str] = SIGNALS, relative_error: float = 0.004
) -> DataFrame:
    """Summarise worn samples per subject and signal: exact count, mean, stddev, min and max, and approximate quartiles."""
    signal_stats = [
        struct(
            lit(signal).alias("signal_name"),
            count(signal).alias("n"),
            avg(signal).alias("value_mean"),
            stddev_samp(signal).alias("value_std"),
            F.min(signal).alias("value_min"),
            percentile_approx(
                signal, [0.25, 0.5, 0.75], round(1 / relative_error)
            ).alias("quartiles"),
            F.max(signal).alias("value_max"),
        )
        for signal in signals
    ]
    worn_df = replace_nan_with_null(samples.filter(is_worn(col("non_wear_flag"))))
    per_subject_df = worn_df.groupBy(KEY).agg(array(*signal_stats).alias("signals"))
    return (
        per_subject_df.select(KEY, inline("signals"))
        .filter("n > 0")
        .selectExpr(
            KEY,
            "signal_name",
            "n",
            "value_mean",
            "IF(value_min = value_max AND n > 1, 0, value_std) AS value_std",
            "value_min",
            "quartiles[0] AS q25",
            "quartiles[1] AS q50",
            "quartiles[2] AS q75",
            "value_max",
        )
    )


def estimate_distinct_counts(df: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Return each column's exact non-missing count `n` and a HyperLogLog estimate of its distinct count.

    The standard error is about `2 ** (-precision_bits / 2)`, 0.6% by default. The per-task sketches are merged
    in two stages, so that no single task has to read them all.
    """
    sketch_exprs, estimate_exprs = [], []
    for index, name in enumerate(df.columns):
        quoted_name = quoted(name)
        sketch_exprs += [
            expr(f"count({quoted_name}) AS n{index}"),
            expr(
                f"hll_sketch_agg(nvl2({quoted_name}, xxhash64({quoted_name}), NULL), {precision_bits}) AS sketch{index}"
            ),
        ]
        estimate_exprs.append(
            struct(
                lit(name).alias("column_name"),
                expr(f"coalesce(sum(n{index}), 0) AS n"),
                expr(
                    f"hll_sketch_estimate(hll_union_agg(sketch{index})) AS distinct_estimate"
                ),
            )
        )
    buckets = (
        replace_nan_with_null(df)
        .withColumn("_bundle", spark_partition_id() % SKETCH_BUCKETS)
        .groupBy("_bundle")
    )
    return (
        buckets.agg(*sketch_exprs)
        .agg(array(*estimate_exprs).alias("columns"))
        .select(inline("columns"))
    )
