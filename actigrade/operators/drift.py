"""Measure per-feature distribution drift between the training data and the data to be scored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from actigrade.functions.columns import named, nan_to_null, split_columns_by_type
from actigrade.runtime import materialize, small_table

SPLITS = ("train", "test")
ZERO_TOLERANCE = 1e-9


def compute_feature_drift(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return `in_test`, each split's non-null count, missing percentage and mean, and `distance` per feature.

    The distance is exact and lies between 0 and 1: the Kolmogorov-Smirnov statistic for numeric features and the total
    variation distance for text. It is null if either split has no values. Feature types come from the training schema.
    A column absent from the test split is treated as entirely null.

    Each table is scanned once and aggregated to a count per distinct value, so frequent values cause no data skew.
    """
    numeric_features, _ = split_columns_by_type(train_df, features)
    long_df = _unpivot_features(train_df, "train", features, numeric_features).union(
        _unpivot_features(test_df, "test", features, numeric_features)
    )
    split_counts = (count_if(col("side") == split).alias(split) for split in SPLITS)
    counts_df = materialize(
        long_df.groupBy("feature", "number", "text").agg(*split_counts)
    )
    has_value = col("number").isNotNull() | col("text").isNotNull()

    def build_split_stats(split: str) -> list[Column]:
        num_rows = F.sum(split)
        num_values = F.sum(when(has_value, col(split)).otherwise(0))
        missing_pct = try_divide(100 * (num_rows - num_values), num_rows)
        mean = try_divide(expr(f"sum(number * {split})"), num_values)
        return [
            num_values.alias(f"{split}_n"),
            missing_pct.alias(f"{split}_missing_pct"),
            _snap_to_zero(mean).alias(f"{split}_mean"),
        ]

    interleaved_stats = (
        stat for pair in zip(*map(build_split_stats, SPLITS)) for stat in pair
    )
    profile_df = materialize(counts_df.groupBy("feature").agg(*interleaved_stats))
    comparable_df = counts_df.filter(has_value).join(
        broadcast(profile_df.filter("train_n > 0 AND test_n > 0")), "feature"
    )
    distances_df = _compute_distances(
        comparable_df.selectExpr(
            "feature", "number", "text", "train / train_n - test / test_n AS gap"
        )
    )
    feature_rows = [(name, name in test_df.columns) for name in features]
    report_df = small_table(
        train_df.sparkSession, feature_rows, "feature string, in_test boolean"
    )
    return (
        report_df.join(profile_df, "feature", "left")
        .join(distances_df, "feature", "left")
        .fillna(0, ["train_n", "test_n"])
    )


def _unpivot_features(
    df: DataFrame, split: str, features: Sequence[str], numeric_features: Sequence[str]
) -> DataFrame:
    def build_feature_struct(name: str) -> Column:
        value = named(name) if name in df.columns else lit(None)
        number, text = (
            (value, lit(None)) if name in numeric_features else (lit(None), value)
        )
        number = nan_to_null(number.try_cast("double"))
        return struct(
            lit(name).alias("feature"),
            number.alias("number"),
            text.cast("string").alias("text"),
        )

    return df.select(
        lit(split).alias("side"), inline(array(*map(build_feature_struct, features)))
    )


def _compute_distances(frequency_diffs_df: DataFrame) -> DataFrame:
    """Compute `feature, distance` from `gap`, the train-test difference in each value's relative frequency.

    Cumulative sums are computed in parallel within range partitions. Each partition is then reduced to its total and
    its minimum and maximum cumulative sum, so no single task has to process all of a feature's values.
    """
    partitioned_df = frequency_diffs_df.repartitionByRange(
        "feature", "number", "text"
    ).withColumn("range_no", spark_partition_id())
    cumulative_window = (
        Window.partitionBy("feature", "range_no")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_stats_df = (
        partitioned_df.withColumn("running", F.sum("gap").over(cumulative_window))
        .groupBy("feature", "range_no")
        .agg(
            F.sum("gap").alias("total"),
            F.min("running").alias("lowest"),
            F.max("running").alias("highest"),
            expr("sum(abs(gap) / 2) FILTER (WHERE text IS NOT NULL)").alias(
                "variation"
            ),
        )
    )
    partition_offset = F.sum("total").over(
        Window.partitionBy("feature").orderBy("range_no")
    ) - col("total")
    max_cdf_diff = greatest(
        F.abs(partition_offset + col("lowest")),
        F.abs(partition_offset + col("highest")),
    )
    distance = _snap_to_zero(coalesce(F.sum("variation"), F.max("widest")))
    return (
        partition_stats_df.withColumn("widest", max_cdf_diff)
        .groupBy("feature")
        .agg(distance.alias("distance"))
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
