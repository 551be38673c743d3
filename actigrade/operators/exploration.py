"""Summarise the relationship between each feature and the label for exploratory charts.

All features are processed together in long format, and every step uses partial aggregation before the
shuffle, so the number of passes doesn't depend on the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    regr_slope,
    row_number,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    var_pop,
    when,
)

from actigrade.functions.columns import (
    named,
    quoted,
    require_columns,
    split_columns_by_type,
    replace_nan_with_null,
)
from actigrade.operators.cleaning import filter_labelled
from actigrade.operators.ranking import with_bucket_index
from actigrade.runtime import broadcast_if_small, small_table
from actigrade.study import LABEL

# Number of equal-width bins, and the cardinality above which a feature is binned for charting.
NUM_BINS = 50
TREND_POINTS = 100


def unpivot_feature_label_pairs(
    df: DataFrame, features: Sequence[str], value_type: str = "double"
) -> DataFrame:
    """Unpivot to `sii, feature, value`, dropping rows with a missing label or value."""
    require_columns(df, [LABEL, *features])
    if not features:
        return small_table(
            df.sparkSession, [], f"{LABEL} double, feature string, value {value_type}"
        )
    cast_exprs = (
        f"CAST({quoted(name)} AS {value_type}) AS {quoted(name)}" for name in features
    )
    wide_df = replace_nan_with_null(filter_labelled(df)).selectExpr(
        f"double({LABEL}) AS {LABEL}", *cast_exprs
    )
    return wide_df.unpivot(
        LABEL, list(map(named, features)), "feature", "value"
    ).filter("value IS NOT NULL")


def mean_label_by_value(pairs_df: DataFrame) -> DataFrame:
    """Return `feature, value, n, sii_mean` for each distinct value or category."""
    return pairs_df.groupBy("feature", "value").agg(
        count("*").alias("n"), avg(LABEL).alias("sii_mean")
    )


def count_distinct_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's exact cardinality and chart type as `feature, n, distinct_values, chart`."""
    numeric_features, text_features = split_columns_by_type(df, features)
    value_count_dfs = (
        mean_label_by_value(unpivot_feature_label_pairs(df, names, value_type)).select(
            "feature", "n"
        )
        for names, value_type in (
            (numeric_features, "double"),
            (text_features, "string"),
        )
    )
    all_features_df = small_table(
        df.sparkSession, [(name, 0) for name in features], "feature string, n bigint"
    )
    counts_df = (
        reduce(DataFrame.union, value_count_dfs, all_features_df)
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), count_if(col("n") > 0).alias("distinct_values"))
    )
    chart_type = (
        when(col("n") == 0, "none")
        .when(col("feature").isin(text_features), "category")
        .when(col("distinct_values") > NUM_BINS, "bins")
        .otherwise("values")
    )
    return counts_df.withColumn("chart", chart_type)


def compute_value_ranges(pairs_df: DataFrame) -> DataFrame:
    """Return `feature, low, high, binned` for each numeric feature.

    A theta sketch is exact up to its capacity, which here is several times `NUM_BINS`. `binned` is therefore
    exact without shuffling the distinct values.
    """
    distinct_count = theta_sketch_estimate(
        theta_sketch_agg("value", NUM_BINS.bit_length() + 2)
    )
    return pairs_df.groupBy("feature").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        (distinct_count > NUM_BINS).alias("binned"),
    )


def mean_label_by_bucket(pairs_df: DataFrame) -> DataFrame:
    """Return `feature, bucket, binned, n, feature_mean, sii_mean` per right-closed bin or low-cardinality value.

    `bucket` is the zero-based bin index or, for unbinned features, the value's zero-based rank in ascending order.
    """
    value = col("value")
    low = col("low")
    is_binned = col("binned")

    def is_edge_below_value(edge_index: Column) -> Column:
        return low + edge_index * ((col("high") - low) / NUM_BINS) < value

    joined_df = pairs_df.join(
        broadcast_if_small(compute_value_ranges(pairs_df)), "feature"
    )
    buckets_df = (
        with_bucket_index(joined_df, "bin_no", NUM_BINS - 1, is_edge_below_value)
        .groupBy(
            "feature",
            "binned",
            when(is_binned, col("bin_no")).otherwise(value).alias("bin_or_value"),
        )
        .agg(
            count("*").alias("n"),
            avg(value).alias("value_mean"),
            avg(LABEL).alias("sii_mean"),
        )
    )
    value_rank = (
        row_number().over(
            Window.partitionBy("feature", "binned").orderBy("bin_or_value")
        )
        - 1
    )
    return buckets_df.select(
        "feature",
        when(is_binned, col("bin_or_value"))
        .otherwise(value_rank)
        .cast("int")
        .alias("bucket"),
        "binned",
        "n",
        when(is_binned, col("value_mean"))
        .otherwise(col("bin_or_value"))
        .alias("feature_mean"),
        "sii_mean",
    )


def fit_trend_lines(pairs_df: DataFrame) -> DataFrame:
    """Regress the label on each feature by least squares, returning `feature, n, low, high, slope, intercept, r2`.

    `r2` is 1 for a constant label (null for a single row); otherwise it is 0 for a constant feature.
    """
    is_constant_feature = F.min("value") == F.max("value")
    is_constant_label = F.min(LABEL) == F.max(LABEL)
    slope = when(is_constant_feature | is_constant_label, 0.0).otherwise(
        regr_slope(LABEL, "value")
    )
    r_squared = try_divide(slope * slope * var_pop("value"), var_pop(LABEL))
    return pairs_df.groupBy("feature").agg(
        count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        slope.alias("slope"),
        (avg(LABEL) - slope * avg("value")).alias("intercept"),
        when(~is_constant_label, r_squared).when(count("*") > 1, 1.0).alias("r2"),
    )


def generate_trend_points(
    trend_lines_df: DataFrame, num_points: int = TREND_POINTS
) -> DataFrame:
    """Generate evenly spaced `x, y` points along each trend line, from the feature's minimum to its maximum."""
    x = col("low") + col("point_no") * (col("high") - col("low")) / (num_points - 1)
    return trend_lines_df.withColumn(
        "point_no", explode(sequence(lit(0), lit(num_points - 1)))
    ).select(
        "feature",
        "point_no",
        x.alias("x"),
        (col("intercept") + col("slope") * x).alias("y"),
        "n",
        "slope",
        "intercept",
        "r2",
    )
