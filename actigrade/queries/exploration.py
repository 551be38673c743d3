"""Exploratory queries for feature-label relationships and train/test feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actigrade.functions.columns import split_columns_by_type
from actigrade.operators import exploration
from actigrade.operators.cleaning import STUDY_DROP_RULES, filter_labelled
from actigrade.operators.drift import compute_feature_drift
from actigrade.operators.sensor_features import (
    BEHAVIOUR_FEATURES,
    extract_sensor_features,
)
from actigrade.plans.features import fit_cleaning
from actigrade.plans.reports import report_feature_target
from actigrade.queries.inputs import labels, table
from actigrade.runtime import materialize, run_folder
from actigrade.study import KEY


def _load_numeric_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    subjects = table(spark, data_dir, "subjects_train")
    numeric_columns, _ = split_columns_by_type(
        subjects, STUDY_DROP_RULES.features(subjects)
    )
    return exploration.unpivot_feature_label_pairs(subjects, numeric_columns)


def feature_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's exact distinct count among labelled subjects and a suggested chart type."""
    subjects = table(spark, data_dir, "subjects_train")
    return exploration.count_distinct_values(
        subjects, STUDY_DROP_RULES.features(subjects)
    )


def target_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean label in 50 equal-width bins of every continuous subject feature."""
    bins = exploration.mean_label_by_bucket(
        _load_numeric_pairs(spark, data_dir)
    ).filter("binned")
    return bins.selectExpr(
        "feature", "bucket AS bin_no", "n", "feature_mean", "sii_mean"
    )


def target_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean label for each value of every discrete numeric subject feature."""
    values = exploration.mean_label_by_bucket(
        _load_numeric_pairs(spark, data_dir)
    ).filter("NOT binned")
    return values.selectExpr(
        "feature", "feature_mean AS feature_value", "n", "sii_mean"
    )


def target_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean label for each value of every categorical feature, grouping by exact string match."""
    subjects = table(spark, data_dir, "subjects_train")
    _, categorical_columns = split_columns_by_type(
        subjects, STUDY_DROP_RULES.features(subjects)
    )
    categories = exploration.mean_label_by_value(
        exploration.unpivot_feature_label_pairs(subjects, categorical_columns, "string")
    )
    return categories.withColumnRenamed("value", "category")


def feature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line of the label on each numeric subject feature and return 100 points per line."""
    return exploration.generate_trend_points(
        exploration.fit_trend_lines(_load_numeric_pairs(spark, data_dir))
    )


def feature_target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean label per bin or value, and the trend line, for each cleaned behavioural sensor feature."""
    features = materialize(
        extract_sensor_features(
            table(spark, data_dir, "series_train"), BEHAVIOUR_FEATURES
        )
    )
    subjects = materialize(
        fit_cleaning(features).apply(features).join(labels(spark, data_dir), KEY)
    )
    return report_feature_target(
        spark, subjects, run_folder(spark, "feature-target")
    ).table


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift between the labelled training subjects and the test subjects, before imputation."""
    train_df = filter_labelled(table(spark, data_dir, "subjects_train"))
    return compute_feature_drift(
        train_df,
        table(spark, data_dir, "subjects_test"),
        STUDY_DROP_RULES.features(train_df),
    )
