"""Queries on the sensor time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actigrade.functions.columns import columns_except, replace_nan_with_null
from actigrade.operators import missingness, samples, sketches
from actigrade.operators import sensor_features as features
from actigrade.plans.features import extract_features
from actigrade.plans.series import write_timelines
from actigrade.queries.inputs import ROOTS, labels, table, table_path
from actigrade.runtime import run_folder
from actigrade.sources.series_folders import stack_roots
from actigrade.study import KEY

DEFAULT_SUBJECT_LIMIT = 10


def _load_series(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    return table(spark, data_dir, f"series_{root}")


def sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 14 circadian and behavioural features per training subject and also write them to CSV."""
    return extract_features(
        spark, table_path(data_dir, "series_train"), run_folder(spark, "features")
    ).table


def sensor_features_both_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 14 features per root and subject. Each root uses its own time column and may lack `weekday`."""
    combined_df = stack_roots(
        {
            root: samples.with_clock_hour(_load_series(spark, data_dir, root))
            for root in ROOTS
        }
    )
    return features.extract_sensor_features(combined_df, keys=("root", KEY))


def circadian_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eight circadian rhythm, sleep and activity features per subject; none require light data."""
    return features.extract_sensor_features(
        _load_series(spark, data_dir), features.CIRCADIAN_FEATURES
    )


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six screen-behaviour features using light and activity thresholds."""
    return features.extract_sensor_features(
        _load_series(spark, data_dir), features.BEHAVIOUR_FEATURES
    )


def rest_activity_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ENMO over the least active 5 hours (L5) and most active 10 (M10), and their relative amplitude."""
    return features.extract_sensor_features(
        _load_series(spark, data_dir), features.RHYTHM_FEATURES
    )


def night_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure restlessness between 22:00 and 06:00 as arm angle standard deviation and mean ENMO."""
    summary_df = features.summarise(_load_series(spark, data_dir))
    return summary_df.select(
        KEY,
        "night_rows",
        *features.build_feature_columns(["night_anglez_std", "night_enmo_mean"]),
    )


def activity_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ENMO skewness and excess kurtosis; null if ENMO is constant or has missing values during wear time."""
    summary_df = features.summarise(_load_series(spark, data_dir))
    return summary_df.select(
        KEY,
        "worn_rows",
        *features.build_feature_columns(["enmo_skewness", "enmo_kurtosis"]),
    )


def weekend_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ENMO on weekdays and weekends, and the difference (weekend minus weekday)."""
    feature_names = ("weekday_mean", "weekend_mean", "weekend_activity_diff")
    return features.extract_sensor_features(
        _load_series(spark, data_dir), feature_names
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's sample count and mean ENMO for all 24 hours of the day."""
    return features.compute_hourly_profile(_load_series(spark, data_dir))


def hourly_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hourly activity profile for each label class."""
    return features.compute_profile_by_label(
        _load_series(spark, data_dir), labels(spark, data_dir)
    )


def tag_sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each sample with its hour, day type, wear status, and time, light and activity range flags."""
    series_df = _load_series(spark, data_dir)
    tagged_df = samples.tag_samples(series_df)
    return tagged_df.select(KEY, "step", *columns_except(tagged_df, *series_df.columns))


def sensor_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous timeline of all samples, in fractional days, and store it for per-subject reads."""
    return write_timelines(
        spark, table_path(data_dir, "series_train"), run_folder(spark, "timelines")
    ).table


def limit_subjects(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_SUBJECT_LIMIT
) -> DataFrame:
    """Return all samples of the first `limit` subjects for a trial run; 0 disables the limit."""
    return replace_nan_with_null(
        samples.filter_first_subjects(_load_series(spark, data_dir), limit)
    )


def series_table_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column across both roots, separately counting rows whose root lacks the column."""
    return missingness.stacked_missingness(
        [_load_series(spark, data_dir, root) for root in ROOTS]
    )


def approx_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and approximate quartiles per subject and signal."""
    return sketches.summarise_signals(_load_series(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the series."""
    return sketches.estimate_distinct_counts(_load_series(spark, data_dir))
