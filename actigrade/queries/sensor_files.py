"""Queries on the raw sensor CSV files, stored one file per row in the `series_files` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from actigrade.operators.missingness import file_missingness
from actigrade.plans.features import extract_delivery_features
from actigrade.plans.series import (
    audit_delivery,
    import_delivery,
    write_delivery_timelines,
)
from actigrade.queries.inputs import ROOTS, table
from actigrade.runtime import run_folder
from actigrade.sources.series_csv import SeriesFiles


def _load_series_files(
    spark: SparkSession, data_dir: str, roots: Sequence[str] = ROOTS
) -> SeriesFiles:
    return SeriesFiles.from_texts(table(spark, data_dir, "series_files"), roots)


def scan_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load samples from all readable files into one typed table and list skipped files in a CSV report."""
    return import_delivery(
        _load_series_files(spark, data_dir), run_folder(spark, "samples")
    ).table


def series_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the read status, row count and missing columns of each input file."""
    return audit_delivery(_load_series_files(spark, data_dir))


def series_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per CSV column across all readable files."""
    return file_missingness(_load_series_files(spark, data_dir))


def sensor_features_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 14 sensor features from each usable file in the training root."""
    return extract_delivery_features(
        _load_series_files(spark, data_dir, ["train"]), run_folder(spark, "features")
    ).table


def sensor_timeline_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous timeline, in fractional days, for each file with all five signals and a date column."""
    return write_delivery_timelines(
        _load_series_files(spark, data_dir), run_folder(spark, "timelines")
    ).table
