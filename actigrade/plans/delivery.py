"""Batch job that converts a raw delivery to CSV and extracts sensor features, tolerating corrupt files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count, expr, lit, when

from actigrade.operators.samples import with_clock_hour
from actigrade.operators.sensor_features import extract_sensor_features
from actigrade.plans.result import JobResult, finalise_job, tally, write_tables
from actigrade.runtime import concurrently, materialize
from actigrade.sources.conversion import write_csv_root
from actigrade.sources.series_csv import SeriesFiles, resolve_clock_hour
from actigrade.sources.series_folders import has_subject_folders, subject_folders
from actigrade.sources.series_parquet import ParquetRoot
from actigrade.study import KEY, SAMPLE_TYPES


def process_delivery(spark: SparkSession, root: str, output_folder: str) -> JobResult:
    """Ingest the Parquet and CSV recordings under `root`, extract their features, and audit every subject folder.

    Schemas may differ between files, CSV may be quoted, and corrupt files are skipped. The job writes `converted`
    (the Parquet recordings as CSV), `features`, `skipped_files` with their reasons, and `subjects`, with the number
    of `samples` read and a `status`: 'ok', 'damaged' if no file is readable, 'partial' if only some are, or 'empty'
    for a folder without recordings. The result joins `subjects` with the features. The input is never modified.
    """
    if not has_subject_folders(spark, root):
        raise FileNotFoundError(f"No subject folders under {root}")
    parquet_source, csv_source = concurrently(
        spark,
        lambda: write_csv_root(
            ParquetRoot.open(spark, root), f"{output_folder}/converted"
        ),
        lambda: SeriesFiles.from_folders(spark, [root], either_spelling=True),
    )
    features_df, subjects_df = concurrently(
        spark,
        lambda: materialize(
            extract_sensor_features(_union_samples(parquet_source, csv_source))
        ),
        lambda: materialize(
            _audit_subject_folders(
                subject_folders(spark, parquet_source.path), parquet_source, csv_source
            )
        ),
    )
    skipped_csv_df = csv_source.files.filter("status != 'ok'").select(
        "file_path", KEY, col("status").alias("reason")
    )
    skipped_df = parquet_source.skipped().unionByName(
        skipped_csv_df, allowMissingColumns=True
    )
    write_tables(
        output_folder,
        {"features": features_df, "subjects": subjects_df, "skipped_files": skipped_df},
    )
    report = {
        "subjects": tally(subjects_df, "status"),
        "skipped_files": tally(skipped_df, "reason"),
    }
    return finalise_job(
        subjects_df.join(features_df, KEY, "left"), output_folder, report
    )


def _union_samples(parquet_source: ParquetRoot, csv_source: SeriesFiles) -> DataFrame:
    """Union the CSV and Parquet samples. A signal that is absent from a file is null in all of its samples."""
    csv_df = csv_source.samples(dict.fromkeys(SAMPLE_TYPES, "double")).withColumn(
        "hour", resolve_clock_hour()
    )
    parquet_df = parquet_source.samples()
    if "time_of_day" in parquet_df.columns:
        parquet_df = with_clock_hour(parquet_df)
    signals = (
        col(name) if name in parquet_df.columns else lit(None) for name in SAMPLE_TYPES
    )
    parquet_df = parquet_df.select(
        KEY, *(signal.try_cast("double") for signal in signals)
    )
    return csv_df.select(KEY, *SAMPLE_TYPES).union(parquet_df)


def _audit_subject_folders(
    folders: DataFrame, parquet_source: ParquetRoot, csv_source: SeriesFiles
) -> DataFrame:
    """Return `id, status, samples` for each subject folder."""
    entries_df = (
        parquet_source.catalogue.selectExpr(KEY, "reason IS NULL AS readable", "rows")
        .union(csv_source.files.selectExpr(KEY, "status = 'ok'", "data_rows"))
        .union(folders.selectExpr(KEY, "NULL", "NULL"))
    )
    status = (
        when(count("readable") == 0, "empty")
        .when(bool_and("readable"), "ok")
        .when(bool_or("readable"), "partial")
        .otherwise("damaged")
    )
    return entries_df.groupBy(KEY).agg(
        status.alias("status"), expr("sum(rows) FILTER (WHERE readable) AS samples")
    )
