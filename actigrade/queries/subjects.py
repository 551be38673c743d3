"""Queries that profile, clean and enrich the subject tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, lit, map_from_arrays

from actigrade.functions.columns import columns_except
from actigrade.operators import cleaning, merging, missingness
from actigrade.operators.folds import with_stratified_folds
from actigrade.operators.ranking import with_rank
from actigrade.operators.sensor_features import SENSOR_FEATURES, extract_sensor_features
from actigrade.plans import features as feature_jobs
from actigrade.plans import subjects as subject_jobs
from actigrade.queries.inputs import labels, load_prepared_table, table, table_path
from actigrade.runtime import run_folder
from actigrade.sources.tables import ROW_NO, read_csv, write_csv
from actigrade.study import KEY, LABEL, SEED


def _table_and_dictionary_paths(
    data_dir: str, table_name: str = "subjects_train"
) -> tuple[str, str]:
    return table_path(data_dir, table_name), table_path(data_dir, "data_dictionary")


def subject_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missingness for labelled subjects: per column, for the 50 least complete, and as summary statistics."""
    return subject_jobs.report_missing_subjects(
        spark, table_path(data_dir, "subjects_train")
    )


def row_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values for each training subject."""
    missingness_df = missingness.with_row_missingness(
        table(spark, data_dir, "subjects_train")
    )
    return missingness_df.select(KEY, "missing_cells", "missing_pct")


def prune_train_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep labelled subjects and drop the season, assessment and body-composition columns, without imputing."""
    subjects_path = table_path(data_dir, "subjects_train")
    return subject_jobs.prune_subjects(
        spark, subjects_path, run_folder(spark, "pruned")
    ).table


def prepare_train_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the training table and impute missing values according to the data dictionary."""
    return subject_jobs.prepare_subjects(
        spark, *_table_and_dictionary_paths(data_dir), run_folder(spark, "train")
    ).table


def prepare_test_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the test table as model input, imputing with its own column means."""
    input_paths = _table_and_dictionary_paths(data_dir, "subjects_test")
    return subject_jobs.prepare_subjects(
        spark, *input_paths, run_folder(spark, "test")
    ).table


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaning action applied to each training column and the reason for it."""
    return subject_jobs.audit_preparation(spark, *_table_and_dictionary_paths(data_dir))


def align_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the test table to exactly the training feature columns, in the same order."""
    train_features = cleaning.STUDY_DROP_RULES.features(
        table(spark, data_dir, "subjects_train")
    )
    return cleaning.align_features(
        table(spark, data_dir, "subjects_test"), train_features
    )


def impute_test_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save fill values on the training table, then load them to impute the test table."""
    fill_values_path = f"{run_folder(spark, 'fill-values')}/fill_values.json"
    subject_jobs.fit_fill_values(
        spark, *_table_and_dictionary_paths(data_dir), fill_values_path
    )
    return subject_jobs.apply_fill_values(
        spark, table_path(data_dir, "subjects_test"), fill_values_path
    )


def subjects_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table to CSV with a header and read it back; only missing-value markers become null."""
    subjects_df = table(spark, data_dir, "subjects_train")
    output_dir = run_folder(spark, "subjects")
    write_csv(subjects_df, output_dir)
    return read_csv(spark, output_dir, subjects_df.schema)


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each labelled subject to a fold using a shuffled split stratified by label."""
    return with_stratified_folds(labels(spark, data_dir), seed).select(
        KEY, col(LABEL).cast("int"), "fold"
    )


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the external features by id, returning each id's first row and original row count."""
    return merging.first_per_key(table(spark, data_dir, "extra_features"))


def sensor_feature_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensor features by descending missing count, to help choose a missingness threshold for cleaning."""
    missingness_df = missingness.column_missingness(
        extract_sensor_features(table(spark, data_dir, "series_train")), SENSOR_FEATURES
    )
    return with_rank(missingness_df, [desc("missing_count"), "column_name"])


def clean_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sparse external features, mean-impute the rest and return the result in long format."""
    features_path = table_path(data_dir, "extra_features")
    cleaned_df = feature_jobs.clean_features(
        spark, features_path, run_folder(spark, "features-cleaned")
    ).table
    feature_columns = columns_except(cleaned_df, ROW_NO, KEY)
    feature_map = map_from_arrays(
        lit(feature_columns).cast("array<string>"),
        array(*feature_columns).cast("array<double>"),
    )
    return cleaned_df.select(
        ROW_NO, KEY, explode(feature_map).alias("feature", "feature_value")
    )


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the external features onto the prepared training table, keeping one row per subject."""
    features_path = table_path(data_dir, "extra_features")
    return feature_jobs.merge_features(
        spark,
        load_prepared_table(spark, data_dir),
        features_path,
        run_folder(spark, "merged"),
    ).table


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the external feature join for unmatched subjects, missing values and duplicate ids."""
    return merging.audit_merge(
        labels(spark, data_dir), table(spark, data_dir, "extra_features")
    )


def enrich_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned sensor features onto the prepared training table. Dropped features become null columns."""
    series_path = table_path(data_dir, "series_train")
    output_dir = run_folder(spark, "enriched")
    result = feature_jobs.enrich_subjects(
        spark, series_path, *_table_and_dictionary_paths(data_dir), output_dir
    )
    null_columns = {
        name: lit(None).cast("double") for name in result.report["columns_dropped"]
    }
    subject_columns = columns_except(result.table, *SENSOR_FEATURES)
    return result.table.withColumns(null_columns).select(
        *subject_columns, *SENSOR_FEATURES
    )
