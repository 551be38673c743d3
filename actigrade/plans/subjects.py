"""Jobs that profile and clean the subject tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from actigrade.functions.columns import (
    MissingColumnsError,
    columns_except,
    require_columns,
    replace_nan_with_null,
)
from actigrade.operators.cleaning import (
    STUDY_DROP_RULES,
    SubjectPreprocessor,
    align_features,
    fill_missing,
    has_label,
    filter_labelled,
    profile_columns,
)
from actigrade.operators.missingness import subject_missing_report
from actigrade.plans.result import JobResult, finalise_job, write_job_output
from actigrade.runtime import concurrently
from actigrade.sources import files
from actigrade.sources.dictionary import read_field_types
from actigrade.sources.tables import Source, load_table, write_csv
from actigrade.study import KEY, LABEL


def fit_preprocessor(
    subjects: DataFrame, dictionary: Source, columns: Sequence[str] = ()
) -> SubjectPreprocessor:
    """Fit a preprocessor on the labelled rows, using the data dictionary types. `columns` defaults to the features."""
    columns = columns or STUDY_DROP_RULES.features(subjects)
    profile, field_types = concurrently(
        subjects.sparkSession,
        lambda: profile_columns(subjects, columns, has_label(subjects)),
        lambda: read_field_types(subjects.sparkSession, dictionary, columns),
    )
    return SubjectPreprocessor(profile, field_types)


def load_prepared_subjects(
    spark: SparkSession, subjects: Source, dictionary: Source
) -> DataFrame:
    """Return the same table as `prepare_subjects` without writing it, for use in downstream jobs."""
    subjects_df = load_table(spark, subjects)
    return fit_preprocessor(subjects_df, dictionary).apply(subjects_df)


def report_missing_subjects(spark: SparkSession, subjects: Source) -> DataFrame:
    """Report missing values among labelled subjects: per column, for the least complete subjects, and overall."""
    subjects_df = load_table(spark, subjects)
    require_columns(subjects_df, [KEY], "the subject table")
    return subject_missing_report(filter_labelled(subjects_df))


def audit_preparation(
    spark: SparkSession, subjects: Source, dictionary: Source
) -> DataFrame:
    """Report the preprocessing applied to each column of a subject table."""
    subjects_df = load_table(spark, subjects)
    return fit_preprocessor(
        subjects_df, dictionary, columns_except(subjects_df, KEY, LABEL)
    ).audit(spark)


def prune_subjects(spark: SparkSession, subjects: Source, output: str) -> JobResult:
    """Drop unlabelled subjects and excluded columns without imputing missing values."""
    subjects_df = load_table(spark, subjects)
    require_columns(subjects_df, [LABEL], "the subject table")
    if missing_columns := STUDY_DROP_RULES.absent_listed(subjects_df):
        raise MissingColumnsError(
            f"Columns absent from the subject table: {', '.join(missing_columns)}"
        )
    dropped_columns = STUDY_DROP_RULES.dropped(subjects_df)

    def build_report() -> dict:
        profile = profile_columns(subjects_df, [], has_label(subjects_df))
        return {
            "rows": profile.rows,
            "rows_dropped": profile.rows_left_out,
            "columns_dropped": dropped_columns,
        }

    return write_job_output(
        replace_nan_with_null(filter_labelled(subjects_df).drop(*dropped_columns)),
        output,
        build_report,
    )


def prepare_subjects(
    spark: SparkSession, subjects: Source, dictionary: Source, output: str
) -> JobResult:
    """Preprocess a raw training or test table into model input, imputing missing values from its own statistics."""
    subjects_df = load_table(spark, subjects)
    preprocessor = fit_preprocessor(subjects_df, dictionary)
    prepared_df = preprocessor.apply(subjects_df)
    profile = preprocessor.profile
    write_csv(prepared_df, output)
    fill_values = preprocessor.fill_values()
    report = {
        "rows": profile.rows,
        "rows_dropped": profile.rows_left_out,
        "columns_dropped": STUDY_DROP_RULES.dropped(subjects_df),
        "columns_imputed": {
            name: value
            for name, value in fill_values.items()
            if profile.missing[name] and value is not None
        },
        "columns_left_empty": [
            name for name, value in fill_values.items() if value is None
        ],
    }
    return finalise_job(prepared_df, output, report)


def fit_fill_values(
    spark: SparkSession, subjects: Source, dictionary: Source, output_file: str
) -> JobResult:
    """Save the training table's feature names and fill values as JSON, for preprocessing new subjects."""
    subjects_df = load_table(spark, subjects)
    preprocessor = fit_preprocessor(subjects_df, dictionary)
    files.write_json(spark, output_file, preprocessor.fill_values())
    return JobResult(
        preprocessor.apply(subjects_df), {"fill_values": preprocessor.fill_values()}
    )


def apply_fill_values(
    spark: SparkSession, subjects: Source, fill_values_file: str
) -> DataFrame:
    """Align to the saved features and impute with the saved fill values, so each row is independent of its batch."""
    fill_values = files.read_json(spark, fill_values_file)
    if fill_values is None:
        raise FileNotFoundError(f"No fill values at {fill_values_file}")
    return fill_missing(
        align_features(load_table(spark, subjects), list(fill_values)), fill_values
    )
