"""Reporting jobs: feature-target relationships, feature drift and submission class balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from actigrade.functions.columns import named, require_columns, split_columns_by_type
from actigrade.operators import exploration
from actigrade.operators.cleaning import STUDY_DROP_RULES, filter_labelled
from actigrade.operators.drift import compute_feature_drift
from actigrade.operators.relabelling import (
    MAPPED_LABEL_COLUMN,
    SCORE_COLUMN,
    relabel_by_rank,
)
from actigrade.operators.sensor_features import BEHAVIOUR_FEATURES
from actigrade.plans.result import (
    JobResult,
    finalise_job,
    write_job_output,
    collect_records,
    write_tables,
)
from actigrade.runtime import materialize
from actigrade.sources.tables import ROW_NO, Source, load_table, with_file_order
from actigrade.study import LABEL

PREVIEW_ROWS = 10


def report_feature_target(
    spark: SparkSession,
    subjects: Source,
    output_folder: str,
    features: Sequence[str] = BEHAVIOUR_FEATURES,
) -> JobResult:
    """Write the mean label per bin, value or category of each feature, and points along its trend line."""
    subjects_df = load_table(spark, subjects)
    require_columns(subjects_df, [LABEL], "the subject table")
    numeric_columns, categorical_columns = split_columns_by_type(
        subjects_df, [name for name in features if name in subjects_df.columns]
    )
    pairs_df = exploration.unpivot_feature_label_pairs(subjects_df, numeric_columns)
    trend_lines_df = materialize(exploration.fit_trend_lines(pairs_df))
    buckets_df = exploration.mean_label_by_bucket(pairs_df).join(
        trend_lines_df.select("feature", "slope", "intercept", "r2"), "feature"
    )
    tables = {
        "buckets": materialize(buckets_df),
        "trend_points": exploration.generate_trend_points(trend_lines_df),
    }
    if categorical_columns:
        tables["categories"] = exploration.mean_label_by_value(
            exploration.unpivot_feature_label_pairs(
                subjects_df, categorical_columns, "string"
            )
        )
    write_tables(output_folder, tables)
    reported_features = {
        *categorical_columns,
        *(row.feature for row in trend_lines_df.select("feature").collect()),
    }
    return finalise_job(
        tables["buckets"],
        output_folder,
        {"skipped": [name for name in features if name not in reported_features]},
    )


def report_drift(
    spark: SparkSession,
    train_subjects: Source,
    test_subjects: Source,
    output: str,
    max_distance: float = 0.1,
) -> JobResult:
    """Measure feature drift between the labelled training subjects and the test subjects, before imputation.

    The report lists features that scoring would have to impute entirely, and those whose drift exceeds `max_distance`.
    """
    train_df = filter_labelled(load_table(spark, train_subjects))
    drift_df = materialize(
        compute_feature_drift(
            train_df,
            load_table(spark, test_subjects),
            STUDY_DROP_RULES.features(train_df),
        )
    )

    def build_report() -> dict:
        rows = sorted(drift_df.collect())
        return {
            "absent": [row.feature for row in rows if not row.in_test],
            "never_measured": [
                row.feature for row in rows if row.in_test and not row.test_n
            ],
            "drifted": {
                row.feature: row.distance
                for row in rows
                if (row.distance or 0) > max_distance
            },
        }

    return write_job_output(drift_df, output, build_report)


def relabel_submission(
    spark: SparkSession, submission: Source, output: str
) -> JobResult:
    """Add `sii_mapped` to a submission by binning its raw scores into four equal-frequency classes."""
    submission_df = load_table(spark, submission)
    require_columns(submission_df, [SCORE_COLUMN], "the submission")
    relabelled_df = relabel_by_rank(with_file_order(submission_df))
    output_columns = list(
        map(named, dict.fromkeys([*submission_df.columns, MAPPED_LABEL_COLUMN]))
    )

    def build_report() -> dict:
        class_sizes = collect_records(
            relabelled_df.filter(col(MAPPED_LABEL_COLUMN).isNotNull())
            .groupBy(MAPPED_LABEL_COLUMN)
            .count()
        )
        return {
            "first_rows": collect_records(
                relabelled_df.orderBy(ROW_NO)
                .select(*output_columns)
                .limit(PREVIEW_ROWS)
            ),
            "class_sizes": sorted(
                class_sizes,
                key=lambda record: (-record["count"], record[MAPPED_LABEL_COLUMN]),
            ),
        }

    return write_job_output(relabelled_df.select(*output_columns), output, build_report)
