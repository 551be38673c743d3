"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from actigrade.plans import (
    delivery,
    end_to_end,
    explanation,
    features,
    prediction,
    reports,
    series,
    subjects,
    training,
)
from actigrade.runtime import build_session
from actigrade.sources.tables import write_csv
from actigrade.streaming import jobs as streams
from actigrade.streaming.sinks import read_parquet_stream


def run_query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a predefined query, such as sensors.hourly_profile, on a directory of the study's Parquet tables."""
    return resolve_name(f"actigrade.queries.{query}")(spark, data_dir)


BATCH_JOBS = (
    delivery.process_delivery,
    series.convert_series,
    series.import_series_csv,
    series.audit_series_files,
    series.report_missing_series,
    series.write_timelines,
    series.write_timelines_from_csv,
    series.read_timeline,
    subjects.report_missing_subjects,
    subjects.prune_subjects,
    subjects.prepare_subjects,
    subjects.audit_preparation,
    subjects.fit_fill_values,
    subjects.apply_fill_values,
    features.extract_features,
    features.extract_features_from_csv,
    features.refresh_features,
    features.clean_features,
    features.merge_features,
    features.enrich_subjects,
    reports.report_feature_target,
    reports.report_drift,
    reports.relabel_submission,
    training.train_base_models,
    training.train_meta_models,
    training.train_stack,
    training.validate_stack,
    training.compare_regressors,
    training.compare_classifiers,
    training.compare_with_vote,
    training.compare_with_sensor_features,
    explanation.evaluate_scores,
    explanation.rank_features,
    explanation.measure_sample_sizes,
    prediction.predict_single_model,
    prediction.predict_stacked,
    prediction.predict_fold_details,
    prediction.stack_stored_scores,
    end_to_end.sensors_to_submission,
    run_query,
)

STREAMING_JOBS = (
    streams.ingest_series,
    streams.track_sensor_features,
    streams.track_daily_minutes,
    streams.track_signal_gaps,
    streams.track_model_metrics,
    streams.score_arrivals,
)

MAX_DISPLAY_ROWS = 200

# `add_argument` kwargs by parameter annotation. Any other type is parsed as a single string.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
    "ModelChoice": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="actigrade", description="Sensor features and ordinal prediction."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*BATCH_JOBS, *STREAMING_JOBS):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job)
    if job in STREAMING_JOBS:
        subparser.add_argument(
            "--inbox", required=True, help="folder in which Parquet files arrive"
        )
        subparser.add_argument(
            "--schema",
            required=True,
            help="their columns, such as 'id string, enmo double'",
        )
    for parameter in list(signature.parameters.values())[1:]:
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **option_kwargs, **type_kwargs
        )
    if signature.return_annotation == "DataFrame":
        subparser.add_argument(
            "--save-as",
            help="write the whole result as CSV instead of showing its first rows",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and, for batch jobs, output the resulting report or DataFrame."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = options.pop("job")
    output_path = options.pop("save_as", None)
    spark = build_session()
    if job in STREAMING_JOBS:
        job(
            read_parquet_stream(spark, options.pop("inbox"), options.pop("schema")),
            **options,
        ).awaitTermination()
        return
    result = job(spark, **options)
    if not isinstance(result, DataFrame):
        print(json.dumps(result.report, indent=2, default=str))
    elif output_path:
        write_csv(result, output_path)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
