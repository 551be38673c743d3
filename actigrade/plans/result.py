"""The job result type, and helpers for writing output tables and reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from actigrade.runtime import concurrently, in_parallel
from actigrade.sources import files
from actigrade.sources.tables import write_csv

log = logging.getLogger(__name__)

# The underscore keeps Spark from reading the report as part of a table in the same folder.
REPORT_FILE = "_report.json"


@dataclass(frozen=True)
class JobResult:
    """A job's main table, and a report whose size doesn't depend on the number of rows."""

    table: DataFrame
    report: dict


def finalise_job(
    df: DataFrame, output_path: str, report: dict, file_name: str = REPORT_FILE
) -> JobResult:
    """Log the report and write it as JSON alongside the job's output."""
    log.info("Wrote %s: %s", output_path, report)
    files.write_json(df.sparkSession, f"{output_path}/{file_name}", report)
    return JobResult(df, report)


def write_job_output(
    df: DataFrame, output_path: str, build_report: Callable[[], dict]
) -> JobResult:
    """Write a job's single output table as CSV while `build_report` runs concurrently."""
    _, report = concurrently(
        df.sparkSession, lambda: write_csv(df, output_path), build_report
    )
    return finalise_job(df, output_path, report)


def write_tables(output_folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Write the tables as CSV in parallel, each to a subfolder named after it."""
    spark = next(iter(tables.values())).sparkSession
    in_parallel(
        spark, lambda name: write_csv(tables[name], f"{output_folder}/{name}"), tables
    )


def collect_records(summary_df: DataFrame) -> list[dict]:
    """Collect a small DataFrame, such as one row per model or class, as a list of dicts for a report."""
    return [row.asDict() for row in summary_df.collect()]


def tally(df: DataFrame, column: str) -> dict:
    """Count rows per value of a low-cardinality column, such as a status, for a report."""
    return dict(sorted(df.groupBy(column).count().collect()))
