"""Jobs that convert and validate raw sensor series and write per-subject timelines."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from actigrade.functions.columns import MissingColumnsError, columns_except, named
from actigrade.operators.missingness import file_missingness
from actigrade.operators.samples import (
    first_subjects_predicate,
    filter_first_subjects,
    build_timeline,
)
from actigrade.plans.result import REPORT_FILE, JobResult, finalise_job, tally
from actigrade.runtime import in_parallel, small_table
from actigrade.sources import files, series_folders
from actigrade.sources.conversion import read_csv_root, write_csv_root
from actigrade.sources.series_csv import (
    SeriesFiles,
    missing_header_columns,
    missing_columns_message,
)
from actigrade.sources.series_parquet import ParquetRoot, read_series
from actigrade.sources.tables import (
    Source,
    resolve_committed_path,
    write_csv,
    write_parquet_and_rejects,
)
from actigrade.study import KEY, SAMPLE_TYPES

log = logging.getLogger(__name__)

# Raw file columns expected by sensor feature extraction, in alphabetical order.
EXPECTED_HEADERS = (
    "anglez",
    "enmo",
    "light",
    "non-wear_flag",
    "time_of_day",
    "weekday",
)

# Raw file columns required to build a timeline.
TIMELINE_HEADERS = (
    "enmo",
    "anglez",
    "light",
    "time_of_day",
    "non-wear_flag",
    "relative_date_PCIAT",
)

# The input is read in a single pass, so each skipped file is emitted as a row with its path and reason in this column.
SKIPPED_FILE_MARKER = "skipped_file"

_TIMELINE_SCHEMA = (
    "id string, step bigint, real_time double, enmo double, anglez double, light double, "
    "time_of_day bigint, non_wear_flag double"
)


def convert_series(
    spark: SparkSession, roots: Sequence[str], output_folder: str
) -> JobResult:
    """Convert Parquet root directories to CSV, preserving names and layout, and report skipped files.

    File schemas may differ. The input is already partitioned by subject, so no shuffle is needed.
    The result table is read back from the CSV output.
    """
    paths = series_folders.root_names(roots)
    results = in_parallel(
        spark,
        lambda name: _convert_root(spark, paths[name], f"{output_folder}/{name}"),
        paths,
    )
    converted, skipped = (
        series_folders.stack_roots(dict(zip(paths, tables))) for tables in zip(*results)
    )
    write_csv(skipped, f"{output_folder}/skipped_files")
    return finalise_job(
        converted,
        output_folder,
        {"roots": list(paths), "skipped_files": skipped.count()},
    )


def _convert_root(
    spark: SparkSession, path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    if not series_folders.has_subject_folders(spark, path):
        log.warning("Skipping %s, which holds no subject folder", path)
        schema = f"file_path string, {KEY} string, reason string, detail string"
        return small_table(spark, [], f"{KEY} string"), small_table(
            spark, [(path, None, "no subjects", None)], schema
        )
    root = write_csv_root(ParquetRoot.open(spark, path), output)
    converted = read_csv_root(spark, output, root.schema)
    return (
        converted.select(KEY, *map(named, columns_except(converted, KEY))),
        root.skipped(),
    )


def import_series_csv(
    spark: SparkSession, roots: Sequence[str], output_folder: str
) -> JobResult:
    """Load the `id=KEY/data.csv` files under `roots` into the Parquet table `samples` and report skipped files."""
    return import_delivery(SeriesFiles.from_folders(spark, roots), output_folder)


def import_delivery(series_files: SeriesFiles, output_folder: str) -> JobResult:
    """Write typed `samples` partitioned by root, and `skipped_files` with their status, in a single pass."""
    entries = _samples_and_skipped_files(
        series_files, nullif("status", lit("ok")), "status"
    )
    root = when(col(SKIPPED_FILE_MARKER).isNull(), col("root")).alias("root")
    output_df = entries.select(root, KEY, *SAMPLE_TYPES, SKIPPED_FILE_MARKER)
    samples, rejects = write_parquet_and_rejects(
        output_df, f"{output_folder}/samples", "root"
    )
    report = _write_skipped_files(rejects, "status", output_folder)
    return finalise_job(
        samples.select("root", KEY, *SAMPLE_TYPES), output_folder, report
    )


def _samples_and_skipped_files(
    series_files: SeriesFiles, skip_reason: Column, reason_field: str
) -> DataFrame:
    """Return the samples of valid files, plus one row per skipped data file with `skip_reason` as `reason_field`."""
    skipped_file = when(
        skip_reason != "ignored", struct("file_path", skip_reason.alias(reason_field))
    )
    predicate = when(col("cells").isNull(), skipped_file.isNotNull()).otherwise(
        skip_reason.isNull()
    )
    return (
        series_files.typed_entries()
        .filter(predicate)
        .withColumn(SKIPPED_FILE_MARKER, skipped_file)
    )


def _write_skipped_files(
    rejects: DataFrame, reason_field: str, output_folder: str
) -> dict:
    skipped = rejects.select(f"{SKIPPED_FILE_MARKER}.*")
    write_csv(skipped, f"{output_folder}/skipped_files")
    return {"skipped_files": tally(skipped, reason_field)}


def report_missing_series(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Count missing values per column across the `id=KEY/data.csv` files under `roots`, highest count first."""
    report = file_missingness(SeriesFiles.from_folders(spark, roots))
    return report.orderBy(desc("missing_count"), "column_name")


def audit_series_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Report the read status, row count and missing columns of each `id=KEY/data.csv` file under `roots`."""
    return audit_delivery(SeriesFiles.from_folders(spark, roots))


def audit_delivery(series_files: SeriesFiles) -> DataFrame:
    """Return `file_path, id, status, data_rows, absent_columns` for each file."""
    missing_columns = missing_header_columns(EXPECTED_HEADERS).alias("absent_columns")
    return series_files.files.select(
        "file_path", KEY, "status", "data_rows", missing_columns
    )


def write_timelines(
    spark: SparkSession, series: Source, output: str, limit: int = 0, shards: int = 32
) -> JobResult:
    """Write samples on a continuous time axis in days, laid out for fast subject lookups by `read_timeline`.

    Subjects are hash-partitioned into `shards` directories and sorted within files. A lookup uses partition
    pruning and Parquet statistics, avoiding the millions of small files that partitioning by subject would create.
    Spark splits shards skewed by a large subject. A series missing a required column is skipped and reported.
    """
    try:
        timelines = build_timeline(
            filter_first_subjects(read_series(spark, series), limit)
        )
    except MissingColumnsError as error:
        log.warning("No timelines written: %s", error)
        return JobResult(
            small_table(spark, [], _TIMELINE_SCHEMA), {"skipped": str(error)}
        )
    stored, _ = _write_timelines(timelines, output, _compute_shard_id(col(KEY), shards))
    return finalise_job(stored, output, {"shards": shards})


def write_timelines_from_csv(
    spark: SparkSession,
    roots: Sequence[str],
    output_folder: str,
    limit: int = 0,
    shards: int = 32,
) -> JobResult:
    """Write `timelines` from the `id=KEY/data.csv` files under `roots` and report skipped files."""
    return write_delivery_timelines(
        SeriesFiles.from_folders(spark, roots), output_folder, limit, shards
    )


def write_delivery_timelines(
    series_files: SeriesFiles, output_folder: str, limit: int = 0, shards: int = 32
) -> JobResult:
    """Write `timelines` per root and subject, and `skipped_files` for files that are unreadable or missing columns."""
    skip_reason = coalesce(
        nullif("status", lit("ok")), missing_columns_message(TIMELINE_HEADERS)
    )
    subject_filter = first_subjects_predicate(
        series_files.files.filter(skip_reason.isNull() & (col("data_rows") > 0)), limit
    )
    entries = _samples_and_skipped_files(series_files, skip_reason, "reason").filter(
        subject_filter | col(SKIPPED_FILE_MARKER).isNotNull()
    )
    timelines = build_timeline(entries, ("root", KEY, SKIPPED_FILE_MARKER))
    output = f"{output_folder}/timelines"
    stored, rejects = _write_timelines(
        timelines,
        output,
        when(col(SKIPPED_FILE_MARKER).isNull(), _compute_shard_id(col(KEY), shards)),
    )
    return finalise_job(
        stored,
        output,
        {**_write_skipped_files(rejects, "reason", output_folder), "shards": shards},
    )


def _write_timelines(
    timelines: DataFrame, output: str, shard_id: Column
) -> tuple[DataFrame, DataFrame]:
    """Write timelines partitioned by shard. Return the written rows and those rejected for a null `shard_id`."""
    sharded_df = timelines.withColumn("shard", shard_id).hint("rebalance", "shard")
    sorted_df = sharded_df.sortWithinPartitions("shard", KEY, "real_time")
    stored, rejects = write_parquet_and_rejects(sorted_df, output, "shard")
    return stored.drop("shard", SKIPPED_FILE_MARKER), rejects


def read_timeline(spark: SparkSession, timelines: str, subject: str) -> DataFrame:
    """Read one subject's samples from the stored timelines, ordered by time."""
    shards = files.read_json(spark, f"{timelines}/{REPORT_FILE}")["shards"]
    predicate = (col("shard") == _compute_shard_id(lit(subject), shards)) & (
        col(KEY) == subject
    )
    stored = spark.read.parquet(resolve_committed_path(spark, timelines))
    return (
        stored.filter(predicate)
        .drop("shard", SKIPPED_FILE_MARKER)
        .orderBy("real_time", "step")
    )


def _compute_shard_id(key: Column, shards: int) -> Column:
    return pmod(xxhash64(key), lit(shards)).cast("int")
