"""Read raw sensor CSV files from devices, stored as `ROOT/id=KEY/data.csv` with a header per file.

Spark's CSV reader applies one header to all files and validates individual lines. These files have different
columns and must be rejected as a whole, so they are read as text and parsed with string functions. Fields are
comma-delimited. Quoted fields may contain commas, doubled quotes and line breaks.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode_outer,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from actigrade.functions.columns import parse_number, parse_integer
from actigrade.functions.sensor import hour_of_day
from actigrade.runtime import broadcast_if_small, materialize
from actigrade.sources.csv_records import (
    UNBOUNDED_FIELD_COUNT,
    RECORD_PATTERN,
    field_count,
    parse_fields,
    assemble_records,
    split_records,
)
from actigrade.sources.series_folders import (
    folders_to_scan,
    has_subject_folders,
    load_subject_folders,
    root_names,
    source_file,
    stack_roots,
    with_every_file,
)
from actigrade.study import DEVICE_COLUMN_NAMES, KEY, SAMPLE_TYPES

log = logging.getLogger(__name__)

DATA_FILE = "data.csv"

# When scanning directories, part files from the Parquet-to-CSV conversion also count as data files.
DATA_FILE_PATTERNS = (DATA_FILE, "part-*.csv")

WHITE_SPACE = " \t\r\f\v"
UNIT_SEPARATOR = "\x1f"
BYTE_ORDER_MARK_BYTES = 3
MAX_BROADCAST_HEADERS = 100_000


@dataclass(frozen=True)
class SeriesFiles:
    """File-level and line-level views of a delivery of sensor files.

    `files` has `file_path, root, id, status, header, data_rows`. The status is 'ignored' (not a data
    file), 'unreadable', 'empty', 'malformed' (a line has more fields than the header, or a quote is never closed)
    or 'ok'. A record with quoted line breaks counts as one line.
    `entries` provides files and lines in a single pass, as `file_path, root, id, status, header, data_rows, cells`.
    It has one row per file with null `cells`, plus one row per data line of each 'ok' file.
    """

    files: DataFrame
    entries: DataFrame

    @classmethod
    def from_texts(cls, texts_df: DataFrame, roots: Sequence[str]) -> SeriesFiles:
        """Parse sensor files from a `file_path, file_text` DataFrame with one whole file per row."""
        line_count = array_size("all_lines")
        data_lines = when(
            _is_ok(),
            array_prepend(
                F.slice("all_lines", 2, line_count), lit(None).cast("string")
            ),
        )
        validated_df = _validate_file_texts(texts_df, roots)
        file_columns = _file_columns(line_count)
        lines_df = validated_df.select(
            *file_columns, data_lines.alias("lines")
        ).withColumn("line", explode_outer("lines"))
        return cls(
            validated_df.select(file_columns), _parse_lines(lines_df.drop("lines"))
        )

    @classmethod
    def from_folders(
        cls, spark: SparkSession, roots: Sequence[str], either_spelling: bool = False
    ) -> SeriesFiles:
        """Read sensor files from root directories line by line, so large files can be split across tasks.

        Only files with an unclosed quote on some line are shuffled, to reassemble their multiline records.
        With `either_spelling`, a header may use the library's column names instead of the device column names.
        """
        nonempty_roots = {
            name: root
            for name, root in root_names(roots).items()
            if has_subject_folders(spark, root)
        }
        if not nonempty_roots:
            raise FileNotFoundError(f"No subject folders under {list(roots)}")
        if len(nonempty_roots) < len(roots):
            log.warning(
                "Of the roots %s only %s hold subject folders",
                list(roots),
                list(nonempty_roots),
            )
        scan_targets = {
            name: (root, folders_to_scan(spark, root, DATA_FILE_PATTERNS))
            for name, root in nonempty_roots.items()
        }
        lines_by_root = {
            name: _read_numbered_lines(spark, *target)
            for name, target in scan_targets.items()
        }
        file_stats_df = materialize(
            stack_roots(
                {
                    name: _compute_file_stats(lines_by_root[name], root)
                    for name, root in nonempty_roots.items()
                }
            )
        )
        lines_df = stack_roots(
            {
                name: _read_data_lines(spark, *target)
                for name, target in scan_targets.items()
            }
        ).drop("root")
        multiline_files_df = file_stats_df.filter(
            _is_fully_read() & (col("widest") == UNBOUNDED_FIELD_COUNT)
        ).select("file_path")
        if not multiline_files_df.isEmpty():
            multiline_files_df = broadcast_if_small(
                multiline_files_df, MAX_BROADCAST_HEADERS
            )
            raw_lines_df = stack_roots(lines_by_root).drop("root")
            records_df = assemble_records(
                raw_lines_df.join(multiline_files_df, "file_path", "semi")
            )
            file_stats_df = _recompute_file_stats(file_stats_df, records_df)
            lines_df = lines_df.join(
                multiline_files_df, "file_path", "anti"
            ).unionByName(_filter_data_records(records_df))
        validated_df = file_stats_df.withColumn(
            "status", _file_status(_is_fully_read(), col("line_count"), col("widest"))
        )
        if either_spelling:
            device_column_map = create_map(
                *map(lit, chain(*DEVICE_COLUMN_NAMES.items()))
            )
            validated_df = validated_df.withColumn(
                "header",
                transform(
                    "header", lambda name: coalesce(device_column_map[name], name)
                ),
            )
        files_df = validated_df.select(_file_columns(col("line_count")))
        lines_with_headers_df = lines_df.join(
            broadcast_if_small(files_df.filter(_is_ok()), MAX_BROADCAST_HEADERS),
            "file_path",
        )
        return cls(
            files_df,
            files_df.unionByName(
                _parse_lines(lines_with_headers_df), allowMissingColumns=True
            ),
        )

    def samples(self, types: Mapping[str, str] = SAMPLE_TYPES) -> DataFrame:
        """Return one sample per data line, with `root, id`, the typed signal columns and the file's `header`."""
        return (
            self.typed_entries(types)
            .filter("cells IS NOT NULL")
            .select("root", KEY, *types, "header")
        )

    def typed_entries(self, types: Mapping[str, str] = SAMPLE_TYPES) -> DataFrame:
        """Return `entries` with a column of the given type for each signal, null in file-level rows."""
        signals_df = self.entries.withColumns(
            {name: _get_field(DEVICE_COLUMN_NAMES.get(name, name)) for name in types}
        )
        return signals_df.withColumns(
            {
                name: (
                    parse_number(col(name))
                    if dtype == "double"
                    else parse_integer(col(name), dtype)
                )
                for name, dtype in types.items()
            }
        )


def missing_header_columns(required_columns: Sequence[str]) -> Column:
    """Return the `required_columns` missing from a file's `header`, preserving their order."""
    return array_except(lit(list(required_columns)), "header")


def missing_columns_message(required_columns: Sequence[str]) -> Column:
    """Return 'lacks' followed by the `required_columns` missing from a file's `header`, or null if none are missing."""
    missing_columns = missing_header_columns(required_columns)
    return when(
        size(missing_columns) > 0,
        concat(lit("lacks "), array_join(missing_columns, ", ")),
    )


def resolve_clock_hour() -> Column:
    """Return a typed entry's corrected `hour` if its file has that column, otherwise derive it from the device time."""
    return when(array_contains("header", "hour"), col("hour")).otherwise(
        hour_of_day(col("time_of_day"))
    )


def _has_content(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE)) != ""


def _get_field(column_name: str) -> Column:
    return get("cells", array_position("header", column_name).cast("int") - 1)


def _file_status(
    is_readable: Column, line_count: Column, max_field_count: Column
) -> Column:
    return (
        when(~is_readable, "unreadable")
        .when(line_count == 0, "empty")
        .when(max_field_count > array_size("header"), "malformed")
        .otherwise("ok")
    )


def _is_ok() -> Column:
    return col("status") == "ok"


def _file_columns(line_count: Column) -> list[str | Column]:
    return [
        "file_path",
        "root",
        KEY,
        "status",
        when(_is_ok(), col("header")).alias("header"),
        when(_is_ok(), line_count - 1).cast("bigint").alias("data_rows"),
    ]


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("cells", parse_fields(col("line"))).drop("line")


def _validate_file_texts(texts_df: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Add each file's root, key, header, non-blank lines and status."""
    path_pattern = (
        rf"^({'|'.join(map(re.escape, roots))})/{KEY}=([^/]+)/{re.escape(DATA_FILE)}\z"
    )
    is_data_file = col("file_path").rlike(path_pattern)
    text = when(is_data_file, col("file_text"))
    first_line = regexp_extract(text, rf"(?md)^(?=.*\S){RECORD_PATTERN}", 0)
    parsed_df = texts_df.withColumns(
        {
            "root": when(is_data_file, regexp_extract("file_path", path_pattern, 1)),
            KEY: when(is_data_file, regexp_extract("file_path", path_pattern, 2)),
            "header": parse_fields(first_line),
            "all_lines": F.filter(split_records(text), _has_content),
        }
    )
    max_field_count = array_max(transform("all_lines", field_count))
    status = _file_status(
        col("all_lines").isNotNull(), array_size("all_lines"), max_field_count
    )
    return parsed_df.withColumn(
        "status", when(is_data_file, status).otherwise("ignored")
    )


def _scan(
    spark: SparkSession, reader: DataFrameReader, root: str, folders: Sequence[str]
) -> DataFrame:
    glob_pattern = "{" + ",".join(DATA_FILE_PATTERNS) + "}"
    configured_reader = reader.options(
        pathGlobFilter=glob_pattern, lineSep="\n", ignoreCorruptFiles=True
    )
    return load_subject_folders(spark, configured_reader, root, folders)


def _read_numbered_lines(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    """Return `file_path, block, line_no, value` for every line, including blank lines and headers."""
    block = col("_metadata.file_block_start")
    line_no = monotonically_increasing_id()
    lines_df = _scan(spark, spark.read.format("text"), root, folders)
    return lines_df.select(
        source_file(), block.alias("block"), line_no.alias("line_no"), "value"
    )


def _aggregate_line_stats(lines_df: DataFrame, position: Column) -> DataFrame:
    is_nonblank = _has_content(col("value"))
    return lines_df.groupBy("file_path").agg(
        parse_fields(min_by("value", when(is_nonblank, position))).alias("header"),
        count_if(is_nonblank).alias("line_count"),
        F.max(field_count(col("value"))).alias("widest"),
        F.sum(octet_length("value") + 1).alias("bytes_read"),
    )


def _compute_file_stats(lines_df: DataFrame, root: str) -> DataFrame:
    """Compute each file's header, line count, maximum field count and bytes read, treating each line as a record."""
    file_stats_df = _aggregate_line_stats(lines_df, struct("block", "line_no"))
    return with_every_file(file_stats_df, root, DATA_FILE_PATTERNS).fillna(
        0, ["line_count", "bytes_read"]
    )


def _recompute_file_stats(file_stats_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Recompute the statistics of files that have reassembled records in `records_df`."""
    new_stats_df = _aggregate_line_stats(records_df, col("position"))
    return file_stats_df.join(new_stats_df, "file_path", "anti").unionByName(
        file_stats_df.drop(*new_stats_df.columns[1:]).join(new_stats_df, "file_path")
    )


def _is_fully_read() -> Column:
    """Check that the bytes read cover the file's length, allowing for a BOM. A short read means it is unreadable."""
    return col("bytes_read") + BYTE_ORDER_MARK_BYTES >= col("length")


def _filter_data_records(records_df: DataFrame) -> DataFrame:
    """Return `file_path, line` for each record, excluding blank records and headers."""
    nonblank_df = records_df.filter(_has_content(col("value")))
    headers_df = nonblank_df.groupBy("file_path").agg(
        F.min("position").alias("position")
    )
    data_records_df = nonblank_df.join(
        broadcast_if_small(headers_df, MAX_BROADCAST_HEADERS),
        ["file_path", "position"],
        "anti",
    )
    return data_records_df.selectExpr("file_path", "value AS line")


def _read_data_lines(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    """Read data lines without splitting fields. The CSV reader only drops each file's header and blank lines."""
    line_reader = (
        spark.read.format("csv")
        .schema("line string")
        .options(header=True, sep=UNIT_SEPARATOR, quote="")
    )
    return _scan(spark, line_reader, root, folders).select(source_file(), "line")
