"""Read and write flat tables as Parquet or CSV with a header, the output formats of all jobs.

Results are stored directly in the output folder so that any tool can read them. A rerun writes to a hidden staging
folder first, so a failure leaves the previous result intact. The two folders are then swapped in at most five renames,
regardless of file count, and the previous result is archived under `_superseded`, which Spark's readers skip. If a swap
is interrupted, the library still reads a complete result and the next run finishes the swap. Jobs never delete data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from actigrade.functions.columns import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    columns_except,
    named,
    quoted,
    replace_nan_with_null,
)
from actigrade.runtime import materialize
from actigrade.sources import files
from actigrade.study import KEY

Source = str | DataFrame

# Strings that common data tools use for missing values in CSV files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# RFC 4180: quotes are escaped by doubling; backslashes, NUL and leading or trailing spaces are literal characters.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Marks a folder as job output. Contains the file format, plus an in-progress flag while the result is incomplete.
RESULT_MARKER_FILE = "_RESULT"
SWAP_IN_PROGRESS = "swapping"

# Subfolder for a completed rerun inside the result it replaces, and that result's temporary name during the swap.
SUCCESSOR, ASIDE = "_successor", "_{}.replaced"
HISTORY_FOLDER = "_superseded"

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ROW_NO = "row_no"


def resolve_committed_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or its temporary sibling during a swap. Raise if the table's initial write is incomplete."""
    if not files.exists(spark, path) and files.exists(
        spark, backup_path := files.sibling_path(spark, path, ASIDE)
    ):
        path = backup_path
    if SWAP_IN_PROGRESS in _read_result_markers(spark, path):
        raise OSError(
            f"The result at {path} is unfinished; run the job that writes it again"
        )
    return path


def _read_result_markers(spark: SparkSession, path: str) -> list[str]:
    return (
        (files.read_text(spark, f"{path}/{RESULT_MARKER_FILE}") or "").split()
        if files.is_folder(spark, path)
        else []
    )


def load_table(spark: SparkSession, source: Source) -> DataFrame:
    """Load a job input from a Parquet or CSV path. A DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    path = resolve_committed_path(spark, source)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No table at {source}")
    if path.rstrip("/").endswith(".parquet") or next(
        files.iter_child_names(spark, path), ""
    ).endswith(".parquet"):
        return spark.read.parquet(path)
    return read_csv(spark, path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with a header, converting missing-value markers to null and keeping numeric-looking keys as strings.

    Pass `schema` to read back the output of `write_csv`. Otherwise, extra passes infer the integer and double
    columns and check whether a large file can be split at line breaks.
    """
    path = resolve_committed_path(spark, path)
    reader = spark.read.options(**CSV_DIALECT, enforceSchema=False)
    if schema is not None:
        return _nullify_missing_markers(
            reader.csv(path, schema, multiLine=True, mode="FAILFAST")
        )
    raw_df = reader.csv(path, multiLine=_has_quoted_line_break(spark, path))
    casts = {
        name: named(name).try_cast(dtype)
        for name, dtype in _infer_numeric_types(
            _nullify_missing_markers(raw_df)
        ).items()
    }
    return replace_nan_with_null(_nullify_missing_markers(raw_df.withColumns(casts)))


def _nullify_missing_markers(df: DataFrame) -> DataFrame:
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name != KEY
    ]
    return df.withColumns(
        {
            name: expr(f"IF({quoted(name)} IN {MISSING_MARKERS}, NULL, {quoted(name)})")
            for name in string_columns
        }
    )


def _has_quoted_line_break(spark: SparkSession, path: str) -> bool:
    quote_count = regexp_count("value", lit('"'))
    return (
        not spark.read.text(path)
        .filter(col("value").contains('"') & (quote_count % 2 == 1))
        .isEmpty()
    )


def _infer_numeric_types(df: DataFrame) -> dict[str, str]:
    """Infer bigint or double for each column that contains only numbers. All-null columns default to double."""
    integer_rank, double_rank, string_rank = range(3)
    names = columns_except(df, KEY)
    type_ranks = [
        when(
            column.rlike(INTEGER_PATTERN) & column.try_cast("bigint").isNotNull(),
            integer_rank,
        )
        .when(column.rlike(DECIMAL_PATTERN), double_rank)
        .when(column.isNotNull(), string_rank)
        for column in map(named, names)
    ]
    max_ranks = df.select(array(*map(F.max, type_ranks))).first()[0] if names else []
    return {
        name: "bigint" if rank == integer_rank else "double"
        for name, rank in zip(names, max_ranks)
        if rank != string_rank
    }


def with_file_order(df: DataFrame, column_name: str = ROW_NO) -> DataFrame:
    """Add a sort key that reflects the row order in the source files, unless `df` already has the column.

    DataFrames are unordered, so any keep-first rule needs an explicit sort key. Falls back to partition order
    if `df` was not read directly from files.
    """
    if column_name in df.columns:
        return df
    row_id = monotonically_increasing_id()
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return materialize(df).withColumn(column_name, row_id)
    return df.withColumn(
        column_name,
        struct(file_metadata["file_path"], file_metadata["file_block_start"], row_id),
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV part files with headers, replacing any previous output."""
    with new_result(df.sparkSession, path, "csv") as folder:
        append_csv(df, folder, partition_by)


def append_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Append CSV part files with headers to a folder."""
    prepare_for_csv(df).write.options(**CSV_DIALECT, lineSep="\n").partitionBy(
        *partition_by
    ).csv(folder, "append")


def prepare_for_csv(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that both are written as empty fields, and serialize arrays as JSON."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return replace_nan_with_null(df).withColumns(
        {name: to_json(named(name)) for name in array_columns}
    )


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet part files, replacing any previous output."""
    with new_result(df.sparkSession, path, "parquet") as folder:
        df.write.partitionBy(*partition_by).parquet(folder, "append")


def write_parquet_and_rejects(
    df: DataFrame, path: str, partition_column: str
) -> tuple[DataFrame, DataFrame]:
    """Write partitioned Parquet, rejecting rows with a null `partition_column` in the same pass.

    Rejected rows go to the hidden `_rejects` folder. Returns the valid and rejected rows, read back from storage.
    """
    spark = df.sparkSession
    with new_result(spark, path, "parquet") as folder:
        df.write.partitionBy(partition_column).parquet(folder, "append")
        if files.exists(
            spark,
            null_partition_path := f"{folder}/{partition_column}={NULL_PARTITION}",
        ):
            files.rename(spark, null_partition_path, f"{folder}/_rejects/parts")
    return tuple(
        read_parquet_or_empty(spark, table_path, df.schema)
        for table_path in (path, f"{path}/_rejects/parts")
    )


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if the path does not exist."""
    reader = spark.read.schema(schema)
    return reader.parquet(path) if files.exists(spark, path) else reader.parquet()


@contextmanager
def new_result(spark: SparkSession, path: str, file_format: str) -> Iterator[str]:
    """Yield a folder to append part files to, and commit it as the result at `path` if the block succeeds."""
    _complete_swap(spark, path)
    markers = _read_result_markers(spark, path)
    if file_format not in markers and any(files.iter_child_names(spark, path)):
        raise FileExistsError(
            f"{path} holds data that is no earlier {file_format} result; choose another output path"
        )
    folder = f"{path}/_incoming/{_generate_run_id()}" if markers else path
    files.write_text(
        spark, f"{folder}/{RESULT_MARKER_FILE}", f"{file_format} {SWAP_IN_PROGRESS}"
    )
    yield folder
    files.write_text(spark, f"{folder}/{RESULT_MARKER_FILE}", file_format)
    if markers:
        files.rename(spark, folder, f"{path}/{SUCCESSOR}")
        _complete_swap(spark, path)


def _complete_swap(spark: SparkSession, path: str) -> None:
    """Replace the current result with a completed rerun, skipping steps that a previous attempt finished."""
    backup_path = files.sibling_path(spark, path, ASIDE)
    if files.is_folder(spark, path) and files.exists(spark, f"{path}/{SUCCESSOR}"):
        files.rename(spark, path, backup_path)
    if files.exists(spark, backup_path):
        for subfolder, target_path in (
            (SUCCESSOR, path),
            (HISTORY_FOLDER, f"{path}/{HISTORY_FOLDER}"),
        ):
            if files.exists(spark, f"{backup_path}/{subfolder}"):
                files.rename(spark, f"{backup_path}/{subfolder}", target_path)
        files.rename(spark, backup_path, new_history_path(path))


def new_history_path(path: str) -> str:
    """Return a unique archive path for superseded part files of the result at `path`."""
    return f"{path}/{HISTORY_FOLDER}/{_generate_run_id()}"


def _generate_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
