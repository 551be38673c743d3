"""Convert a root directory of Parquet recordings to CSV, and read the result back.

A root has one partition directory per subject, usually with a single small file. Spark's partitioned writer and file
index spend far longer on each directory than on its rows, and much of that work runs sequentially on the driver. To
avoid this overhead, Spark only distributes the files and formats the lines, while each task does its own file I/O.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    nullif,
    struct,
    substring_index,
    to_csv,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from actigrade.functions.columns import columns_except, named
from actigrade.runtime import materialize
from actigrade.sources import files
from actigrade.sources.series_folders import gathered, list_files, subject_folders
from actigrade.sources.series_parquet import BATCH, DAMAGED, ParquetRoot
from actigrade.sources.tables import (
    CSV_DIALECT,
    NULL_PARTITION,
    prepare_for_csv,
    new_result,
    resolve_committed_path,
    new_history_path,
)
from actigrade.study import KEY

SUBJECTS_PER_REWRITE = 5_000
CSV_PART_GLOB = "part-*.csv"


def write_csv_root(root: ParquetRoot, output_path: str) -> ParquetRoot:
    """Write the readable files as CSV in `id=KEY` partitions, replacing earlier output, and return the updated root.

    32-bit floats are written at their exact value. The output row count is reconciled with the Parquet footers, so a
    root without corrupt pages is decoded only once. If rows are missing, the corrupt files are identified and the
    affected subjects are rewritten without them.
    """
    root = root.through_arrow()
    write_metrics = Observation()
    with new_result(root.catalogue.sparkSession, output_path, "csv") as output_dir:
        expected_rows = root.usable().agg(F.sum("rows")).first()[0]
        if expected_rows:
            append_csv(
                _read_rows_for_csv(root).observe(
                    write_metrics, count("*").alias("rows")
                ),
                output_dir,
            )
        if expected_rows and write_metrics.get["rows"] != expected_rows:
            root = root.verified()
            if (
                write_metrics.get["rows"]
                != root.catalogue.agg(F.sum("decoded")).first()[0]
            ):
                raise OSError(
                    f"Files under {root.path} changed or failed to read during the conversion; run it again"
                )
            _rewrite_corrupt_subjects(root, output_dir, new_history_path(output_path))
    return root


def append_csv(decoded_df: DataFrame, output_dir: str) -> None:
    """Write each decoded batch to its subject's partition as a part file with a header, using `CSV_DIALECT`."""
    spark = decoded_df.sparkSession
    column_names = columns_except(decoded_df, KEY, "file_path", BATCH)
    header = (
        spark.range(0, 1, numPartitions=1)
        .select(_format_csv_line(list(map(lit, column_names))))
        .first()[0]
    )
    source = concat_ws("/", substring_index("file_path", "/", -2), BATCH)
    lines_df = prepare_for_csv(decoded_df).select(
        source.alias("source"),
        _format_csv_line(list(map(named, column_names))).alias("line"),
    )
    lines_df.mapInArrow(
        partial(_write_parts, files.qualify_path(spark, output_dir), header),
        "parts bigint",
    ).collect()


def _format_csv_line(columns: list[Column]) -> Column:
    """Format columns as a CSV line. A single empty field is quoted because readers would skip a blank line."""
    line = to_csv(
        struct(*columns),
        {name: str(value).lower() for name, value in CSV_DIALECT.items()},
    )
    return line if columns[1:] else when(columns[0].isNull(), '""').otherwise(line)


def _write_parts(
    root: str, header: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write part files atomically, naming each after its source so that task retries are idempotent."""
    fs, path = FileSystem.from_uri(root)

    def iter_source_chunks() -> Iterator[tuple[str, list[str]]]:
        for batch in batches:
            runs, lines = (
                pc.run_end_encode(batch["source"]),
                batch["line"].to_numpy(zero_copy_only=False).tolist(),
            )
            run_ends = runs.run_ends.to_pylist()
            yield from zip(
                runs.values.to_pylist(),
                (lines[start:end] for start, end in zip([0, *run_ends], run_ends)),
            )

    part_count, attempt_id = 0, uuid.uuid4().hex
    for source, chunks in groupby(iter_source_chunks(), itemgetter(0)):
        partition_name, file_name, batch_id = map(unquote, source.split("/"))
        partition_dir = f"{path}/{partition_name}"
        digest = hashlib.sha256(file_name.encode()).hexdigest()[:16]
        fs.create_dir(partition_dir)
        with fs.open_output_stream(
            temp_path := f"{partition_dir}/.{attempt_id}.draft", compression=None
        ) as stream:
            stream.write(
                "\n".join(
                    [header, *("\n".join(lines) for _, lines in chunks), ""]
                ).encode()
            )
        fs.move(temp_path, f"{partition_dir}/part-{digest}-{batch_id}.csv")
        part_count += 1
    yield pa.record_batch({"parts": [part_count]})


def _read_rows_for_csv(root: ParquetRoot) -> DataFrame:
    df = root.decode_foreign()
    return df.withColumns(
        {
            name: named(name).cast("double")
            for name, dtype in df.dtypes
            if dtype == "float"
        }
    )


def _rewrite_corrupt_subjects(
    root: ParquetRoot, output_dir: str, archive_dir: str
) -> None:
    """Archive the CSV partition of each subject with a corrupt file, then rewrite it from the valid files.

    The original partition may contain rows that were decoded before the corruption was reached.
    """
    spark = root.catalogue.sparkSession
    corrupt_subjects_df = subject_folders(spark, output_dir).join(
        root.catalogue.where(col("reason") == DAMAGED), KEY, "left_semi"
    )
    subjects = materialize(corrupt_subjects_df.select(KEY, "folder")).toLocalIterator()
    while partitions_by_subject := dict(islice(subjects, SUBJECTS_PER_REWRITE)):
        for name in partitions_by_subject.values():
            files.rename(spark, f"{output_dir}/{name}", f"{archive_dir}/{name}")
        append_csv(
            _read_rows_for_csv(
                replace(
                    root,
                    catalogue=root.catalogue.where(
                        col(KEY).isin(*partitions_by_subject)
                    ),
                )
            ),
            output_dir,
        )


def read_csv_root(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv_root` using the source root's schema."""
    root = resolve_committed_path(spark, root)
    if not files.exists(spark, root):
        return spark.createDataFrame([], schema)
    # Arrow parses integer and double columns. Other types are read as strings and cast by Spark, which formatted them.
    numeric_columns = {
        field.name
        for field in schema
        if isinstance(field.dataType, IntegralType | DoubleType)
    }
    read_schema = StructType(
        [
            (
                field
                if field.name in numeric_columns
                else StructField(field.name, StringType())
            )
            for field in schema
        ]
    )
    part_files_df = list_files(spark, root, [CSV_PART_GLOB]).repartition(
        spark.sparkContext.defaultParallelism, "name"
    )
    raw_df = part_files_df.mapInArrow(
        partial(
            _read_parts, files.qualify_path(spark, root), to_arrow_schema(read_schema)
        ),
        read_schema,
    )
    typed_df = raw_df.select(
        *(named(field.name).cast(field.dataType) for field in schema)
    )
    return typed_df.withColumn(KEY, nullif(KEY, lit(NULL_PARTITION)))


def _read_parts(
    root: str, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each part file fully into memory, since it contains only one decoded batch."""
    fs, path = FileSystem.from_uri(root)
    parse_options = csv.ParseOptions(newlines_in_values=True)
    convert_options = csv.ConvertOptions(
        column_types=layout, null_values=[""], strings_can_be_null=True
    )

    def read_part(name: str, key: str, file_size: int) -> list[pa.RecordBatch]:
        with fs.open_input_file(f"{path}/{name}") as part_file:
            content = pa.BufferReader(part_file.read_buffer())
        table = csv.read_csv(
            content,
            csv.ReadOptions(use_threads=False, block_size=file_size + 1),
            parse_options,
            convert_options,
        )
        keys = pa.repeat(pa.scalar(key, pa.string()), len(table))
        return pa.Table.from_arrays([*table.columns, keys], schema=layout).to_batches()

    return gathered(
        part_batch
        for batch in batches
        for entry in batch.to_pylist()
        for part_batch in read_part(*entry.values())
    )
