"""Streaming sources and sinks.

Each query has its own output folder with `table` and `checkpoint` subfolders. Restarting with the same folder
resumes from the checkpoint. Without an `interval`, the query processes all available data and then stops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from actigrade.sources.keyed_table import KeyedTable


def read_parquet_stream(
    spark: SparkSession,
    input_folder: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read incoming Parquet files from a folder as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_folder)


def append_rows(
    df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's commit log ensures readers see each batch exactly once."""
    return _start_query(
        df.writeStream.format("parquet").option("path", f"{folder}/table"),
        folder,
        interval,
    )


def upsert_changes(
    agg_df: DataFrame, keys: Sequence[str], folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch.

    Batches contain totals rather than deltas, so retrying a write after a failure is idempotent.
    """
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        _make_batch_upserter(folder, keys, lambda df: df)
    )
    return _start_query(writer, folder, interval)


def publish_report(
    agg_df: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """After each micro-batch, upsert a report built from the complete output of a small streaming aggregation."""
    writer = agg_df.writeStream.outputMode("complete").foreachBatch(
        _make_batch_upserter(folder, keys, build_report)
    )
    return _start_query(writer, folder, interval)


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stream's output table as of the last committed micro-batch."""
    keyed_table = KeyedTable(spark, f"{folder}/table")
    return (
        keyed_table.read()
        if keyed_table.exists()
        else spark.read.parquet(keyed_table.path)
    )


def _make_batch_upserter(
    folder: str, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    return lambda batch_df, _: KeyedTable(
        batch_df.sparkSession, f"{folder}/table"
    ).upsert(transform(batch_df), keys)


def _start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
