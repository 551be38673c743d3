"""DataFrame helpers shared by the corpus operators. All of them avoid partition skew from hot keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from actigrade.functions.columns import columns_except, named
from actigrade.llm.texts import DOC_ID, TEXT
from actigrade.runtime import materialize, small_table

ROW_ID = "row"
MAX_BROADCAST_IDS = 1_000_000


def checkpoint_with_row_id(df: DataFrame) -> DataFrame:
    """Add a `row` id that is unique even for duplicate rows, and checkpoint to keep it stable across task retries."""
    return materialize(df.withColumn(ROW_ID, monotonically_increasing_id()))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def content_key(*extra_cols: str) -> Column:
    """Build a compact, non-null document key that distinguishes different texts with the same id."""
    return struct(col(DOC_ID), xxhash64(TEXT).alias("text_hash"), *extra_cols)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_documents_by_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Join each row of `selected_keys` to one document whose `key` matches its `key` column, adding its other columns.

    Documents are deduplicated by key before the shuffle, so each text is shuffled once.
    """
    docs = docs.drop(*columns_except(selected_keys, "key"))
    key_col = make_unique_column_name(docs, "key")
    rank_col = make_unique_column_name(docs, "place")
    tiebreaker = struct(*map(named, columns_except(docs, TEXT))).cast("string")
    rank = row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    # The join key types must match, including nullability, or the join would add a cast and reshuffle the texts.
    keyed = docs.withColumn(key_col, key.cast(selected_keys.schema["key"].dataType))
    deduplicated = keyed.withColumn(rank_col, rank).filter(col(rank_col) == 1)
    return deduplicated.join(
        selected_keys.withColumnRenamed("key", key_col), key_col
    ).drop(key_col, rank_col)


def filter_kept_documents(
    docs: DataFrame, key: Column, keep_flags: DataFrame
) -> DataFrame:
    """Return the documents marked as kept in `keep_flags`, which has one `key, kept` row per document.

    Each key must contain `doc_id` and be kept at most once. If no more than `MAX_BROADCAST_IDS` ids have dropped rows,
    they are broadcast to avoid shuffling the texts; otherwise a shuffle join is used, in which Spark splits skewed
    ids. The full `key` is only compared for ids that have both kept and dropped rows.
    """
    id_col = make_unique_column_name(docs, "losing_id")
    by_id = keep_flags.groupBy(col("key")[DOC_ID].alias(id_col))
    flags_by_id = by_id.agg(
        bool_and("kept").alias("all_kept"), bool_or("kept").alias("some_kept")
    )
    affected_ids = materialize(flags_by_id.filter("NOT all_kept"))
    num_affected, num_partially_kept = affected_ids.agg(
        count("*"), count_if("some_kept")
    ).first()

    def join_ids(ids: DataFrame, how: str) -> DataFrame:
        lookup = (
            broadcast(ids.select(id_col))
            if num_affected <= MAX_BROADCAST_IDS
            else ids.select(id_col)
        )
        return docs.join(lookup, col(DOC_ID).eqNullSafe(col(id_col)), how)

    fully_kept = join_ids(affected_ids, "left_anti")
    if not num_partially_kept:
        return fully_kept
    partially_kept = join_ids(affected_ids.filter("some_kept"), "left_semi")
    return fully_kept.union(
        select_documents_by_key(
            partially_kept, key, keep_flags.filter("kept").select("key")
        )
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join a skewed DataFrame to `lookup`, which must have one row per `join_key`.

    Rows are salted with a hash of `salt_by` to spread hot keys across partitions. Lookup rows are replicated only for
    the salts that occur with their key, so rare keys add no overhead. `df` is read twice and should be checkpointed.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df)))
    )
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], "left").drop("salt")


def with_running_total(
    df: DataFrame, order_by: Sequence[str | Column], value: Column, output_col: str
) -> DataFrame:
    """Sort globally by `order_by`, which must have no ties, and add an inclusive running total of the integer `value`.

    Requires one range shuffle. Only per-partition totals are collected, to compute each partition's starting offset.
    """
    ordered = (
        df.withColumn(output_col, value.cast("long"))
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    partitioned = materialize(ordered.withColumn("range_no", spark_partition_id()))
    partition_totals = dict(
        sorted(partitioned.groupBy("range_no").agg(F.sum(output_col)).collect())
    )
    start_offsets = dict(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )

    def add_running_total(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offsets = dict(start_offsets)
        for batch in batches:
            partition_id = batch["range_no"][0].as_py()
            totals = offsets[partition_id] + batch[output_col].to_numpy().cumsum()
            offsets[partition_id] = totals[-1]
            yield batch.set_column(
                batch.schema.get_field_index(output_col), output_col, pa.array(totals)
            ).drop_columns("range_no")

    return partitioned.mapInArrow(add_running_total, ordered.schema.toNullable())


def with_file_order_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based index ordered by Parquet file path and position within the file, without shuffling rows.

    Only per-file counts are collected. Falls back to partition order if `df` is not read directly from Parquet.
    """
    try:
        df.select("_metadata.row_index")
        part, index = col("_metadata.file_path"), col("_metadata.row_index")
    except AnalysisException:
        df, part, index = (
            materialize(df),
            spark_partition_id(),
            monotonically_increasing_id(),
        )
    with_position = df.withColumn(
        output_col, struct(part.alias("part"), index.alias("index"))
    )
    part_stats = sorted(
        with_position.groupBy(f"{output_col}.part")
        .agg(F.min(f"{output_col}.index"), count("*"))
        .collect()
    )
    starts = accumulate((num_rows for _, _, num_rows in part_stats), initial=0)
    offsets = [
        (str(part), start - min_index)
        for (part, min_index, _), start in zip(part_stats, starts)
    ]
    part_col = make_unique_column_name(with_position, "part")
    offset_col = make_unique_column_name(with_position, "shift")
    lookup = broadcast(
        small_table(df.sparkSession, offsets, f"{part_col} string, {offset_col} long")
    )
    joined = with_position.join(
        lookup, col(f"{output_col}.part").cast("string") == col(part_col)
    )
    return joined.withColumn(
        output_col, col(f"{output_col}.index") + col(offset_col)
    ).drop(part_col, offset_col)


def bounded_sample(
    df: DataFrame, limit: int, sample_hash: Column, stratum: Column | None = None
) -> DataFrame:
    """Sample at most `limit` rows with the lowest 64-bit `sample_hash`, using an equal quota per `stratum`.

    Rows are pre-filtered by a hash threshold derived from the row counts, so little more than `limit` rows are sorted.
    """
    hashed = df.withColumns(
        {
            "draw": sample_hash,
            "stratum": lit("") if stratum is None else stratum.cast("string"),
        }
    )
    stratum_counts = hashed.groupBy("stratum").count().limit(limit + 1).collect()
    if len(stratum_counts) > limit:
        raise ValueError(f"A sample of {limit} rows can't hold a row of every class")
    if not stratum_counts:
        return df
    quota = limit // len(stratum_counts)
    strata, sizes = (lit([row[field] for row in stratum_counts]) for field in range(2))
    fraction = (1.2 * quota + 100) / map_from_arrays(strata, sizes)[col("stratum")]
    candidates = hashed.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
    if stratum is None:
        return candidates.orderBy("draw").limit(limit).select(*df.columns)
    rank = row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= quota)
        .select(*df.columns)
    )
