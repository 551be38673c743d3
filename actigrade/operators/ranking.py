"""Exact global ranking without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from actigrade.runtime import materialize
from actigrade.sources.tables import ROW_NO, with_file_order
from actigrade.study import KEY


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row number and return the DataFrame with its row count. `order_by` must have no ties.

    An unpartitioned window would sort in a single task. Instead, Spark range-partitions on all of `order_by`,
    which splits the data even when the leading key is skewed. Each partition numbers its own rows, and the
    partition sizes determine the offsets. The sorted rows are checkpointed because recomputing the sort would
    sample different range boundaries.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    numbered_df = materialize(sorted_df)
    partition_stats = sorted(
        numbered_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    start_rows = list(accumulate((size for _, _, size in partition_stats), initial=0))
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, start_rows)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_number = expr(f"_serial + array({offsets_sql})[_range]")
    return (
        numbered_df.withColumn(output_column, row_number).drop("_range", "_serial"),
        start_rows[-1],
    )


def ensure_id_column(df: DataFrame) -> DataFrame:
    """Add a zero-based `id` column in file order, unless `df` already has one."""
    if KEY in df.columns:
        return df
    return with_global_row_number(with_file_order(df), [ROW_NO], KEY)[0].drop(ROW_NO)


def with_rank(
    report_df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based rank, `place`, to a small report whose groups have one row per column, class or feature."""
    return report_df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )


def with_bucket_index(
    df: DataFrame,
    output_column: str,
    num_edges: int,
    is_past_edge: Callable[[Column], Column],
) -> DataFrame:
    """Add a bucket index: the count of sorted edges, indexed 1 to `num_edges`, for which `is_past_edge(index)` holds.

    This is a binary search unrolled into one projection per bit, so a thousand edges cost ten comparisons
    per row, all in generated code.
    """
    df = df.withColumn(output_column, lit(0))
    for bit in reversed(range(num_edges.bit_length())):
        candidate = col(output_column) + (1 << bit)
        df = df.withColumn(
            output_column,
            when(
                (candidate <= num_edges) & is_past_edge(candidate), candidate
            ).otherwise(col(output_column)),
        )
    return df
