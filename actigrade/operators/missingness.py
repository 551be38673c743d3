"""Missing-value statistics per column, subject and sensor signal."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile,
    stddev_samp,
    try_divide,
    try_multiply,
    when,
)

from actigrade.functions.columns import (
    columns_except,
    parse_number,
    quoted,
    replace_nan_with_null,
)
from actigrade.operators.ranking import with_rank
from actigrade.runtime import materialize, small_table
from actigrade.sources.series_csv import SeriesFiles
from actigrade.study import KEY

TOP_MISSING_SUBJECTS = 50
SUMMARY_STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def _percent(numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def column_missingness(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `column_name, missing_count, total_rows, missing_pct` per key in one aggregation. Supports streaming."""
    non_null_counts = expr(
        f"array({', '.join(f'count({quoted(name)})' for name in columns)})"
    )
    counts_df = (
        replace_nan_with_null(df)
        .groupBy(*keys)
        .agg(F.count("*").alias("total_rows"), non_null_counts.alias("present"))
    )
    exploded_counts = explode(map_from_arrays(lit(list(columns)), "present")).alias(
        "column_name", "present_count"
    )
    missing_count = col("total_rows") - col("present_count")
    return counts_df.select(*keys, "total_rows", exploded_counts).select(
        *keys,
        "column_name",
        missing_count.alias("missing_count"),
        "total_rows",
        _percent(missing_count, "total_rows").alias("missing_pct"),
    )


def with_row_missingness(df: DataFrame) -> DataFrame:
    """Add each row's `missing_cells` and `missing_pct`, computed over all non-key columns."""
    value_columns = columns_except(df, KEY)
    null_checks = ", ".join(f"{quoted(name)} IS NULL" for name in value_columns)
    counts_df = replace_nan_with_null(df).withColumn(
        "missing_cells", expr(f"size(array_remove(array({null_checks}), false))")
    )
    return counts_df.withColumn(
        "missing_pct", _percent("missing_cells", lit(len(value_columns)))
    )


def subject_missing_report(
    subjects: DataFrame, top_n: int = TOP_MISSING_SUBJECTS
) -> DataFrame:
    """Report columns with missing values, the `top_n` subjects by missing rate, and summary statistics of that rate.

    Returns `section, item, place, amount`. The quartiles are exact, which is cheap at any scale: the number of
    distinct rates is bounded by the column count, and Spark's percentile keeps one count per distinct value.
    """
    value_columns = columns_except(subjects, KEY)
    missingness_df = with_row_missingness(subjects)
    missing_pct = col("missing_pct")
    row_count, mean, std, quantiles, non_null_counts = missingness_df.agg(
        F.count("*"),
        avg(missing_pct),
        stddev_samp(missing_pct),
        percentile(missing_pct, [0.0, 0.25, 0.5, 0.75, 1.0]),
        expr(f"array({', '.join(f'count({quoted(name)})' for name in value_columns)})"),
    ).first()
    incomplete_columns = sorted(
        (non_null, name)
        for name, non_null in zip(value_columns, non_null_counts)
        if non_null < row_count
    )
    summary = zip(
        SUMMARY_STATISTICS, (float(row_count), mean, std, *(quantiles or [None] * 5))
    )
    report_rows = [
        *(
            ("column", name, rank, 100 * (row_count - non_null) / row_count)
            for rank, (non_null, name) in enumerate(incomplete_columns, 1)
        ),
        *(
            ("summary", statistic, rank, value)
            for rank, (statistic, value) in enumerate(summary, 1)
        ),
    ]
    order_by = [missing_pct.desc(), col(KEY)]
    top_subjects_df = with_rank(
        missingness_df.select(KEY, missing_pct).orderBy(*order_by).limit(top_n),
        order_by,
    )
    report_df = small_table(
        subjects.sparkSession,
        report_rows,
        "section string, item string, place int, amount double",
    )
    return report_df.union(
        top_subjects_df.select(
            lit("subject"), col(KEY).cast("string"), "place", missing_pct
        )
    )


def stacked_missingness(dfs: Sequence[DataFrame]) -> DataFrame:
    """Count missing values per column across several DataFrames, ranked by descending missing count.

    Rows from a DataFrame that lacks the column are reported separately as `absent_count`.
    """

    def compute_table_missingness(df: DataFrame) -> DataFrame:
        columns = columns_except(df, KEY)
        row_count_on_first_column = when(
            col("column_name") == columns[0], col("total_rows")
        )
        return column_missingness(df, columns).withColumn(
            "table_rows", row_count_on_first_column
        )

    grouped = reduce(DataFrame.union, map(compute_table_missingness, dfs)).groupBy(
        "column_name"
    )
    totals_df = grouped.agg(
        *(
            F.sum(name).alias(name)
            for name in ("missing_count", "total_rows", "table_rows")
        )
    )
    overall_row_count = expr("sum(table_rows) OVER ()")
    per_column_df = totals_df.select(
        "column_name",
        "missing_count",
        (overall_row_count - col("total_rows")).alias("absent_count"),
        overall_row_count.alias("total_rows"),
        _percent("missing_count", overall_row_count).alias("missing_pct"),
    )
    return with_rank(per_column_df, [desc("missing_count"), "column_name"])


def file_missingness(series_files: SeriesFiles) -> DataFrame:
    """Count missing cells per column across all readable sensor files, with row and file totals, in one pass.

    Line entries contribute their cell values. File entries contribute their header names, without adding to
    the missing counts, and their row and file counts under a null column name.
    """
    is_file = col("cells").isNull()
    column_names = when(
        is_file, expr("array_append(coalesce(header, array()), string(NULL))")
    ).otherwise(col("header"))
    cells = expr("coalesce(cells, array())")
    entries_df = series_files.entries.withColumns(
        {"is_file": is_file, "names": column_names, "cells": cells}
    )
    exploded_df = entries_df.selectExpr(
        "is_file",
        "status",
        "data_rows",
        "inline(arrays_zip(names, cells)) (column_name, cell)",
    )
    counts_df = exploded_df.groupBy("column_name").agg(
        count_if(~col("is_file") & parse_number(col("cell")).isNull()).alias(
            "missing_count"
        ),
        expr("coalesce(sum(IF(is_file, data_rows, 0)), 0) AS total_rows"),
        expr("count_if(is_file AND status = 'ok') AS good_files"),
        expr("count_if(is_file AND status NOT IN ('ok', 'ignored')) AS bad_files"),
    )
    counts_df = materialize(counts_df)
    total_columns = ("total_rows", "good_files", "bad_files")
    totals = counts_df.filter("column_name IS NULL").select(*total_columns).first() or (
        0,
        0,
        0,
    )
    return counts_df.filter("column_name IS NOT NULL").select(
        "column_name",
        "missing_count",
        _percent("missing_count", lit(totals[0])).alias("missing_pct"),
        *(
            lit(count).cast("bigint").alias(name)
            for name, count in zip(total_columns, totals)
        ),
    )
