"""Parse quoted CSV with column expressions and reassemble multiline records.

Whether a line break ends a record depends on all preceding quotes, which is why Spark's own reader processes a
multiline file in a single task. However, a line can only affect the "inside quotes" state in four ways: preserve it,
toggle it, or reset it to true or to false. The state after a line therefore follows from the parity of the toggles
since the last reset. This needs only running aggregates, which can be computed in parallel across a file's blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from actigrade.runtime import broadcast_if_small, materialize

# Matches a field and its trailing comma. Group 1 is the leading quoted text, if any; group 2 is the unquoted text.
FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|(?!"))([^,]*+),'

# A record extends to the next line break outside quotes. An unclosed quote extends only to the end of its line.
RAW_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
RECORD_PATTERN = rf"{RAW_FIELD_PATTERN}(?:,{RAW_FIELD_PATTERN})*+"

# Sentinel field count for a line with an unclosed quote, larger than that of any header.
UNBOUNDED_FIELD_COUNT = 2**31 - 1

# Reassembled records larger than this are treated as corrupt.
MAX_RECORD_BYTES = 1 << 24

BLOCK_KEYS = ("file_path", "block")


def parse_fields(record: Column) -> Column:
    """Split a record into unquoted fields. The slower regex runs only on records that contain a quote."""
    captures = (
        regexp_extract_all(_append_delimiter(record), lit(rf"\G{FIELD_PATTERN}"), group)
        for group in (1, 2)
    )
    unquoted = zip_with(
        *captures,
        lambda quoted, rest: concat(replace(quoted, lit('""'), lit('"')), rest),
    )
    return when(record.contains('"'), unquoted).otherwise(
        split(rtrim(record, lit("\r")), ",")
    )


def field_count(record: Column) -> Column:
    """Return the number of fields in a record, or `UNBOUNDED_FIELD_COUNT` if it has an unclosed quote."""
    quote_aware_count = when(
        _has_closed_quotes(record),
        regexp_count(_append_delimiter(record), lit(FIELD_PATTERN)),
    ).otherwise(UNBOUNDED_FIELD_COUNT)
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), quote_aware_count).otherwise(comma_count + 1)


def split_records(text: Column) -> Column:
    """Split a file's full text into records, including blank ones."""
    quote_aware_records = regexp_extract_all(
        concat(text, lit("\n")), lit(rf"\G({RECORD_PATTERN})\n"), 1
    )
    return when(text.contains('"'), quote_aware_records).otherwise(split(text, "\n"))


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines (`file_path, block, line_no, value`) into checkpointed records (`file_path, position, value`).

    `block` orders the splits of a file, and `line_no` orders the lines of a split. An entire file is dropped if it ends
    inside quotes or has a record larger than `MAX_RECORD_BYTES`. This check runs before lines are collected into records.
    """
    open_from_unquoted, open_from_quoted = (
        ~_has_closed_quotes(concat(lit(prefix), "value")) for prefix in ("", '"')
    )
    flagged_df = lines_df.withColumns(
        {
            "opens": open_from_unquoted.cast("int"),
            "decides": open_from_unquoted == open_from_quoted,
        }
    )
    toggles_df = _with_running_aggregate(
        materialize(flagged_df), "turns", F.sum, col("opens")
    )
    resets_df = _with_running_aggregate(
        toggles_df, "void_turns", F.max, expr("IF(decides, turns - opens, 0)")
    )
    boundaries_df = resets_df.withColumn("ends", expr("1 - (turns - void_turns) % 2"))
    indexed_df = _with_running_aggregate(
        boundaries_df, "ended", F.sum, col("ends")
    ).withColumn("position", expr("ended - ends"))

    is_valid = (F.max("ends") == 1) & (
        F.sum(octet_length("value") + 1) <= MAX_RECORD_BYTES
    )
    invalid_records_df = (
        indexed_df.groupBy("file_path", "position")
        .agg(is_valid.alias("sound"))
        .filter("NOT sound")
    )
    valid_lines_df = indexed_df.join(
        broadcast_if_small(invalid_records_df.select("file_path").distinct()),
        "file_path",
        "anti",
    )
    sorted_lines = sort_array(collect_list(struct("block", "line_no", "value")))[
        "value"
    ]
    return materialize(
        valid_lines_df.groupBy("file_path", "position").agg(
            array_join(sorted_lines, "\n").alias("value")
        )
    )


def _with_running_aggregate(
    lines_df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add a running sum or maximum of `value` per file, sorting lines only within each block.

    Each block is seeded with a temporary row that has a null `line_no` and holds the aggregate of all preceding blocks.
    """
    preceding_blocks_window = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*BLOCK_KEYS)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    values_df = lines_df.withColumn(output_col, value)
    block_totals_df = values_df.groupBy(*BLOCK_KEYS).agg(
        agg_func(output_col).alias(output_col)
    )
    seeded_df = values_df.unionByName(
        block_totals_df.withColumn(
            output_col, agg_func(output_col).over(preceding_blocks_window)
        ),
        allowMissingColumns=True,
    )
    return materialize(
        seeded_df.withColumn(
            output_col, agg_func(output_col).over(running_window)
        ).dropna(subset="line_no")
    )


def _has_closed_quotes(record: Column) -> Column:
    return _append_delimiter(record).rlike(rf"^(?:{FIELD_PATTERN})*+\z")


def _append_delimiter(record: Column) -> Column:
    return concat(rtrim(record, lit("\r")), lit(","))
