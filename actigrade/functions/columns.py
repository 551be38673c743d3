"""Column lookup, schema validation and missing-value handling. Both NaN and null are treated as missing."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nanvl, when
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str = "the table"
) -> None:
    """Fail fast with `MissingColumnsError` if `df` is missing any of `columns`."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"Columns absent from {description}: {', '.join(missing_cols)}"
        )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so dots, hyphens and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return a column reference that treats special characters in `name` literally."""
    return col(quoted(name))


def plain_name(name: str) -> str:
    """Normalize a column name to lowercase with underscores: `Physical-Season` becomes `physical_season`."""
    return re.sub(r"\W", "_", name.lower())


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names not in `excluded`, in schema order."""
    return [name for name in df.columns if name not in excluded]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def split_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split `columns` into numeric and non-numeric lists. Non-numeric columns are treated as strings."""
    numeric_cols = numeric_columns(df)
    return [name for name in columns if name in numeric_cols], [
        name for name in columns if name not in numeric_cols
    ]


def nan_to_null(column: Column) -> Column:
    """Cast a column to double and replace NaN with null."""
    return nanvl(column.cast("double"), lit(None))


def _nan_to_null_sql(field: StructField) -> str:
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"nanvl({quoted(field.name)}, NULL)"
    return quoted(field.name)


def get_column_without_nan(df: DataFrame, name: str) -> Column:
    """Return the named column with NaN replaced by null, preserving its data type."""
    return expr(_nan_to_null_sql(df.schema[name]))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.selectExpr(
        *(f"{_nan_to_null_sql(field)} AS {quoted(field.name)}" for field in df.schema)
    )


def parse_number(column: Column) -> Column:
    """Parse a string column as double, returning null for invalid or non-finite values.

    The regex is checked first because each failed cast throws an exception internally, and a signal can be
    missing from an entire recording. Adding `number * 0` converts an overflow to NaN.
    """
    number = column.try_cast("double")
    return when(column.rlike(DECIMAL_PATTERN), nan_to_null(number + number * 0))


def parse_integer(column: Column, spark_type: str) -> Column:
    """Parse strings such as `3` or `3.0` as integers of `spark_type`, returning null if invalid or out of range."""
    number = parse_number(column)
    return when(column.rlike(INTEGER_PATTERN), column.try_cast(spark_type)).when(
        number % 1 == 0, number.try_cast(spark_type)
    )
