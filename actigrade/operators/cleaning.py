"""Drop unusable rows and columns, and impute missing values.

Fitting and applying are separate steps: a single aggregation computes per-column statistics, and the resulting
rules are applied as a plain projection to the same DataFrame, another DataFrame or a stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from actigrade.functions.columns import (
    columns_except,
    named,
    numeric_columns,
    plain_name,
    quoted,
    get_column_without_nan,
    replace_nan_with_null,
)
from actigrade.runtime import small_table
from actigrade.study import KEY, LABEL

FillValue = float | str | None

MISSING_TEXT = "Missing"
MISSING_CODE = -1.0
MAX_MISSING_RATIO = 0.3

# A numeric column is treated as categorical if its data dictionary type contains one of these substrings.
CODE_TYPE_WORDS = ("categorical", "str")

# The 13 body-composition estimates, which are too unreliable to use as features.
BODY_COMPOSITION_COLUMNS = tuple(
    f"bia_bia_{measure}"
    for measure in (
        "bmc",
        "bmr",
        "dee",
        "ecw",
        "fat",
        "ffm",
        "icw",
        "ldm",
        "lst",
        "smm",
        "tbw",
        "ffmi",
        "fmi",
    )
)

_AUDIT_SCHEMA = (
    "column_name string, treatment string, field_type string, missing_before bigint, fill_number double, "
    "missing_after bigint, rows_kept bigint, rows_dropped bigint"
)


@dataclass(frozen=True)
class ColumnDropRules:
    """Rules for dropping non-feature columns: exam seasons, the label's source assessment and an explicit list.

    Names are normalised before matching, so the header `BIA-BIA_Fat` matches `bia_bia_fat`.
    """

    suffixes: tuple[str, ...] = ("season",)
    substrings: tuple[str, ...] = ("pciat",)
    listed: tuple[str, ...] = BODY_COMPOSITION_COLUMNS

    def reason(self, column: str) -> str | None:
        """Return the first drop rule that matches the column, or None if none does."""
        name = plain_name(column)
        if name.endswith(self.suffixes):
            return "drop_suffix"
        if any(substring in name for substring in self.substrings):
            return "drop_substring"
        return "drop_listed" if name in self.listed else None

    def dropped(self, df: DataFrame) -> list[str]:
        """Return the columns to drop from `df`."""
        return [name for name in columns_except(df, KEY, LABEL) if self.reason(name)]

    def features(self, df: DataFrame) -> list[str]:
        """Return the feature columns of `df`, in order."""
        return columns_except(df, KEY, LABEL, *self.dropped(df))

    def absent_listed(self, df: DataFrame) -> list[str]:
        """Return the explicitly listed columns that are missing from `df`."""
        existing_columns = set(map(plain_name, df.columns))
        return [name for name in self.listed if name not in existing_columns]


STUDY_DROP_RULES = ColumnDropRules()


@dataclass(frozen=True)
class ColumnProfile:
    """Missing value counts per column and means of numeric columns, over the profiled rows."""

    rows: int
    rows_left_out: int
    missing: dict[str, int]
    means: dict[str, float | None]

    def missing_rates(self) -> dict[str, float]:
        """Return the fraction of missing values per column."""
        return {name: count / max(self.rows, 1) for name, count in self.missing.items()}


def has_label(df: DataFrame) -> Column:
    """Return a predicate matching labelled rows, or all rows if there is no label column."""
    return (
        get_column_without_nan(df, LABEL).isNotNull()
        if LABEL in df.columns
        else lit(True)
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Filter to labelled rows, allowing predicate pushdown. Return all rows if there is no label column."""
    return (
        df.filter(col(LABEL).isNotNull() & has_label(df)) if LABEL in df.columns else df
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], condition: Column | None = None
) -> ColumnProfile:
    """Profile `columns` in a single pass over the rows matching `condition`."""
    numeric_names = [name for name in numeric_columns(df) if name in columns]

    def build_filtered_agg(function: str, names: Sequence[str]) -> str:
        return f"array({', '.join(f'{function}({quoted(name)}) FILTER (WHERE _counts)' for name in names)})"

    flagged_df = replace_nan_with_null(df).withColumn(
        "_counts", lit(True) if condition is None else condition
    )
    total_rows, profiled_rows, non_null_counts, means = flagged_df.selectExpr(
        "count(*)",
        "count_if(_counts)",
        build_filtered_agg("count", columns),
        build_filtered_agg("avg", numeric_names),
    ).first()
    missing_counts = {
        name: profiled_rows - count for name, count in zip(columns, non_null_counts)
    }
    return ColumnProfile(
        profiled_rows,
        total_rows - profiled_rows,
        missing_counts,
        dict(zip(numeric_names, means)),
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, FillValue]) -> DataFrame:
    """Impute the given columns that exist in `df`. Numeric columns are cast to double to avoid truncating means."""

    def impute_column(name: str, fill_value: FillValue) -> Column:
        return coalesce(
            named(name).cast("string" if isinstance(fill_value, str) else "double"),
            lit(fill_value),
        )

    imputed_columns = {
        name: impute_column(name, value)
        for name, value in fill_values.items()
        if name in df.columns
    }
    return replace_nan_with_null(df).withColumns(imputed_columns)


def align_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = (KEY,)
) -> DataFrame:
    """Select `keep`, then `features` in order, casting numerics to double. Absent features are 0; nulls are kept."""
    numeric_names = numeric_columns(df)

    def build_feature_expr(name: str) -> str:
        if name not in df.columns:
            return "0D"
        return f"double({quoted(name)})" if name in numeric_names else quoted(name)

    return replace_nan_with_null(df).selectExpr(
        *map(quoted, keep),
        *(f"{build_feature_expr(name)} AS {quoted(name)}" for name in features),
    )


@dataclass(frozen=True)
class SubjectPreprocessor:
    """Preprocessor that converts a raw subject table to model input, fitted on the labelled rows."""

    profile: ColumnProfile
    field_types: Mapping[str, str | None]
    rules: ColumnDropRules = STUDY_DROP_RULES

    def treatment(self, column: str) -> tuple[str, FillValue]:
        """Return the drop or fill rule and fill value: a placeholder for text, -1 for categoricals, else the mean."""
        if reason := self.rules.reason(column):
            return reason, None
        if column not in self.profile.means:
            return "fill_text", MISSING_TEXT
        if any(
            keyword in (self.field_types.get(column) or "").lower()
            for keyword in CODE_TYPE_WORDS
        ):
            return "fill_code", MISSING_CODE
        return "fill_mean", self.profile.means[column]

    def fill_values(self) -> dict[str, FillValue]:
        """Return each feature's fill value, in order; None for a continuous feature that is entirely null."""
        return {
            name: self.treatment(name)[1]
            for name in self.profile.missing
            if not self.rules.reason(name)
        }

    def apply(self, subjects_df: DataFrame) -> DataFrame:
        """Filter to labelled rows, drop excluded columns and impute missing values."""
        filtered_df = filter_labelled(subjects_df).drop(
            *self.rules.dropped(subjects_df)
        )
        return fill_missing(filtered_df, {**self.fill_values(), LABEL: None})

    def audit(self, spark: SparkSession) -> DataFrame:
        """Return one row per profiled column with its treatment and its missing value counts before and after."""
        rows = []
        for name, missing_before in self.profile.missing.items():
            treatment, fill_value = self.treatment(name)
            missing_after = (
                None
                if self.rules.reason(name)
                else missing_before if fill_value is None else 0
            )
            fill_number = None if isinstance(fill_value, str) else fill_value
            row_counts = (self.profile.rows, self.profile.rows_left_out)
            rows.append(
                (
                    name,
                    treatment,
                    self.field_types.get(name),
                    missing_before,
                    fill_number,
                    missing_after,
                    *row_counts,
                )
            )
        return small_table(spark, rows, _AUDIT_SCHEMA)


@dataclass(frozen=True)
class FeatureCleaner:
    """Drops features with too many missing values and mean-imputes the remaining numeric ones."""

    profile: ColumnProfile
    max_missing: float = MAX_MISSING_RATIO

    def dropped(self) -> list[str]:
        """Return the features whose missing rate is strictly above `max_missing`."""
        return [
            name
            for name, rate in self.profile.missing_rates().items()
            if rate > self.max_missing
        ]

    def kept(self) -> list[str]:
        """Return the retained features, in order."""
        dropped_features = self.dropped()
        return [name for name in self.profile.missing if name not in dropped_features]

    def fill_values(self) -> dict[str, FillValue]:
        """Return the mean of each retained numeric feature."""
        return {
            name: self.profile.means[name]
            for name in self.kept()
            if name in self.profile.means
        }

    def missing_after(self) -> int:
        """Count the values still missing after imputation because their column has no mean."""
        return sum(
            self.profile.missing[name]
            for name in self.kept()
            if self.profile.means.get(name) is None
        )

    def apply(self, features_df: DataFrame) -> DataFrame:
        """Drop features above the missing rate threshold and impute missing values."""
        return fill_missing(features_df.drop(*self.dropped()), self.fill_values())
