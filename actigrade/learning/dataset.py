"""Encode a subject table as model input: one feature vector per subject, with its label and fold."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from actigrade.functions.columns import (
    columns_except,
    named,
    quoted,
    require_columns,
    split_columns_by_type,
)
from actigrade.operators.cleaning import filter_labelled, profile_columns
from actigrade.operators.folds import ClassCounts, with_stratified_folds
from actigrade.runtime import concurrently, materialize, release_shuffles
from actigrade.study import KEY, LABEL, SEED

FEATURES = "features"
VECTOR = "_vector"

# String columns whose combined cardinality exceeds this are rejected as likely identifiers or free text.
MAX_INDICATORS = 10_000

# Trees search a sparse vector's indices at every node. Up to this vector size, converting to dense first is cheaper.
MAX_UNPACKED_SLOTS = 1_000

# Rows per task for single-pass jobs such as scoring. Tree learners make many passes and need larger partitions.
ROWS_PER_PARTITION = 10_000

# Each task deserializes its own copy of a classifier or array-backed trees, so it needs many rows to amortize that.
ROWS_PER_CLASSIFYING_TASK = 50_000

# At or above this row count, shuffle files from preprocessing are released before training writes more.
MIN_ROWS_TO_RELEASE = 100_000


@dataclass(frozen=True)
class FeatureSpace:
    """A model's input features and their numeric encoding, saved with the model.

    String features are one-hot encoded over all their `categories`, however rare; unseen or missing values encode
    as all zeros. Hash lookups and sparse vectors keep the time and space per row independent of cardinality.
    Remaining missing numeric values are imputed with the training means in `gap_values`.
    """

    names: list[str]
    categories: dict[str, list[str]]
    gap_values: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> FeatureSpace:
        """Learn the categories and imputation values for the given columns."""
        numeric_cols, string_cols = split_columns_by_type(df, feature_cols)
        profile, categories = concurrently(
            df.sparkSession,
            lambda: profile_columns(df, numeric_cols),
            lambda: _collect_categories(df, string_cols),
        )
        return cls(
            list(feature_cols),
            categories,
            {name: mean or 0.0 for name, mean in profile.means.items()},
        )

    def slots(self) -> list[str]:
        """Return the feature name for each vector slot."""
        return [name for name in self.names for _ in self.categories.get(name, [name])]

    def slot_categories(self) -> list[str | None]:
        """Return the category that each vector slot encodes, or None for a numeric feature."""
        return [
            category
            for name in self.names
            for category in self.categories.get(name, [None])
        ]

    def by_feature(self, slot_values: Sequence[float]) -> dict[str, float]:
        """Sum per-slot values by feature."""
        totals = dict.fromkeys(self.names, 0.0)
        for name, value in zip(self.slots(), slot_values, strict=True):
            totals[name] += value
        return totals

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `features` array of numeric values and category indices, and its assembled vector.

        A missing column is treated as 0.
        """
        return self.assemble(self.with_features(df))

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the `features` array without assembling the vector."""
        indexed_df, feature_exprs = df, []
        for name in self.names:
            value_sql = quoted(name) if name in df.columns else "0"
            if indexer := self._indexers.get(name):
                indexed_df = indexer.transform(
                    indexed_df.withColumn(
                        indexer.getInputCol(), expr(f"string({value_sql})")
                    )
                )
                feature_exprs.append(indexer.getOutputCol())
            elif name in self.categories:
                feature_exprs.append("0D")
            else:
                feature_exprs.append(
                    f"coalesce(nanvl(try_cast({value_sql} AS double), NULL), {self.gap_values[name]!r}D)"
                )
        features_df = indexed_df.withColumn(
            FEATURES, expr(f"array({', '.join(feature_exprs)})")
        )
        return features_df.drop(*columns_except(indexed_df, *df.columns))

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the model input vector, assembled from the `features` array.

        The encoder marks indicators as binary, so trees can split on a rare one even if MLlib's sample misses it.
        """
        value_exprs, input_cols, one_hot_cols = [], [], {}
        for index, name in enumerate(self.names):
            value_col, metadata = f"_value{index}", {}
            if categories := self.categories.get(name):
                # The index after the last category represents all other values, and the encoder drops it.
                metadata = {
                    "ml_attr": {"type": "nominal", "num_vals": len(categories) + 1}
                }
                one_hot_cols[value_col] = f"_indicators{index}"
            if categories != []:
                value_exprs.append(
                    col(FEATURES)[index].alias(value_col, metadata=metadata)
                )
                input_cols.append(one_hot_cols.get(value_col, value_col))
        expanded_df = df.drop(VECTOR).select("*", *value_exprs)
        if one_hot_cols:
            encoder = OneHotEncoder(
                inputCols=list(one_hot_cols), outputCols=list(one_hot_cols.values())
            )
            expanded_df = encoder.fit(expanded_df).transform(expanded_df)
        return (
            VectorAssembler(inputCols=input_cols, outputCol=VECTOR)
            .transform(expanded_df)
            .drop(*input_cols, *one_hot_cols)
        )

    @cached_property
    def _indexers(self) -> dict[str, StringIndexerModel]:
        return {
            name: StringIndexerModel.from_labels(
                categories, f"_text{index}", f"_code{index}", handleInvalid="keep"
            )
            for index, (name, categories) in enumerate(self.categories.items())
            if categories
        }


def _collect_categories(
    df: DataFrame, string_cols: Sequence[str]
) -> dict[str, list[str]]:
    if not string_cols:
        return {}
    strings_df = df.select(*(named(name).cast("string") for name in string_cols))
    categories_df = (
        strings_df.unpivot([], None, "feature", "category").dropna().distinct()
    )
    category_rows = sorted(categories_df.limit(MAX_INDICATORS + 1).collect())
    if len(category_rows) > MAX_INDICATORS:
        name, cardinality = (
            categories_df.groupBy("feature").count().orderBy(desc("count")).first()
        )
        raise ValueError(
            f"The text column {name} has {cardinality} distinct values and can't be a category; leave it out"
        )
    return {
        name: [row.category for row in category_rows if row.feature == name]
        for name in string_cols
    }


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training data (`id, fold, sii, features` and the feature vector), shared across fits."""

    rows: DataFrame
    space: FeatureSpace
    counts: ClassCounts

    @classmethod
    def of(
        cls,
        subjects_df: DataFrame,
        features: Sequence[str] | None = None,
        seed: int = SEED,
    ) -> TrainingSet:
        """Encode the labelled subjects, using all feature columns by default. Assign stratified folds if absent."""
        require_columns(
            subjects_df, [KEY, LABEL, *(features or ())], "the training table"
        )
        feature_cols = (
            columns_except(subjects_df, KEY, LABEL, "fold")
            if features is None
            else features
        )
        labelled_df = filter_labelled(subjects_df).withColumn(
            LABEL, col(LABEL).cast("double")
        )
        if "fold" not in labelled_df.columns:
            labelled_df = with_stratified_folds(labelled_df, seed)
        counts, space = concurrently(
            labelled_df.sparkSession,
            lambda: ClassCounts.of(labelled_df),
            lambda: FeatureSpace.fit(labelled_df, feature_cols),
        )
        if not counts.rows():
            raise ValueError("There are no labelled subjects to learn from")
        encoded_df = space.with_features(labelled_df).select(
            KEY, "fold", LABEL, FEATURES
        )
        encoded_df = materialize(
            space.assemble(
                _repartition_deterministically(
                    encoded_df, _get_num_partitions(counts.rows())
                )
            )
        )
        if counts.rows() >= MIN_ROWS_TO_RELEASE:
            release_shuffles(encoded_df.sparkSession)
        return cls(encoded_df, space, counts)

    def training_side(self, held_out: int | None) -> DataFrame:
        """Return the rows outside the held-out fold, or all rows if `held_out` is None."""
        return (
            self.rows if held_out is None else self.rows.filter(col("fold") != held_out)
        )

    def fold(self, fold_id: int) -> DataFrame:
        """Return the rows in the given fold."""
        return self.rows.filter(col("fold") == fold_id)

    def packed(self, max_partitions: int) -> TrainingSet:
        """Return the training set in at most `max_partitions` partitions. Repartitioning drops `features`."""
        if _get_num_partitions(self.counts.rows()) <= max_partitions:
            return self
        return replace(
            self,
            rows=materialize(
                _repartition_deterministically(self.rows, max_partitions).drop(FEATURES)
            ),
        )


def coalesce_for_classifier(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce `df` into partitions sized for scoring with a classifier or array-backed trees, without a shuffle."""
    return df.coalesce(max(2, math.ceil(row_count / ROWS_PER_CLASSIFYING_TASK)))


def _get_num_partitions(row_count: int) -> int:
    return max(2, math.ceil(row_count / ROWS_PER_PARTITION))


def _repartition_deterministically(df: DataFrame, num_partitions: int) -> DataFrame:
    """Partition and sort rows by their content alone, so that MLlib's bagging is reproducible.

    Sorting also groups rows that reach the same tree nodes, which cuts a forest's runtime by about 20%.
    """
    return df.repartition(num_partitions, KEY).sortWithinPartitions(
        LABEL, FEATURES, KEY
    )
