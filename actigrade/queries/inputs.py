"""Readers for the input tables in a study directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actigrade.operators.cleaning import filter_labelled
from actigrade.plans.subjects import load_prepared_subjects
from actigrade.study import KEY, LABEL

ROOTS = ("train", "test")
CURRENT_RUN = "current"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a study table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a study table."""
    return f"{data_dir}/{name}.parquet"


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `id, sii` for the labelled training subjects."""
    return filter_labelled(table(spark, data_dir, "subjects_train")).select(KEY, LABEL)


def load_prepared_table(
    spark: SparkSession, data_dir: str, name: str = "subjects_train"
) -> DataFrame:
    """Load a subject table and preprocess it into model input."""
    return load_prepared_subjects(
        spark, table_path(data_dir, name), table_path(data_dir, "data_dictionary")
    )
