"""Parse a training run's JSON sidecar files. `cv_scores.json` and `cuts.json` map each model to a list of numbers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    greatest,
    lit,
    max_by,
    posexplode,
    regexp_extract,
)

from actigrade.functions.columns import nan_to_null
from actigrade.study import FOLDS

FOLD_SCORES_FILE = "cv_scores.json"
THRESHOLDS_FILE = "cuts.json"


def parse_model_lists(side_files_df: DataFrame, file_name: str) -> DataFrame:
    """Parse the `RUN/file_name` rows of a `file_path, file_text` DataFrame into `run_name, model, numbers`.

    A file that is not a JSON object of numeric arrays yields no rows. For duplicate model names, the last entry is kept.
    """
    path_pattern = rf"^([^/]+)/{re.escape(file_name)}\z"
    json_files_df = side_files_df.filter(
        col("file_path").rlike(path_pattern) & col("file_text").rlike(r"}\s*\z")
    )
    parsed = from_json(
        "file_text", "map<string, array<double>>", {"allowSingleQuotes": "false"}
    )
    entries_df = json_files_df.select(
        regexp_extract("file_path", path_pattern, 1).alias("run_name"),
        posexplode(parsed).alias("entry_no", "model", "numbers"),
    )
    return entries_df.groupBy("run_name", "model").agg(
        max_by("numbers", "entry_no").alias("numbers")
    )


def blending_weight(score: Column) -> Column:
    """Return a fold's blending weight: its validation score, or 0 if the score is negative or null."""
    return greatest(score, lit(0.0))


def parse_fold_scores(side_files_df: DataFrame) -> DataFrame:
    """Return `run_name, model, fold, score, weight` for every fold score of every run."""
    entries_df = parse_model_lists(side_files_df, FOLD_SCORES_FILE).select(
        "run_name", "model", posexplode("numbers").alias("position", "number")
    )
    score = nan_to_null(col("number"))
    return entries_df.select(
        "run_name",
        "model",
        (col("position") + 1).alias("fold"),
        score.alias("score"),
        blending_weight(score).alias("weight"),
    )


def get_run_fold_scores(
    side_files_df: DataFrame, run_name: str, models: Sequence[str]
) -> dict[str, list[float | None]]:
    """Return a run's fold scores for the given models, in fold order."""
    scores_df = parse_model_lists(side_files_df, FOLD_SCORES_FILE)
    filtered_df = scores_df.filter(
        (col("run_name") == run_name) & col("model").isin(*models)
    )
    return dict(
        filtered_df.select("model", F.slice("numbers", 1, len(FOLDS))).collect()
    )


def get_run_thresholds(side_files_df: DataFrame, run_name: str) -> DataFrame:
    """Return the thresholds saved by a run as `model, cuts`."""
    thresholds_df = parse_model_lists(side_files_df, THRESHOLDS_FILE)
    return thresholds_df.filter(col("run_name") == run_name).select(
        "model", col("numbers").alias("cuts")
    )
