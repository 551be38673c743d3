"""Fit the three score thresholds (cuts) that maximise the quadratic weighted kappa of the predicted classes.

Kappa is a step function of the cuts, so a general-purpose optimiser stalls and rescans all rows on each trial.
Instead, Spark aggregates each group into label counts over about 2,000 score buckets, in two passes regardless
of the number of rows and groups. The optimal cuts between those buckets are then found exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    percentile_approx,
    sort_array,
    try_element_at,
)
from pyspark.sql.types import StructType

from actigrade.functions.ordinal import class_by_cuts
from actigrade.operators.ranking import with_bucket_index
from actigrade.runtime import broadcast_if_small
from actigrade.study import CLASSES, DEFAULT_THRESHOLDS, LABEL

CUT_COLUMNS = ("cut_1", "cut_2", "cut_3")

# Compute quantiles per class so that the score ranges of rare classes also get fine-grained buckets.
EDGES_PER_CLASS = 511
MAX_BROADCAST_GROUPS = 1_000

_RESULT_SCHEMA = (
    "n bigint, cut_1 double, cut_2 double, cut_3 double, default_qwk double, qwk double"
)


def fit_cuts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit cuts per group of a `sii, pred` table, returning `n`, `cut_1..3`, their exact `qwk` and `default_qwk`.

    The default cuts are kept unless the fitted ones are strictly better.
    """
    percentiles = expr(
        f"array({', '.join(f'{step / EDGES_PER_CLASS}D' for step in range(EDGES_PER_CLASS))})"
    )
    class_edges_df = scored_df.groupBy(*keys, LABEL).agg(
        percentile_approx("pred", percentiles, 4 * EDGES_PER_CLASS).alias("edges")
    )
    edges_df = class_edges_df.groupBy(*keys).agg(
        sort_array(flatten(collect_list("edges"))).alias("edges")
    )
    bucketed_df = with_bucket_index(
        scored_df.join(broadcast_if_small(edges_df, MAX_BROADCAST_GROUPS), list(keys)),
        "edges_passed",
        len(CLASSES) * EDGES_PER_CLASS,
        lambda edge_index: try_element_at("edges", edge_index) <= col("pred"),
    )
    histogram_df = bucketed_df.groupBy(
        *keys,
        "edges_passed",
        class_by_cuts(col("pred")).alias("default_class"),
        col(LABEL).cast("int").alias("actual"),
    ).agg(
        count("*").alias("n"), F.min("pred").alias("low"), F.max("pred").alias("high")
    )
    schema = StructType(
        [*scored_df.select(*keys).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    column_names = schema.names
    return histogram_df.groupBy(*keys).applyInPandas(
        lambda group_key, pdf: pd.DataFrame(
            [(*group_key, *_fit_group_cuts(pdf))], columns=column_names
        ),
        schema,
    )


def apply_cuts(
    scored_df: DataFrame, cuts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `pred_class` and `cut_1..3` to each row from its group's fitted cuts."""
    joined_df = scored_df.join(
        broadcast_if_small(cuts_df.select(*keys, *CUT_COLUMNS)), list(keys)
    )
    pred_class = class_by_cuts(col("pred"), list(map(col, CUT_COLUMNS)))
    return joined_df.select(
        *scored_df.columns, pred_class.alias("pred_class"), *CUT_COLUMNS
    )


def _fit_group_cuts(histogram_pdf: pd.DataFrame) -> tuple:
    """Fit cuts to one group's score histogram and return a row matching `_RESULT_SCHEMA`."""
    by_bucket = histogram_pdf.groupby(["edges_passed", "default_class"])
    bounds_pdf = by_bucket.agg(low=("low", "min"), high=("high", "max")).reset_index()
    low = bounds_pdf["low"].to_numpy()
    high = bounds_pdf["high"].to_numpy()
    counts = np.zeros((len(bounds_pdf), len(CLASSES)))
    np.add.at(
        counts,
        (by_bucket.ngroup().to_numpy(), histogram_pdf["actual"].to_numpy()),
        histogram_pdf["n"].to_numpy(),
    )

    midpoints = np.maximum(high[:-1] / 2 + low[1:] / 2, np.nextafter(high[:-1], np.inf))
    candidate_cuts = np.concatenate(
        [[low[0] - 1], midpoints, [np.nextafter(high[-1] + 1, np.inf)]]
    )
    cuts = candidate_cuts[_find_best_cut_indices(counts)]
    default_kappa = _compute_kappa(counts, bounds_pdf["default_class"].to_numpy())
    kappa = _compute_kappa(counts, np.searchsorted(cuts, low, side="right"))
    if not kappa > default_kappa:
        cuts, kappa = DEFAULT_THRESHOLDS, default_kappa
    return int(histogram_pdf["n"].sum()), *cuts, default_kappa, kappa


def _find_best_cut_indices(counts: np.ndarray) -> np.ndarray:
    """Return the number of buckets below each optimal cut.

    With ordered cuts, kappa's numerator and denominator are both sums of one term per cut. For a fixed
    ratio, each cut can therefore be optimised independently. Iterating with the updated ratio
    (Dinkelbach, 1967) converges to the global maximum in a few steps.
    """
    labels = np.flatnonzero(counts.sum(axis=0))
    ranks = np.arange(len(labels))
    counts_above = np.vstack(
        [counts[::-1, labels].cumsum(axis=0)[::-1], np.zeros(len(labels))]
    )
    rows_above = counts_above.sum(axis=1)
    mean_rank = counts_above[0] @ ranks / rows_above[0]
    agreement_terms = 2 * (counts_above @ ranks - mean_rank * rows_above)
    chance_terms = np.outer(2 * ranks[1:] - 1 - 2 * mean_rank, rows_above)

    best_indices = np.zeros(len(labels) - 1, dtype=int)
    best_kappa = 0.0
    while len(best_indices):
        indices = np.sort((agreement_terms - best_kappa * chance_terms).argmax(axis=1))
        kappa = agreement_terms[indices].sum() / (
            counts_above[0] @ ranks**2 + chance_terms[ranks[:-1], indices].sum()
        )
        if kappa <= best_kappa:
            break
        best_indices, best_kappa = indices, kappa
    # A class that never occurs as a label gets an empty interval.
    return np.array([0, *best_indices, len(counts)])[
        np.searchsorted(labels, CLASSES[1:])
    ]


def _compute_kappa(counts: np.ndarray, bucket_classes: np.ndarray) -> float:
    """Compute quadratic weighted kappa from each bucket's predicted class; NaN if only one class is observed."""
    confusion = counts.T @ np.eye(len(CLASSES))[bucket_classes]
    actual = confusion.sum(axis=1)
    predicted = confusion.sum(axis=0)
    ranks = np.cumsum(actual + predicted > 0)
    if ranks[-1] < 2:
        return np.nan
    weights = np.subtract.outer(ranks, ranks) ** 2
    return 1 - (weights * confusion).sum() * confusion.sum() / (
        actual @ weights @ predicted
    )
