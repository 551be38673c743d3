"""PCA whitening: project embeddings onto their top principal components and scale each to unit variance.

Spark deduplicates the vectors, sums them, and aggregates the outer products of the centred vectors. Only the covariance
matrix, whose size depends only on the dimension, is collected to the driver and decomposed by spectrum slicing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, forall, posexplode
from pyspark.sql.types import IntegralType

from actigrade.functions.columns import named
from actigrade.llm.spectrum import compute_top_eigenpairs
from actigrade.llm.texts import list_array
from actigrade.runtime import materialize

EMBEDDING = "embedding"

# Above this dimension, the covariance matrix would exceed 128 MB.
MAX_DIMENSION = 4096


@dataclass(frozen=True)
class WhiteningModel:
    """Parameters fitted on `n` vectors. `sums` are exact for integer vectors; `components` are stored as rows."""

    n: int
    sums: list[int] | list[float]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        """The mean of the training vectors."""
        return np.array([total / self.n for total in self.sums])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)


def deduplicate_vectors(df: DataFrame, column: str = EMBEDDING) -> DataFrame:
    """Deduplicate and checkpoint the valid vectors as `embedding`, so that duplicates cannot dominate a fit.

    A vector is valid if it is non-null, has no null, NaN or infinite elements, and has the most common length among
    distinct such vectors (the longer on a tie). Duplicates are reduced map-side before the shuffle.
    """
    vectors_df = materialize(
        df.select(named(column).alias(EMBEDDING))
        .filter(_is_finite(col(EMBEDDING)))
        .distinct()
    )
    length_counts_df = vectors_df.groupBy(F.size(EMBEDDING).alias("length")).count()
    most_common = length_counts_df.orderBy(desc("count"), desc("length")).first()
    return vectors_df.filter(
        F.size(EMBEDDING) == (most_common.length if most_common else 0)
    )


def fit_whitening(vectors_df: DataFrame, n_components: int = 16) -> WhiteningModel:
    """Fit up to `n_components` principal components, by descending variance, on all rows from `deduplicate_vectors`.

    Uses the population covariance. Zero-variance directions cannot be whitened and are dropped, so fewer than two
    vectors yield no components. Tied variances get an arbitrary orthonormal basis, fixed for a given covariance.
    """
    is_integral = isinstance(
        vectors_df.schema[EMBEDDING].dataType.elementType, IntegralType
    )
    elements_df = vectors_df.select(posexplode(EMBEDDING).alias("place", "entry"))
    sum_expr = F.sum(col("entry").cast("decimal(20)" if is_integral else "double"))
    totals = (
        elements_df.groupBy("place")
        .agg(count("*"), sum_expr)
        .orderBy("place")
        .limit(MAX_DIMENSION + 1)
        .collect()
    )
    if len(totals) > MAX_DIMENSION:
        raise ValueError(
            f"Vectors of over {MAX_DIMENSION} dimensions can't be whitened"
        )
    n = totals[0][1] if totals else 0
    sums = [int(total) if is_integral else total for _, _, total in totals]
    covariance = compute_covariance(
        vectors_df, EMBEDDING, np.array([total / n for total in sums])
    )
    return WhiteningModel(
        n, sums, *compute_top_eigenpairs(covariance, n_components), covariance.trace()
    )


def compute_covariance(
    vectors_df: DataFrame, column: str, approx_mean: np.ndarray
) -> np.ndarray:
    """Compute the population covariance, given an approximate mean. Each task emits one matrix of partial sums."""
    size = len(approx_mean) + 1

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            # Append a column of ones to also get the row count and the residual mean.
            centred = np.column_stack(
                [
                    _as_matrix(batch[0], len(approx_mean)) - approx_mean,
                    np.ones(len(batch)),
                ]
            )
            sums += centred.T @ centred
        cell_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch(
            {"cell": cell_indices, "amount": sums.ravel()[cell_indices]}
        )

    partial_sums_df = vectors_df.select(named(column)).mapInArrow(
        sum_outer_products, "cell long, amount double"
    )
    cell_sums = partial_sums_df.groupBy("cell").sum("amount").toArrow()
    upper = np.zeros((size, size))
    upper.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    moments = (upper + np.triu(upper, 1).T) / max(upper[-1, -1], 1)
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def whiten(df: DataFrame, model: WhiteningModel, column: str = EMBEDDING) -> DataFrame:
    """Add `whitened`: the centred vector projected onto each component, divided by that component's standard deviation.

    Rows are dropped if the vector is null, has a null, NaN or infinite element, or differs from the model's dimension.
    The rest are transformed independently, without a shuffle, so duplicate rows and null ids are preserved. An existing
    `whitened` column is replaced and all others are kept. Empty input produces an empty result.
    """
    mean = model.mean
    projection = model.components.T / np.sqrt(model.variances)

    def project(vectors):
        whitened = (_as_matrix(vectors, len(mean)) - mean) @ projection
        return list_array(
            np.arange(len(vectors) + 1) * projection.shape[1], whitened.ravel()
        )

    valid_df = df.filter(
        (F.size(named(column)) == len(mean)) & _is_finite(named(column))
    )
    return valid_df.withColumn(
        "whitened", arrow_udf(project, "array<double>")(named(column))
    )


def identity_error(vectors_df: DataFrame, model: WhiteningModel) -> float:
    """Whiten `deduplicate_vectors` output and return its covariance's maximum absolute deviation from the identity."""
    n_components = len(model.variances)
    covariance = compute_covariance(
        whiten(vectors_df, model), "whitened", np.zeros(n_components)
    )
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def _is_finite(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def _as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)
