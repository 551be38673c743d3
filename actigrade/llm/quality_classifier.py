"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) uses per-feature learning rates, and its L1 penalty leaves most
weights at exactly zero. Scoring takes the sparse dot product of a text's features with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from actigrade.llm.frames import bounded_sample
from actigrade.llm.texts import (
    DOC_ID,
    HASH_MULTIPLIER,
    TEXT,
    Texts,
    list_array,
    with_computed_text_columns,
)

# Replaces any word equal to the previous one, so consecutive repeats share a feature regardless of the word.
REPEAT_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" ditto "))


@dataclass(frozen=True)
class ClassifierSettings:
    """Feature and training settings. `max_examples` caps the training set size and `hash_bits` the model size."""

    max_ngram: int = 2
    hash_bits: int = 20
    max_examples: int = 10_000
    epochs: int = 5
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A sparse model of non-zero weights and their feature indices. Index `2 ** hash_bits` is the intercept."""

    features: np.ndarray
    weights: np.ndarray
    settings: ClassifierSettings

    def export(self) -> dict:
        """Return the model as a JSON-serialisable dict."""
        return {
            "features": self.features.tolist(),
            "weights": self.weights.tolist(),
            "settings": asdict(self.settings),
        }

    @classmethod
    def restore(cls, exported: Mapping) -> QualityModel:
        """Rebuild a model from the output of `export`."""
        features = np.array(exported["features"], np.int64)
        weights = np.array(exported["weights"])
        return cls(features, weights, ClassifierSettings(**exported["settings"]))


def hash_ngrams(
    texts: Texts, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised square roots of hashed n-gram counts as sparse `(text index, feature, value)` arrays.

    Words are lowercased runs of letters and digits. A run of ASCII punctuation counts as a separate word.
    """
    texts = texts.lower()
    data = texts.data
    alphanumeric = (
        ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
        | (data > 127)
    )
    words, offsets = texts.words(texts.in_word().view(np.uint8) + alphanumeric)
    vocabulary = words.to_arrow().dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, Texts.of(vocabulary.dictionary)), np.uint64
    )
    hashes = vocab_hashes[vocabulary.indices.to_numpy()]
    row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    hashes[1:][
        (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    ] = REPEAT_TOKEN_HASH

    keys = []
    ngrams = np.zeros(len(hashes) + 1, np.uint64)
    for shift in range(settings.max_ngram):
        ngrams = (ngrams[:-1] ^ hashes[shift:]) * HASH_MULTIPLIER
        features = (ngrams >> np.uint64(64 - settings.hash_bits)).astype(np.int64)
        keys.append(
            (row_ids[shift:] << settings.hash_bits | features)[
                row_ids[shift:] == row_ids[: len(ngrams)]
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_ids, features = np.divmod(keys, 1 << settings.hash_bits)
    return row_ids, features, np.sqrt(counts / np.bincount(row_ids, counts)[row_ids])


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


class FtrlOptimizer:
    """An FTRL-Proximal optimiser that tracks each feature's adjusted gradient sum and sum of squared gradients."""

    def __init__(self, settings: ClassifierSettings):
        self.settings = settings
        self.sums, self.squares = np.zeros((2, (1 << settings.hash_bits) + 1))

    def leader(self, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss over all examples seen so far."""
        settings = self.settings
        soft_thresholded = np.clip(sums, -settings.l1, settings.l1) - sums
        return soft_thresholded / (
            (settings.beta + np.sqrt(squares)) / settings.alpha + settings.l2
        )

    def update(self, features: np.ndarray, values: np.ndarray, label: float) -> None:
        """Update the state with one training example. Its feature indices must be unique."""
        features = np.append(features, len(self.sums) - 1)
        values = np.append(values, 1.0)
        sums = self.sums[features]
        squares = self.squares[features]
        weights = self.leader(sums, squares)
        grad = (sigmoid((weights * values).sum()) - label) * values
        self.squares[features] = new_squares = squares + grad**2
        self.sums[features] = (
            sums
            + grad
            - (np.sqrt(new_squares) - np.sqrt(squares)) / self.settings.alpha * weights
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train on up to `settings.max_examples` full documents to predict the binary column `label` of `labels`.

    Sampling is done on ids, so only the sampled texts are shuffled. A single task holds their sparse vectors and makes
    `epochs` passes in random order. Null ids and labels are ignored. Each id yields one example, using its mean label
    and its lexicographically smallest text. With no examples, all weights are zero and every text scores 0.5.
    """

    def vectorise(texts: Texts) -> list[pa.Array]:
        row_ids, *columns = hash_ngrams(texts, settings)
        return [
            list_array(np.searchsorted(row_ids, np.arange(len(texts) + 1)), column)
            for column in columns
        ]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = FtrlOptimizer(settings)
        rng = np.random.default_rng(settings.seed)
        rows = [
            (features.values.to_numpy(), values.values.to_numpy(), target.as_py())
            for batch in batches
            for features, values, target in zip(
                batch["features"], batch["values"], batch["target"]
            )
        ]
        for _ in range(settings.epochs):
            for index in rng.permutation(len(rows)):
                optimizer.update(*rows[index])
        weights = optimizer.leader(optimizer.sums, optimizer.squares)
        yield pa.record_batch(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sample_key = xxhash64(DOC_ID, lit(settings.seed))
    labelled = labels.select(DOC_ID, col(label).cast("double").alias("target")).dropna()
    targets = (
        labelled.groupBy(DOC_ID)
        .agg(avg("target").alias("target"))
        .join(docs.select(DOC_ID).distinct(), DOC_ID)
    )
    sample = broadcast(bounded_sample(targets, settings.max_examples, sample_key))
    examples = (
        docs.select(DOC_ID, TEXT)
        .join(sample, DOC_ID)
        .groupBy(DOC_ID, "target")
        .agg(F.min(TEXT).alias(TEXT))
    )
    examples = with_computed_text_columns(
        examples, vectorise, "features array<int>, values array<float>"
    ).drop(TEXT)
    train_df = examples.repartition(1).sortWithinPartitions(sample_key)
    coefficients = train_df.mapInArrow(
        train_partition, "feature long, weight double"
    ).toArrow()
    return QualityModel(
        coefficients["feature"].to_numpy(), coefficients["weight"].to_numpy(), settings
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the probability of label 1 given the full `text`, and `predicted`, 1 if `score >= threshold`.

    Null or empty texts are scored using only the intercept. Rows are scored independently, using memory proportional
    to the text length, so duplicate rows and null ids are preserved. Existing `score` and `predicted` columns are
    replaced; other columns pass through. Empty input returns an empty DataFrame.
    """
    settings = model.settings
    dense_weights = np.zeros((1 << model.settings.hash_bits) + 1, np.float32)
    dense_weights[model.features] = model.weights
    weights = docs.sparkSession.sparkContext.broadcast(dense_weights)

    def score_texts(texts: Texts) -> list[np.ndarray]:
        row_ids, features, values = hash_ngrams(texts, settings)
        return [
            sigmoid(
                np.bincount(row_ids, weights.value[features] * values, len(texts))
                + float(weights.value[-1])
            )
        ]

    scored_df = with_computed_text_columns(docs, score_texts, "score double")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
