"""Language identification with a small byte-level convolutional neural network.

Each text is split into fixed-length windows. The network applies a byte embedding, convolution filters of several
widths, global max pooling and a softmax over languages. It is trained in NumPy on a bounded sample, and inference
runs on the executors over every window of every text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from operator import iadd

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from actigrade.llm.frames import bounded_sample
from actigrade.llm.texts import (
    DOC_ID,
    TEXT,
    Texts,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    with_computed_text_columns,
)

UNDETERMINED = "und"
PADDING = 256
WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters. Training uses at most `max_documents` x `windows_per_document` windows."""

    window_bytes: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    max_documents: int = 4_000
    windows_per_document: int = 12
    steps: int = 1_200
    learning_rate: float = 0.02
    seed: int = 42

    @property
    def stride(self) -> int:
        """Step between windows, leaving just enough overlap for the widest filter to cover every position."""
        return self.window_bytes - max(self.filter_widths) + 1


class TextWindows:
    """Overlapping byte windows over a batch of texts, indexed in text order."""

    def __init__(self, texts: Texts, settings: NetworkSettings):
        self.data = texts.data
        self.columns = np.arange(settings.window_bytes)
        self.counts = -(-texts.lengths // settings.stride)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.starts = (
            texts.offsets[self.owners] + concat_ranges(0, self.counts) * settings.stride
        )
        self.lengths = np.minimum(
            texts.offsets[self.owners + 1] - self.starts, settings.window_bytes
        )

    def __getitem__(self, indices: slice | np.ndarray) -> np.ndarray:
        byte_ids = self.data.take(
            self.starts[indices, None] + self.columns, mode="clip"
        ).astype(np.int16)
        byte_ids[self.columns >= self.lengths[indices, None]] = PADDING
        return byte_ids


class ByteNetwork:
    """Byte-level CNN. Filters of all widths share one matrix, with taps beyond a filter's width masked to zero."""

    def __init__(self, languages: Sequence[str], settings: NetworkSettings):
        self.languages = list(languages)
        self.settings = settings
        widths = np.repeat(settings.filter_widths, settings.filters_per_width)
        self.taps = (
            np.repeat(np.arange(widths.max()), settings.embedding_size)[:, None]
            < widths
        )
        normal = np.random.default_rng(settings.seed).standard_normal
        self.embedding = (
            normal((PADDING + 1, settings.embedding_size), np.float32) * 0.3
        )
        self.filters = normal(self.taps.shape, np.float32) * self.taps * 0.2
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.dense = normal((len(widths), len(languages)), np.float32) * 0.1
        self.dense_bias = np.zeros(len(languages), np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable arrays, in the same order as `gradients`."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.dense,
            self.dense_bias,
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, both indexed by position and then by window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, :: self.settings.embedding_size
        ]
        patches = np.ascontiguousarray(patches.transpose(1, 0, 2))
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations and language probabilities for each window's max-pooled features."""
        activations = np.maximum(pooled + self.filter_bias, 0)
        logits = activations @ self.dense + self.dense_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return activations, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window."""
        return self.classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the mean cross-entropy gradients, backpropagating only through each filter's argmax position."""
        patches, feature_maps = self._convolve(windows)
        activations, probabilities = self.classify(feature_maps.max(axis=0))
        rows = np.arange(len(windows))[:, None]
        max_positions = feature_maps.argmax(axis=0)
        d_logits = (
            probabilities - (labels[:, None] == np.arange(len(self.languages)))
        ) / len(windows)
        d_pooled = d_logits @ self.dense.T * (activations > 0)
        d_filters = (
            np.einsum("wft,wf->tf", patches[max_positions, rows], d_pooled) * self.taps
        )
        dim = self.settings.embedding_size
        byte_ids = windows[
            rows[:, :, None],
            max_positions[:, :, None] + np.arange(len(self.filters) // dim),
        ]
        flat_indices = byte_ids.astype(np.int64)[..., None] * dim + np.arange(dim)
        d_emb = np.bincount(
            flat_indices.ravel(),
            (d_pooled[:, :, None] * self.filters.T).ravel(),
            self.embedding.size,
        )
        return [
            d_emb.reshape(-1, dim),
            d_filters,
            d_pooled.sum(axis=0),
            activations.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def fit(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(self.settings.seed)
        steps = self.settings.steps
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self.weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(windows), size=WINDOWS_PER_BATCH)
            lr = (
                self.settings.learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = self.gradients(windows[batch], labels[batch])
            for weight, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weight -= lr * m / (np.sqrt(v) + 1e-8)

    def export(self) -> dict:
        """Return the model as a JSON-serialisable dict."""
        weights = [weight.tolist() for weight in self.weights]
        return {
            "languages": self.languages,
            "settings": asdict(self.settings),
            "weights": weights,
        }

    @classmethod
    def restore(cls, model_state: Mapping) -> ByteNetwork:
        """Rebuild a model from the output of `export`."""
        settings = model_state["settings"] | {
            "filter_widths": tuple(model_state["settings"]["filter_widths"])
        }
        network = cls(model_state["languages"], NetworkSettings(**settings))
        for weight, values in zip(network.weights, model_state["weights"], strict=True):
            weight[:] = values
        return network


@dataclass(frozen=True)
class LanguageScorer:
    """Fast inference for a trained network: embedding and convolution are fused into one lookup per byte pair."""

    network: ByteNetwork

    @cached_property
    def _tables(self) -> list[list[np.ndarray]]:
        """Lookup tables by filter width, one per pair of adjacent taps or unpaired last tap. Built in each task."""
        network = self.network
        widths = self.network.settings.filter_widths
        tables = []
        tap_outputs = network.embedding @ network.filters.reshape(
            max(widths), network.settings.embedding_size, -1
        )
        for width, taps in zip(widths, np.split(tap_outputs, len(widths), axis=2)):
            pair_tables = [
                np.vstack(taps[tap, :, None] + taps[tap + 1])
                for tap in range(0, width - 1, 2)
            ]
            tables.append(
                [*pair_tables, taps[width - 1].copy()] if width % 2 else pair_tables
            )
        return tables

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the same result as `ByteNetwork.probabilities`, up to floating-point rounding."""
        byte_ids = np.ascontiguousarray(windows.T, np.intp)
        num_positions = self.network.settings.stride
        pair_ids = byte_ids[:-1] * (PADDING + 1) + byte_ids[1:]

        def look_up(table_index: int, table: np.ndarray) -> np.ndarray:
            keys = byte_ids if len(table) == PADDING + 1 else pair_ids
            return table.take(
                keys[2 * table_index : 2 * table_index + num_positions], axis=0
            )

        pooled = [
            reduce(iadd, map(look_up, range(len(tables)), tables)).max(axis=0)
            for tables in self._tables
        ]
        return self.network.classify(np.hstack(pooled))[1]

    def predict(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its probability, a byte-weighted mean over all windows."""
        windows = TextWindows(texts, self.network.settings)
        languages = self.network.languages
        scores = np.zeros((len(texts), 1 + len(languages)))
        for batch_start in range(
            0, len(windows.starts) if languages else 0, WINDOWS_PER_BATCH
        ):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            weighted_probs = (
                self.probabilities(windows[batch]) * windows.lengths[batch, None]
            )
            np.add.at(scores[:, 1:], windows.owners[batch], weighted_probs)
        predictions = pa.array([UNDETERMINED, *languages]).take(scores.argmax(axis=1))
        return predictions, scores.max(axis=1) / np.maximum(
            scores.sum(axis=1), np.finfo(float).tiny
        )


def _text_with_letters() -> Column:
    return when(col(TEXT).rlike(r"\p{L}"), col(TEXT))


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    settings: NetworkSettings = NetworkSettings(),
) -> ByteNetwork:
    """Train on at most `settings.max_documents` rows of `doc_id, text` and `label_col`, with equal language quotas.

    Windows are sampled evenly across each text. Rows with a null label or no letters are ignored; if no rows remain,
    the model has no languages. The result is independent of row order and partitioning.
    """

    def sample_windows(texts: Texts) -> list[pa.Array]:
        windows = TextWindows(texts, settings)
        counts = np.minimum(windows.counts, settings.windows_per_document)
        text_ids = np.repeat(np.arange(len(texts)), counts)
        indices = (
            lengths_to_offsets(windows.counts)[text_ids]
            + concat_ranges(0, counts) * windows.counts[text_ids] // counts[text_ids]
        )
        return [
            list_array(
                lengths_to_offsets(counts) * settings.window_bytes,
                windows[indices].ravel(),
            )
        ]

    valid_df = docs.filter(_text_with_letters().isNotNull())
    labelled_df = valid_df.select(
        DOC_ID, TEXT, col(label_col).cast("string").alias("language")
    ).dropna(subset="language")
    sample_key = xxhash64(DOC_ID, TEXT, lit(settings.seed))
    sample_df = bounded_sample(
        labelled_df, settings.max_documents, sample_key, col("language")
    )
    examples = with_computed_text_columns(
        sample_df, sample_windows, "windows array<short>"
    )
    examples = examples.select(
        "language", sample_key.alias("draw"), "windows"
    ).toArrow()
    examples = examples.sort_by([("language", "ascending"), ("draw", "ascending")])
    languages, labels = np.unique(
        np.array(examples["language"].to_pylist(), object), return_inverse=True
    )
    network = ByteNetwork(languages.tolist(), settings)
    if len(languages):
        windows = examples["windows"].combine_chunks()
        labels = np.repeat(
            labels, windows.value_lengths().to_numpy() // settings.window_bytes
        )
        network.fit(
            windows.flatten().to_numpy().reshape(-1, settings.window_bytes), labels
        )
    return network


def identify_languages(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using only each row's full `text`.

    Null texts and texts without letters get `und` and 0, as do all texts if the model has no languages. Ties go to
    the language that sorts first. Longer texts only increase the number of window batches. Rows are scored
    independently, so duplicate rows and null ids are preserved. Existing `lang_pred` and `score` columns are
    replaced; other columns are kept. Empty input returns an empty result.
    """
    predict = LanguageScorer(model).predict
    return with_computed_text_columns(
        docs, predict, "lang_pred string, score double", _text_with_letters()
    )


def filter_by_language(
    docs: DataFrame,
    model: ByteNetwork,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep `identify_languages` rows scoring at least `min_score` in `languages` (default: all model languages)."""
    allowed_languages = model.languages if languages is None else list(languages)
    return identify_languages(docs, model).filter(
        col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    )
