"""Detect and collapse periodic runs of words, as produced by looping generators, templates and spam.

A run is a maximal repetition: a span of words that cannot be extended without breaking its smallest period. The
suffix automaton finds its first square (tandem repeat) and extends it to the end of the run. A long enough run
overlaps itself by a known number of words, so it is fully covered by n-grams of that length that occur at least
twice in the text. The automaton scans all spans covered by such n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from actigrade.llm.shingles import mix64, hash_windows, hash_words
from actigrade.llm.suffix_automaton import find_periodic_suffixes
from actigrade.llm.texts import (
    Texts,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    merge_intervals,
    with_computed_text_columns,
)

RUN_FIELDS = ("start", "length", "period")


@dataclass(frozen=True)
class RunThresholds:
    """A run qualifies if it has at least `min_length` words and at least `min_periods` full periods."""

    min_length: int = 24
    min_periods: int = 3

    def __post_init__(self):
        if self.min_length < 2 or self.min_periods < 2:
            raise ValueError(f"A run has at least two words and two periods: {self}")

    def runs_in(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """Return `start, length, period` for each qualifying run, sorted by start and then period."""
        ends = {
            (start, period): end for start, end, period in find_periodic_suffixes(words)
        }
        runs = (
            (start, end - start, period)
            for (start, period), end in sorted(ends.items())
        )
        return [
            run
            for run in runs
            if run[1] >= max(self.min_length, self.min_periods * run[2])
        ]

    def collapse(self, texts: Texts) -> list[pa.Array]:
        """Compute the `runs` and `collapsed` columns for a batch of texts."""
        words, offsets = texts.words()
        detected_runs = []
        keep_mask = np.ones(len(words), bool)
        word_array = words.to_arrow()
        min_overlap = self.min_length - self.min_length // self.min_periods
        for span_start, span_end in _find_repeated_spans(words, offsets, min_overlap):
            for start, length, period in self.runs_in(
                word_array[span_start:span_end].to_numpy(zero_copy_only=False).tolist()
            ):
                detected_runs.append((span_start + start, length, period))
                keep_mask[span_start + start + period : span_start + start + length] = (
                    False
                )
        starts, lengths, periods = np.array(detected_runs, np.int64).reshape(-1, 3).T
        run_offsets = np.searchsorted(starts, offsets)
        relative_starts = starts - np.repeat(offsets[:-1], np.diff(run_offsets))
        runs = pa.StructArray.from_arrays(
            [relative_starts, lengths, periods], RUN_FIELDS
        )
        retained_words = list_array(
            lengths_to_offsets(keep_mask)[offsets],
            word_array.filter(pa.array(keep_mask)),
        )
        return [
            list_array(run_offsets, runs),
            pc.binary_join(retained_words, pa.scalar(b" ", word_array.type)),
        ]


def _find_repeated_spans(
    words: Texts, offsets: np.ndarray, ngram_size: int
) -> Iterator[tuple[int, int]]:
    """Return the word spans covered by n-grams that repeat within a text. Hash collisions can only widen the spans."""
    ngram_hashes, counts = hash_windows(hash_words(words), offsets, ngram_size)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    _, ngram_ids, occurrences = np.unique(
        ngram_hashes ^ mix64(text_ids), return_inverse=True, return_counts=True
    )
    # Pad each text by one position so that spans from adjacent texts are never merged.
    padded_starts = (concat_ranges(offsets[:-1], counts) + text_ids)[
        occurrences[ngram_ids] > 1
    ]
    starts, ends = merge_intervals(padded_starts, padded_starts + ngram_size)
    padding = np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
    return zip((starts - padding).tolist(), (ends - padding).tolist())


def collapse_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add `runs`, the periodic runs in the full `text`, and `collapsed`, the text with each cut to its first period.

    Words are split on ASCII whitespace, compared byte for byte and indexed from 0. `runs` lists `start, length,
    period`, sorted by start and then period; runs may overlap or be nested. A word is dropped if it falls within any
    run after that run's first period, and the remaining words are joined with single spaces.

    Null texts and texts without words have no runs and collapse to an empty string. Rows are processed independently,
    without a shuffle and in memory proportional to text length, so duplicate rows and null ids are preserved. Existing
    `runs` and `collapsed` columns are replaced; other columns are kept. Empty input returns an empty result.
    """
    fields = ", ".join(f"{name}: long" for name in RUN_FIELDS)
    collapsed_df = with_computed_text_columns(
        docs, thresholds.collapse, f"runs array<struct<{fields}>>, collapsed binary"
    )
    return collapsed_df.withColumn("collapsed", col("collapsed").cast("string"))


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest length/period ratio, compared exactly, or null if there are no runs."""

    def pick_most_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_most_repeated)
