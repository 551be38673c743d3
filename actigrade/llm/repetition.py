"""Repetition-based quality filters, computed with a suffix array over each document's words.

In a text's suffix array, the occurrences of a repeated phrase form one interval whose longest common prefixes
(LCP) are at least the phrase's length. The innermost interval around a suffix therefore gives the longest repeat
that starts there. Maximal repeats are merged into spans, and thresholds limit both the fraction of the text that
the spans cover and the length of the longest repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from actigrade.llm.texts import (
    Texts,
    mark_group_starts,
    list_array,
    lengths_to_offsets,
    merge_intervals,
    with_computed_text_columns,
)

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"

SHORT_REPEAT_WORDS = 3
COMPARISONS_PER_STEP = 1 << 16

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long, span_starts array<long>, span_ends array<long>"
)


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds in words and percent. Only repeats of at least `min_repeat_words` words count towards coverage."""

    min_words: int = 50
    max_short_repeat_percent: int = 50
    min_repeat_words: int = 8
    max_covered_percent: int = 30
    max_repeat_words: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Add repetition metrics and two filter flags for the full `text`, split into words on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence;
    - `n_covered_words`, `span_starts`, `span_ends`: the same count for `rules.min_repeat_words`, and its word ranges;
    - `longest_repeat`: length in words of the longest repeated phrase, allowing overlaps;
    - `base_failed`: the text has too few words, or too many in short repeats;
    - `kept`: not `base_failed`, and neither the coverage nor the longest repeat exceeds its threshold.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. A null or empty text scores 0 on all
    metrics and fails. A metric equal to its threshold passes. Memory use is proportional to the longest text. Existing
    columns with the names above are replaced; other columns pass through. Empty input returns an empty DataFrame.
    """
    metrics_df = with_computed_text_columns(
        docs,
        lambda texts: compute_repetition_metrics(texts, rules.min_repeat_words),
        METRICS_SCHEMA,
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_short_repeat_percent * n_words
    )
    coverage_ok = 100 * col("n_covered_words") <= rules.max_covered_percent * n_words
    passes_filters = (
        ~base_failed & coverage_ok & (col("longest_repeat") <= rules.max_repeat_words)
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filters})


def compute_repetition_metrics(texts: Texts, min_repeat_words: int) -> tuple:
    """Compute the columns of `METRICS_SCHEMA` for a batch of texts."""
    symbols, offsets = _encode_words(texts)
    starts, lengths = find_maximal_repeats(symbols)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat, np.searchsorted(offsets, starts, "right") - 1, lengths
    )

    def compute_coverage(min_words: int) -> tuple:
        long_enough = lengths >= min_words
        span_starts, span_ends = merge_intervals(
            starts[long_enough], (starts + lengths)[long_enough]
        )
        span_offsets = np.searchsorted(span_starts, offsets)
        origins = np.repeat(offsets[:-1], np.diff(span_offsets))
        n_covered = np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets])
        return (
            n_covered,
            list_array(span_offsets, span_starts - origins),
            list_array(span_offsets, span_ends - origins),
        )

    is_continuation_byte = (texts.data & 0xC0) == 0x80
    n_covered, span_starts, span_ends = compute_coverage(min_repeat_words)
    return (
        np.diff(offsets) - 1,
        texts.lengths - texts.count(is_continuation_byte | ~texts.in_word()),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        compute_coverage(SHORT_REPEAT_WORDS)[0],
        n_covered,
        longest_repeat,
        span_starts,
        span_ends,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _encode_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return word ids, with a sentinel ending each text, and per-text offsets. No two texts share an id."""
    words, offsets = texts.words()
    word_ids = np.insert(
        words.to_arrow().dictionary_encode().indices.to_numpy() + 1, offsets[1:], 0
    )
    offsets = offsets + np.arange(len(offsets))
    return (
        word_ids
        + np.repeat(np.arange(len(texts)) * (len(words) + 1), np.diff(offsets)),
        offsets,
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    suffix_array = np.arange(len(symbols))
    ranks = np.zeros(len(symbols), np.int64)
    tied = suffix_array.copy()
    keys = symbols
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[sort_order]]
        is_group_start = mark_group_starts(keys[sort_order])
        ranks[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            ranks[suffix_array[tied]] * len(symbols)
            + ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length of each suffix in `suffix_array` and its predecessor.

    Only adjacent suffixes preceded by different symbols are compared. For any other pair, the LCP is one less than
    that of the pair starting one position earlier. This keeps the work near-linear even on a text of one repeated word.
    """
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    left_maximal = (symbols[current] == symbols[previous]) & (
        symbols[current - 1] != symbols[previous - 1]
    )
    positions = np.arange(len(symbols))
    ends = positions.copy()
    ends[current[left_maximal]] += _compute_common_prefix_lengths(
        symbols, current[left_maximal], previous[left_maximal]
    )
    return (np.maximum.accumulate(ends) - positions)[suffix_array]


def _compute_common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, active = np.zeros(len(left), np.int64), np.arange(len(left))
    while len(active):
        width = min(len(symbols), max(2, COMPARISONS_PER_STEP // len(active)))
        offsets = lengths[active, None] + np.arange(width)
        left_chunk, right_chunk = (
            symbols.take(side[active, None] + offsets, mode="clip")
            for side in (left, right)
        )
        mismatches = left_chunk != right_chunk
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch]
    return lengths


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeat occurrences not contained in a longer one, ordered by start."""
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    interval_depths = np.empty_like(lcp)
    interval_depths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        mark_group_starts(np.arange(len(symbols)) + interval_depths)
        & (interval_depths > 0)
    )
    return starts, interval_depths[starts]
