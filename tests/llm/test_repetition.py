from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from actigrade.llm.repetition import (
    build_lcp_array,
    compute_repetition_metrics,
    build_suffix_array,
)
from actigrade.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

REPETITIVE_TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "b ", "é#\n", "\t"]), max_size=50
).map("".join)


def repeated_ngram_positions(words, width):
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(width)
    }


def expected_base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_ngram_positions(words, 3)),
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(values):
    symbols = [*values, 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp = [
        [a == b for a, b in zip(symbols[i:], symbols[j:])].index(False)
        for i, j in zip(suffix_array, suffix_array[1:])
    ]
    assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
    assert build_lcp_array(np.array(symbols), np.array(suffix_array)).tolist() == [
        0,
        *lcp,
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(REPETITIVE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_repetition_metrics_match_brute_force(texts):
    for text, row in zip(
        texts,
        zip(
            *compute_repetition_metrics(Texts.of([text.encode() for text in texts]), 5)
        ),
        strict=True,
    ):
        words, (*counts, n_covered, longest_repeat, starts, ends) = words_of(text), row
        assert tuple(counts) == expected_base_counts(text) and n_covered == len(
            repeated_ngram_positions(words, 5)
        )
        assert longest_repeat == sum(
            bool(repeated_ngram_positions(words, width))
            for width in range(1, len(words))
        )
        assert {
            index
            for span in zip(starts.as_py(), ends.as_py())
            for index in range(*span)
        } == repeated_ngram_positions(words, 5)
