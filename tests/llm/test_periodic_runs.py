import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from actigrade.llm.periodic_runs import RunThresholds
from actigrade.llm.suffix_automaton import LastOccurrences, find_periodic_suffixes
from actigrade.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of


def brute_force_runs(words, thresholds=RunThresholds()):
    """Find maximal periodic runs by trying every period, keeping the smallest period for each span."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // thresholds.min_periods + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        boundaries = np.flatnonzero(np.diff(matches)).reshape(-1, 2)
        for start, end in boundaries[
            boundaries[:, 1] - boundaries[:, 0] >= period
        ].tolist():
            periods.setdefault((start, end - start + period), period)
    runs = [(*span, period) for span, period in periods.items()]
    valid_runs = [
        run
        for run in runs
        if run[1] >= max(thresholds.min_length, thresholds.min_periods * run[2])
    ]
    return sorted(valid_runs, key=lambda run: (run[0], run[2]))


def collapse_expected_runs(words, runs):
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def expected_run_summary(words):
    runs = brute_force_runs(words)
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    texts = "".join("%d,%d,%d\n" % run for run in runs), collapse_expected_runs(
        words, runs
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


PERIODIC_TEXT_STRATEGY = st.recursive(
    st.text("abc", min_size=1, max_size=4),
    lambda children: st.builds(
        lambda parts, repeats: ("".join(parts) * repeats)[:200],
        st.lists(children),
        st.integers(1, 9),
    ),
    max_leaves=8,
)
RUN_RULE_STRATEGY = st.sampled_from(
    [
        RunThresholds(),
        RunThresholds(2, 2),
        RunThresholds(7, 3),
        RunThresholds(10, 4),
        RunThresholds(2, 5),
    ]
)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(PERIODIC_TEXT_STRATEGY, min_size=1, max_size=4), RUN_RULE_STRATEGY)
def test_nested_and_overlapping_runs_match_brute_force(sequences, thresholds):
    runs, texts = thresholds.collapse(
        Texts.of([" ".join(text).encode() for text in sequences])
    )
    for words, actual, text in zip(
        map(list, sequences), runs.to_pylist(), texts.to_pylist(), strict=True
    ):
        expected = brute_force_runs(words, thresholds)
        assert (
            [tuple(run.values()) for run in actual]
            == thresholds.runs_in(words)
            == expected
        )
        assert text.decode() == collapse_expected_runs(words, expected)


@pytest.mark.parametrize(
    "words", [fibonacci_word(1500), random.Random(1).choices("ab", k=1500)]
)
def test_finds_all_tandem_repeats_in_repetitive_input(words):
    assert RunThresholds(2, 2).runs_in(list(words)) == brute_force_runs(
        list(words), RunThresholds(2, 2)
    )


@pytest.mark.parametrize(
    "words",
    ["a" * 20_000, "a" * 10_000 + "b" + "a" * 9_999, fibonacci_word(20_000)],
    ids=len,
)
def test_rotations_per_word_are_bounded_for_deep_suffix_links(words, monkeypatch):
    rotate, rotations = LastOccurrences._rotate, []
    monkeypatch.setattr(
        LastOccurrences,
        "_rotate",
        lambda tree, state: rotations.append(rotate(tree, state)),
    )
    assert any([*find_periodic_suffixes(words)]) and len(rotations) < 15 * len(words)
