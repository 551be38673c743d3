import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from actigrade.llm import substring_dedup, suffix_sort
from actigrade.llm.substring_dedup import remove_duplicate_substrings
from actigrade.llm.suffix_sort import SuffixArray, classify_windows
from actigrade.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_TEXTS


def brute_force_dedup(texts, window=100):
    """Yield each text's byte length, start and end offsets of removed spans, and remaining bytes, in input order."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(substring)
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield len(data), [start for start, _ in spans], [
            end for _, end in spans
        ], deduplicated


def assert_matches_brute_force(docs, texts, **kwargs):
    actual = sorted(remove_duplicate_substrings(docs, **kwargs).collect())
    assert [row[1:] for row in actual] == list(
        brute_force_dedup(texts, kwargs.get("window", 100))
    )


def assert_sorted_by_bytes(data, buckets):
    starts = np.arange(len(data))
    suffix_array = SuffixArray.of(
        np.frombuffer(data, np.uint8),
        starts,
        np.minimum(len(data) - starts, 20),
        buckets,
    )
    ranked = [
        (buckets[start], data[start : start + 20])
        for start in np.argsort(suffix_array.ranks)
    ]
    assert ranked == sorted(ranked)
    for (bucket, suffix), (next_bucket, next_suffix), lcp in zip(
        ranked, ranked[1:], suffix_array.lcp[1:]
    ):
        expected_lcp = sum(
            suffix[:size] == next_suffix[:size]
            for size in range(1, min(len(suffix), len(next_suffix)) + 1)
        )
        assert lcp == (expected_lcp if bucket == next_bucket else -1)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.text("ab\0", min_size=1, max_size=150), st.integers(1, 4))
def test_merge_sort_orders_suffixes_within_buckets(text, n_buckets):
    assert_sorted_by_bytes(text.encode(), np.arange(len(text)) % n_buckets)


def test_retries_sort_on_hash_collision(monkeypatch):
    # In base 1 the hash is the sum of the bytes, so anagrams collide.
    bases = iter([1, 257])
    monkeypatch.setattr(suffix_sort, "hash_bases", lambda: bases)
    assert_sorted_by_bytes(b"abba baab abab baba " * 3, np.zeros(60, int))
    assert next(bases, None) is None


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab", max_size=80), min_size=1, max_size=5),
    st.integers(1, 11),
    st.integers(0, 6),
)
def test_window_classification_matches_brute_force(texts, anchor_bytes, extra_bytes):
    window = anchor_bytes + extra_bytes
    block = Texts.of([text.encode() for text in texts])
    first_occurrences, starts = {}, []
    for text, offset in zip(texts, block.offsets):
        for start in range(len(text) - window + 1):
            first_occurrences.setdefault(text[start : start + window], offset + start)
            starts.append(offset + start)
    first_starts, duplicate_starts = (
        set(np.flatnonzero(mask))
        for mask in classify_windows(block, window, anchor_bytes)
    )
    assert (
        first_starts == set(first_occurrences.values())
        and duplicate_starts == set(starts) - first_starts
    )
