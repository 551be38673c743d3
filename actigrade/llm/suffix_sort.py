"""Detect duplicate windows within a single task, using a sparse suffix array sorted by hash comparison.

Each window has an anchor (its minimizer): the start of its substring with the smallest hash. Equal windows have their
anchors at the same offset, so only the suffixes at anchors need sorting, once forwards and once backwards. Two windows
are equal if and only if their anchors' suffixes match up to the window boundary in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from actigrade.llm.texts import (
    Texts,
    mark_group_starts,
    lengths_to_offsets,
    rolling_hashes,
)

PRIME = (1 << 31) - 1
POSITION_MASK = np.uint64((1 << 24) - 1)
VERIFY_BATCH_BYTES = 1 << 21


class Anchors(NamedTuple):
    """Anchor `positions` and substring hashes (`keys`) for the windows that start in `[firsts, ends)`."""

    keys: np.ndarray
    positions: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


def find_anchors(
    texts: Texts, window_bytes: int, anchor_bytes: int
) -> Iterator[Anchors]:
    """Yield, in chunks, the anchors of all windows contained in a single text. Ties go to the leftmost hash."""
    n_candidates = window_bytes - anchor_bytes + 1
    for start, hashes in rolling_hashes(texts.data, anchor_bytes, n_candidates - 1):
        minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, n_candidates - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        is_run_start = mark_group_starts(minima)
        is_run_start[
            texts.offsets[
                slice(*np.searchsorted(texts.offsets, [start, start + len(minima)]))
            ]
            - start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        positions = (minima[run_starts] & POSITION_MASK).view(np.int64)
        text_ends = texts.offsets[texts.owners(start + run_starts) + 1]
        run_ends = np.minimum(
            np.append(run_starts[1:], len(minima)), text_ends - start - window_bytes + 1
        )
        valid = run_ends > run_starts
        yield Anchors(
            hashes.view(np.int64)[positions[valid]],
            *(start + column[valid] for column in (positions, run_starts, run_ends)),
        )


class HashedSuffixes:
    """Suffixes of `data`, truncated to `lengths` and compared in logarithmic time using polynomial prefix hashes."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self.starts, self.lengths = starts, lengths
        self.data = np.append(data, np.zeros(lengths.max() + 1, np.uint8))
        low_powers = [pow(base, exponent, PRIME) for exponent in range(1024)]
        high_powers = [
            pow(base, exponent, PRIME)
            for exponent in range(0, len(data) + 1, len(low_powers))
        ]
        self.powers = _mod_prime(np.outer(high_powers, low_powers).ravel())
        self.prefixes = _mod_prime(
            lengths_to_offsets(_mod_prime(data * self.powers[: len(data)]))
        )

    def _equal(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Return whether the substrings at two positions have equal hashes, each scaled by the other's base power."""
        left_hash = (self.prefixes[left + length] - self.prefixes[left]) * self.powers[
            right
        ]
        right_hash = (
            self.prefixes[right + length] - self.prefixes[right]
        ) * self.powers[left]
        return _mod_prime(left_hash - right_hash) == 0

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of suffix indices, by binary search on hashes."""
        lcp = np.minimum(self.lengths[left], self.lengths[right])
        mismatched = np.flatnonzero(
            ~self._equal(self.starts[left], self.starts[right], lcp)
        )
        left = self.starts[left[mismatched]]
        right = self.starts[right[mismatched]]
        low = np.zeros(len(mismatched), np.int64)
        high = lcp[mismatched]
        while (high - low > 1).any():
            mid = (low + high) >> 1
            equal = self._equal(left, right, mid)
            low = np.where(equal, mid, low)
            high = np.where(equal, high, mid)
        lcp[mismatched] = low
        return lcp

    def in_order(
        self, left: np.ndarray, right: np.ndarray, shared: np.ndarray
    ) -> np.ndarray:
        """Return whether each left suffix sorts at or before the right one, given their LCP lengths in `shared`."""
        is_smaller = (
            self.data[self.starts[left] + shared]
            < self.data[self.starts[right] + shared]
        )
        return (shared == self.lengths[left]) | (
            (shared < self.lengths[right]) & is_smaller
        )

    def merge_sort(self, order: np.ndarray, index_in_bucket: np.ndarray) -> np.ndarray:
        """Sort each bucket of `order` with a bottom-up merge sort. `index_in_bucket` is zero-based.

        All merges at a level are vectorised: each suffix in a right run binary-searches the left run for its insertion
        point, probing the end first, and the left run's suffixes fill the remaining slots.
        """
        for level in range(int(index_in_bucket.max()).bit_length()):
            width = 1 << level
            in_right_run = index_in_bucket & width != 0
            right_indices = np.flatnonzero(in_right_run)
            mids = right_indices - index_in_bucket[right_indices] % width
            low = mids - width
            high = mids.copy()
            probes = mids - 1
            active = np.arange(len(right_indices))
            while len(active):
                left = order[probes]
                right = order[right_indices[active]]
                is_after = self.in_order(
                    left, right, self.common_extension(left, right)
                )
                low[active[is_after]], high[active[~is_after]] = (
                    probes[is_after] + 1,
                    probes[~is_after],
                )
                active = active[low[active] < high[active]]
                probes = (low[active] + high[active]) >> 1
            merged = np.full(len(order), -1)
            # The running maximum keeps the output indices distinct even after a hash collision.
            merged[np.maximum.accumulate(low) + right_indices - mids] = order[
                right_indices
            ]
            merged[merged < 0] = order[~in_right_run]
            order = merged
        return order

    def verify(self, left: np.ndarray, right: np.ndarray, shared: np.ndarray) -> bool:
        """Check the order and hash-derived LCP lengths (`shared`) of adjacent suffixes against the raw bytes."""
        windows = sliding_window_view(self.data, int(self.lengths.max()) + 1)
        batch_size = max(1, VERIFY_BATCH_BYTES // windows.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ):
            mismatches = (
                windows[self.starts[left[batch]]] != windows[self.starts[right[batch]]]
            )
            mismatches[:, -1] = True
            if (mismatches.argmax(axis=1) < shared[batch]).any():
                return False
        return bool(self.in_order(left, right, shared).all())


def _mod_prime(values: np.ndarray) -> np.ndarray:
    """Compute `values % PRIME` in place. In NumPy, division by a constant is much faster than modulo."""
    values -= values // PRIME * PRIME
    return values


def hash_bases() -> Iterator[int]:
    """Return an infinite, deterministic sequence of bases for the polynomial hash."""
    return (
        int(np.random.default_rng(attempt).integers(256, PRIME)) for attempt in count()
    )


@dataclass(frozen=True)
class SuffixArray:
    """Suffix ranks and the LCP array, which is indexed by rank and holds -1 at the start of each bucket."""

    ranks: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(
        cls,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        buckets: np.ndarray,
    ) -> SuffixArray:
        """Sort suffixes within their buckets, retrying with a new base if a hash collision corrupts the result."""
        bucket_order = np.argsort(buckets, kind="stable")
        indices = np.arange(len(starts))
        index_in_bucket = indices - np.maximum.accumulate(
            np.where(mark_group_starts(buckets[bucket_order]), indices, 0)
        )
        non_first = np.flatnonzero(index_in_bucket)
        lcp = np.full(len(starts), -1, np.int32)
        for base in hash_bases():
            suffixes = HashedSuffixes(data, starts, lengths, base)
            order = suffixes.merge_sort(bucket_order, index_in_bucket)
            lcp[non_first] = suffixes.common_extension(
                order[non_first - 1], order[non_first]
            )
            if suffixes.verify(order[non_first - 1], order[non_first], lcp[non_first]):
                return cls(np.argsort(order), lcp)
        raise RuntimeError("The suffix sort met a hash collision in every base")

    def classes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return equivalence class ids that group suffixes by bucket and by their first `length` bytes."""
        return np.cumsum(self.lcp < length)[self.ranks[suffixes]]


def classify_windows(
    texts: Texts, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over byte positions: the starts of first-occurrence windows and of their later duplicates."""
    is_first, is_seen = np.zeros((2, len(texts.data)), bool)
    anchors = Anchors(
        *np.hstack(
            [
                np.zeros((4, 0), np.int64),
                *find_anchors(texts, window_bytes, anchor_bytes),
            ]
        )
    )
    if not len(anchors.keys):
        return is_first, is_seen
    positions = anchors.positions
    text_indices = texts.owners(anchors.positions)
    max_offset = window_bytes - anchor_bytes
    forward_lengths = np.minimum(
        window_bytes, texts.offsets[text_indices + 1] - positions
    )
    backward_lengths = np.minimum(max_offset, positions - texts.offsets[text_indices])
    forward = SuffixArray.of(texts.data, positions, forward_lengths, anchors.keys)
    backward = SuffixArray.of(
        texts.data[::-1], len(texts.data) - positions, backward_lengths, anchors.keys
    )
    upper_bounds = positions - anchors.firsts
    lower_bounds = positions - anchors.ends
    for offset in range(max_offset + 1):
        active = np.flatnonzero((offset <= upper_bounds) & (offset > lower_bounds))
        window_keys = forward.classes(active, window_bytes - offset) * (
            len(positions) + 1
        ) + backward.classes(active, offset)
        starts = positions[active] - offset
        is_seen[starts] = True
        is_first[starts[np.unique(window_keys, return_index=True)[1]]] = True
    return is_first, is_seen & ~is_first
