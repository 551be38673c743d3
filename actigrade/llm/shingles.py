"""Vectorised 64-bit hashing of the words and shingles in a block of texts."""

from __future__ import annotations

import numpy as np

from actigrade.llm.texts import (
    HASH_MULTIPLIER,
    Texts,
    mark_group_starts,
    lengths_to_offsets,
    concat_ranges,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = values.view(np.uint64)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_words(words: Texts) -> np.ndarray:
    """Hash each word by summing its 8-byte chunks, each mixed with its distance from the end of the word."""
    chunk_counts = -(-words.lengths // 8)
    starts = np.repeat(words.offsets[:-1], chunk_counts) + 8 * concat_ranges(
        0, chunk_counts
    )
    remaining = np.repeat(words.offsets[1:], chunk_counts) - starts
    chunks = np.ndarray(
        len(words.data), "<u8", words.data.tobytes() + bytes(8), strides=1
    )[starts]
    trimmed_chunks = chunks << (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    return np.add.reduceat(
        mix64(trimmed_chunks ^ mix64(remaining)), lengths_to_offsets(chunk_counts)[:-1]
    )


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's `width`-word sliding windows, concatenated, and the window count per text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for position in range(width):
        windows *= HASH_MULTIPLIER
        windows += hashes[position : position + len(windows)]
    return mix64(windows[concat_ranges(offsets[:-1], counts)]), counts


def build_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the set size per text.

    A shingle is `width` consecutive words after ASCII lowercasing. A shorter text yields one shingle, and a text
    without words yields none.
    """
    sets = [np.zeros(0, np.int64)]
    sizes = [np.zeros(0, np.int64)]
    for block in texts.blocks():
        words, offsets = block.lower().words()
        lengths = np.diff(offsets)
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        padded = np.insert(hash_words(words), np.repeat(offsets[1:], padding), 0)
        shingles, counts = hash_windows(
            padded, lengths_to_offsets(lengths + padding), width
        )
        shingles = shingles.view(np.int64)
        text_ids = np.repeat(np.arange(len(block)), counts)
        for text_shingles in np.split(shingles, np.cumsum(counts)):
            text_shingles.sort()
        is_first = mark_group_starts(text_ids, shingles)
        sets.append(shingles[is_first])
        sizes.append(np.bincount(text_ids[is_first], minlength=len(block)))
    return np.concatenate(sets), np.concatenate(sizes)
