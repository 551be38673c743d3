"""Tokeniser state cached across tasks within a Python worker."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from actigrade.llm.texts import Texts

Built = TypeVar("Built")

CACHE_BYTES = 48 << 20
NUM_HASH_SLOTS = 1 << 23
TOKENIZER_BATCH_BYTES = 1 << 16

# Larger text blocks have a lower ratio of distinct words, so they need fewer cache lookups per word.
WORD_BLOCK_BYTES = 2 << 20


def broadcast_model_loader(
    spark: SparkSession, content: bytes, load_model: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a model file and return a function that loads it at most once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_model() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = load_model(cache["content"])
        return cache["built"]

    return get_model


class WordCache:
    """Cache of packed token ids per word. Only cache misses are sent to the tokeniser, in batches.

    Words and ids are stored in two Arrow arrays indexed by a hash table; hits are verified by comparing the word's
    bytes. Above `capacity` bytes the newest entries are evicted, since frequent words tend to be cached first.
    """

    def __init__(
        self, encode_words: Callable[[Texts], Texts], capacity: int = CACHE_BYTES
    ):
        self.encode_words = encode_words
        self.capacity = capacity
        # Unused hash slots point to entry 0, the empty word.
        self.slots = np.zeros(NUM_HASH_SLOTS, np.int32)
        self.words = pa.array([b""])
        self.ids = pa.array([b""])

    def encode(self, words: Texts, offsets: np.ndarray) -> Texts:
        """Return the packed token ids of each text, given the flattened words and each text's offsets into them."""
        vocabulary = words.to_arrow().cast(pa.binary()).dictionary_encode()
        entries = self._entries(vocabulary.dictionary)
        token_ids = Texts.of(self.ids.take(entries).take(vocabulary.indices))
        if self.words.nbytes + self.ids.nbytes > self.capacity:
            self._forget_newest()
        return Texts(token_ids.data, token_ids.offsets[offsets])

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache entry index of each word, tokenising and inserting any cache misses."""
        slots = (
            np.fromiter(
                map(
                    xxhash.xxh3_64_intdigest,
                    distinct_words.to_numpy(zero_copy_only=False),
                ),
                np.uint64,
            )
            % NUM_HASH_SLOTS
        )
        entries = self.slots[slots]
        miss_indices = np.flatnonzero(
            pc.not_equal(self.words.take(entries), distinct_words)
        )
        new_words = distinct_words.take(miss_indices)
        free_slot_misses = miss_indices[entries[miss_indices] == 0]
        encoded = [
            self.encode_words(batch).to_arrow().cast(pa.binary())
            for batch in Texts.of(new_words).blocks(TOKENIZER_BATCH_BYTES)
        ]
        entries[miss_indices] = len(self.words) + np.arange(len(miss_indices))
        self.words, self.ids = pa.concat_arrays(
            [self.words, new_words]
        ), pa.concat_arrays([self.ids, *encoded])
        self.slots[slots[free_slot_misses]] = entries[free_slot_misses]
        return entries

    def _forget_newest(self) -> None:
        num_retained = len(self.words)
        while (
            num_retained > 1
            and self.words[:num_retained].nbytes + self.ids[:num_retained].nbytes
            > 0.8 * self.capacity
        ):
            num_retained = num_retained * 9 // 10
        self.slots[self.slots >= num_retained] = 0
        self.words, self.ids = self.words[:num_retained], self.ids[:num_retained]
