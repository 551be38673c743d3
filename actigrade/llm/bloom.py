"""Bloom filters built by aggregation and probed on executors, and filter cascades for exact membership tests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from actigrade.llm.texts import with_computed_text_columns
from actigrade.runtime import materialize

BITS_PER_KEY = 10
PROBES = 7
MAX_FILTER_BYTES = 32 << 20
MAX_KEYS = MAX_FILTER_BYTES * 8 // BITS_PER_KEY

# Initial seed used by Spark's xxhash64.
SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter backed by a broadcast bit array of at most `MAX_FILTER_BYTES`. It has no false negatives.

    The false positive rate is about 1% for up to `MAX_KEYS` keys and increases beyond that.
    """

    words: Broadcast
    seed: int

    @classmethod
    def of(cls, keys: DataFrame, num_keys: int, salt: bytes = b"") -> BloomFilter:
        """Build a filter for about `num_keys` values of the binary column `key`. False positives vary with `salt`."""
        words = np.zeros(min(num_keys, MAX_KEYS) * BITS_PER_KEY // 64 + 1, np.int64)
        key_hash = xxhash64(lit(salt), "key")
        base = key_hash.bitwiseAND(0xFFFFFFFF)
        step = shiftrightunsigned(key_hash, 32).bitwiseOR(1)
        bit_positions = array(
            *((base + probe * step) % (64 * len(words)) for probe in range(PROBES))
        )
        by_word = keys.select(explode(bit_positions).alias("bit")).groupBy(
            expr("bit DIV 64").alias("index")
        )
        nonzero_words = by_word.agg(
            expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word")
        ).toArrow()
        words[nonzero_words["index"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(
            keys.sparkSession.sparkContext.broadcast(words),
            xxhash.xxh64_intdigest(salt, SPARK_HASH_SEED),
        )

    def accepts(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return a boolean mask: True if a key may be in the filter, False if it is definitely absent."""
        words = self.words.value
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, keys, repeat(self.seed)), np.uint64, len(keys)
        ).view(np.int64)
        base = hashes & 0xFFFFFFFF
        step = (hashes >> 32) & 0xFFFFFFFF | 1
        bit_positions = (base + np.arange(PROBES)[:, None] * step) % (64 * len(words))
        return (words[bit_positions >> 6] >> (bit_positions & 63) & 1).all(axis=0)

    def accepted(self, keys: DataFrame) -> DataFrame:
        """Return the values of `key` that may be in the filter."""
        probed = with_computed_text_columns(
            keys, lambda block: [self.accepts(list(block))], "accepted boolean", "key"
        )
        return probed.filter("accepted").select("key")


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade for exact membership tests over a known universe of keys (Larisch et al., 2017).

    Level 0 stores the member keys, level 1 the non-members that level 0 accepts, level 2 the members that
    level 1 accepts, and so on until a level has no false positives.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build from two DataFrames of `key`. The universe is scanned once; only its false positives are shuffled."""
        levels, included, excluded = [], members, universe
        while num_keys := included.count():
            levels.append(BloomFilter.of(included, num_keys, b"level %d" % len(levels)))
            false_positives = (
                levels[-1]
                .accepted(excluded)
                .distinct()
                .join(included, "key", "left_anti")
            )
            included, excluded = materialize(false_positives), included
        return cls(tuple(levels))

    def contains(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return a membership mask, valid only for keys in the universe. Members pass an odd number of levels."""
        is_member, undecided = np.zeros(len(keys), bool), np.arange(len(keys))
        for level in self.levels:
            undecided = undecided[
                level.accepts([keys[index] for index in undecided.tolist()])
            ]
            is_member[undecided] ^= True
        return is_member
