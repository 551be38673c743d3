"""Find the shingles that each text shares with other texts, using corpus-wide document frequencies.

Distinct texts are hash-partitioned into bundles of bounded size, and their shingles into count partitions (`counter`).
Each bundle pre-aggregates its shingles and emits one array per count partition, so a frequent shingle is sent once per
bundle. Totals are returned only for shingles that occur at least twice. Texts are shuffled once, and shingles are
shuffled as 32-bit keys. A key collision can only inflate a count, which adds work but never loses a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from actigrade.llm.shingles import build_shingle_sets
from actigrade.llm.texts import (
    TEXT,
    Texts,
    mark_group_starts,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)

BUNDLE_BYTES = 4 << 20
BUNDLES_PER_COUNTER = 3
DIGEST_CACHE_SIZE = 1 << 18
PARTIAL_COUNTS_SCHEMA = "bundle int, counter int, keys array<int>, counts array<long>"


def find_shared_shingles(
    texts: DataFrame, total_bytes: int, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return `digest, size, shared, rarest` for each distinct row of `digest` and binary `text`.

    `size` is the number of distinct shingles in the text. `shared` is the sorted list of those that also occur in
    other texts. `rarest` is the prefix filter: enough shared shingles, in ascending frequency, to guarantee that two
    texts with a similarity of at least `threshold_pct` percent have one in common. If less than `threshold_pct`
    percent of a text's shingles are shared, it cannot match any other text and both lists are empty.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(total_bytes / BUNDLE_BYTES / BUNDLES_PER_COUNTER)
    )
    processor = _BundleProcessor(num_partitions, shingle_words, threshold_pct)
    bundle_id = pmod(
        xxhash64("digest"), lit(num_partitions * BUNDLES_PER_COUNTER)
    ).cast("int")
    prefiltered_df = texts.select("digest", TEXT).mapInArrow(
        _drop_recent_duplicates, f"digest binary, {TEXT} binary"
    )
    bundles = prefiltered_df.withColumn("bundle", bundle_id).groupBy("bundle")
    # Wrap the methods in lambdas: Spark uses the parameter count to decide whether to pass the key, and counts `self`.
    partial_counts_df = bundles.applyInArrow(
        lambda rows: processor.tally(rows), PARTIAL_COUNTS_SCHEMA
    )
    totals = (
        partial_counts_df.groupBy("counter")
        .applyInArrow(_merge_partial_counts, PARTIAL_COUNTS_SCHEMA)
        .groupBy("bundle")
    )
    schema = "digest binary, size long, shared array<long>, rarest array<long>"
    return bundles.cogroup(totals).applyInArrow(
        lambda rows, counts: processor.sets(rows, counts), schema
    )


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop texts recently seen by this task, so that a heavily duplicated text doesn't skew its bundle."""
    seen = set()
    for batch in batches:
        new_rows = {
            digest: row
            for row, digest in enumerate(Texts.of(batch["digest"]))
            if digest not in seen
        }
        if len(seen) > DIGEST_CACHE_SIZE:
            seen.clear()
        seen.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int64()))


def _merge_partial_counts(tallies: pa.Table) -> pa.Table:
    """Replace the per-bundle counts in one count partition with corpus totals, dropping keys that occur only once."""
    (keys, lengths), (counts, _) = _flatten_lists(tallies["keys"]), _flatten_lists(
        tallies["counts"]
    )
    key_ids = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_ids, counts)[key_ids]
    is_shared = totals > 1
    offsets = np.searchsorted(np.flatnonzero(is_shared), lengths_to_offsets(lengths))
    lists = {
        "keys": list_array(offsets, keys[is_shared]),
        "counts": list_array(offsets, totals[is_shared].astype(np.int64)),
    }
    return pa.table(
        {"bundle": tallies["bundle"], "counter": tallies["counter"], **lists}
    ).filter(np.diff(offsets) > 0)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


@dataclass(frozen=True)
class _BundleProcessor:
    """The per-bundle steps that run before and after the global count aggregation."""

    counters: int
    shingle_words: int
    percent: int

    def tally(self, bundle: pa.Table) -> pa.Table:
        packed_keys, counts = np.unique(
            self._addresses(self._read(bundle)[1]), return_counts=True
        )
        group_starts = np.flatnonzero(mark_group_starts(packed_keys >> 32))
        offsets = np.append(group_starts, len(packed_keys))
        return pa.table(
            {
                "bundle": pa.repeat(bundle["bundle"][0], len(group_starts)),
                "counter": (packed_keys[group_starts] >> 32).astype(np.int32),
                "keys": list_array(offsets, packed_keys.astype(np.int32)),
                "counts": list_array(offsets, counts),
            }
        )

    def sets(self, bundle: pa.Table, totals: pa.Table) -> pa.Table:
        digests, shingles, sizes = self._read(bundle)
        frequencies = self._frequencies(shingles, totals)
        text_ids = np.repeat(np.arange(len(sizes)), sizes)
        min_overlap = -(-sizes * self.percent // 100)
        num_shared = np.bincount(text_ids[frequencies > 1], minlength=len(sizes))
        is_candidate = (num_shared >= min_overlap) & (sizes > 0)
        mask = (frequencies > 1) & is_candidate[text_ids]
        shared = shingles[mask]
        offsets = lengths_to_offsets(num_shared * is_candidate)
        prefix_sizes = (num_shared - min_overlap + 1) * is_candidate
        prefixes = shared[np.lexsort((shared, frequencies[mask], text_ids[mask]))][
            concat_ranges(offsets[:-1], prefix_sizes)
        ]
        lists = {
            "shared": list_array(offsets, shared),
            "rarest": list_array(lengths_to_offsets(prefix_sizes), prefixes),
        }
        return pa.table({"digest": digests, "size": sizes, **lists})

    def _read(self, bundle: pa.Table) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
        row_by_digest = {
            digest: row for row, digest in enumerate(Texts.of(bundle["digest"]))
        }
        distinct = bundle.take(pa.array(row_by_digest.values(), pa.int64()))
        return distinct["digest"], *build_shingle_sets(
            Texts.of(distinct[TEXT]), self.shingle_words
        )

    def _addresses(self, shingles: np.ndarray) -> np.ndarray:
        """Pack each shingle's count partition into the upper 32 bits and its key into the lower 32 bits."""
        return (
            shingles >> 32 & 0xFFFFFFFF
        ) * self.counters & ~0xFFFFFFFF | shingles & 0xFFFFFFFF

    def _frequencies(self, shingles: np.ndarray, totals: pa.Table) -> np.ndarray:
        (keys, lengths), (counts, _) = _flatten_lists(totals["keys"]), _flatten_lists(
            totals["counts"]
        )
        packed_keys = np.repeat(
            totals["counter"].to_numpy().astype(np.int64) << 32, lengths
        ) | keys.view(np.uint32)
        indices = pc.index_in(self._addresses(shingles), pa.array(packed_keys))
        return pa.array(counts).take(indices).fill_null(1).to_numpy()
