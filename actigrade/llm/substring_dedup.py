"""Exact substring deduplication using a distributed suffix sort.

Equal windows have equal anchors (see `suffix_sort`), so the corpus's suffix array splits into independent buckets:

1. Each task counts its anchor hashes. Only these counts are shuffled, about one per 32 bytes of text.
2. Each repeated hash is assigned a bucket, derived from the location of one occurrence. Adjacent anchors of a
   duplicated passage share a bucket, so the passage is shuffled in one piece. Text with no repeated anchor is skipped.
3. The suffixes in each bucket are sorted to find the duplicate windows.

Hot anchors are salted across several sort partitions. Windows that are a first occurrence within such a partition go
through another pass with longer anchors, which distinguish different contexts, until no hot anchors remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from actigrade.llm.suffix_sort import classify_windows, find_anchors
from actigrade.llm.texts import (
    DOC_ID,
    HASH_CHUNK_BYTES,
    Texts,
    mark_group_starts,
    list_array,
    lengths_to_offsets,
    mix_bits,
    slices_by_size,
    merge_intervals,
    encode_utf8,
)
from actigrade.runtime import materialize

# Bytes of text per bundle, count partition and sort partition. The number of each scales with the corpus size.
BUNDLE_BYTES = 4 << 20
BYTES_PER_COUNT_PARTITION = 8 << 20
BYTES_PER_SORT_PARTITION = 1 << 20

# Maximum keys per bucket. Together with `max_occurrences`, this bounds the data a bucket sends to one sort partition.
ANCHORS_PER_BUCKET = 64

# Each pass lengthens the anchors so that the number of candidate anchors per window shrinks by this factor.
NARROWING_FACTOR = 8

# A passage is the `content` at byte offset `start` of the document at index `member` in bundle `origin`.
# Sorting by these columns puts passages in corpus order.
LOCATION_COLUMNS = [DOC_ID, "tiebreak", "origin", "member", "start"]
PASSAGE_SCHEMA = (
    ", ".join(f"{name} long" for name in LOCATION_COLUMNS) + ", content binary"
)
ANCHOR_COUNTS_SCHEMA = (
    "counter long, keys array<long>, cells array<int>, counts array<int>, sender long"
)
ANCHOR_ROUTES_SCHEMA = (
    "sender long, keys array<long>, homes array<long>, ways array<int>"
)
RESULT_SCHEMA = f"{DOC_ID} long, n_bytes long, span_starts array<long>, span_ends array<long>, remaining binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 100,
    anchor_bytes: int = 37,
    max_occurrences: int = 1024,
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs at a smaller id or earlier in the same text.

    Returns `doc_id, n_bytes, span_starts, span_ends, remaining` for every row of `doc_id, text`. The spans are the
    maximal removed ranges of the whole text's UTF-8 bytes. `remaining` concatenates the other bytes and may split a
    multi-byte character. Matches may overlap, never cross documents, and are evaluated against the original input.
    `anchor_bytes` and `max_occurrences` do not affect the result.

    Null is treated as empty text, and texts shorter than `window` are unchanged. Null ids sort last, and rows with the
    same id are ordered by a hash of their text. Among identical rows, one counts as the first occurrence. Memory use
    is proportional to the longest text. Other columns are ignored, and empty input gives an empty result.
    """
    if window < 1 or anchor_bytes < 1 or max_occurrences < 8:
        raise ValueError(
            "window and anchor_bytes must be positive, and max_occurrences at least 8"
        )
    texts_df = docs.select(
        col(DOC_ID).cast("long"),
        xxhash64(encode_utf8()).alias("tiebreak"),
        encode_utf8().alias("content"),
    )
    corpus_df = bundles_df = _bundle_passages(texts_df)
    num_candidates = max(1, window - anchor_bytes + 1)
    spans = []
    while True:
        total_bytes = bundles_df.agg(F.sum("n_bytes")).first()[0] or 0
        if spans and not total_bytes:
            break
        result_df = materialize(
            DedupPass(
                window, window - num_candidates + 1, max_occurrences, total_bytes
            ).run(bundles_df)
        )
        spans.append(
            result_df.filter("content IS NULL").select(
                "origin", "member", "start", "length"
            )
        )
        bundles_df = _bundle_passages(
            result_df.filter("content IS NOT NULL").drop("length")
        )
        num_candidates = math.ceil(num_candidates / NARROWING_FACTOR)
    spans_by_bundle = reduce(DataFrame.union, spans).groupBy("origin")
    return (
        corpus_df.groupBy("bundle")
        .cogroup(spans_by_bundle)
        .applyInArrow(_remove_spans, RESULT_SCHEMA)
    )


def _bundle_passages(passages: DataFrame) -> DataFrame:
    """Checkpoint rows as compressed bundles, so later steps shuffle arrays per bundle instead of a row per anchor."""

    def pack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            offsets = Texts.of(batch["content"]).offsets
            for rows in slices_by_size(offsets, BUNDLE_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                    stream.write_batch(batch[rows])
                n_bytes = offsets[rows.stop] - offsets[rows.start]
                yield pa.record_batch(
                    {"n_bytes": [n_bytes], "packed": [sink.getvalue().to_pybytes()]}
                )

    packed_df = passages.mapInArrow(pack_bundles, "n_bytes long, packed binary")
    return materialize(packed_df.withColumn("bundle", monotonically_increasing_id()))


def _unpack_bundle(bundle: pa.Table | pa.RecordBatch) -> tuple[pa.Table, Texts]:
    """Return the passage locations and contents of a one-row bundle. Whole documents are assigned a location here."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    rows = pa.ipc.open_stream(
        bundle["packed"][0].as_buffer(), options=options
    ).read_all()
    text_ids = np.arange(len(rows))
    defaults = {
        "origin": np.full_like(text_ids, bundle["bundle"][0].as_py()),
        "member": text_ids,
        "start": 0 * text_ids,
    }
    return pa.table(defaults | dict(zip(rows.column_names, rows.columns))).select(
        LOCATION_COLUMNS
    ), Texts.of(rows["content"])


def _get_locations(
    locations: pa.Table, texts: Texts, positions: np.ndarray
) -> pa.Table:
    """Return the corpus locations of the passages that start at `positions` in `texts`."""
    text_ids = texts.owners(positions)
    starts = (
        locations["start"].to_numpy()[text_ids] + positions - texts.offsets[text_ids]
    )
    return (
        locations.select(LOCATION_COLUMNS[:-1])
        .take(text_ids)
        .append_column("start", pa.array(starts))
    )


def _collect_lists_by_group(
    group_col: str, group_ids: np.ndarray, **columns: np.ndarray
) -> dict:
    """Group by `group_ids` and collect each of `columns` into lists. Returns a dict of columns with a row per group."""
    order = np.argsort(group_ids)
    group_starts = np.flatnonzero(mark_group_starts(group_ids[order]))
    lists = {
        name: list_array(np.append(group_starts, len(order)), values[order])
        for name, values in columns.items()
    }
    return {group_col: group_ids[order[group_starts]], **lists}


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy() if len(lists) else np.zeros(0, np.int64)


def _hash_to_buckets(values: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Hash each value to an integer in `[0, num_buckets)`."""
    return mix_bits(values).view(np.int64) % num_buckets


@dataclass(frozen=True)
class DedupPass:
    """One pass of the count, route and sort steps over bundles containing `total_bytes` of text."""

    window: int
    anchor_bytes: int
    max_occurrences: int
    total_bytes: int

    def run(self, bundles: DataFrame) -> DataFrame:
        """Return passages with their `length`. `content` is null for duplicates and set if another pass is needed."""
        counts_df = bundles.mapInArrow(self.count_anchors, ANCHOR_COUNTS_SCHEMA)
        routes_df = counts_df.groupBy("counter").applyInArrow(
            lambda counts: self.choose_homes(counts), ANCHOR_ROUTES_SCHEMA
        )
        cogrouped = bundles.groupBy("bundle").cogroup(routes_df.groupBy("sender"))
        passages_df = cogrouped.applyInArrow(
            lambda bundle, routes: self.cut_passages(bundle, routes),
            f"{PASSAGE_SCHEMA}, sorter long, crowded boolean",
        )
        return passages_df.groupBy("sorter").applyInArrow(
            lambda passages: self.sort(passages), f"{PASSAGE_SCHEMA}, length long"
        )

    def _runs(self, texts: Texts) -> np.ndarray:
        """Return rows `key, first window, end, anchor count`, with a column per run of adjacent same-key anchors."""
        runs = [np.zeros((4, 0), np.int64)]
        for anchors in find_anchors(texts, self.window, self.anchor_bytes):
            is_start = mark_group_starts(anchors.keys, texts.owners(anchors.firsts))
            sizes = np.diff(np.flatnonzero(is_start), append=len(is_start))
            runs.append(
                [
                    anchors.keys[is_start],
                    anchors.firsts[is_start],
                    anchors.ends[np.roll(is_start, -1)],
                    sizes,
                ]
            )
        return np.hstack(runs)

    def count_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Step 1. Emit each key's per-bundle count and the local bucket of its first occurrence, by count partition."""
        num_partitions = self.total_bytes // BYTES_PER_COUNT_PARTITION + 1
        for bundle in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            keys, _, _, sizes = self._runs(_unpack_bundle(bundle)[1])
            order = np.argsort(keys)
            group_starts = np.flatnonzero(mark_group_starts(keys[order]))
            local_buckets = (
                np.minimum.reduceat(order, group_starts) // ANCHORS_PER_BUCKET
            ).astype(np.int32)
            keys = keys[order[group_starts]]
            counts = np.add.reduceat(sizes[order], group_starts).astype(np.int32)
            lists = _collect_lists_by_group(
                "counter",
                _hash_to_buckets(keys, num_partitions),
                keys=keys,
                cells=local_buckets,
                counts=counts,
            )
            yield pa.record_batch(
                lists
                | {
                    "sender": np.full_like(
                        lists["counter"], bundle["bundle"][0].as_py()
                    )
                }
            )

    def choose_homes(self, counts: pa.Table) -> pa.Table:
        """Step 2. Return each bundle's repeated keys, with their target buckets (`homes`) and salt counts (`ways`)."""
        bundle_ids = np.repeat(
            counts["sender"].to_numpy(), pc.list_value_length(counts["keys"]).to_numpy()
        )
        keys = _flatten_lists(counts["keys"])
        candidate_buckets = mix_bits(bundle_ids).view(np.int64) + _flatten_lists(
            counts["cells"]
        )
        order = np.argsort(keys)
        is_start = mark_group_starts(keys[order])
        group_starts = np.flatnonzero(is_start)
        key_ids = is_start.cumsum() - 1
        totals = np.add.reduceat(
            _flatten_lists(counts["counts"])[order], group_starts, dtype=np.int64
        )
        # Round up to a power of four, so that adjacent anchors with similar counts are salted the same way.
        num_salts = 4 ** np.ceil(
            np.log2(np.maximum(totals / self.max_occurrences, 1)) / 2
        ).astype(np.int32)
        buckets = np.minimum.reduceat(candidate_buckets[order], group_starts)
        is_repeated = totals[key_ids] > 1
        rows = order[is_repeated]
        repeated_ids = key_ids[is_repeated]
        return pa.table(
            _collect_lists_by_group(
                "sender",
                bundle_ids[rows],
                keys=keys[rows],
                homes=buckets[repeated_ids],
                ways=num_salts[repeated_ids],
            )
        )

    def cut_passages(self, bundle: pa.Table, routes: pa.Table) -> pa.Table:
        """Step 2. Extract the windows of repeated keys, merging adjacent ones routed to the same sort partition."""
        locations, texts = _unpack_bundle(bundle)
        keys, starts, ends, _ = self._runs(texts)
        route_idx = (
            pc.index_in(keys, pa.array(_flatten_lists(routes["keys"])))
            .fill_null(-1)
            .to_numpy()
        )
        route_idx, starts, ends = (
            column[route_idx >= 0] for column in (route_idx, starts, ends)
        )
        buckets = _flatten_lists(routes["homes"])[route_idx]
        num_salts = _flatten_lists(routes["ways"])[route_idx]
        text_ids = texts.owners(starts)
        doc_hashes = mix_bits(
            mix_bits(locations["origin"].to_numpy()).view(np.int64)
            + locations["member"].to_numpy()
        )
        chunk_ids = (
            locations["start"].to_numpy()[text_ids] + starts - texts.offsets[text_ids]
        ) // HASH_CHUNK_BYTES
        salts = _hash_to_buckets(
            doc_hashes.view(np.int64)[text_ids] + chunk_ids, num_salts
        )
        partition_ids = _hash_to_buckets(
            mix_bits(buckets).view(np.int64) + salts,
            self.total_bytes // BYTES_PER_SORT_PARTITION + 1,
        )

        is_start = mark_group_starts(text_ids, partition_ids, num_salts > 1) | (
            starts != np.roll(ends, 1)
        )
        contents = texts.cut(
            starts[is_start], ends[np.roll(is_start, -1)] + self.window - 1
        )
        passages = _get_locations(locations, texts, starts[is_start]).append_column(
            "content", pa.array(contents, pa.binary())
        )
        return passages.append_column(
            "sorter", [partition_ids[is_start]]
        ).append_column("crowded", [num_salts[is_start] > 1])

    def sort(self, passages: pa.Table) -> pa.Table:
        """Step 3. Find the duplicate and unresolved windows in one sort partition.

        A window's first occurrence in the partition is also its first in the corpus, unless its anchor was salted.
        """
        passages = passages.sort_by([(name, "ascending") for name in LOCATION_COLUMNS])
        texts = Texts.of(passages["content"])
        is_first, is_duplicate = classify_windows(texts, self.window, self.anchor_bytes)
        is_unresolved = is_first & np.repeat(
            passages["crowded"].to_numpy(), texts.lengths
        )
        starts, ends = texts.runs(is_duplicate + 2 * is_unresolved.view(np.uint8))
        ends = ends + self.window - 1
        contents = pa.array(
            list(texts.cut(starts, ends)), pa.binary(), mask=is_duplicate[starts]
        )
        result = _get_locations(passages, texts, starts).append_column(
            "content", contents
        )
        return result.append_column("length", pa.array(ends - starts))


def _remove_spans(bundle: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge the duplicate spans of each document in a bundle and remove them from its text."""
    locations, texts = _unpack_bundle(bundle)
    text_ids, starts, lengths = (
        spans[name].to_numpy() for name in ("member", "start", "length")
    )
    # Leave a one-byte gap after each document so that spans from adjacent documents are not merged.
    padded_offsets = texts.offsets + np.arange(len(texts) + 1)
    starts = starts + padded_offsets[text_ids]
    starts, ends = merge_intervals(np.sort(starts), np.sort(starts + lengths))
    span_offsets = np.searchsorted(starts, padded_offsets)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(span_offsets))
    remaining_bytes = b"".join(
        texts.cut(
            np.append(0, ends - text_ids), np.append(starts - text_ids, len(texts.data))
        )
    )
    remaining = Texts(
        np.frombuffer(remaining_bytes, np.uint8),
        texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    return pa.table(
        {
            DOC_ID: locations[DOC_ID],
            "n_bytes": texts.lengths,
            "span_starts": list_array(span_offsets, starts - padded_offsets[text_ids]),
            "span_ends": list_array(span_offsets, ends - padded_offsets[text_ids]),
            "remaining": remaining.to_arrow().cast(pa.binary()),
        }
    )
