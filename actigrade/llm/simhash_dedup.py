"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into k // 2 + 1 segments. If two fingerprints are within Hamming distance k, at least one
segment differs in at most one bit. Each segment is indexed once per bit, with that bit as a wildcard, so the two
share a signature. An equi-join on signatures generates candidate pairs, whose distance is then verified. Identical
fingerprints are deduplicated before the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    getbit,
    lit,
    nvl,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from actigrade.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    reduce_to_star_forests,
)
from actigrade.llm.frames import (
    ROW_ID,
    content_key,
    filter_kept_documents,
    checkpoint_with_row_id,
    salted_left_join,
    get_shuffle_partitions,
)
from actigrade.llm.texts import (
    DOC_ID,
    TEXT,
    Texts,
    mark_group_starts,
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
    with_computed_text_columns,
)
from actigrade.runtime import materialize

BITS = 64
SHINGLES_PER_STEP = 1 << 15
PAIRS_PER_STEP = 1 << 19
MIN_HOT_KEY_ROWS = 1 << 10
BUCKET_COLUMNS = ["wildcard", "signature"]


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprinting and matching settings. `block_size` bounds the work per joined row without affecting results."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    block_size: int = 1024

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 <= self.max_distance < BITS
            and self.block_size > 0
        ):
            raise ValueError(
                f"Sizes must be positive, and the distance below {BITS}: {self}"
            )

    def fingerprints(self, texts: Texts) -> list[np.ndarray]:
        """Compute the fingerprint column. A bit is 1 if it is set in more than half of the text's shingle hashes."""
        words, offsets = texts.lower().words()
        delimited = Texts(
            np.insert(words.data, words.offsets[1:], ord(" ")),
            words.offsets + np.arange(len(words) + 1),
        )
        widths = np.minimum(np.diff(offsets), self.shingle_words)
        counts = np.diff(offsets) - widths + (widths > 0)
        first_words = concat_ranges(offsets[:-1], counts)
        starts = delimited.offsets[first_words]
        ends = delimited.offsets[first_words + np.repeat(widths, counts)] - 1
        text_ids = np.repeat(np.arange(len(texts)), counts)
        bit_counts = np.zeros((len(texts), BITS), np.int64)
        for chunk_start in range(0, len(text_ids), SHINGLES_PER_STEP):
            chunk = slice(chunk_start, chunk_start + SHINGLES_PER_STEP)
            hashes = map(
                xxhash.xxh64_intdigest,
                delimited.cut(starts[chunk], ends[chunk]),
                repeat(self.seed),
            )
            _count_bits(np.fromiter(hashes, "<u8"), text_ids[chunk], bit_counts)
        return [
            np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
            .view("<i8")
            .ravel()
        ]

    def segments(self) -> list[np.ndarray]:
        """Return the bit positions of each segment."""
        return np.array_split(np.arange(BITS), self.max_distance // 2 + 1)


def _count_bits(
    hashes: np.ndarray, text_ids: np.ndarray, bit_counts: np.ndarray
) -> None:
    """Add each hash's bits to its text's row of `bit_counts`, in place.

    Each bit is unpacked into a byte, so up to 255 hashes can be summed eight bits at a time without overflow.
    """
    unpacked_bits = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .view(np.uint64)
        .reshape(-1, 8)
    )
    starts = np.flatnonzero(
        mark_group_starts(text_ids, np.arange(len(text_ids)) // 255)
    )
    np.add.at(
        bit_counts,
        text_ids[starts],
        np.add.reduceat(unpacked_bits, starts).view(np.uint8).astype(np.int64),
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, simhash: SimHashSettings
) -> DataFrame:
    """Return `node, parent` edges between distinct `fingerprint` values.

    The edges have the same connected components as the graph of all pairs within the maximum Hamming distance.
    Each signature's fingerprints are grouped into blocks, and the join key is the signature and block pair, so a
    hot signature is spread over many tasks. Verified pairs are reduced to a forest within each task.
    """
    index_df = _find_shared_signatures(fingerprints, simhash)
    block = pmod(xxhash64("fingerprint"), col("blocks")).alias("block")
    # Group by a struct instead of the join keys, so Spark can still split skewed partitions in the preceding join.
    bucket = struct(*BUCKET_COLUMNS).alias("bucket")
    blocks_df = materialize(
        index_df.groupBy(bucket, "blocks", block).agg(
            collect_list("fingerprint").alias("members")
        )
    )
    left_df = blocks_df.selectExpr(
        "bucket",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "members ours",
    )
    right_df = blocks_df.selectExpr(
        "bucket",
        "explode(sequence(0, block)) AS low",
        "block AS high",
        "members theirs",
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_to_star_forests(
            pairs
            for batch in batches
            for pairs in _find_close_pairs(*batch.columns, simhash.max_distance)
        )

    candidates_df = left_df.join(right_df, ["bucket", "low", "high"]).select(
        "ours", "theirs"
    )
    return materialize(candidates_df.mapInArrow(verify_candidates, EDGE_SCHEMA))


def _find_shared_signatures(
    fingerprints: DataFrame, simhash: SimHashSettings
) -> DataFrame:
    """Return the `wildcard, signature, fingerprint` entries that can yield an edge, with their bucket's `blocks` count.

    All fingerprints in a bucket agree on the half of the segment without the wildcard. Each fingerprint is therefore
    shuffled once per half and only then exploded into variants, nearly all of which are singletons that can be
    dropped locally. The variants of a hot key are salted across all partitions and filtered by a global count.
    """
    segments = simhash.segments()
    masks = np.concatenate(
        [_build_bitmask(bits) ^ (1 << bits) for bits in segments]
    ).tolist()
    signature = col("fingerprint").bitwiseAND(lit(masks)[col("wildcard")])
    variants_df = _partition_by_half_segment(fingerprints, segments).withColumn(
        "signature", signature
    )
    is_first = col("wildcard").isin([int(bits[0]) for bits in segments])
    size = count("*")
    num_ones = F.sum(getbit("fingerprint", "wildcard"))

    def has_candidates(size: Column, num_ones: Column) -> Column:
        """Check whether a bucket has pairs to compare.

        Identical segments already match on their first wildcard, so in any other bucket the wildcard bit must vary.
        """
        return (size > 1) & (is_first | num_ones.between(1, size - 1))

    window = Window.partitionBy("half", "rest", "salt", *BUCKET_COLUMNS)
    flagged_df = variants_df.withColumn(
        "needed",
        col("salt").isNotNull()
        | has_candidates(size.over(window), num_ones.over(window)),
    )
    index_df = materialize(
        flagged_df.filter("needed").select(*BUCKET_COLUMNS, "fingerprint")
    )
    num_blocks = when(has_candidates(size, num_ones), ceil(size / simhash.block_size))
    return index_df.join(
        materialize(
            index_df.groupBy(*BUCKET_COLUMNS).agg(num_blocks.alias("blocks")).dropna()
        ),
        BUCKET_COLUMNS,
    )


def _partition_by_half_segment(
    fingerprints: DataFrame, segments: list[np.ndarray]
) -> DataFrame:
    """Return `fingerprint, wildcard` rows partitioned by the wildcard's `half`, the segment's `rest` and a `salt`.

    The salt is null except for hot keys, which have more rows than an average partition. There are fewer hot keys
    than partitions, so they are safe to broadcast.
    """
    halves = [
        (half, _build_bitmask(bits) ^ _build_bitmask(half))
        for bits in segments
        for half in np.array_split(bits, 2)
    ]
    other_halves = array(
        *(col("fingerprint").bitwiseAND(lit(int(mask))) for _, mask in halves)
    )
    keyed_df = fingerprints.select(
        "fingerprint", posexplode(other_halves).alias("half", "rest")
    )
    num_partitions = get_shuffle_partitions(fingerprints)
    hot_key_threshold = max(
        MIN_HOT_KEY_ROWS, len(halves) * fingerprints.count() / num_partitions
    )
    hot_keys_df = (
        keyed_df.groupBy("half", "rest")
        .count()
        .filter(col("count") > hot_key_threshold)
    )
    salt = when(col("count").isNotNull(), col("fingerprint"))
    salted_df = (
        keyed_df.join(broadcast(hot_keys_df), ["half", "rest"], "left")
        .withColumn("salt", salt)
        .drop("count")
    )
    wildcards = lit([half.tolist() for half, _ in halves])[col("half")]
    return salted_df.repartition(num_partitions, "half", "rest", "salt").withColumn(
        "wildcard", explode(wildcards)
    )


def _build_bitmask(bits: np.ndarray) -> np.int64:
    return np.bitwise_or.reduce(1 << bits)


def _find_close_pairs(
    left_blocks: pa.ListArray, right_blocks: pa.ListArray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the pairs within Hamming distance `max_distance` across each row's two blocks, in bounded chunks."""
    left_values = left_blocks.flatten().to_numpy()
    right_values = right_blocks.flatten().to_numpy()
    left_sizes = left_blocks.value_lengths().to_numpy()
    right_sizes = right_blocks.value_lengths().to_numpy()
    starts = np.repeat(lengths_to_offsets(right_sizes)[:-1], left_sizes)
    pair_counts = np.repeat(right_sizes, left_sizes)
    for chunk in slices_by_size(lengths_to_offsets(pair_counts), PAIRS_PER_STEP):
        left = np.repeat(left_values[chunk], pair_counts[chunk])
        right = right_values[concat_ranges(starts[chunk], pair_counts[chunk])]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left != right)
        yield np.stack([left[is_match], right[is_match]])


def _assign_components(docs: DataFrame, simhash: SimHashSettings) -> DataFrame:
    """Return `key, fingerprint, row` for each input row, with the `first` row of its connected component."""
    fingerprinted_df = with_computed_text_columns(
        docs.select(DOC_ID, TEXT), simhash.fingerprints, "fingerprint long"
    )
    rows_df = checkpoint_with_row_id(
        fingerprinted_df.select(content_key().alias("key"), "fingerprint")
    )
    first_row = F.min(
        struct(col("key")[DOC_ID].isNull().alias("lacks_id"), "key", ROW_ID)
    ).alias("first")
    distinct_df = materialize(rows_df.groupBy("fingerprint").agg(first_row))
    roots_df = connected_components(
        find_fingerprint_edges(distinct_df, simhash)
    ).withColumnRenamed("node", "fingerprint")
    components_df = materialize(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", nvl("root", "fingerprint")
        )
    )
    representatives_df = components_df.groupBy("root").agg(
        F.min("first").alias("first")
    )
    lookup_df = salted_left_join(
        components_df.drop("first"), representatives_df, "root", "fingerprint"
    ).drop("root")
    return salted_left_join(rows_df, lookup_df, "fingerprint", ROW_ID)


def find_near_duplicates(
    docs: DataFrame, simhash: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id, kept` for every row of `doc_id, text`.

    Shingles are word n-grams over the whole text, ASCII-lowercased, joined by spaces and hashed with XXH64. Repeated
    shingles count each time. A text shorter than one shingle is treated as a single shingle. A text that is null or
    has no words gets fingerprint 0 and is matched like any other. A tied bit is 0.

    `component_id` is the smallest id in the connected component, or null if all its ids are null. Exactly one row
    with that id is `kept`, even if the id is duplicated. Other columns are ignored, and empty input gives an empty
    result.
    """
    representative = col("first")
    return _assign_components(docs, simhash).select(
        col("key")[DOC_ID].alias(DOC_ID),
        "fingerprint",
        representative["key"][DOC_ID].alias("component_id"),
        (representative[ROW_ID] == col(ROW_ID)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    keep_flags_df = _assign_components(docs, simhash).select(
        "key", (col("first")[ROW_ID] == col(ROW_ID)).alias("kept")
    )
    return filter_kept_documents(docs, content_key(), keep_flags_df)
