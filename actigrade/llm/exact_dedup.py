"""Exact deduplication using content-defined chunking.

Each text is split where its rolling hash falls below a threshold, and each chunk is identified by a truncated digest.
The ordered list of chunk ids is the text's recipe. Repeated ids are checked for collisions against the chunk bytes, so
two texts are equal if and only if their recipes are. Grouping then shuffles 12 bytes per chunk instead of full texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sha2, size, struct

from actigrade.llm.bloom import BloomFilter
from actigrade.llm.frames import (
    ROW_ID,
    filter_kept_documents,
    checkpoint_with_row_id,
    salted_left_join,
)
from actigrade.llm.texts import (
    DOC_ID,
    TEXT,
    Texts,
    list_array,
    rolling_hashes,
    encode_utf8,
    with_computed_text_columns,
)
from actigrade.runtime import materialize

ROLLING_WINDOW_BYTES = 16


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for content-defined chunking.

    Chunks average `min_bytes` plus `mean_gap` bytes and are capped at `max_bytes`. Chunk ids are `identifier_bytes` long.
    """

    min_bytes: int = 512
    mean_gap: int = 2048
    max_bytes: int = 16384
    identifier_bytes: int = 12

    def __post_init__(self):
        if not (
            0 < self.min_bytes <= self.max_bytes
            and self.mean_gap > 0
            and self.identifier_bytes > 0
        ):
            raise ValueError(
                f"Sizes must be positive, and min_bytes at most max_bytes: {self}"
            )

    def chunks(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Split the texts and return all chunks along with each text's offsets into them."""
        width = min(ROLLING_WINDOW_BYTES, self.min_bytes)
        threshold = np.uint64((2**64 - 1) // self.mean_gap)
        matches = (
            np.flatnonzero(hashes <= threshold) + start + width
            for start, hashes in rolling_hashes(texts.data, width)
        )
        candidates = [
            *chain.from_iterable(map(np.ndarray.tolist, matches)),
            len(texts.data) + self.min_bytes,
        ]
        boundaries, offsets = [0], [0]
        for pos, end in pairwise(texts.offsets.tolist()):
            while pos < end:
                pos = min(
                    candidates[bisect_left(candidates, pos + self.min_bytes)],
                    pos + self.max_bytes,
                    end,
                )
                boundaries.append(pos)
            offsets.append(len(boundaries) - 1)
        return Texts(texts.data, np.array(boundaries)), np.array(offsets)

    def identifiers(self, chunks: Texts) -> list[bytes]:
        """Return the truncated SHA-256 digest of each chunk."""
        return [sha256(chunk).digest()[: self.identifier_bytes] for chunk in chunks]

    def recipes(self, texts: Texts) -> list[pa.Array]:
        """Return a single column containing the ordered chunk ids of each text."""
        chunks, offsets = self.chunks(texts)
        return [list_array(offsets, pa.array(self.identifiers(chunks), pa.binary()))]


def build_verified_recipes(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return `doc_id, text_sha256, recipe, row` for each row, with chunk ids verified to be collision-free.

    If a collision is found, the recipes are rebuilt with ids twice as long.
    """
    chunked = with_computed_text_columns(
        docs.select(DOC_ID, TEXT), chunking.recipes, "recipe array<binary>"
    )
    recipes = checkpoint_with_row_id(
        chunked.select(DOC_ID, sha2(encode_utf8(), 256).alias("text_sha256"), "recipe")
    )
    if not _count_collisions(docs, recipes, chunking):
        return recipes
    if chunking.identifier_bytes >= sha256().digest_size:
        raise RuntimeError("Two different chunks have the same SHA-256 digest")
    return build_verified_recipes(
        docs, replace(chunking, identifier_bytes=2 * chunking.identifier_bytes)
    )


def _count_collisions(
    docs: DataFrame, recipes: DataFrame, chunking: ChunkingSettings
) -> int:
    """Count hash collisions by comparing the bytes of chunks with repeated ids. A task shuffles each such chunk once.

    A size-capped Bloom filter excludes the other chunks; as it saturates, more false positives are compared as well.
    """
    id_counts = recipes.select(explode("recipe").alias("key")).groupBy("key").count()
    repeated_ids = materialize(id_counts.filter("count > 1").select("key"))
    bloom_filter = BloomFilter.of(repeated_ids, repeated_ids.count())

    def extract_candidate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in Texts.of(batch[0]).blocks():
                chunks, _ = chunking.chunks(texts)
                chunk_ids = chunking.identifiers(chunks)
                columns = {
                    "identifier": pa.array(chunk_ids, pa.binary()),
                    "chunk": chunks.to_arrow().cast(pa.binary()),
                }
                yield pa.record_batch(columns).filter(bloom_filter.accepts(chunk_ids))

    candidates = (
        docs.select(encode_utf8())
        .mapInArrow(extract_candidate_chunks, "identifier binary, chunk binary")
        .distinct()
    )
    return candidates.groupBy("identifier").count().filter("count > 1").count()


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, text_sha256, n_chunks` for each `doc_id, text` row.

    Texts of any length are duplicates if they are byte-identical; null is treated as empty. Exactly one row per group
    is marked `kept`: the one with the largest id, or a single copy if that row is repeated. Null ids rank lowest.
    Other columns are ignored, and empty input produces an empty result.
    """
    recipes = build_verified_recipes(docs, chunking)
    groups = recipes.groupBy("recipe").agg(
        F.max(struct(DOC_ID, ROW_ID)).alias("keep"), count("*").alias("group_size")
    )
    return salted_left_join(recipes, groups, "recipe", ROW_ID).select(
        DOC_ID,
        col("keep")[DOC_ID].alias("keep_id"),
        "group_size",
        (col("keep")[ROW_ID] == col(ROW_ID)).alias("kept"),
        "text_sha256",
        size("recipe").alias("n_chunks"),
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all their original columns."""
    keep_flags = find_exact_duplicates(docs, chunking).select(
        struct(DOC_ID, "text_sha256").alias("key"), "kept"
    )
    return filter_kept_documents(
        docs, struct(DOC_ID, sha2(encode_utf8(), 256).alias("text_sha256")), keep_flags
    )
