"""Indexed on-disk storage for token ids, with one zstandard frame per document and a shared compression dictionary.

A store directory contains:

    dictionary.zstd     trained on a sample of serialised id arrays, so that short frames compress well
    shards/*.bin        concatenated frames, sorted by ascending `doc_id` within and across shards
    index/              Parquet: `doc_id, shard, offset, n_bytes, shard_start, n_tokens`
    manifest.json       id type, end id, SHA-256 of dictionary and tokenizer, and the shards with their token counts

Ids are serialised as little-endian uint16 if they fit, otherwise as uint32. Each task attempt writes a uniquely named
shard, and only committed attempts appear in the index. The manifest is written last.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from actigrade.llm.frames import bounded_sample
from actigrade.llm.texts import (
    BLOCK_BYTES,
    DOC_ID,
    TEXT,
    Texts,
    mark_group_starts,
    list_array,
    lengths_to_offsets,
    slices_by_size,
    encode_utf8,
)
from actigrade.llm.tokenizer_traits import ignores_whitespace
from actigrade.llm.word_cache import WORD_BLOCK_BYTES, WordCache, broadcast_model_loader
from actigrade.runtime import small_table
from actigrade.sources import files

DICTIONARY = "dictionary.zstd"
SHARDS = "shards"
INDEX = "index"
MANIFEST = "manifest.json"
INDEX_SCHEMA = (
    "shard string, offset long, n_bytes long, shard_start long, n_tokens long"
)
WORDS_PER_LINE = 32

# The dictionary trainer holds out some samples, so it needs many. Id arrays are split into chunks of this size.
SAMPLE_PIECE_BYTES = 1 << 10
DRAW_BYTES = 64


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard settings. The dictionary is trained on `sample_documents` random excerpts of up to `excerpt_bytes`."""

    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_documents: int = 2_000
    excerpt_bytes: int = 8 << 10


class TokenIdSerialiser:
    """Per-worker tokenizer wrapper. If the tokenizer ignores whitespace, each distinct word is encoded only once."""

    def __init__(self, tokenizer_bytes: bytes, end_id: int):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2"
            if max(end_id, *self.tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self.end = np.array([end_id], self.id_type).tobytes()
        self.words = (
            WordCache(self._encode_words)
            if ignores_whitespace(self.tokenizer)
            else None
        )

    def _encode(self, texts: list[bytes]) -> Texts:
        strings = [text.decode(errors="replace") for text in texts]
        id_lists = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), self.id_type)
        return Texts(
            ids.view(np.uint8),
            lengths_to_offsets(list(map(len, id_lists))) * self.id_type.itemsize,
        )

    def _encode_words(self, words: Texts) -> Texts:
        """Encode words batched into lines, which halves the tokenizer's cost, and map ids back by character offset."""
        prefixed = [" " + word.decode(errors="replace") for word in words]
        word_offsets = lengths_to_offsets(list(map(len, prefixed)))
        ids = []
        token_starts = []
        for i in range(0, len(prefixed), WORDS_PER_LINE):
            encoding = self.tokenizer.encode(
                "".join(prefixed[i : i + WORDS_PER_LINE]), add_special_tokens=False
            )
            line_start = int(word_offsets[i])
            ids += encoding.ids
            token_starts += [line_start + start for start, _ in encoding.offsets]
        offsets = np.searchsorted(token_starts, word_offsets) * self.id_type.itemsize
        return Texts(np.array(ids, self.id_type).view(np.uint8), offsets)

    def serialise(self, texts: Texts) -> Iterator[bytes]:
        """Yield the serialised token ids of each text, with the end id appended."""
        for block in texts.blocks(WORD_BLOCK_BYTES if self.words else BLOCK_BYTES):
            for ids in (
                self.words.encode(*block.words())
                if self.words
                else self._encode(list(block))
            ):
                yield ids + self.end


@dataclass(frozen=True)
class TokenStore:
    """A token store directory on any file system accessible to both Spark and PyArrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_path: str,
        end_id: int,
        compression: CompressionConfig = CompressionConfig(),
    ) -> dict:
        """Encode each full `text` with a `tokenizers` file, append `end_id`, write the ids and return the manifest.

        Texts are range-partitioned by `doc_id` in one shuffle and streamed through the tasks. A null or empty text is
        stored as just the end id. Null ids sort first, ties are broken by text hash, and rows are not deduplicated.
        Other columns are ignored. Empty input produces a store with no shards. The directory must not already exist.
        """
        if files.exists(self.spark, self.folder):
            raise FileExistsError(
                f"{self.folder} exists; a token store needs a new folder"
            )
        tokenizer_bytes = Path(tokenizer_path).read_bytes()
        id_type = TokenIdSerialiser(tokenizer_bytes, end_id).id_type
        get_serialiser = broadcast_model_loader(
            self.spark,
            tokenizer_bytes,
            lambda content: TokenIdSerialiser(content, end_id),
        )
        texts_df = docs_df.select(DOC_ID, encode_utf8().alias(TEXT))
        dictionary = _train_dictionary(texts_df, get_serialiser, compression)
        files.write_bytes(self.spark, f"{self.folder}/{DICTIONARY}", dictionary)

        sort_keys = DOC_ID, xxhash64(TEXT)
        write_shard = _make_shard_writer(
            self._shard_folder(), get_serialiser, dictionary, compression.level
        )
        schema = StructType(
            [texts_df.schema[DOC_ID], *StructType.fromDDL(INDEX_SCHEMA)]
        )
        index_df = (
            texts_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_shard, schema)
        )
        index_df.write.parquet(f"{self.folder}/{INDEX}")

        manifest = {
            "id_type": id_type.str,
            "end_id": end_id,
            "dictionary_sha256": sha256(dictionary).hexdigest(),
            "tokenizer_sha256": sha256(tokenizer_bytes).hexdigest(),
            "shard_tokens": dict(
                sorted(self._index().groupBy("shard").agg(F.sum("n_tokens")).collect())
            ),
        }
        files.write_json(self.spark, f"{self.folder}/{MANIFEST}", manifest)
        return manifest

    def read(self, where: Column | None = None, packed: bool = False) -> DataFrame:
        """Read the store as `doc_id, start, n_tokens, ids`, where `start` is the document's global token offset.

        `where` is a predicate on the index; only matching frames are fetched. If `packed` is set, `ids` is a binary
        column of little-endian 32-bit integers. A mismatched dictionary or a corrupt frame raises an error.
        """
        manifest = files.read_json(self.spark, f"{self.folder}/{MANIFEST}")
        if manifest is None:
            raise FileNotFoundError(f"No finished token store at {self.folder}")
        dictionary = files.read_bytes(self.spark, f"{self.folder}/{DICTIONARY}") or b""
        if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {self.folder} is not the one that the shards were written with"
            )
        shard_folder = self._shard_folder()
        id_type = np.dtype(manifest["id_type"])

        def read_token_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for entries, frames in _read_frames(shard_folder, batches):
                id_arrays = Texts.of(
                    [decompressor.decompress(frame) for frame in frames]
                )
                ids = id_arrays.data.view(id_type).astype("<i4")
                offsets = id_arrays.offsets // id_type.itemsize
                if packed:
                    ids_column = (
                        Texts(ids.view(np.uint8), offsets * ids.itemsize)
                        .to_arrow()
                        .cast(pa.binary())
                    )
                else:
                    ids_column = list_array(offsets, ids)
                yield pa.record_batch(
                    [entries[DOC_ID], entries["start"], np.diff(offsets), ids_column],
                    column_names,
                )

        shard_tokens = manifest["shard_tokens"]
        shard_offsets_df = small_table(
            self.spark,
            zip(shard_tokens, accumulate(shard_tokens.values(), initial=0)),
            "shard string, base long",
        )
        index_df = self._index() if where is None else self._index().filter(where)
        joined_df = index_df.join(broadcast(shard_offsets_df), "shard").withColumn(
            "start", col("base") + col("shard_start")
        )
        token_schema = StructType.fromDDL(
            f"start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        )
        column_names = [DOC_ID, *token_schema.names]
        return joined_df.mapInArrow(
            read_token_ids, StructType([index_df.schema[DOC_ID], *token_schema])
        )

    def _index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{INDEX}")

    def _shard_folder(self) -> str:
        return files.qualify_path(self.spark, f"{self.folder}/{SHARDS}")


def _train_dictionary(
    texts_df: DataFrame,
    get_serialiser: Callable[[], TokenIdSerialiser],
    compression: CompressionConfig,
) -> bytes:
    """Train a dictionary on the ids of bounded document excerpts. A sample within `dictionary_bytes` is used as is."""

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"ids": list(get_serialiser().serialise(Texts.of(batch[TEXT])))}
            )

    sample_hash = xxhash64(DOC_ID, substring(TEXT, 1, DRAW_BYTES))
    n_starts = greatest(octet_length(TEXT) - compression.excerpt_bytes + 1, lit(1))
    excerpt = substring(
        TEXT, pmod(sample_hash, n_starts).cast("int") + 1, compression.excerpt_bytes
    )
    excerpts_df = texts_df.select(sample_hash.alias("lot"), excerpt.alias(TEXT))
    sample_df = bounded_sample(excerpts_df, compression.sample_documents, col("lot"))
    id_arrays = sorted(
        sample_df.mapInArrow(serialise, "ids binary").toArrow()["ids"].to_pylist()
    )
    if sum(map(len, id_arrays)) <= compression.dictionary_bytes:
        return b"".join(id_arrays)
    chunk_size = min(SAMPLE_PIECE_BYTES, compression.dictionary_bytes // 16)
    chunks = [
        array[start : start + chunk_size]
        for array in id_arrays
        for start in range(0, len(array), chunk_size)
    ]
    dictionary = zstandard.train_dictionary(
        compression.dictionary_bytes, chunks, k=256, d=6, level=compression.level
    )
    return dictionary.as_bytes()


def _make_shard_writer(
    folder: str,
    get_serialiser: Callable[[], TokenIdSerialiser],
    dictionary: bytes,
    level: int,
) -> Callable:
    """Return a `mapInArrow` function that writes a sorted partition as one shard and yields its index entries."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        compressor = zstandard.ZstdCompressor(
            level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        task_context, (fs, path), shard_start = (
            TaskContext.get(),
            FileSystem.from_uri(folder),
            0,
        )
        shard = f"{task_context.partitionId():08d}-{task_context.taskAttemptId()}.bin"
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{shard}", buffer_size=BLOCK_BYTES
        ) as stream:
            for batch in chain([first_batch], batches):
                entries = []
                for ids in get_serialiser().serialise(Texts.of(batch[TEXT])):
                    offset, n_tokens = (
                        stream.tell(),
                        len(ids) // get_serialiser().id_type.itemsize,
                    )
                    entries.append(
                        (
                            shard,
                            offset,
                            stream.write(compressor.compress(ids)),
                            shard_start,
                            n_tokens,
                        )
                    )
                    shard_start += n_tokens
                column_names = [
                    DOC_ID,
                    "shard",
                    "offset",
                    "n_bytes",
                    "shard_start",
                    "n_tokens",
                ]
                yield pa.record_batch(
                    [batch[DOC_ID], *map(pa.array, zip(*entries))], column_names
                )

    return write_shard


def _read_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield index entries with their frames, coalescing contiguous frames into reads of bounded size."""
    fs, path = FileSystem.from_uri(folder)
    for batch in batches:
        file_offsets = batch["offset"].to_numpy()
        packed_offsets = lengths_to_offsets(batch["n_bytes"].to_numpy())
        shard_ids = batch["shard"].dictionary_encode().indices.to_numpy()
        for start, end in pairwise(
            [
                *np.flatnonzero(
                    mark_group_starts(shard_ids, file_offsets - packed_offsets[:-1])
                ),
                len(batch),
            ]
        ):
            with fs.open_input_file(
                f"{path}/{batch['shard'][start].as_py()}"
            ) as shard_file:
                shard_file.seek(file_offsets[start])
                for rows in slices_by_size(
                    packed_offsets[start : end + 1], BLOCK_BYTES
                ):
                    bounds = (
                        packed_offsets[start + rows.start : start + rows.stop + 1]
                        - packed_offsets[start + rows.start]
                    )
                    yield batch[start:end][rows], Texts(
                        np.frombuffer(shard_file.read(bounds[-1]), np.uint8), bounds
                    )
