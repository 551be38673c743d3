"""Encode texts to SentencePiece ids and decode them back, using narrow transformations with no shuffle."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from actigrade.functions.columns import named
from actigrade.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from actigrade.llm.piece_transducer import PieceTransducer
from actigrade.llm.texts import (
    BLOCK_BYTES,
    TEXT,
    Texts,
    list_array,
    lengths_to_offsets,
    slices_by_size,
    encode_utf8,
)
from actigrade.llm.word_cache import WordCache, broadcast_model_loader

ENCODED_SCHEMA = "ids array<int>, n_tokens long, round_trip boolean"
ID_TYPE = np.dtype("<i4")
ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

# Keep the cache and blocks small, since each worker also holds the transducers, lattices and decoded texts in memory.
CACHE_BYTES = 24 << 20
ENCODING_BLOCK_BYTES = 1 << 20


class PieceCodec:
    """A per-worker encoder and decoder for a compiled SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        self.model = model = PieceModel.parse(model_bytes)
        self.transducer, self.words = PieceTransducer(model), WordCache(
            self._encode_words, CACHE_BYTES
        )
        special_surfaces = {UNKNOWN: model.unknown_surface, CONTROL: ""}
        self.surfaces = pa.array(
            (
                bytes([int(piece[1:-1], 16)])
                if kind == BYTE
                else special_surfaces.get(kind, piece).encode()
            )
            for piece, kind in zip(model.pieces, model.kinds)
        )
        self.is_control = np.array(model.kinds) == CONTROL

    def _encode_words(self, words: Texts) -> Texts:
        ids, offsets = self.transducer.transduce(list(map(bytes.decode, words)))
        return Texts(ids.astype(ID_TYPE).view(np.uint8), offsets * ID_TYPE.itemsize)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts. Return the flat token ids and per-text offsets."""
        sanitised = Texts.of([_decode_utf8(text).encode() for text in texts])
        packed = self.words.encode(*self.transducer.normaliser.words(sanitised))
        return packed.data.view(ID_TYPE), packed.offsets // ID_TYPE.itemsize

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode ids by concatenating their surface forms and stripping the leading space added by the normaliser."""
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)),
            ids,
            self.transducer.lexicon.unknown,
        )
        surfaces = Texts.of(self.surfaces.take(ids))
        # Split at control pieces so that byte pieces on either side aren't decoded as one character.
        split_points = np.union1d(offsets, np.flatnonzero(self.is_control[ids]))
        parts = list(
            map(_decode_utf8, Texts(surfaces.data, surfaces.offsets[split_points]))
        )
        starts = np.searchsorted(split_points, offsets).tolist()
        return [
            "".join(parts[starts[row] : starts[row + 1]])[
                self._added_spaces(ids[offsets[row] : offsets[row + 1]]) :
            ]
            for row in range(len(offsets) - 1)
        ]

    def _added_spaces(self, ids: np.ndarray) -> int:
        model, n_spaces = self.model, 0
        for piece_id in ids if model.add_prefix or model.squeeze_spaces else ():
            if model.kinds[piece_id] != CONTROL:
                n_spaces += model.kinds[piece_id] in (
                    NORMAL,
                    USER_DEFINED,
                ) and model.pieces[piece_id].startswith(" ")
                if not (model.squeeze_spaces and model.pieces[piece_id] == " "):
                    break
        return n_spaces


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, with one replacement character for each invalid byte."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE.sub("\ufffd", content.decode(errors="surrogateescape"))


def _make_codec_loader(
    spark: SparkSession, model_path: str
) -> Callable[[], PieceCodec]:
    content = Path(model_path).read_bytes()
    PieceModel.parse(content)
    return broadcast_model_loader(spark, content, PieceCodec)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenise the full `text` and replace it with `ids`, `n_tokens` and `round_trip` (whether decoding restores it).

    For BPE models the ids match the SentencePiece library; no BOS or EOS id is added. A null or empty text yields no
    ids. A round trip fails only where the model is lossy, such as on a literal whitespace marker or an invalid byte.
    Rows are encoded independently, using memory proportional to the text length, so duplicate rows and null ids are
    preserved. Existing columns with the three output names are replaced; other columns pass through. Empty input
    returns an empty DataFrame.
    """
    get_codec = _make_codec_loader(docs.sparkSession, model_path)
    encoded_schema = StructType.fromDDL(ENCODED_SCHEMA)
    passthrough_cols = docs.drop(TEXT, *encoded_schema.names).columns
    # Use temporary aliases because mapInArrow doesn't support column names containing dots.
    aliases = [f"carried{index}" for index in range(len(passthrough_cols))]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(TEXT)
            for texts in Texts.of(batch[TEXT]).blocks(ENCODING_BLOCK_BYTES):
                ids, offsets = get_codec().encode(texts)
                lossless = [
                    decoded.encode() == text
                    for decoded, text in zip(get_codec().decode(ids, offsets), texts)
                ]
                results = (
                    list_array(offsets, ids),
                    pa.array(np.diff(offsets)),
                    pa.array(lossless),
                )
                yield pa.record_batch(
                    [*passthrough[: len(texts)].columns, *results],
                    [*aliases, *encoded_schema.names],
                )
                passthrough = passthrough[len(texts) :]
                # Arrow's allocator would otherwise retain the buffers freed when the word cache grows.
                pa.default_memory_pool().release_unused()

    input_df = docs.select(*map(named, passthrough_cols), encode_utf8()).toDF(
        *aliases, TEXT
    )
    output_schema = StructType(
        [*input_df.drop(TEXT).schema.toNullable(), *encoded_schema]
    )
    return input_df.mapInArrow(encode_batches, output_schema).toDF(
        *passthrough_cols, *encoded_schema.names
    )


def decode_pieces(
    encoded_df: DataFrame, model_path: str, output_col: str = "decoded"
) -> DataFrame:
    """Decode each row's `ids` into `output_col`, replacing the column if it exists.

    A null or empty list decodes to an empty string, and control pieces produce no text. Null or out-of-vocabulary ids
    are treated as the unknown piece, and each byte piece that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    get_codec = _make_codec_loader(encoded_df.sparkSession, model_path)

    def decode_batch(ids):
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        texts = []
        for rows in slices_by_size(lengths_to_offsets(lengths), BLOCK_BYTES):
            texts += get_codec().decode(
                ids[rows].flatten().fill_null(-1).to_numpy(),
                lengths_to_offsets(lengths[rows]),
            )
        return pa.array(texts, pa.string())

    return encoded_df.withColumn(output_col, arrow_udf(decode_batch, "string")("ids"))
