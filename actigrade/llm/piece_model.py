"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
PIECES, TRAINER, NORMALISER = 1, 2, 3
SURFACE, SCORE, KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
ADD_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """Pieces indexed by id, with the space marker replaced by plain spaces, and their normalisation settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges_pairs: bool
    character_map: bytes
    add_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a BPE or unigram model. Raises ValueError for unsupported features that would change the token ids."""
        fields = list(_parse_fields(content))
        pieces = [
            dict(_parse_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer, normaliser = (
            dict(
                _parse_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (TRAINER, NORMALISER)
        )
        piece_types = [piece.get(KIND, NORMAL) for piece in pieces]
        model_type = trainer.get(MODEL_TYPE, UNIGRAM)
        features = {
            "a type other than BPE or unigram": model_type not in (UNIGRAM, BPE),
            "unescaped or trailing spaces": trainer.get(SPACE_AS_SUFFIX)
            or not normaliser.get(ESCAPE_SPACES, True),
            "a plain space in a piece": any(b" " in piece[SURFACE] for piece in pieces),
            "unused pieces": UNUSED in piece_types,
            "no piece for unknown text": UNKNOWN not in piece_types,
        }
        if unsupported := [feature for feature, present in features.items() if present]:
            raise ValueError(
                f"Unsupported SentencePiece model: it has {' and '.join(unsupported)}"
            )
        return cls(
            pieces=[
                piece[SURFACE].decode().replace(SPACE_MARK, " ") for piece in pieces
            ],
            scores=[
                struct.unpack("<f", piece.get(SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=piece_types,
            merges_pairs=model_type == BPE,
            character_map=normaliser.get(CHARACTER_MAP, b""),
            add_prefix=bool(normaliser.get(ADD_PREFIX, True)),
            squeeze_spaces=bool(normaliser.get(SQUEEZE_SPACES, True)),
            unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, *piece_types: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece types."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] in piece_types
        }


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` from a protobuf message. Varints are decoded to int; other values stay bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (4 if wire_type == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
