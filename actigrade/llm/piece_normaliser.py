"""A SentencePiece normaliser, compiled to two deterministic byte-level transducers: character map, then whitespace.

Their arcs are unweighted, so composing a text with them yields a single string. Both process a whole batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import count, pairwise

import numpy as np

from actigrade.llm.piece_model import NORMAL, SPACE_MARK, USER_DEFINED, PieceModel
from actigrade.llm.texts import Texts, lengths_to_offsets, concat_ranges

SPACE = ord(" ")
UNCHANGED = -1

# States of the whitespace transducer.
IN_WORD, AFTER_SPACE, AT_START = range(3)


class SymbolMatcher:
    """Finds user-defined pieces by leftmost-longest match, or at every position if `overlapping` is set."""

    def __init__(self, pieces: Iterable[str], overlapping: bool = False):
        alternation = b"|".join(
            re.escape(piece.encode()) for piece in sorted(pieces, key=len, reverse=True)
        )
        self.pattern = (
            re.compile((b"(?=(%b))" if overlapping else b"(%b)") % alternation)
            if alternation
            else None
        )

    def find(self, texts: Texts) -> np.ndarray:
        """Return a two-row array of match start and end offsets into `texts.data`."""
        bounds = pairwise(texts.offsets.tolist()) if self.pattern else ()
        spans = [
            match.span(1)
            for start, end in bounds
            for match in self.pattern.finditer(texts.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T


class CharacterMap:
    """Applies replacement rules by leftmost-longest match, leaving user-defined symbols and unmatched bytes unchanged.

    The model file stores the rules as a double-array trie, followed by their NUL-terminated outputs. Each array unit
    holds its arc's byte label in bits 0-7, an end-of-rule flag in bit 8, and the child offset in the higher bits.
    """

    def __init__(self, compiled_map: bytes, symbols: Iterable[str]):
        self.symbols = SymbolMatcher(
            (symbol.replace(" ", SPACE_MARK) for symbol in symbols), overlapping=True
        )
        trie_size = int.from_bytes(compiled_map[:4], "little")
        self.units = units = np.frombuffer(
            compiled_map, "<u4", trie_size // 4, 4
        ).astype(np.int64)
        self.labels = units & 0x800000FF
        self.ends_rule = units & 0x100 != 0
        self.children = np.arange(len(units)) ^ (units >> 10) << ((units & 0x200) >> 6)
        self.outputs = np.frombuffer(compiled_map, np.uint8, offset=4 + trie_size)
        self.output_ends = np.flatnonzero(self.outputs == 0)

    def _longest_rules(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the match length and output offset of the longest rule starting at each position."""
        lengths, output_offsets = np.zeros((2, len(texts.data)), np.int64)
        starts = np.arange(len(texts.data))
        states = np.zeros(len(texts.data), np.int64)
        text_ends = np.repeat(texts.offsets[1:], texts.lengths)
        for length in count(1):
            input_bytes = texts.data[starts + length - 1]
            states = self.children[states] ^ input_bytes
            is_active = self.labels[states] == input_bytes
            is_final = is_active & self.ends_rule[states]
            lengths[starts[is_final]] = length
            output_offsets[starts[is_final]] = (
                self.units[self.children[states[is_final]]] & 0x7FFFFFFF
            )
            is_active &= starts + length < text_ends[starts]
            if not is_active.any():
                return lengths, output_offsets
            starts = starts[is_active]
            states = states[is_active]

    def apply(self, texts: Texts) -> Texts:
        """Return the texts with all replacement rules applied."""
        lengths, output_offsets = self._longest_rules(texts)
        starts, ends = self.symbols.find(texts)
        lengths[starts], output_offsets[starts] = ends - starts, UNCHANGED
        source_offsets = np.arange(len(lengths))
        sizes = np.ones(len(lengths), np.int64)
        matches = []
        prev_end = 0
        for start in np.flatnonzero(lengths).tolist():
            if start >= prev_end:
                matches.append(start)
                prev_end = start + lengths[start]
        matches = np.array(matches, np.int64)[output_offsets[matches] != UNCHANGED]
        sizes[concat_ranges(matches, lengths[matches])] = 0
        sizes[matches] = (
            self.output_ends[np.searchsorted(self.output_ends, output_offsets[matches])]
            - output_offsets[matches]
        )
        source_offsets[matches] = len(texts.data) + output_offsets[matches]
        return Texts(
            np.append(texts.data, self.outputs)[concat_ranges(source_offsets, sizes)],
            lengths_to_offsets(sizes)[texts.offsets],
        )


class Normaliser:
    """Applies the model's character map, if any, followed by the whitespace transducer.

    The transducer's state is the class of the previous byte. `copies[state, is_space]` is true if an arc emits its byte.
    """

    def __init__(self, model: PieceModel):
        symbols = model.ids_of(USER_DEFINED)
        self.character_map = (
            CharacterMap(model.character_map, symbols) if model.character_map else None
        )
        self.copies = np.ones((3, 2), bool)
        self.copies[[AFTER_SPACE, AT_START], 1] = not model.squeeze_spaces
        self.initial_output = b" " if model.add_prefix else b""
        self.dropped_at_end = b" " if model.squeeze_spaces else b""
        # BPE splits out user-defined pieces before merging. A unigram model scores them alongside the other pieces.
        self.set_aside = SymbolMatcher(symbols if model.merges_pairs else ())
        candidate_pieces = (
            model.ids_of(NORMAL)
            if model.merges_pairs
            else model.ids_of(NORMAL, USER_DEFINED)
        )
        self.pieces_span_words = any(
            " " in piece.lstrip(" ") for piece in candidate_pieces
        )

    def apply(self, texts: Texts) -> Texts:
        """Normalise the texts, which must be valid UTF-8. A literal space marker is treated as a space."""
        mapped = self.character_map.apply(texts) if self.character_map else texts
        is_space = (mapped.data == SPACE).view(np.uint8)
        states = np.append(np.uint8(AT_START), is_space * np.uint8(AFTER_SPACE))
        states[mapped.offsets] = AT_START
        keep_mask = self.copies.take(2 * states[:-1] + is_space)
        filtered = Texts(
            mapped.data[keep_mask],
            lengths_to_offsets(mapped.lengths - mapped.count(~keep_mask)),
        )
        return Texts.of(
            [
                (
                    (self.initial_output + text)
                    .replace(SPACE_MARK.encode(), b" ")
                    .rstrip(self.dropped_at_end)
                    if size
                    else b""
                )
                for text, size in zip(filtered, texts.lengths)
            ]
        )

    def words(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Normalise and pre-tokenise the texts, returning the words and each text's word offset.

        A word starts at each run of spaces, unless some piece spans word boundaries. In a BPE model, each
        user-defined piece is a single word.
        """
        normalised = self.apply(texts)
        is_space = normalised.data == SPACE
        is_boundary = np.zeros(len(normalised.data) + 1, bool)
        if not self.pieces_span_words:
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        starts, ends = self.set_aside.find(normalised)
        is_boundary[concat_ranges(starts, ends - starts)] = False
        is_boundary[np.concatenate([starts, ends, normalised.offsets])] = True
        boundaries = np.flatnonzero(is_boundary)
        return Texts(normalised.data, boundaries), np.searchsorted(
            boundaries, normalised.offsets
        )
