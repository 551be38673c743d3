"""A SentencePiece model as a cascade of weighted finite-state transducers over the tropical semiring.

    input  o  normaliser  o  lexicon (pieces and byte fallback)  o  grammar

Weights are summed along a path, and the shortest path gives the token ids. In a unigram model, the grammar weights each
piece by its negative log probability. BPE scores are merge ranks, so their sum is meaningless. However, a sequence of
pieces is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own text (Berglund et al.,
2024). The BPE grammar therefore has one state per piece, with weight 0 for such pairs and infinity for all others.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from actigrade.llm.piece_model import BYTE, NORMAL, UNKNOWN, USER_DEFINED, PieceModel
from actigrade.llm.piece_normaliser import Normaliser
from actigrade.llm.texts import mark_group_starts, lengths_to_offsets

CODE_POINT_BITS = 21
NO_OUTPUT = -1
PAIR_CACHE_SIZE = 2_097_143
RECENT_PAIR_CACHE_SIZE = 1 << 15

# Chunk size, in characters, for composing the input with the lexicon. Bounds the lattice's memory use.
STRIP_CHARACTERS = 1 << 16

# Below this many arcs per step, a Python loop is faster than a vectorised NumPy operation.
ARCS_PER_STEP = 48

# In a unigram model, an unknown character scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10.0

# In a unigram model, a user-defined piece scores this much for each byte after its first.
SYMBOL_BONUS = 0.1


class Lattice(NamedTuple):
    """An input composed with the lexicon. States are input positions, and each arc outputs the piece it spans."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def take(self, indices: slice | np.ndarray) -> Lattice:
        """Return a lattice containing only the selected arcs."""
        return Lattice(*(column[indices] for column in self))


class Lexicon:
    """A character trie that outputs a piece id and returns to its root at the end of each piece.

    An out-of-vocabulary character takes a fallback arc, which outputs its UTF-8 bytes if the model has byte pieces.
    """

    def __init__(self, model: PieceModel):
        arcs, outputs = {}, {}
        for piece, piece_id in model.ids_of(NORMAL, USER_DEFINED).items():
            state = 0
            for character in piece:
                state = arcs.setdefault(
                    state << CODE_POINT_BITS | ord(character), len(arcs) + 1
                )
            outputs[state] = piece_id
        self.arc_keys, self.arc_targets = np.array(
            [*sorted(arcs.items()), (np.iinfo(np.int64).max, 0)]
        ).T.copy()
        self.outputs = np.array(
            [outputs.get(state, NO_OUTPUT) for state in range(len(arcs) + 1)]
        )
        self.unknown = model.kinds.index(UNKNOWN)
        self.longest_piece = max(map(len, model.pieces))
        self.byte_ids = np.array(
            [piece_id for _, piece_id in sorted(model.ids_of(BYTE).items())]
        )

    def compose(
        self, characters: np.ndarray, word_ends: np.ndarray, sources: np.ndarray
    ) -> Lattice:
        """Traverse the trie from all positions in `sources` at once. Return the arcs in ascending order of length."""
        arcs = []
        states = np.zeros(len(sources), np.int64)
        for length in count(1):
            keys = states << CODE_POINT_BITS | characters[sources + length - 1]
            slots = np.searchsorted(self.arc_keys, keys)
            states = np.where(self.arc_keys[slots] == keys, self.arc_targets[slots], 0)
            pieces = self.outputs[states]
            if length == 1:
                pieces[pieces == NO_OUTPUT] = self.unknown
            matched = np.flatnonzero(pieces != NO_OUTPUT)
            arcs.append((sources[matched], sources[matched] + length, pieces[matched]))
            active = np.flatnonzero(
                (states > 0) & (sources + length < word_ends[sources])
            )
            if not len(active):
                return Lattice(*map(np.concatenate, zip(*arcs)))
            sources, states = sources[active], states[active]

    def spell_fallbacks(
        self, pieces: np.ndarray, last_characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand unknown pieces into UTF-8 byte pieces. Return the token ids and the number of ids per arc."""
        unknown_chars = last_characters[pieces == self.unknown]
        counts = np.ones(len(pieces), np.int64)
        counts[pieces == self.unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(pieces, counts)
        utf8_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.unknown] = self.byte_ids[utf8_bytes]
        return ids, counts


class UnigramGrammar:
    """A unigram grammar with a single state and one self-loop per piece."""

    def __init__(self, model: PieceModel):
        self.costs = -np.array(model.scores)
        self.costs[model.kinds.index(UNKNOWN)] = self.costs.max() + UNKNOWN_PENALTY
        for symbol, piece_id in model.ids_of(USER_DEFINED).items():
            self.costs[piece_id] = -SYMBOL_BONUS * (len(symbol.encode()) - 1)

    def weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the cost of each piece."""
        return self.costs[pieces]

    def weight(self, previous: int, piece: int) -> float:
        """Return the cost of a single piece."""
        return self.costs.item(piece)


class MergeGrammar:
    """A BPE grammar with one state per piece. Arc weights are computed lazily and stored in fixed-size caches."""

    def __init__(self, model: PieceModel):
        self.model, self.histories = model, {}
        self.ranks = {
            piece: -model.scores[piece_id]
            for piece, piece_id in model.ids_of(NORMAL).items()
        }
        self.pairs = np.full(PAIR_CACHE_SIZE, -1)
        self.costs = np.zeros(PAIR_CACHE_SIZE, np.float32)
        self.weight = lru_cache(RECENT_PAIR_CACHE_SIZE)(self._replay)

    def weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return 0 where a piece may follow the previous one, and infinity otherwise."""
        vocab_size = len(self.model.pieces)
        pairs = previous * vocab_size + pieces
        slots = pairs % PAIR_CACHE_SIZE
        costs = self.costs[slots]
        misses = np.flatnonzero(self.pairs[slots] != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            costs[misses] = np.array(
                [self._replay(*divmod(pair, vocab_size)) for pair in new_pairs.tolist()]
            )[inverse]
            self.pairs[slots[misses]], self.costs[slots[misses]] = (
                pairs[misses],
                costs[misses],
            )
        return costs

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return `(first part, last part, next merge rank)` for each stage of merging a piece's characters."""
        if piece_id not in self.histories:
            parts = list(self.model.pieces[piece_id])
            stages = []
            while not stages or stages[-1][2] < math.inf:
                ranks = [
                    self.ranks.get(left + right, math.inf)
                    for left, right in pairwise(parts)
                ] + [math.inf]
                merge_index = ranks.index(min(ranks))
                stages.append((parts[0], parts[-1], ranks[merge_index]))
                parts[merge_index : merge_index + 2] = [
                    "".join(parts[merge_index : merge_index + 2])
                ]
            self.histories[piece_id] = stages
        return self.histories[piece_id]

    def _replay(self, previous: int, piece: int) -> float:
        """Replay both pieces' merges in rank order to check whether a merge across their boundary would apply first."""
        if self.model.kinds[piece] != NORMAL:
            return 0.0
        right = self._history(piece)
        if right[-1][0] != self.model.pieces[piece]:
            return math.inf
        if self.model.kinds[previous] != NORMAL:
            return 0.0
        left = self._history(previous)
        left_stage = 0
        right_stage = 0
        while True:
            (_, last, left_rank), (first, _, right_rank) = (
                left[left_stage],
                right[right_stage],
            )
            boundary_rank = self.ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return math.inf
            if right_rank < left_rank:
                right_stage += 1
            elif left_rank < math.inf:
                left_stage += 1
            else:
                return 0.0


class ShortestPaths:
    """The shortest path to each input position. Ties are broken in favour of the longest arc.

    Every path passes through the cut points, the positions that no arc crosses. Each segment between two cut points
    restarts from state 0. One grammar state per position is enough because a prefix has only one BPE encoding.
    """

    def __init__(
        self, n_positions: int, grammar: UnigramGrammar | MergeGrammar, sentinel_id: int
    ):
        self.grammar = grammar
        self.is_cut = np.ones(n_positions, bool)
        self.distance = np.append(0.0, np.full(n_positions - 1, np.inf))
        self.previous = np.zeros(n_positions, np.int64)
        self.last_piece = np.full(n_positions, sentinel_id)

    def extend(self, lattice: Lattice, start: int, end: int) -> None:
        """Compute shortest paths to positions in `(start, end]`, given at least the arcs that reach or cross them.

        Relaxation is vectorised across segments, one position per step. The longest segments finish in a scalar loop.
        """
        positions = np.arange(start, end + 1)
        arcs_started, arcs_ended = (
            np.bincount(np.maximum(endpoints - start, 0), minlength=len(positions))[
                : len(positions)
            ]
            for endpoints in (lattice.sources + 1, lattice.targets)
        )
        self.is_cut[start : end + 1] &= (arcs_started - arcs_ended).cumsum() == 0
        last_cuts = np.maximum.accumulate(
            np.where(self.is_cut[start : end + 1], positions, start)
        )
        incoming = np.flatnonzero((lattice.targets > start) & (lattice.targets <= end))
        depths = (positions[1:] - last_cuts[:-1])[lattice.targets[incoming] - start - 1]
        lattice = lattice.take(
            incoming[
                np.argsort(
                    depths.astype(np.min_scalar_type(depths.max())), kind="stable"
                )
            ]
        )
        lattice.sources[self.is_cut[lattice.sources]] = 0

        arc_counts = np.bincount(depths)
        step_offsets = arc_counts.cumsum()[
            : np.flatnonzero(arc_counts >= ARCS_PER_STEP).max(initial=0) + 1
        ].tolist()
        for bounds in pairwise(step_offsets):
            self._relax_together(*lattice.take(slice(*bounds)))
        self._relax_in_turn(lattice.take(slice(step_offsets[-1], None)))

    def _relax_together(
        self, sources: np.ndarray, targets: np.ndarray, pieces: np.ndarray
    ) -> None:
        new_distances = self.distance[sources] + self.grammar.weights(
            self.last_piece[sources], pieces
        )
        np.minimum.at(self.distance, targets, new_distances)
        is_best = new_distances == self.distance[targets]
        self.previous[targets[is_best]], self.last_piece[targets[is_best]] = (
            sources[is_best],
            pieces[is_best],
        )

    def _relax_in_turn(self, lattice: Lattice) -> None:
        distance, previous, last_piece = map(
            memoryview, (self.distance, self.previous, self.last_piece)
        )
        weight = self.grammar.weight
        for source, target, piece in zip(*map(memoryview, lattice)):
            new_distance = distance[source] + weight(last_piece[source], piece)
            if new_distance <= distance[target]:
                distance[target], previous[target], last_piece[target] = (
                    new_distance,
                    source,
                    piece,
                )

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest path's arc targets and pieces, backtracking from all cut points by pointer jumping."""
        on_path = self.is_cut.copy()
        ancestors = self.previous
        while ancestors.any():
            on_path[ancestors[on_path]] = True
            ancestors = ancestors[ancestors]
        targets = np.flatnonzero(on_path)[1:]
        return targets, self.last_piece[targets]


class PieceTransducer:
    """The compiled cascade of normaliser, lexicon and grammar."""

    def __init__(self, model: PieceModel):
        self.normaliser = Normaliser(model)
        self.lexicon = Lexicon(model)
        self.grammar = (
            MergeGrammar(model) if model.merges_pairs else UnigramGrammar(model)
        )

    def transduce(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode normalised words by shortest path. Return the flat token ids and per-word offsets."""
        characters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        bounds = lengths_to_offsets(list(map(len, words)))
        ends, pieces = self._shortest_path(
            characters, np.repeat(bounds[1:], np.diff(bounds))
        )
        offsets = np.searchsorted(ends, bounds, "right")
        if len(self.lexicon.byte_ids):
            ids, counts = self.lexicon.spell_fallbacks(pieces, characters[ends - 1])
            return ids, lengths_to_offsets(counts)[offsets]
        keep_mask = mark_group_starts(pieces, np.searchsorted(bounds, ends)) | (
            pieces != self.lexicon.unknown
        )
        return pieces[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _shortest_path(
        self, characters: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        paths = ShortestPaths(len(characters) + 1, self.grammar, self.lexicon.unknown)
        for start, end in pairwise(
            [*range(0, len(characters), STRIP_CHARACTERS), len(characters)]
        ):
            sources = np.arange(max(0, start - self.lexicon.longest_piece), end)
            paths.extend(
                self.lexicon.compose(characters, word_ends, sources), start, end
            )
        return paths.best()
