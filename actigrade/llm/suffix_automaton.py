"""Online detection of tandem repeats (squares), using a suffix automaton whose suffix links form a link-cut tree.

Each state is labelled (`colour`) with the end position of the last occurrence of its strings. Appending a word relabels
the path from the new state to the root. A link-cut access does this one same-label segment at a time, with amortised
O(log n) segments per word. If a segment has label `prev_end` and its deepest state has `length` words, then the last
`length` words previously ended at `prev_end`. If that is at most `length` words back, the two occurrences overlap or
are adjacent, so they form a tandem repeat.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

NOTHING, ROOT = 0, 1


class LastOccurrences:
    """A link-cut tree. Each same-label path is a splay tree, ordered by depth, whose root stores the label."""

    def __init__(self):
        self.shallower, self.deeper, self.up, self.colour = (
            [NOTHING, NOTHING] for _ in range(4)
        )

    def add_state(self) -> int:
        """Allocate and return a state that is not yet linked into the tree."""
        self.shallower.append(NOTHING)
        self.deeper.append(NOTHING)
        self.colour.append(NOTHING)
        self.up.append(NOTHING)
        return len(self.up) - 1

    def insert_above(self, state: int) -> int:
        """Insert and return a new state between `state` and its parent, with the same path and label as `state`."""
        self._splay(state)
        inserted = self.add_state()
        ancestors = self.shallower[state]
        self.shallower[state], self.up[inserted] = inserted, state
        self.shallower[inserted], self.up[ancestors] = ancestors, inserted
        return inserted

    def attach(self, leaf: int, parent: int, label: int) -> list[tuple[int, int]]:
        """Link a new leaf and relabel its path to the root. Returns each old segment's deepest state and label."""
        segments, child, self.up[leaf] = [], leaf, parent
        while state := self.up[child]:
            self._splay(state)
            segments.append((state, self.colour[state]))
            self.colour[self.deeper[state]] = self.colour[state]
            self.deeper[state], child = child, state
        self.colour[child] = label
        return segments

    def _splay(self, state: int) -> None:
        left = self.shallower
        right = self.deeper
        parents = self.up
        old_root = state
        while state in (left[parent := parents[state]], right[parent]):
            old_root, grandparent = parent, parents[parent]
            if parent in (left[grandparent], right[grandparent]):
                old_root = grandparent
                is_zig_zig = (left[grandparent] == parent) == (left[parent] == state)
                self._rotate(parent if is_zig_zig else state)
            self._rotate(state)
        self.colour[state] = self.colour[old_root]

    def _rotate(self, state: int) -> None:
        left = self.shallower
        right = self.deeper
        parents = self.up
        parent = parents[state]
        grandparent = parents[parents[state]]
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        inner_child = opposite_side[state]
        same_side[parent], opposite_side[state] = inner_child, parent
        parents[inner_child], parents[parent], parents[state] = (
            parent,
            state,
            grandparent,
        )


def find_periodic_suffixes(words: Iterable[Hashable]) -> Iterator[tuple[int, int, int]]:
    """Yield `start, end, period` for every left-maximal repetition at least twice as long as its smallest period.

    Results are ordered by `end`. Each repetition is first reported at exactly two periods, then again for each
    further word that continues the period.
    """
    lengths = [0, 0]
    suffix_links = [NOTHING, NOTHING]
    transitions = [{}, {}]
    occurrences, last = LastOccurrences(), ROOT
    for end, word in enumerate(words, 1):
        state = last
        last = occurrences.add_state()
        parent = ROOT
        lengths.append(end)
        suffix_links.append(NOTHING)
        transitions.append({})
        while state and word not in transitions[state]:
            transitions[state][word] = last
            state = suffix_links[state]
        if state:
            parent = target = transitions[state][word]
            if lengths[target] > lengths[state] + 1:
                parent = occurrences.insert_above(target)
                lengths.append(lengths[state] + 1)
                suffix_links.append(suffix_links[target])
                transitions.append(transitions[target].copy())
                suffix_links[target] = parent
                while state and transitions[state][word] == target:
                    transitions[state][word] = parent
                    state = suffix_links[state]
        suffix_links[last] = parent
        for state, prev_end in occurrences.attach(last, parent, end):
            if end - prev_end <= lengths[state]:
                yield prev_end - lengths[state], end, end - prev_end
