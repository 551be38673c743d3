"""An R-tree over count vectors, and the search for pairs of sets that may be similar.

A set's count vector says how many of its tokens fall into each hash group. Two sets share at most the smaller count
in each group, so the sum of the coordinate minima bounds their overlap. That also holds for the upper corners of two
bounding boxes, whose contents are then refuted all at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

FANOUT = 16


def meets_jaccard_threshold(overlap, sizes, percent: int):
    """Whether an overlap is at least `percent` of the union of sets whose sizes add up to `sizes`.

    Works on numbers, arrays and columns alike.
    """
    return 100 * overlap >= percent * (sizes - overlap)


@dataclass(frozen=True)
class BoundingBoxes:
    """Per box: its upper corner, and of the sets within, the largest sum of counts and the smallest size."""

    corners: np.ndarray
    totals: np.ndarray
    sizes: np.ndarray

    def children_of(self, parent: int) -> BoundingBoxes:
        """Those within one box of the next level."""
        rows = slice(parent * FANOUT, (parent + 1) * FANOUT)
        return BoundingBoxes(self.corners[rows], self.totals[rows], self.sizes[rows])

    def parents(self) -> BoundingBoxes:
        """The next level."""
        starts = np.arange(0, len(self.sizes), FANOUT)
        corners = np.maximum.reduceat(self.corners, starts)
        totals = np.maximum.reduceat(self.totals, starts)
        return BoundingBoxes(corners, totals, np.minimum.reduceat(self.sizes, starts))

    def may_link(self, others: BoundingBoxes, percent: int) -> np.ndarray:
        """For each of these boxes and each of the others, False if no two of their sets can be similar."""
        minima = np.minimum(self.corners[:, None], others.corners).sum(axis=2)
        overlap = np.minimum(minima, np.minimum.outer(self.totals, others.totals))
        return meets_jaccard_threshold(
            overlap, np.add.outer(self.sizes, others.sizes), percent
        )


class CountTree:
    """A bulk-loaded R-tree over some `rows` of `counts`. Level 0 holds the points, and the last level the root."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, rows: np.ndarray):
        self.rows = _order_for_bulk_load(counts, rows)
        self.levels = [
            BoundingBoxes(
                counts[self.rows], counts[self.rows].sum(axis=1), sizes[self.rows]
            )
        ]
        while len(self.levels[-1].sizes) > 1:
            self.levels.append(self.levels[-1].parents())

    def rows_under(self, level: int, box: int) -> np.ndarray:
        """The points within a box."""
        return self.rows[box * FANOUT**level : (box + 1) * FANOUT**level]

    def candidates(
        self,
        other: CountTree,
        percent: int,
        settled: Callable[[np.ndarray, np.ndarray], bool],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Descend both trees together, and give the pairs of points that the bound can't refute, leaf by leaf.

        Two boxes are not opened if their points are `settled`. A tree paired with itself gives each pair once.
        """

        def descend(
            level: int, our_box: int, their_box: int
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            if settled(
                self.rows_under(level + 1, our_box),
                other.rows_under(level + 1, their_box),
            ):
                return
            possible = self._boxes(level, our_box).may_link(
                other._boxes(level, their_box), percent
            )
            if other is self and our_box == their_box:
                possible = np.triu(possible, int(level == 0))
            ours, theirs = (
                np.nonzero(possible) + np.array([[our_box], [their_box]]) * FANOUT
            )
            if level == 0:
                yield self.rows[ours], other.rows[theirs]
                return
            for pair in zip(ours.tolist(), theirs.tolist()):
                yield from descend(level - 1, *pair)

        return descend(max(len(self.levels), len(other.levels), 2) - 2, 0, 0)

    def _boxes(self, level: int, parent: int) -> BoundingBoxes:
        """Above its root, a lower tree repeats that root."""
        return self.levels[min(level, len(self.levels) - 1)].children_of(parent)


def _order_for_bulk_load(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The rows in leaf order: divided again and again between two far-apart seeds, always into whole subtrees."""
    if len(rows) <= FANOUT:
        return rows
    subtree, own = FANOUT, points[rows]
    while subtree * FANOUT < len(rows):
        subtree *= FANOUT
    from_first = np.abs(own - own[np.abs(own - own[0]).sum(axis=1).argmax()]).sum(
        axis=1
    )
    from_second = np.abs(own - own[from_first.argmax()]).sum(axis=1)
    rows, half = (
        rows[np.argsort(from_first - from_second)],
        -(-len(rows) // subtree) // 2 * subtree,
    )
    return np.concatenate(
        [
            _order_for_bulk_load(points, rows[:half]),
            _order_for_bulk_load(points, rows[half:]),
        ]
    )
