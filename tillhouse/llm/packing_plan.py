"""Plan sequence packing from a histogram of piece lengths.

Each step either exhausts a length or splits one group of identical sequences, so running time and plan size depend
on the sequence capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class SequenceLayout(NamedTuple):
    """A group of identical ``sequences``, each holding ``(length, piece_count)`` runs with ``gap`` tokens unused."""

    gap: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Pack exact fits first, starting with the longest piece, then pack the remainder with best-fit decreasing."""
    pool = _PiecePool(length_counts, capacity)
    layouts, residual_counts = [], {}
    for length in sorted(length_counts, reverse=True):
        while pool.counts[length]:
            complement = pool.complement(length, capacity - length)
            if complement is None:
                residual_counts[length] = pool.take_all(Counter([length]))
            else:
                runs = Counter([length, *complement])
                layouts.append(
                    SequenceLayout(0, tuple(runs.items()), pool.take_all(runs))
                )
    return layouts + best_fit_decreasing(residual_counts, capacity)


class _PiecePool:
    """Unassigned pieces, with subset-sum tables for combinations of one, two and three lengths.

    ``_ways[k][s]`` counts the ordered choices of ``k`` available lengths that sum to ``s``. The tables are indexed
    by sum, so a direct lookup shows whether a gap has a complement and which lengths can be part of it.
    """

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(length_counts)] = list(length_counts.values())
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for num_pieces in (1, 2, 3):
            self._ways[num_pieces] = np.convolve(
                self._ways[num_pieces - 1], self.counts > 0
            )[: capacity + 1]

    def complement(self, length: int, gap: int) -> list[int] | None:
        """Return the fewest piece lengths (at most three) that fill the ``gap`` left by ``length``, or None."""
        for num_pieces in np.flatnonzero(self._ways[:, gap]):
            if selected := self._complete([length], gap, num_pieces):
                return selected[1:]
        return None

    def _complete(
        self, selected: list[int], gap: int, num_pieces: int
    ) -> list[int] | None:
        if not num_pieces:
            return selected
        # Maximise the shortest of the pieces still to be selected, saving short pieces to fill later gaps.
        candidates = np.arange(gap // num_pieces, 0, -1)
        for length in candidates[
            (self.counts[candidates] > 0)
            & (self._ways[num_pieces - 1, gap - candidates] > 0)
        ].tolist():
            if self.counts[length] > selected.count(length):
                if combination := self._complete(
                    [*selected, length], gap - length, num_pieces - 1
                ):
                    return combination
        return None

    def take_all(self, runs: Counter) -> int:
        """Remove as many copies of this combination as the pool allows and return the number removed."""
        num_copies = min(
            int(self.counts[length]) // num_pieces
            for length, num_pieces in runs.items()
        )
        for length, num_pieces in runs.items():
            self.counts[length] -= num_copies * num_pieces
            if not self.counts[length]:
                self._unlist(length)
        return num_copies

    def _unlist(self, length: int) -> None:
        for num_pieces, multiplicity, arrangements in (
            (1, 1, 1),
            (2, 1, 2),
            (2, 2, 1),
            (3, 1, 3),
            (3, 2, 3),
            (3, 3, 1),
        ):
            affected_ways = self._ways[num_pieces, multiplicity * length :]
            affected_ways -= (
                arrangements
                * self._ways[num_pieces - multiplicity, : len(affected_ways)]
            )


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Assign each piece, longest first, to the sequence where it leaves the least unused capacity."""
    layouts = [SequenceLayout(capacity, (), sum(length_counts.values()))]
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            best_fit = layouts.pop(bisect_left(layouts, (length,)))
            num_pieces = min(best_fit.gap // length, remaining)
            num_sequences = min(best_fit.sequences, remaining // num_pieces)
            insort(
                layouts,
                SequenceLayout(
                    best_fit.gap - num_pieces * length,
                    (*best_fit.runs, (length, num_pieces)),
                    num_sequences,
                ),
            )
            if num_sequences < best_fit.sequences:
                insort(
                    layouts,
                    best_fit._replace(sequences=best_fit.sequences - num_sequences),
                )
            remaining -= num_sequences * num_pieces
    return [layout for layout in layouts if layout.runs]
