"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

The histogram has one count per possible length, so neither the runtime nor the plan grows with the
corpus: every step either exhausts a length or leaves too few pieces of it to repeat the step.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """Piece counts by length for one sequence, and the number of sequences packed that way."""

    pieces: Counter
    repeats: int


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts covering every piece once: exact fits first, then best fit for the rest.

    In descending order, each length is combined with up to three lengths that fill its gap exactly.
    """
    inventory = _PieceInventory(length_counts, capacity)
    layouts = []
    for length in sorted(length_counts, reverse=True):
        while pieces := inventory.exact_fill(length):
            layouts.append(inventory.take(pieces))
    return layouts + _best_fit_decreasing(inventory.counts, capacity)


class _PieceInventory:
    """Unassigned pieces, with lookup tables for sums of one, two and three lengths.

    Each table is indexed by sum and counts the ordered tuples of available lengths with that sum.
    """

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.counts = Counter(length_counts)
        self._capacity = capacity
        self._singles = np.array(
            [self.counts[n] > 0 for n in range(capacity + 1)], np.int64
        )
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def exact_fill(self, length: int) -> Counter | None:
        """Find available pieces, at least one of this length, that fill a sequence exactly."""
        max_copies = self._capacity // length
        # Repeat a short length until the remaining gap is within three pieces.
        for copies in range(
            max(max_copies - 2, 1), min(max_copies, self.counts[length]) + 1
        ):
            for complement in self._complements(self._capacity - copies * length):
                pieces = Counter({length: copies}) + Counter(complement)
                if all(
                    self.counts[piece_length] >= needed
                    for piece_length, needed in pieces.items()
                ):
                    return pieces
        return None

    def take(self, pieces: Counter) -> Layout:
        """Remove a combination from the inventory as many times as possible and return its layout."""
        repeats = min(
            self.counts[length] // needed for length, needed in pieces.items()
        )
        for length, needed in pieces.items():
            self.counts[length] -= needed * repeats
            if not self.counts[length]:
                self._forget(length)
        return Layout(pieces, repeats)

    def _complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield lengths summing to ``gap``, fewest and most balanced first to save short pieces."""
        if gap == 0:
            yield ()
        if self._singles[gap]:
            yield (gap,)
        yield from self._splits(gap, least=1)
        if self._triples[gap]:
            shortest = np.arange(gap // 3, 0, -1)
            is_feasible = self._singles[shortest] * self._pairs[gap - shortest] > 0
            for first in shortest[is_feasible].tolist():
                yield from (
                    (first, *rest) for rest in self._splits(gap - first, least=first)
                )

    def _splits(self, total: int, least: int) -> Iterator[tuple[int, int]]:
        if self._pairs[total]:
            shorter = np.arange(total // 2, least - 1, -1)
            is_feasible = self._singles[shorter] * self._singles[total - shorter] > 0
            yield from (
                (first, total - first) for first in shorter[is_feasible].tolist()
            )

    def _forget(self, length: int) -> None:
        """Subtract the tuples that use this length once, twice or three times from the tables."""
        one_hot = np.zeros_like(self._singles)
        one_hot[length] = 1

        def shift_by_length(table: np.ndarray) -> np.ndarray:
            return np.concatenate([np.zeros(length, np.int64), table[:-length]])

        self._singles -= one_hot
        self._pairs -= shift_by_length(2 * self._singles + one_hot)
        self._triples -= shift_by_length(
            3 * self._pairs + shift_by_length(3 * self._singles + one_hot)
        )


def _best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Run best-fit decreasing, filling all sequences that share a layout in a single step."""

    def free_space(layout: Layout) -> int:
        return capacity - sum(
            length * copies for length, copies in layout.pieces.items()
        )

    layouts: list[Layout] = []
    for length in sorted(length_counts, reverse=True):
        remaining = length_counts[length]
        while remaining:
            best_idx = bisect_left(layouts, length, key=free_space)
            best_fit = (
                layouts.pop(best_idx)
                if best_idx < len(layouts)
                else Layout(Counter(), remaining)
            )
            copies = min(free_space(best_fit) // length, remaining)
            num_filled = min(best_fit.repeats, remaining // copies)
            remaining -= num_filled * copies
            insort(
                layouts,
                Layout(best_fit.pieces + Counter({length: copies}), num_filled),
                key=free_space,
            )
            if best_fit.pieces and num_filled < best_fit.repeats:
                insort(
                    layouts,
                    Layout(best_fit.pieces, best_fit.repeats - num_filled),
                    key=free_space,
                )
    return layouts
