"""Build a bin-packing plan from a histogram of piece lengths.

Running time and plan size depend on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_FILL_PIECES = 3
_BACKTRACK_STEPS = 8


class PackingPattern(NamedTuple):
    """An ordered layout of piece lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    sequences: int


class SubsetSumIndex:
    """Index of the subset sums of up to three available pieces.

    ``ways[k, total]`` is the number of distinct combinations of ``k`` available lengths that sum to ``total``. The
    table is indexed directly by sum, so checking whether a gap can be filled exactly takes one lookup.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((_MAX_FILL_PIECES + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Add or remove pieces of the given length."""
        before, after = (
            min(count, _MAX_FILL_PIECES)
            for count in (self.counts[length], self.counts[length] + delta)
        )
        self.counts[length] += delta
        if before != after:
            for num_pieces in range(1, _MAX_FILL_PIECES + 1):
                self._count_uses(num_pieces, length, before, -1)
            for num_pieces in range(_MAX_FILL_PIECES, 0, -1):
                self._count_uses(num_pieces, length, after, 1)

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the lengths of the fewest available pieces (at most three) that sum to ``gap``, or ``None``."""
        return next(
            (
                self._choose(k, gap)
                for k in range(_MAX_FILL_PIECES + 1)
                if self.ways[k, gap]
            ),
            None,
        )

    def _choose(self, num_pieces: int, total: int) -> tuple[int, ...] | None:
        """Pick the combination with the largest minimum length. Short pieces fit anywhere, so save them for last."""
        if not self.ways[num_pieces, total]:
            return None
        if num_pieces <= 1:
            return (total,) * num_pieces
        lengths = np.arange(total // num_pieces, 0, -1)
        for shortest in lengths[
            (self.counts[lengths] > 0)
            & (self.ways[num_pieces - 1, total - lengths] > 0)
        ].tolist():
            self.change(shortest, -1)
            rest = self._choose(num_pieces - 1, total - shortest)
            self.change(shortest, 1)
            if rest:
                return (*rest, shortest)
        return None

    def _count_uses(
        self, num_pieces: int, length: int, max_uses: int, sign: int
    ) -> None:
        for uses in range(1, min(max_uses, num_pieces) + 1):
            self.ways[num_pieces, uses * length :] += (
                sign * self.ways[num_pieces - uses, : -uses * length]
            )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece once, packing exact fits first and the remainder by best fit.

    Later exact fits can consume pieces needed to fill gaps in the remainder. They are undone if that saves sequences.
    """
    exact_fits = pack_exact_fit(counts, capacity)

    def complete_plan(fixed_patterns: list[PackingPattern]) -> list[PackingPattern]:
        remaining = Counter(counts)
        for lengths, num_sequences in fixed_patterns:
            for length in lengths:
                remaining[length] -= num_sequences
        return fixed_patterns + pack_best_fit(remaining, capacity)

    plans = (
        complete_plan(exact_fits[: len(exact_fits) * step // _BACKTRACK_STEPS])
        for step in range(_BACKTRACK_STEPS, -1, -1)
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def pack_exact_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Start a sequence with each piece, longest first, if available pieces can fill the remaining space exactly."""
    available = SubsetSumIndex(counts, capacity)
    patterns = []
    for length in sorted(counts, reverse=True):
        while available.counts[length]:
            available.change(length, -1)
            complement = available.complement(capacity - length)
            available.change(length, 1)
            if complement is None:
                break
            needed = Counter((length, *complement))
            num_sequences = int(
                min(
                    available.counts[piece_length] // uses
                    for piece_length, uses in needed.items()
                )
            )
            for piece_length, uses in needed.items():
                available.change(piece_length, -uses * num_sequences)
            patterns.append(PackingPattern((length, *complement), num_sequences))
    return patterns


def pack_best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing. Identical sequences are filled as a batch."""
    bins: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bins, (length,))
            gap, lengths, num_sequences = (
                bins.pop(best_index)
                if best_index < len(bins)
                else (capacity, (), remaining)
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    gap - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if lengths and num_filled < num_sequences:
                insort(bins, (gap, lengths, num_sequences - num_filled))
            remaining -= per_sequence * num_filled
    return [
        PackingPattern(lengths, num_sequences) for _, lengths, num_sequences in bins
    ]
