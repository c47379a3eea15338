"""Plan sequence packing from a histogram of piece lengths.

Planning cost depends on the sequence capacity rather than the corpus size: once a combination of
lengths fills a sequence, it is repeated in one step as many times as the available pieces allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_MAX_COMPLEMENT_PIECES = 3


@dataclass(frozen=True)
class PackingPattern:
    """A combination of piece `lengths` shared by `count` sequences."""

    lengths: tuple[int, ...]
    count: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Fill sequences exactly where complements exist, then pack the rest with best-fit decreasing.

    Each sequence starts with the longest piece, and its remaining capacity is looked up among the
    sums of one, two or three available pieces. If there is no match, the longest piece that fits is
    added and the lookup is repeated.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    inventory = _PieceInventory(histogram, capacity)
    patterns = []
    residuals = {}
    while first_length := inventory.longest(capacity):
        if lengths := inventory.exact_fill(first_length):
            required_counts = Counter(lengths)
            n_sequences = min(
                inventory.count(length) // n for length, n in required_counts.items()
            )
            patterns.append(PackingPattern(lengths, n_sequences))
            for length, n in required_counts.items():
                inventory.add(length, -n * n_sequences)
        else:
            residuals[first_length] = inventory.count(first_length)
            inventory.add(first_length, -residuals[first_length])
    return patterns + _best_fit_decreasing(residuals, capacity)


class _PieceInventory:
    """Available piece counts by length, with subset-sum tables for one, two and three pieces.

    `_ways[k, s]` counts the combinations of k pieces whose lengths sum to s. It is updated in
    O(capacity) whenever a length has fewer than three pieces left, so a nonzero entry always
    corresponds to pieces that are still available.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.add(length, count)

    def count(self, length: int) -> int:
        return int(self._counts[length])

    def longest(self, limit: int) -> int:
        """Return the largest available length up to `limit`, or 0 if there is none."""
        return int(np.flatnonzero(self._counts[: limit + 1]).max(initial=0))

    def add(self, length: int, delta: int) -> None:
        n_indexed = min(self.count(length), _MAX_COMPLEMENT_PIECES)
        self._counts[length] += delta
        indexed_delta = min(self.count(length), _MAX_COMPLEMENT_PIECES) - n_indexed
        sign = 1 if indexed_delta > 0 else -1
        for _ in range(abs(indexed_delta)):
            for n_pieces in range(1, _MAX_COMPLEMENT_PIECES + 1)[::-sign]:
                self._ways[n_pieces, length:] += (
                    sign * self._ways[n_pieces - 1, :-length]
                )

    def exact_fill(self, first_length: int) -> tuple[int, ...]:
        """Return lengths that fill a sequence exactly, starting with `first_length`.

        Returns an empty tuple if no exact fill is found.
        """
        selected = []
        gap = self._capacity
        length = first_length
        while length:
            selected.append(length)
            self.add(length, -1)
            gap -= length
            length = gap and (self._part_of_complement(gap) or self.longest(gap))
        for length in selected:
            self.add(length, 1)
        return () if gap else tuple(selected)

    def _part_of_complement(self, gap: int) -> int:
        """Return one length from the fewest pieces that sum to `gap`, or 0 if there is no match.

        Prefers the length closest to an even split, saving short pieces for gaps that need them.
        """
        n_pieces = next(
            (k for k in range(1, _MAX_COMPLEMENT_PIECES + 1) if self._ways[k, gap]), 0
        )
        if not n_pieces:
            return 0
        has_complement = self._ways[n_pieces - 1, gap::-1] > 0
        candidates = np.flatnonzero((self._counts[: gap + 1] > 0) & has_complement)
        for length in candidates[
            np.argsort(abs(candidates * n_pieces - gap), kind="stable")
        ].tolist():
            self.add(length, -1)
            is_feasible = self._ways[n_pieces - 1, gap - length] > 0
            self.add(length, 1)
            if is_feasible:
                return length
        return 0


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, processing identical sequences as a batch."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(pattern.lengths)

    patterns: list[PackingPattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            best_idx = bisect_left(patterns, length, key=free_space)
            best_fit = (
                patterns.pop(best_idx)
                if best_idx < len(patterns)
                else PackingPattern((), n_remaining)
            )
            n_per_sequence = min(free_space(best_fit) // length, n_remaining)
            n_sequences = min(best_fit.count, n_remaining // n_per_sequence)
            insort(
                patterns,
                PackingPattern(
                    best_fit.lengths + (length,) * n_per_sequence, n_sequences
                ),
                key=free_space,
            )
            if best_fit.lengths and n_sequences < best_fit.count:
                insort(
                    patterns,
                    PackingPattern(best_fit.lengths, best_fit.count - n_sequences),
                    key=free_space,
                )
            n_remaining -= n_per_sequence * n_sequences
    return patterns
