"""Compute a bin packing plan for sequences from a histogram of piece lengths.

Running time and plan size scale with the sequence capacity, not with the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_PIECES = 3


class Layout(NamedTuple):
    """A packing pattern with ``pieces[length]`` pieces of each length, used ``sequences`` times."""

    pieces: Counter[int]
    sequences: int


def plan_layouts(histogram: dict[int, int], capacity: int) -> list[Layout]:
    """Return layouts covering every piece, using exact fills first and best fit for the rest."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must be 1 to {capacity} tokens long")
    index = _SubsetSumIndex(histogram, capacity)
    layouts, remaining_counts = [], {}
    while longest := index.longest_up_to(capacity):
        if piece_counts := _find_exact_fill(index, longest, capacity):
            num_sequences = int(
                min(
                    index.counts[length] // count
                    for length, count in piece_counts.items()
                )
            )
            layouts.append(Layout(piece_counts, num_sequences))
            for length, count in piece_counts.items():
                index.add(length, -count * num_sequences)
        else:
            remaining_counts[longest] = int(index.counts[longest])
            index.add(longest, -remaining_counts[longest])
    return layouts + _best_fit_decreasing(remaining_counts, capacity)


class _SubsetSumIndex:
    """Tracks the available pieces and the subset sums reachable with up to three of them.

    ``_ways[k, total]`` is the number of combinations of ``k`` available pieces with that total. It
    is a product of one polynomial per length, so a length's factor can be divided out again.
    """

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        old_copies = min(self.counts[length], _MAX_COMPLEMENT_PIECES)
        self.counts[length] += count
        if (
            new_copies := min(self.counts[length], _MAX_COMPLEMENT_PIECES)
        ) != old_copies:
            sizes = range(1, _MAX_COMPLEMENT_PIECES + 1)
            self._apply_factor(length, old_copies, sizes, -1)
            self._apply_factor(length, new_copies, sizes[::-1], 1)

    def longest_up_to(self, limit: int) -> int:
        """Return the largest available length that is at most ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def complement(self, gap: int) -> list[int] | None:
        """Return the fewest available piece lengths (at most three) that sum to ``gap``, or None."""
        sizes = np.flatnonzero(self._ways[:, gap])
        return self._combination(int(sizes[0]), gap) if len(sizes) else None

    def _combination(
        self, size: int, total: int, selected: tuple[int, ...] = ()
    ) -> list[int] | None:
        """Find a combination, preferring similar lengths to save short pieces for small gaps."""
        if size == 0:
            return list(selected)
        lengths = np.arange(total // size, 0, -1)
        is_candidate = (self.counts[lengths] > 0) & (
            self._ways[size - 1, total - lengths] > 0
        )
        for length in lengths[is_candidate].tolist():
            if self.counts[length] > selected.count(length):
                if combination := self._combination(
                    size - 1, total - length, (*selected, length)
                ):
                    return combination
        return None

    def _apply_factor(
        self, length: int, max_copies: int, sizes: range, sign: int
    ) -> None:
        for size in sizes:
            for copies in range(1, min(max_copies, size) + 1):
                shift = copies * length
                self._ways[size, shift:] += sign * self._ways[size - copies, :-shift]


def _find_exact_fill(
    index: _SubsetSumIndex, first_length: int, capacity: int
) -> Counter[int] | None:
    """Return piece counts that fill one sequence exactly, or None if no fill is found.

    Starts with ``first_length`` and greedily adds the longest piece that fits until the remaining
    gap has a complement.
    """
    selected = []
    complement = None
    length = first_length
    while length and complement is None:
        selected.append(length)
        index.add(length, -1)
        capacity -= length
        complement = index.complement(capacity)
        length = index.longest_up_to(capacity)
    for length, count in Counter(selected).items():
        index.add(length, count)
    return None if complement is None else Counter(selected + complement)


def _best_fit_decreasing(histogram: dict[int, int], capacity: int) -> list[Layout]:
    """Run best-fit decreasing bin packing, processing identical sequences as a group."""

    def get_free_space(group: tuple[int, Layout]) -> int:
        return group[0]

    groups = [(capacity, Layout(Counter(), sum(histogram.values())))]
    for length, num_remaining in sorted(histogram.items(), reverse=True):
        while num_remaining:
            gap, layout = groups.pop(bisect_left(groups, length, key=get_free_space))
            per_sequence = min(gap // length, num_remaining)
            num_updated = min(layout.sequences, num_remaining // per_sequence)
            num_remaining -= num_updated * per_sequence
            updated_layout = Layout(
                layout.pieces + Counter({length: per_sequence}), num_updated
            )
            insort(
                groups,
                (gap - per_sequence * length, updated_layout),
                key=get_free_space,
            )
            if num_unchanged := layout.sequences - num_updated:
                insort(
                    groups,
                    (gap, Layout(layout.pieces, num_unchanged)),
                    key=get_free_space,
                )
    return [layout for _, layout in groups if layout.pieces]
