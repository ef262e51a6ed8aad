"""Plan sequence packing from a histogram of piece lengths.

Runtime depends on the sequence capacity rather than the number of pieces, because each pattern is
repeated as many times as the remaining counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Each heuristic is (max pieces used to fill a gap, tie-breaking strategy). None is best for every
# corpus and planning is cheap, so all are tried and the plan with the fewest sequences is used.
PACKING_HEURISTICS = (
    (3, "plentiful"),
    (3, "even"),
    (3, "long"),
    (2, "long"),
    (1, "long"),
)


class PackingPattern(NamedTuple):
    """An ordered combination of piece lengths, shared by `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use every piece exactly once.

    Each sequence starts with the longest remaining piece, and a subset-sum lookup finds up to three pieces
    that fill the gap exactly. Pieces with no exact fit fall back to best fit. Pieces longer than half the
    capacity can only be combined with shorter ones, so they are packed first, while those are still available.
    """
    plans = (
        _build_plan(_PieceInventory(counts, capacity, *heuristic), capacity)
        for heuristic in PACKING_HEURISTICS
    )
    return min(plans, key=lambda patterns: sum(pattern.repeats for pattern in patterns))


def best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack with best-fit decreasing: place each piece, longest first, in the smallest gap that fits it."""
    bins_by_gap: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(bins_by_gap, (length,))
            gap, lengths, repeats = (
                bins_by_gap.pop(index)
                if index < len(bins_by_gap)
                else (capacity, (), remaining)
            )
            pieces_per_bin = min(gap // length, remaining)
            bins_used = min(repeats, remaining // pieces_per_bin)
            insort(
                bins_by_gap,
                (
                    gap - pieces_per_bin * length,
                    lengths + (length,) * pieces_per_bin,
                    bins_used,
                ),
            )
            if lengths and bins_used < repeats:
                insort(bins_by_gap, (gap, lengths, repeats - bins_used))
            remaining -= pieces_per_bin * bins_used
    return [PackingPattern(lengths, repeats) for _, lengths, repeats in bins_by_gap]


class _PieceInventory:
    """Counts of unpacked pieces, with a subset-sum index over singles, pairs and triples.

    `ways[k, total]` is the number of ways to choose k available pieces whose lengths sum to `total`.
    Sums are small integers, so they index the array directly.
    """

    def __init__(
        self, counts: Mapping[int, int], capacity: int, max_pieces: int, preference: str
    ):
        self.most_pieces = max_pieces
        self.preference = preference
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((max_pieces + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Adjust the count for `length` by `delta`, indexing only as many pieces as one combination can use."""
        before = min(self.counts[length], self.most_pieces)
        self.counts[length] += delta
        after = min(self.counts[length], self.most_pieces)
        for _ in range(before, after):
            self.ways[1:, length:] += self.ways[:-1, :-length].copy()
        for _ in range(after, before):
            for size in range(1, self.most_pieces + 1):
                self.ways[size, length:] -= self.ways[size - 1, :-length]

    def consume(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Remove a combination as many times as the counts allow and return the resulting pattern."""
        required = Counter(lengths)
        repeats = min(
            int(self.counts[length]) // count for length, count in required.items()
        )
        for length, count in required.items():
            self.change(length, -count * repeats)
        return PackingPattern(lengths, repeats)

    def greatest_sum(self, limit: int) -> int:
        """Return the largest total length, up to `limit`, of any indexed combination."""
        return int(np.flatnonzero(self.ways[:, : limit + 1].any(axis=0))[-1])

    def longest(self, limit: int) -> int:
        """Return the longest available length up to `limit`, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the lengths of the fewest available pieces that fill `gap` exactly, or None."""
        sizes = np.flatnonzero(self.ways[:, gap])
        return self._combination(int(sizes[0]), gap) if len(sizes) else None

    def _combination(self, size: int, total: int) -> tuple[int, ...] | None:
        if not self.ways[size, total]:
            return None
        if size <= 1:
            return (total,) * size
        candidates = np.flatnonzero(
            (self.counts[: total + 1] > 0) & (self.ways[size - 1, total::-1] > 0)
        )
        sort_keys = {
            "plentiful": -self.counts[candidates],
            "even": np.abs(candidates * size - total),
            "long": -candidates,
        }
        for length in candidates[
            np.argsort(sort_keys[self.preference], kind="stable")
        ].tolist():
            self.change(length, -1)
            rest = self._combination(size - 1, total - length)
            self.change(length, 1)
            if rest is not None:
                return (length, *rest)
        return None


def _build_plan(inventory: _PieceInventory, capacity: int) -> list[PackingPattern]:
    patterns, long_residual = _pack_exact_fits(
        inventory, capacity, longer_than=capacity // 2
    )
    for first_length, count in sorted(long_residual.items()):
        inventory.change(first_length, count)
        while inventory.counts[first_length]:
            patterns.append(
                inventory.consume(
                    (
                        first_length,
                        *inventory.complement(
                            inventory.greatest_sum(capacity - first_length)
                        ),
                    )
                )
            )
    short_patterns, short_residual = _pack_exact_fits(
        inventory, capacity, longer_than=0
    )
    return patterns + short_patterns + best_fit(short_residual, capacity)


def _pack_exact_fits(
    inventory: _PieceInventory, capacity: int, longer_than: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return exact-fit patterns starting with pieces above `longer_than`, and counts of those with no exact fit."""
    patterns, residual = [], {}
    while (first_length := inventory.longest(capacity)) > longer_than:
        if lengths := _find_exact_fit(inventory, first_length, capacity):
            patterns.append(inventory.consume(lengths))
        else:
            residual[first_length] = inventory.consume((first_length,)).repeats
    return patterns, residual


def _find_exact_fit(
    inventory: _PieceInventory, first_length: int, capacity: int
) -> tuple[int, ...]:
    """Return lengths that start with `first_length` and sum to `capacity`, or an empty tuple if none are found.

    A gap too large for three pieces is first reduced greedily, longest piece first. The inventory is left unchanged.
    """
    selected = []
    gap = capacity
    complement = None
    length = first_length
    while length and complement is None:
        inventory.change(length, -1)
        selected.append(length)
        gap -= length
        complement = inventory.complement(gap)
        length = inventory.longest(gap)
    for length, count in Counter(selected).items():
        inventory.change(length, count)
    return () if complement is None else (*selected, *complement)
