"""Bin packing of one shard's item lengths using the bin completion algorithm.

Implements the branch-and-bound search from Korf, "A New Algorithm for Optimal Bin Packing" (2002).
Items of equal length are interchangeable, so the input is a ``counts`` array indexed by length,
whose last index is the bin capacity. A bin is a tuple of lengths.
"""

from collections.abc import Iterator

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(counts: np.ndarray) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    capacity = len(counts) - 1
    bins: list[list[int]] = []
    bins_by_free_space: list[list[list[int]]] = [[] for _ in counts]
    free_space_mask = 0
    for length in np.repeat(np.arange(len(counts)), counts)[::-1].tolist():
        if free_space_mask >> length:
            free_space = length + _lowest_bit(free_space_mask >> length)
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << free_space - length
    return list(map(tuple, bins))


def waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the unused capacity of any packing.

    Items over half the capacity need separate bins, and each remaining gap fits only items no
    longer than the gap. For any size threshold, the waste is therefore at least the total size of
    the gaps up to that threshold minus the total length of the items up to it.
    """
    half = len(counts) // 2
    return int(
        np.cumsum(np.arange(half) * (counts[: -half - 1 : -1] - counts[:half])).max()
    )


def solve_bin_packing(counts: np.ndarray, max_steps: int) -> list[Bin]:
    """Pack all items. The result is optimal unless the ``max_steps`` budget is exhausted.

    Best-fit decreasing provides the initial incumbent. Each search level completes the bin of the
    longest remaining item, and is pruned once the accumulated waste plus the lower bound on the
    remaining waste cannot beat the incumbent. If the budget is exhausted, best-fit decreasing
    completes the current branch, so every item is always packed.
    """
    capacity = len(counts) - 1
    total_length = int(np.arange(len(counts)) @ counts)
    incumbent = best_fit_decreasing(counts)
    min_waste = waste_lower_bound(counts)

    def get_waste_budget() -> int:
        return (len(incumbent) - 1) * capacity - total_length

    remaining = _RemainingItems(counts, max_steps)
    branch: list[Bin] = []
    stack = [remaining.fillings(get_waste_budget())]
    waste = 0
    while stack and remaining.steps > 0 and min_waste <= get_waste_budget():
        if len(branch) == len(stack):
            waste -= capacity - sum(branch[-1])
            remaining.change(branch.pop(), +1)
        completion = next(stack[-1], None)
        if (
            completion is None
            or waste + capacity - sum(completion) > get_waste_budget()
        ):
            stack.pop()
            continue
        branch.append(completion)
        remaining.change(completion, -1)
        waste += capacity - sum(completion)
        if not remaining.lengths:
            incumbent = list(branch)
        elif waste + remaining.waste_to_come() <= get_waste_budget():
            stack.append(remaining.fillings(get_waste_budget() - waste))
    if branch:
        incumbent = min(
            incumbent, branch + best_fit_decreasing(remaining.counts), key=len
        )
    return incumbent


class _RemainingItems:
    """Multiset of unpacked items. Bit n of ``lengths`` is set if an item of length n remains."""

    def __init__(self, counts: np.ndarray, steps: int):
        self.counts = counts.copy()
        self.capacity = len(counts) - 1
        self.lengths = sum(1 << length for length in np.flatnonzero(counts).tolist())
        self.steps = steps

    def change(self, items: Bin, delta: int) -> None:
        for length in items:
            old_count = self.counts[length]
            self.counts[length] = old_count + delta
            if not (old_count and old_count + delta):
                self.lengths ^= 1 << length

    def waste_to_come(self) -> int:
        return (
            waste_lower_bound(self.counts)
            if self.lengths >> self.capacity // 2 + 1
            else 0
        )

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the longest item, ordered by waste, then item count.

        The remaining items must be restored to the same state before the generator is resumed.
        """
        longest = self.lengths.bit_length() - 1
        free_space = self.capacity - longest
        shortest = _lowest_bit(self.lengths)
        for waste in range(min(free_space, max_waste) + 1):
            target = free_space - waste
            for n_items in range(min(target, 1), target // shortest + 1):
                if self.steps <= 0:
                    return
                for rest in self._sums(target, n_items, longest, longest):
                    if not self._dominated(longest, rest, waste):
                        yield (longest, *rest)

    def _sums(
        self, target: int, n_items: int, max_length: int, reserved: int
    ) -> Iterator[Bin]:
        """Yield all combinations of ``n_items`` lengths that sum to ``target``.

        Balanced combinations come first, to save short items for later gaps. One item of length
        ``reserved`` is already in use.
        """
        self.steps -= 1
        if not n_items:
            yield from [()] if not target else []
            return
        lower = max(-(-target // n_items), 1)
        upper = min(max_length, target - (n_items - 1) * _lowest_bit(self.lengths))
        candidate_mask = (
            (self.lengths & (2 << upper) - 1) >> lower if lower <= upper else 0
        )
        while candidate_mask and self.steps > 0:
            length = lower + _lowest_bit(candidate_mask)
            candidate_mask &= candidate_mask - 1
            n_available = int(self.counts[length]) - (length == reserved)
            for count in range(min(n_available, n_items, target // length), 0, -1):
                for rest in self._sums(
                    target - count * length, n_items - count, length - 1, reserved
                ):
                    yield (length,) * count + rest

    def _dominated(self, longest: int, rest: Bin, waste: int) -> bool:
        """Return whether an unpacked item could replace a possibly empty subset of ``rest``.

        The item must fit in the bin and be at least as long as the subset's total length.
        """
        single_sums = multi_sums = 0
        for length in rest:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        replacement_mask = (single_sums | multi_sums | 1) << 1 if waste else 0
        span = 1
        while span < waste:
            shift = min(span, waste - span)
            replacement_mask = replacement_mask | replacement_mask << shift
            span = span + shift
        self.change((longest, *rest), -1)
        unpacked_mask = self.lengths
        self.change((longest, *rest), +1)
        return bool((replacement_mask | multi_sums) & unpacked_mask)


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
