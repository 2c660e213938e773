"""Bin packing of a single group of items using bin completion.

The search fills one bin at a time: it takes the largest remaining item and branches over the
undominated completions of its bin, in order of increasing waste. Best fit decreasing provides the
initial solution, and a branch is pruned once it has wasted too much space to use fewer bins. See
Korf, "A new algorithm for optimal bin packing", AAAI 2002.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

STEPS_PER_ITEM = 100


def pack(
    sizes: Sequence[int], capacity: int, steps_per_item: int = STEPS_PER_ITEM
) -> list[list[int]]:
    """Pack items with sizes from 1 to ``capacity`` and return the item indices in each bin.

    The result is never worse than best fit decreasing, and is optimal if the search finishes
    within its step budget.
    """
    search = _BranchAndBoundSearch(sizes, capacity, steps=steps_per_item * len(sizes))
    indices_by_size = defaultdict(list)
    for index in reversed(range(len(sizes))):
        indices_by_size[sizes[index]].append(index)
    return [
        [indices_by_size[size].pop() for size in item_sizes]
        for item_sizes in search.run()
    ]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each size, largest first, to the bin where it leaves the least free space."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    Items larger than half the capacity each need their own bin. Free space in those bins counts
    as waste if the items small enough to fit could not fill it, even when split fractionally.
    """
    sizes = sorted(sizes)
    n_small = bisect_right(sizes, capacity // 2)
    waste = carry = n_consumed = 0
    for large_size in reversed(sizes[n_small:]):
        free_space = capacity - large_size
        n_fitting = bisect_right(sizes, free_space, n_consumed, n_small)
        carry += sum(sizes[n_consumed:n_fitting])
        waste += max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
        n_consumed = n_fitting
    return -(-(sum(sizes) + waste) // capacity)


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Equal-sized items are interchangeable and tracked by count."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int) -> None:
        self._capacity = capacity
        self._total = sum(sizes)
        self._steps = steps
        self._counts = Counter(sizes)
        self._left = sorted(self._counts)
        self._best = best_fit_decreasing(sizes, capacity)
        self._floor = lower_bound(sizes, capacity)

    def run(self) -> list[list[int]]:
        """Return the item sizes in each bin of the best packing found."""
        bins: list[list[int]] = []
        branches = [self._completions(wasted=0)]
        max_depth = 0
        while branches and len(self._best) > self._floor:
            if self._steps > 0 and self._left and (branch := next(branches[-1], None)):
                completion, wasted = branch
                bins.append(completion)
                self._take(completion)
                branches.append(self._completions(wasted))
                continue
            if len(bins) > max_depth or not self._left:
                max_depth = len(bins)
                self._best = min(self._best, bins + self._best_fit_of_rest(), key=len)
            branches.pop()
            if bins:
                self._put_back(bins.pop())
        return self._best

    def _completions(self, wasted: int) -> Iterator[tuple[list[int], int]]:
        """Yield undominated completions of the largest item's bin, with the cumulative waste."""
        largest = self._left[-1]
        free_space, waste = self._capacity - largest, 0
        while self._steps > 0 and waste <= min(
            free_space, self._allowed_waste() - wasted
        ):
            for completion in self._fillings(largest, free_space - waste):
                if not self._is_dominated(completion, waste):
                    yield completion, wasted + waste
            waste += 1

    def _fillings(self, largest: int, target: int) -> Iterator[list[int]]:
        """Yield ``largest`` with each subset of other items summing to ``target``, larger first."""
        chosen = [largest]
        used = Counter([largest])
        max_size = min(largest, target)
        while self._steps > 0:
            self._steps -= 1
            if target == 0:
                yield list(chosen)
            index = bisect_right(self._left, min(max_size, target)) - 1
            if index < 0:
                if len(chosen) == 1:
                    return
                size = chosen.pop()
                used[size] -= 1
                target, max_size = target + size, size - 1
            elif used[size := self._left[index]] < self._counts[size]:
                chosen.append(size)
                used[size] += 1
                target, max_size = target - size, size
            else:
                max_size = size - 1

    def _is_dominated(self, completion: list[int], waste: int) -> bool:
        """Return whether an unused item fits, or can replace items totalling at most its size."""
        size_bits = sum_bits = 0
        for size in completion[1:]:
            sum_bits |= (size_bits | sum_bits) << size
            size_bits |= 1 << size
        used = Counter(completion)
        # A replacement must be strictly larger than a single item, but may equal a sum of several.
        for totals, min_gain in ((size_bits | 1, 1), (sum_bits, 0)):
            while totals and min_gain <= waste:
                total = totals.bit_length() - 1
                totals ^= 1 << total
                start = bisect_left(self._left, total + min_gain)
                candidates = self._left[start : bisect_right(self._left, total + waste)]
                if any(used[size] < self._counts[size] for size in candidates):
                    return True
        return False

    def _allowed_waste(self) -> int:
        return (len(self._best) - 1) * self._capacity - self._total

    def _best_fit_of_rest(self) -> list[list[int]]:
        return best_fit_decreasing(self._counts.elements(), self._capacity)

    def _take(self, completion: list[int]) -> None:
        for size in completion:
            self._counts[size] -= 1
            if not self._counts[size]:
                del self._left[bisect_left(self._left, size)]

    def _put_back(self, completion: list[int]) -> None:
        for size in completion:
            if not self._counts[size]:
                insort(self._left, size)
            self._counts[size] += 1
