"""Bin completion: a branch-and-bound search that fills one bin at a time.

Each node takes the largest remaining item and tries the undominated completions of its bin. A
branch is pruned when its wasted space rules out beating the incumbent, which is initially a
best-fit packing (Korf, "An Improved Algorithm for Optimal Bin Packing", 2003). The search is
bounded by steps rather than time, so a retried task finds the same packing.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

Bin = tuple[int, ...]

STEPS_PER_ITEM = 40

# Completions that waste at most this fraction of the capacity are treated as equally good, and the
# one with the fewest items is tried first. The search restarts for each tolerance.
_TOLERANCES = (0.001, 0.0, 0.004)


def pack(
    sizes: Sequence[int], capacity: int, steps_per_item: int = STEPS_PER_ITEM
) -> list[Bin]:
    """Pack items into bins. The result is never worse than best fit, and is optimal given enough steps."""
    best = best_fit(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    for tolerance in _TOLERANCES:
        if len(best) > min_bins:
            search = _BinCompletionSearch(
                sizes,
                capacity,
                round(tolerance * capacity),
                steps_per_item * max(len(sizes), 100),
            )
            best = search.improve(best, min_bins)
    return best


def best_fit(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing: put each item, largest first, into the fullest bin that can hold it."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if free_space_mask >> size:
            free_space = size + _lowest_bit(free_space_mask >> size)
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << free_space - size
    return list(map(tuple, bins))


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus the unfillable space next to large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            carry += small_sizes.pop()
        waste = waste + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """State of one depth-first search. ``_present`` is a bitmask of the sizes that still have unpacked items."""

    def __init__(
        self, sizes: Sequence[int], capacity: int, tolerance: int, max_steps: int
    ):
        self._capacity = capacity
        self._tolerance = tolerance
        self._steps = max_steps
        self._total = sum(sizes)
        self._stock = Counter(sizes)
        self._present = sum(1 << size for size in self._stock)
        self._spare = 0

    def improve(self, best: list[Bin], min_bins: int) -> list[Bin]:
        """Return the best packing found, starting from the incumbent ``best``."""
        self._spare = (len(best) - 1) * self._capacity - self._total
        branches = [self._bins(0)]
        path = []
        next_best_fit_depth = len(best) // 2
        while branches and self._steps > 0 and len(best) > min_bins:
            del path[len(branches) - 1 :]
            completed_bin, total_waste = next(branches[-1], (None, 0))
            if completed_bin is None:
                branches.pop()
                continue
            path.append(completed_bin)
            # Complete the partial packing with best fit each time the search covers half of the remaining depth.
            if len(path) >= next_best_fit_depth or not self._present:
                best = min(
                    best,
                    path + best_fit(list(self._stock.elements()), self._capacity),
                    key=len,
                )
                self._spare = (len(best) - 1) * self._capacity - self._total
                next_best_fit_depth = (len(path) + len(best)) // 2 + 1
            if self._present:
                branches.append(self._bins(total_waste))
        return best

    def _bins(self, total_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield each undominated bin containing the largest item, with the cumulative waste.

        The bin's items stay removed from ``_stock`` while the generator is suspended.
        """
        largest = self._present.bit_length() - 1
        self._change(largest, -1)
        free_space = self._capacity - largest
        min_waste = 0
        max_waste = self._tolerance
        while min_waste <= (limit := min(free_space, self._spare - total_waste)):
            for completion in self._fillings(
                free_space - min(max_waste, limit), free_space - min_waste
            ):
                waste = free_space - sum(completion)
                if total_waste + waste <= self._spare and not self._is_dominated(
                    completion, waste
                ):
                    yield (largest, *completion), total_waste + waste
            min_waste = max_waste + 1
            max_waste = 2 * max_waste + 2
        self._change(largest, 1)

    def _fillings(self, low: int, high: int) -> Iterator[Bin]:
        """Iterate over subsets of the unpacked items whose sum is in ``[low, high]``, fewest items first."""
        max_size = self._largest_up_to(high)
        if not max_size:
            return iter([()] if low <= 0 else [])
        counts = range(-(-low // max_size), high // _lowest_bit(self._present) + 1)
        return chain.from_iterable(
            self._sets(n_items, low, high, max_size) for n_items in counts
        )

    def _sets(self, n_items: int, low: int, high: int, max_size: int) -> Iterator[Bin]:
        if n_items == 0 or not self._present:
            if n_items == 0 and low <= 0:
                yield ()
            return
        size = self._largest_up_to(
            min(max_size, high - (n_items - 1) * _lowest_bit(self._present))
        )
        while size and size * n_items >= low and self._steps > 0:
            for copies in range(min(self._stock[size], n_items, high // size), 0, -1):
                self._steps -= 1
                self._change(size, -copies)
                for rest in self._sets(
                    n_items - copies,
                    low - size * copies,
                    high - size * copies,
                    size - 1,
                ):
                    yield (size,) * copies + rest
                self._change(size, copies)
            size = self._largest_up_to(size - 1)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an unpacked item could be added, or replace a smaller item or several no larger in total."""
        subset_sums, multi_item_sums = 0, 0
        for size in completion:
            multi_item_sums |= subset_sums << size
            subset_sums |= multi_item_sums | 1 << size
        replacements = (subset_sums | 1) << 1 if waste else 0
        span = 1
        while (step := min(span, waste - span)) > 0:
            replacements = replacements | replacements << step
            span = span + step
        return bool((replacements | multi_item_sums) & self._present)

    def _largest_up_to(self, limit: int) -> int:
        return max((self._present & (2 << max(limit, 0)) - 1).bit_length() - 1, 0)

    def _change(self, size: int, delta: int) -> None:
        old_count = self._stock[size]
        self._stock[size] = old_count + delta
        if not old_count or not old_count + delta:
            self._present ^= 1 << size


def _lowest_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1
