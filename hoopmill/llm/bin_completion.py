"""Bin packing by bin completion, a branch-and-bound search that fills one bin at a time.

Implements Korf's method ("A New Algorithm for Optimal Bin Packing", AAAI 2002). It operates on item
counts per size, so equal-sized items neither create symmetric branches nor add to the search cost.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# The item sizes in one bin, in descending order.
BinPattern = tuple[int, ...]

# A pattern that fits many times is applied in bulk, leaving this many bins' worth to the search.
_RESERVE = 8


class Packing(NamedTuple):
    """The number of bins per pattern, and a lower bound on the bin count of any packing."""

    fillings: Counter[BinPattern]
    lower_bound: int


def solve_bin_packing(
    counts: Mapping[int, int], capacity: int, max_steps: int
) -> Packing:
    """Return the best packing found within ``max_steps``, given the item count for each size.

    Best fit decreasing provides the initial incumbent. Each search level puts the largest remaining
    item in a bin and tries its undominated completions, fullest first, as long as the accumulated
    waste still allows beating the incumbent. If the search ends above the lower bound, best fit
    completes its deepest branch, which replaces the incumbent if it is better.
    """
    best = best_fit_decreasing(counts, capacity)
    min_bins = lower_bound(counts, capacity)
    remaining = _RemainingItems(counts, capacity, max_steps)
    n_best = best.total()
    branch, n_bins, deepest, n_deepest = [], 0, [], 0
    stack = [remaining.completions(n_best - 1)]
    while stack and n_best > min_bins:
        completion = next(stack[-1], None)
        if completion is None:
            if n_bins > n_deepest:
                deepest, n_deepest = branch.copy(), n_bins
            stack.pop()
            n_bins -= branch.pop()[1] if branch else 0
            continue
        branch.append(completion)
        n_bins += completion[1]
        if not remaining.total and n_bins < n_best:
            best, n_best = _sum_counts(branch), n_bins
        stack.append(remaining.completions(n_best - 1 - n_bins))
    packed = _sum_counts(
        [(size, repeats) for pattern, repeats in deepest for size in pattern]
    )
    completed = _sum_counts(deepest) + best_fit_decreasing(
        Counter(counts) - packed, capacity
    )
    return Packing(min(best, completed, key=Counter.total), min_bins)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Counter[BinPattern]:
    """Put each item, largest first, into the fullest bin it fits. Identical bins are batched."""
    bins_by_space: dict[int, list[tuple[BinPattern, int]]] = defaultdict(list)
    bins_by_space[capacity].append(((), sum(counts.values())))
    space_mask = 1 << capacity  # bit r is set while some bin has exactly r free space
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            fit_mask = space_mask >> size
            space = size + (fit_mask & -fit_mask).bit_length() - 1
            pattern, n_bins = bins_by_space[space].pop()
            copies = min(space // size, remaining)
            n_used = min(n_bins, remaining // copies)
            if n_used < n_bins:
                bins_by_space[space].append((pattern, n_bins - n_used))
            space_mask ^= (not bins_by_space[space]) << space
            bins_by_space[space - copies * size].append(
                (pattern + (size,) * copies, n_used)
            )
            space_mask |= 1 << space - copies * size
            remaining -= n_used * copies
    return _sum_counts(
        [bins for bucket in bins_by_space.values() for bins in bucket if bins[0]]
    )


def lower_bound(counts: Mapping[int, int], capacity: int) -> int:
    """Bound the bin count using the total item size plus unavoidable waste next to large items."""
    waste = surplus = 0
    for space in range(1, (capacity + 1) // 2):
        surplus += space * (counts.get(space, 0) - counts.get(capacity - space, 0))
        waste = waste + max(-surplus, 0)
        surplus = max(surplus, 0)
    return -(-(sum(size * count for size, count in counts.items()) + waste) // capacity)


def _sum_counts(pairs: list[tuple]) -> Counter:
    totals = Counter()
    for key, count in pairs:
        totals[key] += count
    return totals


class _RemainingItems:
    """The items not yet packed. Bit s of ``_present`` is set while an item of size s remains."""

    def __init__(self, counts: Mapping[int, int], capacity: int, max_steps: int):
        self._capacity, self._steps = capacity, max_steps
        self._counts = Counter()
        self._present = 0
        self.total = 0
        self._change(counts, 1)

    def completions(self, bins_left: int) -> Iterator[tuple[BinPattern, int]]:
        """Yield undominated patterns containing the largest item, each with its number of bins.

        Waste is capped so that all remaining items could still fit in ``bins_left`` bins. A
        pattern's items are removed before it is yielded and restored when the generator resumes.
        """
        if not self.total:
            return
        max_waste = bins_left * self._capacity - self.total
        largest = self._largest(self._capacity)
        space = self._capacity - largest
        self._change({largest: 1}, -1)
        infeasible: dict[int, int] = {}
        for waste in range(max(space - self.total, 0), min(space, max_waste) + 1):
            if not self._step():
                break
            for subset in self._subsets(space - waste, space, infeasible):
                self._change(Counter(subset), -1)
                if not self._is_dominated(subset, waste):
                    required = Counter([largest, *subset])
                    max_repeats = min(
                        self._counts[size] // n for size, n in required.items()
                    )
                    repeats = max(max_repeats - _RESERVE, 0)
                    self._change(required, -repeats)
                    yield (largest, *subset), 1 + repeats
                    self._change(required, repeats)
                self._change(Counter(subset), 1)
        self._change({largest: 1}, 1)

    def _subsets(
        self, target: int, limit: int, infeasible: dict[int, int]
    ) -> Iterator[list[int]]:
        """Yield the multisets of sizes up to ``limit`` that sum to ``target``, larger items first.

        ``infeasible`` memoizes, per target, the largest limit known to have no solution.
        """
        if not target:
            yield []
            return
        size = self._largest(min(limit, target))
        found = False
        while size > infeasible.get(target, 0) and self._step():
            for copies in range(min(self._counts[size], target // size), 0, -1):
                for rest in self._subsets(target - copies * size, size - 1, infeasible):
                    found = True
                    yield [size] * copies + rest
            size = self._largest(size - 1)
        if not found:
            infeasible[target] = max(limit, infeasible.get(target, 0))

    def _is_dominated(self, subset: list[int], waste: int) -> bool:
        """Check if a remaining item could replace zero or more of ``subset`` with no more waste."""
        single_sums = multi_sums = (
            0  # bitsets of the sums of one item and of several items
        )
        for size in subset:
            multi_sums |= (multi_sums | single_sums) << size
            single_sums |= 1 << size
        replacements = multi_sums
        shifted_sums = (1 | single_sums | multi_sums) << 1
        for _ in range(waste):
            replacements |= shifted_sums
            shifted_sums <<= 1
        return bool(replacements & self._present)

    def _largest(self, limit: int) -> int:
        return (self._present & (2 << limit) - 1).bit_length() - 1

    def _step(self) -> bool:
        self._steps -= 1
        return self._steps >= 0

    def _change(self, counts: Mapping[int, int], multiplier: int) -> None:
        for size, count in counts.items():
            was_present = self._counts[size] > 0
            self._counts[size] += multiplier * count
            self._present ^= (was_present != (self._counts[size] > 0)) << size
            self.total += multiplier * count * size
