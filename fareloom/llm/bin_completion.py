"""Bin completion (Korf, 2002): branch and bound over whole bins instead of single items.

Subset sums are stored as bitsets in Python integers, where bit ``n`` is set if the sum ``n`` is reachable.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(residuals, (size, 0))
        if position == len(residuals):
            residual, bin_index = capacity, len(bins)
            bins.append([])
        else:
            residual, bin_index = residuals.pop(position)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from the space in large items' bins that small items cannot fill."""
    sorted_sizes = np.sort(np.asarray(sizes, np.int64))
    small_sizes = sorted_sizes[2 * sorted_sizes <= capacity]
    residuals = capacity - sorted_sizes[len(small_sizes) :][::-1]
    eligible_totals = np.concatenate(([0], np.cumsum(small_sizes)))[
        np.searchsorted(small_sizes, residuals, "right")
    ]
    waste = (np.cumsum(residuals) - eligible_totals).max(initial=0)
    return int(-(-(sorted_sizes.sum() + waste) // capacity))


def complete_bins(sizes: Sequence[int], capacity: int, max_fillings: int) -> list[Bin]:
    """Pack items with sizes from 1 to ``capacity``, minimizing the number of bins.

    The result is optimal if the search ends before evaluating ``max_fillings`` completions. Otherwise it is the
    best packing found, which contains every item and is never worse than best-fit decreasing. Items that fill a
    whole bin are excluded from the search.
    """
    full_bins = [(size,) for size in sizes if size == capacity]
    return full_bins + _search_packings(
        [size for size in sizes if size != capacity], capacity, max_fillings
    )


def _search_packings(
    sizes: Sequence[int], capacity: int, max_fillings: int
) -> list[Bin]:
    best = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining = Counter(sorted(sizes))
    path: list[Bin] = []
    branches: list[Iterator[Bin]] = []
    waste = 0
    while len(best) > lower_bound and max_fillings > 0:
        waste_budget = (len(best) - 1) * capacity - total_size - waste
        if len(branches) == len(path):
            branches.append(_iter_completions(remaining, capacity))
        completion = next(branches[-1], None)
        if completion is None or capacity - sum(completion) > waste_budget:
            branches.pop()
            if not path:
                break
            waste -= capacity - sum(path[-1])
            remaining.update(path.pop())
            continue
        max_fillings -= 1
        remaining.subtract(completion)
        if not any(remaining.values()):
            best = [*path, completion]
        elif not _is_dominated(completion[1:], capacity - sum(completion), remaining):
            path.append(completion)
            waste += capacity - sum(completion)
            continue
        remaining.update(completion)
    return best


def _iter_completions(remaining: Counter[int], capacity: int) -> Iterator[Bin]:
    """Yield every feasible bin containing the largest item, by increasing waste. Ties favor larger items."""
    largest = next(size for size in reversed(remaining) if remaining[size])
    residual = capacity - largest
    residual_mask = (2 << residual) - 1
    sizes, subset_sums = [], [1]
    for size, count in remaining.items():
        if size > residual:
            break
        if count > (size == largest):
            reachable = subset_sums[-1]
            for _ in range(
                0
                if reachable == residual_mask
                else min(count - (size == largest), residual // size)
            ):
                reachable = (reachable | reachable << size) & residual_mask
            sizes.append(size)
            subset_sums.append(reachable)

    def iter_subsets_with_sum(target: int, num_sizes: int) -> Iterator[Bin]:
        if not target:
            yield ()
            return
        for index in reversed(range(bisect_left(sizes, target + 1, hi=num_sizes))):
            if not subset_sums[index + 1] >> target & 1:
                return
            size = sizes[index]
            for count in range(
                min(remaining[size] - (size == largest), target // size), 0, -1
            ):
                for rest in iter_subsets_with_sum(target - count * size, index):
                    yield (size,) * count + rest

    for target in range(subset_sums[-1].bit_length() - 1, -1, -1):
        for subset in iter_subsets_with_sum(target, len(sizes)):
            yield (largest, *subset)


def _is_dominated(added_items: Bin, slack: int, remaining: Counter[int]) -> bool:
    """Check whether a remaining item fits in the bin or can replace a subset of ``added_items`` no larger in total."""
    subset_sums, multi_item_sums = 0, 0
    for size in added_items:
        multi_item_sums |= subset_sums << size
        subset_sums |= subset_sums << size | 1 << size
    dominating_sizes = multi_item_sums
    for gain in range(1, slack + 1):
        dominating_sizes |= (subset_sums | 1) << gain
    while dominating_sizes:
        size = dominating_sizes.bit_length() - 1
        if remaining[size]:
            return True
        dominating_sizes ^= 1 << size
    return False
