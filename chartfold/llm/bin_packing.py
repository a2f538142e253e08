"""Best-fit decreasing bin packing, with lower bounds to estimate the optimality gap."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# Any set of thresholds gives a valid bound. Adding more rarely tightens it.
_MAX_THRESHOLDS = 256
_NUM_STEP_FUNCTIONS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset in that bin. Ties keep input order."""
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(free_spaces, length)
        if best_fit_idx == len(free_spaces):
            free_space, bin_idx = capacity, num_bins
            num_bins += 1
        else:
            free_space = free_spaces[best_fit_idx]
            bin_idx = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bins[item_idx], offsets[item_idx] = bin_idx, capacity - free_space
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_idx)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins needed to pack the items.

    A dual-feasible function rescales items so that any feasible packing remains feasible. The
    scaled total therefore also gives a lower bound, often tighter than the unscaled total.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    return max(
        -(-int(scaled @ counts) // bin_size)
        for scaled, bin_size in _dual_feasible_transforms(sizes, capacity)
    )


def _dual_feasible_transforms(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the distinct sizes and the capacity as transformed by each dual-feasible function."""
    yield sizes, capacity

    # Fekete and Schepers: round sizes down with a step function.
    for k in range(1, _NUM_STEP_FUNCTIONS + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        yield np.where(remainder == 0, sizes * k, steps * capacity), capacity * k

    thresholds = np.union1d(sizes[2 * sizes <= capacity], [capacity // 2])
    thresholds = thresholds[thresholds > 0]
    for threshold in thresholds[:: -(len(thresholds) // _MAX_THRESHOLDS + 1)].tolist():
        # Martello and Toth: ignore items below the threshold, and count an item as a full bin
        # if only such items fit alongside it.
        yield np.where(
            sizes > capacity - threshold, capacity, sizes * (sizes >= threshold)
        ), capacity

        # Carlier, Clautiaux and Moukrim: weight each item by the threshold-size items it displaces.
        slots = capacity // threshold
        large = 2 * (slots - (capacity - sizes) // threshold)
        small = 2 * (sizes // threshold)
        conditions = [2 * sizes > capacity, 2 * sizes < capacity]
        yield np.select(conditions, [large, small], slots), 2 * slots
