"""Bin packing on a histogram of sizes: dominance reduction, then best-fit decreasing.

Items of the same size are interchangeable, so bins are represented as patterns with repeat counts.
Runtime, memory and plan size depend only on the capacity, not on the number of items.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin
packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of `count` identical bins, each holding the ordered (size, quantity) `runs`."""

    runs: tuple[tuple[int, int], ...]
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack `histogram[size]` items of each size into bins. Sizes must be from 1 to `capacity`."""
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in histogram.items():
        if size is None or not 1 <= size <= capacity:
            raise ValueError(f"a length of {size} is not between 1 and {capacity}")
        counts[size] = count
    fixed_groups, remaining_counts = reduce_by_dominance(counts)
    return fixed_groups + best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinGroup], np.ndarray]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining counts.

    A bin that dominates all others for its first item stays dominant as items are removed, so it
    is fixed in a single step as many times as the item counts allow.
    """
    counts = counts.copy()
    fixed_groups = []
    prev_num_groups = -1
    while prev_num_groups < len(fixed_groups):
        prev_num_groups = len(fixed_groups)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (partners := _find_dominant_partners(counts, size)) is not None
            ):
                sizes, counts_per_bin = np.unique([size, *partners], return_counts=True)
                num_bins = int((counts[sizes] // counts_per_bin).min())
                counts[sizes] -= counts_per_bin * num_bins
                runs = zip(
                    sizes[::-1].tolist(), counts_per_bin[::-1].tolist(), strict=True
                )
                fixed_groups.append(BinGroup(tuple(runs), num_bins))
    return fixed_groups, counts


def _find_dominant_partners(counts: np.ndarray, size: int) -> tuple[int, ...] | None:
    """Return the sizes that complete a dominant bin for an item, or None if none is found.

    Partners are dominant if any other feasible choice would fit into the slots they occupy.
    """
    residual = len(counts) - 1 - size
    other_counts = counts[: residual + 1] - (np.arange(residual + 1) == size)
    # The checks below need at most four items of each size.
    items = np.repeat(np.arange(residual + 1), np.minimum(other_counts, 4))
    if not len(items):
        return ()
    largest = int(items[-1])
    max_partners = int((np.cumsum(items[:3]) <= residual).sum())
    if max_partners == 1 or largest == residual:
        return (largest,)
    if max_partners > 2:
        return None

    # For each item, find the largest preceding item that fits alongside it.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, residual - items, "right"), np.arange(len(items))
        )
        - 1
    )
    if np.where(pair_indices >= 0, items + items[pair_indices], 0).max() <= largest:
        return (largest,)
    pair_index = pair_indices[-1]
    next_two = items[pair_index + 1 : pair_index + 3]
    if pair_index >= 0 and (len(next_two) < 2 or next_two.sum() > residual):
        return (largest, int(items[pair_index]))
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Assign each item, largest first, to the fullest bin with enough residual capacity."""
    capacity = len(counts) - 1
    groups_by_residual: dict[int, list[BinGroup]] = defaultdict(list)
    residuals: list[int] = []

    def add_group(residual: int, group: BinGroup) -> None:
        if group.count:
            if not groups_by_residual[residual]:
                insort(residuals, residual)
            groups_by_residual[residual].append(group)

    add_group(capacity, BinGroup((), int(counts.sum())))
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining_items = int(counts[size])
        while remaining_items:
            best_fit_index = bisect_left(residuals, size)
            residual = residuals[best_fit_index]
            group = groups_by_residual[residual].pop()
            if not groups_by_residual[residual]:
                del residuals[best_fit_index]
            # A bin that receives an item remains the best fit until this size no longer fits.
            per_bin = min(residual // size, remaining_items)
            num_bins = min(group.count, remaining_items // per_bin)
            add_group(residual, BinGroup(group.runs, group.count - num_bins))
            add_group(
                residual - per_bin * size,
                BinGroup((*group.runs, (size, per_bin)), num_bins),
            )
            remaining_items -= num_bins * per_bin
    return [
        group
        for residual in residuals
        for group in groups_by_residual[residual]
        if group.runs
    ]
