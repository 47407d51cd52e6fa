"""Bin packing within a partition: best-fit decreasing and a lower bound on the number of bins."""

from __future__ import annotations

import numpy as np

# Above this order, the dual feasible functions barely differ from the original sizes.
_MAX_DUAL_FEASIBLE_ORDER = 20


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID and offset, placing items largest first into the fullest bin that fits them."""
    order = np.argsort(-sizes, kind="stable")
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r of the mask is set when at least one bin has exactly r units of free space.
    free_space_mask, n_bins, placements = 0, 0, []
    for size in sizes[order].tolist():
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        placements.append((bin_id, capacity - free_space))
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    assignments = np.empty((len(sizes), 2), np.int64)
    assignments[order] = np.reshape(placements, (-1, 2))
    return assignments[:, 0].copy(), assignments[:, 1].copy()


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function transforms sizes so that any set of items that fits in a bin still fits. The transformed
    total divided by the capacity is therefore a lower bound. This takes the maximum over the staircase functions of
    Fekete and Schepers (2001), each combined with every threshold t, where items smaller than t count as zero and
    items larger than `capacity` - t count as a full bin.
    """
    size_range = np.arange(capacity + 1)
    counts = np.bincount(sizes, minlength=capacity + 1)
    thresholds = np.arange(1, max(1, capacity // 2) + 1)
    full_bins = len(sizes) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(weights: np.ndarray, scaled_capacity: int) -> int:
        cumulative_weights = np.cumsum(weights * counts)
        medium_item_totals = (
            cumulative_weights[capacity - thresholds]
            - cumulative_weights[thresholds - 1]
        )
        return int((full_bins - (-medium_item_totals // scaled_capacity)).max())

    def apply_staircase(order: int) -> np.ndarray:
        steps, remainder = np.divmod((order + 1) * size_range, capacity)
        return np.where(remainder == 0, order * size_range, steps * capacity)

    return max(
        compute_bound(size_range, capacity),
        *(
            compute_bound(apply_staircase(order), order * capacity)
            for order in range(1, _MAX_DUAL_FEASIBLE_ORDER + 1)
        ),
    )
