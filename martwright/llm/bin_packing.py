"""Best-fit decreasing bin packing, with lower bounds that can prove a packing optimal."""

from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = range(1, 21)
_THRESHOLD_BATCH_SIZE = 64


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id, placing items longest first in the fullest bin that fits them."""
    order = np.argsort(-lengths, kind="stable")
    assignments = []
    num_bins = 0
    # Bit r of `free_space_mask` is set while some bin has exactly r units free.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        assignments.append(bin_id)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count, using the dual-feasible functions of Fekete and Schepers (2001).

    A dual-feasible function transforms lengths so that items which fit into one bin still do, so the transformed total
    also gives a valid bound. Each function used here zeroes the items below a threshold, rounds those longer than
    ``capacity - threshold`` up to a full bin, and may then round all lengths down to ``k`` steps.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    thresholds = np.unique(
        np.minimum(np.append(sizes, [0, capacity]), (capacity + 1) // 2)
    )
    best_bound = 0
    for batch in np.split(
        thresholds, range(_THRESHOLD_BATCH_SIZE, len(thresholds), _THRESHOLD_BATCH_SIZE)
    ):
        threshold = batch[:, None]
        adjusted = np.where(
            sizes > capacity - threshold,
            capacity,
            np.where(sizes < threshold, 0, sizes),
        )
        best_bound = max(best_bound, -(-(adjusted @ counts).max() // capacity))
        for k in _ROUNDING_STEPS:
            steps, remainder = np.divmod(adjusted * (k + 1), capacity)
            rounded = np.where(remainder == 0, adjusted * k, steps * capacity)
            best_bound = max(best_bound, -(-(rounded @ counts).max() // (k * capacity)))
    return int(best_bound)
