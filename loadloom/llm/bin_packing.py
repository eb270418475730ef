"""Best-fit decreasing bin packing within a single task, and a lower bound on the optimal bin count."""

import numpy as np

_MAX_THRESHOLDS = 512
_MAX_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, which is the index of the first item placed in that bin.

    Items of equal length are packed in input order. Open bins are indexed by free space, and a bitmask tracks which
    amounts of free space are available, so the best fit is the lowest set bit at or above the item's length.
    """
    bin_ids = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bin_ids[item] = bin_id
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed, given distinct item ``lengths`` and their ``counts``.

    Uses dual feasible functions, which rescale lengths so that any items that fit in a bin still fit. Like the
    unscaled total, the rescaled total therefore gives a lower bound. Three families of functions are evaluated
    (see Clautiaux et al., 2010).
    """
    sizes = np.append(lengths, capacity).astype(np.int64)
    free_space = capacity - sizes
    threshold = np.unique(
        np.linspace(1, max(capacity // 2, 1), _MAX_THRESHOLDS).astype(np.int64)
    )[:, None]
    steps = np.arange(1, _MAX_STEPS + 1)[:, None]
    martello_toth = np.where(
        free_space < threshold, capacity, np.where(sizes < threshold, 0, sizes)
    )
    carlier_clautiaux_moukrim = np.select(
        [sizes > free_space, sizes == free_space],
        [2 * (capacity // threshold - free_space // threshold), capacity // threshold],
        2 * (sizes // threshold),
    )
    quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
    fekete_schepers = np.where(remainder == 0, sizes * steps, quotient * capacity)
    rescaled = np.concatenate(
        (martello_toth, carlier_clautiaux_moukrim, fekete_schepers)
    )
    return int((-(-(rescaled[:, :-1] @ counts) // rescaled[:, -1])).max())
