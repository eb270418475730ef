"""Jaccard threshold verification for sorted token sets: apply the suffix filter, then compute the exact overlap."""

from fractions import Fraction

import numpy as np

_SUFFIX_FILTER_DEPTH = 2


def overlap_if_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> int:
    """Return the intersection size of two non-empty sorted sets, or 0 if their similarity is below ``threshold``."""
    num = threshold.numerator
    denom = threshold.denominator
    min_overlap = -(-num * (len(left) + len(right)) // (num + denom))
    prefix_end = min(
        tokens[len(tokens) * (denom - num) // denom] for tokens in (left, right)
    )
    left_split = left.searchsorted(prefix_end, "right")
    right_split = right.searchsorted(prefix_end, "right")
    overlap = _intersection_size(left[:left_split], right[:right_split])
    left, right = left[left_split:], right[right_split:]
    if symmetric_difference_lower_bound(left, right, _SUFFIX_FILTER_DEPTH) > len(
        left
    ) + len(right) - 2 * (min_overlap - overlap):
        return 0
    overlap += _intersection_size(left, right)
    return overlap if overlap >= min_overlap else 0


def symmetric_difference_lower_bound(
    left: np.ndarray, right: np.ndarray, depth: int
) -> int:
    """Return a lower bound on the size of the symmetric difference of two sorted sets.

    This is the suffix filter of Xiao et al. (2008). Both sets are split recursively at the median token of ``right``,
    up to ``depth`` levels. Corresponding parts differ by at least the difference in their lengths.
    """
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    mid = len(right) // 2
    left_split = int(left.searchsorted(right[mid]))
    has_pivot = int(left_split < len(left) and left[left_split] == right[mid])
    head_bound = symmetric_difference_lower_bound(
        left[:left_split], right[:mid], depth - 1
    )
    tail_bound = symmetric_difference_lower_bound(
        left[left_split + has_pivot :], right[mid + 1 :], depth - 1
    )
    return head_bound + tail_bound + 1 - has_pivot


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.concatenate((left, right))
    merged.sort(kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
