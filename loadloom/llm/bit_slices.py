"""Arithmetic and top-k selection on bit-sliced integers (Rinfret, O'Neil and O'Neil, 2001).

An integer column is stored as one bitmap per bit position, least significant first, in two's complement, with 64
rows per word. Arrays are indexed ``[slice, query, word]``, so numpy operations are vectorised over queries and rows.
"""

import math
from typing import NamedTuple

import numpy as np

_WORDS_PER_OPERATION = 24_000


class Matches(NamedTuple):
    """The query index, row index and score bits (least significant first) of each selected row."""

    queries: np.ndarray
    rows: np.ndarray
    digits: np.ndarray


def to_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis of an array of zeros and ones into 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    words[..., : packed.shape[-1]] = packed
    return words.view("<u8")


def slice_attributes(vectors: np.ndarray) -> np.ndarray:
    """Convert a ``rows x attributes`` matrix to ``[attribute, slice, word]`` bitmaps with as few slices as possible."""
    num_slices = (
        max(int(vectors.max(initial=0)), ~int(vectors.min(initial=0))).bit_length() + 1
    )
    return np.stack(
        [
            to_bitmaps((vectors.T >> bit & 1).astype(np.uint8))
            for bit in range(num_slices)
        ],
        axis=1,
    )


def required_slice_count(bound: float) -> int:
    """Return the slice count needed for integers of magnitude up to ``bound``, allowing for rounding error in it."""
    return math.ceil(bound * (1 + 1e-9)).bit_length() + 1


def weighted_sums(
    attributes: np.ndarray, weights: np.ndarray, num_slices: int
) -> np.ndarray:
    """Compute the inner product of every row with each query, as ``num_slices`` bit slices.

    ``weights`` is a ``queries x attributes`` matrix. Each attribute is multiplied once per distinct weight. The
    products are accumulated by carry-save adders, so carries are propagated only once, at the end.
    """
    num_words = attributes.shape[2]
    batch_size = max(_WORDS_PER_OPERATION // (num_slices * num_words), 1)
    batches = [
        slice(start, start + batch_size) for start in range(0, len(weights), batch_size)
    ]
    accumulators = [
        np.zeros((2, num_slices, len(weights[batch]), num_words), np.uint64)
        for batch in batches
    ]
    for slices, attribute_weights in zip(attributes, weights.T, strict=False):
        factors, factor_indices = np.unique(attribute_weights, return_inverse=True)
        products = _multiply_by_factors(
            slices[np.minimum(np.arange(num_slices), len(slices) - 1), None], factors
        )
        for batch, (sums, carries) in zip(batches, accumulators, strict=True):
            term = products.take(factor_indices[batch], axis=1)
            generated_carries = sums & carries
            carries ^= sums
            np.bitwise_xor(carries, term, out=sums)
            term &= carries
            np.bitwise_or(generated_carries[:-1], term[:-1], out=carries[1:])
            carries[0] = 0
    return np.concatenate(
        [_ripple_carry_add(sums, carries) for sums, carries in accumulators], axis=1
    )


def select_top(scores: np.ndarray, eligible: np.ndarray, k: int) -> Matches:
    """Select each query's top ``k`` rows from its ``eligible`` bitmap, breaking ties by lowest row index.

    Slices are scanned from the sign bit down. Candidates that rank higher on the current bit are all selected if
    they fit within ``k``; otherwise they become the only candidates. Those left at the end tie at the cutoff score.
    """
    selected = np.zeros_like(eligible)
    candidates = eligible
    for higher_mask in (~scores[-1], *scores[-2::-1]):
        top_candidates = candidates & higher_mask
        within_k = (_popcount(selected | top_candidates) <= k)[:, None]
        selected = np.where(within_k, selected | top_candidates, selected)
        candidates = np.where(within_k, candidates & ~higher_mask, top_candidates)
    queries, rows = _find_set_bits(selected)
    tied_queries, tied_rows = _find_set_bits(candidates)
    tie_rank = np.arange(len(tied_queries)) - np.searchsorted(
        tied_queries, tied_queries
    )
    keep_mask = tie_rank < (k - _popcount(selected))[tied_queries]
    queries = np.append(queries, tied_queries[keep_mask])
    rows = np.append(rows, tied_rows[keep_mask])
    return Matches(
        queries,
        rows,
        scores[:, queries, rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1),
    )


def _ripple_carry_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add bit-sliced integers with a ripple-carry adder, discarding overflow as two's complement requires."""
    total = left ^ right
    generated_carries = left & right
    carry = generated_carries[0]
    for bit in range(1, len(total)):
        total[bit], carry = (
            total[bit] ^ carry,
            generated_carries[bit] | total[bit] & carry,
        )
    return total


def _multiply_by_factors(multiplicand: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply ``multiplicand`` by each of the distinct ``factors`` using recursive shift-and-add."""
    if np.all(factors >> 1 == factors):
        negated = ~_ripple_carry_add(multiplicand, ~np.zeros_like(multiplicand))
        return np.concatenate((np.zeros_like(multiplicand), negated), axis=1).take(
            -factors, axis=1
        )
    halves, half_indices = np.unique(factors >> 1, return_inverse=True)
    products = np.zeros(
        (len(multiplicand), len(factors), multiplicand.shape[2]), np.uint64
    )
    products[1:] = _multiply_by_factors(multiplicand, halves)[:-1].take(
        half_indices, axis=1
    )
    odd_indices = np.flatnonzero(factors & 1)
    products[:, odd_indices] = _ripple_carry_add(
        products.take(odd_indices, axis=1), multiplicand
    )
    return products


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of all set bits, sorted by query and then by row."""
    queries, words = np.nonzero(bitmaps)
    bit_positions = np.flatnonzero(
        np.unpackbits(
            bitmaps[queries, words].astype("<u8").view(np.uint8), bitorder="little"
        )
    )
    return queries[bit_positions >> 6], 64 * words[bit_positions >> 6] + (
        bit_positions & 63
    )
