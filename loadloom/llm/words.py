"""Word tokenisation and n-gram hashing for batches of texts, using flat numpy arrays."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words in text order: word ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``owners[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def total(self, vocab_weights: np.ndarray) -> np.ndarray:
        """Sum the word weights of each text, given one weight per vocabulary entry."""
        return np.bincount(self.owners, vocab_weights[self.ids], minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.ids]

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Map each word to the corresponding entry of ``vocabulary``, dropping words that become empty."""
        is_non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.ids]
        return Words(
            vocabulary, self.ids[is_non_empty], self.owners[is_non_empty], self.n_texts
        )


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace (space, and tab through carriage return). Other whitespace is part of a word."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(word_lists.flatten())
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).to_numpy(),
        len(texts),
    )
    return words.respelled(words.vocabulary)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``[0, num_buckets)`` using their upper 32 bits, preserving order."""
    return (((hashes >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)).view(
        np.int64
    )


def hash_ngrams(
    tokens: np.ndarray, text_ids: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the tokens at ``offsets`` from each position, e.g. ``(0, 1, 2)`` for trigrams or ``(0, 2)`` for skip-grams.

    Returns the hashes and start indices of the n-grams that do not cross a text boundary.
    """
    max_offset = offsets[-1]
    count = max(len(tokens) - max_offset, 0)
    hashes = np.full(count, max_offset, np.uint64)
    for offset in offsets:
        hashes += tokens[offset : offset + count]
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(29)
    starts = np.flatnonzero(
        text_ids[:count] == text_ids[max_offset : max_offset + count]
    )
    return hashes[starts], starts
