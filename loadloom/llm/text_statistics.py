"""Per-text statistics for quality rules. Words are split on ASCII whitespace (space, tab through carriage return)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.tasks import unpack_binary
from loadloom.llm.words import Words, hash_ngrams, split_words

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that occurs twice or more, the first occurrence included",
    "n_lines": "lines with a word",
    "n_doubled_words": "words that equal the word before",
    "n_upper_words": "words of two or more characters whose letters are all capitals",
    "n_exclamations": "exclamation marks",
    "n_digits": "digits 0 to 9",
}


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``STATISTICS`` for each text. Every count is zero for an empty text."""
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False) & (
        word_lengths > 1
    )
    is_doubled = (np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)
    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": words.counts(),
        "word_chars": words.total(word_lengths),
        "n_symbols": _count_characters(words, b"#*$%&|<>"),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_words_in_repeated_ngrams(words, 3),
        "n_lines": n_lines,
        "n_doubled_words": np.bincount(
            words.owners[1:][is_doubled], minlength=len(texts)
        ),
        "n_upper_words": words.total(is_upper),
        "n_exclamations": _count_characters(words, b"!"),
        "n_digits": _count_characters(words, b"0123456789"),
    }
    return {name: counts[name].astype(np.int64) for name in STATISTICS}


def _count_characters(words: Words, characters: bytes) -> np.ndarray:
    data, offsets = unpack_binary(words.vocabulary)
    positions = np.flatnonzero(np.isin(data, np.frombuffer(characters, np.uint8)))
    return words.total(np.diff(np.searchsorted(positions, offsets)))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.greater(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())), 0
    )
    text_indices = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    line_ids = (
        pc.dictionary_encode(lines.flatten()).indices.filter(is_non_blank).to_numpy()
    )
    deduped_text_indices = np.unique((text_indices << 32) + line_ids) >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        deduped_text_indices, minlength=len(texts)
    )


def _count_words_in_repeated_ngrams(words: Words, width: int) -> np.ndarray:
    """Count each text's words in repeated n-grams, compared by a 64-bit hash of the text index and word ids."""
    hashes, starts = hash_ngrams(
        ((words.owners << 32) + words.ids).view(np.uint64), words.owners, range(width)
    )
    _, ngram_ids, occurrences = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[starts[occurrences[ngram_ids] > 1, None] + np.arange(width)] = True
    return np.bincount(words.owners[is_covered], minlength=words.n_texts)
