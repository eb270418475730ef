"""Packed binary token ids, and a cache that lets a byte-level tokenizer encode each distinct word only once."""

import os
import string
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.tasks import sizes_to_offsets, pack_binary, unpack_binary

# Each text's token ids are stored as one binary value of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_BATCH_BYTES = 4 << 20
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE, _LINE_BREAK, _MAYBE_WHITE, _ALPHANUMERIC, _PUNCTUATION, _OTHER = range(6)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
# Control characters and the UTF-8 lead bytes of all non-ASCII whitespace.
_BYTE_CLASSES[[*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_WHITE
_BYTE_CLASSES[list(b" ")] = _SPACE
_BYTE_CLASSES[list(b"\t\n\r")] = _LINE_BREAK
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)


class CachingChunkEncoder:
    """Encodes batches of texts, calling ``encode`` only for chunks that are not cached.

    Texts are split only where ``SPLIT_PATTERN`` is guaranteed to start a match, so concatenating the chunks' ids gives
    the text's ids. When the cache exceeds ``max_bytes``, it keeps its older half, which holds the frequent words.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], max_bytes: int = 32 << 20
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, text_offsets = unpack_binary(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        chunks = pc.dictionary_encode(pack_binary(data, split_points))
        token_ids, chunk_offsets = unpack_binary(
            self._look_up(chunks.dictionary).take(chunks.indices), TOKEN_ID_DTYPE
        )
        return pack_binary(
            token_ids, chunk_offsets[np.searchsorted(split_points, text_offsets)]
        )

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > self._max_bytes:
            older_half = slice(len(self._chunks) // 2)
            self._chunks, self._ids = self._chunks[older_half], self._ids[older_half]
        input_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = distinct_chunks.take(misses)
        self._ids = pa.concat_arrays(
            [self._ids, *self._encoded(new_chunks.cast(pa.string()))]
        )
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        return self._ids.take(cache_indices)

    def _encoded(self, chunks: pa.Array, batch_size: int = 512) -> Iterator[pa.Array]:
        for start in range(0, len(chunks), batch_size):
            id_lists = self._encode(
                chunks[start : start + batch_size]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            yield pack_binary(
                np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE),
                sizes_to_offsets(list(map(len, id_lists))),
            )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where splitting does not change tokenization.

    These are the last whitespace before a word, the start of the word if that whitespace is not a space, and
    punctuation that follows a letter or digit.
    """
    byte_classes = _BYTE_CLASSES[data]
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_whitespace_end = (before <= _LINE_BREAK) & (after > _MAYBE_WHITE)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] = is_whitespace_end
    is_split_point[1:-1] |= is_whitespace_end & (before != _SPACE) | (
        before == _ALPHANUMERIC
    ) & (after == _PUNCTUATION)
    return is_split_point
