"""Linear-time byte-level BPE encoding, and the matching decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own bytes
(Berglund and van der Merwe, 2023). Merges therefore need not be replayed on the text: the encoder takes the
longest match from an Aho-Corasick trie, checks it against the previous token, and backtracks to shorter
matches. Positions with no valid token are never retried, which bounds the work per byte.
"""

import base64
import re
import sys
from collections.abc import Mapping
from functools import cache
from os import PathLike
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from loadloom.llm.tasks import (
    pack_binary,
    to_struct_array,
    unpack_binary,
    make_arrow_udf,
    sanitise_text,
)
from loadloom.llm.token_ids import (
    SPLIT_PATTERN,
    TOKEN_ID_DTYPE,
    TOKENIZER_BATCH_BYTES,
    CachingChunkEncoder,
)

_NO_MERGE_RANK = float("inf")
_MAX_MEMOISED_PAIRS = 1 << 18
_SURROGATES = range(0xD800, 0xE000)


def read_ranks(path: str | PathLike) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def _expand_unicode_classes(pattern: str) -> str:
    """Expand a split pattern's Unicode classes into the explicit ranges that the tokenizer libraries use.

    Python's regex engines use different Unicode versions and would split differently around recently added letters.
    """

    def expand_class(match: re.Match) -> str:
        return (
            f"[^{_members(match['negated'])}]"
            if match["negated"]
            else f"[{_members(match[0])}]"
        )

    return re.sub(
        r"\[\^(?P<negated>.+?)]|\\p\{\w+}|\\s",
        expand_class,
        pattern.replace(r"\S", r"[^\s]"),
    )


@cache
def _members(classes: str) -> str:
    """Return the code points matching any of the character ``classes`` as regex ranges."""
    filter_chars = normalizers.Replace(Regex(f"[^{classes}]+"), "").normalize_str
    block_size = len(_SURROGATES)
    blocks = np.arange(sys.maxunicode + 1, dtype="<u4").reshape(-1, block_size)
    matched = "".join(
        filter_chars(block.tobytes().decode("utf-32-le"))
        for block in blocks
        if block[0] != _SURROGATES.start
    )
    code_points = np.frombuffer(matched.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


class BacktrackingEncoder:
    """BPE encoder for ``ranks``, which must contain all 256 single bytes. Bytes are handled as Latin-1 characters."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._trie.add_word(token)
        self._longest = max(map(len, self._ranks))
        self._pieces = re.compile(_expand_unicode_classes(SPLIT_PATTERN))
        self._compatible: dict[tuple[str, str], bool] = {}

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Split each text with ``SPLIT_PATTERN`` and return its token ids. Special tokens are treated as plain text."""
        pre_tokenize = self._pieces.findall
        encode = self.encode_piece
        return [
            [rank for piece in pre_tokenize(text) for rank in encode(piece.encode())]
            for text in texts
        ]

    def encode_piece(self, content: bytes) -> list[int]:
        """Encode one piece. A piece in the vocabulary maps directly to its id, even if merges cannot produce it."""
        piece = content.decode("latin-1")
        ranks = self._ranks
        pair_cache = self._compatible
        if piece in ranks:
            return [ranks[piece]]
        tokens = [""]
        failed_positions = set()
        position = 0
        length = self._trie.longest_prefix(piece[: self._longest])
        while position < len(piece):
            if not length:
                failed_positions.add(position)
                length = len(tokens.pop())
                position -= length
            elif (
                token := piece[position : position + length]
            ) in ranks and position + length not in failed_positions:
                is_compatible = pair_cache.get((tokens[-1], token))
                if is_compatible or (
                    is_compatible is None and self._check_pair(tokens[-1], token)
                ):
                    tokens.append(token)
                    position += length
                    length = self._trie.longest_prefix(
                        piece[position : position + self._longest]
                    )
                    continue
            length -= 1
        return [ranks[token] for token in tokens[1:]]

    def _check_pair(self, left: str, right: str) -> bool:
        """Check and memoise whether BPE encodes ``left + right`` as those same tokens. ``left`` may be empty."""
        if len(self._compatible) >= _MAX_MEMOISED_PAIRS:
            self._compatible.clear()
        is_compatible = self._merged(left + right) == (
            [left, right] if left else [right]
        )
        self._compatible[left, right] = is_compatible
        return is_compatible

    def _merged(self, content: str) -> list[str]:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
        parts, get_rank = list(content), self._ranks.get
        pair_ranks = [
            get_rank(content[index : index + 2], _NO_MERGE_RANK)
            for index in range(len(content) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE_RANK:
            index = pair_ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del pair_ranks[index]
            for pair_index in range(max(index - 1, 0), min(index + 1, len(pair_ranks))):
                pair_ranks[pair_index] = get_rank(
                    parts[pair_index] + parts[pair_index + 1], _NO_MERGE_RANK
                )
        return parts


class Decoder:
    """Decodes packed token ids into bytes. Raises ``ValueError`` for out-of-vocabulary ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        ids, id_offsets = unpack_binary(packed_ids, TOKEN_ID_DTYPE)
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("A token id is not in the vocabulary")
        content, token_offsets = unpack_binary(tokens)
        return pack_binary(content, token_offsets[id_offsets])


def encode_texts(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``ids``: the token ids of the full ``text`` as little-endian unsigned 32-bit integers, without a shuffle.

    Null or empty text produces no ids, and text without whitespace costs no more per byte than other text. Other
    columns pass through; an existing ``ids`` column is replaced.
    """
    caching_encoder = CachingChunkEncoder(BacktrackingEncoder(ranks).encode_all)
    encode_udf = make_arrow_udf(
        docs.sparkSession, caching_encoder, "binary", TOKENIZER_BATCH_BYTES
    )
    return docs.withColumn("ids", encode_udf(sanitise_text("text")))


def decode_ids(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any existing one. Null decodes to empty bytes."""
    decode_udf = make_arrow_udf(encoded_df.sparkSession, Decoder(ranks), "binary")
    return encoded_df.withColumn("decoded", decode_udf(F.coalesce("ids", F.lit(b""))))


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids`, using one Python worker per task instead of two."""
    encode = CachingChunkEncoder(BacktrackingEncoder(ranks).encode_all)
    decode = Decoder(ranks)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        return to_struct_array(ids=(ids := encode(texts)), decoded=decode(ids))

    round_trip_udf = make_arrow_udf(
        docs.sparkSession,
        encode_and_decode,
        "ids binary, decoded binary",
        TOKENIZER_BATCH_BYTES,
    )
    result_df = docs.withColumn("ids", round_trip_udf(sanitise_text("text")))
    return result_df.withColumns(
        {name: F.col("ids")[name] for name in ("ids", "decoded")}
    )
