"""Build the word-shingle set of each distinct text, ordered by ascending document frequency across the corpus.

Distinct texts are hash-partitioned into chunks of bounded size. Each chunk pre-aggregates its shingle counts and
sends one packed request to each hash bucket. The bucket sums the counts from all chunks and responds with one byte
per shingle. Even a shingle found in a third of all texts costs one entry per chunk, never one row per occurrence.

Each shingle is then encoded as the 64-bit token ``frequency_class << 56 | hash >> 8``, so the rarest sort first.
Class 0 means that the shingle is unique to one text. Counts are keyed by a truncated hash. Collisions can only
overestimate a frequency, and do so equally for all texts, so they may weaken pruning but never lose a matching pair.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from loadloom.llm.tasks import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    slice_by_bytes,
    unpack_binary,
    sanitise_text,
)
from loadloom.llm.words import hash_to_bucket, hash_ngrams, split_words

PARITY_WORDS = 4
CHUNK_BYTES = 8 << 20
_CLASSES_PER_DOUBLING = 6
_CLASS_SHIFT = np.uint64(56)
_MAX_CACHED_DIGESTS = 1 << 18

_FREQUENCY_REQUEST_SCHEMA = "asker int, bucket int, keys binary, counts binary"
_FREQUENCY_RESPONSE_SCHEMA = "asker int, bucket int, classes binary"
_SHINGLE_SET_SCHEMA = "digest binary, size long, n_unique long, prefix array<long>, parity array<long>, tokens binary"


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit content hash of the text. Null hashes the same as the empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``width``-word shingle hashes of each ASCII-lowercased text, and the size of each set.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts()
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    word_hashes = np.insert(
        words.hashes(),
        np.repeat(np.cumsum(word_counts), padded_counts - word_counts),
        0,
    )
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), padded_counts)
    hashes, starts = hash_ngrams(word_hashes, text_indices, range(width))
    text_indices = text_indices[starts]
    for start, end in pairwise(
        sizes_to_offsets(np.maximum(padded_counts - width + 1, 0)).tolist()
    ):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def build_frequency_ordered_sets(
    docs: DataFrame, width: int, threshold: Fraction, chunks: int
) -> DataFrame:
    """Return one row per distinct ``text``: ``digest``, set ``size`` and inputs for a similarity join at ``threshold``.

    ``prefix`` holds the shared tokens among the first ``size - ceil(threshold * size) + 1``, which come after the
    ``n_unique`` tokens unique to this text. If it is empty, no other text can match and ``tokens`` is left empty.
    ``parity`` has one bit per hash range, set when an odd number of the text's shingles fall in that range.
    """
    processor = _ChunkProcessor(width, threshold, chunks)
    texts = docs.select(
        text_digest("text").alias("digest"), sanitise_text("text").alias("text")
    )
    deduplicated = texts.mapInArrow(
        _deduplicate_within_partition, "digest binary, text string"
    )

    def repartition_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(chunks, partition_col).groupBy(partition_col)

    chunked = deduplicated.withColumn("chunk", F.pmod(F.hash("digest"), F.lit(chunks)))
    by_chunk = repartition_and_group(chunked, "chunk")
    requests = by_chunk.applyInArrow(
        lambda chunk: processor.ask(chunk), _FREQUENCY_REQUEST_SCHEMA
    )
    responses = repartition_and_group(requests, "bucket").applyInArrow(
        _resolve_frequency_requests, _FREQUENCY_RESPONSE_SCHEMA
    )
    cogrouped = by_chunk.cogroup(repartition_and_group(responses, "asker"))
    return cogrouped.applyInArrow(
        lambda chunk, responses: processor.order(chunk, responses), _SHINGLE_SET_SCHEMA
    )


def _deduplicate_within_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side, so that a text with millions of copies is shuffled about once per task."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _MAX_CACHED_DIGESTS:
            seen.clear()
        row_by_digest = {
            digest: i
            for i, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(row_by_digest)
        yield batch.take(pa.array(row_by_digest.values(), pa.int64()))


def _resolve_frequency_requests(questions: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(questions["keys"], np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    frequencies = np.bincount(
        key_indices, unpack_binary(questions["counts"], np.uint32)[0]
    )
    classes = np.minimum(
        np.ceil(_CLASSES_PER_DOUBLING * np.log2(frequencies)), 255
    ).astype(np.uint8)
    return questions.select(["asker", "bucket"]).append_column(
        "classes", pack_binary(classes[key_indices], offsets)
    )


@dataclass(frozen=True)
class _ChunkProcessor:
    """Per-chunk processing steps. Requests depend only on the chunk's set of texts, so tasks are safe to retry."""

    width: int
    threshold: Fraction
    buckets: int

    def ask(self, chunk: pa.Table) -> pa.Table:
        _, hashes, _ = self._sets(chunk)
        keys, counts = np.unique(self._counting_keys(hashes), return_counts=True)
        buckets, sizes = np.unique(keys >> 32, return_counts=True)
        return pa.table(
            {
                "asker": pa.repeat(chunk["chunk"][0], len(buckets)),
                "bucket": buckets.astype(np.int32),
                "keys": pack_binary(keys.astype(np.uint32), sizes_to_offsets(sizes)),
                "counts": pack_binary(
                    counts.astype(np.uint32), sizes_to_offsets(sizes)
                ),
            }
        )

    def order(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        digests, hashes, sizes = self._sets(chunk)
        _, key_indices = np.unique(self._counting_keys(hashes), return_inverse=True)
        classes = unpack_binary(responses.sort_by("bucket")["classes"])[0][key_indices]
        text_indices = np.repeat(np.arange(len(sizes)), sizes)
        n_unique = np.bincount(text_indices[classes == 0], minlength=len(sizes))
        min_overlap = np.maximum(
            -(-sizes * self.threshold.numerator // self.threshold.denominator), 1
        )
        prefix_lengths = np.maximum(sizes - min_overlap + 1 - n_unique, 0)

        joinable = prefix_lengths > 0
        hashes, classes, text_indices = (
            values[joinable[text_indices]] for values in (hashes, classes, text_indices)
        )
        tokens = classes.astype(np.uint64) << _CLASS_SHIFT | hashes >> np.uint64(8)
        offsets = sizes_to_offsets(sizes * joinable)
        for start, end in pairwise(np.unique(offsets).tolist()):
            tokens[start:end].sort()
        prefixes = tokens[concat_ranges(offsets[:-1] + n_unique, prefix_lengths)].view(
            np.int64
        )
        parity = np.zeros((len(sizes), PARITY_WORDS), np.int64)
        bit_positions = hash_to_bucket(hashes, 64 * PARITY_WORDS)
        np.bitwise_xor.at(
            parity, (text_indices, bit_positions >> 6), 1 << (bit_positions & 63)
        )
        return pa.table(
            {
                "digest": digests,
                "size": sizes,
                "n_unique": n_unique,
                "prefix": pa.ListArray.from_arrays(
                    sizes_to_offsets(prefix_lengths), prefixes
                ),
                "parity": pa.ListArray.from_arrays(
                    sizes_to_offsets(PARITY_WORDS * joinable), parity[joinable].ravel()
                ),
                "tokens": pack_binary(tokens, offsets),
            }
        )

    def _sets(self, chunk: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        digests = pc.unique(chunk["digest"])
        texts = (
            chunk["text"].take(pc.index_in(digests, chunk["digest"])).combine_chunks()
        )
        batch_results = [
            compute_shingle_sets(texts[batch_slice], self.width)
            for batch_slice in slice_by_bytes(texts)
        ]
        return digests, *map(np.concatenate, zip(*batch_results, strict=True))

    def _counting_keys(self, hashes: np.ndarray) -> np.ndarray:
        return hash_to_bucket(hashes, self.buckets) << 32 | hashes.astype(np.uint32)
