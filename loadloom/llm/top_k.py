"""Exact top-k search by integer inner product over a bit-sliced index of quantised vectors.

The index is a table of segments, each holding the bit slices of a few thousand vectors. Segments are grouped into
shards and queries into blocks. Each task searches one shard for one query block, so its work and memory are bounded
regardless of the number of rows, queries or duplicate vectors. The per-shard top-k results are then merged.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.bit_slices import (
    select_top,
    slice_attributes,
    required_slice_count,
    to_bitmaps,
    weighted_sums,
)
from loadloom.operators.skew import top_k_per_group
from loadloom.runtime import materialize_with_metrics

_SEGMENT_SCHEMA = (
    "ids array<long>, attributes long, depth long, largest_norm double, slices binary"
)
_MATCH_SCHEMA = (
    "query_id long, query_hash long, vec_id long, high long, middle long, low long"
)
_SIGN_BIT = np.uint64(1 << 63)


@dataclass(frozen=True)
class BitSlicedIndex:
    """Materialised index segments, with their total vector count and quantisation scale."""

    segments: DataFrame
    n_vectors: int
    scale: int


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """Return ``(vec_id, vector)``, quantising each ``embedding`` component ``x`` to the 64-bit ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = F.forall(
        "embedding",
        lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)),
    )
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(F.col("vec_id").cast("long"), quantised.alias("vector"))


def build_index(
    vectors: DataFrame, scale: int, segment_rows: int = 8_192
) -> BitSlicedIndex:
    """Index the valid rows of ``vectors(vec_id, embedding)`` within their existing partitions, without a shuffle."""
    segments = quantise(vectors, scale).mapInArrow(
        partial(_build_segments, limit=segment_rows), _SEGMENT_SCHEMA
    )
    segments_with_id = segments.withColumn("segment", F.monotonically_increasing_id())
    materialised, metrics = materialize_with_metrics(
        segments_with_id, rows=F.coalesce(F.sum(F.size("ids")), F.lit(0))
    )
    return BitSlicedIndex(materialised, metrics["rows"], scale)


def search(
    index: BitSlicedIndex,
    queries: DataFrame,
    k: int,
    block_queries: int = 512,
    shard_rows: int = 65_536,
) -> DataFrame:
    """Return the top ``k`` matches for each of ``queries(vec_id, embedding)`` as ``(query_id, rank, vec_id, score)``.

    Ranks start at 1 and ties are broken by ascending id. If there are fewer than ``k`` candidates, all are returned.
    Rows with the query's own id are excluded. Duplicate indexed rows are ranked separately, while duplicate queries
    are deduplicated. Vectors of different lengths are zero-padded. A score that overflows 64 bits is ranked
    exactly but returned as null. See :func:`quantise` for which rows are dropped.
    """
    query_vectors, metrics = materialize_with_metrics(
        quantise(queries, index.scale).distinct(), rows=F.count("*")
    )
    n_blocks = max(-(-metrics["rows"] // block_queries), 1)
    n_shards = max(-(-index.n_vectors // shard_rows), 1)
    query_vectors = query_vectors.withColumn(
        "query_hash", F.xxhash64("vec_id", "vector")
    )
    by_block = query_vectors.withColumn(
        "block", F.pmod("query_hash", F.lit(n_blocks))
    ).withColumn("shard", _explode_range(n_shards))
    by_shard = index.segments.withColumn(
        "shard", F.pmod(F.xxhash64("segment"), F.lit(n_shards))
    )
    by_shard = by_shard.withColumn("block", _explode_range(n_blocks))
    tiles = by_block.groupBy("block", "shard").cogroup(
        by_shard.groupBy("block", "shard")
    )
    matches = tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k), _MATCH_SCHEMA
    )

    order_by = [F.desc("high"), F.desc("middle"), F.desc("low"), "vec_id"]
    top_matches = top_k_per_group(
        matches, ["query_id", "query_hash"], order_by, k, "rank"
    )
    middle, low = (
        F.col(name).bitwiseXOR(F.lit(-(1 << 63))) for name in ("middle", "low")
    )
    fits_in_long = (F.shiftright(low, 63) == middle) & (middle == F.col("high"))
    return top_matches.select(
        "query_id", "rank", "vec_id", F.when(fits_in_long, low).alias("score")
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _max_norm(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix, axis=1).max())


def _build_segments(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Build segments of at most ``limit`` rows, sorted by id so that ties resolve to the smallest id."""
    for batch in filter(len, batches):
        for row_indices in np.array_split(
            np.argsort(batch["vec_id"].to_numpy()), -(-len(batch) // limit)
        ):
            rows = batch.take(row_indices)
            matrix = _to_matrix(rows["vector"])
            slices = slice_attributes(matrix)
            n_attributes, depth, _ = slices.shape
            segment = {
                "ids": rows["vec_id"].to_numpy(),
                "attributes": n_attributes,
                "depth": depth,
            }
            segment |= {"largest_norm": _max_norm(matrix), "slices": slices.tobytes()}
            yield pa.RecordBatch.from_pylist([segment])


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return a shard's top ``k`` rows for each query in a block, with scores as three sortable int64 words."""
    query_ids = block["vec_id"].to_numpy()
    weights = _to_matrix(block["vector"])
    top_k = np.empty((5, 0), np.int64)
    for segment in shard.to_struct_array() if len(block) else ():
        vec_ids = segment["ids"].values.to_numpy()
        shape = segment["attributes"].as_py(), segment["depth"].as_py(), -1
        slices = np.frombuffer(segment["slices"].as_py(), "<u8").reshape(shape)
        scores = weighted_sums(
            slices,
            weights,
            required_slice_count(segment["largest_norm"].as_py() * _max_norm(weights)),
        )
        matches = select_top(scores, to_bitmaps(query_ids[:, None] != vec_ids), k)
        top_k = np.hstack(
            (
                top_k,
                [
                    matches.queries,
                    vec_ids[matches.rows],
                    *_to_sortable_words(matches.digits),
                ],
            )
        )
        query_indices, match_ids, high, middle, low = top_k
        top_k = top_k[:, np.lexsort((match_ids, ~low, ~middle, ~high, query_indices))]
        top_k = top_k[
            :, np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) < k
        ]
    query_indices, *columns = top_k
    column_names = ["query_id", "query_hash", "vec_id", "high", "middle", "low"]
    return pa.table(
        [
            query_ids[query_indices],
            block["query_hash"].to_numpy()[query_indices],
            *columns,
        ],
        column_names,
    )


def _to_sortable_words(bits: np.ndarray) -> np.ndarray:
    """Pack two's complement bits into three order-preserving int64 words, most significant first."""
    words = np.repeat(-bits[-1:], 3, axis=0)
    for position, bit in enumerate(bits[:-1]):
        words[2 - position // 64] ^= (bit ^ bits[-1]) << np.uint64(position % 64)
    words[1:] ^= _SIGN_BIT
    return words.view(np.int64)
