"""Packing documents into training sequences by best fit (Ding et al., 2024), with certified repacking.

Pieces are dealt evenly to partitions of bounded size. Each partition is packed by best-fit decreasing and compared
with a lower bound. One that meets its bound is provably optimal and is left alone. The others pool the pieces of
their unfilled sequences, which are dealt anew and packed again, until no gap is left or nothing more is saved.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from loadloom.llm.bin_packing import best_fit_decreasing, lower_bound
from loadloom.llm.tasks import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    to_struct_array,
    unpack_binary,
    make_arrow_udf,
    sanitise_text,
)
from loadloom.llm.token_ids import (
    TOKEN_ID_DTYPE,
    TOKENIZER_BATCH_BYTES,
    CachingChunkEncoder,
)
from loadloom.runtime import materialize_with_metrics

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_PLACEMENT_SCHEMA = "key long, length long, sequence_id long, offset long, partition long, lower_bound long, loose boolean"


@dataclass(frozen=True)
class Packing:
    """The placed pieces, and ``(exchange, partition, n_sequences, lower_bound)`` for every partition ever packed."""

    pieces: DataFrame
    certificates: DataFrame


def _encode(tokenizer: Tokenizer, chunks: list[str]) -> list[list[int]]:
    # This setting does not survive pickling.
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
    ]


class _DocumentSplitter:
    def __init__(self, tokenizer: Tokenizer, capacity: int, end_id: int):
        split = tokenizer.pre_tokenizer
        by_pattern = (
            isinstance(split, pre_tokenizers.ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
        )
        if not by_pattern or tokenizer.normalizer is not None:
            raise ValueError(
                "Packing needs a byte-level tokenizer that neither normalises nor prefixes texts"
            )
        self._memo = CachingChunkEncoder(partial(_encode, tokenizer))
        self._capacity = capacity
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids, offsets = unpack_binary(self._memo(texts), TOKEN_ID_DTYPE)
        ids = np.insert(ids, offsets[1:], self._end_id)
        totals = np.diff(offsets) + 1
        counts = -(-totals // self._capacity)
        piece = concat_ranges(np.zeros_like(counts), counts)
        ends = (
            np.repeat(totals - (counts - 1) * self._capacity, counts)
            + piece * self._capacity
        )
        lengths = np.minimum(ends, self._capacity)
        contents = pack_binary(ids, sizes_to_offsets(lengths))
        pieces = to_struct_array(
            piece=piece.astype(np.int32),
            start=ends - lengths,
            length=lengths,
            ids=contents,
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(counts), pieces)


def split_documents(
    docs: DataFrame, tokenizer_file: str | PathLike, capacity: int, end_id: int
) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: the tokens of each row's ``text`` and ``end_id``, cut to fit.

    Only documents over ``capacity`` are cut: into full pieces, but for the first, which takes what is over. Pieces
    count from 0, ``start`` is the number of ids before one, and ``ids`` are little-endian unsigned 32-bit integers.
    A null or empty text gives ``end_id`` alone. The spelling of a special token in a text is ordinary text.
    """
    cutter = _DocumentSplitter(
        Tokenizer.from_file(str(tokenizer_file)), capacity, end_id
    )
    cut = make_arrow_udf(
        docs.sparkSession, cutter, _PIECES_SCHEMA, TOKENIZER_BATCH_BYTES
    )
    return docs.select("doc_id", F.inline_outer(cut(sanitise_text("text"))))


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = 32_768,
    max_exchanges: int | None = None,
) -> Packing:
    """Place every row of ``pieces``, by its ``length``, in as few sequences of ``capacity`` as the method finds.

    Adds ``sequence_id`` and ``offset``, gapless from 0, replacing columns of those names; all others pass through,
    so drop wide ones that are not needed. Every row is placed, repeated or not. One whose length is null or not
    from 1 to ``capacity`` fits nowhere and gets nulls. Rows are dealt by their position in the stored input, so no
    id or source can crowd a partition, and which pieces share a sequence depends on how the input is split.

    Exchanges go on until no gap is left or one saves no sequence, unless the caller sets ``max_exchanges``.
    """
    carried = pieces.drop("sequence_id", "offset")
    length = F.col("length")
    numbered = carried.select(
        F.monotonically_increasing_id().alias("key"), length, F.struct("*").alias("row")
    )
    is_short = length.between(1, capacity - 1)
    stored, seen = materialize_with_metrics(numbered, short=F.count_if(is_short))

    loose = stored.filter(is_short).select(
        "key", length.cast("long"), F.col("key").alias("sequence_id")
    )
    places, certificates = _repack_until_certified(
        loose, seen["short"], capacity, partition_size, max_exchanges
    )
    is_full = length == capacity
    packed = (
        stored.filter(is_short)
        .join(places, "key", "left")
        .select("row.*", "sequence_id", "offset")
    )
    # A full piece is a sequence by itself, so its tokens need not travel to meet a place.
    alone = stored.filter(length.isNull() | ~is_short).select(
        "row.*",
        F.when(is_full, F.col("key")).alias("sequence_id"),
        F.when(is_full, 0).alias("offset"),
    )
    return Packing(packed.union(alone), certificates)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """``(sequence_id, ids, doc_ids, offsets)``: the tokens of each sequence, and whose pieces start where."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        placed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "parts.ids", F.lit(b""), lambda before, ids: F.concat(before, ids)
        ).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _repack_until_certified(
    loose: DataFrame,
    n_loose: int,
    capacity: int,
    partition_size: int,
    max_exchanges: int | None,
) -> tuple[DataFrame, DataFrame]:
    """The final ``(key, sequence_id, offset)`` of pieces that start in a sequence each, and all certificates."""

    def repack(partition: pa.Table) -> pa.Table:
        return _repack_partition(partition, capacity)

    opens = F.col("offset") == 0
    is_loose = F.col("loose")
    exchanges, sequences_before = [], n_loose
    for exchange in count():
        # Whole sequences are dealt, so that a partition can keep its old packing if the new one is worse.
        dealt = loose.withColumn(
            "partition",
            _hash_partition_id("sequence_id", exchange, -(-n_loose // partition_size)),
        )
        places, seen = materialize_with_metrics(
            dealt.groupBy("partition").applyInArrow(repack, _PLACEMENT_SCHEMA),
            sequences=F.count_if(opens),
            loose=F.count_if(is_loose),
            loose_sequences=F.count_if(is_loose & opens),
        )
        exchanges.append(places.withColumn("exchange", F.lit(exchange)))
        if (
            not seen["loose"]
            or seen["sequences"] == sequences_before
            or exchange == max_exchanges
        ):
            break
        loose = places.filter(is_loose).select("key", "length", "sequence_id")
        n_loose = seen["loose"]
        sequences_before = seen["loose_sequences"]
    history = reduce(DataFrame.unionByName, exchanges)
    final = history.filter(~is_loose | (F.col("exchange") == len(exchanges) - 1))
    certificates = history.groupBy("exchange", "partition").agg(
        F.count_if(opens).alias("n_sequences"),
        F.max("lower_bound").alias("lower_bound"),
    )
    return final.select("key", "sequence_id", "offset"), certificates


def _hash_partition_id(column: str, seed: int, partitions: int) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(max(partitions, 1)))


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition. A sequence is named after the key of one of its pieces, which makes the name unique."""
    partition = partition.sort_by("key")
    keys, lengths, before = (
        partition[name].to_numpy() for name in ("key", "length", "sequence_id")
    )
    packings = (keys[best_fit_decreasing(lengths, capacity)], before)
    sequences = min(packings, key=lambda packing: len(np.unique(packing)))
    order = np.lexsort((-lengths, sequences))
    keys = keys[order]
    lengths = lengths[order]
    sequences = sequences[order]
    _, firsts, sizes = np.unique(sequences, return_index=True, return_counts=True)
    starts = sizes_to_offsets(lengths)[:-1]
    bound = lower_bound(*np.unique(lengths, return_counts=True), capacity)
    unfilled = np.repeat(np.add.reduceat(lengths, firsts) < capacity, sizes)
    return pa.table(
        {
            "key": keys,
            "length": lengths,
            "sequence_id": sequences,
            "offset": starts - np.repeat(starts[firsts], sizes),
            "partition": partition["partition"],
            "lower_bound": np.full(len(keys), bound),
            "loose": unfilled & (len(firsts) > bound),
        }
    )
