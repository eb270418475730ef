"""Best-fit packing, its lower bounds and the exchange between partitions."""

import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadloom.llm import queries
from loadloom.llm.bin_packing import best_fit_decreasing, lower_bound
from loadloom.llm.packing import assemble_sequences, split_documents, pack_pieces
from loadloom.llm.token_ids import resolve_vocabulary_path
from loadloom.runtime import overridden
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    load_dataset_rows,
    generate_prose,
    create_df,
)
from tests.support import data_dir, count_shuffled_rows, to_sorted_tuples

PACKING_CASE_STRATEGY = st.integers(1, 40).flatmap(
    lambda room: st.tuples(st.lists(st.integers(1, room), max_size=8), st.just(room))
)


@cache
def tokenizer():
    loaded = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.PACKING_TOKENIZER))
    )
    loaded.encode_special_tokens = True
    return loaded


def expected_pieces(texts, capacity):
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    choices = {
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )


def count_valid_sequences(placed, capacity):
    filled = defaultdict(int)
    for sequence, offset, length in to_sorted_tuples(
        placed, "sequence_id", "offset", "length"
    ):
        assert offset == filled[sequence]
        filled[sequence] += length
    assert max(filled.values()) <= capacity
    return len(filled)


@settings(deadline=None)
@given(PACKING_CASE_STRATEGY)
def test_the_optimum_lies_between_the_bound_and_best_fit(items):
    lengths = np.array(items[0], int)
    capacity = items[1]
    loads = []
    for length in sorted(lengths, reverse=True):
        tightest = max((load for load in loads if load + length <= capacity), default=0)
        loads.append(length + (loads.pop(loads.index(tightest)) if tightest else 0))
    packed = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    assert sorted(packed[packed > 0]) == sorted(loads)
    bound = lower_bound(*np.unique(lengths, return_counts=True), capacity)
    assert (
        lengths.sum() / capacity
        <= bound
        <= min_bin_count(items[0], capacity)
        <= len(loads)
    )


def test_the_bound_sees_more_than_the_total():
    assert lower_bound(np.array([350]), np.array([100]), 1024) == 50


def test_exchanges_save_sequences_and_certified_partitions_stay_out(spark):
    rng = random.Random(1)
    pieces = create_df(
        spark, [(rng.randint(15, 60),) for _ in range(3_000)], "length long"
    )
    plain, exchanged = (
        pack_pieces(pieces, 100, partition_size=60, max_exchanges=limit)
        for limit in (0, 3)
    )
    assert count_valid_sequences(exchanged.pieces, 100) < count_valid_sequences(
        plain.pieces, 100
    )
    assert to_sorted_tuples(exchanged.pieces, "length") == to_sorted_tuples(pieces)
    assert all(
        used >= bound
        for used, bound in to_sorted_tuples(
            exchanged.certificates, "n_sequences", "lower_bound"
        )
    )

    thirds = pack_pieces(
        create_df(spark, [(35,)] * 200, "length long"), 100, partition_size=60
    )
    assert all(
        step == 0 and used == bound
        for step, _, used, bound in to_sorted_tuples(thirds.certificates)
    )


def test_exchanges_go_on_for_as_long_as_they_save_sequences(spark):
    rng = random.Random(1)
    pieces = create_df(
        spark, [(rng.randint(15, 60),) for _ in range(30_000)], "length long"
    )
    stopped = pack_pieces(pieces, 100, partition_size=60, max_exchanges=4)
    finished = pack_pieces(pieces, 100, partition_size=60)
    assert count_valid_sequences(finished.pieces, 100) < count_valid_sequences(
        stopped.pieces, 100
    )
    assert to_sorted_tuples(finished.pieces, "length") == to_sorted_tuples(pieces)


def test_odd_texts_are_cut_packed_and_assembled(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" the" * n for n in (14, 15, 16, 31, 32)),
        generate_prose(0, 3_000),
    ]
    docs = create_docs_df(spark, texts).withColumns(
        {"length": F.lit(-1), "ids": F.lit("own")}
    )
    placed = pack_pieces(
        split_documents(
            docs, resolve_vocabulary_path(queries.PACKING_TOKENIZER), 16, 2
        ),
        16,
    ).pieces
    assert to_sorted_tuples(
        placed, "doc_id", "piece", "start", "length", "ids"
    ) == list(expected_pieces(texts, 16))
    sequences = dict(to_sorted_tuples(assemble_sequences(placed), "sequence_id", "ids"))
    assert len(sequences) == count_valid_sequences(placed, 16)
    for sequence, offset, ids in to_sorted_tuples(
        placed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence][4 * offset :].startswith(ids)


def test_repeated_rows_null_ids_unfit_lengths_and_empty_tables(spark):
    rows = [(None, 5, "k", 9)] * 4 + [
        (1, length, "k", 9) for length in (None, 0, 10, 11)
    ]
    placed = pack_pieces(
        create_df(spark, rows, "doc_id long, length int, key string, offset int"), 10
    ).pieces
    assert to_sorted_tuples(
        placed.filter("sequence_id IS NULL"), "length", "offset"
    ) == [(None, None), (0, None), (11, None)]
    assert count_valid_sequences(placed.filter("sequence_id IS NOT NULL"), 10) == 3
    assert to_sorted_tuples(placed, "key") == [("k",)] * 8
    assert queries.build_packing_plan(create_docs_df(spark, [])).isEmpty()


def test_full_pieces_are_placed_without_a_shuffle(spark):
    placed = pack_pieces(
        create_df(spark, [(10,)] * 500 + [(5,)] * 20, "length long"), 10
    ).pieces
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(spark, placed.collect) == 2 * 20
    assert count_valid_sequences(placed, 10) == 510


def test_a_tokenizer_that_cannot_be_memoised_by_word_is_refused(spark):
    with pytest.raises(ValueError, match="byte-level"):
        split_documents(
            create_docs_df(spark, []),
            resolve_vocabulary_path("word_bpe_49k.json"),
            16,
            2,
        )


def test_the_given_documents_pack_within_a_percent_of_the_bound(spark):
    placed = queries.packed_sequences(spark, data_dir("sf0.01"))
    expected = list(
        expected_pieces([row["text"] for row in load_dataset_rows("documents")], 1024)
    )
    found = to_sorted_tuples(placed, "doc_id", "piece", "start", "length", "ids_crc32")
    assert found == [(*piece[:4], zlib.crc32(piece[4])) for piece in expected]
    bound = lower_bound(
        *np.unique([piece[3] for piece in expected], return_counts=True), 1024
    )
    assert count_valid_sequences(placed, 1024) <= 1.01 * bound
