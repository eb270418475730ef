"""Tests for bit-sliced top-k search against an integer-arithmetic reference."""

import math

import numpy as np
import pytest

from loadloom.llm import queries
from loadloom.llm.bit_slices import (
    select_top,
    slice_attributes,
    required_slice_count,
    to_bitmaps,
    weighted_sums,
)
from loadloom.llm.top_k import build_index, search
from tests.llm.support import create_df
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(rows, k):
    non_null_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None and vector is not None and None not in vector
    ]
    quantised_rows = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in non_null_rows
        if all(map(math.isfinite, vector))
    ]
    for query_id, query in sorted(set(quantised_rows)):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantised_rows
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(scores[:k], 1):
            yield query_id, rank, vec_id, (
                -neg_score if -(2**63) <= -neg_score < 2**63 else None
            )


@pytest.mark.parametrize(
    ("rows", "magnitude", "k"), [(1, 1, 3), (64, 1, 5), (65, 40, 70), (300, 1 << 24, 7)]
)
def test_bitmap_arithmetic_and_selection(rows, magnitude, k):
    rng = np.random.default_rng(rows)
    vectors, weights = (
        rng.integers(-magnitude, magnitude + 1, (count, 9)) for count in (rows, 11)
    )
    scores = weights @ vectors.T
    n_slices = required_slice_count(np.abs(scores).max())
    actual = select_top(
        weighted_sums(slice_attributes(vectors), weights, n_slices),
        to_bitmaps(np.ones_like(scores)),
        k,
    )
    expected = np.sort(np.argsort(-scores, axis=1, kind="stable")[:, :k])
    assert [
        sorted(actual.rows[actual.queries == query]) for query in range(11)
    ] == expected.tolist()
    bit_weights = np.append(2 ** np.arange(n_slices - 1), -(2 ** (n_slices - 1)))
    assert np.array_equal(
        bit_weights @ actual.digits.astype(int), scores[actual.queries, actual.rows]
    )


def test_breaks_ties_across_segments_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-2, 3, (150, 3)) / 64).tolist() + [[0.5, 0.0, 0.0]] * 75
    rows = list(zip(rng.permutation(225).tolist(), vectors, strict=True))
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA)
    result_df = search(
        build_index(vectors_df, 64, segment_rows=30),
        vectors_df,
        8,
        block_queries=60,
        shard_rows=70,
    )
    assert to_sorted_tuples(result_df) == list(brute_force_top_k(rows, 8))
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_handles_edge_case_vectors_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (0, [1.0, -0.25]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 0.0]),
        (5, []),
    ]
    rows += [(None, [1.0, 1.0]), (6, [0.5]), (6, [0.5]), (-20, [-(2.0**-10), 2.0, 3.0])]
    rows += [(7, [2.0**40, 1.0]), (8, [2.0**41, 0.0]), (9, [-(2.0**50), 0.0])]
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "'own' AS vector", "1 AS score", "2 AS rank"
    )
    assert to_sorted_tuples(
        search(build_index(vectors_df, 64), vectors_df, 20)
    ) == list(brute_force_top_k(rows, 20))


def test_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search(build_index(vectors_df, 64), queries_df, 3).isEmpty()


def test_nearest_embeddings_match_reference_sql_on_sample_dataset(spark):
    result_df = queries.nearest_embeddings(spark, data_dir("sf0.1"))
    assert_same_rows(
        result_df, run_sql(queries.NEAREST_EMBEDDINGS_SQL, data_dir("sf0.1"))
    )
