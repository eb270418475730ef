"""Tests comparing the skew-safe primitives with plain Python reference implementations."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadloom.operators import ordering, sequences
from loadloom.operators.skew import lookup_side
from loadloom.runtime import overridden
from loadloom.schemas import INTEGER, REAL, TEXT
from tests.support import create_df, get_physical_plan, to_sorted_tuples

hypothesis_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def chunk_boundary_rows_strategy(chunk_width):
    position_strategy = st.builds(
        lambda chunk, offset: chunk * chunk_width + offset,
        st.integers(-2, 2),
        st.integers(-12, 12),
    )
    return st.lists(
        st.tuples(st.sampled_from("ab"), position_strategy), min_size=40, max_size=120
    )


def group_positions_by_key(rows):
    groups = itertools.groupby(sorted(rows), lambda row: row[0])
    return {key: [position for _, position in group] for key, group in groups}


def compute_expected_gaps(rows, gap_threshold):
    adjacent_pairs = (
        (key, *pair)
        for key, positions in group_positions_by_key(rows).items()
        for pair in itertools.pairwise(positions)
    )
    return [
        (key, start, end)
        for key, start, end in adjacent_pairs
        if end - start > gap_threshold
    ]


@hypothesis_settings
@given(rows=chunk_boundary_rows_strategy(3 * sequences.STEPS_PER_CHUNK))
def test_gaps_and_runs_across_chunk_boundaries(spark, rows):
    df = create_df(spark, {"key": TEXT, "at": INTEGER}, rows)
    assert to_sorted_tuples(
        sequences.find_gaps(df, ["key"], F.col("at"), 3)
    ) == compute_expected_gaps(rows, 3)
    expected = [
        (key, run[0], run[-1], len(run))
        for key, positions in group_positions_by_key(rows).items()
        for run in np.split(positions, np.flatnonzero(np.diff(positions) > 3) + 1)
    ]
    assert (
        to_sorted_tuples(sequences.find_consecutive_runs(df, ["key"], F.col("at"), 3))
        == expected
    )


def test_consecutive_run_spans_multiple_chunks(spark):
    length = 3 * sequences.STEPS_PER_CHUNK + 5
    df = spark.range(-7, length - 7).withColumn("total", F.lit(2))
    assert to_sorted_tuples(
        sequences.find_consecutive_runs(df, [], F.col("id"), 1, {"total": F.sum})
    ) == [(-7, length - 8, length, 2 * length)]


def test_counter_gaps_at_word_and_chunk_boundaries(spark):
    chunk_boundary = 64 * sequences.STEPS_PER_CHUNK
    missing = {-65, -1, 63, 64, *range(128, 256), chunk_boundary - 1, chunk_boundary}
    counters = (*range(-200, 400), *range(chunk_boundary - 70, chunk_boundary + 70))
    rows = [("a", counter) for counter in counters if counter not in missing] + [
        ("b", 5)
    ] * 2
    df = create_df(spark, {"key": TEXT, "at": INTEGER}, rows)
    assert to_sorted_tuples(
        sequences.find_counter_gaps(df, ["key"], F.col("at"))
    ) == compute_expected_gaps(rows, 1)


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed ``(key, value, id, number)`` rows, over a third of which share the same key and value."""
    rng = random.Random(1)
    rows = [("hot", 5.0)] * 900 + [
        (rng.choice(["hot", "é", "", "z"]), rng.uniform(0, 9)) for _ in range(1500)
    ]
    rng.shuffle(rows)
    return [
        (*row, row_id, row_id + rng.randrange(-50, 50))
        for row_id, row in enumerate(rows + [("lone", 1.0)])
    ]


def create_skewed_df(spark, rows):
    return create_df(
        spark, {"key": TEXT, "value": REAL, "id": INTEGER, "number": INTEGER}, rows
    )


def test_range_blocks_follow_sort_order_and_split_ties(spark, lopsided):
    blocks = [
        row[-1]
        for row in to_sorted_tuples(
            ordering.with_range_blocks(
                create_skewed_df(spark, lopsided), ["key", "value", "id"]
            )
        )
    ]
    assert blocks == sorted(blocks) and np.bincount(blocks).max() < len(lopsided) / 5


def test_range_blocks_scale_to_many_shuffle_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "10000"}):
        blocks = [
            block
            for _, block in to_sorted_tuples(
                ordering.with_range_blocks(spark.range(80_000), ["id"]).filter(
                    "block >= 0"
                )
            )
        ]
    assert blocks == [row_id // 2 for row_id in range(80_000)]


def test_global_row_index_and_running_max(spark, lopsided):
    df = create_skewed_df(spark, lopsided)
    sort_columns = ["key", "value", "id"]
    assert [
        row[-1]
        for row in to_sorted_tuples(
            ordering.with_global_row_index(df, sort_columns, "at")
        )
    ] == list(range(len(lopsided)))
    expected_maxima = [
        None,
        *itertools.accumulate((row[3] for row in sorted(lopsided)), max),
    ][:-1]
    assert [
        row[-1]
        for row in to_sorted_tuples(
            ordering.with_running_max(df, sort_columns, "number", "most")
        )
    ] == expected_maxima


def test_percentiles_are_exact_for_group_spanning_blocks(spark, lopsided):
    ranked_df = ordering.with_group_rank(
        create_skewed_df(spark, lopsided), "key", "value", "id"
    )
    quantiles = [0.0, 0.1, 0.5, 0.95, 1.0]
    results = (
        ranked_df.groupBy("key")
        .agg(*(ordering.percentile_of_ranked("value", q) for q in quantiles))
        .collect()
    )
    assert len(results) == 5
    for key, *actual in results:
        assert actual == pytest.approx(
            np.quantile([row[1] for row in lopsided if row[0] == key], quantiles)
        )


def test_lookup_is_broadcast_only_within_row_limit(spark):
    assert lookup_side(spark.range(0)) is None
    assert "LocalTableScan" in get_physical_plan(lookup_side(spark.range(10), limit=10))
    oversized_df = lookup_side(spark.range(11), limit=10)
    assert (
        "LocalTableScan" not in get_physical_plan(oversized_df)
        and oversized_df.count() == 11
    )
