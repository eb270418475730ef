import itertools
import random

import pytest
from pyspark.sql import functions as F

from loadloom.operators import pairs
from loadloom.queries import pairs as pair_queries
from loadloom.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    create_readings_df,
    run_sql,
    to_sorted_tuples,
)

SMALL_CASE = [
    (1, "a1", 10.0),
    (2, "a1", 20.0),
    (9, "a2", None),
    (10, "a3", 40.0),
    (5, "b1", 50.0),
]


def create_bucketed_readings(spark, buckets, machines):
    """Create ``buckets`` time buckets of ``machines`` readings each, with a unique VM ID per reading."""
    return spark.range(buckets * machines).select(
        F.col("id").alias("reading_id"),
        F.timestamp_seconds(F.col("id") % buckets * 10).alias("event_time"),
        F.sha2(F.col("id").cast("string"), 256).alias("vm_id"),
        (F.pmod(F.xxhash64("id"), 1_000_000) / 10_000).alias("avg_cpu"),
    )


def test_pairs_require_same_bucket_and_prefix(spark):
    readings_df = create_readings_df(spark, SMALL_CASE)
    assert to_sorted_tuples(pairs.pair_readings(readings_df)) == [
        (0, "a1", "a2", 10.0, 0.0),
        (0, "a1", "a2", 20.0, 0.0),
    ]
    assert to_sorted_tuples(pairs.pair_machines(readings_df)) == [
        (0, "a1", "a2", 15.0, 0.0)
    ]
    assert to_sorted_tuples(pairs.repeated_pair_keys(readings_df)) == [
        (0, "a1", "a2", 2, 1, 2)
    ]


def test_all_pairs_include_both_directions_and_ignore_prefix(spark):
    readings_df = create_readings_df(spark, SMALL_CASE)
    one_way = to_sorted_tuples(pairs.pair_readings(readings_df, prefix_length=0))
    mirrored = [(start, b, a, cpu_b, cpu_a) for start, a, b, cpu_a, cpu_b in one_way]
    assert len(one_way) == 5 and to_sorted_tuples(
        pairs.pair_all_readings(readings_df)
    ) == sorted(one_way + mirrored)


def test_estimates_join_cardinality(spark):
    estimates = to_sorted_tuples(
        pairs.estimate_pair_counts(create_readings_df(spark, SMALL_CASE))
    )
    assert estimates == [(0, 2, 3, 3.0, 5.0), (1, 3, 2, 1.0, 2.0), (2, 4, 1, 0.0, 0.0)]


@pytest.mark.parametrize(
    "operator, statement",
    [
        (pairs.pair_readings, pair_queries.PAIR_JOIN_SQL),
        (pairs.pair_all_readings, pair_queries.PAIR_JOIN_ALL_SQL),
        (pairs.pair_machines, pair_queries.PAIR_TABLE_SQL),
        (pairs.repeated_pair_keys, pair_queries.CHECK_PAIR_KEYS_SQL),
    ],
    ids=["readings", "all", "machines", "keys"],
)
def test_splitting_into_blocks_preserves_results(
    spark, awkward_dir, operator, statement
):
    assert_same_rows(
        operator(Dataset(spark, awkward_dir).readings, lane_rows=2),
        run_sql(statement, awkward_dir),
    )


def test_skewed_bucket_is_spread_across_partitions(spark):
    rows = [(random.Random(i).randrange(10), f"a{i:03}", float(i)) for i in range(300)]
    pairs_df = pairs.pair_readings(create_readings_df(spark, rows), lane_rows=16)
    expected = [(0, a[1], b[1], a[2], b[2]) for a, b in itertools.combinations(rows, 2)]
    assert to_sorted_tuples(pairs_df) == expected
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.45 * len(expected)


def test_all_pairs_compress_to_under_one_byte_per_row(spark, tmp_path):
    output_dir = tmp_path / "pairs"
    pairs.pair_all_readings(
        create_bucketed_readings(spark, buckets=2, machines=600)
    ).write.parquet(str(output_dir))
    row_count = spark.read.parquet(str(output_dir)).count()
    assert row_count == 2 * 600 * 599
    assert sum(file.stat().st_size for file in output_dir.glob("*.parquet")) < row_count


@pytest.mark.parametrize(
    "operator", [pairs.pair_readings, pairs.pair_all_readings], ids=["readings", "all"]
)
def test_partition_count_scales_with_pair_count(spark, operator):
    def count_partitions(buckets):
        same_prefix_df = create_bucketed_readings(
            spark, buckets, machines=256
        ).withColumn("vm_id", F.concat(F.lit("a"), "vm_id"))
        return operator(same_prefix_df).rdd.getNumPartitions()

    assert count_partitions(256) == 2 * count_partitions(128)


@pytest.mark.parametrize("count", [64, 65, 260])
@pytest.mark.parametrize("lane_rows", [pairs.ROWS_PER_BLOCK, 100, 20])
def test_all_pairs_preserve_duplicates_across_block_boundaries_and_hot_keys(
    spark, count, lane_rows
):
    rows = [
        (n % 10, "flood" if n % 4 == 0 else f"m{n % 50}", float(n % 3))
        for n in range(count)
    ]
    expected = [
        (0, a[1], b[1], a[2], b[2])
        for a, b in itertools.permutations(rows, 2)
        if a[1] != b[1]
    ]
    assert to_sorted_tuples(
        pairs.pair_all_readings(create_readings_df(spark, rows), lane_rows=lane_rows)
    ) == sorted(expected)


def test_incremental_pairs_can_be_mirrored(spark):
    readings_df = create_readings_df(
        spark, [(0, "a1", 1.0), (1, "a2", 2.0), (2, "a3", 3.0)]
    )
    pairs_df = pairs.pair_readings(
        readings_df, is_new=F.col("vm_id") == "a2", mirrored=True
    )
    assert to_sorted_tuples(pairs_df, "vm_id_a", "vm_id_b") == [
        ("a1", "a2"),
        ("a2", "a1"),
        ("a2", "a3"),
        ("a3", "a2"),
    ]


def test_hot_key_vm_is_not_compared_with_itself(spark):
    # A naive self-join of these readings would take about 10^11 comparisons.
    readings_df = spark.range(300_002).select(
        F.col("id").alias("reading_id"),
        F.timestamp_seconds(F.lit(0)).alias("event_time"),
        F.when(F.col("id") == 0, "a")
        .when(F.col("id") == 1, "az")
        .otherwise("am")
        .alias("vm_id"),
        F.lit(1.0).alias("avg_cpu"),
    )
    counts_df = pairs.pair_readings(readings_df).groupBy("vm_id_a", "vm_id_b").count()
    assert to_sorted_tuples(counts_df) == [
        ("a", "am", 300_000),
        ("a", "az", 1),
        ("am", "az", 300_000),
    ]


def test_peer_load_excludes_own_readings(spark):
    readings_df = create_readings_df(
        spark,
        [(0, "a", 90.0), (1, "b", 20.0), (2, "b", 40.0), (3, "c", 0.0), (10, "a", 5.0)],
    )
    assert to_sorted_tuples(pairs.compute_peer_load(readings_df)) == [
        (0, "a", 90.0, 2, 15.0, 30.0),
        (0, "b", 30.0, 2, 45.0, 90.0),
        (0, "c", 0.0, 2, 60.0, 90.0),
        (10, "a", 5.0, 0, None, None),
    ]
