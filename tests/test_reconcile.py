"""Tests for reconciling the result tables and backfilling only the mismatched dates."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from loadloom.functions.clock import DAY, TimeRange
from loadloom.plans import backfill
from loadloom.plans.reconcile import count_differences, reconcile
from loadloom.schemas import AGGREGATES, PAIRS, RAW_READINGS, RESULT_TABLES
from tests.support import (
    NAN,
    T0,
    timestamp_at,
    create_df,
    create_readings_df,
    to_sorted_tuples,
)

YESTERDAY = date(2025, 3, 9)
TODAY = date(2025, 3, 10)


def test_count_differences_handles_float_tolerance_nan_and_null(spark):
    matching = [(1.0, 1.0000009), (NAN, NAN), (0.0, -0.0), (float("inf"), float("inf"))]
    mismatched = [(1.0, 1.000002), (NAN, 1.0), (1.0, NAN), (None, 1.0), (None, None)]

    def create_pairs_df(side_index, unmatched_row):
        rows = [
            (T0, "a", f"b{i}", 5.0, cpu_values[side_index])
            for i, cpu_values in enumerate(matching + mismatched)
        ]
        return create_df(spark, PAIRS.columns, [*rows, unmatched_row])

    stored_df = create_pairs_df(0, (timestamp_at(-10), "a", "b0", None, None))
    expected_df = create_pairs_df(1, (T0, "A", "b0", 5.0, 1.0))
    diff_df = count_differences(stored_df, expected_df, PAIRS.key, ["cpu_a", "cpu_b"])
    assert to_sorted_tuples(diff_df) == [(YESTERDAY, 0, 1, 0, 0), (TODAY, 1, 0, 4, 5)]


def test_backfill_repairs_date_without_rewriting_other_partitions(spark, warehouse):
    def list_other_partition_files():
        paths = (
            path
            for spec in RESULT_TABLES
            for path in warehouse.table(spec).read().inputFiles()
        )
        return {path for path in paths if str(YESTERDAY) not in path}

    def reconcile_table(spec):
        return to_sorted_tuples(
            reconcile(warehouse.table(spec).read(), backup_df, spec, time_range)
        )

    incorrect_df = create_readings_df(
        spark,
        [(-DAY - 600, "a", 1.0), (-5, "a", 1.0), (-5, "ab", 1.0), (600, "a", 1.0)],
    )
    correct_df = create_readings_df(
        spark, [(-DAY - 1, "a", 9.0), (-5, "a", 10.0), (5, "a", 30.0), (DAY, "a", 9.0)]
    )
    backfill.backfill(incorrect_df, warehouse)
    warehouse.table(RAW_READINGS).replace(
        correct_df.withColumn("batch", F.lit("loaded"))
    )
    time_range = TimeRange.of_dates(YESTERDAY, YESTERDAY)
    files_before = list_other_partition_files()
    backup_df = backfill.read_backup_readings(warehouse, time_range)
    assert {path.split("event_date=")[1][:10] for path in backup_df.inputFiles()} == {
        str(YESTERDAY),
        str(TODAY),
    }
    assert reconcile_table(AGGREGATES) == [(YESTERDAY, 0, 3, 0, 3)] and reconcile_table(
        PAIRS
    ) == [(YESTERDAY, 0, 1, 0, 0)]

    for _ in range(2):
        backfill.backfill_dates(warehouse, YESTERDAY, YESTERDAY)
        averages_df = warehouse.table(AGGREGATES).read_range(time_range)
        assert to_sorted_tuples(averages_df, "window_start", "avg_cpu") == [
            (-60, 10.0),
            (-40, 20.0),
            (-20, 20.0),
        ]
    assert list(map(reconcile_table, RESULT_TABLES)) == [
        [(YESTERDAY, 0, 0, 3, 0)],
        [],
        [(YESTERDAY, 0, 0, 30, 0)],
    ]
    assert list_other_partition_files() == files_before


def test_backfill_rejects_reversed_date_range(warehouse):
    with pytest.raises(ValueError, match="before the first"):
        backfill.backfill_dates(warehouse, TODAY, YESTERDAY)
