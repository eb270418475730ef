"""Tests for in-place compaction of small files, including recovery from interrupted runs."""

from datetime import date
from math import ceil
from pathlib import Path

import pytest

from loadloom.functions.clock import DAY
from loadloom.queries import sql_parts as sql
from loadloom.queries import storage
from loadloom.schemas import HELD, RAW_READINGS
from loadloom.sources.compaction import compact
from loadloom.sources.warehouse import Table
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    create_df,
    run_sql,
    to_sorted_tuples,
)

YESTERDAY = date(2025, 3, 9)
TODAY = date(2025, 3, 10)


def held(spark, vm_id, window_starts, cpu=1.0):
    return create_df(
        spark,
        HELD.columns,
        [
            (
                timestamp_at(start),
                timestamp_at(start + 300),
                vm_id,
                cpu,
                timestamp_at(start),
            )
            for start in window_starts
        ],
    )


def list_partition_files(table, day="*", status="*"):
    return set(Path(table.path).glob(f"status={status}/window_date={day}/*.parquet"))


@pytest.fixture
def table(spark, warehouse):
    """Create a table with three accepted and two quarantined files per date.

    Yesterday's files have 20 rows each, and today's have one row each.
    """
    table = warehouse.table(HELD)
    append = table.run_writer()
    for vm_id, cpu in [("a", 1.0), ("A", NAN), ("é ", 3.0), ("b", None), ("c", None)]:
        append(held(spark, vm_id, range(-200, 10, 10), cpu).coalesce(1))
    return table


def simulate_interrupted_compaction(table, monkeypatch, lost_files):
    """Run compaction up to the overwrite of the table's partitions, then delete ``lost_files`` files and fail."""
    original_rewrite = Table.rewrite

    def failing_rewrite(target, df):
        if target != table:
            return original_rewrite(target, df)
        for path in sorted(list_partition_files(table, YESTERDAY, "accepted"))[
            :lost_files
        ]:
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rewrite", failing_rewrite)
        compact(table, TODAY)


def test_compaction_skips_open_partitions_and_is_idempotent(table):
    expected = table.read_all().toArrow()
    open_partition_files = list_partition_files(table, TODAY)
    assert to_sorted_tuples(compact(table, TODAY, rows_per_file=40)) == [
        ("accepted", YESTERDAY, True, 60, 3, 2),
        ("accepted", TODAY, False, 3, 3, 3),
        ("quarantined", YESTERDAY, True, 40, 2, 1),
        ("quarantined", TODAY, False, 2, 2, 2),
    ]
    files_after = list_partition_files(table)
    assert (
        len(files_after - open_partition_files) == 3
        and open_partition_files <= files_after
    )
    assert not list(Path(table.path, "_compacting").iterdir())
    for rows_per_file in (40, 1):
        compact(table, TODAY, rows_per_file)
        assert list_partition_files(table) == files_after
    assert_same_rows(table.read_all(), expected)


@pytest.mark.parametrize("lost_files", [0, 1, 3])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    table, monkeypatch, lost_files
):
    expected = table.read_all().toArrow()
    simulate_interrupted_compaction(table, monkeypatch, lost_files)
    assert table.read().count() == 63 - 20 * lost_files
    compact(table, TODAY)
    assert_same_rows(table.read_all(), expected)
    assert len(list_partition_files(table, YESTERDAY)) == 2


def test_recovery_preserves_later_partition_overwrite(spark, table, monkeypatch):
    simulate_interrupted_compaction(table, monkeypatch, lost_files=1)
    table.replace(held(spark, "rebuilt", [-DAY]))
    compact(table, TODAY)
    assert to_sorted_tuples(table.read_partitions([YESTERDAY]), "vm_id") == [
        ("rebuilt",)
    ]


def test_compaction_rejects_table_partitioned_by_batch(warehouse):
    with pytest.raises(ValueError, match="one partition level"):
        compact(warehouse.table(RAW_READINGS), TODAY)


def test_compaction_query_returns_all_rows_with_file_counts(spark, dataset_dir):
    result_df = storage.compact_result_table(spark, dataset_dir)
    assert_same_rows(
        result_df.select(*HELD.columns), run_sql(f"FROM {sql.STORED_HELD}", dataset_dir)
    )
    partition_stats = (
        result_df.groupBy("window_date", "finished", "files_before", "files_after")
        .count()
        .collect()
    )
    assert len(partition_stats) == len(
        {row.window_date for row in partition_stats}
    ) and {row.finished for row in partition_stats} == {True, False}
    for day, finished, files_before, files_after, row_count in partition_stats:
        assert finished == (day < TODAY) and (files_before > 1 or row_count < 20)
        assert files_after == (ceil(row_count / 500_000) if finished else files_before)
