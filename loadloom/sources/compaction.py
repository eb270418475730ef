"""In-place compaction of the small files that micro-batches leave in a table's completed date partitions.

Spark overwrites a partition by deleting its directory and renaming another, so a crash in between would lose data.
Partitions are therefore backed up inside the table directory first, and the backup is deleted once compaction
succeeds. A run that finds a backup from an interrupted run restores any missing data before it starts. This requires
a file system with atomic directory renames, such as HDFS.
"""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loadloom.runtime import recovery_folder
from loadloom.schemas import DATE, SMALL_INTEGER, TEXT, build_schema
from loadloom.sources import files
from loadloom.sources.warehouse import Table, status_for_violation

ROWS_PER_FILE = 4_000_000

# (status, partition date)
PartitionKey = tuple[str, date]


def compact(
    table: Table, cutoff_date: date, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact partitions before ``cutoff_date`` into files of up to roughly ``rows_per_file`` rows. Data is unchanged.

    Later partitions, and those already within their target file count, are skipped. Returns one row per
    ``status`` and date, with ``finished``, ``row_count``, ``files_before`` and ``files_after``.
    """
    if [partition.kind for partition in table.spec.partitions] != [DATE]:
        raise ValueError(
            f"Compacting {table.spec.name} in place needs one partition level, a date"
        )
    _recover_interrupted_compaction(table.create())
    stats_before = _collect_partition_stats(table)
    completed_partitions = {
        (status, day)
        for status, day in stats_before
        if day is not None and day < cutoff_date
    }
    required_files = {
        key: ceil(stats_before[key].row_count / rows_per_file)
        for key in completed_partitions
    }
    target_counts = {
        key: count
        for key, count in required_files.items()
        if 0 < count < stats_before[key].file_count
    }
    stats_after = stats_before
    if target_counts:
        with recovery_folder(table.spark, _backup_path(table)) as path:
            backup = Table(table.spark, path, table.spec)
            backup.rewrite(_assign_rows_to_files(table, target_counts))
            table.rewrite(
                _assign_rows_to_files(backup, target_counts).repartitionById(
                    sum(target_counts.values()), "file_no"
                )
            )
        stats_after = stats_before | _collect_partition_stats(
            table, {day for _, day in target_counts}
        )
    report = [
        (
            *key,
            key in completed_partitions,
            stats_after[key].row_count,
            stats.file_count,
            stats_after[key].file_count,
        )
        for key, stats in stats_before.items()
    ]
    counts_ddl = "row_count long, files_before long, files_after long"
    return table.spark.createDataFrame(
        report,
        f"status string, {_date_partition_name(table)} date, finished boolean, {counts_ddl}",
    )


def _recover_interrupted_compaction(table: Table) -> None:
    """Restore the partitions that an interrupted run left incomplete, and mark its backup as processed."""
    spark = table.spark
    backup_root = _backup_path(table)
    for name in (
        files.list_names(spark, backup_root) if files.exists(spark, backup_root) else []
    ):
        if files.exists(spark, marker_path := f"{backup_root}/{name}/_settled"):
            continue
        backup = Table(spark, f"{backup_root}/{name}", table.spec).create()
        backup_stats = _collect_partition_stats(backup)
        table_stats = _collect_partition_stats(table, {day for _, day in backup_stats})
        if incomplete_partitions := [
            key
            for key in backup_stats
            if _has_lost_rows(table_stats.get(key), backup_stats[key])
        ]:
            table.rewrite(
                _assign_rows_to_files(backup, dict.fromkeys(incomplete_partitions, 1))
            )
        files.make_folder(spark, marker_path)


def _has_lost_rows(current: Row | None, backup: Row) -> bool:
    """Check a partition for data loss. One newer than its backup was compacted or rebuilt, so any row count is valid."""
    return current is None or (
        current.row_count < backup.row_count and current.written_at <= backup.written_at
    )


def _assign_rows_to_files(
    table: Table, file_counts: Mapping[PartitionKey, int]
) -> DataFrame:
    """Read the given partitions and assign each row a ``file_no``. Each partition has its own range of file numbers."""
    date_col = _date_partition_name(table)
    file_offsets = accumulate(file_counts.values(), initial=0)
    plan_df = table.spark.createDataFrame(
        [
            (*key, offset, count)
            for (key, count), offset in zip(file_counts.items(), file_offsets)
        ],
        build_schema(
            {
                "status": TEXT,
                date_col: DATE,
                "first_file": SMALL_INTEGER,
                "files": SMALL_INTEGER,
            }
        ),
    )
    df = table.read_partitions(day for _, day in file_counts).withColumn(
        "status", status_for_violation("violation")
    )
    # The plan has at most two rows per date, so it is safe to broadcast.
    return df.join(F.broadcast(plan_df), ["status", date_col]).withColumn(
        "file_no", _file_number(table)
    )


def _file_number(table: Table) -> Column:
    return F.col("first_file") + F.pmod(
        F.hash(*(table.spec.key or table.spec.columns)), "files"
    )


def _collect_partition_stats(
    table: Table, dates: set[date] | None = None
) -> dict[PartitionKey, Row]:
    return {
        (row.status, row[_date_partition_name(table)]): row
        for row in table.census(dates).collect()
    }


def _date_partition_name(table: Table) -> str:
    return table.spec.partitions[0].name


def _backup_path(table: Table) -> str:
    return f"{table.path}/_compacting"
