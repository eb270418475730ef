"""Tests for the JDBC sink, using Spark's bundled Derby database embedded in the test JVM."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from loadloom.functions.clock import TimeRange
from loadloom.plans.dashboard import refresh, refresh_from_store
from loadloom.queries.defaults import DEFAULT_DASHBOARD_RANGE
from loadloom.queries.streams import (
    STREAM_MOVING_AVERAGE_SQL,
    STREAM_PAIR_TABLE_SQL,
    STREAM_SAMPLE_HOLD_SQL,
)
from loadloom.schemas import AGGREGATES, RESULT_TABLES
from loadloom.sources.database import Database
from loadloom.sources.dataset import Dataset
from loadloom.streaming.processor import build_processor_jobs
from loadloom.streaming.replay import Deliveries, replay
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    create_df,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture
def database(spark, warehouse):
    return Database(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        warehouse,
        max_connections=2,
    )


def aggregates(spark, *rows):
    """Create a moving-average DataFrame from ``(start, vm_id, cpu)`` tuples."""
    records = [
        (timestamp_at(start), timestamp_at(60), vm_id, cpu, cpu, None, 1)
        for start, vm_id, cpu in rows
    ]
    return create_df(spark, AGGREGATES.columns, records)


def test_round_trip_preserves_values(spark, database):
    vm_ids = ["a", "a ", "A", "", " ", "o'brien", "é" * 255, "🖥" * 255]
    cpu_values = [0.1, NAN, float("inf"), float("-inf"), 1e-300, -1.0, 0.0, 100.5]
    df = aggregates(
        spark,
        *((0.000001, vm_id, cpu) for vm_id, cpu in zip(vm_ids, cpu_values)),
        (-77_400, "a", 1.0),
    )
    table = database.table(AGGREGATES)
    table.append(df)
    assert_same_rows(table.read(), df)
    assert table.read().filter(F.col("vm_id") == "a ").count() == 1


def test_append_is_idempotent_for_replayed_overlapping_and_empty_batches(
    spark, database, warehouse
):
    table = database.table(AGGREGATES)
    table.append(aggregates(spark))
    assert not database.has_table(AGGREGATES.name)
    batch_df = aggregates(
        spark, (0, "a", 1.0), (0, "a", 1.0), (0, "x" * 256, 1.0), (0, "no mean", None)
    )
    for df in (batch_df, batch_df, aggregates(spark, (0, "a", 9.0), (20, "a", 2.0))):
        table.append(df)
    assert to_sorted_tuples(table.read(), "window_start", "avg_cpu") == [
        (0, 1.0),
        (20, 2.0),
    ]
    assert to_sorted_tuples(
        warehouse.table(AGGREGATES).read_quarantine(), "violation"
    ) == [("long_vm_id",), ("null_avg_cpu",)]


def test_failed_write_raises_and_leaves_no_rows_or_staging_tables(spark, database):
    table = database.table(AGGREGATES)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.append(aggregates(spark, (0, "fine", 1.0), (0, "a", 1.0), (0, "a", 2.0)))
    table_names_df = database.reader(
        query="SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    ).load()
    assert table.read().isEmpty() and to_sorted_tuples(table_names_df) == [
        ("VM_CPU_AGGREGATES",)
    ]


def test_range_filter_is_pushed_down_to_database(spark, database):
    table = database.table(AGGREGATES)
    table.append(aggregates(spark, *((start, "a", 1.0) for start in (0, 20, 40, 60))))
    result_df = table.read_range(TimeRange(timestamp_at(20), timestamp_at(40)))
    assert to_sorted_tuples(result_df, "window_start") == [(20,), (40,)]
    assert "GreaterThanOrEqual(window_start" in get_physical_plan(result_df)


def test_read_partitions_are_balanced_despite_outlier_timestamp(spark, database):
    table = database.table(AGGREGATES)
    table.append(
        aggregates(
            spark,
            (-(10**9), "wrong clock", 1.0),
            *((20 * step, "a", 1.0) for step in range(99)),
        )
    )
    assert to_sorted_tuples(table.read().groupBy(F.spark_partition_id()).count()) == [
        (0, 50),
        (1, 50),
    ]


def test_standard_dialect_renders_timestamp_literals_and_ddl(spark, warehouse):
    postgres = Database(spark, "jdbc:postgresql://host/db", warehouse)
    assert (
        postgres.dialect.time_literal(1)
        == "TIMESTAMP WITH TIME ZONE '1970-01-01 00:00:00.000001+00:00'"
    )
    ddl = postgres.table(AGGREGATES).definition()
    assert '"window_start" TIMESTAMP WITH TIME ZONE NOT NULL' in ddl
    assert '"vm_id" VARCHAR(255) NOT NULL, "avg_cpu"' in ddl
    assert '"avg_cpu" DOUBLE PRECISION NOT NULL, "max_cpu" DOUBLE PRECISION,' in ddl
    assert ddl.endswith('PRIMARY KEY ("window_start", "vm_id"))')


def test_processor_writes_to_database(spark, database, awkward_dir):
    deliveries = Deliveries.messages_on_time(Dataset(spark, awkward_dir).messages)
    replay(deliveries, lambda df: build_processor_jobs(df, database))
    statements = (
        STREAM_MOVING_AVERAGE_SQL,
        STREAM_PAIR_TABLE_SQL,
        STREAM_SAMPLE_HOLD_SQL,
    )
    for spec, statement in zip(RESULT_TABLES, statements):
        assert_same_rows(database.table(spec).read(), run_sql(statement, awkward_dir))


@pytest.mark.parametrize("store", ["database", "warehouse"])
def test_dashboard_reads_from_database_or_warehouse(spark, awkward_dir, request, store):
    store = request.getfixturevalue(store)
    dataset = Dataset(spark, awkward_dir)
    source_tables = zip(
        RESULT_TABLES, (dataset.aggregates, dataset.pairs, dataset.held)
    )
    valid_dfs = [df.filter(spec.violation.isNull()) for spec, df in source_tables]
    for spec, df in zip(RESULT_TABLES, valid_dfs):
        store.table(spec).append(df)
    assert_same_rows(
        refresh_from_store(store, DEFAULT_DASHBOARD_RANGE.end),
        refresh(*valid_dfs, DEFAULT_DASHBOARD_RANGE.end),
    )
