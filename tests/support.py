"""Shared test helpers for locating datasets, comparing results and building small inputs."""

import gzip
import itertools
import os
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loadloom.schemas import RECEIVED_READING_FIELDS, TRACE_READING_FIELDS, build_schema
from loadloom.sources.dataset import TABLES

NAN = float("nan")
T0 = datetime(2025, 3, 10, tzinfo=UTC)
T0_SECONDS = int(T0.timestamp())


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the datasets sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``T0``."""
    return None if seconds is None else T0 + timedelta(seconds=seconds)


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.from_arrow(pq.read_table(f"{folder}/{name}.parquet")).create(name)
    for path in Path(folder).glob("*.parquet"):
        if path.stem not in TABLES:
            connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a dataset folder."""
    return _connect_duckdb(folder).sql(statement).to_arrow_table()


def _normalise_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    table = pa.table(columns, names=table.column_names)
    exact_columns = {
        name: table[name]
        for name in table.column_names
        if not pa.types.is_floating(table[name].type)
    }
    rounded_columns = {
        name: pc.round(table[name], 7)
        for name in table.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order can vary. Null and NaN are distinct.
    """
    actual = _normalise_rows(actual)
    expected = _normalise_rows(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), converting timestamps to seconds after ``T0``."""

    def normalise_value(value):
        return (value - T0).total_seconds() if isinstance(value, datetime) else value

    table = (df.select(*columns) if columns else df).toArrow()
    rows = (tuple(map(normalise_value, row.values())) for row in table.to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def create_df(spark: SparkSession, columns: dict, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), 2), build_schema(columns)
    )


_reading_id_counter = itertools.count()


def create_readings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build readings from ``(seconds after T0, vm_id, cpu)``, with increasing IDs and equal min, max and avg CPU."""
    readings = [
        (next(_reading_id_counter), timestamp_at(second), vm_id, cpu, cpu, cpu, T0)
        for second, vm_id, cpu in rows
    ]
    return create_df(spark, RECEIVED_READING_FIELDS, readings)


def create_trace_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a trace DataFrame from ``(trace_time, vm_id, cpu)``, with equal min, max and avg CPU."""
    return create_df(
        spark,
        TRACE_READING_FIELDS,
        [(time, vm_id, cpu, cpu, cpu) for time, vm_id, cpu in rows],
    )


def write_trace_file(folder: Path, file_number: str, lines: Iterable[str]) -> None:
    folder.mkdir(exist_ok=True)
    text = "".join(f"{line}\n" for line in lines)
    (folder / f"vm_cpu_readings-file-{file_number}.csv.gz").write_bytes(
        gzip.compress(text.encode())
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_stage_metrics(spark: SparkSession, job_group: str) -> list:
    """Return the metrics for every stage run by a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert stage_ids
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle records it writes."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return sum(
        stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, job_group)
    )
