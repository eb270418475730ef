"""Ingestion jobs for messages, readings and trace files. None uses a watermark, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.operators.cleaning import filter_identified, event_time_rejection_reason
from loadloom.operators.codec import decode_events, parse_messages, parse_trace_lines
from loadloom.schemas import (
    BY_BATCH,
    BY_EVENT_DATE,
    BY_TRACE_DAY,
    INTEGER,
    READING_FIELDS,
    REAL,
    TEXT,
    TIME,
    TableSpec,
)
from loadloom.sources.trace_files import with_line_numbers
from loadloom.sources.warehouse import Table
from loadloom.streaming.runner import Batch, StreamJob
from loadloom.streaming.sinks import RunningTotals, batch_overwrite_sink

READING_LOG = TableSpec(
    "vm_reading_log",
    {"reading_id": INTEGER, **READING_FIELDS},
    partitions=(BY_EVENT_DATE, BY_BATCH),
)

DISTINCT_READINGS = TableSpec(
    "vm_distinct_readings",
    READING_FIELDS,
    partitions=(BY_EVENT_DATE,),
    key=tuple(READING_FIELDS),
)

INVALID_TIME_READINGS = TableSpec(
    "vm_untimely_readings",
    {**READING_FIELDS, "arrived_at": TIME},
    partitions=(BY_BATCH,),
)

TICK_TOTALS = TableSpec(
    "vm_tick_totals",
    {
        "trace_time": INTEGER,
        "reading_count": INTEGER,
        "file_count": INTEGER,
        "avg_cpu": REAL,
        "max_cpu": REAL,
        "cpu_sum": REAL,
        "batch": TEXT,
    },
    partitions=(BY_TRACE_DAY,),
    key=("trace_time", "batch"),
)


def land_raw_job(messages: DataFrame, table: Table) -> StreamJob:
    """Store decoded messages for later backfills. Invalid messages are quarantined with their payload and offset."""
    return StreamJob("land_raw", parse_messages(messages), batch_overwrite_sink(table))


def log_readings_job(readings: DataFrame, table: Table) -> StreamJob:
    """Append identified readings to a ``READING_LOG`` table with exactly-once semantics."""
    return StreamJob(
        "log_readings", filter_identified(readings), batch_overwrite_sink(table)
    )


def quarantine_invalid_times_job(
    readings: DataFrame, table: Table, max_lead: int | None = None
) -> StreamJob:
    """Quarantine readings whose event time is invalid for watermarked jobs in an ``INVALID_TIME_READINGS`` table."""
    rejected = (
        filter_identified(readings)
        .withColumn("violation", event_time_rejection_reason(max_lead))
        .dropna(subset="violation")
    )
    return StreamJob("untimely", rejected, batch_overwrite_sink(table))


def drop_resent_job(messages: DataFrame, table: Table) -> StreamJob:
    """Deduplicate readings into a ``DISTINCT_READINGS`` table, no matter how late a duplicate arrives.

    A duplicate has the same event time as its original, so each batch is compared only with that time range of the
    table. Streaming state would either grow without bound or need to expire, which would drop late readings.
    """
    table.create()
    readings = filter_identified(decode_events(messages)).select(*READING_FIELDS)

    def insert_batch(batch: Batch) -> None:
        table.insert_missing(batch.rows.distinct(), distinct_keys=True)

    return StreamJob("drop_resent", readings, insert_batch)


def open_tick_totals(table: Table) -> RunningTotals:
    """Return the running totals backed by a ``TICK_TOTALS`` table. Reading them yields one row per tick."""
    aggregations = {
        "reading_count": F.sum,
        "file_count": F.sum,
        "cpu_sum": F.sum,
        "max_cpu": F.max,
    }
    return RunningTotals(
        table,
        aggregations,
        derived={"avg_cpu": F.col("cpu_sum") / F.col("reading_count")},
    )


def tick_totals_job(lines: DataFrame, table: Table, header: bool = True) -> StreamJob:
    """Incrementally update the totals of :func:`open_tick_totals` from ``stream_trace_lines``.

    If ``header`` is set, the first line of each file is skipped.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        readings = parse_trace_lines(with_line_numbers(batch_df, header)).filter(
            F.col("verdict") == "good"
        )
        return readings.groupBy("trace_time").agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.sum("avg_cpu").alias("cpu_sum"),
            F.max("max_cpu").alias("max_cpu"),
        )

    return StreamJob(
        "tick_totals", lines, open_tick_totals(table).sink(aggregate_batch)
    )
