"""Streaming jobs that build the result tables from readings, and the processor that runs three of them.

A window closes, and its state is evicted, when the latest reading is ``lateness`` seconds past the window's end. A
reading that arrives after that is dropped from closed windows but still counts in open ones.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import HOUR, add_seconds, floor_time
from loadloom.operators.cleaning import filter_identified, filter_valid_event_times
from loadloom.operators.codec import decode_events
from loadloom.operators.holds import (
    MAX_HOLD_SECONDS,
    HOLD_STEP_SECONDS,
    sample_hold_with_counts,
    sample_hold,
)
from loadloom.operators.pairs import (
    BUCKET_SECONDS,
    ROWS_PER_BLOCK,
    compute_bucket_means,
    self_join_bucket_means,
    pair_readings,
)
from loadloom.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_SIZE,
    WINDOW_SLIDE,
    moving_average,
    with_watermark,
)
from loadloom.runtime import cached
from loadloom.schemas import (
    AGGREGATES,
    BY_BATCH,
    BY_WINDOW_DATE,
    FLAG,
    HELD,
    INTEGER,
    PAIRS,
    REAL,
    TEXT,
    TIME,
    partition_by_period,
)
from loadloom.sources.database import Database
from loadloom.sources.topics import Topic
from loadloom.sources.warehouse import Table, Warehouse
from loadloom.streaming.landing import (
    INVALID_TIME_READINGS,
    quarantine_invalid_times_job,
)
from loadloom.streaming.runner import (
    Batch,
    StreamJob,
    WaitFunction,
    all_ended,
    run_jobs,
)
from loadloom.streaming.sinks import (
    BatchStateStore,
    KeyedTable,
    RunningTotals,
    idempotent_append_sink,
    batch_overwrite_sink,
)

READING_PAIRS = PAIRS.unchecked().variant(
    name="vm_reading_pairs", partitions=(BY_WINDOW_DATE, BY_BATCH), key=()
)

LIVE_AGGREGATES = AGGREGATES.unchecked().variant(
    name="vm_cpu_aggregates_live",
    adding={"cpu_sum": REAL, "cpu_count": INTEGER, "batch": TEXT},
    partitions=(partition_by_period("window_hour", "window_start", HOUR),),
    key=(*AGGREGATES.key, "batch"),
)

HELD_WITH_COUNTS = HELD.unchecked().variant(
    name="vm_metrics_held_counted", adding={"reading_count": INTEGER}
)

_BUFFERED_READING_FIELDS = {
    "event_time": TIME,
    "vm_id": TEXT,
    "avg_cpu": REAL,
    "reading_id": INTEGER,
    "is_new": FLAG,
}


def moving_average_job(
    readings: DataFrame,
    table: KeyedTable,
    lateness: int = ALLOWED_LATENESS,
    size: int = WINDOW_SIZE,
    slide: int = WINDOW_SLIDE,
) -> StreamJob:
    """Append each VM's sliding-window statistics as the windows close."""
    averages = moving_average(with_watermark(readings, lateness), size, slide)
    return StreamJob("moving_average", averages, idempotent_append_sink(table))


def sample_hold_job(
    readings: DataFrame,
    table: KeyedTable,
    lateness: int = ALLOWED_LATENESS,
    size: int = MAX_HOLD_SECONDS,
    slide: int = HOLD_STEP_SECONDS,
) -> StreamJob:
    """Append each VM's last known CPU as its windows close. Messages have no id, so ties go to the higher value."""
    held = sample_hold(
        with_watermark(readings, lateness), size, slide, tiebreak="avg_cpu"
    )
    return StreamJob("sample_hold", held, idempotent_append_sink(table))


def counted_hold_job(
    readings: DataFrame, table: KeyedTable, lateness: int = ALLOWED_LATENESS
) -> StreamJob:
    """Append sample-and-hold values, with each window's reading count, to a table like ``HELD_WITH_COUNTS``."""
    return StreamJob(
        "counted_hold",
        sample_hold_with_counts(with_watermark(readings, lateness)),
        idempotent_append_sink(table),
    )


def pair_table_job(
    readings: DataFrame,
    table: KeyedTable,
    lateness: int = ALLOWED_LATENESS,
    bucket: int = BUCKET_SECONDS,
    prefix_length: int = 1,
) -> StreamJob:
    """Append one row per VM pair when its time bucket closes.

    The state holds one mean per VM rather than the pairs. All means of a bucket are emitted in the same micro-batch,
    even if its readings arrived across several, so a self-join within that batch finds every pair.
    """
    append = idempotent_append_sink(table)

    def pair_and_append(batch: Batch) -> None:
        with cached(batch.rows) as means:
            append(replace(batch, rows=self_join_bucket_means(means, prefix_length)))

    return StreamJob(
        "pair_table",
        compute_bucket_means(with_watermark(readings, lateness), bucket),
        pair_and_append,
    )


def pair_join_job(
    readings: DataFrame,
    table: Table,
    lateness: int = ALLOWED_LATENESS,
    bucket: int = BUCKET_SECONDS,
    prefix_length: int = 1,
    lane_rows: int = ROWS_PER_BLOCK,
) -> StreamJob:
    """Append each pair of readings to a table like ``READING_PAIRS`` as soon as both have arrived.

    Each micro-batch is joined with itself and with the readings of open buckets, which are buffered between batches.
    A stream-stream join would have to fix its block partitioning on first start, and would compare every reading of
    a hot VM with all of that VM's other readings. Here each batch's blocks are derived from its group sizes.
    """
    write_pairs = batch_overwrite_sink(table)
    bucket_expiry_micros = F.unix_micros(
        add_seconds(floor_time("event_time", bucket), bucket + lateness)
    )

    def join_batch(batch: Batch) -> None:
        state_store = BatchStateStore(batch, _BUFFERED_READING_FIELDS)
        buffered_readings = state_store.received().withColumn("is_new", F.lit(False))
        max_event_micros = buffered_readings.agg(
            F.max(F.unix_micros("event_time"))
        ).first()[0]
        new_readings = batch.rows.withColumns(
            {"reading_id": F.monotonically_increasing_id(), "is_new": F.lit(True)}
        )
        all_readings = buffered_readings.unionByName(new_readings)
        active_readings = state_store.hand_on(
            all_readings
            if max_event_micros is None
            else all_readings.filter(bucket_expiry_micros > max_event_micros)
        )
        pairs = pair_readings(
            active_readings,
            bucket,
            prefix_length,
            lane_rows=lane_rows,
            is_new=F.col("is_new"),
        )
        write_pairs(replace(batch, rows=pairs))

    return StreamJob(
        "pair_join",
        filter_identified(readings).select("event_time", "vm_id", "avg_cpu"),
        join_batch,
    )


def open_live_averages(table: Table) -> RunningTotals:
    """Open a table like ``LIVE_AGGREGATES`` as moving averages, merged on read to one row per window and VM."""
    sums = dict.fromkeys(("cpu_sum", "cpu_count", "record_count"), F.sum)
    aggregations = {**sums, "window_end": F.max, "max_cpu": F.max, "min_cpu": F.min}
    return RunningTotals(
        table, aggregations, derived={"avg_cpu": F.try_divide("cpu_sum", "cpu_count")}
    )


def live_average_job(
    readings: DataFrame,
    table: Table,
    size: int = WINDOW_SIZE,
    slide: int = WINDOW_SLIDE,
) -> StreamJob:
    """Upsert every window a batch affects, regardless of lateness. Read the table with :func:`open_live_averages`."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return moving_average(
            batch_df,
            size,
            slide,
            cpu_sum=F.sum("avg_cpu"),
            cpu_count=F.count("avg_cpu"),
        )

    measures = readings.select("event_time", "vm_id", "min_cpu", "max_cpu", "avg_cpu")
    return StreamJob(
        "live_average", measures, open_live_averages(table).sink(aggregate_batch)
    )


def build_result_jobs(
    readings: DataFrame, store: Warehouse | Database, lateness: int = ALLOWED_LATENESS
) -> list[StreamJob]:
    """Build the jobs that populate the three result tables from a stream of readings."""
    return [
        moving_average_job(readings, store.table(AGGREGATES), lateness),
        pair_table_job(readings, store.table(PAIRS), lateness),
        sample_hold_job(readings, store.table(HELD), lateness),
    ]


def build_processor_jobs(
    messages: DataFrame,
    store: Warehouse | Database,
    lateness: int = ALLOWED_LATENESS,
    max_lead: int | None = None,
) -> list[StreamJob]:
    """Build the three jobs that feed the dashboard from one message stream, each writing to its own table.

    If ``max_lead`` is set, readings whose event time is more than that many seconds after their arrival time are
    filtered out, and a fourth job quarantines them in ``INVALID_TIME_READINGS``.
    """
    decoded = decode_events(messages)
    jobs = build_result_jobs(
        filter_valid_event_times(decoded, max_lead), store, lateness
    )
    if max_lead is not None:
        warehouse = store.quarantine if isinstance(store, Database) else store
        jobs.append(
            quarantine_invalid_times_job(
                decoded, warehouse.table(INVALID_TIME_READINGS), max_lead
            )
        )
    return jobs


def run_processor(
    topic: Topic,
    store: Warehouse | Database,
    checkpoints: str,
    every: int | None = 10,
    lateness: int = ALLOWED_LATENESS,
    max_lead: int | None = None,
    until: WaitFunction = all_ended,
) -> None:
    """Subscribe to a topic and keep the three tables up to date until interrupted, a job fails or ``until`` returns.

    If ``every`` is None, process the available input and stop, which suits scheduled runs.
    """
    messages = topic.subscribe(store.spark, checkpoints)
    run_jobs(
        build_processor_jobs(messages, store, lateness, max_lead),
        checkpoints,
        every,
        until=until,
    )
