"""Streaming queries that replay a full stored table through a job and read back its output.

The input arrives in two or more batches, and the job stops and restarts from its checkpoint between them.
"""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadloom.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, timestamp_literal
from loadloom.operators.audits import union_table_reports, summarise_table
from loadloom.operators.codec import decode_events
from loadloom.queries import sql_parts as sql
from loadloom.queries.defaults import create_warehouse
from loadloom.queries.readings import FORWARD_FILL_SQL, MOVING_AVERAGE_SQL
from loadloom.runtime import materialize
from loadloom.schemas import (
    AGGREGATES,
    HELD,
    MAX_ID_LENGTH,
    PAIRS,
    RAW_READINGS,
    RESULT_TABLES,
    SMALL_INTEGER,
    TableSpec,
)
from loadloom.sources.dataset import Dataset
from loadloom.sources.topics import RecordedTopic
from loadloom.sources.warehouse import Table, Warehouse
from loadloom.streaming import landing, monitoring, processor
from loadloom.streaming.replay import Deliveries, open_inbox, replay, replay_live
from loadloom.streaming.runner import StreamJob, wait_until_caught_up

# The time at which jobs are interrupted in the restart and lost-checkpoint scenarios.
RESTART_TIME = datetime(2025, 3, 9, 23, 50, tzinfo=UTC)

# Which late rows the watermark drops depends on batch boundaries, so batches cover fixed arrival-time intervals.
ARRIVAL_PERIOD = 6 * HOUR

# Ten minutes that stream_late_hold replays in one-minute batches, so late readings find only some windows still open.
MINUTE_BY_MINUTE = [
    RESTART_TIME + timedelta(minutes=minutes) for minutes in range(-5, 6)
]

# Seconds of messages already in the topic when the processor subscribes.
BACKLOG = 10 * MINUTE

JobBuilder = Callable[[DataFrame, Table], StreamJob]


def _replay_to_table(deliveries: Deliveries, job: JobBuilder, spec: TableSpec) -> Table:
    table = create_warehouse(deliveries.rows.sparkSession).table(spec)
    replay(deliveries, lambda stream: [job(stream, table)])
    return table


def _replay_messages(
    spark: SparkSession, data_dir: str, job: JobBuilder, spec: TableSpec
) -> DataFrame:
    deliveries = Deliveries.messages_on_time(Dataset(spark, data_dir).messages)
    table = _replay_to_table(
        deliveries, lambda messages, target: job(decode_events(messages), target), spec
    )
    return table.read().select(*spec.columns)


def _replay_with_quarantine(
    deliveries: Deliveries, job: JobBuilder, spec: TableSpec, run: Callable = replay
) -> DataFrame:
    """Replay readings through a watermarked job while a second job quarantines those dated before 1970."""
    warehouse = create_warehouse(deliveries.rows.sparkSession)
    table = warehouse.table(spec)
    quarantine = warehouse.table(landing.INVALID_TIME_READINGS)
    run(
        deliveries,
        lambda readings: [
            job(readings, table),
            landing.quarantine_invalid_times_job(readings, quarantine),
        ],
    )
    return table.read().select(*spec.columns)


def _replay_readings(
    spark: SparkSession, data_dir: str, job: JobBuilder, spec: TableSpec
) -> DataFrame:
    return _replay_with_quarantine(
        Deliveries.on_time(Dataset(spark, data_dir).readings), job, spec
    )


def _get_table_extents(warehouse: Warehouse) -> DataFrame:
    return union_table_reports(
        {
            spec.name: summarise_table(warehouse.table(spec).read())
            for spec in RESULT_TABLES
        }
    )


def stream_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the table of sliding-window CPU statistics.

    Each window is written once, when it closes. Windows still open at the end of the input are not written.
    """
    return _replay_messages(spark, data_dir, processor.moving_average_job, AGGREGATES)


STREAM_MOVING_AVERAGE_SQL = f"""
    FROM {sql.window_statistics_sql(sql.closed_windows_sql(sql.EVENTS, 60, 20))} WHERE avg_cpu IS NOT NULL AND length(vm_id) <= 255"""


def stream_sample_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the sample-and-hold table of last known CPU values.

    A window is written after it closes, so the table lags the stream by five and a half minutes.
    """
    return _replay_messages(spark, data_dir, processor.sample_hold_job, HELD)


STREAM_SAMPLE_HOLD_SQL = f"""
    FROM {sql.held_values_sql(sql.closed_windows_sql(sql.EVENTS, 300, 10), "avg_cpu")} WHERE length(vm_id) <= 255"""


def stream_pair_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the keyed table of VM pairs.

    Pairs are generated only after their window closes, which guarantees one row per key.
    """
    return _replay_messages(spark, data_dir, processor.pair_table_job, PAIRS)


STREAM_PAIR_TABLE_SQL = f"""
    FROM {sql.vm_pairs_sql(sql.closed_windows_sql(sql.EVENTS, 10, 10))}
    WHERE length(vm_id_a) <= 255 AND length(vm_id_b) <= 255"""


def stream_pair_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join the message stream into a table of reading pairs.

    Pairs are emitted immediately, without waiting for their window to close, so the table cannot have a unique key.
    """
    return _replay_messages(
        spark, data_dir, processor.pair_join_job, processor.READING_PAIRS
    )


STREAM_PAIR_JOIN_SQL = (
    f"FROM {sql.self_join_sql(sql.sliding_windows_sql(sql.EVENTS, 10, 10))}"
)


def stream_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three processor jobs across a restart and return each output table's row count and time range.

    This is the production path that feeds the dashboard. If one job fails, all three stop.
    """
    warehouse = create_warehouse(spark)
    deliveries = Deliveries.messages_on_time(Dataset(spark, data_dir).messages)
    replay(
        deliveries, lambda messages: processor.build_processor_jobs(messages, warehouse)
    )
    return _get_table_extents(warehouse)


STREAM_PROCESSOR_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, count(*) AS row_count, min(window_start) AS first_window,
               max(window_start) AS last_window
        FROM ({query})"""
    for spec, query in zip(
        RESULT_TABLES,
        (STREAM_MOVING_AVERAGE_SQL, STREAM_PAIR_TABLE_SQL, STREAM_SAMPLE_HOLD_SQL),
    )
)


def live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a live run in which the processor subscribes at the latest offset and consumes incoming messages.

    The topic is backed by a directory. Messages arrive as they did at the broker, including offset gaps and late
    data, one ``ARRIVAL_PERIOD`` at a time. Returns each table's row count and time range.
    """
    warehouse = create_warehouse(spark)
    with open_inbox(
        Deliveries.every(
            Dataset(spark, data_dir).messages, "arrived_at", ARRIVAL_PERIOD
        )
    ) as inbox:
        topic = RecordedTopic(inbox.folder, from_latest=True)
        processor.run_processor(
            topic, warehouse, inbox.checkpoints, every=0, until=inbox.deliver_all
        )
    return _get_table_extents(warehouse)


def _closed_window_keys_sql(readings: str) -> str:
    """Build SQL for the keys that a run over ``readings`` writes to each result table, with their ``record_count``."""
    return f"""(
        FROM (SELECT '{AGGREGATES.name}' AS table_name, window_start, vm_id, '' AS peer_id, record_count
              FROM {sql.window_statistics_sql(sql.closed_windows_sql(readings, 60, 20))} WHERE avg_cpu IS NOT NULL
              UNION ALL
              SELECT DISTINCT '{HELD.name}', make_timestamp(w), vm_id, '', NULL FROM {sql.closed_windows_sql(readings, 300, 10)}
              UNION ALL
              SELECT '{PAIRS.name}', window_start, vm_id_a, vm_id_b, NULL
              FROM {sql.vm_pairs_sql(sql.closed_windows_sql(readings, 10, 10))})
        WHERE length(vm_id) <= 255 AND length(peer_id) <= 255)"""


def stream_from_latest(
    spark: SparkSession, data_dir: str, backlog: int = BACKLOG
) -> DataFrame:
    """Start the processor at the latest offset of a non-empty topic and count its output rows per table and window.

    Messages from the first ``backlog`` seconds predate the subscription and are skipped. All others are processed:
    the first batch arrives while the processor is running, and each later batch while it is stopped.
    """
    messages = Dataset(spark, data_dir).messages
    warehouse = create_warehouse(spark)
    arrival_micros = F.unix_micros("arrived_at")
    is_backlog = (
        arrival_micros - F.lit(messages.agg(F.min(arrival_micros)).first()[0])
        < backlog * MICROS_PER_SECOND
    )
    with open_inbox(Deliveries.messages_on_time(messages.filter(~is_backlog))) as inbox:
        topic = RecordedTopic(inbox.folder, from_latest=True)
        batches = inbox.arrivals()

        def process_first_batch(queries: Sequence[StreamingQuery]) -> None:
            next(batches)
            wait_until_caught_up(queries)

        topic.publish(messages.filter(is_backlog))
        processor.run_processor(
            topic, warehouse, inbox.checkpoints, every=0, until=process_first_batch
        )
        for _ in batches:
            processor.run_processor(topic, warehouse, inbox.checkpoints, every=None)
    windows = union_table_reports(
        {
            spec.name: warehouse.table(spec).read().select("window_start")
            for spec in RESULT_TABLES
        }
    )
    return windows.groupBy("table_name", "window_start").agg(
        F.count("*").alias("row_count")
    )


STREAM_FROM_LATEST_SQL = f"""
    WITH counted AS MATERIALIZED (
        FROM {sql.EVENTS}
        WHERE epoch_us(arrived_at) >= (SELECT min(epoch_us(arrived_at)) FROM topic_messages) + 600000000)
    SELECT table_name, window_start, count(*) AS row_count FROM {_closed_window_keys_sql("counted")} GROUP BY ALL"""


def stream_lost_checkpoint(
    spark: SparkSession, data_dir: str, lost_at: datetime = RESTART_TIME
) -> DataFrame:
    """Simulate checkpoint loss by rerunning the three jobs from the first reading against their existing tables.

    Existing rows are unchanged, and rows with duplicate keys are quarantined. Returns one row per table and run, with
    the run's ``refused_rows`` and the table's ``row_count`` and total ``record_count`` after that run.
    """
    readings = Dataset(spark, data_dir).readings.filter(
        F.length("vm_id") <= MAX_ID_LENGTH
    )
    warehouse = replace(create_warehouse(spark), strict_keys=True)
    runs = Deliveries.on_time(
        readings.filter(F.col("arrived_at") < timestamp_literal(lost_at)), 1
    ), Deliveries.on_time(readings)
    reports = []
    for run_no, deliveries in enumerate(runs, start=1):
        # Each replay uses its own source and checkpoints.
        replay_live(
            deliveries, lambda stream: processor.build_result_jobs(stream, warehouse)
        )
        totals = union_table_reports(
            {
                spec.name: _compute_key_totals(warehouse.table(spec))
                for spec in RESULT_TABLES
            }
        )
        reports.append(materialize(totals.withColumn("run_no", F.lit(run_no))))
    previously_rejected = F.lag("refused_so_far", default=0).over(
        Window.partitionBy("table_name").orderBy("run_no")
    )
    rejected_count = (F.col("refused_so_far") - previously_rejected).alias(
        "refused_rows"
    )
    return reduce(DataFrame.union, reports).select(
        "table_name", "run_no", rejected_count, "row_count", "record_total"
    )


def _compute_key_totals(table: Table) -> DataFrame:
    is_valid = F.isnull("violation")
    record_total = F.lit(None).cast("long")
    if "record_count" in table.spec.columns:
        record_total = F.coalesce(
            F.sum(F.when(is_valid, F.col("record_count"))), F.lit(0)
        )
    return table.read_all().agg(
        F.count_if(F.col("violation") == "repeated_key").alias("refused_so_far"),
        F.count_if(is_valid).alias("row_count"),
        record_total.alias("record_total"),
    )


STREAM_LOST_CHECKPOINT_SQL = f"""
    WITH streamed AS (FROM {sql.READINGS} WHERE length(vm_id) <= 255),
    early AS (FROM streamed WHERE epoch_us(arrived_at) < epoch_us(TIMESTAMP '2025-03-09 23:50:00')),
    offers AS (
        SELECT *, row_number() OVER (PARTITION BY table_name, window_start, vm_id, peer_id ORDER BY run) = 1 AS stored
        FROM (SELECT *, 1 AS run FROM {_closed_window_keys_sql("early")} UNION ALL SELECT *, 2 FROM {_closed_window_keys_sql("streamed")}))
    SELECT table_name, run_no, count(*) FILTER (run = run_no AND NOT stored) AS refused_rows,
           count(*) FILTER (run <= run_no AND stored) AS row_count,
           CASE WHEN table_name = '{AGGREGATES.name}'
                THEN coalesce(sum(record_count) FILTER (run <= run_no AND stored), 0)::BIGINT END AS record_total
    FROM (SELECT table_name, unnest([1, 2]) AS run_no
          FROM unnest({[spec.name for spec in RESULT_TABLES]}) tables(table_name))
    LEFT JOIN offers USING (table_name) GROUP BY table_name, run_no"""


def stream_land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream decoded messages into the date-partitioned raw table.

    The job has no watermark, so backfills can recover the late data that the windowed jobs dropped.
    """
    deliveries = Deliveries.as_arrived(Dataset(spark, data_dir).messages)
    return (
        _replay_to_table(deliveries, landing.land_raw_job, RAW_READINGS)
        .read()
        .drop("batch")
    )


STREAM_LAND_RAW_SQL = f"""
    SELECT event_time, vm_id, min_cpu, max_cpu, avg_cpu, event_time::DATE AS event_date
    FROM {sql.EVENTS} WHERE avg_cpu IS NOT NULL AND length(vm_id) <= 255"""


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings in the stream.

    Producer retries create duplicates, which would otherwise bias averages and multiply pairs.
    """
    deliveries = Deliveries.as_arrived(Dataset(spark, data_dir).messages)
    return (
        _replay_to_table(deliveries, landing.drop_resent_job, landing.DISTINCT_READINGS)
        .read()
        .drop("event_date")
    )


STREAM_DROP_RESENT_SQL = (
    f"SELECT DISTINCT event_time, vm_id, min_cpu, max_cpu, avg_cpu FROM {sql.EVENTS}"
)


def stream_resume(
    spark: SparkSession, data_dir: str, restart_time: datetime = RESTART_TIME
) -> DataFrame:
    """Stop and resume the moving-average job with windows open; ``run_no`` identifies the run that wrote each row.

    A third run follows, which finds no new input and writes nothing.
    """
    run_numbers = itertools.count(1)

    def build_job_with_run_no(readings: DataFrame, table: Table) -> StreamJob:
        job = processor.moving_average_job(readings, table)
        return replace(
            job, rows=job.rows.withColumn("run_no", F.lit(next(run_numbers)))
        )

    spec = AGGREGATES.unchecked().variant(adding={"run_no": SMALL_INTEGER})
    boundaries = [timestamp_literal(restart_time), timestamp_literal(datetime.max)]
    return _replay_with_quarantine(
        Deliveries(Dataset(spark, data_dir).readings, "event_time", boundaries),
        build_job_with_run_no,
        spec,
    )


STREAM_RESUME_SQL = f"""
    SELECT *, CASE WHEN epoch_us(window_end) + 30000000 <= (
                  SELECT max(t) FROM {sql.READINGS} WHERE t < epoch_us(TIMESTAMP '2025-03-09 23:50:00')
              ) THEN 1 ELSE 2 END AS run_no
    FROM {sql.window_statistics_sql(sql.closed_windows_sql(sql.READINGS, 60, 20))}"""


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average over readings in actual arrival order, so the watermark drops some late ones.

    Comparing the result with ``moving_average`` shows the watermark's effect on the output when each batch covers one
    ``ARRIVAL_PERIOD``. The late-reading audit gives an upper bound on the data loss with shorter batches.
    """
    deliveries = Deliveries.every(
        Dataset(spark, data_dir).readings, "arrived_at", ARRIVAL_PERIOD
    )
    averages = _replay_with_quarantine(
        deliveries, processor.moving_average_job, AGGREGATES.unchecked(), replay_live
    )
    return averages.drop("max_cpu", "min_cpu")


def stream_late_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the last known CPU value and reading count per window from readings in actual arrival order.

    The watermark applies per window: a reading that is minutes late still counts in any of its 30 windows still open.
    """
    deliveries = Deliveries.every(
        Dataset(spark, data_dir).readings,
        "arrived_at",
        ARRIVAL_PERIOD,
        MINUTE_BY_MINUTE,
    )
    return _replay_with_quarantine(
        deliveries, processor.counted_hold_job, processor.HELD_WITH_COUNTS, replay_live
    )


def stream_moving_average_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the moving-average table from readings in actual arrival order.

    A window is visible as soon as it has a reading, rather than 90 seconds after it starts.
    """
    deliveries = Deliveries.as_arrived(Dataset(spark, data_dir).readings, 3)
    # Partition by date, because a replayed batch spans days whereas a live batch spans minutes.
    spec = processor.LIVE_AGGREGATES.variant(partitions=AGGREGATES.partitions)
    table = _replay_to_table(deliveries, processor.live_average_job, spec)
    return processor.open_live_averages(table).read().select(*AGGREGATES.columns)


STREAM_MOVING_AVERAGE_UPDATES_SQL = MOVING_AVERAGE_SQL


def stream_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill streamed readings onto a regular time grid.

    Readings from other VMs advance the watermark, so a VM's last value is still emitted while it is not reporting.
    """
    return _replay_readings(
        spark, data_dir, monitoring.forward_fill_job, monitoring.FILLED_SERIES
    )


STREAM_FORWARD_FILL_SQL = f"""
    FROM ({FORWARD_FILL_SQL}) WHERE epoch_us(grid_time) < (SELECT max(t) FROM {sql.NON_NULL_CPU_READINGS}) - 30000000"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting sessions that were closed by an inactivity gap.

    Each row indicates that a VM has stopped or lost its agent.
    """
    return _replay_readings(
        spark, data_dir, monitoring.sessions_job, monitoring.SESSIONS
    )


STREAM_REPORTING_SESSIONS_SQL = f"""
    WITH steps AS (SELECT vm_id, t, t - lag(t) OVER (PARTITION BY vm_id ORDER BY t) AS step FROM {sql.READINGS}),
    numbered AS (
        SELECT *, count(*) FILTER (step > 300000000) OVER (PARTITION BY vm_id ORDER BY t) AS stretch FROM steps)
    SELECT vm_id, make_timestamp(min(t)) AS first_seen, make_timestamp(max(t)) AS last_seen, count(*) AS reading_count
    FROM numbered GROUP BY vm_id, stretch HAVING max(t) <= (SELECT max(t) FROM steps) - 330000000"""


def stream_high_cpu_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear alerts as CPU moving averages cross 80 percent.

    Only state changes are written, so a VM with sustained high CPU triggers a single alert.
    """
    return _replay_readings(spark, data_dir, monitoring.alerts_job, monitoring.ALERTS)


STREAM_HIGH_CPU_ALERTS_SQL = f"""
    SELECT vm_id, window_start, CASE WHEN round(avg_cpu, 6) >= 80 THEN 'raised' ELSE 'cleared' END AS alert, avg_cpu
    FROM {sql.window_statistics_sql(sql.closed_windows_sql(sql.VALID_READINGS, 60, 20))}
    QUALIFY alert <> lag(alert, 1, 'cleared') OVER (PARTITION BY vm_id ORDER BY window_start)"""


def stream_top_vms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top VMs by CPU over the last 30 minutes, as of the end of the stream.

    Clients read ten precomputed rows instead of each aggregating 30 minutes of windows.
    """
    deliveries = Deliveries.as_arrived(Dataset(spark, data_dir).readings)
    return monitoring.read_ranking(
        _replay_to_table(deliveries, monitoring.ranking_job, monitoring.RANKING)
    )


_RECENT_WINDOWS = f"""(
    FROM {sql.window_statistics_sql(sql.closed_windows_sql(sql.VALID_READINGS, 60, 20))}
    WHERE epoch_us(window_start) >= (SELECT max(t) FROM {sql.VALID_READINGS}) - 1800000000)"""

STREAM_TOP_VMS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY round(avg_cpu, 6) DESC, vm_id))::INT AS place, *
    FROM {sql.ranking(_RECENT_WINDOWS)}"""
