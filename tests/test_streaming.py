"""Streaming job tests that feed in one hand-built batch at a time, restarting the job after each."""

import json
import os
import re
from collections import Counter
from dataclasses import replace
from itertools import groupby
from math import comb
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loadloom.functions.clock import period_index
from loadloom.operators import pairs
from loadloom.operators.cleaning import filter_identified
from loadloom.operators.codec import decode_events
from loadloom.queries import sql_parts as sql
from loadloom.queries import streams
from loadloom.queries.health import LATE_READING_AUDIT_SQL
from loadloom.runtime import overridden, task_count
from loadloom.schemas import (
    AGGREGATES,
    HELD,
    MESSAGE_FIELDS,
    PAIRS,
    RAW_READINGS,
    RECEIVED_READING_FIELDS,
    TEXT,
    build_schema,
)
from loadloom.sources.dataset import Dataset
from loadloom.sources.topics import FolderTopic, RecordedTopic
from loadloom.sources.trace_files import stream_trace_lines
from loadloom.streaming import landing, monitoring, processor
from loadloom.streaming.progress import ProgressLogListener
from loadloom.streaming.replay import Deliveries, replay_live
from loadloom.streaming.runner import StreamJob, run_jobs
from loadloom.streaming.sinks import skip_failed_batches
from tests.support import (
    T0,
    T0_SECONDS,
    assert_same_rows,
    timestamp_at,
    data_dir,
    create_df,
    get_physical_plan,
    create_readings_df,
    run_sql,
    to_sorted_tuples,
    write_trace_file,
)


class StreamHarness:
    """Manage a Parquet source directory and the checkpoints of the jobs that read it."""

    def __init__(self, spark, folder, columns=RECEIVED_READING_FIELDS):
        self.spark = spark
        self.inbox = str(folder / "inbox")
        self.checkpoints = str(folder / "checkpoints")
        Path(self.inbox).mkdir()
        self.stream = spark.readStream.schema(build_schema(columns)).parquet(self.inbox)

    def add(self, rows):
        (
            create_readings_df(self.spark, rows) if isinstance(rows, list) else rows
        ).write.mode("append").parquet(self.inbox)

    def run(self, job, *batches, restarts=0):
        for batch in batches:
            self.add(batch)
            run_jobs([job], self.checkpoints, restarts=restarts)

    def state(self, job, **options):
        return (
            self.spark.read.format("statestore")
            .options(**options)
            .load(f"{self.checkpoints}/{job.name}")
        )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def inject_transient_sink_failure(job, before_failing=None):
    """Return a copy of the job whose sink fails on the first attempt at each batch, after a full or partial write."""
    attempted_batch_ids = set()

    def flaky_sink(batch):
        if batch.number in attempted_batch_ids:
            return job.sink(batch)
        attempted_batch_ids.add(batch.number)
        job.sink(replace(batch, rows=batch.rows.where(before_failing or "true")))
        raise OSError("disk full")

    return replace(job, sink=flaky_sink)


def test_late_reading_counts_only_in_open_windows(feed, warehouse):
    table = warehouse.table(AGGREGATES)
    job = processor.moving_average_job(feed.stream, table)
    feed.run(job, [(5, "a", 10.0), (100, "a", 20.0), (101, "a", 30.0)])
    feed.run(job, [(6, "a", 40.0), (45, "a", 50.0), (1000, "z", 0.0)])
    assert to_sorted_tuples(
        table.read(), "window_start", "avg_cpu", "record_count"
    ) == [
        *((start, 10.0, 1) for start in (-40, -20, 0)),
        *((start, 50.0, 1) for start in (20, 40)),
        *((start, 25.0, 2) for start in (60, 80, 100)),
    ]
    assert set(to_sorted_tuples(feed.state(job), "key.vm_id")) == {("z",)}


def test_run_without_new_input_writes_nothing(feed, warehouse):
    table = warehouse.table(AGGREGATES)
    job = processor.moving_average_job(feed.stream, table)
    feed.run(job, [(0, "a", 1.0), (50, "a", 1.0)])
    paths_before = sorted(Path(table.path).rglob("*"))
    run_jobs([job], feed.checkpoints)
    assert (
        to_sorted_tuples(table.read(), "window_end") == [(20,)]
        and sorted(Path(table.path).rglob("*")) == paths_before
    )


def test_arrival_order_replay_drops_only_late_readings(spark, dataset_dir):
    bounds_sql = f"""
        SELECT make_timestamp(w) AS window_start, vm_id, count(*) AS most, avg(avg_cpu) AS full_mean,
               count(*) FILTER (reading_id NOT IN (SELECT reading_id FROM ({LATE_READING_AUDIT_SQL}))) AS least
        FROM {sql.closed_windows_sql(sql.READINGS, 60, 20)} GROUP BY ALL"""
    actual_pdf = streams.stream_late_readings(spark, dataset_dir).toArrow().to_pandas()
    actual_pdf["window_start"] = actual_pdf.window_start.dt.tz_convert(None)
    merged_pdf = actual_pdf.merge(
        run_sql(bounds_sql, dataset_dir).to_pandas(), how="outer", validate="one_to_one"
    )
    assert (
        merged_pdf.record_count.fillna(0)
        .between(merged_pdf.least, merged_pdf.most)
        .all()
    )
    complete_pdf = merged_pdf[merged_pdf.record_count == merged_pdf.most]
    assert len(complete_pdf) < len(
        merged_pdf
    ) and complete_pdf.avg_cpu.to_numpy() == pytest.approx(
        complete_pdf.full_mean.to_numpy(), nan_ok=True
    )


def test_dropped_late_readings_are_independent_of_shuffle_partitions_and_file_layout(
    spark, tmp_path
):
    source_dir = data_dir("sf0.01")
    Dataset(spark, source_dir).readings.repartition(7).write.parquet(
        f"{tmp_path}/vm_readings.parquet"
    )
    results = []
    for partitions, input_dir in (("2", source_dir), ("16", str(tmp_path))):
        with overridden(spark, {"spark.sql.shuffle.partitions": partitions}):
            results.append(streams.stream_late_readings(spark, input_dir))
    assert_same_rows(*results)


def test_live_run_drops_readings_only_from_windows_closed_on_arrival(spark):
    source_dir, max_event_time, watermarked_rows = data_dir("sf0.01"), 0, []
    arrival_period = period_index("arrived_at", streams.ARRIVAL_PERIOD)
    readings = filter_identified(decode_events(Dataset(spark, source_dir).messages))
    rows = to_sorted_tuples(
        readings.select(
            arrival_period, F.unix_seconds("event_time"), "vm_id", F.isnull("avg_cpu")
        )
    )
    for _, batch in groupby(rows, itemgetter(0)):
        watermarked_rows += [(*reading, max_event_time - 30) for _, *reading in batch]
        max_event_time = max(watermarked_rows)[0]

    def get_expected_window_keys(size, slide, require_cpu=False):
        return {
            (end, vm_id)
            for event_time, vm_id, cpu_is_null, watermark in watermarked_rows
            for end in range(
                event_time - event_time % slide + size,
                max(event_time, watermark),
                -slide,
            )
            if end <= max_event_time - 30
            and len(vm_id) <= 255
            and not (require_cpu and cpu_is_null)
        }

    group_sizes = Counter(
        (end, vm_id[:1]) for end, vm_id in get_expected_window_keys(10, 10)
    )
    assert dict(
        to_sorted_tuples(streams.live_run(spark, source_dir), "table_name", "row_count")
    ) == {
        AGGREGATES.name: len(get_expected_window_keys(60, 20, require_cpu=True)),
        PAIRS.name: sum(comb(vm_count, 2) for vm_count in group_sizes.values()),
        HELD.name: len(get_expected_window_keys(300, 10)),
    }
    assert not spark.streams.active


def test_sample_hold_and_forward_fill_apply_late_reading_to_open_windows(
    feed, warehouse
):
    held_table = warehouse.table(HELD)
    filled_table = warehouse.table(monitoring.FILLED_SERIES)
    jobs = [
        processor.sample_hold_job(feed.stream, held_table),
        monitoring.forward_fill_job(feed.stream, filled_table),
    ]
    for batch in ([(45, "z", 0.0)], [(5, "a", 1.0), (1000, "z", 0.0)]):
        feed.add(batch)
        run_jobs(jobs, feed.checkpoints)
    open_window_ends = [(end,) for end in range(20, 301, 10)]
    assert (
        to_sorted_tuples(held_table.read().where("vm_id = 'a'"), "window_end")
        == open_window_ends
        and len(open_window_ends) == 29
    )
    assert (
        to_sorted_tuples(filled_table.read().where("vm_id = 'a'"), "grid_time")
        == open_window_ends
    )


def test_checkpoint_loss_does_not_duplicate_keys(spark, warehouse):
    table = warehouse.table(AGGREGATES)
    readings = create_readings_df(
        spark, [(second, "a", 1.0) for second in (0, 100, 200, 300, 400)]
    )
    for cutoff in (200, 400):
        deliveries = Deliveries.every(
            readings.where(F.col("event_time") <= timestamp_at(cutoff)),
            "event_time",
            200,
        )
        replay_live(
            deliveries,
            lambda stream: [processor.moving_average_job(stream, table, size=20)],
        )
    assert to_sorted_tuples(table.read_all(), "window_start", "violation") == [
        (start, None) for start in (0, 100, 200, 300)
    ]


def test_strict_keys_quarantines_existing_keys_and_inserts_new_ones(spark, warehouse):
    table = replace(warehouse, strict_keys=True).table(AGGREGATES)
    for cpu_by_vm in ({"a": 1.0, "b": None}, {"a": 2.0, "b": 2.0, "c": 2.0}):
        readings = create_readings_df(
            spark, [*((0, *reading) for reading in cpu_by_vm.items()), (50, "z", 0.0)]
        )
        replay_live(
            Deliveries(readings, "event_time", []),
            lambda stream: [processor.moving_average_job(stream, table)],
        )
    assert to_sorted_tuples(table.read(), "vm_id", "avg_cpu") == [
        ("a", 1.0),
        ("b", 2.0),
        ("c", 2.0),
    ]
    assert to_sorted_tuples(table.read_quarantine(), "vm_id", "violation") == [
        ("a", "repeated_key"),
        ("b", "null_avg_cpu"),
    ]


def test_sample_hold_includes_readings_only_in_windows_open_for_their_batch(
    spark, dataset_dir
):
    minute_boundaries = [
        int(boundary.timestamp()) for boundary in streams.MINUTE_BY_MINUTE
    ]
    expected_sql = f"""
        WITH batched AS (
            SELECT *, epoch_us(arrived_at) // 1000000 AS second,
                   second // {streams.ARRIVAL_PERIOD} + len([cut FOR cut IN {minute_boundaries} IF cut <= second]) AS batch
            FROM {sql.READINGS}),
        watermarks AS (
            SELECT batch, max(max(t)) OVER (ORDER BY batch ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS newest
            FROM batched GROUP BY batch),
        taken AS (
            FROM {sql.closed_windows_sql("batched", 300, 10)} JOIN watermarks USING (batch)
            WHERE newest IS NULL OR e + 30000000 > newest)
        FROM {sql.held_values_sql("taken", "reading_id")}
        JOIN (SELECT make_timestamp(w) AS window_start, vm_id, count(*) AS reading_count FROM taken GROUP BY ALL)
        USING (window_start, vm_id)"""
    assert_same_rows(
        streams.stream_late_hold(spark, dataset_dir), run_sql(expected_sql, dataset_dir)
    )


def test_pre_epoch_reading_is_quarantined(feed, warehouse):
    table = warehouse.table(landing.INVALID_TIME_READINGS)
    feed.run(
        landing.quarantine_invalid_times_job(feed.stream, table),
        [(-T0_SECONDS - 1, "a", 1.0), (-T0_SECONDS, "b", 1.0)],
    )
    assert to_sorted_tuples(table.read_all(), "vm_id", "violation") == [
        ("a", "event_time_before_1970")
    ]


def test_delivery_range_filters_are_pushed_down(spark):
    readings = Dataset(spark, data_dir("sf0.001")).readings
    deliveries = list(Deliveries.on_time(readings, 3))
    assert all(
        re.search(
            r"PushedFilters: .*(LessThan|GreaterThanOrEqual)\(event_time",
            get_physical_plan(df),
        )
        for df in deliveries
    )
    assert sum(delivery.count() for delivery in deliveries) == readings.count()


def test_sample_hold_orders_by_event_time_across_batches(feed, warehouse):
    table = warehouse.table(HELD)
    job = processor.sample_hold_job(feed.stream, table, size=30, slide=30)
    feed.run(
        job,
        [(20, "a", 2.0)],
        [(10, "a", 9.0), (20, "a", 1.0), (25, "a", None), (1000, "z", 0.0)],
    )
    assert to_sorted_tuples(
        table.read(), "window_start", "cpu_held", "last_event_time"
    ) == [(0, 2.0, 25)]


def test_pair_join_accepts_30s_late_drops_45s_late_and_evicts_old_state(
    feed, warehouse
):
    table = warehouse.table(processor.READING_PAIRS)
    job = inject_transient_sink_failure(processor.pair_join_job(feed.stream, table))
    feed.run(
        job,
        [(-5, "a1", 5.0), (1, "a1", 10.0), (2, "a1", 20.0), (39, "z", 0.0)],
        restarts=1,
    )
    feed.run(
        job,
        [(9, "a2", None), (10, "a3", 4.0), (-6, "a2", 1.0), (100, "z", 0.0)],
        restarts=1,
    )
    feed.run(job, [(3, "a4", 1.0)], [(101, "z", 0.0)], restarts=1)
    assert to_sorted_tuples(table.read(), *PAIRS.columns) == [
        (0, "a1", "a2", 10.0, 0.0),
        (0, "a1", "a2", 20.0, 0.0),
    ]
    state_df = feed.spark.read.parquet(f"{feed.checkpoints}/{job.name}/carry")
    assert set(to_sorted_tuples(state_df, "event_time")) == {(100,), (101,)}


def test_pair_join_spreads_skewed_bucket_with_hot_keys_across_tasks(
    spark, feed, warehouse
):
    table = warehouse.table(processor.READING_PAIRS)
    job = processor.pair_join_job(feed.stream, table, lane_rows=50)
    skewed_rows = [(i % 10, f"a{i}", float(i)) for i in range(200)]
    skewed_rows += [(5, "am", 1.0)] * 500 + [(6, "af", float(i)) for i in range(80)]
    with overridden(spark, {"spark.sql.shuffle.partitions": "12"}):
        feed.run(job, skewed_rows[::2], skewed_rows[1::2])
    assert_same_rows(
        table.read().select(*PAIRS.columns),
        pairs.pair_readings(create_readings_df(spark, skewed_rows)),
    )
    assert all(
        len(list(batch_dir.glob("*.parquet"))) >= 12
        for batch_dir in Path(table.path).glob("*/*/batch=*")
    )


def test_pair_join_with_zero_prefix_length_pairs_all_vms(spark, feed, warehouse):
    table = warehouse.table(processor.READING_PAIRS)
    batches = [(1, "a", 10.0), (2, "", None)], [(3, "b", 30.0), (10, "c", 1.0)]
    feed.run(processor.pair_join_job(feed.stream, table, prefix_length=0), *batches)
    expected = pairs.pair_all_readings(
        create_readings_df(spark, [*batches[0], *batches[1]])
    )
    assert_same_rows(pairs.add_reversed_pairs(table.read()), expected)


def test_replay_splits_large_table_into_more_deliveries_with_same_result(
    spark, warehouse
):
    source_dir = data_dir("sf0.001")
    table = warehouse.table(AGGREGATES.unchecked())
    readings = Dataset(spark, source_dir).readings
    deliveries = Deliveries.along(
        readings,
        "event_time",
        rows_per_task=readings.count() // (4 * task_count(spark)),
    )
    assert (
        len(deliveries) >= 4
        and max(delivery.count() for delivery in deliveries) < readings.count() / 3
    )
    replay_live(
        deliveries, lambda stream: [processor.moving_average_job(stream, table)]
    )
    expected = run_sql(
        f"FROM {sql.window_statistics_sql(sql.closed_windows_sql(sql.READINGS, 60, 20))}",
        source_dir,
    )
    assert_same_rows(table.read().select(*AGGREGATES.columns), expected)


def test_dropped_late_reading_is_logged(spark, feed, warehouse, caplog):
    listener = ProgressLogListener()
    spark.streams.addListener(listener)
    try:
        job = processor.moving_average_job(feed.stream, warehouse.table(AGGREGATES))
        feed.run(job, [(1000, "a", 1.0)], [(0, "a", 1.0)])
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        spark.streams.removeListener(listener)
    assert "moving_average dropped 3 updates" in caplog.text


def test_pair_key_is_written_once_when_bucket_spans_batches(feed, warehouse):
    table = warehouse.table(PAIRS)
    job = inject_transient_sink_failure(processor.pair_table_job(feed.stream, table))
    feed.run(job, [(1, "a1", 10.0), (9, "a2", None)], restarts=2)
    feed.run(job, [(2, "a1", 20.0), (3, "a" * 256, 1.0), (40, "z", 0.0)], restarts=2)
    assert to_sorted_tuples(table.read(), *PAIRS.columns) == [
        (0, "a1", "a2", 15.0, 0.0)
    ]
    assert (
        to_sorted_tuples(table.read_quarantine(), "violation")
        == [("long_vm_id_b",)] * 2
    )


def test_partial_batch_write_raises_and_completes_on_restart(feed, warehouse):
    table = warehouse.table(landing.READING_LOG)
    job = inject_transient_sink_failure(
        landing.log_readings_job(feed.stream, table), before_failing="vm_id = 'a'"
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        feed.run(job, [(0, "a", 1.0), (0, "a", 1.0), (0, "b", None), (-1, "c", 1.0)])
    assert table.read().count() == 2 and not list(
        Path(feed.checkpoints, job.name, "commits").glob("[0-9]*")
    )
    run_jobs([job], feed.checkpoints)
    assert to_sorted_tuples(table.read(), "vm_id") == [("a",), ("a",), ("b",), ("c",)]


def test_new_checkpoint_does_not_overwrite_batches_from_old_checkpoint(
    spark, tmp_path, warehouse
):
    table = warehouse.table(landing.READING_LOG)
    for name in ("old", "new"):
        (tmp_path / name).mkdir()
        feed = StreamHarness(spark, tmp_path / name)
        feed.run(landing.log_readings_job(feed.stream, table), [(0, name, 1.0)])
    assert to_sorted_tuples(table.read(), "vm_id") == [("new",), ("old",)]


def test_skip_failed_batches_continues_after_sink_errors(feed, warehouse):
    table = warehouse.table(AGGREGATES)
    job = processor.moving_average_job(feed.stream, table)

    def flaky_sink(batch):
        if batch.number < 2:
            raise OSError("disk full")
        job.sink(batch)

    feed.run(
        replace(job, sink=skip_failed_batches(flaky_sink)),
        [(0, "lost", 1.0), (100, "kept", 1.0)],
        [(1000, "z", 1.0)],
    )
    assert set(to_sorted_tuples(table.read(), "vm_id")) == {("kept",)}


def test_failing_job_stops_other_jobs(spark, feed, warehouse):
    healthy_job = processor.moving_average_job(feed.stream, warehouse.table(AGGREGATES))
    failing_job = inject_transient_sink_failure(
        landing.log_readings_job(feed.stream, warehouse.table(landing.READING_LOG))
    )
    feed.add([(0, "a", 1.0)])
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_jobs([healthy_job, failing_job], feed.checkpoints, every=1)
    assert not spark.streams.active


def test_open_window_upserts_are_idempotent(feed, warehouse):
    table = warehouse.table(processor.LIVE_AGGREGATES)
    job = inject_transient_sink_failure(
        processor.live_average_job(feed.stream, table, size=20, slide=20)
    )

    def run_and_collect(batch):
        feed.run(job, batch, restarts=1)
        return to_sorted_tuples(
            processor.open_live_averages(table).read(),
            "window_start",
            "avg_cpu",
            "record_count",
        )

    assert run_and_collect([(0, "a", None), (9000, "a", 10.0)]) == [
        (0, None, 1),
        (9000, 10.0, 1),
    ]
    initial_files = set(Path(table.path).rglob("*.parquet"))
    assert run_and_collect([(1, "a", 4.0), (9001, "a", 20.0)]) == [
        (0, 4.0, 2),
        (9000, 15.0, 2),
    ]
    assert initial_files < set(Path(table.path).rglob("*.parquet"))
    assert run_and_collect([(9002, "a", 60.0), (20_000, "a", 1.0)]) == [
        (0, 4.0, 2),
        (9000, 30.0, 3),
        (20_000, 1.0, 1),
    ]
    assert to_sorted_tuples(table.read(), "window_start", "record_count") == [
        (0, 2),
        (9000, 1),
        (9000, 2),
        (20_000, 1),
    ]


def test_inactive_vm_is_forward_filled_until_max_age(feed, warehouse):
    table = warehouse.table(monitoring.FILLED_SERIES)
    job = monitoring.forward_fill_job(feed.stream, table, max_age=30)
    feed.run(job, [(5, "a", 1.0), (50, "z", 0.0)])
    assert to_sorted_tuples(table.read(), "grid_time", "vm_id") == [(10, "a")]
    feed.run(job, [(79, "z", 0.0)])
    assert to_sorted_tuples(table.read(), "grid_time", "vm_id") == [
        (10, "a"),
        (20, "a"),
        (30, "a"),
    ]
    assert feed.state(job).where("key.vm_id = 'a'").isEmpty()


def test_sessions_span_batches_up_to_max_gap(feed, warehouse):
    table = warehouse.table(monitoring.SESSIONS)
    job = monitoring.sessions_job(feed.stream, table)
    feed.run(
        job,
        [(0, "a", None), (0, "b", 1.0)],
        [(300, "a", 1.0), (301, "b", 1.0), (630, "z", 1.0)],
    )
    assert to_sorted_tuples(table.read(), *monitoring.SESSIONS.columns) == [
        ("a", 0, 300, 2),
        ("b", 0, 0, 1),
    ]


def test_alerts_alternate_across_gaps_restarts_and_retries(feed, warehouse):
    table = warehouse.table(monitoring.ALERTS)
    job = monitoring.alerts_job(feed.stream, table)
    feed.run(job, [(0, "a", 90.0), (1000, "z", 1.0)])
    feed.run(
        inject_transient_sink_failure(job),
        [(5000, "a", 80.0), (6000, "a", 10.0), (7000, "z", 1.0)],
        restarts=2,
    )
    feed.run(job, [(8000, "a", 85.0), (9000, "z", 1.0)])
    assert to_sorted_tuples(table.read(), "window_start", "alert") == [
        (-40, "raised"),
        (5960, "cleared"),
        (7960, "raised"),
    ]


def test_ranking_excludes_expired_windows(feed, warehouse):
    table = warehouse.table(monitoring.RANKING)
    job = inject_transient_sink_failure(monitoring.ranking_job(feed.stream, table))
    feed.run(job, [(0, "a", 50.0), (0, "b", 90.0), (100, "z", 1.0)], restarts=1)
    assert to_sorted_tuples(monitoring.read_ranking(table)) == [
        (1, "b", 90.0, 3),
        (2, "a", 50.0, 3),
    ]
    feed.run(job, [(1800, "y", 1.0), (1, "b", 0.0)], restarts=1)
    assert to_sorted_tuples(monitoring.read_ranking(table)) == [
        (1, "a", 50.0, 1),
        (2, "b", 45.0, 2),
        (3, "z", 1.0, 3),
    ]
    feed.run(job, [(9000, "y", 1.0)], restarts=1)
    assert monitoring.read_ranking(table).isEmpty()


def create_messages_df(spark, *payloads):
    return create_df(
        spark,
        MESSAGE_FIELDS,
        [(0, offset, T0, payload.encode()) for offset, payload in enumerate(payloads)],
    )


def test_resent_reading_is_deduplicated_regardless_of_lateness(
    spark, tmp_path, warehouse
):
    feed = StreamHarness(spark, tmp_path, MESSAGE_FIELDS)
    table = warehouse.table(landing.DISTINCT_READINGS)
    first_batch = [
        '{"event_time": 5, "vm_id": "a", "avg_cpu": NaN}',
        '{"event_time": 999999, "vm_id": "z"}',
    ]
    second_batch = [
        '{"vm_id": "a", "min_cpu": null, "avg_cpu": NaN, "event_time": 5}',
        '{"event_time": 5, "vm_id": "a"}',
    ]
    feed.run(
        landing.drop_resent_job(feed.stream, table),
        create_messages_df(spark, *first_batch),
        create_messages_df(spark, *second_batch),
    )
    assert to_sorted_tuples(table.read(), "vm_id") == [("a",), ("a",), ("z",)]


def test_rejected_messages_keep_their_payload_and_offset(spark, tmp_path, warehouse):
    feed = StreamHarness(spark, tmp_path, MESSAGE_FIELDS)
    table = warehouse.table(RAW_READINGS)
    payloads = [
        '{"event_time": 5, "vm_id": "a", "avg_cpu": 1}',
        '{"event_time": 5, "vm_id": "a"}',
    ]
    feed.run(
        landing.land_raw_job(feed.stream, table), create_messages_df(spark, *payloads)
    )
    assert table.read().count() == 1
    rejected_rows = to_sorted_tuples(
        table.read_quarantine(), "violation", "msg_offset", "payload"
    )
    assert rejected_rows == [("null_avg_cpu", 1, payloads[1].encode())]


def test_tick_totals_aggregate_across_files_exactly_once(spark, tmp_path, warehouse):
    trace_dir = tmp_path / "traces"
    table = warehouse.table(landing.TICK_TOTALS)
    trace_dir.mkdir()
    job = inject_transient_sink_failure(
        landing.tick_totals_job(stream_trace_lines(spark, str(trace_dir)), table)
    )
    for name, lines in (
        ("2", ["0,a,0,50,10", "0,b,0,60,20", "300,a,0,1,1"]),
        ("10", ["0,c,0,40,60", "0,bad,x,1,1"]),
    ):
        write_trace_file(trace_dir, name, ["header", *lines])
        run_jobs([job], str(tmp_path / "checkpoints"), restarts=1)
    columns = ("trace_time", "reading_count", "file_count", "avg_cpu", "max_cpu")
    assert to_sorted_tuples(landing.open_tick_totals(table).read(), *columns) == [
        (0, 3, 2, 30.0, 60.0),
        (300, 1, 1, 1.0, 1.0),
    ]


@pytest.mark.parametrize("kind", [FolderTopic, RecordedTopic])
def test_processor_starts_from_latest_and_quarantines_future_events(
    spark, tmp_path, warehouse, kind
):
    topic = kind(str(tmp_path / "topic"), from_latest=True)
    for batch in (
        [(0, "a0")],
        [(10**10, "wrong clock")],
        [(0, "a1"), (1, "a2"), (330, "z")],
    ):
        events = [
            {"event_time": T0_SECONDS + second, "vm_id": vm_id, "avg_cpu": 1}
            for second, vm_id in batch
        ]
        topic.publish(
            create_df(
                spark, {"payload": TEXT}, [(json.dumps(event),) for event in events]
            )
        )
        processor.run_processor(
            topic, warehouse, str(tmp_path / "checkpoints"), every=None, max_lead=60
        )
    assert [
        warehouse.table(spec).read().count() for spec in (AGGREGATES, PAIRS, HELD)
    ] == [6, 1, 60]
    rejected_df = warehouse.table(landing.INVALID_TIME_READINGS).read_quarantine()
    assert to_sorted_tuples(rejected_df, "vm_id", "violation") == [
        ("wrong clock", "future_event_time")
    ]


def test_from_latest_skips_backlog_without_reading_it_regardless_of_mtime(
    spark, tmp_path
):
    topic_dir = tmp_path / "a topic"
    checkpoint_dir = str(tmp_path / "checkpoints")
    received_messages = []
    topic_dir.mkdir()
    topic = FolderTopic(str(topic_dir), from_latest=True)
    # Deliberately corrupt test file: the job would fail if it opened it.
    (topic_dir / "backlog.gz").write_text("not gzip")
    topic.subscribe(spark, checkpoint_dir)
    (topic_dir / "copied-in").write_text("new")
    earlier_mtime = (topic_dir / "backlog.gz").stat().st_mtime - 3600
    os.utime(topic_dir / "copied-in", (earlier_mtime, earlier_mtime))
    job = StreamJob(
        "log",
        topic.subscribe(spark, checkpoint_dir),
        lambda batch: received_messages.extend(batch.rows.collect()),
    )
    run_jobs([job], checkpoint_dir)
    assert [message.payload for message in received_messages] == [b"new"]
