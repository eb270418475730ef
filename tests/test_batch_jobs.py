import gzip
import json
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from loadloom.functions.clock import DAY, TimeRange
from loadloom.operators.codec import clean_trace, decode_events
from loadloom.plans import backfill, end_to_end, ingest, publish
from loadloom.plans.latest_state import LatestState
from loadloom.schemas import AGGREGATES, HELD, RECEIVED_READING_FIELDS, TRACE
from loadloom.sources.topics import FolderTopic
from loadloom.sources.trace_files import read_trace_lines
from loadloom.sources.warehouse import Warehouse
from tests.support import (
    T0_SECONDS,
    timestamp_at,
    create_df,
    get_physical_plan,
    create_readings_df,
    create_trace_df,
    to_sorted_tuples,
    write_trace_file,
)


@pytest.fixture
def traces(tmp_path):
    folder = tmp_path / "traces"
    write_trace_file(
        folder,
        "1",
        [
            "timestamp,vm_id",
            "0,a,1,2,1.23456",
            "0,b,1",
            "0,c,x,2,3",
            "600,a,1,2,3,extra",
        ],
    )
    write_trace_file(folder, "10", ["", "0,b,1,2,2\r", f"{DAY},a,1,2,4"])
    (folder / "vm_cpu_readings-file-1.csv.gz.tmp").write_text("header\n0,stray,1,2,3\n")
    return str(folder)


def test_header_is_skipped_even_if_blank(spark, traces):
    assert [
        line
        for (line,) in to_sorted_tuples(
            read_trace_lines(spark, traces).where("line_no = 2"), "line"
        )
    ] == [
        "0,a,1,2,1.23456",
        "0,b,1,2,2\r",
    ]
    assert (
        read_trace_lines(spark, traces).count() == 6
        and read_trace_lines(spark, traces, header=False).count() == 8
    )


def test_line_numbers_are_sequential_in_large_files(spark, tmp_path):
    for file_number in range(9):
        write_trace_file(tmp_path, str(file_number), map(str, range(1, 12_002)))
    lines_df = read_trace_lines(spark, str(tmp_path))
    assert to_sorted_tuples(
        lines_df.groupBy(lines_df.line_no.cast("string") == lines_df.line).count()
    ) == [(True, 9 * 12_000)]


def test_ingest_raises_when_folder_has_no_trace_files(warehouse, tmp_path):
    (tmp_path / "other.csv.gz").touch()
    with pytest.raises(FileNotFoundError):
        ingest.ingest_trace(str(tmp_path), warehouse)


def test_ingest_quarantines_bad_numbers_and_is_idempotent(warehouse, traces):
    for _ in range(2):
        table = ingest.ingest_trace(traces, warehouse)
    stored_rows = to_sorted_tuples(table.read(), "trace_time", "vm_id", "trace_day")
    assert stored_rows == [(0, "a", 0), (0, "b", 0), (600, "a", 0), (DAY, "a", 1)]
    assert to_sorted_tuples(
        table.read_quarantine(), "violation", "line_no", "line"
    ) == [("bad_number", 4, "0,c,x,2,3")]


def test_strict_ingest_reports_bad_line_and_writes_nothing(warehouse, traces):
    with pytest.raises(PySparkException, match="file-1.csv.gz, line 4"):
        ingest.ingest_trace(traces, warehouse, strict=True)
    assert warehouse.table(TRACE).is_empty()


def test_publish_applies_tick_limit_sampling_and_base_time_and_returns_report(
    spark, traces, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    report_df = publish.publish_trace_files(
        spark, traces, topic, T0_SECONDS, ticks=2, sample_size=1
    )
    assert to_sorted_tuples(report_df) == [(0, 0, 1), (600, 1, 1)]
    lines = [
        line
        for path in Path(topic.path).glob("*.gz")
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    first, second = sorted(
        map(json.loads, lines), key=lambda event: event["event_time"]
    )
    assert (first["vm_id"], first["avg_cpu"]) in {("a", 1.2346), ("b", 2.0)}
    assert second == {
        "event_time": T0_SECONDS + 1,
        "vm_id": "a",
        "min_cpu": 1.0,
        "max_cpu": 2.0,
        "avg_cpu": 3.0,
    }


def test_ordered_publish_sends_tick_batches_in_ascending_order(spark):
    sent_batches = []

    class RecordingTopic:
        def publish(self, events_df):
            sent_batches.append(
                [
                    time
                    for (time,) in to_sorted_tuples(
                        decode_events(events_df.select("payload")), "event_time"
                    )
                ]
            )

    trace_df = create_trace_df(
        spark, [(tick * 300, vm_id, 1.0) for tick in (4, 2, 0, 1, 3) for vm_id in "ab"]
    )
    publish.publish_trace(
        trace_df,
        RecordingTopic(),
        T0_SECONDS,
        sample_size=1,
        stable_cohort=True,
        ticks_per_send=2,
    )
    assert sent_batches == [[0, 1], [2, 3], [4]]


def test_rank_trace_files_end_to_end(spark, tmp_path):
    lines = [
        f"{tick * 300},{vm_id},0,100,{cpu}"
        for tick in range(91)
        for vm_id, cpu in (("cool", 10), ("hot", 90))
    ]
    write_trace_file(tmp_path / "traces", "1", ["header", *lines])
    ranking_df = end_to_end.rank_trace_files(
        spark, str(tmp_path / "traces"), str(tmp_path / "run"), T0_SECONDS
    )
    assert [tuple(row) for row in ranking_df.collect()] == [
        ("hot", 90.0, 20 + 40 + 60),
        ("cool", 10.0, 120),
    ]


def test_backfill_is_idempotent(spark, warehouse):
    readings_df = create_readings_df(
        spark, [(1000, "a1", 10.0), (1001, "a2", None), (1002, "a" * 256, 1.0)]
    )
    first_run, second_run = (
        to_sorted_tuples(backfill.backfill(readings_df, warehouse).drop("window_date"))
        for _ in range(2)
    )
    assert first_run == [
        ("vm_cpu_aggregates", 3, 30.0),
        ("vm_cpu_correlations", 1, 10.0),
        ("vm_metrics_held", 60, 300.0),
    ]
    assert second_run == first_run
    violation_counts_df = (
        warehouse.table(AGGREGATES).read_quarantine().groupBy("violation").count()
    )
    assert to_sorted_tuples(violation_counts_df) == [
        ("long_vm_id", 3),
        ("null_avg_cpu", 3),
    ]


@pytest.mark.parametrize(
    "dates",
    [None, TimeRange.of_dates(timestamp_at(0).date(), timestamp_at(DAY).date())],
)
def test_backfill_with_fewer_readings_removes_stale_rows(spark, warehouse, dates):
    initial_rows = [(1000, "a1", 10.0), (1001, "a2", None), (DAY + 1000, "a1", 1.0)]
    backfill.backfill(create_readings_df(spark, initial_rows), warehouse)
    totals = to_sorted_tuples(
        backfill.backfill(
            create_readings_df(spark, initial_rows[:1]), warehouse, dates=dates
        ).drop("window_date")
    )
    next_day_totals = (
        [] if dates else [("vm_cpu_aggregates", 3, 3.0), ("vm_metrics_held", 30, 30.0)]
    )
    assert totals == sorted(
        [
            ("vm_cpu_aggregates", 3, 30.0),
            ("vm_metrics_held", 30, 300.0),
            *next_day_totals,
        ]
    )
    assert warehouse.table(AGGREGATES).read_quarantine().isEmpty()


def test_corrected_reading_has_single_validation_result(spark, warehouse):
    def validate(*rows):
        readings = [
            (reading_id, timestamp_at(second), "a", cpu, cpu, cpu, timestamp_at(0))
            for reading_id, second, cpu in rows
        ]
        return to_sorted_tuples(
            ingest.check_readings(
                create_df(spark, RECEIVED_READING_FIELDS, readings), warehouse
            )
        )

    validate((1, 0, None), (2, None, 1.0), (3, None, 1.0), (4, DAY, 1.0))
    results = validate((1, 0, 1.0), (2, 0, 1.0), (4, 0, 1.0))
    assert results == [
        (1, True, None),
        (2, True, None),
        (3, False, "null_event_time"),
        (4, True, None),
    ]


def test_ingesting_corrected_files_clears_quarantine(warehouse, tmp_path):
    for lines in (["0,a,x,1,1", "y,a,1,1,1"], ["0,a,1,1,1", "300,a,1,1,1"]):
        write_trace_file(tmp_path / "traces", "1", lines)
        table = ingest.ingest_trace(str(tmp_path / "traces"), warehouse, header=False)
    assert to_sorted_tuples(table.read_all(), "trace_time", "violation") == [
        (0, None),
        (300, None),
    ]


def test_trace_parsing_plan_has_no_python_udf_or_shuffle(spark, traces):
    assert not re.search(
        "Exchange|Arrow|Python|Pandas",
        get_physical_plan(clean_trace(read_trace_lines(spark, traces))),
    )


def test_repeated_upsert_leaves_metrics_unchanged(spark, warehouse):
    existing_rows = [
        (timestamp_at(0), timestamp_at(60), "a", 1.0, 1.0, 1.0, 9),
        (timestamp_at(0), timestamp_at(60), "b", 1.0, None, None, 9),
    ]
    warehouse.table(AGGREGATES).append(
        create_df(spark, AGGREGATES.columns, existing_rows)
    )
    readings_df = create_readings_df(spark, [(45, "a", 5.0), (45, "b", None)])
    first_run, second_run = (
        to_sorted_tuples(backfill.upsert_aggregates(readings_df, warehouse))
        for _ in range(2)
    )
    expected = [
        ("a", 5.0, "updated"),
        ("b", 1.0, "kept"),
        ("a", 5.0, "inserted"),
        ("a", 5.0, "inserted"),
    ]
    assert [(row[2], row[3], row[-1]) for row in first_run] == expected
    assert [row[:-1] for row in first_run] == [row[:-1] for row in second_run]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_latest_state_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    seed_rows = [
        (timestamp_at(0), timestamp_at(300), vm_id, 1.0, timestamp_at(100))
        for vm_id in ("older", "tied", "silent")
    ]
    batches = [
        create_readings_df(
            spark, [(99, "older", 2.0), (100, "tied", 3.0), (500, "new", 4.0)]
        ),
        create_readings_df(
            spark, [(100, "tied", 2.0), (5, "new", 9.0), (900, "silent", None)]
        ),
    ]
    state = LatestState(Warehouse(spark, str(tmp_path)))
    state.seed(
        create_df(
            spark,
            HELD.columns,
            [
                *seed_rows,
                (
                    timestamp_at(-10),
                    timestamp_at(290),
                    "silent",
                    7.0,
                    timestamp_at(200),
                ),
            ],
        )
    )
    for batch_index in order:
        state.merge(batches[batch_index])
    assert to_sorted_tuples(state.read()) == [
        ("new", 4.0, 500, "reading"),
        ("older", 1.0, 100, "stored"),
        ("silent", 1.0, 100, "stored"),
        ("tied", 2.0, 100, "reading"),
    ]
