"""End-to-end CLI tests that run commands in the order an operator would."""

import json
import subprocess
import sys
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadloom import cli
from loadloom.functions.wire import MAX_EPOCH_SECOND
from loadloom.queries.catalogue import QUERIES
from loadloom.schemas import AGGREGATES, HELD, RESULT_TABLES
from loadloom.sources.topics import FolderTopic
from loadloom.sources.warehouse import Warehouse
from loadloom.streaming.catalogue import TOPIC_JOBS
from loadloom.streaming.landing import TICK_TOTALS, INVALID_TIME_READINGS
from tests.support import (
    T0_SECONDS,
    assert_same_rows,
    timestamp_at,
    data_dir,
    create_df,
    to_sorted_tuples,
    write_trace_file,
)

# Start publishing just before midnight so the trace's 600 ticks span two dates.
BASE_TIME = T0_SECONDS - 100


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its report, if any. ``@`` expands to ``tmp_path``."""

    def run_command(command):
        output_path = tmp_path / f"report-{uuid.uuid4().hex}"
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        cli.execute(
            spark, cli.build_parser().parse_args([*args, "--output", str(output_path)])
        )
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    cpu_by_vm = {"a-cool": 10, "a-hot": 90}
    lines = [
        f"{tick * 300},{vm_id},0,100,{cpu}"
        for tick in range(600)
        for vm_id, cpu in cpu_by_vm.items()
    ]
    write_trace_file(
        tmp_path / "traces",
        "1",
        ["header", "0,brief,0,100,50", "0,broken,x,1,1", *lines],
    )
    return run_command


def publish_event(spark, folder, event):
    FolderTopic(str(folder / "topic")).publish(
        spark.range(1).select(F.lit(json.dumps(event)).alias("payload"))
    )


def test_help_and_documentation_list_every_query():
    repo_root = Path(__file__).parents[1]
    command = [sys.executable, "-m", "loadloom", "query", "--help"]
    help_text = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, check=True
    ).stdout
    docs_text = (repo_root / "docs" / "queries.md").read_text()
    assert [
        name
        for name in QUERIES
        if name not in help_text or f"`{name}`" not in docs_text
    ] == []


def test_report_is_printed_when_no_output_path_is_given(spark, capsys):
    cli.execute(
        spark,
        cli.build_parser().parse_args(
            ["query", "stored_row_counts", data_dir("sf0.001")]
        ),
    )
    assert "past_pairs" in capsys.readouterr().out


def test_trace_commands(run, warehouse):
    assert to_sorted_tuples(
        run("audit-traces @traces"), "first_line_good", "bad_lines", "good_lines"
    ) == [(False, 1, 1201)]
    assert to_sorted_tuples(run("ingest @traces @warehouse")) == [
        (None, 1201),
        ("bad_number", 1),
    ]
    ranking_df = run("rank-traces @traces @ranking")
    assert to_sorted_tuples(ranking_df, "vm_id", "avg_cpu") == [
        ("a-cool", 10.0),
        ("a-hot", 90.0),
        ("brief", 50.0),
    ]
    run("watch-traces @traces @warehouse @checkpoints --catch-up")
    assert warehouse.table(TICK_TOTALS).read().count() == 600


def test_all_jobs_consume_topic_and_reports_read_their_tables(run, tmp_path, warehouse):
    assert (
        run(f"publish @traces @topic --base-time {BASE_TIME} --sample-size all").count()
        == 600
    )
    run(
        f"process @topic @warehouse @checkpoints --catch-up --jobs {' '.join(TOPIC_JOBS)}"
    )
    assert [
        name
        for name, job in TOPIC_JOBS.items()
        if warehouse.table(job.spec).read().isEmpty()
    ] == []
    status = to_sorted_tuples(run("status @warehouse"))
    run("compact @warehouse @archive 2025-03-09 2025-03-10")
    assert (
        to_sorted_tuples(run("status @archive")) == status
        and run("holes @warehouse").isEmpty()
    )
    for spec in (TOPIC_JOBS["land_raw"].spec, TOPIC_JOBS["pair_join"].spec):
        compacted_df = (
            Warehouse(warehouse.spark, str(tmp_path / "archive")).table(spec).read()
        )
        assert_same_rows(
            compacted_df.drop("batch"), warehouse.table(spec).read().drop("batch")
        )
        assert len(compacted_df.inputFiles()) == 2
    panels_df = run("dashboard @warehouse --end 2025-03-10T00:05 --minutes 5")
    assert panels_df.select("panel").distinct().count() == 6
    assert to_sorted_tuples(panels_df.filter("panel = 'top'"), "metric", "value") == [
        ("a-cool", 10.0),
        ("a-hot", 90.0),
    ]


def test_job_applies_config_overrides_and_quarantines_future_readings(
    spark, run, tmp_path, warehouse
):
    process_command = "process @topic @warehouse @checkpoints --catch-up --jobs moving_average --max-lead 60"
    process_command += " --set moving_average.size=20 --set moving_average.lateness=0"
    publish_event(
        spark,
        tmp_path,
        {"event_time": MAX_EPOCH_SECOND, "vm_id": "wrong clock", "avg_cpu": 1},
    )
    run(process_command)
    run(f"publish @traces @topic --base-time {T0_SECONDS} --ticks 21")
    run(process_command)
    assert (
        to_sorted_tuples(
            warehouse.table(AGGREGATES).read(), "window_start", "window_end"
        )
        == [(0, 20)] * 3
    )
    assert to_sorted_tuples(
        warehouse.table(INVALID_TIME_READINGS).read_quarantine(), "vm_id"
    ) == [("wrong clock",)]


def test_process_writes_results_to_jdbc_sink(run, tmp_path, warehouse, capsys):
    (tmp_path / "db.toml").write_text(
        f'url = "jdbc:derby:memory:{uuid.uuid4().hex};create=true"\nbatchsize = 50\n'
    )
    run(f"publish @traces @topic --base-time {T0_SECONDS} --ticks 41")
    run(
        "process @topic @warehouse @checkpoints --catch-up --database @db.toml --preview"
    )
    counts = to_sorted_tuples(
        run("status @warehouse --database @db.toml"), "table_name", "row_count"
    )
    assert counts == [
        ("vm_cpu_aggregates", 0),
        ("vm_cpu_correlations", 1),
        ("vm_metrics_held", 3),
    ]
    assert warehouse.table(HELD).is_empty() and "a-hot" in capsys.readouterr().out


def test_single_date_backfill_matches_stream_and_preserves_previous_date(
    spark, run, tmp_path, warehouse
):
    run(f"publish @traces @topic --base-time {BASE_TIME}")
    publish_event(spark, tmp_path, {"event_time": T0_SECONDS + 5, "vm_id": "a-hot"})
    jobs = "moving_average pair_table sample_hold land_raw"
    run(
        f"process @topic @warehouse @checkpoints --catch-up --strict-keys --jobs {jobs}"
    )
    mismatch_columns = "missing_rows", "extra_rows", "differing_rows"
    # The last reading is at second 499, so the windows that end after second 469 are still open.
    open_window_mismatches = [(4, 0, 0), (2 * 4, 0, 0), (2 * 33, 0, 0)]
    assert (
        to_sorted_tuples(
            run("reconcile @warehouse 2025-03-10 2025-03-10"), *mismatch_columns
        )
        == open_window_mismatches
    )

    def read_finalised_rows():
        is_finalised = F.col("window_start") < timestamp_at(100)
        return [
            warehouse.table(spec).read().filter(is_finalised).toArrow()
            for spec in RESULT_TABLES
        ]

    streamed_tables = read_finalised_rows()
    for day in ("2025-03-10", "2025-03-09"):
        run(f"backfill @warehouse {day} {day}")
        for backfilled, streamed in zip(read_finalised_rows(), streamed_tables):
            assert_same_rows(backfilled, streamed)
    assert set(
        to_sorted_tuples(
            run("merge-files @warehouse 2025-03-11"), "finished", "files_after"
        )
    ) == {(True, 1)}
    assert set(
        to_sorted_tuples(
            run("reconcile @warehouse 2025-03-09 2025-03-10"), *mismatch_columns
        )
    ) == {(0, 0, 0)}
    assert to_sorted_tuples(run("status @warehouse"), "last_window") == [
        (480,),
        (490,),
        (490,),
    ]


def test_check_counts_constraint_violations_and_duplicate_keys(spark, run, warehouse):
    for spec in RESULT_TABLES:
        warehouse.table(spec).create()
    values = [("a", 1.0), ("a", 2.0), ("a ", 1.0), ("a ", None), ("b", None)]
    rows = [
        (timestamp_at(0), timestamp_at(300), vm_id, cpu, timestamp_at(0))
        for vm_id, cpu in values
    ]
    warehouse.table(HELD).append(create_df(spark, HELD.columns, rows))
    assert to_sorted_tuples(run("check @warehouse")) == [
        (HELD.name, None, 2, 0),
        (HELD.name, "null_cpu_held", 2, 1),
        (HELD.name, "repeated_key", 1, 1),
    ]


def test_repair_writes_complete_windows_only_for_requested_range(run, warehouse):
    run(f"publish @traces @topic --base-time {BASE_TIME}")
    run("process @topic @warehouse @checkpoints --catch-up --jobs land_raw")
    assert to_sorted_tuples(
        run("repair @warehouse 2025-03-10T00:00:00 2025-03-10T00:00:20")
    ) == [("inserted", 4)]
    outcomes_df = run("repair @warehouse 2025-03-10T01:00:20+01:00 2025-03-10T00:00:40")
    assert to_sorted_tuples(outcomes_df) == [("inserted", 2), ("updated", 2)]
    stored_rows = to_sorted_tuples(
        warehouse.table(AGGREGATES).read(), "window_start", "record_count"
    )
    assert set(stored_rows) == {(0, 60), (20, 60), (40, 60)}
