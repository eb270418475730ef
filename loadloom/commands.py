"""CLI command handlers. Handlers that produce a report return it as a DataFrame."""

import time
import tomllib
from argparse import Namespace
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from loadloom.functions.clock import MINUTE, TimeRange
from loadloom.operators import audits
from loadloom.operators.codec import decode_events
from loadloom.plans import backfill, dashboard, end_to_end, ingest, publish, reconcile
from loadloom.queries.catalogue import QUERIES
from loadloom.schemas import RAW_READINGS, RESULT_TABLES
from loadloom.sources.compaction import compact
from loadloom.sources.database import Database
from loadloom.sources.topics import open_topic
from loadloom.sources.trace_files import read_trace_lines, stream_trace_lines
from loadloom.sources.warehouse import Warehouse
from loadloom.streaming import landing, sinks
from loadloom.streaming.catalogue import TOPIC_JOBS
from loadloom.streaming.processor import READING_PAIRS
from loadloom.streaming.runner import run_jobs


def audit_traces(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report which lines of each trace file would load and which would be skipped."""
    return audits.audit_trace_files(read_trace_lines(spark, args.traces, header=False))


def ingest_traces(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of trace files into a typed table, and count its rows by violation."""
    table = ingest.ingest_trace(
        args.traces, Warehouse(spark, args.warehouse), args.header, args.strict
    )
    return table.read_all().groupBy("violation").count()


def publish_traces(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish trace files as messages, one second of event time per tick, and count the messages per tick."""
    return publish.publish_trace_files(
        spark,
        args.traces,
        open_topic(args.topic),
        _resolve_base_time(args),
        args.ticks,
        args.sample_size,
        args.header,
        seed=args.seed,
        stable_cohort=args.stable_cohort,
        ticks_per_send=args.ticks_per_send,
    )


def rank_traces(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the streaming pipeline end to end on trace files and report the top ten machines by CPU usage."""
    return end_to_end.rank_trace_files(
        spark, args.traces, args.folder, _resolve_base_time(args)
    )


def watch_traces(spark: SparkSession, args: Namespace) -> None:
    """Update per-tick totals as trace files arrive in a folder."""
    table = Warehouse(spark, args.warehouse).table(landing.TICK_TOTALS)
    job = landing.tick_totals_job(
        stream_trace_lines(spark, args.traces), table, args.header
    )
    run_jobs([job], args.checkpoints, _get_trigger_interval(args), args.restarts)


def process(spark: SparkSession, args: Namespace) -> None:
    """Run streaming jobs on a topic, by default the three dashboard jobs."""
    messages_df = open_topic(args.topic).subscribe(spark, args.checkpoints)
    jobs = []
    max_leads = {
        args.max_lead,
        *(value for _, setting, value in args.set if setting == "max_lead"),
    } - {None}
    if max_leads:
        quarantine_table = Warehouse(spark, args.warehouse).table(
            landing.INVALID_TIME_READINGS
        )
        jobs.append(
            landing.quarantine_invalid_times_job(
                decode_events(messages_df), quarantine_table, min(max_leads)
            )
        )
    result_store = _create_result_store(spark, args, args.strict_keys)
    for name in dict.fromkeys(args.jobs):
        job_definition = TOPIC_JOBS[name]
        store = (
            result_store
            if job_definition.spec in RESULT_TABLES
            else Warehouse(spark, args.warehouse)
        )
        overrides = {
            setting: value for job_name, setting, value in args.set if job_name == name
        }
        settings = {"lateness": args.lateness, "max_lead": args.max_lead, **overrides}
        job = job_definition.build(
            messages_df, store.table(job_definition.spec), **settings
        )
        sink = sinks.with_preview(job.sink) if args.preview else job.sink
        jobs.append(
            replace(
                job,
                sink=(
                    sinks.skip_failed_batches(sink) if args.skip_failed_writes else sink
                ),
            )
        )
    run_jobs(jobs, args.checkpoints, _get_trigger_interval(args), args.restarts)


def backfill_dates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill a date range of the three result tables from the backup readings."""
    return backfill.backfill_dates(
        Warehouse(spark, args.warehouse), args.first, args.last
    )


def reconcile_dates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the three result tables against the backup readings, counting missing, extra and mismatched rows."""
    warehouse = Warehouse(spark, args.warehouse)
    date_range = TimeRange.of_dates(args.first, args.last)
    readings_df = backfill.read_backup_readings(warehouse, date_range)
    stored_results = [
        (spec, warehouse.table(spec).read_range(date_range)) for spec in RESULT_TABLES
    ]
    return audits.union_table_reports(
        {
            spec.name: reconcile.reconcile(df, readings_df, spec, date_range)
            for spec, df in stored_results
        }
    )


def repair_averages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the moving averages for a time range from the backup readings and upsert them."""
    warehouse = Warehouse(spark, args.warehouse)
    time_range = TimeRange(args.start, args.end)
    merged_df = backfill.upsert_aggregates(
        backfill.read_backup_readings(warehouse, time_range), warehouse, time_range
    )
    return merged_df.filter(time_range.holds()).groupBy("outcome").count()


def compact_dates(spark: SparkSession, args: Namespace) -> None:
    """Copy completed dates of the result, backup and reading-pair tables to an archive as compacted files."""
    warehouse = Warehouse(spark, args.warehouse)
    archive = Warehouse(spark, args.archive)
    optional_specs = [
        spec
        for spec in (RAW_READINGS, READING_PAIRS)
        if not warehouse.table(spec).is_empty()
    ]
    for spec in (*RESULT_TABLES, *optional_specs):
        warehouse.table(spec).create().compact_into(
            archive, TimeRange.of_dates(args.first, args.last)
        )


def merge_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact completed dates of the three result tables in place, and report file counts before and after."""
    tables = [Warehouse(spark, args.warehouse).table(spec) for spec in RESULT_TABLES]
    return audits.union_table_reports(
        {
            table.spec.name: compact(table, args.before, args.rows_per_file)
            for table in tables
        }
    )


def show_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the six dashboard panels for a time range."""
    return dashboard.refresh_from_store(
        _create_result_store(spark, args),
        args.end or datetime.now(UTC),
        args.minutes * MINUTE,
    )


def show_status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the size and time span of the three result tables."""
    store = _create_result_store(spark, args)
    return audits.union_table_reports(
        {
            spec.name: audits.summarise_table(store.table(spec).read())
            for spec in RESULT_TABLES
        }
    )


def show_holes(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the time gaps in the three result tables."""
    store = _create_result_store(spark, args)
    tables = {spec.name: store.table(spec).read() for spec in RESULT_TABLES}
    return audits.union_table_reports(
        {
            name: audits.find_missing_windows(tables[name], step)
            for name, step in audits.WINDOW_STEP_BY_TABLE.items()
        }
    )


def check_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count rows with rule violations or duplicate keys in the three result tables."""
    tables = [Warehouse(spark, args.warehouse).table(spec) for spec in RESULT_TABLES]
    return audits.union_table_reports(
        {
            table.spec.name: audits.summarise_rule_violations(
                table.read_all(), table.spec
            )
            for table in tables
        }
    )


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a dataset folder."""
    return QUERIES[args.name](spark, args.dataset)


def _create_result_store(
    spark: SparkSession, args: Namespace, strict_keys: bool = False
) -> Warehouse | Database:
    warehouse = Warehouse(spark, args.warehouse, strict_keys)
    if args.database is None:
        return warehouse
    options = {
        name: str(value)
        for name, value in tomllib.loads(args.database.read_text()).items()
    }
    return Database(spark, options.pop("url"), quarantine=warehouse, options=options)


def _resolve_base_time(args: Namespace) -> int:
    return int(time.time()) if args.base_time is None else args.base_time


def _get_trigger_interval(args: Namespace) -> int | None:
    return None if args.catch_up else args.every
