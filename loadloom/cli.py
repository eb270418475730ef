"""The ``loadloom`` CLI: argument parsing, Spark session setup and report output."""

import inspect
import logging
import signal
import sys
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from loadloom import commands
from loadloom.functions.clock import MINUTE
from loadloom.operators.panels import DEFAULT_RANGE_SECONDS
from loadloom.operators.sampling import SAMPLE_SIZE
from loadloom.operators.ticks import TICK_LIMIT
from loadloom.operators.windows import ALLOWED_LATENESS
from loadloom.queries.catalogue import QUERIES
from loadloom.runtime import build_session, discarding_intermediates
from loadloom.sources.compaction import ROWS_PER_FILE
from loadloom.streaming.catalogue import DASHBOARD_JOBS, TOPIC_JOBS
from loadloom.streaming.progress import ProgressLogListener

_QUIET_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LOCATION_HELP = {
    "traces": "a folder of gzip CSV trace files",
    "topic": "kafka://host:port/name[?option=value&...], or a folder",
    "warehouse": "the folder that holds the tables",
    "archive": "a second folder of tables, for history",
    "checkpoints": "the folder in which stream jobs save their progress",
    "folder": "a new folder for the topic, the saved progress and the table",
}

AddCommand = Callable[..., ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.CRITICAL, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("loadloom").setLevel(logging.INFO)
    with build_session(
        f"loadloom {args.command}", {**_QUIET_SPARK_CONF, **dict(args.conf)}
    ) as spark:
        spark.streams.addListener(ProgressLogListener())
        # PySpark's signal handler calls into the JVM, which fails while this thread is blocked on a streaming query.
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, signal.default_int_handler)
        try:
            execute(spark, args)
        except FileNotFoundError as error:
            sys.exit(f"loadloom: {error}")
        except KeyboardInterrupt:
            sys.exit(
                "loadloom: interrupted; stream jobs will resume from their saved progress"
            )


def execute(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command, and print its report or write it to ``--output``."""
    with discarding_intermediates(spark):
        report_df = args.run(spark, args)
        if report_df is None:
            return
        if args.output:
            report_df.write.parquet(args.output)
        else:
            report_df.show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="loadloom",
        description="Analytics for the CPU telemetry of virtual machine fleets.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *locations: str, **kwargs
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            **kwargs,
        )
        command.set_defaults(run=handler)
        for location in locations:
            command.add_argument(
                location, type=_parse_location, help=_LOCATION_HELP[location]
            )
        _add_common_options(command)
        return command

    _add_trace_commands(add_command)
    _add_stream_commands(add_command)
    _add_maintenance_commands(add_command)
    _add_report_commands(add_command)
    return parser


def _add_trace_commands(add_command: AddCommand) -> None:
    add_command("audit-traces", commands.audit_traces, "traces")

    ingest = add_command("ingest", commands.ingest_traces, "traces", "warehouse")
    ingest.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad number instead of quarantining its line",
    )
    _add_header_option(ingest)

    publish = add_command("publish", commands.publish_traces, "traces", "topic")
    publish.add_argument(
        "--ticks",
        type=_parse_count,
        default=TICK_LIMIT,
        help="how many ticks, or 'all' (%(default)s)",
    )
    publish.add_argument(
        "--sample-size",
        type=_parse_count,
        default=SAMPLE_SIZE,
        help="per tick, or 'all' (%(default)s)",
    )
    publish.add_argument(
        "--seed", type=int, default=0, help="decides the sample (%(default)s)"
    )
    publish.add_argument(
        "--stable-cohort",
        action="store_true",
        help="sample the same machines in every tick",
    )
    publish.add_argument(
        "--ticks-per-send",
        type=int,
        help="send in order, for a consumer that is already running",
    )
    _add_header_option(publish)

    rank = add_command("rank-traces", commands.rank_traces, "traces", "folder")
    for command in (publish, rank):
        command.add_argument(
            "--base-time", type=int, help="the epoch second of the first tick (now)"
        )


def _add_stream_commands(add_command: AddCommand) -> None:
    process = add_command(
        "process", commands.process, "topic", "warehouse", "checkpoints"
    )
    process.add_argument(
        "--jobs",
        nargs="+",
        choices=TOPIC_JOBS,
        default=DASHBOARD_JOBS,
        metavar="JOB",
        help="any of %(choices)s",
    )
    process.add_argument(
        "--lateness",
        type=int,
        default=ALLOWED_LATENESS,
        help="seconds to wait for readings (%(default)s)",
    )
    process.add_argument(
        "--max-lead",
        type=int,
        help="quarantine readings dated more seconds than this ahead",
    )
    process.add_argument(
        "--set",
        type=_parse_job_setting,
        action="append",
        default=[],
        metavar="JOB.NAME=N",
        help="a whole-number argument of one job, such as moving_average.size=300 or pair_table.prefix_length=2",
    )
    process.add_argument(
        "--strict-keys",
        action="store_true",
        help="check every batch's keys and quarantine repeats",
    )
    process.add_argument(
        "--preview", action="store_true", help="print five rows of every batch"
    )
    process.add_argument(
        "--skip-failed-writes",
        action="store_true",
        help="log a failed write and lose its batch",
    )
    _add_database_option(process)

    watch = add_command(
        "watch-traces", commands.watch_traces, "traces", "warehouse", "checkpoints"
    )
    _add_header_option(watch)

    for command in (process, watch):
        trigger_group = command.add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--every",
            type=int,
            default=10,
            help="seconds between batches (%(default)s)",
        )
        trigger_group.add_argument(
            "--catch-up",
            action="store_true",
            help="stop once all waiting input is processed",
        )
        command.add_argument(
            "--restarts",
            type=int,
            default=0,
            help="times to resume after a failure (%(default)s)",
        )


def _add_maintenance_commands(add_command: AddCommand) -> None:
    backfill = add_command("backfill", commands.backfill_dates, "warehouse")
    compact = add_command("compact", commands.compact_dates, "warehouse", "archive")
    reconcile = add_command("reconcile", commands.reconcile_dates, "warehouse")
    for command in (backfill, compact, reconcile):
        for bound in ("first", "last"):
            command.add_argument(
                bound,
                type=date.fromisoformat,
                help=f"the {bound} UTC date, as YYYY-MM-DD",
            )

    merge = add_command("merge-files", commands.merge_files, "warehouse")
    merge.add_argument(
        "before",
        type=date.fromisoformat,
        help="the first UTC date that is not finished, as YYYY-MM-DD",
    )
    merge.add_argument(
        "--rows-per-file",
        type=int,
        default=ROWS_PER_FILE,
        help="to aim for (%(default)s)",
    )

    repair = add_command("repair", commands.repair_averages, "warehouse")
    for bound in ("start", "end"):
        repair.add_argument(
            bound,
            type=datetime.fromisoformat,
            help="an ISO time, included; UTC unless it has a zone",
        )


def _add_report_commands(add_command: AddCommand) -> None:
    dashboard = add_command("dashboard", commands.show_dashboard, "warehouse")
    dashboard.add_argument(
        "--end",
        type=datetime.fromisoformat,
        help="an ISO time; UTC unless it has a zone (now)",
    )
    dashboard.add_argument(
        "--minutes",
        type=int,
        default=DEFAULT_RANGE_SECONDS // MINUTE,
        help="before the end (%(default)s)",
    )
    _add_database_option(dashboard)
    _add_database_option(add_command("status", commands.show_status, "warehouse"))
    _add_database_option(add_command("holes", commands.show_holes, "warehouse"))
    add_command("check", commands.check_rules, "warehouse")

    query_help = "\n".join(
        f"  {name:31}{_get_docstring_summary(query)}" for name, query in QUERIES.items()
    )
    query = add_command(
        "query",
        commands.run_query,
        epilog=f"queries:\n{query_help}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "dataset", help="a folder that holds the input tables as <name>.parquet"
    )


def _add_common_options(command: ArgumentParser) -> None:
    common_group = command.add_argument_group("common options")
    common_group.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    common_group.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole report to this new folder, as Parquet",
    )
    common_group.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows of the report to print otherwise (%(default)s)",
    )


def _add_header_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--no-header",
        dest="header",
        action="store_false",
        help="keep each file's first line",
    )


def _add_database_option(command: ArgumentParser) -> None:
    help_text = "keep the result tables in the database whose JDBC url and options are in this TOML file"
    command.add_argument("--database", type=Path, metavar="FILE", help=help_text)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_location(text: str) -> str:
    return text.rstrip("/") or text


def _parse_count(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_job_setting(text: str) -> tuple[str, str, int]:
    qualified_name, value = _parse_setting(text)
    job, name = qualified_name.split(".")
    if job not in TOPIC_JOBS:
        raise ArgumentTypeError(f"there is no job {job}")
    return job, name, int(value)
