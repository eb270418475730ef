"""Data quality checks that detect silent data loss in trace files, the topic, the stream and stored tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    floor_time,
)
from loadloom.operators.cleaning import filter_identified
from loadloom.operators.codec import parse_messages, parse_trace_lines
from loadloom.operators.holds import MAX_HOLD_SECONDS, HOLD_STEP_SECONDS
from loadloom.operators.ordering import with_running_max
from loadloom.operators.pairs import BUCKET_SECONDS
from loadloom.operators.sequences import find_counter_gaps, find_gaps
from loadloom.operators.windows import ALLOWED_LATENESS, WINDOW_SIZE, WINDOW_SLIDE
from loadloom.schemas import AGGREGATES, HELD, PAIRS, TableSpec

# Seconds between consecutive windows in each result table.
WINDOW_STEP_BY_TABLE = {
    AGGREGATES.name: WINDOW_SLIDE,
    PAIRS.name: BUCKET_SECONDS,
    HELD.name: HOLD_STEP_SECONDS,
}

LATENESS_CHOICES = (0, 10, 30, 60, 300, 900, 3600)


def audit_trace_files(lines: DataFrame) -> DataFrame:
    """Summarise the parse results for all lines of each trace file.

    The loader skips each file's first line as a header; ``first_line_good`` flags files where that drops a valid
    reading. The other columns describe the remaining lines.
    """
    parse_status = F.col("verdict")
    is_first_line = F.col("line_no") == 1
    is_loadable = ~is_first_line & (parse_status == "good")
    return (
        parse_trace_lines(lines)
        .groupBy("file_name")
        .agg(
            F.bool_or(is_first_line & (parse_status == "good")).alias(
                "first_line_good"
            ),
            *(
                F.count_if(~is_first_line & (parse_status == status)).alias(
                    f"{status}_lines"
                )
                for status in ("short", "bad", "good")
            ),
            F.count_if(is_loadable & F.col("has_extra_fields")).alias("long_lines"),
            F.min(F.when(is_loadable, F.col("trace_time"))).alias("first_time"),
            F.max(F.when(is_loadable, F.col("trace_time"))).alias("last_time"),
        )
    )


def topic_health(messages: DataFrame) -> DataFrame:
    """Count messages per arrival minute by first missing field: ``vm_id``, ``event_time``, ``avg_cpu`` or none."""
    status = (
        F.when(F.isnull("vm_id"), "unkeyed")
        .when(F.isnull("event_time"), "untimed")
        .when(F.isnull("avg_cpu"), "unmeasured")
        .otherwise("good")
    )
    counts = [
        F.count_if(status == name).alias(f"{name}_count")
        for name in ("unkeyed", "untimed", "unmeasured", "good")
    ]
    by_minute = parse_messages(messages).groupBy(
        floor_time("arrived_at", MINUTE).alias("minute_start")
    )
    return by_minute.agg(F.count("*").alias("message_count"), *counts)


def find_missing_offsets(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between messages in each topic partition."""
    return find_counter_gaps(messages, ["partition_id"], F.col("msg_offset")).select(
        "partition_id",
        (F.col("before") + 1).alias("first_lost"),
        (F.col("after") - 1).alias("last_lost"),
        (F.col("after") - F.col("before") - 1).alias("lost_count"),
    )


def find_late_readings(
    readings: DataFrame,
    lateness: int = ALLOWED_LATENESS,
    size: int = WINDOW_SIZE,
    slide: int = WINDOW_SLIDE,
) -> DataFrame:
    """Return readings more than ``lateness`` seconds behind the maximum event time seen before they arrived.

    ``closed_windows`` counts how many of a reading's moving-average windows a watermark could already have closed.
    """
    event_time = F.col("time")
    max_event_time = F.col("newest")
    watermark = max_event_time - lateness * MICROS_PER_SECOND

    def last_closed_window(time_micros: Column) -> Column:
        return floor_div(
            time_micros - size * MICROS_PER_SECOND, slide * MICROS_PER_SECOND
        )

    closed_count = last_closed_window(
        F.least(watermark, event_time + size * MICROS_PER_SECOND)
    ) - last_closed_window(event_time)
    return (
        _with_max_prior_event_time(readings)
        .filter(event_time < watermark)
        .select(
            "reading_id",
            "vm_id",
            F.timestamp_micros(event_time).alias("event_time"),
            F.timestamp_micros(max_event_time).alias("newest_seen"),
            floor_div(max_event_time - event_time, MICROS_PER_SECOND).alias(
                "seconds_behind"
            ),
            closed_count.cast("int").alias("closed_windows"),
        )
    )


def lateness_budget(
    readings: DataFrame, limits: Sequence[int] = LATENESS_CHOICES
) -> DataFrame:
    """Count the readings each lateness limit could drop, to weigh data loss against latency and state size."""
    lag_micros = F.col("newest") - F.col("time")
    late_counts = [
        F.struct(
            F.lit(limit).alias("lateness_seconds"),
            F.count_if(lag_micros > limit * MICROS_PER_SECOND).alias("late_count"),
        )
        for limit in limits
    ]
    return (
        _with_max_prior_event_time(readings)
        .agg(
            F.array(*late_counts).alias("outcomes"), F.count("*").alias("reading_count")
        )
        .filter(F.col("reading_count") > 0)
        .select(F.inline("outcomes"), "reading_count")
        .withColumn("late_share", F.col("late_count") / F.col("reading_count"))
    )


def _with_max_prior_event_time(readings: DataFrame) -> DataFrame:
    """Return each reading's event ``time`` and the maximum over earlier arrivals (``newest``), in epoch microseconds."""
    arrivals = filter_identified(readings).select(
        "reading_id",
        "vm_id",
        F.unix_micros("event_time").alias("time"),
        F.unix_micros("arrived_at").alias("arrival"),
    )
    return with_running_max(arrivals, ["arrival", "reading_id"], "time", "newest")


def wrong_clocks(
    readings: DataFrame, lateness: int = ALLOWED_LATENESS, max_delay: int = DAY
) -> DataFrame:
    """Return machines whose clock skew affects streaming, with the range of their event-time offsets from arrival.

    Transport can only add delay, so the lowest-latency reading gives a lower bound on the clock offset
    (``offset_seconds``). A clock that is ``ahead`` makes other machines' readings late, and one that is ``behind``
    makes all of its own late. One that ``fell_back`` is sometimes correct but has ``stale_readings``, timestamped
    more than ``max_delay`` before arrival, which transport latency cannot explain.
    """
    offset = (
        F.unix_micros("event_time") - F.unix_micros("arrived_at")
    ) / MICROS_PER_SECOND
    max_offset = F.col("offset_seconds")
    stale_count = F.col("stale_readings")
    clock_status = (
        F.when(max_offset > 0, "ahead")
        .when(max_offset < -lateness, "behind")
        .when(stale_count > 0, "fell_back")
    )
    offset_stats = (
        filter_identified(readings)
        .groupBy("vm_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.max(offset).alias("offset_seconds"),
            F.min(offset).alias("least_offset_seconds"),
            F.count_if(offset < -max_delay).alias("stale_readings"),
        )
    )
    return offset_stats.withColumn("clock", clock_status).dropna(subset="clock")


def find_reporting_gaps(
    readings: DataFrame, threshold: int = MAX_HOLD_SECONDS
) -> DataFrame:
    """Return gaps between a machine's readings that exceed ``threshold`` seconds, by default the forward-fill limit."""
    return find_gaps(
        filter_identified(readings),
        ["vm_id"],
        F.unix_micros("event_time"),
        threshold * MICROS_PER_SECOND,
    ).select(
        "vm_id",
        F.timestamp_micros("before").alias("last_seen"),
        F.timestamp_micros("after").alias("next_seen"),
        floor_div(F.col("after") - F.col("before"), MICROS_PER_SECOND).alias(
            "gap_seconds"
        ),
    )


def find_missing_windows(table: DataFrame, step: int) -> DataFrame:
    """Return time ranges with no rows for any machine, in a table that should have a window every ``step`` seconds."""
    return find_gaps(
        table, [], F.unix_micros("window_start"), step * MICROS_PER_SECOND
    ).select(
        F.timestamp_micros("before").alias("last_before"),
        F.timestamp_micros("after").alias("first_after"),
        floor_div(F.col("after") - F.col("before") - 1, step * MICROS_PER_SECOND).alias(
            "missing_windows"
        ),
    )


def summarise_table(table: DataFrame) -> DataFrame:
    """Return a single row with a result table's row count and time range."""
    return table.agg(
        F.count("*").alias("row_count"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )


def summarise_rule_violations(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Count a keyed table's rows and duplicates by first violated rule (null for valid rows).

    For each key, all rows but one count as duplicates, regardless of violations; a valid row is preferred as the
    original. An existing ``violation`` value takes precedence over the rules in ``spec``.
    """
    row_count = F.col("copies")
    existing_violation = (
        F.col("violation") if "violation" in table.columns else F.lit(None)
    )
    is_first_group = (
        F.row_number().over(Window.partitionBy(*spec.key).orderBy("violation")) == 1
    )
    return (
        table.groupBy(
            F.coalesce(existing_violation, spec.violation).alias("violation"), *spec.key
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("repeats", row_count - is_first_group.cast("long"))
        .groupBy("violation")
        .agg(
            F.sum(row_count).alias("row_count"), F.sum("repeats").alias("repeated_rows")
        )
    )


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports with the same schema, labelling each with its ``table_name``."""
    labelled_reports = (
        report.select(F.lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
    return reduce(DataFrame.unionByName, labelled_reports)
