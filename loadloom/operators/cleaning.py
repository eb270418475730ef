"""Filters that validate readings before analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import add_seconds
from loadloom.functions.cpu import is_percentage


def filter_identified(readings: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Keep readings with a non-null time and VM ID."""
    return readings.filter(F.col(time_col).isNotNull() & F.col("vm_id").isNotNull())


def filter_measured(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null time, VM ID and average CPU, without checking the CPU range."""
    return filter_identified(readings).filter(F.col("avg_cpu").isNotNull())


def filter_valid_readings(
    readings: DataFrame, time_col: str = "event_time"
) -> DataFrame:
    """Keep readings with a non-null time and VM ID and an average CPU between 0 and 100."""
    return filter_identified(readings, time_col).filter(is_percentage(F.col("avg_cpu")))


def event_time_rejection_reason(max_lead: int | None) -> Column:
    """Return the reason a watermarked stream must reject a reading, or null if its event time is acceptable.

    The watermark starts at the Unix epoch, so any earlier reading is always late. It also never moves backwards, so
    one future-dated reading would make the stream drop all others until that date. ``max_lead`` is the maximum number
    of seconds by which event time may exceed arrival time; None disables this check.
    """
    reason = F.when(F.unix_micros("event_time") < 0, "event_time_before_1970")
    if max_lead is None:
        return reason
    return reason.when(
        F.col("event_time") > add_seconds("arrived_at", max_lead), "future_event_time"
    )


def filter_valid_event_times(readings: DataFrame, max_lead: int | None) -> DataFrame:
    """Keep readings for which :func:`event_time_rejection_reason` is null."""
    return readings.filter(event_time_rejection_reason(max_lead).isNull())


def filter_valid_trace(trace: DataFrame) -> DataFrame:
    """Keep trace readings with a non-null time and VM ID and an average CPU between 0 and 100."""
    return filter_valid_readings(trace, "trace_time")


def aggregate_trace_points(trace: DataFrame) -> DataFrame:
    """Average valid readings into one ``(vm_id, trace_time, cpu)`` row per VM and trace time."""
    return (
        filter_valid_trace(trace)
        .groupBy("vm_id", "trace_time")
        .agg(F.avg("avg_cpu").alias("cpu"))
    )
