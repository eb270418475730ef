"""Sliding-window CPU statistics per VM, with rollups, high-CPU episodes and spike detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    format_interval,
    period_index,
)
from loadloom.functions.cpu import HIGH_CPU_THRESHOLD, round_for_comparison, is_high
from loadloom.operators.cleaning import filter_identified, filter_valid_readings
from loadloom.operators.sequences import find_consecutive_runs
from loadloom.operators.skew import prepare_for_skew_join

WINDOW_SIZE = 60
WINDOW_SLIDE = 20
ALLOWED_LATENESS = 30


def with_watermark(readings: DataFrame, lateness: int = ALLOWED_LATENESS) -> DataFrame:
    """Add a watermark that keeps windows open until the latest event time is ``lateness`` seconds past their end.

    Apply filters first, since any reading passed in can advance the watermark. The watermark is a no-op in batch.
    """
    return filter_identified(readings).withWatermark(
        "event_time", format_interval(lateness)
    )


def moving_average(
    readings: DataFrame,
    size: int = WINDOW_SIZE,
    slide: int = WINDOW_SLIDE,
    **further: Column
) -> DataFrame:
    """Compute mean, maximum and minimum CPU and the reading count per VM and sliding window.

    Null measurements are ignored but their rows are counted. ``further`` defines additional aggregates. On a
    stream with a watermark each window is emitted once, when the watermark reaches its end.
    """
    aggregations = {
        "avg_cpu": F.avg("avg_cpu"),
        "max_cpu": F.max("max_cpu"),
        "min_cpu": F.min("min_cpu"),
        "record_count": F.count("*"),
        **further,
    }
    return (
        filter_identified(readings)
        .groupBy(
            F.window("event_time", format_interval(size), format_interval(slide)),
            "vm_id",
        )
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select("window_start", "window_end", "vm_id", *aggregations)
    )


def roll_up(
    aggregates: DataFrame, period: int = HOUR, size: int = WINDOW_SIZE
) -> DataFrame:
    """Roll up stored windows into longer periods, weighting the mean by reading count.

    Only windows that start at a multiple of their ``size`` are used. They do not overlap, so each reading
    is counted once.
    """
    return (
        aggregates.filter(F.col("window_start") == floor_time("window_start", size))
        .groupBy(floor_time("window_start", period).alias("period_start"), "vm_id")
        .agg(
            F.try_divide(
                F.sum(F.col("avg_cpu") * F.col("record_count")), F.sum("record_count")
            ).alias("avg_cpu"),
            F.max("max_cpu").alias("max_cpu"),
            F.min("min_cpu").alias("min_cpu"),
            F.sum("record_count").alias("record_count"),
        )
    )


def high_cpu_episodes(
    aggregates: DataFrame,
    threshold: float = HIGH_CPU_THRESHOLD,
    slide: int = WINDOW_SLIDE,
) -> DataFrame:
    """Find each VM's runs of consecutive windows with a high moving average. A missing window ends an episode."""
    cpu = F.col("avg_cpu")
    high_windows = aggregates.filter(is_high(cpu, threshold)).withColumns(
        {"cpu_sum": cpu, "peak_cpu": cpu}
    )
    aggregations = {"window_end": F.max, "cpu_sum": F.sum, "peak_cpu": F.max}
    return find_consecutive_runs(
        high_windows,
        ["vm_id"],
        F.unix_micros("window_start"),
        slide * MICROS_PER_SECOND,
        aggregations,
    ).select(
        "vm_id",
        F.timestamp_micros("low").alias("episode_start"),
        F.col("window_end").alias("episode_end"),
        F.col("length").alias("window_count"),
        (F.col("cpu_sum") / F.col("length")).alias("mean_cpu"),
        "peak_cpu",
    )


def detect_spikes(
    readings: DataFrame,
    margin: float = 20.0,
    size: int = WINDOW_SIZE,
    slide: int = WINDOW_SLIDE,
) -> DataFrame:
    """Return readings at least ``margin`` above ``baseline_cpu``, the mean of their VM's last completed window.

    A single aggregation computes both the baseline and the peak of each slide interval, so only intervals that
    contain a spike are joined back to the readings.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    cpu = F.col("avg_cpu")
    offset = F.col("slides_ahead")
    bucketed = filter_valid_readings(readings).withColumn(
        "slide", period_index("event_time", slide)
    )
    spike_intervals = (
        bucketed.withColumn(
            "slides_ahead", F.explode(F.lit(list(range(size // slide + 1))))
        )
        .groupBy((F.col("slide") + offset).alias("slide"), "vm_id")
        .agg(
            F.avg(F.when(offset > 0, cpu)).alias("baseline_cpu"),
            F.max(F.when(offset == 0, cpu)).alias("peak"),
        )
        .filter(round_for_comparison(F.col("peak") - F.col("baseline_cpu")) >= margin)
    )
    return (
        bucketed.join(prepare_for_skew_join(spike_intervals), ["slide", "vm_id"])
        .filter(round_for_comparison(cpu - F.col("baseline_cpu")) >= margin)
        .select(*readings.columns, "baseline_cpu")
    )
