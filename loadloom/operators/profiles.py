"""CPU utilisation profiles for individual VMs and the whole fleet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.clock import DAY, HOUR, floor_div, hour_of_day
from loadloom.functions.cpu import HIGH_CPU_THRESHOLD, round_for_comparison
from loadloom.operators.cleaning import (
    filter_valid_readings,
    filter_valid_trace,
    aggregate_trace_points,
)
from loadloom.operators.ordering import percentile_of_ranked, with_group_rank
from loadloom.operators.skew import with_chunks


def compute_utilisation_profile(
    readings: DataFrame, threshold: float = HIGH_CPU_THRESHOLD
) -> DataFrame:
    """Compute each VM's reporting time range and CPU distribution, with an exact median and 95th percentile."""
    valid_readings = filter_valid_readings(readings).select(
        "reading_id", "vm_id", "event_time", "avg_cpu"
    )
    return (
        with_group_rank(valid_readings, "vm_id", "avg_cpu", "reading_id")
        .groupBy("vm_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(F.col("avg_cpu") >= threshold).alias("high_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.avg("avg_cpu").alias("mean_cpu"),
            percentile_of_ranked("avg_cpu", 0.5).alias("median_cpu"),
            percentile_of_ranked("avg_cpu", 0.95).alias("p95_cpu"),
            F.max("avg_cpu").alias("peak_cpu"),
        )
    )


def flag_fleet_spikes(
    trace: DataFrame, lookback: int = HOUR, margin: float = 2.0
) -> DataFrame:
    """Compute fleet CPU per tick and flag a ``spike`` where it is at least ``margin`` above the trailing average."""
    ticks = aggregate_trace_points(trace).groupBy("trace_time")
    fleet = ticks.agg(F.count("*").alias("vm_count"), F.avg("cpu").alias("fleet_cpu"))
    baseline_window = (
        Window.partitionBy("chunk").orderBy("trace_time").rangeBetween(-lookback, -1)
    )
    excess = round_for_comparison(F.col("fleet_cpu") - F.col("baseline_cpu"))
    return (
        with_chunks(fleet, F.col("trace_time"), max(DAY, lookback), lookback=lookback)
        .withColumn("baseline_cpu", F.avg("fleet_cpu").over(baseline_window))
        .filter(~F.col("is_copy"))
        .select(
            *fleet.columns,
            "baseline_cpu",
            F.coalesce(excess >= margin, F.lit(False)).alias("spike")
        )
    )


def detect_scheduled_load(
    trace: DataFrame, threshold: float = HIGH_CPU_THRESHOLD, min_days: int = 2
) -> DataFrame:
    """Find hours of the day with recurring high CPU on VMs whose overall mean is below ``threshold``.

    The hourly mean must reach ``threshold`` on every day that the VM reports in that hour. ``vm_count`` is the
    number of VMs with scheduled load in the same hour, which indicates contention for hosts.
    """
    trace_time = F.col("trace_time")
    mean = F.col("total") / F.col("readings")
    vm_window = Window.partitionBy("vm_id")
    scheduled_load = (
        filter_valid_trace(trace)
        .groupBy(
            "vm_id",
            hour_of_day(trace_time).alias("hour_of_day"),
            floor_div(trace_time, DAY).alias("day"),
        )
        .agg(F.sum("avg_cpu").alias("total"), F.count("*").alias("readings"))
        .groupBy("vm_id", "hour_of_day")
        .agg(
            F.count("*").alias("day_count"),
            F.min(mean).alias("calmest_day"),
            F.sum("total").alias("total"),
            F.sum("readings").alias("readings"),
        )
        .withColumn(
            "overall_cpu",
            F.sum("total").over(vm_window) / F.sum("readings").over(vm_window),
        )
        .filter(F.col("day_count") >= min_days)
        .filter(
            (round_for_comparison(F.col("calmest_day")) >= threshold)
            & (round_for_comparison(F.col("overall_cpu")) < threshold)
        )
        .select(
            "vm_id", "hour_of_day", "day_count", mean.alias("hour_cpu"), "overall_cpu"
        )
    )
    hourly_counts = scheduled_load.groupBy("hour_of_day").agg(
        F.count("*").alias("vm_count")
    )  # At most 24 rows.
    return scheduled_load.join(F.broadcast(hourly_counts), "hour_of_day").select(
        *scheduled_load.columns, "vm_count"
    )
