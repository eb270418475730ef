"""Dashboard queries over the stored tables: long-format time series ``(time, metric, value)`` and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import MINUTE, floor_time
from loadloom.functions.cpu import HIGH_CPU_THRESHOLD, round_for_comparison
from loadloom.operators.skew import top_k_per_group
from loadloom.operators.windows import moving_average

DEFAULT_RANGE_SECONDS = 30 * MINUTE
POINT_INTERVAL_SECONDS = 10
RANKING_SIZE = 10


def _aggregate_series(
    df: DataFrame, keys: Sequence[Column | str], agg_expr: Column, interval_seconds: int
) -> DataFrame:
    return df.groupBy(
        floor_time("window_start", interval_seconds).alias("time"), *keys
    ).agg(agg_expr.alias("value"))


def cpu_series(
    aggregates: DataFrame, interval_seconds: int = POINT_INTERVAL_SECONDS
) -> DataFrame:
    """Build a time series of each VM's moving average CPU."""
    return _aggregate_series(
        aggregates, [F.col("vm_id").alias("metric")], F.avg("avg_cpu"), interval_seconds
    )


def held_series(
    held_df: DataFrame, interval_seconds: int = POINT_INTERVAL_SECONDS
) -> DataFrame:
    """Build each VM's ``cpu_held`` series. Values are timestamped at the window start, before they were measured."""
    return _aggregate_series(
        held_df, [F.col("vm_id").alias("metric")], F.avg("cpu_held"), interval_seconds
    )


def pair_series(
    pairs: DataFrame, interval_seconds: int = POINT_INTERVAL_SECONDS
) -> DataFrame:
    """Build a CPU series for the first VM of each pair. Distinct pairs stay separate even if their labels collide."""
    label = F.concat("vm_id_a", F.lit(" x "), "vm_id_b")
    points = _aggregate_series(
        pairs, ["vm_id_a", "vm_id_b"], F.avg("cpu_a"), interval_seconds
    )
    return points.select("time", "vm_id_a", "vm_id_b", label.alias("metric"), "value")


def throughput_series(
    aggregates: DataFrame, interval_seconds: int = POINT_INTERVAL_SECONDS
) -> DataFrame:
    """Count readings per window across all VMs. Windows overlap, so a reading contributes to several points."""
    points = _aggregate_series(aggregates, [], F.sum("record_count"), interval_seconds)
    return points.select("time", F.lit("records").alias("metric"), "value")


def series_stats(series: DataFrame) -> DataFrame:
    """Compute the mean, maximum and latest non-null value of each metric for a chart legend."""
    return (
        series.filter(F.col("value").isNotNull())
        .groupBy("metric")
        .agg(
            F.avg("value").alias("mean_cpu"),
            F.max("value").alias("peak_cpu"),
            F.max_by("value", "time").alias("last_cpu"),
        )
    )


def flag_threshold(
    series: DataFrame, threshold: float = HIGH_CPU_THRESHOLD
) -> DataFrame:
    """Flag values that are NaN or at least ``threshold`` as ``high``. Charts draw these points in red."""
    return series.withColumn(
        "high", F.coalesce(F.col("value") >= threshold, F.lit(False))
    )


def cpu_ranking_order() -> list[Column]:
    """Return the ranking sort order: mean CPU descending, rounded to six decimals, with ties broken by smaller id."""
    return [round_for_comparison(F.col("avg_cpu")).desc(), F.col("vm_id").asc()]


def summarise_top_vms(aggregates: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the top ``k`` VMs by the unweighted mean of their window means, in descending order.

    ``total_records`` sums overlapping windows, so it counts a reading once for each window that contains it.
    """
    return (
        aggregates.groupBy("vm_id")
        .agg(
            F.avg("avg_cpu").alias("avg_cpu"),
            F.sum("record_count").alias("total_records"),
        )
        .orderBy(*cpu_ranking_order())
        .limit(k)
    )


def top_vms(aggregates: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the result of :func:`summarise_top_vms` without ``total_records``."""
    return summarise_top_vms(aggregates, k).drop("total_records")


def top_vms_per_window(aggregates: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the top ``k`` VMs by mean CPU in each window, with their 1-based rank in ``place``."""
    ranked = top_k_per_group(
        aggregates, ["window_start"], [F.desc("avg_cpu"), "vm_id"], k, "place"
    )
    return ranked.select("window_start", "place", "vm_id", "avg_cpu")


def get_top_vms_from_readings(readings: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the top ``k`` VMs from raw readings, excluding windows whose mean is null or NaN."""
    mean = F.col("avg_cpu")
    return summarise_top_vms(
        moving_average(readings).filter(mean.isNotNull() & ~F.isnan(mean)), k
    )
