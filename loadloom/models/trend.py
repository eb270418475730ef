"""Per-machine linear regression of CPU over time, to detect gradual growth or decline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import DAY
from loadloom.operators.cleaning import aggregate_trace_points


def _zero_if_tiny(value: Column) -> Column:
    return F.when(F.abs(value) < 1e-6, 0.0).otherwise(value)


def cpu_trend(trace: DataFrame) -> DataFrame:
    """Return the least-squares slope and the fitted value at the last point, for each machine with at least two points."""
    slope = F.col("slope")
    return (
        aggregate_trace_points(trace)
        .groupBy("vm_id")
        .agg(
            F.count("*").alias("point_count"),
            F.regr_slope("cpu", "trace_time").alias("slope"),
            F.avg("trace_time").alias("mean_time"),
            F.avg("cpu").alias("mean_cpu"),
            F.max("trace_time").alias("last_time"),
        )
        .filter(F.col("point_count") >= 2)
        .select(
            "vm_id",
            "point_count",
            _zero_if_tiny(slope * DAY).alias("slope_per_day"),
            "last_time",
            _zero_if_tiny(
                F.col("mean_cpu") + slope * (F.col("last_time") - F.col("mean_time"))
            ).alias("trend_cpu"),
        )
    )
