"""Operators on ticks: the distinct timestamps of a trace, in numeric order regardless of row order in the files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.operators.ordering import with_global_row_index
from loadloom.operators.skew import lookup_side
from loadloom.runtime import materialize

TICK_LIMIT = 1500


def _drop_null_times(trace: DataFrame) -> DataFrame:
    return trace.filter(F.col("trace_time").isNotNull())


def _distinct_ticks(trace: DataFrame) -> DataFrame:
    return _drop_null_times(trace).select("trace_time").distinct()


def count_per_tick(trace: DataFrame) -> DataFrame:
    """Count the readings and distinct VMs in each tick."""
    return (
        _drop_null_times(trace)
        .groupBy("trace_time")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("vm_id").alias("vm_count"),
        )
    )


def filter_first_ticks(trace: DataFrame, max_ticks: int = TICK_LIMIT) -> DataFrame:
    """Keep the rows of the earliest ``max_ticks`` ticks. The cutoff filters the scan, so trace rows are not shuffled."""
    last_tick = (
        _distinct_ticks(trace)
        .orderBy("trace_time")
        .limit(max_ticks)
        .agg(F.max("trace_time"))
    )
    return trace.filter(F.col("trace_time") <= last_tick.scalar())


def rank_ticks(trace: DataFrame, max_ticks: int | None = None) -> DataFrame:
    """Rank all ticks, or the first ``max_ticks``, from 0 in one scan. Returns ``(trace_time, tick_size, tick_rank)``."""
    tick_sizes = (
        _drop_null_times(trace)
        .groupBy("trace_time")
        .agg(F.count("*").alias("tick_size"))
    )
    if max_ticks is None:
        return with_global_row_index(
            materialize(tick_sizes), ["trace_time"], "tick_rank"
        )
    first_ticks = tick_sizes.orderBy("trace_time").limit(max_ticks)
    return first_ticks.withColumn(
        "tick_rank",
        (F.row_number().over(Window.orderBy("trace_time")) - 1).cast("long"),
    )


def rebase_time(
    trace: DataFrame, base_epoch: int, step: int = 1, ticks: DataFrame | None = None
) -> DataFrame:
    """Set the ``event_time`` of the n-th tick (0-based) to ``base_epoch + n * step`` in epoch seconds.

    This removes gaps between ticks, so days of five-minute readings replay through the streaming jobs in minutes.
    ``ticks`` accepts a precomputed result of :func:`rank_ticks`; rows from any other tick are dropped.
    """
    ranks = (rank_ticks(trace) if ticks is None else ticks).select(
        "trace_time", "tick_rank"
    )
    return (
        trace.join(lookup_side(ranks) or ranks, "trace_time")
        .withColumn(
            "event_time", F.timestamp_seconds(base_epoch + F.col("tick_rank") * step)
        )
        .select(
            "trace_time",
            "event_time",
            *(name for name in trace.columns if name != "trace_time")
        )
    )
