"""Per-machine time series and window specs for computing features and labels."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadloom.functions.clock import DAY, HOUR
from loadloom.operators.cleaning import aggregate_trace_points
from loadloom.operators.skew import with_chunks

TICK_SECONDS = 300

_LOOKBACK_SECONDS = DAY + HOUR
_LOOKAHEAD_SECONDS = HOUR
_CHUNK_SECONDS = 16 * DAY


def chunk_time_series(trace: DataFrame) -> DataFrame:
    """Split each machine's points into 16-day chunks. Drop the ``is_copy`` rows after using :func:`time_range_window`."""
    return with_chunks(
        aggregate_trace_points(trace),
        F.col("trace_time"),
        _CHUNK_SECONDS,
        _LOOKBACK_SECONDS,
        _LOOKAHEAD_SECONDS,
    )


def time_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-machine window from ``start`` to ``end`` seconds relative to each row; negative offsets look back."""
    if start < -_LOOKBACK_SECONDS or end > _LOOKAHEAD_SECONDS:
        raise ValueError(
            f"A timeline reaches {_LOOKBACK_SECONDS} seconds back and {_LOOKAHEAD_SECONDS} ahead"
        )
    return (
        Window.partitionBy("vm_id", "chunk")
        .orderBy("trace_time")
        .rangeBetween(start, end)
    )
