"""Sample-and-hold operators that forward-fill each VM's last known CPU across gaps between readings.

Batch input is first pre-aggregated to one row per VM and pane, where a pane is one output step. This bounds the
shuffle volume per VM, however often it reports. Each pane then emits only the output rows for which it is the latest,
so the 30x overlap of the default windows is never shuffled or aggregated.

Streaming input is aggregated by window instead, with partial aggregation before the shuffle, so that a late reading
still counts in its open windows. A reading is assigned only to windows where it may be the latest; see ``contenders``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.clock import HOUR, MICROS_PER_SECOND, add_seconds, floor_div
from loadloom.functions.cpu import HIGH_CPU_THRESHOLD
from loadloom.operators.cleaning import (
    filter_identified,
    filter_measured,
    filter_valid_readings,
)
from loadloom.operators.contenders import select_window_candidates
from loadloom.operators.skew import with_chunks

MAX_HOLD_SECONDS = 300
HOLD_STEP_SECONDS = 10
PANES_PER_CHUNK = 2048


def sample_hold(
    readings: DataFrame,
    size: int = MAX_HOLD_SECONDS,
    slide: int = HOLD_STEP_SECONDS,
    tiebreak: str = "reading_id",
    fill: float = 0.0,
) -> DataFrame:
    """Return the latest non-null CPU (or ``fill``) and the last event time for each VM and window.

    The latest reading is chosen by event time, then by greatest ``tiebreak``, never by arrival order. Windows are
    tumbling when ``slide`` equals ``size``. Supports batch DataFrames and watermarked streams.
    """
    return _latest_per_window(
        filter_identified(readings), size, slide, tiebreak, shift_micros=0
    ).select(
        "window_start",
        add_seconds("window_start", size).alias("window_end"),
        "vm_id",
        F.coalesce("cpu_held", F.lit(fill)).alias("cpu_held"),
        "last_event_time",
    )


def sample_hold_with_counts(
    readings: DataFrame,
    size: int = MAX_HOLD_SECONDS,
    slide: int = HOLD_STEP_SECONDS,
    tiebreak: str = "reading_id",
    fill: float = 0.0,
) -> DataFrame:
    """Compute :func:`sample_hold` on a watermarked stream, adding a ``reading_count`` for each VM and window."""
    return (
        select_window_candidates(filter_identified(readings), size, slide, tiebreak)
        .groupBy("vm_id", "window")
        .agg(*_newest(tiebreak), F.sum("weight").alias("reading_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "vm_id",
            F.coalesce("latest.cpu", F.lit(fill)).alias("cpu_held"),
            "last_event_time",
            "reading_count",
        )
    )


def forward_fill(
    readings: DataFrame,
    step: int = HOLD_STEP_SECONDS,
    max_age: int = MAX_HOLD_SECONDS,
    tiebreak: str = "reading_id",
) -> DataFrame:
    """Resample each VM at multiples of ``step``, using its latest reading less than ``max_age`` seconds old.

    Values are never filled backwards. On a watermarked stream, the series continues after the VM stops
    reporting, and its state is evicted when the hold expires.
    """
    # A one-microsecond shift makes each window exclude its start and include its end, which is the grid time.
    return _latest_per_window(
        filter_measured(readings), max_age, step, tiebreak, shift_micros=1
    ).select(
        F.timestamp_seconds(F.unix_seconds("window_start") + max_age).alias(
            "grid_time"
        ),
        "vm_id",
        "cpu_held",
        F.col("last_event_time").alias("reading_time"),
    )


def held_fleet_load(
    readings: DataFrame,
    step: int = HOLD_STEP_SECONDS,
    max_age: int = MAX_HOLD_SECONDS,
    threshold: float = HIGH_CPU_THRESHOLD,
) -> DataFrame:
    """Aggregate forward-filled fleet CPU at each grid time, so that every VM counts once however often it reports."""
    return (
        forward_fill(filter_valid_readings(readings), step, max_age)
        .groupBy("grid_time")
        .agg(
            F.count("*").alias("vm_count"),
            F.count_if(add_seconds("reading_time", step) <= F.col("grid_time")).alias(
                "stale_count"
            ),
            F.count_if(F.col("cpu_held") >= threshold).alias("high_count"),
            F.avg("cpu_held").alias("fleet_cpu"),
        )
    )


def time_weighted_cpu(
    readings: DataFrame,
    max_age: int = MAX_HOLD_SECONDS,
    threshold: float = HIGH_CPU_THRESHOLD,
) -> DataFrame:
    """Compute hourly average CPU per VM, weighting each value by the whole seconds it was held in that hour."""
    per_second = (
        filter_valid_readings(readings)
        .groupBy(F.unix_seconds("event_time").alias("pane"), "vm_id")
        .agg(F.max_by("avg_cpu", "reading_id").alias("cpu"))
    )
    held_seconds = F.col("held_to") - F.col("held_from") + 1
    return (
        _compute_hold_spans(per_second, max_age, HOUR)
        .groupBy("chunk", "vm_id")
        .agg(
            F.sum(held_seconds).alias("held_seconds"),
            F.sum(F.when(F.col("cpu") >= threshold, held_seconds).otherwise(0)).alias(
                "high_seconds"
            ),
            (F.sum(F.col("cpu") * held_seconds) / F.sum(held_seconds)).alias("avg_cpu"),
        )
        .withColumn("chunk", F.timestamp_seconds(F.col("chunk") * HOUR))
        .withColumnRenamed("chunk", "hour_start")
    )


def _latest_per_window(
    readings: DataFrame, size: int, slide: int, tiebreak: str, shift_micros: int
) -> DataFrame:
    """Return ``(window_start, vm_id, cpu_held, last_event_time)``; ``cpu_held`` is null if the window has no CPU value."""
    if size % slide:
        raise ValueError("The length of a hold must be a multiple of its step")
    aggregate_windows = (
        _latest_per_window_streaming
        if readings.isStreaming
        else _latest_per_window_batch
    )
    return aggregate_windows(readings, tiebreak, size, slide, shift_micros)


def _newest(tiebreak: str) -> list[Column]:
    """Return aggregates for ``latest`` (the last reading with a non-null CPU) and ``last_event_time``."""
    cpu = F.col("avg_cpu")
    candidate = F.struct(
        F.col("event_time").alias("time"),
        F.col(tiebreak).alias("tiebreak"),
        cpu.alias("cpu"),
    )
    return [
        F.max(F.when(cpu.isNotNull(), candidate)).alias("latest"),
        F.max("event_time").alias("last_event_time"),
    ]


def _latest_per_window_batch(
    readings: DataFrame, tiebreak: str, size: int, slide: int, shift: int
) -> DataFrame:
    pane = floor_div(F.unix_micros("event_time") - shift, slide * MICROS_PER_SECOND)
    panes = readings.groupBy(pane.alias("pane"), "vm_id").agg(*_newest(tiebreak))
    panes_per_window = size // slide
    if panes_per_window == 1:
        windows = panes.withColumnRenamed("pane", "last_pane")
    else:
        spans = _compute_hold_spans(
            panes,
            panes_per_window,
            max(PANES_PER_CHUNK, panes_per_window),
            carried=["latest"],
        )
        windows = spans.withColumn(
            "last_pane", F.explode(F.sequence("held_from", "held_to"))
        )
    start = F.timestamp_micros(
        (F.col("last_pane") - (panes_per_window - 1)) * (slide * MICROS_PER_SECOND)
        + shift
    )
    return windows.select(
        start.alias("window_start"),
        "vm_id",
        F.when(F.col("latest.time") >= start, F.col("latest.cpu")).alias("cpu_held"),
        "last_event_time",
    )


def _latest_per_window_streaming(
    readings: DataFrame, tiebreak: str, size: int, slide: int, shift: int
) -> DataFrame:
    windows = select_window_candidates(readings, size, slide, tiebreak, shift).groupBy(
        "vm_id", "window"
    )
    start = F.col("window.start").alias("window_start")
    cpu = F.col("latest.cpu").alias("cpu_held")
    return windows.agg(*_newest(tiebreak)).select(
        start, "vm_id", cpu, "last_event_time"
    )


def _compute_hold_spans(
    panes: DataFrame, max_hold_panes: int, chunk_width: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Add the pane range ``held_from`` to ``held_to`` in which each row is its VM's latest, split at chunk boundaries.

    A row is held for at most ``max_hold_panes`` panes. Nulls in the ``carried`` columns are forward-filled.
    """
    pane = F.col("pane")
    chunk_start = F.col("chunk") * chunk_width
    chunk_window = Window.partitionBy("vm_id", "chunk").orderBy("pane")
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    span_columns = {
        "held_from": F.greatest(pane, chunk_start),
        "held_to": F.least(
            F.lead(pane).over(chunk_window),
            pane + max_hold_panes,
            chunk_start + chunk_width,
        )
        - 1,
        **{
            name: F.last(name, ignorenulls=True).over(running_window)
            for name in carried
        },
    }
    chunks = with_chunks(panes, pane, chunk_width, lookback=max_hold_panes - 1)
    return chunks.withColumns(span_columns).filter(
        F.col("held_from") <= F.col("held_to")
    )
