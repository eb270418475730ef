"""Monitoring jobs over a live stream of readings: forward-filled series, sessions, alerts and the top-k ranking."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import MICROS_PER_SECOND, floor_time, format_interval
from loadloom.functions.cpu import HIGH_CPU_THRESHOLD, round_for_comparison
from loadloom.operators.cleaning import filter_measured, filter_valid_readings
from loadloom.operators.holds import MAX_HOLD_SECONDS, HOLD_STEP_SECONDS, forward_fill
from loadloom.operators.panels import (
    DEFAULT_RANGE_SECONDS,
    RANKING_SIZE,
    summarise_top_vms,
)
from loadloom.operators.sequences import STEPS_PER_CHUNK, filter_by_previous_value
from loadloom.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_SIZE,
    WINDOW_SLIDE,
    moving_average,
    with_watermark,
)
from loadloom.runtime import cached
from loadloom.schemas import (
    BY_WINDOW_DATE,
    INTEGER,
    REAL,
    SMALL_INTEGER,
    TEXT,
    TIME,
    TableSpec,
    partition_by_date,
)
from loadloom.sources.warehouse import Table
from loadloom.streaming.runner import Batch, StreamJob
from loadloom.streaming.sinks import BatchStateStore, KeyedTable, idempotent_append_sink

FILLED_SERIES = TableSpec(
    "vm_filled_series",
    {"grid_time": TIME, "vm_id": TEXT, "cpu_held": REAL, "reading_time": TIME},
    partitions=(partition_by_date("grid_date", "grid_time"),),
    key=("grid_time", "vm_id"),
)

SESSIONS = TableSpec(
    "vm_reporting_sessions",
    {"vm_id": TEXT, "first_seen": TIME, "last_seen": TIME, "reading_count": INTEGER},
    partitions=(partition_by_date("first_date", "first_seen"),),
    key=("first_seen", "vm_id"),
)

ALERTS = TableSpec(
    "vm_cpu_alerts",
    {"vm_id": TEXT, "window_start": TIME, "alert": TEXT, "avg_cpu": REAL},
    partitions=(BY_WINDOW_DATE,),
    key=("window_start", "vm_id"),
)

RANKING = TableSpec(
    "vm_ranking",
    {"place": SMALL_INTEGER, "vm_id": TEXT, "avg_cpu": REAL, "total_records": INTEGER},
    partitions=(),
)


def forward_fill_job(
    readings: DataFrame,
    table: KeyedTable,
    lateness: int = ALLOWED_LATENESS,
    step: int = HOLD_STEP_SECONDS,
    max_age: int = MAX_HOLD_SECONDS,
    tiebreak: str = "reading_id",
) -> StreamJob:
    """Append each VM's forward-filled value at every grid time, including during gaps in its readings."""
    filled = forward_fill(
        with_watermark(filter_measured(readings), lateness), step, max_age, tiebreak
    )
    return StreamJob("forward_fill", filled, idempotent_append_sink(table))


def sessions_job(
    readings: DataFrame,
    table: KeyedTable,
    lateness: int = ALLOWED_LATENESS,
    max_gap: int = MAX_HOLD_SECONDS,
) -> StreamJob:
    """Append a VM's reporting session once it has been inactive for ``max_gap`` and the watermark has passed."""
    sessions = (
        with_watermark(readings, lateness)
        .groupBy("vm_id", F.session_window("event_time", format_interval(max_gap)))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("reading_count"),
        )
    )
    return StreamJob(
        "sessions", sessions.select(*SESSIONS.columns), idempotent_append_sink(table)
    )


def alerts_job(
    readings: DataFrame,
    table: KeyedTable,
    lateness: int = ALLOWED_LATENESS,
    level: float = HIGH_CPU_THRESHOLD,
) -> StreamJob:
    """Append ``raised`` when a VM's moving average reaches ``level`` and ``cleared`` when it falls below.

    Gaps in the readings do not change alert state, so only VMs with an open alert are kept in state between batches.
    """
    append_sink = idempotent_append_sink(table)
    is_high = F.col("high")
    has_changed = is_high != F.coalesce("previous", F.lit(False))

    def update_alerts(batch: Batch) -> None:
        state_store = BatchStateStore(batch, {"vm_id": TEXT, "window_start": TIME})
        # Represent each open alert by the window that raised it, which precedes every window in this batch.
        states = batch.rows.withColumn(
            "high", round_for_comparison(F.col("avg_cpu")) >= level
        ).unionByName(
            state_store.received().withColumn("high", F.lit(True)),
            allowMissingColumns=True,
        )
        start = F.unix_seconds("window_start")
        chunk_width = WINDOW_SLIDE * STEPS_PER_CHUNK
        with cached(
            filter_by_previous_value(
                states, ["vm_id"], start, "high", chunk_width, has_changed
            )
        ) as transitions:
            alerts = transitions.dropna(subset="avg_cpu").withColumn(
                "alert", F.when(is_high, "raised").otherwise("cleared")
            )
            append_sink(replace(batch, rows=alerts))
            latest_states = transitions.groupBy("vm_id").agg(
                F.max("window_start").alias("window_start"),
                F.max_by("high", "window_start").alias("high"),
            )
            state_store.hand_on(latest_states.filter(is_high))

    windows = moving_average(with_watermark(filter_valid_readings(readings), lateness))
    return StreamJob(
        "alerts", windows.select("vm_id", "window_start", "avg_cpu"), update_alerts
    )


def ranking_job(
    readings: DataFrame,
    table: Table,
    lateness: int = ALLOWED_LATENESS,
    length: int = DEFAULT_RANGE_SECONDS,
    k: int = RANKING_SIZE,
) -> StreamJob:
    """After each batch, overwrite the top-k VM ranking over closed windows that began in the last ``length`` seconds.

    The lookback is measured from the latest event time. Each VM's sum and count per window slide stay in state while
    they can affect the ranking, so readings may arrive out of order. Read the result with :func:`read_ranking`.
    """
    table.create()

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows):
            update_ranking(batch)

    def update_ranking(batch: Batch) -> None:
        state_store = BatchStateStore(
            batch, {"vm_id": TEXT, "newest": TIME, "cpu_sum": REAL, "readings": INTEGER}
        )
        combined = batch.rows.unionByName(state_store.received())
        latest_micros = combined.agg(F.max(F.unix_micros("newest"))).first()[0]
        if latest_micros is None:
            return
        range_start, watermark = (
            F.timestamp_micros(F.lit(latest_micros - seconds * MICROS_PER_SECOND))
            for seconds in (length, lateness)
        )
        slide_totals = state_store.hand_on(
            combined.filter(F.col("newest") >= range_start)
            .groupBy("vm_id", floor_time("newest", WINDOW_SLIDE))
            .agg(
                F.max("newest").alias("newest"),
                *(F.sum(name).alias(name) for name in ("cpu_sum", "readings"))
            )
        )
        windows = (
            slide_totals.groupBy(
                "vm_id",
                F.window(
                    "newest",
                    format_interval(WINDOW_SIZE),
                    format_interval(WINDOW_SLIDE),
                ),
            )
            .agg(
                (F.sum("cpu_sum") / F.sum("readings")).alias("avg_cpu"),
                F.sum("readings").alias("record_count"),
            )
            .filter(
                (F.col("window.start") >= range_start)
                & (F.col("window.end") <= watermark)
            )
        )
        table.replace(_with_rank(summarise_top_vms(windows, k)))

    partial_aggregates = filter_valid_readings(readings).select(
        "vm_id",
        F.col("event_time").alias("newest"),
        F.col("avg_cpu").alias("cpu_sum"),
        F.lit(1).alias("readings"),
    )
    return StreamJob("ranking", partial_aggregates, process_batch)


def _with_rank(top_vms: DataFrame) -> DataFrame:
    """Rank a small top-k result. Empty input yields a row of nulls so it still overwrites the previous ranking."""
    entry = F.struct(
        -round_for_comparison(F.col("avg_cpu")), "vm_id", "avg_cpu", "total_records"
    )
    sorted_entries = top_vms.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    ranked = sorted_entries.select(
        F.posexplode_outer("entries").alias("index", "entry")
    )
    return ranked.select((F.col("index") + 1).alias("place"), "entry.*")


def read_ranking(table: Table) -> DataFrame:
    """Read the latest ranking written by :func:`ranking_job`."""
    return table.read().dropna(subset="place")
