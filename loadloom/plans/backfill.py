"""Backfill and repair the result tables from retained readings."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import TimeRange, utc_date
from loadloom.operators.audits import union_table_reports
from loadloom.operators.holds import MAX_HOLD_SECONDS, sample_hold
from loadloom.operators.pairs import pair_machines
from loadloom.operators.windows import moving_average
from loadloom.runtime import overridden
from loadloom.schemas import (
    AGGREGATES,
    HELD,
    PAIRS,
    RAW_READINGS,
    READING_FIELDS,
    RESULT_TABLES,
    TEXT,
    TableSpec,
)
from loadloom.sources.warehouse import WRITE_SETTINGS, Warehouse

TRACKED_AGGREGATES = AGGREGATES.variant(adding={"outcome": TEXT})

# Value columns used to compare the rows of each result table.
CPU_COLUMNS = {
    AGGREGATES.name: ("avg_cpu",),
    HELD.name: ("cpu_held",),
    PAIRS.name: ("cpu_a", "cpu_b"),
}


def read_backup_readings(warehouse: Warehouse, span: TimeRange) -> DataFrame:
    """Read the backed-up readings needed to compute the windows that start within ``span``.

    Quarantined rows are included because the streaming jobs also count readings with a null ``avg_cpu``.
    """
    return (
        warehouse.table(RAW_READINGS)
        .read_all(span.extended(MAX_HOLD_SECONDS))
        .select(*READING_FIELDS)
    )


def recompute_results(
    spec: TableSpec, readings: DataFrame, tiebreak: str, span: TimeRange | None = None
) -> DataFrame:
    """Recompute a result table's rows before validation, optionally only for windows that start within ``span``."""
    builders = {
        AGGREGATES.name: moving_average,
        HELD.name: partial(sample_hold, tiebreak=tiebreak),
        PAIRS.name: pair_machines,
    }
    return _filter_by_window_start(builders[spec.name](readings), span)


def backfill_dates(warehouse: Warehouse, start_date: date, end_date: date) -> DataFrame:
    """Run :func:`backfill` from the backup table for the UTC dates ``start_date`` to ``end_date``, inclusive.

    Reads only those dates and the following day, which their last windows extend into.
    """
    if end_date < start_date:
        raise ValueError(
            f"The last date, {end_date}, is before the first, {start_date}"
        )
    dates = TimeRange.of_dates(start_date, end_date)
    return backfill(
        read_backup_readings(warehouse, dates),
        warehouse,
        tiebreak="avg_cpu",
        dates=dates,
    )


def backfill(
    readings: DataFrame,
    warehouse: Warehouse,
    tiebreak: str = "reading_id",
    dates: TimeRange | None = None,
) -> DataFrame:
    """Rebuild the three result tables from readings, overwriting whole date partitions, and return daily totals.

    A day's first readings also fall in the previous day's windows. For a partial rebuild, pass ``dates`` from
    :meth:`TimeRange.of_dates` to leave other partitions untouched. Those dates, or by default all dates with a
    reading, are overwritten even if they now produce no rows. The three writes run concurrently.
    """
    if dates is not None:
        overwrite_dates = dates.dates()
    elif all(warehouse.table(spec).is_empty() for spec in RESULT_TABLES):
        overwrite_dates = []
    else:
        overwrite_dates = [
            day
            for (day,) in readings.select(utc_date("event_time"))
            .distinct()
            .dropna()
            .collect()
        ]

    def write_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        table.replace(
            table.gathered(recompute_results(spec, readings, tiebreak, dates)),
            overwrite_dates,
            distinct_keys=True,
        )

    spark = readings.sparkSession
    with overridden(spark, WRITE_SETTINGS), ThreadPoolExecutor(
        len(RESULT_TABLES)
    ) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write_table), spec)
            for spec in RESULT_TABLES
        ]:
            future.result()
    return compute_daily_totals(warehouse)


def _filter_by_window_start(windows: DataFrame, span: TimeRange | None) -> DataFrame:
    return windows if span is None else windows.filter(span.holds())


def compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and CPU sum (NaN as zero) per result table and date, as a checksum for comparing runs."""

    def compute_totals(spec: TableSpec) -> DataFrame:
        cpu = F.nanvl(CPU_COLUMNS[spec.name][0], F.lit(0.0))
        by_date = warehouse.table(spec).read().groupBy("window_date")
        return by_date.agg(F.count("*").alias("row_count"), F.sum(cpu).alias("cpu_sum"))

    return union_table_reports(
        {spec.name: compute_totals(spec) for spec in RESULT_TABLES}
    )


def upsert_aggregates(
    readings: DataFrame, warehouse: Warehouse, span: TimeRange | None = None
) -> DataFrame:
    """Upsert the readings' moving averages into the stored table by key, and return the whole table.

    The ``outcome`` column is ``inserted`` or ``updated`` for upserted rows and ``kept`` for rows never upserted.
    If ``span`` is given, only windows that start within it are merged.
    """
    table = warehouse.table(TRACKED_AGGREGATES)
    averages = _filter_by_window_start(moving_average(readings), span)
    table.merge(averages.withColumn("outcome", F.lit("inserted")), _upsert_with_outcome)
    return table.read().select(
        *AGGREGATES.columns, F.coalesce("outcome", F.lit("kept")).alias("outcome")
    )


def _upsert_with_outcome(stored: DataFrame, new: DataFrame) -> DataFrame:
    keys = list(AGGREGATES.key)
    values = F.struct(*(name for name in stored.columns if name not in keys))
    joined = stored.select(*keys, values.alias("stored")).join(
        new.select(*keys, values.alias("new")), keys, "full"
    )
    updated = F.when(
        F.isnotnull("stored"), F.col("new").withField("outcome", F.lit("updated"))
    )
    return joined.select(
        *keys, F.coalesce(updated, "new", "stored").alias("row")
    ).select(*keys, "row.*")
