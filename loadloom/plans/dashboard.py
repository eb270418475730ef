"""Refresh the six dashboard panels for a time range."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import TimeRange
from loadloom.operators import panels
from loadloom.schemas import AGGREGATES, HELD, PAIRS
from loadloom.sources.database import Database
from loadloom.sources.warehouse import Warehouse


def dashboard_range(
    end: datetime, length: int = panels.DEFAULT_RANGE_SECONDS
) -> TimeRange:
    """Return the time range of ``length`` seconds ending at ``end``, 30 minutes by default."""
    return TimeRange(end - timedelta(seconds=length), end)


def refresh_from_store(
    store: Warehouse | Database,
    end: datetime,
    length: int = panels.DEFAULT_RANGE_SECONDS,
) -> DataFrame:
    """Run :func:`refresh` on the stored result tables, reading only the required time range from each."""
    span = dashboard_range(end, length)
    aggregates = store.table(AGGREGATES).read_range(TimeRange(span.start))
    return refresh(
        aggregates,
        store.table(PAIRS).read_range(span),
        store.table(HELD).read_range(span),
        end,
        length,
    )


def refresh(
    aggregates: DataFrame,
    pairs: DataFrame,
    held: DataFrame,
    end: datetime,
    length: int = panels.DEFAULT_RANGE_SECONDS,
) -> DataFrame:
    """Return all panels as ``(panel, time, metric, value, total_records)``.

    The four time series cover the range. The two rankings have a null ``time`` and use all data from its start onward.
    """
    span = dashboard_range(end, length)
    series = {
        "cpu": panels.cpu_series(aggregates.filter(span.holds())),
        "pairs": panels.pair_series(pairs.filter(span.holds())),
        "held": panels.held_series(held.filter(span.holds())),
        "throughput": panels.throughput_series(aggregates.filter(span.holds())),
    }
    charts = [
        points.select(
            F.lit(name).alias("panel"), "time", "metric", F.col("value").cast("double")
        )
        for name, points in series.items()
    ]
    rankings = (
        panels.summarise_top_vms(aggregates.filter(TimeRange(span.start).holds()))
        .withColumnsRenamed({"vm_id": "metric", "avg_cpu": "value"})
        .withColumn("panel", F.explode(F.lit(["top", "summary"])))
        .withColumn(
            "total_records", F.when(F.col("panel") == "summary", F.col("total_records"))
        )
    )
    return reduce(DataFrame.unionByName, charts).unionByName(
        rankings, allowMissingColumns=True
    )
