"""Dashboard panels and reports over the stored result tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadloom.functions.clock import TimeRange
from loadloom.operators import panels, windows
from loadloom.plans.dashboard import refresh
from loadloom.queries import sql_parts as sql
from loadloom.queries.defaults import DEFAULT_DASHBOARD_RANGE
from loadloom.sources.dataset import Dataset

_SINCE = "window_start >= TIMESTAMP '2025-03-09 23:40:00'"
_SHOWN = f"{_SINCE} AND window_start <= TIMESTAMP '2025-03-10 00:10:00'"
_TIME = "time_bucket(INTERVAL 10 SECONDS, window_start) AS time"


def cpu_series(
    spark: SparkSession, data_dir: str, span: TimeRange = DEFAULT_DASHBOARD_RANGE
) -> DataFrame:
    """Return each VM's moving average over a time range, ordered by time.

    This is the main chart: smoothing separates sustained load from the noise of individual readings.
    """
    return panels.cpu_series(
        Dataset(spark, data_dir).aggregates.filter(span.holds())
    ).orderBy("time", "metric")


CPU_SERIES_SQL = f"""
    SELECT {_TIME}, vm_id AS metric, avg(avg_cpu) AS value
    FROM {sql.STORED_AGGREGATES} WHERE {_SHOWN} GROUP BY ALL ORDER BY ALL"""


def pair_series(
    spark: SparkSession, data_dir: str, span: TimeRange = DEFAULT_DASHBOARD_RANGE
) -> DataFrame:
    """Return the CPU of VM pairs over a time range, ordered by time.

    Series that rise together suggest VMs that share a workload or contend for a host.
    """
    return panels.pair_series(
        Dataset(spark, data_dir).pairs.filter(span.holds())
    ).orderBy("time", "vm_id_a", "vm_id_b")


PAIR_SERIES_SQL = f"""
    SELECT {_TIME}, vm_id_a, vm_id_b, vm_id_a || ' x ' || vm_id_b AS metric, avg(cpu_a) AS value
    FROM {sql.STORED_PAIRS} WHERE {_SHOWN} GROUP BY ALL ORDER BY ALL"""


def held_series(
    spark: SparkSession, data_dir: str, span: TimeRange = DEFAULT_DASHBOARD_RANGE
) -> DataFrame:
    """Return each VM's sample-and-hold CPU over a time range, ordered by time.

    Plotted as a step chart, it gives a continuous line for VMs that report intermittently.
    """
    return panels.held_series(
        Dataset(spark, data_dir).held.filter(span.holds())
    ).orderBy("time", "metric")


HELD_SERIES_SQL = f"""
    SELECT {_TIME}, vm_id AS metric, avg(cpu_held) AS value
    FROM {sql.STORED_HELD} WHERE {_SHOWN} GROUP BY ALL ORDER BY ALL"""


def throughput_series(
    spark: SparkSession, data_dir: str, span: TimeRange = DEFAULT_DASHBOARD_RANGE
) -> DataFrame:
    """Return the record count per window across all VMs, ordered by time.

    A drop means that readings are not arriving, regardless of the fleet's CPU load.
    """
    return panels.throughput_series(
        Dataset(spark, data_dir).aggregates.filter(span.holds())
    ).orderBy("time")


THROUGHPUT_SERIES_SQL = f"""
    SELECT {_TIME}, 'records' AS metric, sum(record_count)::BIGINT AS value
    FROM {sql.STORED_AGGREGATES} WHERE {_SHOWN} GROUP BY ALL ORDER BY ALL"""


def vm_summary(
    spark: SparkSession,
    data_dir: str,
    span: TimeRange = TimeRange(DEFAULT_DASHBOARD_RANGE.start),
) -> DataFrame:
    """Return the top ten VMs by average CPU, with their record totals.

    The totals distinguish a VM under sustained load from one that reported only once.
    """
    return panels.summarise_top_vms(
        Dataset(spark, data_dir).aggregates.filter(span.holds())
    )


VM_SUMMARY_SQL = f"FROM {sql.ranking(f'(FROM {sql.STORED_AGGREGATES} WHERE {_SINCE})')}"


def top_vms(
    spark: SparkSession,
    data_dir: str,
    span: TimeRange = TimeRange(DEFAULT_DASHBOARD_RANGE.start),
) -> DataFrame:
    """Return the top ten VMs by average CPU.

    These are the VMs to investigate first. Windows are weighted equally, regardless of their reading count.
    """
    return panels.top_vms(Dataset(spark, data_dir).aggregates.filter(span.holds()))


TOP_VMS_SQL = f"SELECT vm_id, avg_cpu FROM ({VM_SUMMARY_SQL})"


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    end: datetime = DEFAULT_DASHBOARD_RANGE.end,
    length: int = panels.DEFAULT_RANGE_SECONDS,
) -> DataFrame:
    """Return all six panels for one time range, 30 minutes by default.

    A single job serves the whole refresh, and the two rankings share one aggregation.
    """
    dataset = Dataset(spark, data_dir)
    return refresh(dataset.aggregates, dataset.pairs, dataset.held, end, length)


DASHBOARD_REFRESH_SQL = f"""
    SELECT 'cpu' AS panel, time, metric, value, NULL::BIGINT AS total_records FROM ({CPU_SERIES_SQL})
    UNION ALL SELECT 'pairs', time, metric, value, NULL FROM ({PAIR_SERIES_SQL})
    UNION ALL SELECT 'held', time, metric, value, NULL FROM ({HELD_SERIES_SQL})
    UNION ALL SELECT 'throughput', time, metric, value, NULL FROM ({THROUGHPUT_SERIES_SQL})
    UNION ALL SELECT 'top', NULL, vm_id, avg_cpu, NULL FROM ({VM_SUMMARY_SQL})
    UNION ALL SELECT 'summary', NULL, vm_id, avg_cpu, total_records FROM ({VM_SUMMARY_SQL})"""


def series_stats(
    spark: SparkSession, data_dir: str, span: TimeRange = DEFAULT_DASHBOARD_RANGE
) -> DataFrame:
    """Return the mean, peak and last value of each VM's moving average for the chart legend.

    This lets users sort hundreds of series without inspecting each one.
    """
    return panels.series_stats(
        panels.cpu_series(Dataset(spark, data_dir).aggregates.filter(span.holds()))
    )


SERIES_STATS_SQL = f"""
    SELECT metric, avg(value) AS mean_cpu, max(value) AS peak_cpu, last(value ORDER BY time) AS last_cpu
    FROM ({CPU_SERIES_SQL}) GROUP BY metric"""


def flag_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored moving-average point, flagging those at or above the high-CPU threshold.

    This gives other jobs the same definition of high CPU that the chart shows in red.
    """
    return panels.flag_threshold(panels.cpu_series(Dataset(spark, data_dir).aggregates))


FLAG_THRESHOLD_SQL = f"""
    SELECT {_TIME}, vm_id AS metric, avg(avg_cpu) AS value, avg(avg_cpu) >= 80 AS high
    FROM {sql.STORED_AGGREGATES} GROUP BY ALL"""


def top_vms_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten VMs by average CPU in each stored window.

    Unlike a single ranking over the whole range, this shows when a VM entered or left the top ten.
    """
    return panels.top_vms_per_window(Dataset(spark, data_dir).aggregates)


TOP_VMS_PER_WINDOW_SQL = f"""
    SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY avg_cpu DESC, vm_id))::INT AS place,
           vm_id, avg_cpu
    FROM {sql.STORED_AGGREGATES} QUALIFY place <= 10"""


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored moving averages by hour, counting each reading once.

    A multi-day chart needs far fewer points than there are windows.
    """
    return windows.roll_up(Dataset(spark, data_dir).aggregates).withColumnRenamed(
        "period_start", "hour_start"
    )


HOURLY_ROLLUP_SQL = f"""
    SELECT date_trunc('hour', window_start) AS hour_start, vm_id,
           sum(a.avg_cpu * a.record_count) / nullif(sum(a.record_count), 0) AS avg_cpu,
           max(max_cpu) AS max_cpu, min(min_cpu) AS min_cpu, sum(record_count)::BIGINT AS record_count
    FROM {sql.STORED_AGGREGATES} a WHERE window_start = date_trunc('minute', window_start) GROUP BY 1, 2"""


def high_cpu_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes in which a VM's stored moving average stayed at or above 80 percent.

    Duration and peak distinguish a short burst from sustained overload.
    """
    return windows.high_cpu_episodes(Dataset(spark, data_dir).aggregates)


HIGH_CPU_EPISODES_SQL = f"""
    WITH high AS (
        SELECT *, window_start - lag(window_start) OVER (PARTITION BY vm_id ORDER BY window_start) AS step
        FROM {sql.STORED_AGGREGATES} WHERE avg_cpu >= 80 AND NOT isnan(avg_cpu)),
    numbered AS (
        SELECT *, count(*) FILTER (step > INTERVAL 20 SECONDS)
                  OVER (PARTITION BY vm_id ORDER BY window_start) AS episode
        FROM high)
    SELECT vm_id, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS window_count,
           avg(avg_cpu) AS mean_cpu, max(avg_cpu) AS peak_cpu
    FROM numbered GROUP BY vm_id, episode"""
