"""Windowed aggregations, sample-and-hold and per-VM statistics over the readings table."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators import baselines, holds, panels, profiles, sketches, windows
from loadloom.queries import sql_parts as sql
from loadloom.sources.dataset import Dataset


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU statistics per VM over 60-second windows sliding every 20 seconds.

    This is the batch equivalent of the streaming job, so every window is emitted and no readings are dropped as late.
    """
    return windows.moving_average(Dataset(spark, data_dir).readings)


MOVING_AVERAGE_SQL = (
    f"FROM {sql.window_statistics_sql(sql.sliding_windows_sql(sql.READINGS, 60, 20))}"
)


def hottest_vms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top 10 VMs by mean CPU, using moving averages computed from raw readings.

    No stored result table is needed, so this is the quickest way to inspect a new batch of readings.
    """
    return panels.get_top_vms_from_readings(Dataset(spark, data_dir).readings)


HOTTEST_VMS_SQL = (
    f"FROM {sql.ranking(f'({MOVING_AVERAGE_SQL} WHERE NOT isnan(avg_cpu))')}"
)


def spikes_over_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings at least 20 percentage points above the average of their VM's last completed window.

    These spikes are too short to show in a moving average but can still stall a service.
    """
    return windows.detect_spikes(
        Dataset(spark, data_dir).readings.select(
            "reading_id", "vm_id", "event_time", "avg_cpu"
        )
    )


SPIKES_OVER_MOVING_AVERAGE_SQL = f"""
    SELECT r.reading_id, r.vm_id, make_timestamp(r.t) AS event_time, r.avg_cpu, avg(b.avg_cpu) AS baseline_cpu
    FROM {sql.sliding_windows_sql(sql.VALID_READINGS, 20, 20)} r
    JOIN {sql.VALID_READINGS} b ON b.vm_id = r.vm_id AND b.t >= r.w - 60000000 AND b.t < r.w
    GROUP BY ALL HAVING round(r.avg_cpu - baseline_cpu, 6) >= 20"""


def sample_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known CPU per VM in five-minute windows sliding every 10 seconds.

    A VM stays in the table for five minutes after its last reading, which fills gaps from irregular reporting.
    """
    return holds.sample_hold(Dataset(spark, data_dir).readings)


SAMPLE_HOLD_SQL = f"FROM {sql.held_values_sql(sql.sliding_windows_sql(sql.READINGS, 300, 10), 'reading_id')}"


def sample_hold_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known CPU per VM in 30-second tumbling windows.

    This downsamples readings to a fixed interval. Each reading falls in exactly one window, so gaps are not filled.
    """
    return holds.sample_hold(Dataset(spark, data_dir).readings, size=30, slide=30)


SAMPLE_HOLD_TUMBLING_SQL = f"FROM {sql.held_values_sql(sql.sliding_windows_sql(sql.READINGS, 30, 30), 'reading_id')}"


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each VM's readings to a 10-second grid, forward-filling for up to five minutes.

    There is no look-ahead, so the series is safe to use as input to alerts and models.
    """
    return holds.forward_fill(Dataset(spark, data_dir).readings)


_FILLED = f"""
    SELECT make_timestamp(g) AS grid_time, vm_id, last(avg_cpu ORDER BY t, reading_id) AS cpu_held,
           make_timestamp(max(t)) AS reading_time
    FROM (SELECT r.*, {sql.floor_sql("t", 10_000_000)} + i * 10000000 AS g FROM used r, range(31) steps(i))
    WHERE t <= g AND g - t < 300000000 GROUP BY g, vm_id"""

FORWARD_FILL_SQL = f"WITH used AS {sql.NON_NULL_CPU_READINGS} {_FILLED}"


def held_fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide CPU every 10 seconds from forward-filled values, weighting each VM equally.

    A simple mean of readings would be biased towards the VMs that report most often.
    """
    return holds.held_fleet_load(Dataset(spark, data_dir).readings)


HELD_FLEET_LOAD_SQL = f"""
    WITH used AS {sql.VALID_READINGS}
    SELECT grid_time, count(*) AS vm_count,
           count(*) FILTER (grid_time - reading_time >= INTERVAL 10 SECONDS) AS stale_count,
           count(*) FILTER (cpu_held >= 80) AS high_count, avg(cpu_held) AS fleet_cpu
    FROM ({_FILLED}) GROUP BY grid_time"""


def time_weighted_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly average CPU per VM, weighted by how long each value was held.

    Suitable for billing and capacity planning, where a burst of readings must not carry extra weight.
    """
    return holds.time_weighted_cpu(Dataset(spark, data_dir).readings)


TIME_WEIGHTED_CPU_SQL = f"""
    WITH per_second AS (
        SELECT vm_id, w, last(avg_cpu ORDER BY reading_id) AS cpu
        FROM {sql.sliding_windows_sql(sql.VALID_READINGS, 1, 1)} GROUP BY ALL),
    spans AS (SELECT *, least(lead(w) OVER (PARTITION BY vm_id ORDER BY w), w + 300000000) AS e FROM per_second),
    seconds AS (SELECT vm_id, cpu, unnest(range(w, e, 1000000)) AS t FROM spans)
    SELECT date_trunc('hour', make_timestamp(t)) AS hour_start, vm_id, count(*) AS held_seconds,
           count(*) FILTER (cpu >= 80) AS high_seconds, avg(cpu) AS avg_cpu
    FROM seconds GROUP BY ALL"""


def vm_utilisation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each VM's CPU utilisation, with exact percentiles.

    The gap between the median and the 95th percentile shows how much headroom a VM needs.
    """
    return profiles.compute_utilisation_profile(Dataset(spark, data_dir).readings)


VM_UTILISATION_PROFILE_SQL = f"""
    SELECT vm_id, count(*) AS reading_count, count(*) FILTER (avg_cpu >= 80) AS high_count,
           make_timestamp(min(t)) AS first_seen, make_timestamp(max(t)) AS last_seen, avg(avg_cpu) AS mean_cpu,
           quantile_cont(avg_cpu, 0.5) AS median_cpu, quantile_cont(avg_cpu, 0.95) AS p95_cpu, max(avg_cpu) AS peak_cpu
    FROM {sql.VALID_READINGS} GROUP BY vm_id"""


def spike_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each VM's baseline CPU, removing outliers by iterative sigma clipping.

    Spikes inflate both the mean and the standard deviation, so a single pass would miss the smaller ones.
    """
    return baselines.compute_sigma_clipped_baseline(Dataset(spark, data_dir).readings)


def approx_chatty_vms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: VMs that send at least 1% of a day's readings.

    Their agents are probably misconfigured, and their readings cause fan-out in every join.
    """
    return sketches.chatty_vms(Dataset(spark, data_dir).readings)
