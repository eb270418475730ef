"""Queries that fit models to a recorded trace."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.functions.clock import DAY
from loadloom.models import anomalies, clusters, forecast, overload, trend
from loadloom.queries import sql_parts as sql
from loadloom.sources.dataset import Dataset

# Predictive models train on the trace's first five days and are evaluated on the rest.
TRAINING_SPAN = 5 * DAY


def cpu_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear CPU trend for each VM.

    Slow growth does not show on a 30-minute dashboard but determines when a VM must be resized.
    """
    return trend.cpu_trend(Dataset(spark, data_dir).trace)


CPU_TREND_SQL = f"""
    SELECT vm_id, point_count, CASE WHEN abs(slope) < 1e-6 THEN 0 ELSE slope END AS slope_per_day, last_time,
           CASE WHEN abs(level) < 1e-6 THEN 0 ELSE level END AS trend_cpu
    FROM (SELECT vm_id, count(*) AS point_count, max(trace_time) AS last_time,
                 regr_slope(cpu, trace_time) * 86400 AS slope,
                 regr_intercept(cpu, trace_time) + regr_slope(cpu, trace_time) * last_time AS level
          FROM {sql.POINTS} GROUP BY vm_id HAVING point_count >= 2)"""


def cpu_forecast(
    spark: SparkSession, data_dir: str, split: int = TRAINING_SPAN
) -> DataFrame:
    """Backtest each VM's one-step-ahead CPU forecast against actual values and a last-value baseline.

    The model trains only on data before ``split``, so the results show whether it beats the baseline out of sample.
    """
    return forecast.backtest_forecast(Dataset(spark, data_dir).trace, split)


def overload_risk(
    spark: SparkSession, data_dir: str, split: int = TRAINING_SPAN
) -> DataFrame:
    """Return the predicted risk of reaching 80% CPU within an hour, along with the actual outcome.

    This gives earlier warning than a threshold alert. The model trains only on data before ``split``.
    """
    return overload.backtest_overload(Dataset(spark, data_dir).trace, split)


def vm_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each VM to one of four clusters by CPU usage pattern.

    Idle, steady, bursty and busy VMs need different sizing and placement.
    """
    return clusters.cluster_by_usage(Dataset(spark, data_dir).trace)


def cpu_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each point against its VM's baseline for that hour of the day.

    A global threshold would flag every nightly job and miss an idle VM that suddenly runs at half load.
    """
    return anomalies.score_anomalies(Dataset(spark, data_dir).trace)
