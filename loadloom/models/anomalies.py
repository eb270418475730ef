"""Anomaly detection against per-machine, hour-of-day baselines rather than a global CPU threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.clock import hour_of_day
from loadloom.operators.cleaning import aggregate_trace_points
from loadloom.operators.skew import prepare_for_skew_join

_MOMENT_COLUMNS = ("points", "total", "squares")


def score_anomalies(
    trace: DataFrame,
    threshold: float = 4.0,
    min_history: int = 12,
    min_stddev: float = 1.0,
    prior_weight: float = 0.5,
) -> DataFrame:
    """Compute each point's z-score from the mean ``expected_cpu`` and standard deviation ``usual_spread``.

    Both are leave-one-out statistics for the same machine and hour of day, so a spike cannot inflate its own
    baseline and a nightly job is not flagged. They are smoothed towards the machine's overall statistics with a
    pseudo-count of ``prior_weight``, which matters only for sparse hours. The score is null if the machine has fewer
    than ``min_history`` other points. The standard deviation is floored at ``min_stddev``, so that a machine with
    near-constant CPU is not flagged for tiny changes.
    """
    cpu = F.col("cpu")
    points = aggregate_trace_points(trace).withColumn(
        "hour", hour_of_day(F.col("trace_time"))
    )
    row_moments = dict(zip(_MOMENT_COLUMNS, (F.lit(1.0), cpu, cpu * cpu)))
    machine_window = Window.partitionBy("vm_id")
    hourly_stats = (
        points.groupBy("vm_id", "hour")
        .agg(
            *(
                F.sum(row_moments[name]).alias(f"hour_{name}")
                for name in _MOMENT_COLUMNS
            )
        )
        .withColumns(
            {
                f"machine_{name}": F.sum(f"hour_{name}").over(machine_window)
                for name in _MOMENT_COLUMNS
            }
        )
    )
    history_count = F.col("machine_points") - 1
    prior_scale = F.when(
        history_count >= max(min_history, 1), prior_weight / history_count
    )
    count, total, sum_squares = (
        F.col(f"hour_{name}")
        - row_moments[name]
        + prior_scale * (F.col(f"machine_{name}") - row_moments[name])
        for name in _MOMENT_COLUMNS
    )
    expected = F.col("expected_cpu")
    score = F.col("score")
    variance = F.greatest(
        sum_squares / count - expected * expected, F.lit(min_stddev**2)
    )
    return (
        points.join(prepare_for_skew_join(hourly_stats), ["vm_id", "hour"])
        .withColumn("expected_cpu", total / count)
        .withColumn("usual_spread", F.when(expected.isNotNull(), F.sqrt(variance)))
        .withColumn("score", (cpu - expected) / F.col("usual_spread"))
        .withColumn("anomalous", F.coalesce(F.abs(score) >= threshold, F.lit(False)))
        .select(
            "vm_id",
            "trace_time",
            "cpu",
            "expected_cpu",
            "usual_spread",
            "score",
            "anomalous",
        )
    )
