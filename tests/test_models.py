import numpy as np
import pytest
from pyspark.sql import functions as F

from loadloom.functions.clock import DAY, HOUR
from loadloom.models import anomalies, clusters, forecast, overload
from loadloom.queries import learning
from loadloom.queries import sql_parts as sql
from loadloom.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    data_dir,
    run_sql,
    create_trace_df,
    to_sorted_tuples,
)

TRAIN_SPLIT_TIME = learning.TRAINING_SPAN


def test_forecast_covers_every_point_with_a_previous_reading(spark, dataset_dir):
    expected_sql = f"""
        SELECT p.vm_id, p.trace_time, p.cpu AS actual_cpu, h.cpu AS held_cpu
        FROM {sql.POINTS} p JOIN {sql.POINTS} h ON p.vm_id = h.vm_id AND p.trace_time = h.trace_time + 300
        WHERE p.trace_time >= {TRAIN_SPLIT_TIME}"""
    predictions_df = learning.cpu_forecast(spark, dataset_dir).where(
        "predicted_cpu BETWEEN 0 AND 100"
    )
    assert_same_rows(
        predictions_df.drop("predicted_cpu"), run_sql(expected_sql, dataset_dir)
    )


def test_forecast_beats_persistence_baseline_on_holdout(spark):
    predictions = learning.cpu_forecast(spark, data_dir("sf0.1")).toPandas()
    model_error, baseline_error = (
        np.linalg.norm(predictions[name] - predictions.actual_cpu)
        for name in ("predicted_cpu", "held_cpu")
    )
    assert len(predictions) > 10_000 and model_error <= 0.92 * baseline_error


def test_untrained_forecast_falls_back_to_last_value_across_chunks(spark):
    trace_df = create_trace_df(
        spark, [(16 * DAY + step * 300, "a", 10.0 + step) for step in range(-2, 2)]
    )
    assert to_sorted_tuples(
        forecast.backtest_forecast(trace_df, TRAIN_SPLIT_TIME),
        "held_cpu",
        "predicted_cpu",
    ) == [(8, 8), (9, 9), (10, 10)]


def test_overload_examples_and_labels_match_reference_sql(spark, dataset_dir):
    expected_sql = f"""
        SELECT p.vm_id, p.trace_time, p.cpu AS current_cpu, bool_or(round(n.cpu, 6) >= 80) AS overloaded
        FROM {sql.POINTS} p JOIN {sql.POINTS} n ON p.vm_id = n.vm_id AND n.trace_time - p.trace_time BETWEEN 1 AND 3600
        WHERE p.trace_time >= {TRAIN_SPLIT_TIME} AND round(p.cpu, 6) < 80 GROUP BY ALL"""
    scored_df = learning.overload_risk(spark, dataset_dir).where("risk BETWEEN 0 AND 1")
    assert_same_rows(scored_df.drop("risk"), run_sql(expected_sql, dataset_dir))


def test_overload_risk_auc_and_calibration_on_holdout(spark):
    scores = learning.overload_risk(spark, data_dir("sf0.1")).toPandas()
    positives = scores.overloaded.sum()
    negatives = (~scores.overloaded).sum()
    roc_auc = (
        scores.risk.rank()[scores.overloaded].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert min(positives, negatives) >= 500 and roc_auc >= 0.85
    assert scores.risk.mean() == pytest.approx(scores.overloaded.mean(), rel=0.3)


@pytest.mark.parametrize(
    "backtest, output, first_unseen",
    [
        (forecast.backtest_forecast, "predicted_cpu", 0),
        (overload.backtest_overload, "risk", 1),
    ],
    ids=["forecast", "overload"],
)
def test_models_do_not_leak_future_data(spark, backtest, output, first_unseen):
    trace_df = Dataset(spark, data_dir("sf0.01")).trace
    cutoff = TRAIN_SPLIT_TIME + 2 * HOUR
    is_future = F.col("trace_time") >= cutoff + first_unseen
    perturbed_df = trace_df.withColumn(
        "avg_cpu", F.when(is_future, 100 - F.col("avg_cpu")).otherwise(F.col("avg_cpu"))
    )
    before, after = (
        to_sorted_tuples(
            backtest(df, TRAIN_SPLIT_TIME).where(F.col("trace_time") <= cutoff),
            "vm_id",
            "trace_time",
            output,
        )
        for df in (trace_df, perturbed_df.repartition(5))
    )
    assert before and before == after


def assert_good_clustering(assignments, k):
    assignments = assignments.sort_values(["mean_cpu", "vm_id"])
    points = assignments[list(clusters.FEATURES)].to_numpy()
    centroids = assignments.groupby("cluster_no")[list(clusters.FEATURES)].mean()
    assert (
        centroids.index.tolist() == list(range(k))
        and centroids.mean_cpu.is_monotonic_increasing
    )
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), assignments.cluster_no]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.98
    quartiles = [group for group in np.array_split(points, 4) if len(group)]
    assert (
        assigned_sq_distances.sum()
        <= sum(((group - group.mean(axis=0)) ** 2).sum() for group in quartiles) + 1e-9
    )


def test_usage_cluster_features_and_quality(spark, dataset_dir):
    clusters_df = learning.vm_usage_clusters(spark, dataset_dir)
    features_sql = (
        "avg(avg_cpu) AS mean_cpu, min(avg_cpu) AS low_cpu, max(avg_cpu) AS peak_cpu"
    )
    expected = run_sql(
        f"SELECT vm_id, {features_sql} FROM {sql.VALID_TRACE} GROUP BY 1", dataset_dir
    )
    assert_same_rows(clusters_df.drop("cluster_no"), expected)
    assert_good_clustering(clusters_df.toPandas(), 4)


@pytest.mark.parametrize(
    "levels, k",
    [
        ([0.1] * 30 + [50.0, 51.0, 90.0], 4),
        ([0.1] * 7 + [0.7] * 6, 2),
        ([5.0], 1),
        ([1.0, 2.0, 3.0], 3),
    ],
    ids=["one crowd", "two kinds", "one machine", "three machines"],
)
def test_no_empty_clusters_given_enough_distinct_points(spark, levels, k):
    trace_df = create_trace_df(
        spark, [(0, f"m{i}", level) for i, level in enumerate(levels)]
    )
    assert_good_clustering(clusters.cluster_by_usage(trace_df).toPandas(), k)


def test_clustering_raises_when_not_converged(spark):
    trace_df = create_trace_df(spark, [(0, f"m{i}", 1.1**i) for i in range(48)])
    with pytest.raises(RuntimeError, match="not settled"):
        clusters.cluster_by_usage(trace_df, max_passes=1)


def test_anomaly_baseline_is_per_vm_and_hour(spark):
    rng = np.random.default_rng(0)
    times = range(0, 5 * DAY, 300)
    nightly_cpu = {
        time: (90.0 if time % DAY < HOUR else 10.0) + rng.normal(0, 1) for time in times
    }
    skipped_job_time = 3 * DAY + 600
    spike_time = 2 * DAY + 12 * HOUR
    nightly_cpu |= {skipped_job_time: 10.0, spike_time: 45.0}
    rows = [(time, "nightly", float(cpu)) for time, cpu in nightly_cpu.items()]
    rows += [(time, "busy", 95.0) for time in times] + [
        (0, "new", 1.0),
        (300, "new", 99.0),
        (0, "lone", 5.0),
    ]
    scores = anomalies.score_anomalies(create_trace_df(spark, rows)).toPandas()
    flagged = scores[scores.anomalous].sort_values("trace_time")
    assert len(scores) == len(rows)
    assert flagged.trace_time.tolist() == [spike_time, skipped_job_time] and np.sign(
        flagged.score
    ).tolist() == [1, -1]
    assert set(scores.vm_id[scores.score.isna()]) == {"new", "lone"}
