import numpy as np
import pyarrow as pa
import pytest

from loadloom.operators.baselines import compute_sigma_clipped_baseline
from loadloom.operators.cleaning import filter_valid_readings
from loadloom.sources.dataset import Dataset
from tests.support import NAN, assert_same_rows, create_readings_df


def clip_row_by_row(readings_df):
    rows = []
    for vm_id, group in (
        filter_valid_readings(readings_df)
        .select("vm_id", "avg_cpu")
        .toPandas()
        .groupby("vm_id")
    ):
        inliers = group.avg_cpu.to_numpy()
        while not (
            inlier_mask := np.abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-6
        ).all():
            inliers = inliers[inlier_mask]
        counts = {
            "kept_count": len(inliers),
            "removed_count": len(group) - len(inliers),
        }
        cpu_stats = {
            "baseline_cpu": inliers.mean(),
            "low_cpu": inliers.min(),
            "high_cpu": inliers.max(),
        }
        rows.append({"vm_id": vm_id, **counts, **cpu_stats})
    return pa.Table.from_pylist(rows)


def test_baseline_matches_per_vm_reference(spark, dataset_dir):
    readings_df = Dataset(spark, dataset_dir).readings
    assert_same_rows(
        compute_sigma_clipped_baseline(readings_df), clip_row_by_row(readings_df)
    )


@pytest.mark.parametrize("max_values", [0, 20], ids=["all distributed", "mixed"])
def test_distributed_clipping_matches_reference(spark, max_values):
    cpus_by_vm = {
        "tailed": np.minimum(
            np.random.default_rng(0).lognormal(1, 0.8, 300), 100
        ).tolist(),
        "flat": [99.9] * 40 + [0.0, None, NAN, 101.0],
        "lone": [3.0],
    }
    readings_df = create_readings_df(
        spark, [(0, vm_id, cpu) for vm_id, cpus in cpus_by_vm.items() for cpu in cpus]
    )
    expected = clip_row_by_row(readings_df)
    assert sum(expected["removed_count"].to_pylist()) > 10
    assert_same_rows(
        compute_sigma_clipped_baseline(readings_df, max_values=max_values), expected
    )
