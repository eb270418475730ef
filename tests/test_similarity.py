import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loadloom.operators.similarity import find_nearest_profiles
from loadloom.queries import sql_parts as sql
from tests.support import run_sql


def validate_and_compute_recall(neighbours_df, profiles):
    """Validate the result's structure and distances, and return recall against the exact five nearest neighbours."""
    index_by_vm_id = {vm_id: index for index, vm_id in enumerate(profiles)}
    points = np.array(list(profiles.values()))
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    k = min(5, len(points) - 1)
    neighbours = neighbours_df.toPandas().sort_values(["vm_id", "place"])
    query_idx = neighbours.vm_id.map(index_by_vm_id)
    neighbour_idx = neighbours.neighbour_id.map(index_by_vm_id)
    assert neighbours.place.tolist() == list(range(1, k + 1)) * len(points)
    assert (query_idx != neighbour_idx).all() and not neighbours.duplicated(
        ["vm_id", "neighbour_id"]
    ).any()
    assert (neighbours.groupby("vm_id").distance.diff().dropna() >= 0).all()
    np.testing.assert_allclose(
        neighbours.distance, distances[query_idx, neighbour_idx], atol=1e-9
    )
    return (
        neighbours.distance <= np.sort(distances, axis=1)[query_idx, k] + 1e-6
    ).mean()


def read_profiles(dataset_dir):
    hourly_sql = f"""SELECT vm_id, (trace_time % 86400 + 86400) % 86400 // 3600 AS h, avg(avg_cpu) AS cpu
                FROM {sql.VALID_TRACE} GROUP BY ALL"""
    table = run_sql(
        f"SELECT vm_id, list(cpu ORDER BY h) FROM ({hourly_sql}) GROUP BY 1 HAVING count(*) = 24",
        dataset_dir,
    )
    return dict(zip(*(column.to_pylist() for column in table)))


def create_profiles_df(spark, profiles):
    return spark.createDataFrame(
        pd.DataFrame({"vm_id": list(profiles), "profile": list(profiles.values())})
    )


def generate_noisy_profiles(count):
    """Generate profiles that differ mostly by noise in all 24 hours, the hard case for nearest-neighbour search."""
    rng = np.random.default_rng(0)
    points = rng.choice([2.0, 3.0, 40.0], (count, 1)) + rng.normal(0, 0.5, (count, 24))
    return {f"m{i}": point.tolist() for i, point in enumerate(points)}


def test_recall_on_pure_noise(spark):
    profiles = generate_noisy_profiles(3000)
    assert (
        validate_and_compute_recall(
            find_nearest_profiles(create_profiles_df(spark, profiles), leaf_sites=64),
            profiles,
        )
        >= 0.95
    )


def test_single_leaf_search_is_exact_with_many_duplicate_profiles(spark):
    profiles = generate_noisy_profiles(400) | {
        f"copy{i}": [2.0] * 24 for i in range(200)
    }
    assert (
        validate_and_compute_recall(
            find_nearest_profiles(create_profiles_df(spark, profiles)), profiles
        )
        == 1
    )


def test_comparisons_per_vm_at_most_double_for_16x_fleet_size(spark):
    comparisons_per_vm = []
    for count in (5_000, 80_000):
        profiles, comparisons = generate_noisy_profiles(
            count
        ), spark.sparkContext.accumulator(0)
        profiles_df = spark.createDataFrame(
            pa.table({"vm_id": list(profiles), "profile": list(profiles.values())})
        )
        points, query_ids = np.array(list(profiles.values())), list(profiles)[:300]
        kth_distances = {
            vm_id: np.partition(np.linalg.norm(points - profiles[vm_id], axis=1), 5)[5]
            for vm_id in query_ids
        }
        neighbours_df = find_nearest_profiles(profiles_df, comparisons=comparisons)
        rows = neighbours_df.where(neighbours_df.vm_id.isin(query_ids)).collect()
        assert (
            len(rows) == 1500
            and np.mean(
                [row.distance <= kth_distances[row.vm_id] + 1e-6 for row in rows]
            )
            >= 0.9
        )
        comparisons_per_vm.append(comparisons.value / count)
    assert comparisons_per_vm[1] <= 2 * comparisons_per_vm[0]


@pytest.mark.parametrize("count", [2, 6])
def test_returns_all_other_vms_for_small_fleet(spark, count):
    profiles = generate_noisy_profiles(count)
    assert (
        validate_and_compute_recall(
            find_nearest_profiles(create_profiles_df(spark, profiles)), profiles
        )
        == 1
    )
