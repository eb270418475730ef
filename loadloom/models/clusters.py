"""CPU usage clustering: k-means on each machine's mean, minimum and maximum CPU.

Centroids are initialised from equal-sized groups of machines ranked by mean CPU, which MLlib's k-means does not
support. Unlike with random initialisation, the result is independent of partitioning and is never worse than that
initial grouping. Each iteration is one aggregation that returns ``k`` rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.literals import array_literal
from loadloom.operators.cleaning import filter_valid_trace
from loadloom.operators.ordering import with_global_row_index
from loadloom.runtime import materialize_with_metrics
from loadloom.schemas import REAL, build_schema

FEATURES = ("mean_cpu", "low_cpu", "peak_cpu")

_CENTROID_SCHEMA = build_schema(dict.fromkeys(FEATURES, REAL))

Centroid = tuple[float, ...]


def cluster_by_usage(
    trace: DataFrame, k: int = 4, tolerance: float = 0.01, max_passes: int = 200
) -> DataFrame:
    """Return each machine's features and ``cluster_no``, numbered from 0 by ascending centroid mean CPU.

    Converges when the fraction of machines that would be reassigned to another cluster is at most ``tolerance``.
    Raises ``RuntimeError`` if that takes more than ``max_passes`` iterations.
    """
    features = (F.avg("avg_cpu"), F.min("avg_cpu"), F.max("avg_cpu"))
    machines, metrics = materialize_with_metrics(
        filter_valid_trace(trace)
        .groupBy("vm_id")
        .agg(*(expr.alias(name) for name, expr in zip(FEATURES, features))),
        count=F.count("*"),
    )
    if not metrics["count"]:
        return machines.withColumn("cluster_no", F.lit(0))
    ranked = with_global_row_index(machines, ["mean_cpu", "vm_id"], "position")
    seeds = list(
        _compute_centroids(ranked, _assign_equal_groups(metrics["count"], k))[
            0
        ].values()
    )

    # Assign each machine to its nearest seed, then compute the centroids of the resulting clusters.
    centroids, _ = _compute_centroids(machines, _nearest_centroid(seeds))
    for _ in range(max_passes):
        next_seeds = list(centroids.values())
        if len(next_seeds) < k:
            next_seeds += _find_farthest_machine(machines, next_seeds)
        next_centroids, num_reassigned = _compute_centroids(
            machines, _nearest_centroid(next_seeds), previous=_nearest_centroid(seeds)
        )
        if (
            len(seeds) == len(centroids) == len(next_seeds)
            and num_reassigned <= tolerance * metrics["count"]
        ):
            break
        seeds, centroids = next_seeds, next_centroids
    else:
        raise RuntimeError(f"The clusters have not settled after {max_passes} passes")
    sorted_clusters = sorted(centroids, key=centroids.get)
    labels = [
        sorted_clusters.index(cluster) if cluster in centroids else -1
        for cluster in range(len(seeds))
    ]
    return machines.withColumn(
        "cluster_no", F.get(F.lit(labels), _nearest_centroid(seeds))
    )


def _assign_equal_groups(row_count: int, k: int) -> Column:
    """Map each ``position`` to one of ``k`` near-equal groups covering ``row_count`` rows, larger groups first."""
    group_size, remainder = divmod(row_count, k)
    starts = (group * group_size + min(group, remainder) for group in range(1, k))
    return sum(((F.col("position") >= start).cast("int") for start in starts), F.lit(0))


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    centroid_array = array_literal(
        [dict(zip(FEATURES, centroid)) for centroid in centroids], _CENTROID_SCHEMA
    )
    return F.transform(
        centroid_array,
        lambda centroid: sum((F.col(name) - centroid[name]) ** 2 for name in FEATURES),
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_centroids(
    machines: DataFrame, cluster: Column, previous: Column | None = None
) -> tuple[dict[int, Centroid], int]:
    """Return each non-empty cluster's centroid, in order, and the number of machines reassigned from ``previous``."""
    assignments = machines.withColumns(
        {"group": cluster, "previous": cluster if previous is None else previous}
    )
    num_reassigned = F.count_if(F.col("group") != F.col("previous"))
    rows = sorted(
        assignments.groupBy("group")
        .agg(num_reassigned, *map(F.avg, FEATURES))
        .collect()
    )
    return {row[0]: tuple(row[2:]) for row in rows}, sum(row[1] for row in rows)


def _find_farthest_machine(
    machines: DataFrame, centroids: Sequence[Centroid]
) -> list[Centroid]:
    """Return a seed for an empty cluster: the machine farthest from its nearest centroid, or ``[]`` if all lie on one."""
    distances = machines.withColumn(
        "distance", F.array_min(_squared_distances(centroids))
    )
    farthest = (
        distances.filter(F.col("distance") > 1e-20)
        .orderBy(F.desc("distance"), "vm_id")
        .limit(1)
    )
    return [tuple(row) for row in farthest.select(*FEATURES).collect()]
