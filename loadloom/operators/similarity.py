"""Approximate nearest-neighbour search over 24-hour CPU profiles, to find VMs with similar daily load.

Identical profiles are deduplicated into one point, called a *site*. Several random-projection trees partition the
sites into bounded-size leaves, which are searched by brute force. NN-descent (Dong et al., 2011) then refines the
graph by comparing each site's neighbours with one another. The work per site is nearly independent of fleet size.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import hour_of_day
from loadloom.operators.cleaning import filter_valid_trace
from loadloom.operators.graph import symmetrise_edges
from loadloom.operators.skew import prepare_for_skew_join, top_k_per_group
from loadloom.operators.vectors import Tree, partition_into_leaves, squared_distances
from loadloom.runtime import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
    task_count,
)

HOURS_PER_DAY = 24
MAX_LEAF_SIZE = 1024
NUM_TREES = 8

# Each tree's top levels are fitted to a sample and broadcast: at most 26 MB collected and 1.6 MB sent per tree.
_MAX_SHARED_LEVELS = 13
_SAMPLES_PER_CELL = 16
_LEAVES_PER_CELL = 8
_NEIGHBOURHOODS_PER_BATCH = 512
_EDGE_SCHEMA = "a long, b long, distance double"


def compute_daily_profiles(trace: DataFrame) -> DataFrame:
    """Compute each VM's mean CPU by hour of day, keeping only VMs with readings in all 24 hours."""
    return (
        filter_valid_trace(trace)
        .groupBy("vm_id", hour_of_day(F.col("trace_time")).alias("hour"))
        .agg(F.avg("avg_cpu").alias("cpu"))
        .groupBy("vm_id")
        .agg(F.sort_array(F.collect_list(F.struct("hour", "cpu"))).alias("hours"))
        .filter(F.size("hours") == HOURS_PER_DAY)
        .select("vm_id", F.col("hours.cpu").alias("profile"))
    )


def find_similar_vms(trace: DataFrame, k: int = 5) -> DataFrame:
    """Find each VM's ``k`` nearest neighbours by daily CPU profile."""
    return find_nearest_profiles(compute_daily_profiles(trace), k)


def find_nearest_profiles(
    profiles: DataFrame,
    k: int = 5,
    leaf_sites: int = MAX_LEAF_SIZE,
    convergence_threshold: float = 0.95,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Return ``(vm_id, place, neighbour_id, distance)`` for each VM's approximate ``k`` nearest neighbours.

    Distances are exact and Euclidean. The search is also exact for up to ``leaf_sites`` sites. Beyond that,
    NN-descent runs until the fraction of neighbours unchanged by an iteration reaches ``convergence_threshold``.
    ``comparisons`` accumulates the number of distances estimated.
    """
    comparisons = comparisons or profiles.sparkSession.sparkContext.accumulator(0)
    vms = materialize(profiles.withColumn("site", F.xxhash64("profile")))
    # VMs with identical profiles are interchangeable as neighbours, so k + 1 representatives per site are enough.
    representatives = top_k_per_group(
        vms, ["site"], ["vm_id"], k + 1, "copy_no"
    ).groupBy("site", "profile")
    sites, metrics = materialize_with_metrics(
        representatives.agg(F.collect_list("vm_id").alias("members")),
        count=F.count("*"),
    )
    num_sites = metrics["count"]
    num_neighbours = max(2 * k, metrics["count"].bit_length())

    checkpointer = IterationCheckpointer()
    initial_edges = _find_leaf_neighbours(
        sites,
        num_sites,
        max(leaf_sites, 2 * num_neighbours + 1),
        num_neighbours,
        comparisons,
    )
    edges, _ = checkpointer.store(
        _keep_nearest_edges(
            initial_edges.withColumn("is_new", F.lit(True)), num_neighbours
        )
    )
    while num_sites > leaf_sites:
        candidate_edges = _refine_neighbours(
            sites, edges, num_neighbours, comparisons
        ).withColumn("is_new", F.lit(True))
        all_edges = candidate_edges.union(
            edges.select("a", "b", "distance", F.lit(False))
        )
        edges, metrics = checkpointer.store(
            _keep_nearest_edges(all_edges, num_neighbours),
            new=F.count_if(F.col("is_new") & (F.col("place") <= k)),
        )
        if metrics["new"] <= (1 - convergence_threshold) * k * num_sites:
            break

    site_neighbours = edges.filter(F.col("place") <= k).select("a", "b", "distance")
    site_neighbours = site_neighbours.union(sites.select("site", "site", F.lit(0.0)))
    candidate_vms = site_neighbours.join(
        sites.select(
            F.col("site").alias("b"), F.explode("members").alias("neighbour_id")
        ),
        "b",
    )
    nearest_vms = top_k_per_group(
        candidate_vms, ["a"], ["distance", "neighbour_id"], k + 1, "place"
    ).withColumnRenamed("a", "site")
    vm_neighbours = vms.join(prepare_for_skew_join(nearest_vms), "site").filter(
        F.col("vm_id") != F.col("neighbour_id")
    )
    ranked = top_k_per_group(
        vm_neighbours, ["vm_id"], ["distance", "neighbour_id"], k, "place"
    )
    return ranked.select("vm_id", "place", "neighbour_id", "distance")


def _keep_nearest_edges(edges: DataFrame, num_neighbours: int) -> DataFrame:
    """Keep the ``num_neighbours`` shortest distinct edges per site ``a``. An edge is new only if all its copies are."""
    deduplicated = (
        edges.repartition("a")
        .groupBy("a", "b")
        .agg(*(F.min(name).alias(name) for name in ("distance", "is_new")))
    )
    return top_k_per_group(
        deduplicated, ["a"], ["distance", "b"], num_neighbours, "place"
    )


def _fit_trees(sites: DataFrame, num_sites: int, leaf_sites: int) -> list[Tree]:
    """Fit the top levels of each tree, down to cells small enough for a single task."""
    depth = min(
        (num_sites // (leaf_sites * _LEAVES_PER_CELL)).bit_length(), _MAX_SHARED_LEVELS
    )
    sample = np.empty((0, HOURS_PER_DAY))
    if depth:
        sample_size = _SAMPLES_PER_CELL << depth
        # Downsample first; otherwise every task would send its own top ``sample_size`` sites.
        downsampled = sites.filter(
            F.pmod("site", F.lit(math.ceil(num_sites / (2 * sample_size)))) == 0
        )
        sample = np.stack(
            downsampled.orderBy("site")
            .limit(sample_size)
            .select("profile")
            .toArrow()["profile"]
            .to_numpy()
        )
    return [
        Tree.fit(sample, depth, np.random.default_rng(seed))
        for seed in range(NUM_TREES)
    ]


def _find_leaf_neighbours(
    sites: DataFrame,
    num_sites: int,
    leaf_sites: int,
    num_neighbours: int,
    comparisons: Accumulator,
) -> DataFrame:
    """Return edges from each site to its ``num_neighbours`` nearest neighbours within its leaf of each tree."""
    trees = sites.sparkSession.sparkContext.broadcast(
        [tuple(tree) for tree in _fit_trees(sites, num_sites, leaf_sites)]
    )

    @F.arrow_udf("array<long>")
    def assign_cells(profiles: pa.Array) -> pa.Array:
        points = profiles.flatten().to_numpy().reshape(len(profiles), -1)
        return pa.array(
            list(np.column_stack([Tree(*tree).cells(points) for tree in trees.value]))
        )

    def find_cell_edges(key: tuple, cell: pa.Table) -> pa.Table:
        cell, edge_tables = cell.sort_by("site"), []
        ids = cell["site"].to_numpy()
        points = pc.list_flatten(cell["profile"]).to_numpy().reshape(len(cell), -1)
        for leaf in partition_into_leaves(
            points, leaf_sites, np.random.default_rng([part.as_py() for part in key])
        ):
            comparisons.add(len(leaf) ** 2)
            leaf_k = min(num_neighbours, len(leaf) - 1)
            a = leaf.repeat(leaf_k)
            b = leaf[
                squared_distances(points[leaf]).argpartition(leaf_k)[:, :leaf_k]
            ].ravel()
            distance = np.linalg.norm(points[a] - points[b], axis=1)
            edge_tables.append(
                pa.table({"a": ids[a], "b": ids[b], "distance": distance})
            )
        return pa.concat_tables(edge_tables)

    cell_assignments = sites.select(
        "site",
        "profile",
        F.posexplode_outer(assign_cells("profile")).alias("tree", "cell"),
    )
    repartitioned = cell_assignments.repartition(
        task_count(sites.sparkSession), "tree", "cell"
    )
    return repartitioned.groupBy("tree", "cell").applyInArrow(
        find_cell_edges, _EDGE_SCHEMA
    )


def _refine_neighbours(
    sites: DataFrame, edges: DataFrame, num_neighbours: int, comparisons: Accumulator
) -> DataFrame:
    """Run an NN-descent local join over each site's nearest forward and reverse neighbours.

    Returns the candidate edges that are shorter than their source site's longest current edge.
    """

    def find_candidate_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _NEIGHBOURHOODS_PER_BATCH):
                neighbourhoods = batch["circle"][
                    start : start + _NEIGHBOURHOODS_PER_BATCH
                ]
                ids, radii, profiles = neighbourhoods.flatten().flatten()
                points = profiles.flatten().to_numpy().reshape(len(ids), -1)
                sizes = neighbourhoods.value_lengths().to_numpy()
                valid_mask = np.arange(sizes.max()) < sizes[:, None]
                padded_indices = (valid_mask.cumsum() - 1).reshape(valid_mask.shape)
                comparisons.add(valid_mask.size * valid_mask.shape[1])
                is_closer = (
                    squared_distances(points[padded_indices])
                    < radii.to_numpy()[padded_indices, None] ** 2
                )
                neighbourhood_idx, src_idx, dst_idx = np.nonzero(
                    is_closer & valid_mask[:, :, None] & valid_mask[:, None, :]
                )
                a = padded_indices[neighbourhood_idx, src_idx]
                b = padded_indices[neighbourhood_idx, dst_idx]
                distance = np.linalg.norm(points[a] - points[b], axis=1)
                yield pa.record_batch(
                    {"a": ids.take(a), "b": ids.take(b), "distance": distance}
                )

    radii = edges.filter(F.col("place") == num_neighbours).select(
        F.col("a").alias("site"), F.col("distance").alias("radius")
    )
    members = sites.join(radii, "site").select(
        "site", F.struct("site", "radius", "profile").alias("member")
    )
    undirected_edges = symmetrise_edges(edges).withColumnsRenamed(
        {"node": "a", "neighbour": "b"}
    )
    neighbours = (
        _keep_nearest_edges(undirected_edges, 2 * num_neighbours)
        .withColumnRenamed("b", "site")
        .join(members, "site")
    )
    return (
        neighbours.groupBy("a")
        .agg(F.collect_list("member").alias("circle"))
        .mapInArrow(find_candidate_edges, _EDGE_SCHEMA)
    )
