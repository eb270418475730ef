"""Connected components and PageRank on an undirected graph, given as one row ``(a, b)`` per edge.

Both algorithms iterate with joins and partial aggregates, never collect all neighbours of a high-degree node in one
task, and checkpoint to shared storage so that losing an executor only requires recomputing the current pass.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.operators.skew import prepare_for_skew_join
from loadloom.runtime import (
    IterationCheckpointer,
    cached,
    materialize,
    materialize_with_metrics,
    overridden,
    task_count,
)

MAX_EDGES_PER_CONTRACTION = 500_000
HUB_DEGREE = 4_096
_ARCS_PER_TASK = 100_000
_STEPS_PER_PASS = 6


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``(node, neighbour)``, preserving its other columns."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(
        F.inline(F.array(*directions)),
        *(name for name in edges.columns if name not in ("a", "b")),
    )


def connected_components(
    edges: DataFrame, edges_per_contraction: int = MAX_EDGES_PER_CONTRACTION
) -> DataFrame:
    """Return ``(node, root)`` for each node connected to another, where ``root`` is its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which shrink even a path graph
    geometrically. Before each pass, every task contracts its own edges, like a map-side combiner.
    """
    links = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    checkpointer = IterationCheckpointer()
    while True:
        links, _ = checkpointer.store(
            _contract_within_partitions(
                links.hint("rebalance"), edges_per_contraction
            ).distinct()
        )
        if _is_forest_of_stars(links):
            return links.unionByName(
                links.select(F.col("root").alias("node"), "root").distinct()
            )
        links = _small_star(_large_star(links))


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        links.groupBy("node").agg(F.min("root").alias("least"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    return links.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return links.join(_find_min_neighbours(links), "node").select(
        relinked_node.alias("node"), F.col("least").alias("root")
    )


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one link."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return node_stats.filter((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()


def _contract_within_partitions(links: DataFrame, limit: int) -> DataFrame:
    """Contract each chunk of up to ``limit`` links into star graphs with the same connectivity."""

    def contract_to_stars(table):
        node_ids = pc.unique(
            pa.chunked_array(table["node"].chunks + table["root"].chunks)
        ).sort()
        endpoints = np.array(
            [
                pc.index_in(table[column], node_ids).to_numpy()
                for column in ("node", "root")
            ]
        )
        parent = np.arange(len(node_ids))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        leaves = np.flatnonzero(parent != np.arange(len(node_ids)))
        return pa.record_batch(
            {"node": node_ids.take(leaves), "root": node_ids.take(parent[leaves])}
        )

    def contract_partition(batches):
        pending = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            pending = (
                batch_table
                if pending is None
                else pa.concat_tables([pending, batch_table])
            )
            while pending.num_rows >= limit:
                yield contract_to_stars(pending.slice(0, limit))
                pending = pending.slice(limit)
        if pending:
            yield contract_to_stars(pending)

    # Sort for determinism: a retried task must produce the same chunks and the same stars.
    return links.sortWithinPartitions("root", "node").mapInArrow(
        contract_partition, links.schema
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return ``(node, strength, score)``: each node's total edge ``weight`` and its weighted PageRank.

    Scores sum to 1, each with a relative error of at most ``tolerance``: iteration stops once no node's
    residual exceeds that fraction of the teleport term, which bounds the error. An undirected graph has a
    real spectrum, so Chebyshev acceleration applies and takes about a third of the steps of power iteration.

    Nodes are assigned IDs and their arcs partitioned once, so each step shuffles only scores. The adjacency list
    of a node with more than ``hub_degree`` neighbours is split across tasks.
    """
    spark = edges.sparkSession
    arcs = symmetrise_edges(materialize(edges.select("a", "b", "weight")))
    degrees = arcs.groupBy("node").agg(
        F.sum("weight").alias("strength"), F.count("*").alias("degree")
    )
    nodes, graph_metrics = materialize_with_metrics(
        degrees.withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "lists": F.ceil(F.col("degree") / hub_degree),
            }
        ),
        size=F.count("*"),
        arcs=F.coalesce(F.sum("degree"), F.lit(0)),
        hubs=F.count_if(F.col("lists") > 1),
    )
    # Without hubs, each step's output is already partitioned by the next step's join key.
    join_keys = ["id", "list"] if graph_metrics["hubs"] else ["id"]
    num_partitions = min(graph_metrics["arcs"] // _ARCS_PER_TASK + 1, task_count(spark))
    materialized_lists = materialize(_build_adjacency_lists(arcs, nodes))
    # Scores are scaled to a mean of 1 while iterating. A null momentum marks the first, unaccelerated step.
    state = nodes.withColumns(
        {
            "score": F.lit(1.0),
            "previous": F.lit(1.0),
            "momentum": F.lit(None).cast("double"),
        }
    )
    (agg_exprs, update_exprs), checkpointer, pass_metrics = (
        _chebyshev_step(damping),
        IterationCheckpointer(),
        {"unsettled": True},
    )
    fixed_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with overridden(spark, fixed_partition_conf), cached(
        materialized_lists.repartition(num_partitions, *join_keys)
    ) as adjacency_lists:
        while pass_metrics["unsettled"]:
            for _ in range(_STEPS_PER_PASS):
                if graph_metrics["hubs"]:
                    state = state.withColumn(
                        "list", F.explode(F.sequence(F.lit(0), F.col("lists") - 1))
                    )
                contributions = adjacency_lists.join(
                    state.hint("shuffle_hash"), join_keys
                ).select("*", F.inline("arcs"))
                state = (
                    contributions.groupBy("target")
                    .agg(*agg_exprs)
                    .select(*update_exprs)
                )
            state, pass_metrics = checkpointer.store(
                state,
                unsettled=F.count_if(F.abs("residual") > tolerance * (1 - damping)),
            )
    return nodes.join(state, "id").select(
        "node",
        "strength",
        (F.col("plain") / max(graph_metrics["size"], 1)).alias("score"),
    )


def _build_adjacency_lists(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(id, list, arcs)``, where each arc holds a ``target`` and the ``share`` of the node's score it receives.

    A zero-weight self-loop passes each node's own state through the same aggregation as its neighbours' contributions.
    """
    targets = nodes.select(
        F.col("node").alias("neighbour"), F.col("id").alias("target")
    )
    normalized_weight = (F.col("weight") / F.col("strength")).alias("share")
    indexed_arcs = (
        arcs.join(targets, "neighbour")
        .join(nodes, "node")
        .select("id", "lists", "target", normalized_weight)
    )
    arcs_with_self_loops = indexed_arcs.union(
        nodes.select("id", "lists", "id", F.lit(0.0))
    )
    grouped_arcs = arcs_with_self_loops.groupBy(
        "id", F.pmod(F.xxhash64("target"), "lists").alias("list")
    )
    return grouped_arcs.agg(F.collect_list(F.struct("target", "share")).alias("arcs"))


def _chebyshev_step(damping: float) -> tuple[list[Column], list[Column]]:
    """Return the aggregates over a node's incoming arcs and the projection that computes its next state from them."""
    is_self_loop = F.col("id") == F.col("target")
    agg_exprs = [
        (1 - damping + damping * F.sum(F.col("score") * F.col("share"))).alias("plain"),
        *(
            F.max(F.when(is_self_loop, F.col(name))).alias(name)
            for name in ("lists", "score", "previous", "momentum")
        ),
    ]
    unaccelerated_score = F.col("plain")
    previous_score = F.col("previous")
    update_exprs = [
        F.col("target").alias("id"),
        F.col("lists"),
        unaccelerated_score,
        (unaccelerated_score - F.col("score")).alias("residual"),
        (
            previous_score
            + F.coalesce("momentum", F.lit(1.0))
            * (unaccelerated_score - previous_score)
        ).alias("score"),
        F.col("score").alias("previous"),
        (1 / (1 - damping**2 * F.coalesce("momentum", F.lit(2.0)) / 4)).alias(
            "momentum"
        ),
    ]
    return agg_exprs, update_exprs
