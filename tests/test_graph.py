import itertools
import random

import numpy as np
import pytest

from loadloom.operators import graph, neighbours
from loadloom.queries import pairs
from loadloom.schemas import INTEGER, TEXT
from loadloom.sources.dataset import Dataset
from tests.support import create_df, to_sorted_tuples

EDGE_SCHEMA = {"a": TEXT, "b": TEXT, "weight": INTEGER}


@pytest.mark.parametrize("edges_per_contraction", [1, 40, 10_000])
def test_connected_components_of_long_chain_star_and_cycle(
    spark, edges_per_contraction
):
    chain = [f"c{i:03}" for i in random.Random(0).sample(range(150), 150)]
    spokes = [f"h{i}" for i in range(100)]
    cycle_edges = [("🖥", "Ａ"), ("Ａ", "🗄"), ("🗄", "🖥")]
    edges = [
        *itertools.pairwise(chain),
        *(("hub", spoke) for spoke in spokes),
        *cycle_edges,
    ]
    edges_df = create_df(
        spark,
        EDGE_SCHEMA,
        [(a, b, 1) for a, b in [*edges, edges[0], ("alone", "alone")]],
    )
    components = [chain, [*spokes, "hub"], ["🖥", "Ａ", "🗄"]]
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert (
        to_sorted_tuples(graph.connected_components(edges_df, edges_per_contraction))
        == expected
    )


def assert_page_rank_matches_reference(scores_df, edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] += weight
    weights += weights.T
    strength = weights.sum(axis=0)
    expected_ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / strength,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    actual_nodes, actual_strength, actual_ranks = zip(*to_sorted_tuples(scores_df))
    assert list(actual_nodes) == nodes and list(actual_strength) == strength.tolist()
    assert actual_ranks == pytest.approx(expected_ranks, rel=1e-3) and sum(
        actual_ranks
    ) == pytest.approx(1, abs=1e-9)


def test_noisy_neighbour_rank_matches_reference_page_rank(spark, dataset_dir):
    def is_high_cpu_pair(row):
        return (
            row.vm_id_a != row.vm_id_b
            and (row.cpu_a or 0) >= 80
            and (row.cpu_b or 0) >= 80
        )

    edges = [
        (row.vm_id_a, row.vm_id_b, 1)
        for row in Dataset(spark, dataset_dir).pairs.collect()
        if is_high_cpu_pair(row)
    ]
    assert_page_rank_matches_reference(
        pairs.noisy_neighbour_rank(spark, dataset_dir), edges
    )


def test_page_rank_with_hub_and_skewed_weights(spark):
    edges = [("hub", f"leaf{i}", 1 + i % 7) for i in range(200)]
    edges += [(f"leaf{i}", f"leaf{i + 1}", 10**i) for i in range(5)] + [("x", "y", 1)]
    assert_page_rank_matches_reference(
        graph.page_rank(create_df(spark, EDGE_SCHEMA, edges), hub_degree=50), edges
    )


def test_contention_graph_is_undirected(spark):
    schema = {"vm_id_a": TEXT, "vm_id_b": TEXT, "cpu_a": INTEGER, "cpu_b": INTEGER}
    pairs_df = create_df(
        spark,
        schema,
        [
            ("a", "b", 80, 80),
            ("b", "a", 90, 90),
            ("a", "a", 90, 90),
            ("a", "c", 79, 90),
        ],
    )
    assert to_sorted_tuples(neighbours.build_contention_graph(pairs_df)) == [
        ("a", "b", 2)
    ]
