"""Tests of the graph algorithms against pure Python and NumPy reference implementations."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy
import pytest

from cabstand.operators.graphs import connected_components, page_rank, shortest_paths
from cabstand.session import create_metadata_df
from tests.comparing import assert_same_rows


def _create_edges_df(spark, edges, value_column):
    rows = [(*pair, value) for pair, value in edges.items()]
    return create_metadata_df(
        spark, rows, f"source bigint, target bigint, {value_column} bigint"
    )


def _compute_exact_pagerank(edges):
    nodes = sorted({node for pair in edges for node in pair})
    weights = numpy.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edges.items():
        weights[nodes.index(target), nodes.index(source)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = numpy.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            numpy.linalg.solve(coefficients, numpy.full(len(nodes), 0.15 / len(nodes))),
        )
    )


def _compute_exact_shortest_paths(edges):
    best_paths = {pair: (cost, 1) for pair, cost in edges.items()}
    for via, source, target in product(
        {node for pair in edges for node in pair}, repeat=3
    ):
        if (
            source != target
            and (source, via) in best_paths
            and (via, target) in best_paths
        ):
            candidate = tuple(
                map(sum, zip(best_paths[source, via], best_paths[via, target]))
            )
            best_paths[source, target] = min(
                best_paths.get((source, target), candidate), candidate
            )
    return [(*pair, *path) for pair, path in best_paths.items()]


def test_connected_components_handles_long_chains(spark):
    chain_nodes = random.Random(1).sample(range(-50, 150), 200)
    star_edges = [(900, leaf) for leaf in range(500, 560)]
    edges = dict.fromkeys([*pairwise(chain_nodes), *star_edges, (1000, 1000)], 1)
    expected = dict.fromkeys(chain_nodes, -50) | dict.fromkeys(
        [900, *range(500, 560)], 500
    )
    expected |= {1000: 1000, 2000: 2000}
    nodes_df = create_metadata_df(spark, zip(expected), "node bigint")

    components_df = connected_components(
        nodes_df, _create_edges_df(spark, edges, "weight")
    )

    assert_same_rows(components_df, list(expected.items()))


@pytest.mark.parametrize(
    "edges",
    [
        {(1, 2): 5, (2, 1): 1, (2, 3): 2, (3, 3): 4, (4, 1): 1, (1, -7): 1000},
        {(1, 2): 1, (2, 1): 1, (3, 1): 1},
        {(1, 2): 1},
    ],
    ids=["loops and dead ends", "swinging", "one edge"],
)
def test_page_rank_matches_exact_solution(spark, edges):
    rank_rows = page_rank(_create_edges_df(spark, edges, "weight")).collect()

    assert {row.node: row.score for row in rank_rows} == pytest.approx(
        _compute_exact_pagerank(edges), abs=1e-9
    )
    for row in rank_rows:
        assert row.weight_out == sum(
            w for (source, _), w in edges.items() if source == row.node
        )
        assert row.weight_in == sum(
            w for (_, target), w in edges.items() if target == row.node
        )


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark):
    rng = random.Random(2)
    edges = dict.fromkeys(pairwise(range(20)), 1) | {(0, 2): 2, (30, 31): 4}
    edges |= {tuple(rng.sample(range(12), 2)): rng.randint(1, 6) for _ in range(15)}

    assert_same_rows(
        shortest_paths(_create_edges_df(spark, edges, "cost")),
        _compute_exact_shortest_paths(edges),
    )


def test_empty_graph_returns_no_rows(spark):
    assert page_rank(_create_edges_df(spark, {}, "weight")).isEmpty()
    assert shortest_paths(_create_edges_df(spark, {}, "cost")).isEmpty()
