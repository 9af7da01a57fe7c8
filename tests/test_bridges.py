"""Test that bridge detection gives the same result with single-task traversal and with distributed joins."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tests import brute_force as plain
from tests.comparing import assert_same_rows
from twinsift.operators.bridges import find_bridges
from twinsift.storage import materialize


@pytest.mark.parametrize("task_size", [150, 500_000])
def test_finds_bridges_in_path_cycle_parallel_edges_and_large_sparse_component(
    spark, rows_per_task, task_size
):
    rows_per_task(task_size)
    rng = random.Random(1)
    edges = [
        *pairwise(range(5)),
        *pairwise([10, 11, 12, 13, 10, 14]),
        (20, 21),
        (21, 20),
        (22, 21),
    ]
    edges += [
        tuple(rng.sample([node, rng.randrange(max(node - 9, 100), node)], 2))
        for node in range(101, 250)
    ]
    edges += [(node, node + rng.randint(1, 20)) for node in range(100, 230, 13)]
    weights = {node: rng.randint(1, 9) for node in range(250)}

    def get_component_weight(node, graph_edges):
        components = plain.clusters(weights, graph_edges)
        return sum(
            weight
            for other, weight in weights.items()
            if components[other] == components[node]
        )

    expected = []
    for edge_id, (_, high_id) in enumerate(edges):
        total_weight = get_component_weight(high_id, edges)
        side_weight = get_component_weight(
            high_id, edges[:edge_id] + edges[edge_id + 1 :]
        )
        if side_weight < total_weight:
            expected.append(
                (
                    edge_id,
                    plain.clusters(weights, edges)[high_id][0],
                    total_weight,
                    side_weight,
                )
            )
    edge_rows = [(edge_id, *edge) for edge_id, edge in enumerate(edges)]
    edges_df = materialize(
        spark.createDataFrame(
            edge_rows, "edge bigint, low_id bigint, high_id bigint"
        ).coalesce(1)
    )
    nodes_df = materialize(
        spark.createDataFrame(weights.items(), "node bigint, weight bigint").coalesce(1)
    )
    assert_same_rows(find_bridges(edges_df, nodes_df), expected)
