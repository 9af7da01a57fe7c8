"""Tests that graph-based nearest neighbour search has high recall and returns exact scores in a deterministic order."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from twinsift.llm.neighbours import VectorIndex
from twinsift.llm.pruned_graph import GraphSettings, PrunedGraph
from twinsift.llm.queries import nearest_embeddings

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, vectors):
    """Validate the result scores and return recall@5 against a brute-force search for every 50th vector."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert all(
        score == pytest.approx(normalized[query] @ normalized[neighbour], abs=1e-12)
        for query, _, neighbour, score in results
    )
    expected = set()
    for query in range(0, len(normalized), 50):
        ranked = np.argsort(
            -(normalized * normalized[query]).sum(axis=1), kind="stable"
        )
        expected.update((query, neighbour) for neighbour in ranked[ranked != query][:5])
    assert len(results) == len(expected)
    return len(
        expected & {(query, neighbour) for query, _, neighbour, _ in results}
    ) / len(expected)


def test_recall_across_shards_with_duplicates_and_dense_cluster(spark):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(6_000, 64))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(0, 0.02, vectors[1::9].shape)
    df = plain.table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = VectorIndex.build(df, shard_bytes=8 * 2**20)
    assert index.nodes.select("shard").distinct().count() == 3
    assert sorted(
        vec_id for (ids,) in collect_rows(index.nodes.select("ids")) for vec_id in ids
    ) == list(range(6_000))
    assert (
        compute_recall(
            collect_rows(
                index.search(df.filter("vec_id % 50 = 0"), 5, block_bytes=2**18)
            ),
            vectors,
        )
        >= 0.95
    )


def test_every_node_is_reachable_in_sparse_graph():
    vectors = np.random.default_rng(11).normal(size=(300, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = PrunedGraph.build(vectors, GraphSettings(degree=2, build_beam=4))
    assert sorted(graph.search(vectors[:1], 300)[0]) == list(range(300))


def test_edge_cases_and_tie_breaking(spark):
    valid_rows = [
        (1, [1, 0]),
        (9, [2, 0]),
        *[(4, [1e300, 0])] * 2,
        (5, [0, 1e-300]),
        (5, [-1, 0]),
        (6, [1, 0, 0]),
    ]
    invalid_rows = enumerate(
        [None, [], [0, -0.0], [1, None], [1, math.nan], [1, -math.inf]], 20
    )
    df = plain.table(
        spark, [*valid_rows, *invalid_rows, (None, [1, 0])], VECTORS_SCHEMA
    )
    df = plain.add_conflicting_columns(df, "shard", "vector", "score")
    result_df = VectorIndex.build(df).search(
        df.filter("vec_id IS NULL OR vec_id NOT IN (4, 5, 9)"), 5
    )
    assert_same_rows(result_df, [(1, 1, 4, 1.0), (1, 2, 9, 1.0), (1, 3, 5, 0.0)])
    assert collect_rows(VectorIndex.build(df.limit(0)).search(df, 5)) == []


def test_sample_corpus(spark, data_root):
    rows = plain.read_parquet_rows(
        data_root / "sf0.1", "embeddings", "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in sorted(rows)])
    assert (
        compute_recall(
            collect_rows(nearest_embeddings(spark, str(data_root / "sf0.1"))), vectors
        )
        >= 0.95
    )
