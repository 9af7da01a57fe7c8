"""Connected components by randomized graph contraction.

Each iteration merges every node into the member of its closed neighbourhood with the lowest random priority, and
relabels the edges accordingly. This removes a constant fraction of the nodes in expectation for any graph, so the
number of iterations is logarithmic and each one processes less data than the last (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020). Before the shuffle, each batch of edges resolves its local
components, like a map-side combine. This reduces the number of iterations without changing the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from twinsift.functions.columns import unordered_pair
from twinsift.operators.skew import lookup_join, look_up_ends
from twinsift.sizing import get_rows_per_task
from twinsift.storage import materialize, materialize_with_cleanup

_BATCHES_PER_TASK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` with an edge to another node a ``component``, identified by one of its node ids.

    ``edges`` has two columns, one per endpoint. The result is materialized.
    """
    return materialize_with_cleanup(
        edges.sparkSession,
        lambda: _contract(_build_simple_graph(edges, edges[0], edges[1]), seed=0),
    )


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Merge each node into its leader, recurse on the contracted graph, and propagate the components back."""
    leaders = _assign_leaders(edges, seed)
    contracted_edges = _build_simple_graph(
        look_up_ends(edges, leaders, "node"), col("low.leader"), col("high.leader")
    )
    if contracted_edges.count() == 0:
        return leaders.withColumnRenamed("leader", "component")
    leader_components = materialize_with_cleanup(
        edges.sparkSession, lambda: _contract(contracted_edges, seed + 1)
    )
    joined = lookup_join(
        leaders,
        leader_components.withColumnRenamed("node", "leader"),
        "leader",
        "left",
        spread_by="node",
    )
    return joined.select("node", coalesce("component", "leader").alias("component"))


def _build_simple_graph(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Materialize the distinct undirected edges, excluding self-loops."""
    return materialize(
        edges.filter(src != dst).select(*unordered_pair(src, dst)).distinct()
    )


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Materialize each ``node`` with its ``leader``: the lowest-priority candidate across all edge batches."""
    edges_per_batch = max(get_rows_per_task(edges.sparkSession) // _BATCHES_PER_TASK, 1)

    def propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_batch):
                yield _propose_local_leaders(batch.slice(start, edges_per_batch))

    def with_priority(id_column: str) -> Column:
        return struct(
            xxhash64(lit(seed), id_column).alias("priority"), col(id_column).alias("id")
        )

    endpoints = edges.select(
        with_priority("low_id").alias("node"), with_priority("high_id").alias("offer")
    )
    candidates_by_node = endpoints.mapInArrow(
        propose_leaders, endpoints.schema
    ).groupBy(col("node.id").alias("node"))
    return materialize(candidates_by_node.agg(F.min("offer")["id"].alias("leader")))


def _propose_local_leaders(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-priority node in its connected component, using only the edges in this batch."""
    endpoints = pa.concat_arrays(edges.columns)
    ids_by_priority = pc.unique(endpoints.sort().field("id"))
    ranks = pc.index_in(endpoints.field("id"), ids_by_priority).to_numpy()
    nodes = endpoints.take(pc.index_in(ids_by_priority, endpoints.field("id")))
    parent = np.arange(len(nodes))
    pairs = ranks.reshape(2, -1)
    while (parent[pairs[0]] != parent[pairs[1]]).any():
        np.minimum.at(parent, parent[pairs].max(axis=0), parent[pairs].min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.record_batch({"node": nodes, "offer": nodes.take(parent)})
