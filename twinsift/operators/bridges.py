"""Find bridges, the edges whose removal splits a cluster, and count the records on each side.

Nearly all components are tiny, so each task runs a depth-first search over many of them. Components too large for one
task use joins instead, following Pritchard and Thurimella, "Fast computation of small cuts via cycle space sampling"
(2011): every non-tree edge labels both endpoints with its hash, and a spanning tree edge is a bridge if the labels on
one side of it XOR to zero. These aggregates are computed over an Euler tour of the tree in O(log n) steps.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from twinsift.functions.columns import named, unordered_pair
from twinsift.functions.keys import with_match_key
from twinsift.functions.similarity import DEFAULT_THRESHOLD
from twinsift.operators.components import connected_components
from twinsift.operators.keys import distinct_keys
from twinsift.operators.ordering import with_neighbours
from twinsift.operators.pairs import multi_pass_pairs
from twinsift.operators.skew import lookup_join, look_up_ends
from twinsift.sizing import piece_size, get_rows_per_task, get_partitions_for_groups
from twinsift.storage import materialize, materialize_with_cleanup

_BRIDGE_SCHEMA = pa.schema({"edge": pa.int64(), "high_side": pa.int64()})


def find_weak_links(
    records: DataFrame,
    passes_by_name: Mapping[str, Sequence[str]],
    id_column: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the ``multi_pass_pairs`` between distinct first-pass keys whose removal would split a cluster.

    Each row has ``low_id``, ``high_id``, ``cluster_id``, ``cluster_size`` and the row counts on each side of the
    split, ``low_side_rows`` and ``high_side_rows``. Rows that share a key are always connected and are collapsed into
    one node, so a placeholder key adds no cost.
    """

    def compute() -> DataFrame:
        keyed = with_match_key(records, next(iter(passes_by_name.values()))).select(
            named(id_column), "match_key"
        )
        keys = distinct_keys(keyed, id_column)
        record_nodes = materialize(
            lookup_join(keyed, keys, "match_key", spread_by=id_column).drop("match_key")
        )
        pairs = materialize(
            multi_pass_pairs(records, passes_by_name, id_column, threshold).select(
                "low_id", "high_id"
            )
        )
        with_edge_ids = pairs.withColumn("edge", monotonically_increasing_id())
        links = materialize(
            look_up_ends(with_edge_ids, record_nodes, id_column).filter(
                "low.lowest_id != high.lowest_id"
            )
        )
        edges = links.selectExpr(
            "edge", "low.lowest_id AS low_id", "high.lowest_id AS high_id"
        )
        bridges = find_bridges(
            edges, keys.selectExpr("lowest_id AS node", "key_rows AS weight")
        )
        side_columns = (
            "total - high_side AS low_side_rows",
            "high_side AS high_side_rows",
        )
        cluster_columns = "lowest AS cluster_id", "total AS cluster_size"
        return links.join(bridges, "edge").selectExpr(
            "low_id", "high_id", *cluster_columns, *side_columns
        )

    return materialize_with_cleanup(records.sparkSession, compute)


def find_bridges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each ``edge`` that is not on a cycle, with the total node weight on its ``high_side``.

    Each row also includes the ``lowest`` node and ``total`` weight of the edge's component.

    Args:
        edges: a materialized table of unique ``edge`` ids with distinct endpoints ``low_id`` and ``high_id``.
        nodes: a materialized table with a positive integer ``weight`` for each ``node``.
    """
    spark = edges.sparkSession
    node_components = materialize(
        nodes.join(connected_components(edges.select("low_id", "high_id")), "node")
    )
    endpoint_columns = (
        "low.component",
        "low.weight AS low_weight",
        "high.weight AS high_weight",
    )
    enriched_edges = materialize(
        look_up_ends(edges, node_components, "node").selectExpr(
            *edges.columns, *endpoint_columns
        )
    )
    totals = node_components.groupBy("component").agg(
        F.min("node").alias("lowest"), F.sum("weight").alias("total")
    )
    component_stats = materialize(
        totals.join(enriched_edges.groupBy("component").count(), "component")
    )
    n_edges, max_component_edges = (
        value or 1
        for value in component_stats.agg(F.sum("count"), F.max("count")).first()
    )

    with_stats = lookup_join(
        enriched_edges, component_stats, "component", spread_by="edge"
    )
    fits_in_task = col("count") <= get_rows_per_task(spark)
    n_buckets = math.ceil(n_edges / piece_size(spark, n_edges))
    small_component_edges = with_stats.filter(fits_in_task).withColumn(
        "bucket", pmod(F.hash("component"), lit(n_buckets))
    )
    by_bucket = small_component_edges.repartitionById(
        get_partitions_for_groups(spark, n_buckets), "bucket"
    ).groupBy("bucket")
    bridges = by_bucket.applyInArrow(
        _find_bridges_locally, "edge bigint, high_side bigint"
    )
    if max_component_edges > get_rows_per_task(spark):
        bridges = bridges.union(
            materialize_with_cleanup(
                spark,
                lambda: _find_bridges_by_euler_tour(
                    materialize(with_stats.filter(~fits_in_task)), node_components
                ),
            )
        )
    return with_stats.select("edge", "lowest", "total").join(bridges, "edge")


def _find_bridges_locally(edges: pa.Table) -> pa.Table:
    adjacency, weights = defaultdict(list), {}
    for edge in edges.to_pylist():
        for src, dst in (("low", "high"), ("high", "low")):
            adjacency[edge[f"{src}_id"]].append((edge, edge[f"{dst}_id"]))
            weights[edge[f"{src}_id"]] = edge[f"{src}_weight"]
    return pa.Table.from_pylist(
        list(_find_bridges_dfs(adjacency, weights)), _BRIDGE_SCHEMA
    )


def _find_bridges_dfs(adjacency: dict, weights: dict) -> Iterator[dict]:
    """Yield bridges using an iterative DFS. A tree edge is a bridge if no back edge leaves the subtree below it."""
    discovery_time, lowlink = {}, {}
    for root in adjacency:
        stack = [] if root in discovery_time else [(None, root, iter(adjacency[root]))]
        while stack:
            parent_edge, node, neighbours = stack[-1]
            lowlink.setdefault(
                node, discovery_time.setdefault(node, len(discovery_time))
            )
            for edge, neighbour in neighbours:
                if neighbour not in discovery_time:
                    stack.append((edge, neighbour, iter(adjacency[neighbour])))
                    break
                if edge is not parent_edge:
                    lowlink[node] = min(lowlink[node], discovery_time[neighbour])
            else:
                stack.pop()
                if not stack:
                    break
                parent = stack[-1][1]
                lowlink[parent] = min(lowlink[parent], lowlink[node])
                weights[parent] += weights[node]
                if lowlink[node] == discovery_time[node]:
                    high_side = (
                        weights[node]
                        if node == parent_edge["high_id"]
                        else parent_edge["total"] - weights[node]
                    )
                    yield {"edge": parent_edge["edge"], "high_side": high_side}


def _find_bridges_by_euler_tour(
    edges: DataFrame, node_components: DataFrame
) -> DataFrame:
    spark = edges.sparkSession
    tree = materialize_with_cleanup(
        spark, lambda: edges.join(_build_spanning_forest(edges), "edge")
    )
    non_tree_endpoints = edges.join(tree, "edge", "left_anti").selectExpr(
        "explode(array(low_id, high_id)) AS node", "edge"
    )
    xor_labels = non_tree_endpoints.groupBy("node").agg(
        bit_xor(xxhash64("edge")).alias("mark")
    )
    tour = materialize_with_cleanup(
        spark,
        lambda: _build_euler_tour(
            tree, node_components.join(xor_labels, "node", "left").fillna({"mark": 0})
        ),
    )
    suffix_sums = _compute_suffix_sums(tour).selectExpr(
        "arc.edge", "arc.to_high", "weight", "mark"
    )
    # Between its two traversals of an edge, the tour visits exactly the nodes on one side of that edge.
    difference = F.sum(expr("if(to_high, weight, -weight)")).alias("difference")
    bridges = (
        suffix_sums.groupBy("edge")
        .agg(difference, bit_xor("mark").alias("mark"))
        .filter("mark = 0")
    )
    return tree.join(bridges, "edge").select("edge", pmod("difference", "total"))


def _build_spanning_forest(edges: DataFrame) -> DataFrame:
    """Build a spanning forest with Boruvka's algorithm: select each node's lowest-hash edge, contract, and recurse."""
    hashed_edge = struct(xxhash64("edge"), "edge", "low_id", "high_id").alias("choice")
    edges_by_node = edges.select(
        explode(array("low_id", "high_id")).alias("node"), hashed_edge
    ).groupBy("node")
    min_edges = edges_by_node.agg(F.min("choice").alias("choice"))
    forest_edges = materialize(
        min_edges.select("choice.edge", "choice.low_id", "choice.high_id").distinct()
    )
    components = connected_components(forest_edges.drop("edge"))
    low_component = col("low.component")
    high_component = col("high.component")
    crossing_edges = look_up_ends(
        edges.select(forest_edges.columns), components, "node"
    ).filter(low_component != high_component)
    remaining = materialize(
        crossing_edges.groupBy(*unordered_pair(low_component, high_component)).agg(
            F.min("edge").alias("edge")
        )
    )
    return (
        forest_edges.select("edge").union(_build_spanning_forest(remaining))
        if remaining.count()
        else forest_edges.select("edge")
    )


def _build_euler_tour(tree: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one ``arc`` per edge direction, linked to the ``next`` arc, which leaves its node by the following edge.

    The arc that enters a node by its last edge carries that node's ``weight`` and ``mark``. At the component's root
    node, that arc ends the tour.
    """
    arcs = materialize(
        tree.selectExpr(
            "edge", "stack(2, low_id, false, high_id, true) AS (node, to_high)"
        )
    )
    first_arcs = arcs.groupBy("node").agg(
        F.min(struct("node", "edge", "to_high")).alias("first_row")
    )
    ordered_arcs = with_neighbours(arcs, ["edge", "to_high"], within=["node"])
    enriched_arcs = lookup_join(
        materialize(ordered_arcs),
        materialize(nodes.join(first_arcs, "node")),
        "node",
        spread_by="edge",
    )
    with_successors = enriched_arcs.withColumn(
        "onward", expr("coalesce(next_row, if(node = component, NULL, first_row))")
    )
    return with_successors.selectExpr(
        "struct(edge, to_high) AS arc",
        "if(onward IS NULL, NULL, struct(onward.edge AS edge, NOT onward.to_high AS to_high)) AS next",
        *(f"if(next_row IS NULL, {name}, 0) AS {name}" for name in ("weight", "mark")),
    )


def _compute_suffix_sums(tour: DataFrame) -> DataFrame:
    """Sum ``weight`` and XOR ``mark`` from each arc to the end of its tour, using pointer doubling."""

    def double_pointers(steps: int) -> DataFrame:
        if steps == 0:
            return tour
        arcs = materialize_with_cleanup(
            tour.sparkSession, lambda: double_pointers(steps - 1)
        )
        joined = arcs.join(
            arcs.toDF("next", "beyond", "more_weight", "more_mark"), "next"
        )
        extended = joined.selectExpr(
            "arc", "beyond", "weight + more_weight", "mark ^ more_mark"
        )
        return arcs.filter("next IS NULL").union(extended)

    return double_pointers(tour.count().bit_length())
