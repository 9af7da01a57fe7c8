"""Resolve records into clusters by taking the transitive closure of several kinds of links.

Links are given as groups (a matching set, the rows that share a value, a pair). Each group is represented by
(``member``, ``hub``) membership rows, where the hub is an arbitrary member. A group of n records therefore takes
n rows rather than n squared, and only the overlaps between groups go through connected components.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from twinsift.functions.columns import all_of, named, unordered_pair
from twinsift.functions.similarity import DEFAULT_THRESHOLD
from twinsift.operators.components import connected_components
from twinsift.operators.keys import stack_keys
from twinsift.operators.labels import FIRST, UNIQUE, compare_neighbours
from twinsift.operators.ordering import SortRanges, fill_gaps
from twinsift.operators.sets import filter_set_members, with_match_groups
from twinsift.operators.skew import look_up_ends, salted_join
from twinsift.storage import materialize, materialize_with_cleanup


def multi_pass_clusters(
    records: DataFrame,
    key_column_sets: Sequence[Sequence[str]],
    id_column: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Cluster the records that are matching neighbours for any of the key column sets."""
    grouped = with_match_groups(
        stack_keys(records, key_column_sets, id_column),
        id_column,
        threshold,
        within=["pass_no"],
    )
    memberships = filter_set_members(grouped).select(
        named(id_column).alias("member"), col("survivor_id").alias("hub")
    )
    return cluster_records(records, id_column, memberships)


def shared_value_clusters(
    records: DataFrame, subsets: Sequence[Sequence[str]], id_column: str
) -> DataFrame:
    """Cluster the records that match exactly on any of the column subsets. Nulls and empty strings never match."""

    def build_join_key(subset_index: int, subset: Sequence[str]) -> Column:
        is_populated = all_of(named(name).cast("string") != "" for name in subset)
        return when(
            is_populated,
            array(
                lit(str(subset_index)), *(named(name).cast("string") for name in subset)
            ),
        )

    join_keys = array_compact(
        array(*(build_join_key(i, subset) for i, subset in enumerate(subsets)))
    )
    values = records.select(
        named(id_column).alias("member"), explode(join_keys).alias("value")
    )
    groups = values.groupBy("value").agg(
        F.min("member").alias("hub"), count("*").alias("members")
    )
    memberships = salted_join(
        values, groups.filter(col("members") > 1), "value", spread_by="member"
    )
    return cluster_records(records, id_column, memberships)


def reviewed_clusters(
    keyed_records: DataFrame,
    id_column: str,
    verdicts: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Cluster matching neighbours after applying materialized ``verdicts`` (``low_id``, ``high_id``, ``verdict``).

    A false verdict removes the link between two neighbours and a true verdict adds a link. A cluster is flagged
    as ``disputed`` if other links still connect a rejected pair.
    """
    confirmed_pairs = verdicts.filter("verdict")
    rejected_pairs = verdicts.filter("NOT verdict")
    ranges = SortRanges.balanced(keyed_records, ["match_key", id_column])
    matched = compare_neighbours(
        keyed_records, id_column, threshold, ranges=ranges
    ).filter(col("match_level") != UNIQUE)
    links = matched.select(
        "*", *unordered_pair(named(id_column), col("previous_row")[id_column])
    )
    is_group_start = (col("match_level") == FIRST) | col("verdict").isNotNull()
    sparse_hubs = links.join(rejected_pairs, ["low_id", "high_id"], "left").select(
        "match_key",
        named(id_column),
        when(is_group_start, named(id_column)).alias("hub"),
    )
    memberships = fill_gaps(materialize(sparse_hubs), ranges, forward="hub").select(
        named(id_column).alias("member"), "hub"
    )
    clusters = cluster_records(
        keyed_records,
        id_column,
        memberships.unionByName(pairs_to_memberships(confirmed_pairs)),
    )

    conflicting_pairs = look_up_ends(rejected_pairs, clusters, id_column).filter(
        "low.cluster_id = high.cluster_id"
    )
    disputed_clusters = (
        conflicting_pairs.select("low.cluster_id")
        .distinct()
        .withColumn("disputed", lit(True))
    )
    flagged = salted_join(
        clusters, disputed_clusters, "cluster_id", "left", spread_by=id_column
    )
    return flagged.select(*map(named, clusters.columns), "disputed").fillna(
        {"disputed": False}
    )


def pairs_to_memberships(pairs: DataFrame) -> DataFrame:
    """Convert each (``low_id``, ``high_id``) pair into two membership rows."""
    return pairs.select(
        explode(array("low_id", "high_id")).alias("member"), col("low_id").alias("hub")
    )


def cluster_records(
    records: DataFrame, id_column: str, memberships: DataFrame
) -> DataFrame:
    """Merge overlapping groups and assign each record a ``cluster_id`` (the lowest member id) and ``cluster_size``."""
    return materialize_with_cleanup(
        records.sparkSession, lambda: _assign_clusters(records, id_column, memberships)
    )


def _assign_clusters(
    records: DataFrame, id_column: str, memberships: DataFrame
) -> DataFrame:
    memberships = materialize(memberships.select("member", "hub"))
    member_hubs = materialize(
        memberships.groupBy("member").agg(
            F.min("hub").alias("node"), F.max("hub").alias("last_hub")
        )
    )
    hub_edges = salted_join(
        memberships, member_hubs.filter("node != last_hub"), "member", spread_by="hub"
    )
    components = connected_components(hub_edges.select("node", "hub"))

    assignments = salted_join(
        member_hubs, components, "node", "left", spread_by="member"
    )
    assignments = materialize(
        assignments.select("member", coalesce("component", "node").alias("component"))
    )
    cluster_stats = assignments.groupBy("component").agg(
        F.min("member").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered_members = salted_join(
        assignments, cluster_stats, "component", spread_by="member"
    )
    all_records = records.select(named(id_column).alias("member")).join(
        clustered_members, "member", "left"
    )
    return all_records.select(
        col("member").alias(id_column),
        coalesce("cluster_id", "member").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
