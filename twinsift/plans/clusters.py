"""Entity resolution queries that cluster the register's records by person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.learning.verdicts import build_judged_pairs
from twinsift.operators import clusters
from twinsift.operators.bridges import find_weak_links
from twinsift.plans.register import (
    RECORD_ID_RENAMES,
    KEY_ORDERS,
    read_clerk_verdicts,
    read_keyed_people,
    people,
)

# Records that match exactly on any of these column pairs are treated as the same person.
_IDENTIFYING_SUBSETS = (
    ("surname", "date_of_birth"),
    ("phone", "date_of_birth"),
    ("email", "given_name"),
)


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records by the transitive closure of the matches from all three key column orders."""
    return clusters.multi_pass_clusters(
        people(spark, data_dir), list(KEY_ORDERS.values()), "rec_id"
    )


def cluster_weak_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fuzzy matches that are bridge edges in a cluster, where one false positive merges different people."""
    return find_weak_links(
        people(spark, data_dir), KEY_ORDERS, "rec_id"
    ).withColumnsRenamed(RECORD_ID_RENAMES)


def shared_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on exact matches in several column pairs, catching duplicates whose names are too different to match."""
    return clusters.shared_value_clusters(
        people(spark, data_dir), _IDENTIFYING_SUBSETS, "rec_id"
    )


def reviewed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply clerical review verdicts to the automatic matches, and flag clusters that still contradict a verdict."""
    keyed = read_keyed_people(spark, data_dir)
    verdicts = build_judged_pairs(
        read_clerk_verdicts(spark, data_dir), keyed.select("rec_id"), "rec_id"
    )
    return clusters.reviewed_clusters(
        keyed, "rec_id", verdicts.select("low_id", "high_id", "verdict")
    )
