"""Survivor mappings, golden records and quality reports for the register's matching sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from twinsift.functions.keys import with_match_key
from twinsift.jobs.reporting import report_outcomes
from twinsift.operators import sets
from twinsift.operators.audit import audit_groups
from twinsift.operators.sweeps import assign_anchor_groups
from twinsift.plans.register import (
    RECORD_ID_RENAMES,
    CONTACT_COLUMNS,
    TEXT_COLUMNS,
    read_clerk_verdicts,
    read_keyed_people,
)
from twinsift.sources.tables import read_table, write_table
from twinsift.storage import (
    materialize,
    create_scratch_folder,
    materialize_with_cleanup,
)


def matching_set_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the record-to-survivor mapping, for remapping foreign keys in other tables."""
    mapping = _build_match_groups(spark, data_dir).select(
        "rec_id", col("survivor_id").alias("survivor_rec_id"), "member_no", "group_size"
    )
    return write_table(
        mapping, output_dir or create_scratch_folder(spark), "matching_set_members"
    )


def dedupe_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check deduplication against each reviewed pair, report the cause of any error, and log the totals."""

    def build_audit() -> DataFrame:
        return audit_groups(
            materialize(_build_match_groups(spark, data_dir)),
            "rec_id",
            read_clerk_verdicts(spark, data_dir),
        )

    audited_pairs = materialize_with_cleanup(spark, build_audit)
    report_outcomes(audited_pairs, "judged pair(s)")
    return audited_pairs.withColumnsRenamed(RECORD_ID_RENAMES)


def golden_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one record per matching set, filling the survivor's missing values from its duplicates."""
    merged = sets.golden_records(
        _build_match_groups(spark, data_dir, also=TEXT_COLUMNS), TEXT_COLUMNS
    )
    golden = merged.withColumnRenamed("survivor_id", "rec_id")
    return write_table(
        golden, output_dir or create_scratch_folder(spark), "golden_records"
    )


def matching_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size distribution of matching sets, and how many have a single distinct key."""
    return sets.count_sets_by_size(_build_match_groups(spark, data_dir))


def largest_matching_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 largest matching sets."""
    return sets.get_largest_sets(_build_match_groups(spark, data_dir), 100).select(
        "size_rank",
        col("survivor_id").alias("first_rec_id"),
        "set_size",
        "distinct_keys",
        "first_key",
        "last_key",
    )


def chain_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that would be dropped as duplicates although they don't directly match their survivor."""
    return sets.find_drifted_members(_build_match_groups(spark, data_dir)).select(
        "rec_id",
        "match_key",
        col("survivor_id").alias("first_rec_id"),
        col("survivor_key").alias("first_key"),
        col("member_no").alias("distance"),
        "sequence_score",
        "token_set_score",
    )


def anchored_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the register into groups whose members all match the group's first record (the anchor)."""
    return assign_anchor_groups(
        read_keyed_people(spark, data_dir), "rec_id"
    ).withColumnRenamed("anchor_id", "anchor_rec_id")


def set_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting non-key values within each matching set, which may indicate false merges or data loss."""
    columns = ("sex", *CONTACT_COLUMNS)
    conflicts = sets.find_field_conflicts(
        _build_match_groups(spark, data_dir, also=columns), columns
    )
    return conflicts.withColumnRenamed("survivor_id", "first_rec_id")


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of source systems, count the matching sets that contain records from both."""
    return sets.count_origin_overlap(
        _build_match_groups(spark, data_dir, also=["source_id"]), "source_id"
    )


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of 50 complete matching sets per size band for manual review."""
    return sets.sample_sets(
        _build_match_groups(spark, data_dir), sets_per_band=50, seed=seed
    ).withColumnRenamed("survivor_id", "first_rec_id")


def part_catalog_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the product catalogue ``part`` and aggregate the order lines in ``lineitem`` by survivor."""
    parts = with_match_key(
        read_table(spark, data_dir, "part"), ["p_name", "p_brand", "p_type"]
    )
    sales = (
        read_table(spark, data_dir, "lineitem")
        .groupBy(col("l_partkey").alias("p_partkey"))
        .agg(count("*").alias("lines"), F.sum("l_quantity").alias("quantity"))
    )
    return (
        sets.with_match_groups(parts.select("p_partkey", "match_key"), "p_partkey")
        .join(sales, "p_partkey", "left")
        .groupBy(
            col("survivor_id").alias("survivor_partkey"),
            col("survivor_key").alias("match_key"),
        )
        .agg(
            count("*").alias("part_count"),
            coalesce(F.sum("lines"), lit(0)).alias("line_count"),
            coalesce(F.sum("quantity"), lit(0.0)).alias("total_quantity"),
        )
    )


def _build_match_groups(
    spark: SparkSession, data_dir: str, also: Sequence[str] = ()
) -> DataFrame:
    return sets.with_match_groups(read_keyed_people(spark, data_dir, also), "rec_id")
