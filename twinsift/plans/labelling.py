"""Duplicate labelling queries for the register: the standard labelling, its variants, and label counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from twinsift.functions.keys import match_keys
from twinsift.functions.selection import resolve_columns
from twinsift.jobs.preparation import validate_and_label
from twinsift.jobs.reporting import report_labels
from twinsift.operators import labels
from twinsift.operators.exact import label_exact_then_near
from twinsift.operators.ordering import with_position
from twinsift.operators.sweeps import deduplicate_until_stable
from twinsift.operators.tuning import compare_key_choices, sweep_thresholds
from twinsift.plans.register import (
    KEY_COLUMNS,
    MATCH_KEY_SQL,
    TEXT_COLUMNS,
    read_keyed_people,
    people,
)
from twinsift.sources.tables import read_table, write_table
from twinsift.storage import materialize, create_scratch_folder

SORTED_POSITIONS_SQL = f"""
    SELECT rec_id, {MATCH_KEY_SQL} AS match_key,
           row_number() OVER (ORDER BY rec_id) - 1 AS original_sequence,
           row_number() OVER (ORDER BY match_key, rec_id) - 1 AS sort_position
    FROM people
"""


def label_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every record as the first of a match group, a duplicate or unique."""
    labelled = labels.label_records(people(spark, data_dir), KEY_COLUMNS, "rec_id")
    return labelled.select("rec_id", "match_key", "sort_position", "match_level")


def clean_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the deduplicated register."""
    labelled = labels.label_records(people(spark, data_dir), KEY_COLUMNS, "rec_id")
    return write_table(
        labels.clean_records(labelled),
        output_dir or create_scratch_folder(spark),
        "clean_records",
    )


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels, reconcile them with the input, and report the row count of each output."""
    keyed = read_keyed_people(spark, data_dir)
    return report_labels(labels.label_keyed(keyed, "rec_id"), keyed.count())


def sorted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every record in input order and in key order, to trace logged positions back to the input."""
    in_input_order = materialize(
        with_position(
            read_keyed_people(spark, data_dir), ["rec_id"], "original_sequence"
        )
    )
    return with_position(in_input_order, ["match_key", "rec_id"])


def typed_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how integer, float and boolean columns of the enrolments table are formatted in match keys."""
    enrolments = read_table(spark, data_dir, "enrolments")
    selections = {
        "mixed_key": ("surname", "branch_no", "household_size", "balance", "consent"),
        "numeric_key": ("branch_no", "balance"),
        "flag_key": ("branch_no", "consent"),
    }
    keys = match_keys(enrolments, list(selections.values()))
    return enrolments.select(
        "enrolment_id", *(key.alias(name) for name, key in zip(selections, keys))
    )


def labels_same_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the register, matching neighbours only if their dates of birth are exactly equal."""
    labelled = labels.label_records(
        people(spark, data_dir), KEY_COLUMNS, "rec_id", require_equal=["date_of_birth"]
    )
    return labelled.select("rec_id", "match_level")


def labels_within_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each source system's records separately, all in one run."""
    labelled = labels.label_records(
        people(spark, data_dir), KEY_COLUMNS, "rec_id", within=["source_id"]
    )
    return labelled.select("rec_id", "source_id", "sort_position", "match_level")


def normalized_key_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label on a normalized key, so duplicates that differ in case, accents or whitespace sort together."""
    labelled = labels.label_normalized(
        people(spark, data_dir).select("rec_id", *KEY_COLUMNS), KEY_COLUMNS, "rec_id"
    )
    return labelled.select("rec_id", "match_key", "match_level")


def whole_record_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label on a key built from all text columns, including long notes."""
    labelled = labels.label_records(people(spark, data_dir), TEXT_COLUMNS, "rec_id")
    return labelled.select(
        "rec_id", length("match_key").alias("key_length"), "match_level"
    )


def exact_then_near_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate exact duplicates before labelling the rest, to distinguish exact from fuzzy matches."""
    return label_exact_then_near(people(spark, data_dir), KEY_COLUMNS, "rec_id")


def screened_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine incomplete records and those with the entry form's default birth date, and label the rest."""
    placeholders = {"date_of_birth": "1900-01-01"}
    quarantined, labelled = validate_and_label(
        people(spark, data_dir),
        KEY_COLUMNS,
        "rec_id",
        placeholders,
        output_dir or create_scratch_folder(spark),
    )
    return quarantined.select("rec_id", "reject_reason").unionByName(
        labelled, allowMissingColumns=True
    )


def dedupe_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate until no neighbours match, and report the iteration that removed each record."""
    removals = deduplicate_until_stable(read_keyed_people(spark, data_dir), "rec_id")
    return removals.withColumnRenamed("removed_in", "removed_in_round")


def duplicate_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label counts and the duplicate rate per source system."""
    labelled = labels.label_records(people(spark, data_dir), KEY_COLUMNS, "rec_id")
    counts = labelled.groupBy("source_id").agg(*labels.label_counts())
    with_source_names = counts.join(
        read_table(spark, data_dir, "source_systems"), "source_id", "left"
    )
    rate = col("duplicates") / col("total_rows")
    return with_source_names.select(
        "source_id", "source_name", *counts.columns[1:], rate.alias("duplicate_rate")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels at each threshold from 80 to 100."""
    return sweep_thresholds(
        read_keyed_people(spark, data_dir), "rec_id", range(80, 101)
    )


def key_choice_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard key with four alternative column selections and orderings."""
    columns = ("rec_id", *TEXT_COLUMNS)
    choices = {
        selection: resolve_columns(columns, selection)
        for selection in ("1,2,3", "2,1,3", "3,2,1", "1,2,3,4", "2,3")
    }
    return compare_key_choices(people(spark, data_dir), choices, "rec_id")
