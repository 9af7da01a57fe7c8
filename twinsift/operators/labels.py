"""Sorted neighbourhood matching: sort by match key, compare each row with the next, and label it.

A row is a duplicate if it matches the previous row, the first in a matching set if it matches only the next
row, and unique otherwise. This takes n - 1 comparisons for n rows. The trade-off is that duplicates with different
key prefixes sort apart and are missed; see ``pairs`` and ``similar`` for alternatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, when

from twinsift.functions.columns import ColumnNames, all_of, as_name_list, named
from twinsift.functions.keys import normalized_text, with_match_key
from twinsift.functions.similarity import (
    DEFAULT_THRESHOLD,
    Threshold,
    with_match_scores,
)
from twinsift.operators.ordering import SortRanges, with_neighbours
from twinsift.sizing import repartition_across_cores
from twinsift.storage import materialize

# The values of match_level.
FIRST = "First in matching set"
DUPLICATE = "Duplicate"
UNIQUE = "Unique"
EXACT_MATCH = "Exact Match"

COMPARISON_COLUMNS = ("previous_row", "next_row", "previous_scores", "next_scores")


def label_records(
    records: DataFrame,
    key_columns: Sequence[str],
    tiebreak_columns: ColumnNames,
    threshold: Threshold = DEFAULT_THRESHOLD,
    *,
    within: Sequence[str] = (),
    require_equal: Sequence[str] = (),
) -> DataFrame:
    """Add ``match_key``, ``sort_position`` and ``match_level`` to any table.

    Args:
        records: a materialized table, or a cheap projection of one.
        key_columns: the columns that identify a record, most selective first.
        tiebreak_columns: unique column(s) that order rows with equal keys, determining which one is first.
        threshold: the value that both scores must exceed; may be a column.
        within: columns to partition by; each partition is labelled independently.
        require_equal: columns that must also be exactly equal (null-safe) for neighbours to match.

    Raises:
        ValueError: if an input column name collides with ``sort_position`` or one of ``COMPARISON_COLUMNS``.
    """
    keyed_records = with_match_key(records, key_columns)
    return label_keyed(
        keyed_records,
        tiebreak_columns,
        threshold,
        within=within,
        require_equal=require_equal,
    )


def label_keyed(
    keyed_records: DataFrame,
    tiebreak_columns: ColumnNames,
    threshold: Threshold = DEFAULT_THRESHOLD,
    *,
    within: Sequence[str] = (),
    require_equal: Sequence[str] = (),
) -> DataFrame:
    """Label a table that already has a ``match_key`` column. See ``label_records``."""
    compared = compare_neighbours(
        keyed_records,
        tiebreak_columns,
        threshold,
        within=within,
        require_equal=require_equal,
    )
    return compared.drop(*COMPARISON_COLUMNS)


def label_normalized(
    records: DataFrame,
    key_columns: Sequence[str],
    tiebreak_columns: ColumnNames,
    threshold: Threshold = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Label records on a normalized key, so that case, accents, punctuation and nulls do not sort duplicates apart."""
    key = normalized_text(concat_ws(" ", *map(named, key_columns)))
    return label_keyed(
        materialize(repartition_across_cores(records).withColumn("match_key", key)),
        tiebreak_columns,
        threshold,
    )


def compare_neighbours(
    keyed_records: DataFrame,
    tiebreak_columns: ColumnNames,
    threshold: Threshold = DEFAULT_THRESHOLD,
    *,
    within: Sequence[str] = (),
    require_equal: Sequence[str] = (),
    ranges: SortRanges | None = None,
) -> DataFrame:
    """Label a keyed table and retain the comparison columns.

    In addition to ``sort_position`` and ``match_level``, each row gets its two neighbours (``previous_row``,
    ``next_row``) and its scores against them (``previous_scores``, ``next_scores``; null unless they match).
    """
    validate_no_reserved_columns(keyed_records)
    ordered = with_neighbours(
        keyed_records,
        ["match_key", *as_name_list(tiebreak_columns)],
        within=within,
        carry=require_equal,
        ranges=ranges,
    )

    def get_key_if_eligible(neighbour: Column) -> Column:
        is_eligible = all_of(
            neighbour[column].eqNullSafe(named(column)) for column in require_equal
        )
        return when(is_eligible, neighbour["match_key"])

    # Score each row against both neighbours, since shifting one result by a row would require a second shuffle.
    key = col("match_key")
    pairs = {
        "previous_scores": (get_key_if_eligible(col("previous_row")), key),
        "next_scores": (key, get_key_if_eligible(col("next_row"))),
    }
    level = match_level(
        col("previous_scores").isNotNull(), col("next_scores").isNotNull()
    )
    return with_match_scores(ordered, pairs, threshold).withColumn("match_level", level)


def validate_no_reserved_columns(records: DataFrame) -> None:
    """Raise ``ValueError`` if labelling would overwrite and then drop an input column."""
    if conflicts := {"sort_position", *COMPARISON_COLUMNS}.intersection(
        map(str.lower, records.columns)
    ):
        raise ValueError(
            f"Rename the input columns {sorted(conflicts)}: labelling uses these names itself."
        )


def match_level(matches_previous: Column, matches_next: Column) -> Column:
    """Return a row's label based on which of its neighbours it matches."""
    return when(matches_previous, DUPLICATE).when(matches_next, FIRST).otherwise(UNIQUE)


def opens_key() -> Column:
    """Return a predicate that is true for the first row of each key in the output of ``compare_neighbours``."""
    return ~col("previous_row.match_key").eqNullSafe(col("match_key"))


def matching_sets(labelled: DataFrame) -> DataFrame:
    """Return the ``FIRST`` and ``DUPLICATE`` rows with their labels, for manual review."""
    return labelled.filter(col("match_level").isin(FIRST, DUPLICATE)).drop(
        "match_key", "sort_position"
    )


def duplicates(labelled: DataFrame) -> DataFrame:
    """Return the rows that deduplication removes, with their labels."""
    return labelled.filter(col("match_level") == DUPLICATE).drop(
        "match_key", "sort_position"
    )


def clean_records(labelled: DataFrame) -> DataFrame:
    """Return the deduplicated table: the ``FIRST`` and ``UNIQUE`` rows, with the original input columns."""
    return labelled.filter(col("match_level").isin(FIRST, UNIQUE)).drop(
        "match_key", "sort_position", "match_level"
    )


def label_counts() -> list[Column]:
    """Return the ``total_rows``, ``firsts``, ``duplicates`` and ``uniques`` aggregates for a labelled table."""
    level = col("match_level")
    return [
        count("*").alias("total_rows"),
        count_if(level == FIRST).alias("firsts"),
        count_if(level == DUPLICATE).alias("duplicates"),
        count_if(level == UNIQUE).alias("uniques"),
    ]


def summarize_labels(
    labelled: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Count the labels in one pass, reconcile them with the total, and report the output row counts."""
    first_count = col("firsts")
    duplicate_count = col("duplicates")
    unique_count = col("uniques")
    derived_columns = {
        "reconciles": first_count + duplicate_count + unique_count == col("total_rows"),
        "matching_set_rows": first_count + duplicate_count,
        "clean_rows": first_count + unique_count,
    }
    return (
        labelled.groupBy(*map(named, group_columns))
        .agg(*label_counts())
        .withColumns(derived_columns)
    )
