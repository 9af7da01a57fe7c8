"""Preprocessing jobs that remove exact duplicates and incomplete records before matching."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from twinsift.functions.columns import named
from twinsift.functions.similarity import DEFAULT_THRESHOLD
from twinsift.jobs.reporting import reconcile_row_counts
from twinsift.operators.exact import split_exact
from twinsift.operators.labels import label_records
from twinsift.operators.ordering import with_position_nulls_last
from twinsift.operators.screening import with_reject_reason
from twinsift.sources.csv_files import write_csv
from twinsift.sources.tables import write_table


def split_exact_duplicates(
    records: DataFrame, id_column: str, sort_columns: Sequence[str], output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the exact duplicates as CSV ``exact_matches`` and the other rows as table ``remainder``; return both.

    The remainder is numbered in ``remainder_position``, ordered by ``sort_columns`` with nulls last.
    """
    duplicates, remainder = split_exact(records, id_column)
    write_csv(duplicates, output_dir, "exact_matches")
    numbered = with_position_nulls_last(
        remainder, sort_columns, id_column, "remainder_position"
    )
    return duplicates, write_table(numbered, output_dir, "remainder")


def validate_and_label(
    records: DataFrame,
    key_columns: Sequence[str],
    id_column: str,
    placeholders: Mapping[str, object],
    output_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Write invalid records (all columns plus reject reason) to ``quarantine`` and labels for the rest to ``labels``.

    Returns both tables, after reconciling their row counts with the input.
    """
    validated = with_reject_reason(records, key_columns, placeholders)
    is_valid = col("reject_reason").isNull()
    quarantine = write_table(validated.filter(~is_valid), output_dir, "quarantine")
    labelled = label_records(
        validated.filter(is_valid), key_columns, id_column, threshold
    )
    labels = write_table(
        labelled.select(named(id_column), "match_level"), output_dir, "labels"
    )
    reconcile_row_counts(
        records.count(), rejected=quarantine.count(), labelled=labels.count()
    )
    return quarantine, labels
