"""Matching jobs for a single CSV input or DataFrame: deduplication, look-ahead runs and token-set pairs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from twinsift.functions.selection import Selection
from twinsift.functions.similarity import DEFAULT_THRESHOLD, DEFAULT_TOKEN_SET_THRESHOLD
from twinsift.jobs.inputs import INPUT_ORDER_COLUMN, open_input
from twinsift.jobs.reporting import reconcile_labels
from twinsift.operators import labels
from twinsift.operators.ordering import SortRanges
from twinsift.operators.pairs import get_matching_pairs, find_token_set_pairs
from twinsift.operators.runs import with_match_runs
from twinsift.sources.csv_files import Schema, write_csv
from twinsift.storage import checkpoint, scratch_scope

logger = logging.getLogger(__name__)

# Maps each deduplication output to the function that selects it from the labelled rows and its summary count column.
OUTPUTS = {
    "matching_sets": (labels.matching_sets, "matching_set_rows"),
    "duplicates": (labels.duplicates, "duplicates"),
    "clean": (labels.clean_records, "clean_rows"),
}


def dedupe(
    spark: SparkSession,
    source: str | DataFrame,
    selection: Selection,
    output_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    *,
    id_column: str | None = None,
    schema: Schema | None = None,
) -> Row:
    """Label the near-duplicates of an input, write the results as CSV, and return the reconciled counts.

    Writes ``matching_sets``, ``duplicates`` and ``clean`` under ``output_dir``, plus ``match_log`` with every
    matching pair and its positions. The part files of each, read in name order, are sorted by key. A rerun
    overwrites all four, so an interrupted run can safely be restarted.

    Args:
        source: the path of a CSV file or directory with headers, or a DataFrame.
        selection: the key columns, as comma-separated numbers (``"1,2,3"``) or a list of numbers and names.
        id_column: a unique column that breaks ties between equal keys; defaults to the input order.
        schema: the column names and types of a CSV input; inferred by default.
    """
    with scratch_scope(spark):
        records = open_input(spark, source, selection, id_column, schema)
        ranges = SortRanges.balanced(
            records.rows, ["match_key", records.tiebreak], total_rows=records.row_count
        )
        compared = labels.compare_neighbours(
            records.rows, records.tiebreak, threshold, ranges=ranges
        )
        # The checkpoint preserves partitioning and sort order, so none of the four writes needs its own shuffle.
        compared = checkpoint(
            compared.drop(INPUT_ORDER_COLUMN, "previous_row", "previous_scores")
        )
        labelled = compared.drop(*labels.COMPARISON_COLUMNS)

        outputs = {name: select(labelled) for name, (select, _) in OUTPUTS.items()}
        outputs["match_log"] = get_matching_pairs(compared, records.id_columns)
        writes = (
            partial(write_csv, df, output_dir, name) for name, df in outputs.items()
        )
        summary, *_ = _run_concurrently(
            spark, labels.summarize_labels(labelled).first, *writes
        )
        reconcile_labels(summary, records.row_count)
        for name, (_, count_column) in OUTPUTS.items():
            logger.info(
                "Wrote %d records to %s/%s.", summary[count_column], output_dir, name
            )
    return summary


def find_runs(
    spark: SparkSession,
    source: str | DataFrame,
    selection: Selection,
    threshold: int = DEFAULT_THRESHOLD,
    *,
    id_column: str | None = None,
    schema: Schema | None = None,
) -> DataFrame:
    """Return the input with each record's key, position and run of following matches; see ``with_match_runs``."""
    records = open_input(spark, source, selection, id_column, schema)
    return with_match_runs(records.rows, records.tiebreak, threshold).drop(
        INPUT_ORDER_COLUMN
    )


def list_token_set_pairs(
    spark: SparkSession,
    source: str | DataFrame,
    selection: Selection,
    threshold: int = DEFAULT_TOKEN_SET_THRESHOLD,
    *,
    id_column: str | None = None,
    schema: Schema | None = None,
) -> DataFrame:
    """Return the adjacent record pairs that match on token-set score alone; see ``find_token_set_pairs``."""
    records = open_input(spark, source, selection, id_column, schema)
    return find_token_set_pairs(
        records.rows, records.tiebreak, threshold, id_columns=records.id_columns
    )


def _run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run Spark actions concurrently so cores don't sit idle while one finishes. Raises the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
