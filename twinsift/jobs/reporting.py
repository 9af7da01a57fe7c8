"""Logging helpers for jobs. Only counts are logged; record-level details are written as outputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from twinsift.operators.labels import summarize_labels
from twinsift.storage import materialize

logger = logging.getLogger(__name__)


def report_labels(labelled: DataFrame, input_count: int) -> DataFrame:
    """Log the label counts, warn if they don't sum to the input count, and return the materialized summary."""
    summary = materialize(summarize_labels(labelled))
    reconcile_labels(summary.first(), input_count)
    return summary


def reconcile_labels(counts: Row, input_count: int) -> bool:
    """Apply ``reconcile_row_counts`` to a row returned by ``summarize_labels``."""
    return reconcile_row_counts(
        input_count,
        firsts=counts.firsts,
        duplicates=counts.duplicates,
        uniques=counts.uniques,
    )


def reconcile_row_counts(input_count: int, **output_counts: int) -> bool:
    """Log the output counts and return whether they sum to the input count. A mismatch is logged as a warning."""
    is_reconciled = sum(output_counts.values()) == input_count
    breakdown = " + ".join(f"{count} {name}" for name, count in output_counts.items())
    if is_reconciled:
        logger.info("%s = %d input records.", breakdown, input_count)
    else:
        logger.warning(
            "Counts don't reconcile: %s, but there are %d input records.",
            breakdown,
            input_count,
        )
    return is_reconciled


def report_failures(failures: DataFrame, item_label: str) -> None:
    """Log one warning with the failure count for each ``reason``."""
    for reason, count in sorted(failures.groupBy("reason").count().collect()):
        logger.warning("%d %s set aside: %s.", count, item_label, reason)


def report_outcomes(df: DataFrame, item_label: str) -> None:
    """Log the row count for each ``outcome``."""
    for outcome, count in sorted(df.groupBy("outcome").count().collect()):
        logger.info("%d %s: %s.", count, item_label, outcome)
