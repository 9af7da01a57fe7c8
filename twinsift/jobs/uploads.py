"""Jobs on a table of uploaded CSV files. Unreadable files are reported with a reason and do not fail the job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from twinsift.functions.similarity import DEFAULT_THRESHOLD
from twinsift.jobs.matching import OUTPUTS
from twinsift.jobs.reporting import reconcile_row_counts, report_failures
from twinsift.operators.labels import DUPLICATE, clean_records, label_records
from twinsift.operators.requests import (
    build_keyed_records,
    label_requests,
    create_request_per_file,
    summarize_requests,
)
from twinsift.operators.runs import match_index, with_match_runs
from twinsift.sources.tables import write_table
from twinsift.sources.uploads import (
    STATUS_OK,
    read_uploads,
    align_records_by_name,
    unreadable_files,
)
from twinsift.storage import materialize

logger = logging.getLogger(__name__)


def load_uploads(
    files: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Load the named columns of all readable files into the table ``records``, and return it."""
    return write_table(
        align_records_by_name(_open_uploads(files, output_dir), columns),
        output_dir,
        "records",
    )


def merge_and_purge(
    files: DataFrame,
    columns: Sequence[str],
    key_columns: Sequence[str],
    output_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Label duplicates across all files, and return the labelled records.

    Writes the deduplicated records to ``clean``, and the kept and purged counts per readable file to ``file_report``.
    """
    uploads = _open_uploads(files, output_dir)
    records = materialize(align_records_by_name(uploads, columns))
    labelled = materialize(
        label_records(records, key_columns, ["file_id", "record_no"], threshold)
    )
    write_table(clean_records(labelled), output_dir, "clean")

    is_duplicate = col("match_level") == DUPLICATE
    counts = labelled.groupBy("file_id").agg(
        count_if(~is_duplicate).alias("kept"), count_if(is_duplicate).alias("purged")
    )
    readable_files = uploads.filter(col("status") == STATUS_OK).select(
        "file_id", "record_count"
    )
    report = write_table(
        readable_files.join(counts, "file_id", "left").fillna(0),
        output_dir,
        "file_report",
    )
    input_count, kept_count, purged_count = (
        report.groupBy().sum("record_count", "kept", "purged").fillna(0).first()
    )
    reconcile_row_counts(input_count, kept=kept_count, purged=purged_count)
    return labelled


def run_requests(requests: DataFrame, files: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate each request's file using its column selection and threshold, and return the labelled records.

    Writes ``matching_sets``, ``duplicates`` and ``clean`` with a ``request_id`` on every row, and
    ``request_report`` with each request's status and counts.
    """
    uploads = read_uploads(files)
    labelled = materialize(label_requests(requests, uploads))
    for name, df in build_request_outputs(labelled).items():
        write_table(df, output_dir, name)

    report = write_table(
        summarize_requests(requests, uploads, labelled), output_dir, "request_report"
    )
    report_failures(
        report.filter(col("status") != STATUS_OK).select(col("status").alias("reason")),
        "request(s)",
    )
    if unreconciled_count := report.filter(~col("reconciles")).count():
        logger.warning(
            "The counts of %d request(s) don't reconcile.", unreconciled_count
        )
    return labelled


def build_request_outputs(labelled: DataFrame) -> dict[str, DataFrame]:
    """Build the three outputs for all requests. Tables are unordered, so each record keeps its sort ``position``."""
    positioned = labelled.withColumnRenamed("sort_position", "position")
    return {name: select(positioned) for name, (select, _) in OUTPUTS.items()}


def list_matches_per_file(
    files: DataFrame,
    selection: str,
    output_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run look-ahead matching within each file, and add each record's match positions as a ``match_index`` string."""
    uploads = _open_uploads(files, output_dir)
    keyed = build_keyed_records(
        create_request_per_file(uploads, selection), uploads
    ).select("file_id", "record_no", "match_key")
    return with_match_runs(
        keyed, "record_no", threshold, within=["file_id"]
    ).withColumn("match_index", match_index())


def _open_uploads(files: DataFrame, output_dir: str) -> DataFrame:
    uploads = read_uploads(files)
    report_failures(
        write_table(unreadable_files(uploads), output_dir, "unreadable_files"),
        "file(s)",
    )
    return uploads
