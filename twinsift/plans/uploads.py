"""Validate, load and deduplicate the uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinsift.jobs.uploads import (
    list_matches_per_file,
    load_uploads,
    merge_and_purge,
    run_requests,
)
from twinsift.operators.requests import resolve_selections
from twinsift.plans.register import KEY_COLUMNS, TEXT_COLUMNS, UPLOAD_KEY_SELECTION
from twinsift.sources.tables import read_table
from twinsift.sources.uploads import (
    validate_uploads,
    read_uploads,
    describe_upload_columns,
)
from twinsift.storage import create_scratch_folder


def csv_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every file and count its records and columns."""
    checks = validate_uploads(_read_csv_files_table(spark, data_dir)).select(
        "file_id", "status", "column_count", "record_count"
    )
    return checks.withColumn("count_with_header", col("record_count") + 1)


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema: the numbered columns that users choose from, and their types."""
    return describe_upload_columns(read_uploads(_read_csv_files_table(spark, data_dir)))


def read_csv_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all files into one table of person records, even if their schemas differ."""
    return load_uploads(
        _read_csv_files_table(spark, data_dir),
        TEXT_COLUMNS,
        output_dir or create_scratch_folder(spark),
    )


def resolve_column_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's user-entered column indices to names, and report which entries are ignored and why."""
    return resolve_selections(
        read_table(spark, data_dir, "match_requests"),
        read_uploads(_read_csv_files_table(spark, data_dir)),
    )


def requested_dedupe_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all deduplication requests in one batch, each with its own file, columns and threshold."""
    requests = read_table(spark, data_dir, "match_requests")
    labelled = run_requests(
        requests,
        _read_csv_files_table(spark, data_dir),
        output_dir or create_scratch_folder(spark),
    )
    return labelled.select("request_id", "record_no", "match_key", "match_level")


def file_match_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each record, list the sort positions of the following records in the same file that match it."""
    runs = list_matches_per_file(
        _read_csv_files_table(spark, data_dir),
        UPLOAD_KEY_SELECTION,
        output_dir or create_scratch_folder(spark),
    )
    return runs.select(
        "file_id", "record_no", "match_key", "sort_position", "match_index"
    )


def merge_purge_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all files into one dataset and purge near-duplicates across them."""
    labelled = merge_and_purge(
        _read_csv_files_table(spark, data_dir),
        TEXT_COLUMNS,
        KEY_COLUMNS,
        output_dir or create_scratch_folder(spark),
    )
    return labelled.select("file_id", "record_no", "match_key", "match_level")


def _read_csv_files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_files")
