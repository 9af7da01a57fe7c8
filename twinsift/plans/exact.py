"""Profiling and exact deduplication queries for the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.jobs.preparation import split_exact_duplicates
from twinsift.operators import exact
from twinsift.operators.ordering import with_position_nulls_last
from twinsift.plans.register import IDENTITY_COLUMNS, TEXT_COLUMNS, people
from twinsift.storage import create_scratch_folder

_SURNAME_AND_DOB_COLUMNS = ("surname", "date_of_birth")

_CONTENT_COLUMNS = (*TEXT_COLUMNS, "source_id", "entered_at")
_CONTENT_COLUMNS_SQL = ", ".join(_CONTENT_COLUMNS)
_IDENTITY_ORDER_SQL = ", ".join(
    f"{name} NULLS LAST" for name in (*IDENTITY_COLUMNS, "rec_id")
)

HEAD_RECORDS_SQL = "SELECT * FROM people ORDER BY rec_id LIMIT 5"
SORT_RECORDS_SQL = f"""
    SELECT rec_id, given_name, surname, date_of_birth, sex,
           row_number() OVER (ORDER BY {_IDENTITY_ORDER_SQL}) - 1 AS sort_position
    FROM people
"""
COLUMN_DUPLICATE_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS distinct_values,
           coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_count,
           coalesce(sum(copies) FILTER ({name} IS NULL), 0)::BIGINT AS null_count
    FROM (SELECT {name}, count(*) AS copies FROM people GROUP BY {name})
    """ for name in _CONTENT_COLUMNS)
EXACT_DUPLICATE_COUNTS_SQL = f"""
    SELECT count(*) AS row_count, {len(_CONTENT_COLUMNS) + 1} AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_CONTENT_COLUMNS_SQL} FROM people)) AS whole_row_duplicates,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT surname, date_of_birth FROM people)) AS subset_duplicates
    FROM people
"""
REPEATED_ROWS_KEEP_FIRST_SQL = f"""
    SELECT *, min(rec_id) OVER (PARTITION BY {_CONTENT_COLUMNS_SQL}) AS kept_rec_id FROM people QUALIFY rec_id > kept_rec_id
"""
REPEATED_ROWS_KEEP_LAST_SQL = f"""
    SELECT *, max(rec_id) OVER (PARTITION BY {_CONTENT_COLUMNS_SQL}) AS kept_rec_id FROM people QUALIFY rec_id < kept_rec_id
"""
REPEATED_ROWS_ALL_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY {_CONTENT_COLUMNS_SQL}) AS group_size FROM people QUALIFY group_size > 1
"""
DROP_REPEATED_ROWS_SQL = f"SELECT * FROM people QUALIFY rec_id = min(rec_id) OVER (PARTITION BY {_CONTENT_COLUMNS_SQL})"
DROP_REPEATED_SUBSET_SQL = """
    SELECT * FROM people QUALIFY rec_id = min(rec_id) OVER (PARTITION BY surname, date_of_birth)
"""
EXACT_SPLIT_SQL = f"""
    SELECT rec_id, CASE WHEN is_copy THEN 'Exact Match' END AS match_level,
           CASE WHEN NOT is_copy THEN row_number() OVER (PARTITION BY is_copy ORDER BY {_IDENTITY_ORDER_SQL}) - 1 END
               AS remainder_position
    FROM (SELECT *, rec_id > min(rec_id) OVER (PARTITION BY {_CONTENT_COLUMNS_SQL}) AS is_copy FROM people)
"""


def head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five records."""
    return exact.head_records(people(spark, data_dir), "rec_id")


def sort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the register by names, date of birth and sex, with nulls last."""
    identities = people(spark, data_dir).select("rec_id", *IDENTITY_COLUMNS)
    return with_position_nulls_last(identities, IDENTITY_COLUMNS, "rec_id")


def column_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate values per column, to show which columns best distinguish records."""
    return exact.count_duplicates_per_column(people(spark, data_dir), _CONTENT_COLUMNS)


def exact_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the register's rows, columns, whole-row duplicates, and duplicates on surname and date of birth."""
    subsets = {
        "whole_row_duplicates": None,
        "subset_duplicates": _SURNAME_AND_DOB_COLUMNS,
    }
    return exact.count_duplicates(people(spark, data_dir), "rec_id", subsets)


def repeated_rows_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exact duplicates to delete when each row's first occurrence is kept."""
    return exact.find_duplicate_rows(people(spark, data_dir), "rec_id", keep="first")


def repeated_rows_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exact duplicates to delete when each row's last occurrence is kept."""
    return exact.find_duplicate_rows(people(spark, data_dir), "rec_id", keep="last")


def repeated_rows_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rows that belong to a group of exact duplicates."""
    return exact.find_duplicate_rows(people(spark, data_dir), "rec_id", keep=None)


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping each row's first occurrence."""
    return exact.drop_exact_duplicates(people(spark, data_dir), "rec_id")


def drop_repeated_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on surname and date of birth, keeping the first record."""
    return exact.drop_exact_duplicates(
        people(spark, data_dir), "rec_id", _SURNAME_AND_DOB_COLUMNS
    )


def exact_split_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exact duplicates and the renumbered remainder, and return each record's label or new position."""
    duplicates, remainder = split_exact_duplicates(
        people(spark, data_dir),
        "rec_id",
        IDENTITY_COLUMNS,
        output_dir or create_scratch_folder(spark),
    )
    positions = remainder.select("rec_id", "remainder_position")
    return duplicates.select("rec_id", "match_level").unionByName(
        positions, allowMissingColumns=True
    )
