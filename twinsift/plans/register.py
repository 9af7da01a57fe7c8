"""Input tables and shared configuration for the built-in queries.

people           one row per entered record: rec_id, the text columns, source_id, entered_at
people_feed      one row per delivery of a message that inserts or updates a record
enrolments       a second dataset of people, with typed columns
csv_files        one row per uploaded file, with its full CSV text
match_requests   one row per request to deduplicate an uploaded file
reviewed_pairs   one row per reviewer vote on whether two records refer to the same person
source_systems   one row per system that supplies records
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twinsift.functions.keys import with_match_key
from twinsift.learning.verdicts import aggregate_votes
from twinsift.sources.tables import read_table

KEY_COLUMNS = ("given_name", "surname", "date_of_birth")
IDENTITY_COLUMNS = (*KEY_COLUMNS, "sex")
CONTACT_COLUMNS = ("address", "postcode", "phone", "email")
TEXT_COLUMNS = (*IDENTITY_COLUMNS, *CONTACT_COLUMNS, "notes")

# Each key column sorts first in one pass, so a typo at the start of one column is caught by the other two passes.
KEY_ORDERS = {
    "by_given_name": KEY_COLUMNS,
    "by_surname": ("surname", "given_name", "date_of_birth"),
    "by_birth_date": ("date_of_birth", "surname", "given_name"),
}

# The operators name a pair's two ID columns low_id and high_id.
RECORD_ID_RENAMES = {"low_id": "low_rec_id", "high_id": "high_rec_id"}

# Uploaded files start with the two name columns and the date of birth.
UPLOAD_KEY_SELECTION = "0,1,2"

MATCH_KEY_SQL = "concat_ws(' ', coalesce(given_name, 'nan'), coalesce(surname, 'nan'), coalesce(date_of_birth, 'nan'))"


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the register from the ``people`` table."""
    return read_table(spark, data_dir, "people")


def read_keyed_people(
    spark: SparkSession, data_dir: str, also: Sequence[str] = ()
) -> DataFrame:
    """Read the register's ``rec_id`` and standard ``match_key``, plus any extra columns listed in ``also``."""
    return with_match_key(people(spark, data_dir), KEY_COLUMNS).select(
        "rec_id", "match_key", *also
    )


def read_clerk_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clerical review votes, aggregated to one row per pair."""
    return aggregate_votes(
        read_table(spark, data_dir, "reviewed_pairs"),
        "left_rec_id",
        "right_rec_id",
        "same_person",
    )
