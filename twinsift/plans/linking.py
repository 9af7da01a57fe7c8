"""Link enrolments to the register, suppress opt-outs, and upsert the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.functions.keys import with_match_key
from twinsift.jobs.identities import assign_person_ids
from twinsift.jobs.suppression import suppress_opt_outs
from twinsift.operators.history import record_history
from twinsift.operators.linking import link_to_neighbours
from twinsift.operators.merge import label_changes, merge_feed
from twinsift.operators.sets import with_match_groups
from twinsift.operators.similar import find_best_matches
from twinsift.plans.register import KEY_COLUMNS, TEXT_COLUMNS, read_keyed_people, people
from twinsift.sources.tables import read_table, write_table
from twinsift.storage import materialize, create_scratch_folder, scratch_scope

MERGED_REGISTER_SQL = """
    SELECT * EXCLUDE (message_id),
           CASE WHEN rec_id NOT IN (SELECT rec_id FROM people) THEN 'inserted'
                WHEN message_id IS NULL THEN 'kept' ELSE 'updated' END AS merge_action
    FROM (SELECT * FROM people UNION ALL BY NAME SELECT * EXCLUDE (sent_at) FROM people_feed)
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY entered_at DESC NULLS LAST, message_id DESC NULLS LAST) = 1
"""

RECORD_HISTORY_SQL = f"""
    WITH versions AS (
        SELECT *, to_json([{", ".join(TEXT_COLUMNS)}]) AS content
        FROM (SELECT * FROM people UNION ALL BY NAME SELECT * FROM people_feed)
        QUALIFY row_number() OVER (PARTITION BY rec_id, entered_at ORDER BY message_id DESC NULLS LAST) = 1
    ),
    changes AS (
        SELECT * FROM versions
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY rec_id ORDER BY entered_at NULLS FIRST)
    )
    SELECT rec_id, row_number() OVER in_order - 1 AS version_no, message_id, {", ".join(TEXT_COLUMNS)},
           entered_at AS valid_from, lead(entered_at) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY rec_id ORDER BY entered_at NULLS FIRST)
"""


def link_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each enrolment to the better match of its two neighbours in the sorted register."""
    links = link_to_neighbours(
        _read_keyed_enrolments(spark, data_dir),
        "enrolment_id",
        read_keyed_people(spark, data_dir),
        "rec_id",
    )
    return links.withColumnRenamed("matched_id", "rec_id")


def approx_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each enrolment's best match with an approximate search of the whole register."""
    links = find_best_matches(
        _read_keyed_enrolments(spark, data_dir),
        "enrolment_id",
        read_keyed_people(spark, data_dir),
        "rec_id",
    )
    return links.withColumnRenamed("matched_id", "rec_id")


def merge_feed_into_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected records into the register, then write and return the result."""
    merged = merge_feed(
        people(spark, data_dir), read_table(spark, data_dir, "people_feed")
    )
    return write_table(
        merged, output_dir or create_scratch_folder(spark), "merged_people"
    )


def label_changes_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labels changed by merging the feed, as a delta for consumers of the deduplicated table."""
    return label_changes(
        people(spark, data_dir), read_table(spark, data_dir, "people_feed"), KEY_COLUMNS
    )


def stable_person_ids_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Use survivor record IDs as person IDs, merge the feed, and carry those IDs over to the merged register."""
    previous_ids = with_match_groups(
        read_keyed_people(spark, data_dir), "rec_id"
    ).selectExpr("rec_id", "survivor_id AS person_id")
    register = people(spark, data_dir).select("rec_id", "entered_at", *KEY_COLUMNS)
    merged = merge_feed(
        register,
        read_table(spark, data_dir, "people_feed").select(
            "message_id", *register.columns
        ),
    )
    folder = output_dir or create_scratch_folder(spark)
    person_ids = assign_person_ids(
        materialize(merged), KEY_COLUMNS, "rec_id", materialize(previous_ids), folder
    )
    return person_ids.withColumnRenamed("survivor_id", "survivor_rec_id")


def record_history_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of every record, for point-in-time queries with ``history.as_of``."""
    folder = output_dir or create_scratch_folder(spark)
    feed = read_table(spark, data_dir, "people_feed")
    with scratch_scope(spark):
        return write_table(
            record_history(people(spark, data_dir), feed, TEXT_COLUMNS),
            folder,
            "record_history",
        )


def suppress_opt_outs_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the contact list excluding people who match an opted-out enrolment, and report who was suppressed."""
    opt_outs = read_table(spark, data_dir, "enrolments").filter("NOT consent")
    folder = output_dir or create_scratch_folder(spark)
    groups = suppress_opt_outs(
        people(spark, data_dir), "rec_id", opt_outs, "enrolment_id", KEY_COLUMNS, folder
    )
    return groups.withColumnsRenamed(
        {"survivor_id": "survivor_rec_id", "first_opt_out_id": "first_enrolment_id"}
    )


def _read_keyed_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_match_key(read_table(spark, data_dir, "enrolments"), KEY_COLUMNS)
