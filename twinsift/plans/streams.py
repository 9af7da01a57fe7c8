"""Run each streaming job over all available data. Rerunning with the same ``output_dir`` resumes the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinsift.plans.register import (
    KEY_COLUMNS,
    MATCH_KEY_SQL,
    UPLOAD_KEY_SELECTION,
    people,
)
from twinsift.sources.tables import stream_table
from twinsift.storage import create_scratch_folder
from twinsift.streaming.double_entries import DoubleEntryDetector
from twinsift.streaming.feed import (
    MessageDeduplicator,
    FirstPerKeyAggregator,
    HourlyDuplicateCounter,
)
from twinsift.streaming.register import LabelUpkeep, RegisterScreener
from twinsift.streaming.uploads import UploadDeduplicator

DISTINCT_MESSAGES_SQL = "SELECT DISTINCT * FROM people_feed"
FIRST_PER_KEY_SQL = f"""
    SELECT {MATCH_KEY_SQL} AS match_key, message_id AS first_message_id, rec_id AS first_rec_id,
           count(*) OVER (PARTITION BY match_key) - 1 AS repeat_count
    FROM ({DISTINCT_MESSAGES_SQL})
    QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY entered_at NULLS LAST, message_id) = 1
"""
HOURLY_REPEATS_SQL = f"""
    SELECT to_timestamp(floor(epoch_us(sent_at) / 3600e6) * 3600) AS hour_start, count(*) AS deliveries,
           count(DISTINCT message_id) AS messages, count(DISTINCT {MATCH_KEY_SQL}) AS distinct_keys,
           deliveries - messages AS redeliveries, messages - distinct_keys AS repeated_keys
    FROM people_feed GROUP BY hour_start
"""
DOUBLE_ENTRIES_SQL = f"""
    WITH paused AS (
        SELECT source_id, {MATCH_KEY_SQL} AS match_key, rec_id, entered_at,
               epoch_us(entered_at) - lag(epoch_us(entered_at))
                   OVER (PARTITION BY source_id, match_key ORDER BY entered_at) AS pause
        FROM ({DISTINCT_MESSAGES_SQL}) WHERE entered_at IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 600000000)
                      OVER (PARTITION BY source_id, match_key ORDER BY entered_at) AS burst_no
        FROM paused
    )
    SELECT source_id, match_key, min(entered_at) AS first_at, max(entered_at) AS last_at,
           count(*) AS messages, count(DISTINCT rec_id) AS records
    FROM numbered GROUP BY source_id, match_key, burst_no HAVING records > 1
"""


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered feed messages so that each message is written once."""
    return MessageDeduplicator(
        spark, output_dir or create_scratch_folder(spark)
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_first_per_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each key's first message and a running count of the key's exact duplicates."""
    return FirstPerKeyAggregator(
        spark, output_dir or create_scratch_folder(spark), KEY_COLUMNS
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_hourly_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the feed's redeliveries and exact duplicate keys per hour."""
    return HourlyDuplicateCounter(
        spark, output_dir or create_scratch_folder(spark), KEY_COLUMNS
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_double_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts in which one source creates several records for the same person within minutes."""
    return DoubleEntryDetector(
        spark, output_dir or create_scratch_folder(spark), KEY_COLUMNS
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_screen_against_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag whether each incoming message matches a person in the deduplicated register."""
    job = RegisterScreener(
        spark,
        output_dir or create_scratch_folder(spark),
        people(spark, data_dir),
        KEY_COLUMNS,
        "rec_id",
    )
    screened = job.catch_up(_read_feed_stream(spark, data_dir))
    return screened.select(
        "message_id",
        "is_known",
        col("matched_id").alias("clean_rec_id"),
        "sequence_score",
    )


def stream_label_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the labelled register as new and corrected records arrive."""
    job = LabelUpkeep(
        spark,
        output_dir or create_scratch_folder(spark),
        people(spark, data_dir),
        KEY_COLUMNS,
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_dedupe_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate each uploaded file as it arrives, and report its status and label counts."""
    job = UploadDeduplicator(
        spark, output_dir or create_scratch_folder(spark), UPLOAD_KEY_SELECTION
    )
    report = job.catch_up(stream_table(spark, data_dir, "csv_files"))
    return report.select(
        "file_id", "status", "total_rows", "firsts", "duplicates", "uniques"
    )


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "people_feed")
