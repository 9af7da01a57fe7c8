"""Streaming jobs that remove or count exact duplicates in the live feed.

Each message has a ``message_id``, a record's ``rec_id`` and content, ``source_id``, ``entered_at`` and
``sent_at``. A redelivered message is an exact copy of the original row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from twinsift.functions.keys import with_match_key
from twinsift.streaming.base import StreamJob
from twinsift.streaming.repeats import deduplicate_messages, deduplicate_stream
from twinsift.streaming.tables import UpsertTable


class MessageDeduplicator(StreamJob):
    """Append deduplicated messages to the ``messages`` table."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            deduplicate_messages(stream_df)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/messages")
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/messages")


class FirstPerKeyAggregator(StreamJob):
    """Track the earliest message by ``entered_at`` and the number of additional messages for each match key."""

    def __init__(
        self, spark: SparkSession, folder: str, key_columns: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        self.key_columns = key_columns
        self.keys = UpsertTable(spark, f"{folder}/keys", ["match_key"])

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        messages_df = with_match_key(stream_df, self.key_columns).select(
            "message_id", "rec_id", "entered_at", "match_key"
        )
        earliest = F.min(
            struct(col("entered_at").isNull(), "entered_at", "message_id", "rec_id")
        )
        first_per_key_df = (
            deduplicate_messages(messages_df)
            .groupBy("match_key")
            .agg(
                earliest["message_id"].alias("first_message_id"),
                earliest["rec_id"].alias("first_rec_id"),
                (count("*") - 1).alias("repeat_count"),
            )
        )
        return first_per_key_df.writeStream.outputMode("update").foreachBatch(
            self.keys.write
        )

    def result(self) -> DataFrame:
        return self.keys.read()


class HourlyDuplicateCounter(StreamJob):
    """Count deliveries, distinct messages and distinct keys per UTC hour of ``sent_at``.

    Distinct counts are computed by deduplicating on message and on key, so their state is distributed across all
    tasks even when the feed is skewed towards one hour.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key_columns: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        self.key_columns = key_columns
        self.hours = UpsertTable(spark, f"{folder}/hours", ["hour_start"])

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sent_seconds = unix_seconds("sent_at")
        hour_start = timestamp_seconds(sent_seconds - pmod(sent_seconds, 3600)).alias(
            "hour_start"
        )
        deliveries_df = with_match_key(stream_df, self.key_columns).select(
            hour_start, "message_id", "match_key"
        )
        metric_dfs = {
            "deliveries": deliveries_df,
            "messages": deduplicate_messages(deliveries_df.drop("match_key")),
            "distinct_keys": deduplicate_stream(
                deliveries_df.drop("message_id"), ["hour_start", "match_key"]
            ),
        }
        tagged_dfs = [
            df.select("hour_start", lit(metric).alias("counts_in"))
            for metric, df in metric_dfs.items()
        ]
        counts = [
            count_if(col("counts_in") == metric).alias(metric) for metric in metric_dfs
        ]
        hourly_df = (
            reduce(DataFrame.unionByName, tagged_dfs).groupBy("hour_start").agg(*counts)
        )
        duplicate_counts = {
            "redeliveries": expr("deliveries - messages"),
            "repeated_keys": expr("messages - distinct_keys"),
        }
        return (
            hourly_df.withColumns(duplicate_counts)
            .writeStream.outputMode("update")
            .foreachBatch(self.hours.write)
        )

    def result(self) -> DataFrame:
        return self.hours.read()
