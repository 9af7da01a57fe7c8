"""Detect duplicate form submissions in the live feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from twinsift.functions.columns import struct_of
from twinsift.functions.keys import with_match_key
from twinsift.operators.bursts import SERIES_KEY_COLUMNS, find_bursts
from twinsift.operators.skew import salted_join
from twinsift.storage import materialize
from twinsift.streaming.base import MicroBatchJob
from twinsift.streaming.repeats import deduplicate_messages
from twinsift.streaming.tables import (
    UpsertTable,
    compute_bucket,
    collect_cluster_ids,
    build_cluster_filter,
)


class DoubleEntryDetector(MicroBatchJob):
    """Incrementally maintain the bursts table; see ``find_bursts``.

    A late message can extend an existing burst or merge two. Session windows would drop it, and per-key state would
    put a hot key's entire history in one task. Message timestamps are therefore stored in buckets by source and key.
    Each micro-batch reads only the affected buckets and recomputes bursts for the sources and keys it contains.
    Burst rows are never deleted, so upserts are sufficient.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key_columns: Sequence[str],
        gap: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, folder)
        self.key_columns = key_columns
        self.gap = gap
        self.entries = UpsertTable(
            spark, f"{folder}/entries", ["message_id"], cluster_by="bucket"
        )
        self.bursts = UpsertTable(spark, f"{folder}/bursts", SERIES_KEY_COLUMNS)

    def _arrivals(self, stream_df: DataFrame) -> DataFrame:
        keyed_df = with_match_key(stream_df, self.key_columns)
        entries_df = keyed_df.select(
            "message_id", *SERIES_KEY_COLUMNS, "rec_id", "entered_at"
        )
        return deduplicate_messages(
            entries_df.withColumn("bucket", compute_bucket(SERIES_KEY_COLUMNS))
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.entries.write(batch_df, batch_id)
        history_df = batch_df
        if self.entries.changes.batches(before=batch_id):
            bucket_filter = build_cluster_filter(
                "bucket", collect_cluster_ids(batch_df, "bucket")
            )
            existing_df = (
                self.entries.read(before=batch_id)
                .filter(bucket_filter)
                .withColumn("series", struct_of(SERIES_KEY_COLUMNS))
            )
            batch_keys_df = batch_df.select(
                struct_of(SERIES_KEY_COLUMNS).alias("series")
            ).distinct()
            matched_df = salted_join(
                existing_df, batch_keys_df, "series", spread_by="message_id"
            ).select(batch_df.columns)
            history_df = materialize(matched_df.unionByName(batch_df))
        self.bursts.write(find_bursts(history_df, self.gap), batch_id)

    def result(self) -> DataFrame:
        return self.bursts.read()
