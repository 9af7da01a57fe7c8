"""Detect bursts of duplicate entries, where one source creates several records for the same person within minutes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    pmod,
    unix_micros,
)

from twinsift.functions.columns import struct_of
from twinsift.operators.skew import salted_join

SERIES_KEY_COLUMNS = ("source_id", "match_key")


def find_bursts(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize messages by ``source_id`` and ``match_key``; return bursts with multiple distinct ``rec_id`` values.

    A burst continues while each ``entered_at`` is at most ``gap`` after the previous one. Time is split into buckets
    of that length, so a key's messages in one bucket always share a burst. Messages are pre-aggregated by bucket, so
    the window processes at most one row per time bucket, however many messages a key has.
    """
    gap_micros = gap // timedelta(microseconds=1)
    entered_micros = unix_micros("entered_at")
    bucketed = messages.filter(col("entered_at").isNotNull()).select(
        struct_of(SERIES_KEY_COLUMNS).alias("series"),
        (entered_micros - pmod(entered_micros, gap_micros)).alias("slot"),
        "entered_at",
        "rec_id",
    )
    time_bounds = [
        F.min("entered_at").alias("first_at"),
        F.max("entered_at").alias("last_at"),
    ]
    buckets = bucketed.groupBy("series", "slot").agg(*time_bounds)

    series_window = Window.partitionBy("series").orderBy("slot")
    idle_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(series_window)
    )
    burst_numbers = buckets.withColumn("pause", idle_micros).select(
        "series",
        "slot",
        count_if(col("pause") > gap_micros).over(series_window).alias("burst_no"),
    )
    return (
        salted_join(
            bucketed,
            burst_numbers,
            ["series", "slot"],
            spread_by=["rec_id", "entered_at"],
        )
        .groupBy("series", "burst_no")
        .agg(
            *time_bounds,
            count("*").alias("messages"),
            count_distinct("rec_id").alias("records"),
        )
        .filter(col("records") > 1)
        .select("series.*", "first_at", "last_at", "messages", "records")
    )
