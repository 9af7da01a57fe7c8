"""Upsert a feed of new and corrected records into a register."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, when

from twinsift.functions.columns import named, struct_of
from twinsift.functions.similarity import DEFAULT_THRESHOLD
from twinsift.operators.labels import label_records
from twinsift.storage import materialize


@dataclass(frozen=True)
class Versioning:
    """Names of the columns that identify a record and order its versions.

    Versions are ordered by ``time``, with null as the oldest. Ties go to the higher ``message``, and to any message
    over a register row that has none. The result is therefore independent of delivery order and redelivery.
    """

    record: str = "rec_id"
    time: str = "entered_at"
    message: str = "message_id"

    def recency(self) -> Column:
        """Return a sort key that is greatest for the latest version."""
        return struct_of([self.time, self.message])


def get_latest_messages(
    messages: DataFrame, versioning: Versioning = Versioning()
) -> DataFrame:
    """Return the latest message for each record. Map-side aggregation keeps a hot key from causing skew."""
    latest = max_by(struct_of(messages.columns), versioning.recency())
    return (
        messages.groupBy(named(versioning.record))
        .agg(latest.alias("_newest"))
        .select("_newest.*")
    )


def merge_feed(
    register: DataFrame, messages: DataFrame, versioning: Versioning = Versioning()
) -> DataFrame:
    """Return the latest full row of every record, with ``merge_action``: inserted, updated or kept."""

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            named(versioning.record), struct_of(register.columns).alias(alias)
        )

    target, source = col("held"), col("sent")
    latest = get_latest_messages(messages, versioning)
    joined = pack_rows(register, "held").join(
        pack_rows(latest, "sent"), versioning.record, "full"
    )
    use_source = source.isNotNull() & (
        target[versioning.time].isNull()
        | (source[versioning.time] >= target[versioning.time])
    )
    action = (
        when(target.isNull(), "inserted").when(use_source, "updated").otherwise("kept")
    )
    merged = joined.select(
        when(use_source, source).otherwise(target).alias("winner"),
        action.alias("merge_action"),
    )
    return merged.select("winner.*", "merge_action")


def label_changes(
    register: DataFrame,
    messages: DataFrame,
    key_columns: Sequence[str],
    threshold: int = DEFAULT_THRESHOLD,
    versioning: Versioning = Versioning(),
) -> DataFrame:
    """Return the records that merging the feed adds or relabels, with ``old_level``, ``new_level`` and ``in_feed``.

    A record that isn't in the feed can still be relabelled when its neighbours change.
    """
    id_column = versioning.record
    before = register.select(
        *map(named, dict.fromkeys([id_column, versioning.time, *key_columns]))
    )
    updates = messages.select(*map(named, [versioning.message, *before.columns]))
    after = materialize(merge_feed(before, updates, versioning))

    def get_match_levels(records: DataFrame, alias: str) -> DataFrame:
        labelled = label_records(records, key_columns, id_column, threshold)
        return labelled.select(named(id_column), col("match_level").alias(alias))

    compared = get_match_levels(before, "old_level").join(
        get_match_levels(after, "new_level"), id_column, "right"
    )
    feed_ids = messages.select(named(id_column), lit(True).alias("in_feed")).distinct()
    changed = compared.filter(~col("old_level").eqNullSafe(col("new_level")))
    return changed.join(feed_ids, id_column, "left").fillna({"in_feed": False})
