"""Build SCD Type 2 record history from a register and its change feed, and query point-in-time snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from twinsift.functions.columns import named, struct_of
from twinsift.operators.merge import Versioning
from twinsift.operators.ordering import SortRanges, with_neighbours
from twinsift.sizing import broadcast_if_small, get_rows_per_task
from twinsift.storage import materialize

# A record id is a hot key if its version count exceeds this fraction of the rows per task.
_HOT_KEY_SHARE = 0.1


def record_history(
    register: DataFrame,
    messages: DataFrame,
    tracked_columns: Sequence[str],
    versioning: Versioning = Versioning(),
) -> DataFrame:
    """Return one row for each version of a record that changes any of the ``tracked_columns``.

    Versions with the same timestamp are deduplicated according to ``versioning``, so redelivered and out-of-order
    messages do not affect the result. Each version has a zero-based ``version_no`` and a message id, which is null for
    the register's own row. It is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), where null means
    unbounded. Hot keys are spread across multiple tasks.
    """
    record_column = versioning.record
    message_column = versioning.message
    version_columns = (
        named(record_column).alias("record"),
        named(versioning.time).alias("valid_from"),
        struct_of(tracked_columns).alias("content"),
    )
    versions = messages.select(
        *version_columns, named(message_column).alias("message")
    ).union(register.select(*version_columns, lit(None)))
    version_counts = versions.groupBy(col("record").alias("busy_record")).count()
    hot_keys = materialize(
        version_counts.filter(
            col("count") > _HOT_KEY_SHARE * get_rows_per_task(register.sparkSession)
        )
    )
    if hot_keys.isEmpty():
        history = _number_changes_by_record(versions)
    else:
        join_args = broadcast_if_small(hot_keys), expr("record <=> busy_record")
        history = _number_changes_by_record(
            versions.join(*join_args, "left_anti")
        ).unionByName(_number_changes_by_range(versions.join(*join_args, "left_semi")))
    return history.select(
        col("record").alias(record_column),
        "version_no",
        col("message").alias(message_column),
        "content.*",
        "valid_from",
        "valid_to",
    )


def as_of(history: DataFrame, timestamp: datetime | str) -> DataFrame:
    """Return the version of each record that was valid at ``timestamp``. Records created later are excluded."""
    timestamp = lit(timestamp).cast(history.schema["valid_from"].dataType)
    start = col("valid_from")
    end = col("valid_to")
    return history.filter(
        (start.isNull() | (start <= timestamp)) & (end.isNull() | (timestamp < end))
    )


def _number_changes_by_record(versions: DataFrame) -> DataFrame:
    """Number the changes of records whose versions fit in one task. All steps share one shuffle and one sort."""
    window = Window.partitionBy("record").orderBy("valid_from", desc("message"))
    changes = versions
    for column in (struct("valid_from"), col("content")):
        is_new = ~lag(column).over(window).eqNullSafe(column)
        changes = changes.withColumn("is_new", is_new).filter("is_new").drop("is_new")
    version_no = row_number().over(window).cast("bigint") - 1
    return changes.withColumns(
        {"version_no": version_no, "valid_to": lead("valid_from").over(window)}
    )


def _number_changes_by_range(versions: DataFrame) -> DataFrame:
    """Number the changes using range partitioning, so that one record's versions can span multiple tasks."""
    latest_message = max_by(struct("message", "content"), struct("message")).alias(
        "winner"
    )
    deduplicated = materialize(
        versions.groupBy("record", "valid_from")
        .agg(latest_message)
        .select("record", "valid_from", "winner.*")
    )

    partition_options = {
        "within": ["record"],
        "ranges": SortRanges.balanced(deduplicated, ["record", "valid_from"]),
    }
    neighbours = with_neighbours(
        deduplicated, ["valid_from"], carry=["content"], **partition_options
    )
    changes = materialize(
        neighbours.filter("NOT previous_row.content <=> content").select(
            deduplicated.columns
        )
    )
    numbered = with_neighbours(changes, ["valid_from"], **partition_options)
    return numbered.selectExpr(
        *changes.columns,
        "sort_position AS version_no",
        "next_row.valid_from AS valid_to",
    )
