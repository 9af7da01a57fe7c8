"""Flag records whose missing or placeholder values would cause false matches with unrelated records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from twinsift.functions.columns import all_of, named


def with_reject_reason(
    records: DataFrame, required: Sequence[str], placeholders: Mapping[str, object]
) -> DataFrame:
    """Add ``reject_reason``, which is null for a valid record.

    The reason is ``incomplete`` if a required column has no alphanumeric character, otherwise ``placeholder`` if
    a column exactly equals its value in ``placeholders``.
    """
    is_complete = all_of(
        named(name).cast("string").rlike(r"[\p{L}\p{N}]") for name in required
    )
    has_no_placeholders = all_of(
        ~named(name).eqNullSafe(value) for name, value in placeholders.items()
    )
    reason = when(~is_complete.eqNullSafe(True), "incomplete").when(
        ~has_no_placeholders, "placeholder"
    )
    return records.withColumn("reject_reason", reason)
