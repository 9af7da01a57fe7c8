"""Streaming deduplication that avoids task skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from twinsift.functions.columns import named


def deduplicate_messages(stream_df: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, regardless of how late a duplicate arrives. Only the IDs are kept in state."""
    return deduplicate_stream(stream_df, ["message_id"])


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep one row per distinct combination of ``key_columns``.

    Streaming ``dropDuplicates`` has no map-side aggregation and shuffles every duplicate to the task that holds the
    key's state. To limit skew, each Arrow batch is deduplicated locally first.
    """
    names = list(key_columns)

    def flag_first_occurrences(*key_arrays: pa.Array) -> pa.Array:
        row_indices = np.arange(len(key_arrays[0]))
        first_rows = (
            pa.table([*key_arrays, row_indices], [*names, "_place"])
            .group_by(names)
            .aggregate([("_place", "min")])
        )
        return pa.array(np.isin(row_indices, first_rows["_place_min"]))

    is_first_udf = arrow_udf(flag_first_occurrences, "boolean").asNondeterministic()
    return stream_df.filter(is_first_udf(*map(named, names))).dropDuplicates(names)
