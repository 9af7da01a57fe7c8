"""Build match key tables, with one row per distinct key or several keys per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, posexplode

from twinsift.functions.columns import named
from twinsift.functions.keys import match_keys
from twinsift.storage import materialize


def distinct_keys(keyed_records: DataFrame, id_column: str) -> DataFrame:
    """Materialize one row per ``match_key`` with its ``lowest_id`` and row count (``key_rows``).

    Hot keys are aggregated before the shuffle, so they cause no skew downstream.
    """
    counts = keyed_records.groupBy("match_key").agg(
        F.min(named(id_column)).alias("lowest_id"), count("*").alias("key_rows")
    )
    return materialize(counts)


def stack_keys(
    records: DataFrame, key_column_sets: Sequence[Sequence[str]], id_column: str
) -> DataFrame:
    """Explode each record into one row per key column set, so that several passes share one scan and one shuffle.

    ``pass_no`` is the index of the column set that produced the row's ``match_key``.
    """
    keys = array(*match_keys(records, key_column_sets))
    return records.select(
        named(id_column), posexplode(keys).alias("pass_no", "match_key")
    )
