"""Aggregate individual votes into verdicts on record pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from twinsift.functions.columns import named, unordered_pair
from twinsift.operators.skew import look_up_ends
from twinsift.storage import materialize

_HOLDOUT_MODULUS = 5


def aggregate_votes(
    votes: DataFrame, left_id_column: str, right_id_column: str, vote_column: str
) -> DataFrame:
    """Materialize one row per unordered pair of distinct ids that has votes: ``low_id``, ``high_id``, ``verdict``.

    The verdict is the strict majority of the non-null votes, or null if there is no majority. A deterministic fifth
    of the pairs is ``held_out`` from all training to allow an unbiased evaluation.
    """
    margin = count_if(named(vote_column)) - count_if(~named(vote_column))
    pairs = (
        votes.filter(named(left_id_column) != named(right_id_column))
        .groupBy(*unordered_pair(named(left_id_column), named(right_id_column)))
        .agg(when(margin != 0, margin > 0).alias("verdict"))
    )
    return materialize(
        pairs.withColumn("held_out", col("low_id") % _HOLDOUT_MODULUS == 0)
    )


def build_judged_pairs(
    pairs: DataFrame, records: DataFrame, id_column: str
) -> DataFrame:
    """Materialize the pairs that have a verdict and whose records both exist, joined in as ``low`` and ``high``."""
    pairs_with_verdict = pairs.filter(col("verdict").isNotNull())
    return materialize(look_up_ends(pairs_with_verdict, records, id_column))
