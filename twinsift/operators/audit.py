"""Evaluate a completed run against clerical review verdicts and classify its errors by cause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, when

from twinsift.functions.columns import named
from twinsift.functions.similarity import DEFAULT_THRESHOLD, keys_match
from twinsift.operators.skew import look_up_ends


def audit_groups(
    grouped: DataFrame,
    id_column: str,
    verdicts: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add an ``outcome`` to each labelled pair with both records in the materialized ``with_match_groups`` result.

    * ``right``: the run agrees with the verdict.
    * ``missed_by_order``: false negative. The keys match, but other rows sort between them. More passes would help.
    * ``missed_by_rule``: false negative. The keys don't match, so no sort order would help. Check the threshold or key.
    * ``merged_by_rule``: false positive. The keys of different people match.
    * ``merged_by_chain``: false positive. The keys are only linked transitively. Anchored sets would keep them apart.

    ``distance`` is the absolute difference between the two records' sort positions.
    """
    assignments = grouped.select(
        named(id_column), "match_key", "sort_position", "survivor_id"
    )
    keys = col("low.match_key"), col("high.match_key")
    comparisons = look_up_ends(
        verdicts.filter("verdict IS NOT NULL"), assignments, id_column
    ).select(
        "low_id",
        "high_id",
        "verdict",
        expr("low.survivor_id = high.survivor_id").alias("same_group"),
        keys_match(least(*keys), greatest(*keys), threshold).alias("keys_match"),
        expr("abs(low.sort_position - high.sort_position)").alias("distance"),
    )
    verdict = col("verdict")
    is_key_match = col("keys_match")
    outcome = (
        when(col("same_group") == verdict, "right")
        .when(
            verdict, when(is_key_match, "missed_by_order").otherwise("missed_by_rule")
        )
        .otherwise(when(is_key_match, "merged_by_rule").otherwise("merged_by_chain"))
    )
    return comparisons.withColumn("outcome", outcome)
