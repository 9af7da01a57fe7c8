"""Low-cost approximate statistics on the register, for planning a full run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators import estimates
from twinsift.plans.register import KEY_COLUMNS, read_keyed_people


def approx_duplicate_share(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate from a sample the fraction of records that a full run would remove."""
    return estimates.estimate_duplicate_share(
        read_keyed_people(spark, data_dir), "rec_id", seed=seed
    )


def approx_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys and exact duplicates per source."""
    return estimates.estimate_key_counts(
        read_keyed_people(spark, data_dir, also=["source_id"]), ["source_id"]
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholders: values with a frequency of at least 0.2% in a key column or the match key."""
    keyed = read_keyed_people(spark, data_dir, also=KEY_COLUMNS)
    frequent_values = estimates.find_frequent_values(
        keyed, [*KEY_COLUMNS, "match_key"], min_share=0.002
    )
    return frequent_values.withColumnsRenamed(
        {"value": "frequent_value", "rows": "estimated_rows"}
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of both similarity scores between neighbouring keys, to help choose a threshold."""
    return estimates.estimate_score_quantiles(
        read_keyed_people(spark, data_dir), (10, 25, 50, 75, 90, 95, 99)
    )
