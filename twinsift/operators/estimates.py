"""Low-cost profiling for planning a full run: duplicate rates, placeholder values and score distributions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from twinsift.functions.columns import named
from twinsift.functions.similarity import DEFAULT_THRESHOLD, keys_match
from twinsift.operators.ordering import SortRanges, get_boundary_rows, with_neighbours
from twinsift.operators.pairs import with_similarity_scores
from twinsift.sizing import get_shuffle_partitions
from twinsift.storage import materialize

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_duplicate_share(
    keyed_records: DataFrame,
    id_column: str,
    threshold: int = DEFAULT_THRESHOLD,
    max_pairs: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the fraction of rows that a full run would label as duplicates, without sorting the table.

    Labelling a sample would miss most duplicates. Instead, each sampled row is compared with its predecessor in the
    full table, found with one map-side aggregation. With the default sample size the standard error is at most 0.004.
    """
    total_rows = keyed_records.count()
    sort_columns = ("match_key", id_column)
    boundaries = SortRanges.at_sample(
        keyed_records, sort_columns, 0.8 * max_pairs / max(total_rows, 1), seed
    ).cuts
    sample_ranges = SortRanges(
        sort_columns, boundaries[:: max(math.ceil(len(boundaries) / max_pairs), 1)]
    )
    is_duplicate = keys_match(
        col("earlier.match_key"), col("later.match_key"), threshold
    )
    pairs = get_boundary_rows(keyed_records, sample_ranges).select(
        is_duplicate.alias("is_duplicate")
    )
    return pairs.agg(
        lit(total_rows).cast("long").alias("total_rows"),
        (count_if("is_duplicate") / max(len(sample_ranges.cuts), 1)).alias(
            "duplicate_share"
        ),
        count("*").alias("pairs_scored"),
    )


def estimate_key_counts(
    keyed_records: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return each group's exact ``row_count`` and HyperLogLog estimates of its distinct keys and exact duplicates."""
    row_count = count("*")
    hll_estimate = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("match_key"), _SKETCH_BITS)
    )
    key_count = greatest(least(hll_estimate, row_count), lit(1))
    return keyed_records.groupBy(*map(named, group_columns)).agg(
        row_count.alias("row_count"),
        key_count.alias("estimated_keys"),
        (row_count - key_count).alias("estimated_duplicates"),
    )


def find_frequent_values(
    records: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each column's non-null values with a frequency of at least ``min_share``, with their count in ``rows``.

    A Misra-Gries summary yields at most 1 / ``min_share`` candidates per column, with no false negatives. A second
    scan counts only those candidates, so the table is never shuffled.
    """
    string_values = records.select(
        *(
            named(name).cast("string").alias(f"text_{i}")
            for i, name in enumerate(columns)
        )
    )
    # A single task merges all partition summaries, so keep the partition count independent of the file count.
    summaries = string_values.coalesce(
        get_shuffle_partitions(records.sparkSession)
    ).stat.freqItems(string_values.columns, min_share)
    candidates = summaries.select(posexplode(array("*"))).select(
        "pos", explode("col").alias("value")
    )
    counts = (
        string_values.select(posexplode(array("*")).alias("pos", "value"))
        .join(broadcast(materialize(candidates)), ["pos", "value"])
        .groupBy(get(lit(list(columns)), "pos").alias("column_name"), "value")
        .agg(count("*").alias("rows"))
    )
    return counts.filter(col("rows") / max(records.count(), 1) >= min_share)


def estimate_score_quantiles(
    keyed_records: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of both similarity scores between consecutive distinct keys, with 0.1% rank error."""
    keys = materialize(keyed_records.select("match_key").distinct())
    pairs = with_neighbours(keys, ["match_key"]).filter(col("next_row").isNotNull())
    scored_pairs = with_similarity_scores(
        pairs, col("match_key"), col("next_row.match_key")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = scored_pairs.agg(
        *(
            percentile_approx(
                col(f"{scorer}_score").cast("double"), probabilities, 1_000
            ).alias(scorer)
            for scorer in ("sequence", "token_set")
        )
    )
    return (
        quantiles.unpivot([], quantiles.columns, "scorer", "scores")
        .select("scorer", posexplode("scores").alias("place", "score"))
        .select(
            "scorer",
            get(lit(list(percentiles)), "place").alias("percent_level"),
            "score",
        )
    )
