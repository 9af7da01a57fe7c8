"""Apply a trained match model to a full dataset: resolve profiles into persons and select pairs for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, log2, struct, xxhash64

from twinsift.functions.columns import unordered_pair
from twinsift.learning.model import PairModel
from twinsift.learning.profiles import (
    pack_profiles,
    unpack_profiles,
    with_comparison_pattern,
)
from twinsift.operators.clusters import cluster_records, pairs_to_memberships
from twinsift.operators.ordering import top_ranked, with_neighbours
from twinsift.operators.skew import split_hot_keys
from twinsift.storage import materialize

# Each pass blocks on one key, sorts each block by other fields and pairs adjacent profiles. A typo can make one or
# two passes miss a duplicate, but rarely all of them.
_SORTED_NAME_EXPR = "least(given_name, surname) || ' ' || greatest(given_name, surname)"
_BLOCKING_PASSES = {
    _SORTED_NAME_EXPR: ("birth_digits", "postcode"),
    "birth_date": ("surname", "given_name"),
    "postcode": ("birth_digits", "given_name"),
    "phone": ("given_name", "birth_date"),
    "email": ("given_name", "birth_date"),
}


def candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return ``low_id``, ``high_id`` and ``pattern`` for at most one pair per profile and blocking pass."""
    return _compare_profiles(_sorted_neighbourhood_pairs(profiles), profiles)


def _sorted_neighbourhood_pairs(profiles: DataFrame) -> DataFrame:
    """Return the distinct pairs from all passes. Only hot keys too large for one task are range-partitioned."""
    stack_args = ", ".join(
        f"{blocking_key} || '{pass_index}', concat_ws(' ', {', '.join(sort_columns)})"
        for pass_index, (blocking_key, sort_columns) in enumerate(
            _BLOCKING_PASSES.items()
        )
    )
    stacked = profiles.selectExpr(
        "id", f"stack({len(_BLOCKING_PASSES)}, {stack_args}) AS (shared, rest)"
    )
    regular_rows, hot_key_rows = split_hot_keys(
        stacked.filter("shared IS NOT NULL"), "shared"
    )
    pairs = regular_rows.select(
        "id",
        lead("id")
        .over(Window.partitionBy("shared").orderBy("rest", "id"))
        .alias("next_id"),
    )
    if hot_key_rows is not None:
        hot_key_neighbours = with_neighbours(
            materialize(hot_key_rows), ["rest", "id"], within=["shared"]
        )
        pairs = pairs.union(hot_key_neighbours.select("id", "next_row.id"))
    pairs = pairs.dropna().select(*unordered_pair(col("id"), col("next_id")))
    return pairs.repartition("low_id").distinct()


def _compare_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare the profiles in each pair. A profile has at most two neighbours per pass, so the joins aren't skewed."""
    for side in ("low", "high"):
        side_profiles = pack_profiles(profiles).select(
            col("id").alias(f"{side}_id"), struct("fields").alias(side)
        )
        pairs = pairs.join(side_profiles, f"{side}_id")
    return with_comparison_pattern(unpack_profiles(pairs))


def resolve_persons(
    profiles: DataFrame, model: PairModel, min_probability: float = 0.8
) -> DataFrame:
    """Assign a ``cluster_id`` and ``cluster_size`` to each profile ``id``.

    Links require a match probability above 0.5, because a single false positive merges two entire clusters.
    """
    matches = materialize(candidate_pairs(profiles)).filter(
        model.match_probability() >= min_probability
    )
    return cluster_records(profiles, "id", pairs_to_memberships(matches))


def build_review_queue(
    profiles: DataFrame,
    model: PairModel,
    voted_pairs: DataFrame,
    judged_pairs: DataFrame,
    length: int,
) -> DataFrame:
    """Rank pairs that have no votes by how informative a verdict would be for the model (active learning).

    Pairs with the same comparison pattern are equally informative, so each pattern appears once. Its ``priority``
    increases with the model's uncertainty and the number of ``similar_pairs`` that a verdict would also decide, and
    decreases with the number of training verdicts that the pattern already has.
    """
    unvoted_pairs = _compare_profiles(
        _sorted_neighbourhood_pairs(profiles).join(
            voted_pairs, ["low_id", "high_id"], "left_anti"
        ),
        profiles,
    )
    example = F.min(struct(xxhash64("low_id", "high_id"), "low_id", "high_id"))
    patterns = unvoted_pairs.groupBy("pattern").agg(
        example.alias("example"), count("*").alias("similar_pairs")
    )
    verdict_counts = (
        judged_pairs.filter(~col("held_out"))
        .groupBy("pattern")
        .agg(count("*").alias("similar_verdicts"))
    )
    uncertainty = col("match_probability") * (1 - col("match_probability"))
    priority = (
        uncertainty * log2(1 + col("similar_pairs")) / (1 + col("similar_verdicts"))
    )
    scored_pairs = (
        patterns.join(verdict_counts, "pattern", "left")
        .fillna({"similar_verdicts": 0})
        .withColumn("match_probability", model.match_probability())
        .select(
            "example.low_id",
            "example.high_id",
            "match_probability",
            "similar_pairs",
            "similar_verdicts",
        )
        .withColumn("priority", priority)
    )
    return top_ranked(
        scored_pairs,
        [-col("priority"), col("low_id"), col("high_id")],
        length,
        "queue_rank",
    )
