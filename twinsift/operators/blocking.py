"""Similarity joins with no false negatives, within blocks of any size.

Keys are joined on lossless signatures: projections where those cover every allowed edit, and a key's rarest q-grams
otherwise. Signatures shared by exactly the same keys are deduplicated. Before the join, the candidate pairs that each
block's signatures would generate are counted. If the keys are so similar that this exceeds the block's total pair
count, the block falls back to an all-pairs comparison. In both cases an edit-distance bound is applied in the join,
and only pairs that pass it are scored. Joins between two full tables, without blocking, use ``close_keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_union,
    bit_xor,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    transform,
    xxhash64,
)

from twinsift.functions.columns import all_of, named, struct_of
from twinsift.functions.signatures import (
    MAX_COVERED_EDITS,
    allowed_edits,
    covering_signatures,
    qgrams_and_max_missing,
)
from twinsift.functions.similarity import DEFAULT_THRESHOLD, could_match
from twinsift.operators.close_keys import (
    find_long_key_candidates,
    find_short_key_candidates,
)
from twinsift.operators.similar import verify_candidate_pairs, drop_singleton_signatures
from twinsift.operators.skew import lookup_join, find_pairs_within_groups, salted_join
from twinsift.sizing import broadcast_if_small, repartition_across_cores
from twinsift.storage import materialize, materialize_with_cleanup

# Comparing a key with this many others is cheaper than generating its signatures.
_COMPARISONS_PER_SIGNATURE = 16


def find_blocked_pairs(
    keyed: DataFrame, block_columns: Sequence[str], threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find all matching pairs of distinct keys among rows with equal, non-null values in ``block_columns``."""
    non_null_rows = keyed.filter(
        all_of(named(name).isNotNull() for name in block_columns)
    )
    keys = non_null_rows.select(
        struct_of(block_columns).alias("block"), "match_key", lit(True).alias("seeks")
    ).distinct()
    candidates = _find_candidate_pairs(keys, threshold).select(
        "block.*", "_one", "_other"
    )
    return verify_candidate_pairs(
        candidates, col("_one"), col("_other"), threshold, keep=block_columns
    )


def find_matches_between(
    entries: DataFrame, register: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find all matching (``entry_key``, ``register_key``) pairs between two keyed tables, including exact matches."""

    def compute() -> DataFrame:
        key_tables = [
            materialize(df.select("match_key").distinct()) for df in (entries, register)
        ]
        candidates = repartition_across_cores(
            find_short_key_candidates(*key_tables, threshold).union(
                find_long_key_candidates(*key_tables, threshold)
            )
        )
        matches = verify_candidate_pairs(
            candidates, col("one"), col("other"), threshold, keep=candidates.columns
        )
        return matches.selectExpr("one AS entry_key", "other AS register_key")

    return materialize_with_cleanup(entries.sparkSession, compute)


def _find_candidate_pairs(keys: DataFrame, threshold: int) -> DataFrame:
    """Materialize distinct candidate pairs (``_one``, ``_other``) per ``block`` where either key has ``seeks`` set."""

    def compute() -> DataFrame:
        block_members = materialize(_filter_blocks_with_pairs(materialize(keys)))
        groups = block_members.withColumn("group", col("block_hash"))
        large_block_keys = block_members.filter(
            col("block_pairs") > _COMPARISONS_PER_SIGNATURE * col("block_size")
        )
        if large_block_keys.count():
            groups = _reblock_by_signature_if_cheaper(
                groups, large_block_keys, threshold
            )
        group_members = groups.select(
            "group", "seeks", struct("match_key", "block").alias("member")
        )
        left = col("one.match_key")
        right = col("other.match_key")
        candidates = find_pairs_within_groups(
            group_members,
            expr("one.block = other.block") & could_match(left, right, threshold),
        )
        return candidates.select(
            "one.block",
            least(left, right).alias("_one"),
            greatest(left, right).alias("_other"),
        )

    return repartition_across_cores(
        materialize_with_cleanup(keys.sparkSession, lambda: compute().distinct())
    )


def _count_pairs(n_keys: Column, n_probe_keys: Column) -> Column:
    return n_probe_keys * (n_keys - (n_probe_keys + 1) / 2)


def _filter_blocks_with_pairs(keys: DataFrame) -> DataFrame:
    """Assign an id to each key and keep only the blocks with at least one pair to compare."""
    block_stats = count("*").alias("block_size"), _count_pairs(
        count("*"), count_if("seeks")
    ).alias("block_pairs")
    blocks = keys.groupBy("block").agg(*block_stats).filter("block_pairs > 0")
    # Assign ids to the materialized rows before the join so that they are stable across task retries.
    keys_with_ids = keys.withColumns(
        {"id": monotonically_increasing_id(), "block_hash": xxhash64("block")}
    )
    return salted_join(keys_with_ids, blocks, "block", spread_by="match_key")


def _with_edit_budgets(keys: DataFrame, threshold: int) -> DataFrame:
    """Add ``budgets``, the edit distances allowed between each key and the key lengths in its block."""
    with_length = keys.withColumn("length", F.length("match_key"))
    length = col("length")
    blocks = with_length.groupBy("block_hash").agg(collect_set(length).alias("lengths"))
    budgets = array_compact(
        transform(
            "lengths",
            lambda other_length: allowed_edits(length, other_length, threshold),
        )
    )
    budgets_by_length = blocks.withColumn("length", explode("lengths")).withColumn(
        "budgets", array_distinct(budgets)
    )
    return lookup_join(
        with_length,
        materialize(budgets_by_length.drop("lengths")),
        ["block_hash", "length"],
        spread_by="id",
    )


def _reblock_by_signature_if_cheaper(
    by_block: DataFrame, large_block_keys: DataFrame, threshold: int
) -> DataFrame:
    """Regroup the keys of each large block by signature if that produces fewer candidate pairs."""
    with_budgets = materialize(_with_edit_budgets(large_block_keys, threshold))
    signatures = materialize(
        _projection_signatures(with_budgets, threshold).union(
            _rarest_qgram_signatures(with_budgets, threshold)
        )
    )
    key_set_hash = array(
        *(bit_xor(xxhash64(lit(seed), "id")) for seed in range(2))
    ).alias("holders")
    pair_count = _count_pairs(count("*"), count_if("seeks")).alias("pairs")
    shared_signatures = (
        signatures.groupBy("block_hash", "signature")
        .agg(key_set_hash, pair_count)
        .filter("pairs > 0")
    )
    deduplicated = materialize(
        shared_signatures.groupBy("block_hash", "holders", "pairs").agg(
            F.min("signature").alias("signature")
        )
    )

    savings = (
        large_block_keys.select("block_hash", "block_pairs")
        .distinct()
        .union(deduplicated.selectExpr("block_hash", "-pairs"))
    )
    blocks_to_split = (
        savings.groupBy("block_hash")
        .agg(F.sum("block_pairs").alias("saved"))
        .filter("saved > 0")
    )
    blocks_to_split = broadcast_if_small(
        materialize(blocks_to_split.select("block_hash"))
    )
    selected_signatures = salted_join(
        signatures,
        deduplicated.join(blocks_to_split, "block_hash").select("signature"),
        "signature",
        spread_by="id",
    )
    by_signature = by_block.drop("group").join(
        selected_signatures.selectExpr("id", "signature AS group"), "id"
    )
    regrouped = by_block.join(blocks_to_split, "block_hash", "left_anti").unionByName(
        by_signature
    )
    return materialize(regrouped.select("group", "seeks", "match_key", "block"))


def _projection_signatures(keys: DataFrame, threshold: int) -> DataFrame:
    """Generate projection signatures that cover each key's edit budgets, up to ``MAX_COVERED_EDITS``."""
    max_edits = array_max(
        F.filter("budgets", lambda budget: budget <= MAX_COVERED_EDITS)
    )

    def generate_signatures(df: DataFrame) -> DataFrame:
        projected = df.withColumn(
            "projection", explode(covering_signatures(col("match_key"), max_edits))
        )
        return projected.select(
            "id",
            "seeks",
            "block_hash",
            xxhash64("block_hash", "projection").alias("signature"),
        )

    return drop_singleton_signatures(keys, generate_signatures)


def _rarest_qgram_signatures(keys: DataFrame, threshold: int) -> DataFrame:
    """Generate prefix-filter signatures for the keys that projections don't cover.

    Each key uses its rarest q-grams, one more than a match can be missing. Two matching keys then both select their
    rarest shared q-gram, and text common to a whole block is used last. An empty-string sentinel, ranked last, pairs
    the keys that could match without sharing any q-gram.
    """
    qgrams, max_missing = qgrams_and_max_missing(col("match_key"), threshold)
    uncovered_keys = keys.filter(array_max("budgets") > MAX_COVERED_EDITS)
    qgram = explode(array_union(qgrams, array(lit("")))).alias("gram")
    exploded = uncovered_keys.select(
        "id", "seeks", "block_hash", max_missing.alias("losses"), qgram
    )
    frequencies = exploded.groupBy("block_hash", "gram").count()
    with_frequencies = salted_join(
        exploded, frequencies, ["block_hash", "gram"], spread_by="id"
    )
    rarity_rank = row_number().over(
        Window.partitionBy("id").orderBy(col("gram") == "", "count", "gram")
    )
    rarest_qgrams = with_frequencies.withColumn("rarity", rarity_rank).filter(
        "rarity <= losses + 1 AND count > 1"
    )
    return rarest_qgrams.select(
        "id", "seeks", "block_hash", xxhash64("block_hash", "gram").alias("signature")
    )
