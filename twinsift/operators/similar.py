"""Similarity joins that find matching keys regardless of sort order.

Both joins operate on distinct keys and verify candidates with the match rule, so there are no false positives. Short
keys are handled by ``close_keys``, which has full recall. Long keys are joined on signatures, with hot signatures
salted. Chance collisions between unrelated keys grow quadratically with the key count, so the self-join prunes them
using letter count sketches. For joins with full recall, see ``blocking``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, least, min_by, struct

from twinsift.functions.columns import named
from twinsift.functions.signatures import (
    sketches_could_match,
    letter_count_sketch,
    similarity_signatures,
)
from twinsift.functions.similarity import DEFAULT_THRESHOLD, could_match, match_scores
from twinsift.operators.close_keys import find_short_key_candidates, filter_long_keys
from twinsift.operators.keys import distinct_keys
from twinsift.operators.linking import attach_links
from twinsift.operators.skew import (
    lookup_join,
    look_up_ends,
    salted_join,
    salted_repartition,
)
from twinsift.sizing import repartition_across_cores
from twinsift.storage import materialize, materialize_with_cleanup

# Signature joins are many-to-many, so their hot key threshold is much lower than that of a lookup join.
_SIGNATURE_FAN_OUT = 1_000
_PAIR_KEY_EXPRS = "low.match_key AS one", "high.match_key AS other"


def find_all_matching_pairs(
    keyed: DataFrame, id_column: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find nearly all matching pairs of distinct keys, with their exact scores.

    At the default threshold, all pairs of keys with up to 50 characters are found. For longer keys, regardless of
    length, about 1% of borderline matches are missed; see ``similarity_signatures``.
    """
    keys = distinct_keys(keyed, id_column)
    long_keys = materialize(filter_long_keys(keys, threshold).drop("key_rows"))
    candidates = materialize_with_cleanup(
        keys.sparkSession, lambda: _find_signature_candidates(long_keys, threshold)
    )
    key_pairs = look_up_ends(
        repartition_across_cores(candidates), long_keys, "lowest_id"
    ).selectExpr(*_PAIR_KEY_EXPRS)
    long_pairs = materialize(
        key_pairs.filter(could_match(col("one"), col("other"), threshold))
    )
    pairs = repartition_across_cores(
        find_short_key_candidates(keys, None, threshold)
    ).union(repartition_across_cores(long_pairs))
    return verify_candidate_pairs(pairs, col("one"), col("other"), threshold)


def find_best_matches(
    entries: DataFrame,
    entry_id: str,
    register: DataFrame,
    register_id: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Find each entry's best match in the whole register, returning the same columns as ``link_to_neighbours``.

    Exact key matches are always found, using an equi-join. For other entries the search rarely misses the best match.
    """
    key = col("match_key")
    register_keys = distinct_keys(register, register_id)
    lookup = register_keys.selectExpr(
        "lowest_id AS matched_id", "match_key AS matched_key"
    )
    entry_keys = materialize(
        distinct_keys(entries, entry_id).join(lookup, key == col("matched_key"), "left")
    )
    exact_matches = entry_keys.filter(col("matched_id").isNotNull()).select(
        key, "matched_key"
    )
    unmatched = entry_keys.filter(col("matched_id").isNull()).select("lowest_id", key)

    short_pairs = repartition_across_cores(
        find_short_key_candidates(unmatched, register_keys, threshold)
    )
    long_pairs = materialize_with_cleanup(
        entries.sparkSession,
        lambda: _find_long_key_candidates(unmatched, register_keys, threshold),
    )
    candidates = exact_matches.union(short_pairs).union(
        repartition_across_cores(long_pairs)
    )
    matches = verify_candidate_pairs(
        candidates, key, col("matched_key"), threshold, keep=candidates.columns
    )
    best_match = min_by(
        struct("matched_key", "sequence_score"),
        struct(-col("sequence_score"), "matched_key"),
    )
    best_matches = materialize(
        matches.groupBy(key).agg(best_match.alias("best")).select(key, "best.*")
    )
    return attach_links(
        entries,
        entry_id,
        salted_join(best_matches, lookup, "matched_key", spread_by="match_key"),
    )


def _find_long_key_candidates(
    left_keys: DataFrame, right_keys: DataFrame, threshold: int
) -> DataFrame:
    """Return the pairs of long keys that share a signature across two materialized key tables."""
    left, right = (
        materialize(filter_long_keys(side, threshold))
        for side in (left_keys, right_keys)
    )
    left_signatures = materialize(_signed(repartition_across_cores(left), threshold))
    collisions = materialize(
        _join_on_signature(
            left_signatures,
            "lowest_id",
            _signed(repartition_across_cores(right), threshold),
            "other_id",
        )
    )
    candidates = salted_join(collisions, left, "lowest_id", spread_by="other_id")
    right_lookup = right.selectExpr("lowest_id AS other_id", "match_key AS other")
    candidates = salted_join(
        candidates,
        right_lookup,
        "other_id",
        spread_by="lowest_id",
        keys_from=collisions,
    )
    return candidates.select("match_key", "other")


def _find_signature_candidates(keys: DataFrame, threshold: int) -> DataFrame:
    """Self-join materialized keys on signature; return distinct ``(low_id, high_id)`` with similar letter counts."""
    shared = materialize(
        drop_singleton_signatures(keys, lambda df: _signed(df, threshold))
    )
    sketches = keys.select(
        col("lowest_id").alias("id"),
        letter_count_sketch(col("match_key")).alias("letters"),
    )
    enriched = lookup_join(shared, materialize(sketches), "id", spread_by="signature")
    low, high = (
        enriched.selectExpr("signature", f"id AS {side}_id", f"letters AS {side}")
        for side in ("low", "high")
    )
    joined = salted_join(
        low,
        high,
        "signature",
        spread_by="low_id",
        fan_out=_SIGNATURE_FAN_OUT,
        keys_from=shared,
    )
    candidates = joined.filter(
        expr("low_id < high_id")
        & sketches_could_match(col("low"), col("high"), threshold)
    )
    return candidates.select("low_id", "high_id").distinct()


def _signed(keys: DataFrame, threshold: int) -> DataFrame:
    """Return one row per key and signature, replacing the key with its lowest ``id`` to keep rows narrow."""
    signatures = similarity_signatures(col("match_key"), threshold)
    return keys.select(
        col("lowest_id").alias("id"), explode(signatures).alias("signature")
    )


def drop_singleton_signatures(
    keys: DataFrame, signature_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``signature_fn`` to materialized keys and keep the ``(id, signature)`` rows whose signature may be shared.

    Most signatures belong to a single key. One sorted pass drops those to reduce the input to the self-join. Hot
    signatures are known to be shared, so they are spread across many tasks and kept.
    """

    def filter_repeated_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = batch["signature"].to_numpy()
            is_hot = batch["is_hot"].to_numpy(zero_copy_only=False)
            # Always keep the first and last rows, since their signatures may repeat in an adjacent batch.
            same_as_previous = np.concatenate(
                [[True], signatures[1:] == signatures[:-1], [True]]
            )
            yield batch.filter(same_as_previous[:-1] | same_as_previous[1:] | is_hot)

    by_signature = salted_repartition(
        keys, signature_fn, "signature", spread_by="id"
    ).sortWithinPartitions("signature")
    return by_signature.mapInArrow(
        filter_repeated_signatures, by_signature.schema
    ).drop("is_hot")


def _join_on_signature(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str
) -> DataFrame:
    """Return the distinct id pairs that share a signature, using the given column names."""
    left = left.withColumnRenamed("id", left_id)
    right = right.withColumnRenamed("id", right_id)
    collisions = salted_join(
        left, right, "signature", spread_by=left_id, fan_out=_SIGNATURE_FAN_OUT
    )
    return collisions.select(left_id, right_id).distinct()


def verify_candidate_pairs(
    pairs: DataFrame,
    one: Column,
    other: Column,
    threshold: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Order the keys within each pair and return the matching pairs with their scores."""
    ordered = pairs.withColumns(
        {"first_key": least(one, other), "second_key": greatest(one, other)}
    )
    scored = ordered.withColumn(
        "_scores", match_scores(col("first_key"), col("second_key"), threshold)
    )
    return scored.filter(col("_scores").isNotNull()).select(
        *map(named, keep), "first_key", "second_key", "_scores.*"
    )
