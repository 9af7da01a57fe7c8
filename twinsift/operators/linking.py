"""Link the entries of a second table to a register using their two neighbours in the register's sort order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from twinsift.functions.columns import named
from twinsift.functions.similarity import DEFAULT_THRESHOLD, with_match_scores
from twinsift.operators.ordering import SortRanges, fill_gaps
from twinsift.operators.skew import salted_join
from twinsift.storage import materialize


def link_to_neighbours(
    entries: DataFrame,
    entry_id: str,
    register: DataFrame,
    register_id: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare each entry with the nearest register key at or below its own key and the nearest one above it.

    Both tables must have a ``match_key``. Returns each entry id with the better of the two matches as
    ``matched_id`` (the lowest register id with that key), ``matched_key`` and ``sequence_score``, or with nulls
    if neither matches.

    This is an as-of join in both directions. The distinct keys of both tables are sorted together and register
    keys are forward- and backward-filled, so it doesn't matter how many entries fall between two of them.
    """
    key = col("match_key")
    pairs = {
        "below_scores": (col("below.matched_key"), key),
        "above_scores": (key, col("above.matched_key")),
    }
    scored = with_match_scores(
        _find_nearest_register_keys(entries, register, register_id), pairs, threshold
    )

    best_score = greatest("below_scores.sequence_score", "above_scores.sequence_score")
    best = when(
        col("below_scores.sequence_score") == best_score, col("below")
    ).otherwise(col("above"))
    links = scored.filter(best_score.isNotNull()).select(
        key, best.alias("best"), best_score.alias("sequence_score")
    )
    return attach_links(
        entries, entry_id, links.select(key, "best.*", "sequence_score")
    )


def attach_links(entries: DataFrame, entry_id: str, links: DataFrame) -> DataFrame:
    """Left join the entries to the link found for their ``match_key``."""
    linked = salted_join(
        entries.select(named(entry_id), "match_key"),
        links,
        "match_key",
        "left",
        spread_by=entry_id,
    )
    return linked.select(named(entry_id), "matched_id", "matched_key", "sequence_score")


def _find_nearest_register_keys(
    entries: DataFrame, register: DataFrame, register_id: str
) -> DataFrame:
    """Find the nearest register keys ``below`` and ``above`` each distinct entry key. An exact match fills both."""
    register_keys = register.select("match_key", named(register_id).alias("matched_id"))
    entry_keys = entries.select("match_key", lit(True).alias("wanted"))
    keys = materialize(
        register_keys.unionByName(entry_keys, allowMissingColumns=True)
        .groupBy("match_key")
        .agg(F.min("matched_id").alias("matched_id"), F.max("wanted").alias("wanted"))
    )
    candidate = when(
        col("matched_id").isNotNull(),
        struct("matched_id", col("match_key").alias("matched_key")),
    )
    candidates = keys.select(
        "match_key", "wanted", candidate.alias("below"), candidate.alias("above")
    )
    ranges = SortRanges.balanced(keys, ["match_key"])
    return fill_gaps(candidates, ranges, forward="below", backward="above").filter(
        "wanted"
    )
