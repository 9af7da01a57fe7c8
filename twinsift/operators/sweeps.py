"""Two deduplication operators whose outcome for a key depends on the outcomes of the preceding keys.

Both split the sorted distinct keys into blocks of bounded size and sweep all blocks in parallel with an empty
carry state. A block depends on earlier blocks only if its first key matches a key in the previous block's carry
state. Only those stale blocks are swept again with the updated state, until none remain, so the result equals
that of a single sequential sweep. This takes one or two passes, plus one for each additional block spanned by
a single run of interdependent distinct keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, struct, when

from twinsift.functions.columns import named
from twinsift.functions.scoring import apply_match_rule, count_following_matches
from twinsift.functions.similarity import DEFAULT_THRESHOLD, keys_match
from twinsift.operators.keys import distinct_keys
from twinsift.operators.ordering import with_neighbours
from twinsift.operators.skew import salted_join
from twinsift.sizing import GROUP_ROWS, piece_size
from twinsift.storage import materialize

# State passed from one block to the next: its trailing keys, each with a number whose meaning depends on the sweep.
CarryState = list[tuple[int, str]]
# (keys, whether each matches the previous key, incoming state, threshold) -> (outcome per key, outgoing state)
SweepFunction = Callable[
    [list[str], np.ndarray, CarryState, int], tuple[np.ndarray, CarryState]
]

_CARRY_STATE_TYPE = "array<struct<number: bigint, key: string>>"
_SHORT_RUN_LENGTH = 15


def assign_anchor_groups(
    keyed: DataFrame, id_column: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Split sorted rows into groups in which every row matches the first (the anchor), preventing transitive drift.

    Returns each id with its ``anchor_id`` and ``group_size``.
    """
    swept = _sweep_keys(
        distinct_keys(keyed, id_column), _compute_anchor_distances, threshold
    )
    # A key with no tokens doesn't match itself, so each of its rows forms a singleton group.
    keys = swept.filter("matches_itself").withColumn(
        "anchor_rank", col("rank") - col("outcome")
    )
    anchor_id = F.max(when(col("outcome") == 0, col("lowest_id")))
    groups = keys.groupBy("anchor_rank").agg(
        anchor_id.alias("anchor_id"), F.sum("key_rows").alias("group_size")
    )
    duplicate_groups = groups.filter(col("group_size") > 1)
    key_groups = salted_join(
        keys.select("match_key", "anchor_rank"),
        duplicate_groups,
        "anchor_rank",
        spread_by="match_key",
    )
    rows = salted_join(
        keyed.select(named(id_column), "match_key"),
        key_groups,
        "match_key",
        "left",
        spread_by=id_column,
    )
    return rows.select(
        named(id_column),
        coalesce("anchor_id", named(id_column)).alias("anchor_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def deduplicate_until_stable(
    keyed: DataFrame, id_column: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Deduplicate iteratively until convergence, since each removal creates new neighbours.

    Returns each id with ``removed_in``: the 1-based iteration that removed it, or null if it is retained.
    """
    # The first iteration needs no sweep, and removes match chains that could otherwise span many blocks.
    keys = materialize(_rank_keys(distinct_keys(keyed, id_column), threshold))
    remaining = keys.filter("NOT matches_previous").select(
        "match_key", "lowest_id", "key_rows"
    )
    first_removals = keys.filter("matches_previous").withColumn("removed_in", lit(1))
    swept = _sweep_keys(remaining, _compute_removal_iterations, threshold).withColumn(
        "removed_in", expr("nullif(outcome, 0) + 1")
    )
    outcomes = first_removals.unionByName(swept.select(first_removals.columns))

    affected_keys = outcomes.filter(
        "removed_in IS NOT NULL OR (matches_itself AND key_rows > 1)"
    )
    rows = salted_join(
        keyed.select(named(id_column), "match_key"),
        affected_keys,
        "match_key",
        "left",
        spread_by=id_column,
    )
    removed_in = when(named(id_column) != col("lowest_id"), 1).otherwise(
        col("removed_in")
    )
    return rows.select(named(id_column), removed_in.cast("int").alias("removed_in"))


def _compute_anchor_distances(
    keys: list[str], matches_previous: np.ndarray, received: CarryState, threshold: int
) -> tuple[np.ndarray, CarryState]:
    """Return each key's offset from its anchor, and a carry state holding the last key's offset and anchor."""
    key_array = np.array(keys, dtype=object)
    num_keys = len(keys)

    def find_run_ends(
        anchors: np.ndarray, starts: np.ndarray, lookahead: int
    ) -> np.ndarray:
        return starts + count_following_matches(
            anchors,
            key_array,
            starts,
            np.minimum(starts + lookahead, num_keys),
            threshold,
        )

    distances = np.zeros(num_keys, dtype=np.int64)
    next_unassigned = 0
    if received:
        carried_distance, anchor = received[0]
        next_unassigned = find_run_ends(
            np.array([anchor], dtype=object), np.array([0]), num_keys
        )[0]
        distances[:next_unassigned] = carried_distance + 1 + np.arange(next_unassigned)

    # Any key that matches the next is a candidate anchor, so scan all their runs in one batch with a short lookahead.
    candidates = np.flatnonzero(matches_previous[1:])
    for start, end in zip(
        candidates.tolist(),
        find_run_ends(
            key_array[candidates], candidates + 2, _SHORT_RUN_LENGTH
        ).tolist(),
    ):
        if start >= next_unassigned:
            next_unassigned = (
                end
                if end < start + 2 + _SHORT_RUN_LENGTH
                else find_run_ends(key_array[[start]], np.array([end]), num_keys)[0]
            )
            distances[start:next_unassigned] = np.arange(next_unassigned - start)
    last_distance = int(distances[-1])
    return distances, [
        (
            last_distance,
            keys[-1 - last_distance] if last_distance < num_keys else received[0][1],
        )
    ]


def _compute_removal_iterations(
    keys: list[str], matches_previous: np.ndarray, received: CarryState, threshold: int
) -> tuple[np.ndarray, CarryState]:
    """Return the iteration that removes each key (0 if retained), and the carry state.

    The carry state lists each key that becomes the last remaining key, with the iteration from which that applies.
    """
    removed_in = matches_previous.astype(np.int64)
    boundary_updates = dict(received)
    boundary_key = boundary_updates.pop(1, None)
    carry_state = [(1, keys[-1])]
    for iteration in count(2):
        boundary_key = boundary_updates.pop(iteration, boundary_key)
        remaining = np.flatnonzero(removed_in == 0)
        last_key = keys[remaining[-1]] if remaining.size else boundary_key
        if last_key not in (None, carry_state[-1][1]):
            carry_state.append((iteration, last_key))

        # Only keys whose predecessor was just removed, and possibly the first remaining key, have a new neighbour.
        to_check = np.searchsorted(
            remaining, np.flatnonzero(removed_in == iteration - 1)
        )
        to_check = (
            np.union1d(to_check, [0])
            if boundary_key is not None
            else np.setdiff1d(to_check, [0])
        )
        to_check = to_check[to_check < remaining.size]
        previous_keys = [
            keys[remaining[i - 1]] if i else boundary_key for i in to_check
        ]
        removed = remaining[to_check][
            apply_match_rule(
                previous_keys, [keys[i] for i in remaining[to_check]], threshold
            )[0]
        ]
        if not removed.size and not boundary_updates:
            return removed_in, carry_state
        removed_in[removed] = iteration


def _rank_keys(keys: DataFrame, threshold: int) -> DataFrame:
    """Add ``rank``, ``matches_itself`` and ``matches_previous`` to a table of distinct keys."""
    key = col("match_key")
    return with_neighbours(keys, ["match_key"]).select(
        *keys.columns,
        col("sort_position").alias("rank"),
        keys_match(key, key, threshold).alias("matches_itself"),
        keys_match(col("previous_row.match_key"), key, threshold).alias(
            "matches_previous"
        ),
    )


def _sweep_keys(keys: DataFrame, sweep_fn: SweepFunction, threshold: int) -> DataFrame:
    """Rank a table of distinct keys and add the ``outcome`` of a full sweep in sort order."""
    key_count = keys.count()
    task_size = piece_size(keys.sparkSession, key_count)
    num_partitions = max(math.ceil(key_count / task_size), 1)
    block_size = math.ceil(task_size / math.ceil(task_size / GROUP_ROWS))
    ranked = _rank_keys(keys, threshold).withColumn(
        "block", expr(f"int(rank div {block_size})")
    )
    initial_keys = ranked.withColumns(
        {"pass_no": lit(0), "received": _empty_carry_state()}
    )
    passes = [_sweep_blocks(initial_keys, num_partitions, sweep_fn, threshold)]
    while not (
        stale_blocks := _find_stale_blocks(_get_latest_block_heads(passes), threshold)
    ).isEmpty():
        stale_keys = (
            passes[0]
            .select(*ranked.columns)
            .withColumn("pass_no", lit(len(passes)))
            .join(stale_blocks, "block")
        )
        passes.append(_sweep_blocks(stale_keys, num_partitions, sweep_fn, threshold))
    if len(passes) == 1:
        return passes[0]
    latest_passes = materialize(
        _get_latest_block_heads(passes).select("block", "pass_no")
    )
    return reduce(DataFrame.unionByName, passes).join(
        latest_passes, ["block", "pass_no"]
    )


def _sweep_blocks(
    keys: DataFrame, num_partitions: int, sweep_fn: SweepFunction, threshold: int
) -> DataFrame:
    """Sweep each block, recording its ``received`` and ``sent`` carry states on its first row (the block head)."""

    def sweep_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        received = [
            (entry["number"], entry["key"]) for entry in block["received"][0].as_py()
        ]
        outcome, sent = sweep_fn(
            block["match_key"].to_pylist(),
            block["matches_previous"].to_numpy(),
            received,
            threshold,
        )
        result = block.drop_columns("received").append_column(
            "outcome", pa.array(outcome)
        )
        for name, carry_state in (("received", received), ("sent", sent)):
            column_values = [carry_state] + [None] * (len(block) - 1)
            result = result.append_column(
                name, pa.array(column_values, block["received"].type)
            )
        return result

    added_columns = {
        "outcome": "bigint",
        "received": _CARRY_STATE_TYPE,
        "sent": _CARRY_STATE_TYPE,
    }
    schema = (
        keys.drop("received")
        .withColumns({name: lit(None).cast(ddl) for name, ddl in added_columns.items()})
        .schema
    )
    return materialize(
        keys.repartitionById(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(sweep_block, schema)
    )


def _get_latest_block_heads(passes: list[DataFrame]) -> DataFrame:
    """Return each block's head row from the latest pass that swept it."""
    heads = reduce(DataFrame.unionByName, passes).filter(col("sent").isNotNull())
    latest = F.max(struct("pass_no", "match_key", "received", "sent"))
    return heads.groupBy("block").agg(latest.alias("head")).select("block", "head.*")


def _find_stale_blocks(heads: DataFrame, threshold: int) -> DataFrame:
    """Materialize the blocks that were swept with a stale carry state, with the correct state in ``received``."""
    incoming_states = heads.select(
        (col("block") + 1).alias("block"), "sent", explode("sent.key").alias("sent_key")
    )
    boundaries = heads.select("block", "match_key", "received").join(
        incoming_states, "block"
    )
    is_boundary_match = keys_match(col("sent_key"), col("match_key"), threshold)
    expected_state = coalesce(
        F.max(when(col("matters"), col("sent"))), _empty_carry_state()
    )
    block_states = (
        boundaries.withColumn("matters", is_boundary_match)
        .groupBy("block", "received")
        .agg(expected_state.alias("due"))
    )
    return materialize(
        block_states.filter("due != received").select(
            "block", col("due").alias("received")
        )
    )


def _empty_carry_state() -> Column:
    return array().cast(_CARRY_STATE_TYPE)
