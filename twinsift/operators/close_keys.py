"""Similarity joins that find all key pairs within the allowed edit distance, without a row per signature or collision.

For short keys, the alphabet is partitioned into letter classes. An edit affects only one class, so similar keys are
equal in all but a few classes. For each class in turn, a group of keys splits into subgroups that are equal in that
class, plus one subgroup of the keys with enough edit budget to skip it. Before the shuffle, groups are split only until
they fit in a task. The task splits them until they are small enough to compare pairwise, and emits only candidate pairs.

Key replication grows with the size of the table. The branches are therefore searched in multiple passes, each of which
shuffles a few copies of the keys and releases them before the next pass starts.

Long keys may differ in every class. They use a tiled cross join, filtered on shared segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from twinsift.functions.edit_search import (
    NUM_LETTER_CLASSES,
    WORD_BITS,
    KeyGroups,
    PairBatches,
    ShortKeyIndex,
    encode_letters,
    most_edits,
    find_segment_candidates,
)
from twinsift.functions.signatures import mix_hash64
from twinsift.functions.similarity import could_match
from twinsift.sizing import (
    rebalance_if_skewed,
    piece_size,
    get_rows_per_task,
    repartition_across_cores,
)
from twinsift.storage import materialize

_PAIR_SCHEMA = "one string, other string"
_SAMPLE_SIZE_BOUNDS = 5_000, 200_000
_SAMPLED_KEYS_PER_TASK = 50
# A map task serializes about this many tasks' worth of group members at a time.
_TASKS_PER_SHUFFLE = 8
# Each pass shuffles about this many copies of the keys, or this many tasks' worth of members, whichever is larger.
_COPIES_PER_PASS = 4
_TASKS_PER_PASS = 32
# Maps a bitmask of skipped classes to its branch index in depth-first order.
_BRANCHES = np.array(
    [
        int(f"{mask:0{NUM_LETTER_CLASSES}b}"[::-1], 2)
        for mask in range(2**NUM_LETTER_CLASSES)
    ],
    np.int16,
)


def max_short_key_length(threshold: int) -> int:
    """Return the maximum length at which a key and any key it matches are equal in at least one letter class."""
    percent = _threshold_to_percent(threshold)
    lengths = (
        length
        for length in range(WORD_BITS)
        if most_edits(length, percent) < min(NUM_LETTER_CLASSES, WORD_BITS - length)
    )
    return max(lengths) if percent else -1


def filter_long_keys(keys: DataFrame, threshold: int) -> DataFrame:
    """Return the rows with long keys. ``find_short_key_candidates`` does not pair these with each other."""
    return keys.filter(F.length("match_key") > max_short_key_length(threshold))


def find_short_key_candidates(
    keys: DataFrame, other_keys: DataFrame | None, threshold: int
) -> DataFrame:
    """Materialize the distinct candidate pairs (``one``, ``other``) in which at least one key is short.

    Both inputs must be materialized and unique on ``match_key``. If ``other_keys`` is ``None``, this is a self-join.
    """
    max_length = max_short_key_length(threshold)
    percent = _threshold_to_percent(threshold)
    is_bipartite = other_keys is not None
    tagged_keys = keys.selectExpr("match_key", "false AS is_other")
    tagged_keys = (
        tagged_keys.union(other_keys.selectExpr("match_key", "true"))
        if is_bipartite
        else tagged_keys
    )
    tagged_keys = tagged_keys.filter(
        F.length("match_key") <= max_length + most_edits(max_length, percent)
    )

    def run_pass(plan: _RoutingPlan) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return plan.search(batches, is_bipartite)

        payloads = repartition_across_cores(tagged_keys).mapInArrow(
            plan.send, "task int, parcel binary"
        )
        candidates = (
            payloads.repartitionById(plan.tasks, "task")
            .groupBy("task")
            .applyInArrow(search, _PAIR_SCHEMA)
        )
        candidates = candidates.filter(
            least(F.length("one"), F.length("other")) <= max_length
        )
        if not is_bipartite:
            candidates = candidates.selectExpr(
                "least(one, other) AS one", "greatest(one, other) AS other"
            )
        return materialize(candidates)

    pass_results = map(run_pass, _RoutingPlan.for_passes(tagged_keys, percent))
    return rebalance_if_skewed(reduce(lambda acc, df: acc.union(df), pass_results))


def find_long_key_candidates(
    keys: DataFrame, other_keys: DataFrame, threshold: int
) -> DataFrame:
    """Materialize the candidate pairs of long keys, with ``one`` from ``keys`` and ``other`` from ``other_keys``."""
    percent = _threshold_to_percent(threshold)
    total_chars = F.sum(F.length("match_key") + 1)
    sides = [
        materialize(filter_long_keys(side, threshold).select("match_key"))
        for side in (keys, other_keys)
    ]
    char_counts = [side.agg(total_chars).first()[0] or 1 for side in sides]
    tile_counts = [
        math.ceil(count / piece_size(keys.sparkSession, sum(char_counts)))
        for count in char_counts
    ]

    def assign_tiles(side: int) -> DataFrame:
        own_tile = f"pmod(hash(match_key), {tile_counts[side]})"
        opposite_tile = f"explode(sequence(0, {tile_counts[1 - side] - 1}))"
        tile_exprs = f"{own_tile} AS tile_{side}", f"{opposite_tile} AS tile_{1 - side}"
        return sides[side].selectExpr(
            "match_key", f"boolean({side}) AS is_other", *tile_exprs
        )

    def search_tile_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = pa.concat_batches(list(batches))
        keys_by_side = [
            batch["match_key"].filter(mask)
            for mask in (pc.invert(batch["is_other"]), batch["is_other"])
        ]
        yield from _to_record_batches(
            find_segment_candidates(*keys_by_side, percent), *keys_by_side
        )

    tiled_keys = (
        assign_tiles(0)
        .unionByName(assign_tiles(1))
        .repartition(max(tile_counts), "tile_0", "tile_1")
    )
    candidates = tiled_keys.groupBy("tile_0", "tile_1").applyInArrow(
        search_tile_pair, _PAIR_SCHEMA
    )
    return materialize(
        candidates.filter(could_match(col("one"), col("other"), threshold))
    )


@dataclass
class _RoutingPlan:
    """Plan for splitting groups before the shuffle. Built from a bounded sample, which affects performance only."""

    percent: int
    class_of: np.ndarray
    # Maps each group too large for one task to its tile count, used when no class is left to split on.
    crowded: dict[int, int] = field(default_factory=dict)
    # The branches that this pass searches.
    branches: range = range(2**NUM_LETTER_CLASSES)
    tasks: int = 1
    keys_per_sending: int = 1

    @classmethod
    def for_passes(cls, keys: DataFrame, percent: int) -> Iterator[_RoutingPlan]:
        """Yield one plan per pass, partitioning the branches so that the passes have similar member counts."""
        spark = keys.sparkSession
        num_keys = max(keys.count(), 1)
        task_capacity = piece_size(spark, num_keys)
        fraction = min(
            float(
                np.clip(
                    _SAMPLED_KEYS_PER_TASK * num_keys / task_capacity,
                    *_SAMPLE_SIZE_BOUNDS,
                )
            )
            / num_keys,
            1.0,
        )
        sample = (
            keys.select("match_key")
            .sample(fraction, seed=0)
            .toArrow()["match_key"]
            .combine_chunks()
        )
        plan = cls(percent, _balance_letter_classes(sample))
        key_index = ShortKeyIndex(sample, plan.class_of, percent)
        members = _single_group_members(len(sample))
        for depth in range(NUM_LETTER_CLASSES + 1):
            groups, counts = np.unique(members.groups, return_counts=True)
            is_oversized = counts > max(
                task_capacity * fraction, _SAMPLED_KEYS_PER_TASK
            )
            tile_counts = np.ceil(np.cbrt(counts[is_oversized] / fraction)).astype(int)
            plan.crowded.update(
                zip(groups[is_oversized].tolist(), tile_counts.tolist())
            )
            if depth < NUM_LETTER_CLASSES:
                match_branch, skip_branch = key_index.branches(
                    members[np.isin(members.groups, groups[is_oversized])], depth
                )
                members = match_branch + skip_branch

        branches = np.sort(_BRANCHES[plan._place(sample)[0].skipped])
        sample_weight = num_keys / max(len(sample), 1)
        rows_per_task = get_rows_per_task(spark)
        num_passes = math.ceil(
            len(branches)
            * sample_weight
            / max(_COPIES_PER_PASS * num_keys, _TASKS_PER_PASS * rows_per_task)
        )
        boundaries = {
            int(branches[len(branches) * i // num_passes]) for i in range(1, num_passes)
        }
        for start, stop in pairwise(sorted({0, *boundaries, 2**NUM_LETTER_CLASSES})):
            shuffle_rows = max(
                math.ceil(
                    np.count_nonzero((branches >= start) & (branches < stop))
                    * sample_weight
                ),
                num_keys,
            )
            num_tasks = math.ceil(2 * shuffle_rows / piece_size(spark, shuffle_rows))
            keys_per_flush = min(
                math.ceil(_TASKS_PER_SHUFFLE * rows_per_task * num_keys / shuffle_rows),
                rows_per_task,
            )
            yield replace(
                plan,
                branches=range(start, stop),
                tasks=num_tasks,
                keys_per_sending=keys_per_flush,
            )

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer keys and serialize them into compressed payloads, each holding many members for one ``task``."""
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= self.keys_per_sending:
                yield from self._parcels(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield from self._parcels(pa.concat_batches(buffer))

    def search(
        self, batches: Iterator[pa.RecordBatch], is_bipartite: bool
    ) -> Iterator[pa.RecordBatch]:
        """Deserialize one task's payloads and yield its candidate pairs. No other task or pass emits the same pairs."""
        tables = (
            pa.ipc.open_stream(payload.as_buffer()).read_all()
            for batch in batches
            for payload in batch["parcel"]
        )
        keys, *columns = (
            column.combine_chunks() for column in pa.concat_tables(tables).columns
        )
        is_other, groups, skipped, depths, own_tile, opposite_tile = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        key_index = ShortKeyIndex(keys, self.class_of, self.percent)
        members = KeyGroups(
            np.arange(len(keys)), mix_hash64(groups.astype(np.uint64)), skipped
        )
        for depth in np.unique(depths).tolist():
            for left, right in key_index.close_pairs(
                members[depths == depth], depth, is_other if is_bipartite else None
            ):
                # Two keys in the same tile share all of that tile's groups, so emit the pair from only one of them.
                tiles_match = (own_tile[left] == opposite_tile[right]) & (
                    own_tile[right] == opposite_tile[left]
                )
                yield from _to_record_batches(
                    [(left[tiles_match], right[tiles_match])], keys, keys
                )

    def _parcels(self, keys: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        members, depths, tiles = self._place(keys["match_key"])
        packed = np.sort(
            members.groups >> 32 << 32 | np.arange(len(depths), dtype=np.uint64)
        )
        task_ids, offsets = np.unique(
            (packed >> 32) * self.tasks >> 32, return_index=True
        )
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for task_id, indices in zip(
            task_ids.tolist(), np.split(packed.astype(np.uint32), offsets[1:])
        ):
            task_members = members[indices]
            sink = pa.BufferOutputStream()
            columns = [
                *keys.take(task_members.rows).columns,
                task_members.groups.astype(np.uint32),
                task_members.skipped,
                depths[indices],
            ]
            names = [
                *keys.column_names,
                "group",
                "skipped",
                "depth",
                "own_tile",
                "opposite_tile",
            ]
            batch = pa.record_batch([*columns, *tiles.take(indices, axis=1)], names)
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write(batch)
            yield pa.record_batch(
                {
                    "task": pa.array([task_id], pa.int32()),
                    "parcel": [sink.getvalue().to_pybytes()],
                }
            )

    def _place(self, keys: pa.Array) -> tuple[KeyGroups, np.ndarray, np.ndarray]:
        """Assign each key to its task-sized groups in this pass. Return the members, split depths and tile pairs."""
        key_index = ShortKeyIndex(keys, self.class_of, self.percent)
        members = _single_group_members(len(keys))
        oversized_groups = np.fromiter(self.crowded, np.uint64)
        assigned = _single_group_members(0)
        end_offsets = []
        for depth in range(NUM_LETTER_CLASSES):
            needs_split = np.isin(members.groups, oversized_groups)
            assigned += self._in_this_pass(members[~needs_split], classes_left=0)
            end_offsets.append(len(assigned.rows))
            match_branch, skip_branch = key_index.branches(members[needs_split], depth)
            members = self._in_this_pass(
                match_branch + skip_branch, classes_left=NUM_LETTER_CLASSES - depth - 1
            )
        tiled_members, tiles = self._in_tiles(members, key_index)
        assigned += tiled_members
        depths = np.repeat(
            np.arange(NUM_LETTER_CLASSES + 1, dtype=np.int8),
            np.diff([0, *end_offsets, len(assigned.rows)]),
        )
        return assigned, depths, np.pad(tiles, ((0, 0), (end_offsets[-1], 0)))

    def _in_this_pass(self, members: KeyGroups, classes_left: int) -> KeyGroups:
        """Keep the members that can still reach one of this pass's branches."""
        first_branch = _BRANCHES[members.skipped]
        return members[
            (first_branch + 2**classes_left > self.branches.start)
            & (first_branch < self.branches.stop)
        ]

    def _in_tiles(
        self, members: KeyGroups, key_index: ShortKeyIndex
    ) -> tuple[KeyGroups, np.ndarray]:
        """Split each oversized group into one group per tile pair, replicating members to every pair with their tile."""
        groups, group_indices = np.unique(members.groups, return_inverse=True)
        tile_counts = np.array(
            [self.crowded.get(group, 1) for group in groups.tolist()], np.int64
        )[group_indices]
        words = key_index.letters[members.rows].view(np.uint64)
        own_tile = np.repeat(
            (mix_hash64(words).sum(axis=1) >> 32).astype(np.int64) % tile_counts,
            tile_counts,
        )
        opposite_tile = np.arange(len(own_tile)) - np.repeat(
            np.cumsum(tile_counts) - tile_counts, tile_counts
        )
        tile_pair_ids = (
            np.minimum(own_tile, opposite_tile) << 32
            | np.maximum(own_tile, opposite_tile)
        ).astype(np.uint64)
        replicated = members[np.repeat(np.arange(len(tile_counts)), tile_counts)]
        tiles = np.array([own_tile, opposite_tile], np.int16)
        return (
            KeyGroups(
                replicated.rows,
                mix_hash64(replicated.groups + tile_pair_ids),
                replicated.skipped,
            ),
            tiles,
        )


def _balance_letter_classes(sample: pa.Array) -> np.ndarray:
    """Assign each letter to a class so that all classes are about equally selective."""
    row_indices = np.repeat(np.arange(len(sample)), pc.utf8_length(sample).to_numpy())
    row_letter_codes, counts = np.unique(
        row_indices * 256 + encode_letters(sample), return_counts=True
    )
    mean, mean_square = (
        np.bincount(row_letter_codes % 256, counts**power, 256) / max(len(sample), 1)
        for power in (1, 2)
    )
    variances = mean_square - mean**2
    class_variances = np.zeros(NUM_LETTER_CLASSES)
    letter_to_class = np.zeros(256, np.int64)
    for letter in np.argsort(-variances, kind="stable"):
        letter_to_class[letter] = class_variances.argmin()
        class_variances[letter_to_class[letter]] += variances[letter]
    return letter_to_class


def _single_group_members(count: int) -> KeyGroups:
    return KeyGroups(
        np.arange(count), np.zeros(count, np.uint64), np.zeros(count, np.int16)
    )


def _to_record_batches(
    pairs: PairBatches, left_keys: pa.Array, right_keys: pa.Array
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"one": left_keys.take(left), "other": right_keys.take(right)})
        for left, right in pairs
        if len(left)
    )


def _threshold_to_percent(threshold: int) -> int:
    return min(max(threshold + 1, 0), 100)
