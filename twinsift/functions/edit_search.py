"""Vectorized routines for the joins in ``operators.close_keys``. They run on one batch of keys inside a Spark task.

An edit is an insertion or deletion: a character in one key that is unmatched in the other.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsift.functions.signatures import mix_hash64

NUM_LETTER_CLASSES = 10
# A short key has fewer characters than a machine word has bits.
WORD_BITS = 64

_PAIR_BATCH_SIZE = 2**17
_ALIGNMENT_BATCH_SIZE = 2**11
_KEY_BATCH_SIZE = 2**13
# Comparing this many pairs costs about as much as regrouping one key by one more letter class.
_TESTS_PER_STEP = 16

PairBatches = Iterable[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class KeyGroups:
    """Key indices (``rows``) in ``groups`` that match on all letter classes so far outside the ``skipped`` bitmask."""

    rows: np.ndarray
    groups: np.ndarray
    skipped: np.ndarray

    def __getitem__(self, indexer: np.ndarray) -> KeyGroups:
        return KeyGroups(
            self.rows[indexer], self.groups[indexer], self.skipped[indexer]
        )

    def __add__(self, other: KeyGroups) -> KeyGroups:
        return KeyGroups(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )


class ShortKeyIndex:
    """Index of short keys, each with a hash per letter class and a sketch in which an edit flips at most one bit."""

    def __init__(
        self, keys: pa.Array, letter_classes: np.ndarray, percent: int
    ) -> None:
        self.percent = percent
        self.lengths = pc.utf8_length(keys).to_numpy()
        self.budgets = np.minimum(
            most_edits(self.lengths, percent), NUM_LETTER_CLASSES - 1
        ).astype(np.uint8)
        self.letters = np.zeros((len(keys), WORD_BITS), np.uint8)
        self.hashes = np.zeros((NUM_LETTER_CLASSES, len(keys)), np.uint32)
        self.sketches = np.zeros(len(keys), np.uint64)
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            batch = slice(start, start + _KEY_BATCH_SIZE)
            self.letters[batch][np.arange(WORD_BITS) < self.lengths[batch, None]] = (
                encode_letters(keys[batch])
            )
            self.hashes[:, batch], self.sketches[batch] = _hash_and_sketch(
                self.letters[batch], self.lengths[batch], letter_classes
            )

    def branches(self, members: KeyGroups, depth: int) -> tuple[KeyGroups, KeyGroups]:
        """Regroup members into two branches: pairs that match on class ``depth``, and pairs that skip it for an edit."""
        matching_groups = mix_hash64(
            members.groups + self.hashes[depth][members.rows] + np.uint64(1)
        )
        eligible = members[self.spare(members) > 0]
        skip_branch = KeyGroups(
            eligible.rows,
            mix_hash64(~eligible.groups),
            eligible.skipped | np.int16(1 << depth),
        )
        return KeyGroups(members.rows, matching_groups, members.skipped), skip_branch

    def spare(self, members: KeyGroups) -> np.ndarray:
        """Return each member's remaining edit budget."""
        return self.budgets[members.rows] - np.bitwise_count(members.skipped)

    def close_pairs(
        self, members: KeyGroups, depth: int, is_right: np.ndarray | None
    ) -> PairBatches:
        """Yield row indices of same-group pairs within the edit budget; only left-right pairs if ``is_right`` is set."""
        return self._search(_drop_singleton_groups(members, is_right), depth, is_right)

    def _search(
        self, members: KeyGroups, depth: int, is_right: np.ndarray | None
    ) -> PairBatches:
        if not len(members.rows):
            return
        starts = np.flatnonzero(
            np.concatenate([[True], members.groups[1:] != members.groups[:-1]])
        )
        sizes = np.diff(starts, append=len(members.rows))
        ends = np.repeat(starts + sizes, sizes)
        if is_right is None:
            pair_counts = ends - np.arange(1, len(ends) + 1)
        else:
            right_mask = is_right[members.rows]
            pair_counts = (
                np.repeat(np.add.reduceat(right_mask, starts), sizes) * ~right_mask
            )

        # Branching only pays off in a large group, and only while most members can't skip all remaining classes.
        remaining_edits = self.spare(members)
        is_large = (
            np.add.reduceat(
                pair_counts - _TESTS_PER_STEP * (remaining_edits + 1), starts
            )
            > 0
        )
        should_branch = np.repeat(
            is_large
            & (
                2
                * np.add.reduceat(remaining_edits < NUM_LETTER_CLASSES - depth, starts)
                > sizes
            ),
            sizes,
        )
        sketches = self.sketches[members.rows]
        budgets = self.budgets[members.rows]
        for left, right in _expand_ranges(
            ends - pair_counts, pair_counts * ~should_branch
        ):
            candidates = np.flatnonzero(
                np.bitwise_count(sketches[left] ^ sketches[right]) <= budgets[left]
            )
            yield from self._aligned(
                members[left[candidates]], members[right[candidates]], depth
            )
        if should_branch.any():
            match_branch, skip_branch = self.branches(members[should_branch], depth)
            yield from self.close_pairs(match_branch, depth + 1, is_right)
            yield from self._search(skip_branch, depth + 1, is_right)

    def _aligned(self, left: KeyGroups, right: KeyGroups, depth: int) -> PairBatches:
        """Verify pairs by LCS length, yielding each only from the group that skipped exactly its differing classes."""
        left_rows, right_rows = left.rows, right.rows
        total_lengths = self.lengths[left_rows] + self.lengths[right_rows]
        max_edits = _max_edit_distance(total_lengths, self.percent)
        candidates = np.flatnonzero(
            np.bitwise_count(self.sketches[left_rows] ^ self.sketches[right_rows])
            <= max_edits
        )
        for class_index, hashes in enumerate(self.hashes[:depth]):
            if (is_skipped := left.skipped[candidates] & 1 << class_index > 0).any():
                candidates = candidates[
                    ~is_skipped
                    | (hashes[left_rows[candidates]] != hashes[right_rows[candidates]])
                ]
        for start in range(0, len(candidates), _ALIGNMENT_BATCH_SIZE):
            batch = candidates[start : start + _ALIGNMENT_BATCH_SIZE]
            right_letters = self.letters[
                right_rows[batch], : self.lengths[right_rows[batch]].max()
            ]
            lcs_lengths = _lcs_lengths(
                self.letters[left_rows[batch]],
                self.lengths[left_rows[batch]],
                right_letters,
            )
            matches = batch[total_lengths[batch] - 2 * lcs_lengths <= max_edits[batch]]
            # Hash collisions merge groups, so filter out the pairs that belong to a different group.
            diff_mask = (1 << np.arange(depth)) @ (
                self.hashes[:depth, left_rows[matches]]
                != self.hashes[:depth, right_rows[matches]]
            )
            group_matches = matches[
                (left.skipped[matches] == diff_mask)
                & (right.skipped[matches] == diff_mask)
            ]
            yield left_rows[group_matches], right_rows[group_matches]


def most_edits(length: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Return the maximum edit distance at which a key of this length can reach a sequence score of ``percent``."""
    return length * 2 * (100 - percent) // max(percent, 1)


def encode_letters(keys: pa.Array) -> np.ndarray:
    """Encode each character of all keys as its last UTF-8 byte plus 1. Collisions never increase edit distance."""
    text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(keys)], keys), pa.scalar("", keys.type)
    )[0]
    utf8_bytes = np.frombuffer(text.as_buffer(), np.uint8)
    return utf8_bytes[np.roll(utf8_bytes >> 6 != 2, -1)] + 1


def find_segment_candidates(
    left_keys: pa.Array, right_keys: pa.Array, percent: int
) -> PairBatches:
    """Yield index pairs for which enough segments of the left key occur at nearby offsets in the right key.

    Segments don't overlap, so an edit changes at most one of them and shifts the later ones by one position.
    """
    q = min(max(85 // max(most_edits(100, percent), 1), 1), 4)

    def encode_qgrams(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths = pc.utf8_length(keys).to_numpy().astype(np.int64)
        letters = np.pad(encode_letters(keys), (0, q)).astype(np.int64)
        positions = np.arange(lengths.sum()) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        return (
            sum(letters[offset : offset - q] << 8 * offset for offset in range(q)) << 31
            | positions,
            lengths,
        )

    (left_qgrams, left_lengths), (right_qgrams, right_lengths) = encode_qgrams(
        left_keys
    ), encode_qgrams(right_keys)
    order = np.argsort(right_qgrams)
    right_qgrams = right_qgrams[order]
    right_rows = np.repeat(np.arange(len(right_keys)), right_lengths)[order]
    for left_row, (length, end) in enumerate(
        zip(left_lengths, np.cumsum(left_lengths))
    ):
        segments = left_qgrams[end - length :: q][: length // q]
        max_shift = most_edits(length, percent)
        starts = np.searchsorted(right_qgrams, segments - max_shift)
        hit_counts = np.zeros(len(right_keys), np.int64)
        for _, hits in _expand_ranges(
            starts,
            np.searchsorted(right_qgrams, segments + max_shift, "right") - starts,
        ):
            hit_counts += np.bincount(right_rows[hits], minlength=len(right_keys))
        max_edits = _max_edit_distance(length + right_lengths, percent)
        candidates = np.flatnonzero(
            (hit_counts + max_edits >= len(segments))
            & (abs(length - right_lengths) <= max_edits)
        )
        yield np.full(len(candidates), left_row), candidates


def _max_edit_distance(total_length: np.ndarray, percent: int) -> np.ndarray:
    return total_length - 2 * ((total_length * percent + 199) // 200)


def _hash_and_sketch(
    letters: np.ndarray, lengths: np.ndarray, letter_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's order-sensitive hash per class, and a sketch of the letters seen at least 1, 2 and 3 times."""
    order = np.argsort(-lengths.astype(np.int8), kind="stable")
    hashes = np.zeros(len(order) * NUM_LETTER_CLASSES, np.uint32)
    seen = np.zeros((3, len(order)), np.uint64)
    row_offsets = order * NUM_LETTER_CLASSES
    for column in np.ascontiguousarray(letters[order, : lengths.max()].T):
        column = column[: np.count_nonzero(column)]
        hash_indices = row_offsets[: len(column)] + letter_classes.take(column)
        hashes[hash_indices] = (hashes.take(hash_indices) + column) * np.uint32(
            0x9E3779B1
        )
        letter_bits = np.uint64(1) << column % WORD_BITS
        active_seen = seen[:, : len(column)]
        active_seen[1:] |= active_seen[:-1] & letter_bits
        active_seen[0] |= letter_bits
    sketches = np.empty_like(seen[0])
    sketches[order] = (
        seen[0] ^ (seen[1] << 21 | seen[1] >> 43) ^ (seen[2] << 42 | seen[2] >> 22)
    )
    return hashes.reshape(-1, NUM_LETTER_CLASSES).T, sketches


def _drop_singleton_groups(
    members: KeyGroups, is_right: np.ndarray | None
) -> KeyGroups:
    """Sort members by group and then join side, and drop single-member groups."""
    index_bits = len(members.rows).bit_length()
    packed = members.groups >> index_bits + 1 << index_bits + 1 | np.arange(
        len(members.rows), dtype=np.uint64
    )
    if is_right is not None:
        packed |= is_right[members.rows].astype(np.uint64) << index_bits
    packed.sort()
    groups = packed >> index_bits + 1
    same_as_previous = np.concatenate([[False], groups[1:] == groups[:-1], [False]])
    non_singletons = np.flatnonzero(same_as_previous[1:] | same_as_previous[:-1])
    indices = (packed[non_singletons] & (1 << index_bits) - 1).view(np.int64)
    return KeyGroups(
        members.rows[indices],
        mix_hash64(groups[non_singletons]),
        members.skipped[indices],
    )


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> PairBatches:
    """Pair each index ``i`` with every value in ``range(starts[i], starts[i] + counts[i])``, in bounded batches."""
    indices = np.flatnonzero(counts)
    batch_ids = np.cumsum(counts[indices]) // _PAIR_BATCH_SIZE
    for batch in np.split(indices, np.flatnonzero(np.diff(batch_ids)) + 1):
        sizes = counts[batch]
        yield np.repeat(batch, sizes), np.arange(sizes.sum()) + np.repeat(
            starts[batch] + sizes - np.cumsum(sizes), sizes
        )


def _lcs_lengths(
    left: np.ndarray, left_lengths: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's longest common subsequence length, bit-parallel over the left letters (Hyyrö, 2004)."""
    match_masks = (
        np.packbits((right.T[:, :, None] == left).ravel(), bitorder="little")
        .view("<u8")
        .reshape(-1, len(left))
    )
    unmatched = ~np.zeros(len(left), np.uint64)
    for match_mask in (
        match_masks & (np.uint64(1) << left_lengths.astype(np.uint64)) - 1
    ):
        matched = unmatched & match_mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return np.bitwise_count(~unmatched)
