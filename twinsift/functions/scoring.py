"""Sequence and token-set scores for a batch of string pairs. Runs inside Spark tasks; see ``similarity``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np

# At this length and above, difflib's autojunk heuristic excludes frequent characters from its Ratcliff/Obershelp search.
_LONG_TEXT_LENGTH = 200
# Minimum number of pairs for which vectorization outweighs the array setup cost.
_MIN_PAIRS_TO_VECTORIZE = 8
# Number of character comparisons held in memory at once.
_CELLS_PER_SLICE = 1 << 21
_PAIRS_PER_STEP = 50_000

_LATIN_1_SUPPLEMENT = re.compile("[\x80-\xff]")
_NON_WORD = re.compile(r"\W")


def sequence_scores(
    left_texts: Sequence[str], right_texts: Sequence[str]
) -> np.ndarray:
    """Return the Ratcliff/Obershelp similarity, from 0 to 100, of each pair of strings."""
    left_lengths = _lengths(left_texts)
    right_lengths = _lengths(right_texts)
    widths = np.maximum(left_lengths, right_lengths) // 8 * 8 + 8
    match_counts = np.zeros(len(left_texts))
    for width in np.unique(widths):
        pair_indices = np.flatnonzero(widths == width)
        if width > _LONG_TEXT_LENGTH or len(pair_indices) < _MIN_PAIRS_TO_VECTORIZE:
            matchers = (
                SequenceMatcher(None, left_texts[i], right_texts[i])
                for i in pair_indices
            )
            match_counts[pair_indices] = [
                sum(block.size for block in matcher.get_matching_blocks())
                for matcher in matchers
            ]
            continue
        for batch in np.array_split(
            pair_indices, len(pair_indices) * width * width // _CELLS_PER_SLICE + 1
        ):
            left = _to_code_points(
                [left_texts[i] for i in batch], left_lengths[batch], width, padding=-1
            )
            right = _to_code_points(
                [right_texts[i] for i in batch], right_lengths[batch], width, padding=-2
            )
            match_counts[batch] = _count_matched_characters(left, right)
    total_lengths = left_lengths + right_lengths
    return (
        np.where(
            total_lengths > 0, 2.0 * match_counts / np.maximum(total_lengths, 1), 1.0
        )
        * 100
    )


def token_set_scores(
    left_texts: Sequence[str], right_texts: Sequence[str]
) -> np.ndarray:
    """Return the token-set similarity, an integer from 0 to 100, of each pair of strings.

    Each string is rewritten as the sorted shared tokens, followed by its remaining sorted tokens. The score is
    the highest pairwise similarity among the two rewritten strings and their shared prefix.
    """
    token_sets = {text: _word_set(text) for text in {*left_texts, *right_texts}}
    scores = np.zeros(len(left_texts))
    pair_indices = []
    shared_lengths = []
    left_sorted = []
    right_sorted = []
    for i, (left_tokens, right_tokens) in enumerate(
        zip(map(token_sets.get, left_texts), map(token_sets.get, right_texts))
    ):
        if left_tokens <= right_tokens or right_tokens <= left_tokens:
            scores[i] = 100 if left_tokens and right_tokens else 0
            continue
        shared_tokens = sorted(left_tokens & right_tokens)
        pair_indices.append(i)
        shared_lengths.append(len(" ".join(shared_tokens)))
        left_sorted.append(" ".join(shared_tokens + sorted(left_tokens - right_tokens)))
        right_sorted.append(
            " ".join(shared_tokens + sorted(right_tokens - left_tokens))
        )
    # The shared prefix matches both rewritten strings in full, so it scores highest against the shorter one.
    prefix_lengths = np.array(shared_lengths)
    prefix_scores = (
        2.0
        * prefix_lengths
        / (prefix_lengths + np.minimum(_lengths(left_sorted), _lengths(right_sorted)))
        * 100
    )
    scores[pair_indices] = np.maximum(
        prefix_scores, sequence_scores(left_sorted, right_sorted)
    )
    return np.rint(scores).astype(np.int32)


def apply_match_rule(
    left_texts: Sequence[str],
    right_texts: Sequence[str],
    thresholds: int | Sequence[int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the match mask and both scores. The token-set score is only computed if the sequence score passes."""
    sequence_score = sequence_scores(left_texts, right_texts)
    is_candidate = np.floor(sequence_score) > thresholds
    candidates = np.flatnonzero(is_candidate)
    token_set_score = np.zeros(len(left_texts), dtype=np.int32)
    token_set_score[candidates] = token_set_scores(
        [left_texts[i] for i in candidates], [right_texts[i] for i in candidates]
    )
    return (
        is_candidate & (token_set_score > thresholds),
        sequence_score,
        token_set_score,
    )


def count_following_matches(
    anchors: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray,
    limits: np.ndarray,
    threshold: int,
) -> np.ndarray:
    """Count each anchor's consecutive matches in ``keys[start:limit]``, stopping at the first mismatch.

    All anchors advance together, so each iteration scores one batch. The step size grows with the run length,
    while the batch size stays bounded.
    """
    cursors = starts.copy()
    active = np.flatnonzero(starts < limits)
    step = 1
    while active.size:
        sizes = np.minimum(
            limits[active] - cursors[active],
            max(step, _MIN_PAIRS_TO_VECTORIZE // active.size),
        )
        group_starts = np.cumsum(sizes) - sizes
        anchor_indices = np.repeat(active, sizes)
        offsets = np.arange(sizes.sum()) - np.repeat(group_starts, sizes)
        is_match = apply_match_rule(
            anchors[anchor_indices], keys[cursors[anchor_indices] + offsets], threshold
        )[0]
        match_counts = np.minimum.reduceat(
            np.where(is_match, np.repeat(sizes, sizes), offsets), group_starts
        )
        cursors[active] += match_counts
        active = active[(match_counts == sizes) & (cursors[active] < limits[active])]
        step = min(2 * step, _PAIRS_PER_STEP // max(active.size, 1) + 1)
    return cursors - starts


def _word_set(text: str) -> frozenset[str]:
    return frozenset(
        _NON_WORD.sub(" ", _LATIN_1_SUPPLEMENT.sub("", text)).lower().split()
    )


def _lengths(texts: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))


def _to_code_points(
    texts: list[str], lengths: np.ndarray, width: int, padding: int
) -> np.ndarray:
    code_points = (
        np.array(texts, dtype=f"U{width}").view(np.int32).reshape(len(texts), width)
    )
    code_points[np.arange(width) >= lengths[:, None]] = padding
    return code_points


def _find_common_substrings(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return every maximal common substring as (pair index, start in left, start in right, length), grouped by pair.

    These are the diagonal runs in the equality matrix. Every string ends in padding, which terminates each run.
    """
    width = left.shape[1]
    diagonal_stride = width + 1
    is_equal = (left[:, :, None] == right[:, None, :]).ravel()
    is_run_start = is_equal.copy()
    is_run_start[diagonal_stride:] &= ~is_equal[:-diagonal_stride]
    run_starts = np.flatnonzero(is_run_start).astype(np.int32)
    lengths = np.ones(len(run_starts), dtype=np.int32)
    active = np.flatnonzero(is_equal[run_starts + diagonal_stride])
    while active.size:
        lengths[active] += 1
        active = active[
            is_equal[run_starts[active] + lengths[active] * diagonal_stride]
        ]
    return (
        run_starts // (width * width),
        run_starts // width % width,
        run_starts % width,
        lengths,
    )


def _count_matched_characters(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matched characters of all pairs at once.

    Repeatedly takes the longest, earliest common substring and trims the others to lie before or after it.
    """
    pair_indices, start_left, start_right, lengths = _find_common_substrings(
        left, right
    )
    match_counts = np.zeros(len(left), dtype=np.int32)
    while pair_indices.size:
        group_starts = np.flatnonzero(np.diff(pair_indices, prepend=-1))
        # Each start offset fits in a byte, so one packed integer ranks by length, then left start, then right start.
        best = np.minimum.reduceat(
            -lengths << 16 | start_left << 8 | start_right, group_starts
        )
        match_counts[pair_indices[group_starts]] -= best >> 16

        best = np.repeat(best, np.diff(group_starts, append=pair_indices.size))
        gap_left = (best >> 8 & 0xFF) - start_left
        gap_right = (best & 0xFF) - start_right
        min_gap = np.minimum(gap_left, gap_right)
        overlap = np.where(
            min_gap > 0,
            0,
            np.maximum(np.maximum(gap_left, gap_right) - (best >> 16), 0),
        )
        lengths = np.where(min_gap > 0, np.minimum(lengths, min_gap), lengths - overlap)
        non_empty = np.flatnonzero(lengths > 0)
        pair_indices = pair_indices[non_empty]
        lengths = lengths[non_empty]
        overlap = overlap[non_empty]
        start_left = start_left[non_empty] + overlap
        start_right = start_right[non_empty] + overlap
    return match_counts
