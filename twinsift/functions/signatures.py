"""Locality-sensitive signatures: values that similar keys share and others rarely do, for use as equi-join keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
)

# Every character is hashed to a bit vector, and projection p keeps those whose dot product with p is odd,
# about half of them. Any d vectors are orthogonal to one of the first 2^(d+1) - 1 projections, which therefore
# deletes them all (a covering family; Pagh, "Locality-sensitive hashing without false negatives", 2016).
_VECTOR_BITS = 10
MAX_COVERED_EDITS = _VECTOR_BITS - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A shingle spans this many edits in the lowest-scoring match. About one projection in 2^7.5 then deletes them and
# selects that shingle in both keys, so the false negative rate for such pairs is under 1% across 1,023 projections.
_EDITS_PER_SHINGLE = 6.5
_MAX_SHINGLE_LENGTH = 64
_HASH_BATCH_SIZE = 2**16

# Characters are bucketed by code point modulo the number of counters, with four counters per 64-bit word. A counter
# fills with ones and then with zeros, so that every increment flips one bit (a Johnson counter).
_COUNTER_WORDS = 8
_NUM_COUNTERS = 4 * _COUNTER_WORDS
_COUNTER_STATES = (0xFFFF << np.arange(32) >> 16).astype(np.uint16)


def similarity_signatures(key: Column, threshold: int) -> Column:
    """Return an array of hashes such that matching keys share at least one.

    A shared hash is guaranteed up to ``MAX_COVERED_EDITS`` edits and highly likely beyond that.

    Each projection deletes about half of the alphabet from the key and uses the minimum shingle hash (MinHash) of the
    remainder as its signature. A projection that deletes all edited characters makes two keys identical, and one that
    deletes those around the minimum shingle still gives them the same signature. Matches have a bounded edit rate, so
    the probability of this doesn't decrease with key length.
    """
    percent = _min_match_percent(threshold)
    max_edits = floor(length(key) * 2.0 * (100 - percent) / percent)
    # Each retained character represents two key characters, each contributing twice the unmatched fraction in edits.
    edits_per_retained_char = 4 * max(100 - percent, 1) / 100
    shingle_length = min(
        int(_EDITS_PER_SHINGLE / edits_per_retained_char), _MAX_SHINGLE_LENGTH
    )
    return _projection_signatures(key, max_edits, shingle_length)


def covering_signatures(key: Column, max_edits: Column) -> Column:
    """Return an array of hashes such that keys within ``max_edits`` (capped at ``MAX_COVERED_EDITS``) share one."""
    return _projection_signatures(key, max_edits, _MAX_SHINGLE_LENGTH)


def allowed_edits(left_length: Column, right_length: Column, threshold: int) -> Column:
    """Return the maximum edit distance between matching keys of these lengths, or null if no match is possible."""
    total_length = left_length.cast("bigint") + right_length
    min_matched = ceil(total_length * max(threshold + 1, 0) / 200)
    return when(
        min_matched <= least(left_length, right_length), total_length - 2 * min_matched
    )


def letter_count_sketch(key: Column) -> Column:
    """Return a compact sketch of a long key: its ``length`` and its letter ``counts`` packed into 64-bit words."""

    def count_letters(keys: pa.Array) -> pa.Array:
        texts = keys.to_numpy(zero_copy_only=False)
        row_indices = np.repeat(
            np.arange(len(texts)), np.fromiter(map(len, texts), dtype=np.int64)
        )
        buckets = (
            np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
            % _NUM_COUNTERS
        )
        counts = np.bincount(
            row_indices * _NUM_COUNTERS + buckets, minlength=len(texts) * _NUM_COUNTERS
        )
        packed_counts = _COUNTER_STATES[counts % len(_COUNTER_STATES)].view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * _COUNTER_WORDS, packed_counts
        )

    return struct(
        length(key).alias("length"),
        arrow_udf(count_letters, "array<bigint>")(key).alias("counts"),
    )


def sketches_could_match(left: Column, right: Column, threshold: int) -> Column:
    """Prefilter pairs by ``letter_count_sketch``. Each edit flips one bit, so there are no false negatives."""
    hamming_distance = sum(
        bit_count(left["counts"][i].bitwiseXOR(right["counts"][i]))
        for i in range(_COUNTER_WORDS)
    )
    return hamming_distance <= allowed_edits(left["length"], right["length"], threshold)


def qgrams_and_max_missing(key: Column, threshold: int) -> tuple[Column, Column]:
    """Return a key's distinct q-grams and the maximum number of them that can be missing from a matching key.

    Each unmatched character in this key breaks up to q of its q-grams, and each one in the other key up to q - 1.
    """
    percent = _min_match_percent(threshold)
    key_edit_rate = 2 * (100 - percent) / (200 - percent)
    other_edit_rate = 2 * (100 - percent) / percent
    q = min(max(int(0.7 / max(key_edit_rate, 0.1)), 2), 4)
    starts = sequence(lit(1), greatest(length(key) - q + 1, lit(1)))
    qgrams = array_distinct(transform(starts, lambda start: substring(key, start, q)))
    return qgrams, floor(
        greatest(length(key), lit(1))
        * max(q * key_edit_rate, (q - 1) * other_edit_rate)
        + 1e-9
    )


def _min_match_percent(threshold: int) -> int:
    return min(max(threshold + 1, 1), 100)


def _projection_signatures(
    key: Column, max_edits: Column, shingle_length: int
) -> Column:
    def hash_batch(keys: pa.Array, covered_edits: pa.Array) -> pa.Array:
        texts = keys.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, texts), dtype=np.int64)
        projection_counts = 2 ** (covered_edits.to_numpy() + 1) - 1
        offsets = np.concatenate([[0], np.cumsum(projection_counts)])
        hashes = np.zeros(offsets[-1], dtype=np.uint64)
        for count in np.unique(projection_counts[projection_counts > 0]):
            group = np.flatnonzero(projection_counts == count)
            for rows in np.array_split(
                group[np.argsort(-lengths[group])],
                len(group) * count // _HASH_BATCH_SIZE + 1,
            ):
                hashes[offsets[rows, None] + np.arange(count)] = _minhash_shingles(
                    texts[rows], count, shingle_length
                )
        return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

    return arrow_udf(hash_batch, "array<bigint>")(
        key, least(coalesce(max_edits, lit(-1)), lit(MAX_COVERED_EDITS))
    )


def _minhash_shingles(
    texts: np.ndarray, num_projections: int, shingle_length: int
) -> np.ndarray:
    """Return the minimum shingle hash of each string under each projection.

    ``texts`` must be sorted longest first. A projected string shorter than one shingle is hashed in full.
    """
    projections = np.arange(1, num_projections + 1, dtype=np.uint16)
    lengths = np.fromiter(map(len, texts), dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    char_hashes = mix_hash64(
        mix_hash64(
            np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
            + np.uint64(1)
        )
    )
    # Rolling hash: each retained character shifts the earlier ones left until they overflow out of the word.
    shift = 64 // shingle_length
    char_hashes <<= np.uint64(64 - shift * shingle_length)

    rolling_hashes = np.zeros((len(texts), num_projections), np.uint64)
    min_hashes = rolling_hashes.copy()
    retained_counts = np.zeros(rolling_hashes.shape, np.int32)
    salts = mix_hash64(projections.astype(np.uint64))
    for position in range(lengths[0]):
        rows = slice(np.count_nonzero(lengths > position))
        char_hash = char_hashes[starts[rows] + position, None]
        is_retained = (
            np.bitwise_count(
                (char_hash >> np.uint64(64 - _VECTOR_BITS)).astype(np.uint16)
                & projections
            )
            & 1
        )
        rolling_hashes[rows] <<= is_retained * np.uint8(shift)
        rolling_hashes[rows] += is_retained * char_hash
        retained_counts[rows] += is_retained
        if position + 1 >= shingle_length:
            shingle_hash = mix_hash64(rolling_hashes[rows] ^ salts)
            min_hashes[rows] = np.where(
                retained_counts[rows] > shingle_length,
                np.minimum(min_hashes[rows], shingle_hash),
                shingle_hash,
            )
    return np.where(
        retained_counts > shingle_length, min_hashes, mix_hash64(rolling_hashes ^ salts)
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    product = values * _HASH_MULTIPLIER
    return (product ^ product >> np.uint64(32)) * _HASH_MULTIPLIER
