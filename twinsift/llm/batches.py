"""Arrow and NumPy helpers for the steps that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20
# Charged to every text, so that a slice of tiny texts stays small too.
_ROW_OVERHEAD_BYTES = 128


def slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into row ranges of about ``size`` bytes, which bounds the working memory. No text is split."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(mark_run_starts(ends // size))
    return pairwise([*starts.tolist(), len(texts)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into smaller ones with about ``size`` bytes in a text column."""
    for batch in batches:
        for start, end in slice_bounds(batch[column], size):
            yield batch.slice(start, end - start)


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space.

    Returns the number of words in each text, all words in order as positions in a vocabulary, and that vocabulary.
    """
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    counts = np.bincount(
        pc.list_parent_indices(pieces).filter(filled).to_numpy(), minlength=len(texts)
    )
    coded = words.filter(filled).dictionary_encode()
    return counts, coded.indices.to_numpy(), coded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            words.cast(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 32
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Mark the elements that differ from the one before them."""
    starts = np.ones(len(values), dtype=bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def counts_to_offsets(counts: Iterable[int]) -> np.ndarray:
    """Return where consecutive groups of the given sizes start, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, counts: Iterable[int]) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )
