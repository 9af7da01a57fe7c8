"""Token set sketches: compact summaries that bound the overlap between two sets.

A sketch has two parts. The *bitmap* toggles one bit per token, so each bit that differs between two bitmaps implies a
token in the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2017). The *segments* (the
``stretches`` column) split the sorted tokens into equal-sized ranges. Splitting another set at the same boundaries
gives the suffix filter: each segment contributes at most the smaller side's token count to the overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    expr,
    get,
    least,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from twinsift.llm.batches import to_list_array, mix_hashes, counts_to_offsets
from twinsift.llm.documents import index_range

SET_SKETCH_SCHEMA = (
    "bitmap array<bigint>, stretches array<struct<last: bigint, length: bigint>>"
)

_NUM_SEGMENTS = 4
# With fewer than two bits per token, collisions cancel out the differences between moderately similar sets.
_TOKENS_PER_WORD = 32


def build_bitmaps(
    tokens: np.ndarray, counts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return the concatenated bitmaps, of ``widths`` words each, for consecutive sets of ``counts`` tokens."""
    bit_indices = (mix_hashes(tokens.astype(np.uint64)) >> 32).astype(
        np.int64
    ) % np.repeat(64 * widths, counts)
    words = np.zeros(widths.sum(), np.int64)
    np.bitwise_xor.at(
        words,
        np.repeat(counts_to_offsets(widths)[:-1], counts) + (bit_indices >> 6),
        1 << (bit_indices & 63),
    )
    return words


def build_set_sketches(tokens: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    """Return the ``SET_SKETCH_SCHEMA`` columns for consecutive sorted sets.

    Bitmap width grows with set size, in powers of two.
    """
    widths = 2 ** np.ceil(np.log2(np.maximum(counts / _TOKENS_PER_WORD, 1))).astype(
        np.int64
    )
    ends = counts[:, None] * np.arange(1, _NUM_SEGMENTS + 1) // _NUM_SEGMENTS
    lengths = np.diff(ends, prepend=0)
    last_tokens = tokens[(counts_to_offsets(counts)[:-1, None] + ends - 1)[lengths > 0]]
    segments = pa.StructArray.from_arrays(
        [last_tokens, lengths[lengths > 0]], ["last", "length"]
    )
    return {
        "bitmap": to_list_array(build_bitmaps(tokens, counts, widths), widths),
        "stretches": to_list_array(segments, np.count_nonzero(lengths, axis=1)),
    }


def min_symmetric_difference(left_bitmap: Column, right_bitmap: Column) -> Column:
    """Return a lower bound on the symmetric difference size. The wider bitmap is XOR-folded to the narrower width."""
    width = least(size(left_bitmap), size(right_bitmap))

    def fold_bitmap(words: Column) -> Column:
        def fold_word(index: Column) -> Column:
            source_indices = sequence(index, size(words) - 1, width)
            return aggregate(
                source_indices,
                lit(0).cast("bigint"),
                lambda acc, i: acc.bitwiseXOR(words[i]),
            )

        return when(size(words) == width, words).otherwise(
            transform(index_range(width), fold_word)
        )

    diff_counts = zip_with(
        fold_bitmap(left_bitmap),
        fold_bitmap(right_bitmap),
        lambda x, y: bit_count(x.bitwiseXOR(y)),
    )
    return aggregate(diff_counts, lit(0), lambda acc, x: acc + x)


def overlap_upper_bound(tokens: Column, segments: Column) -> Column:
    """Return an upper bound on the overlap between sorted ``tokens`` and the set summarized by ``segments``."""

    def add_segment(acc: Column, segment: Column) -> Column:
        overlap = acc["overlap"] + least(segment["length"], segment["end"] - acc["end"])
        return struct(segment["end"].alias("end"), overlap.alias("overlap"))

    with_ends = transform(
        segments,
        lambda segment: segment.withField(
            "end", _count_tokens_up_to(tokens, segment["last"])
        ),
    )
    return aggregate(with_ends, expr("struct(0 AS end, 0L AS overlap)"), add_segment)[
        "overlap"
    ]


def _count_tokens_up_to(tokens: Column, max_token: Column) -> Column:
    """Count the sorted tokens less than or equal to ``max_token``, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(get(tokens, next_count - 1) <= max_token, next_count).otherwise(
            count
        )

    return aggregate(
        sequence(log2(size(tokens) + 1).cast("int"), lit(0), lit(-1)), lit(0), advance
    )
