"""Tests that set sketches never underestimate overlap and give bounds tight enough for pruning."""

from __future__ import annotations

import random
from bisect import bisect_right
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from twinsift.llm.batches import to_list_array
from twinsift.llm.outlines import (
    min_symmetric_difference,
    overlap_upper_bound,
    build_set_sketches,
)


def compute_pair_bounds(spark, pairs):
    """Return the symmetric difference lower bound and the overlap upper bound for each pair of sets."""

    def to_sketch_array(sets):
        tokens = np.array(
            [token for members in sets for token in sorted(members)], np.int64
        )
        counts = np.array(list(map(len, sets)))
        return pa.table(
            {
                "tokens": to_list_array(tokens, counts),
                **build_set_sketches(tokens, counts),
            }
        ).to_struct_array()

    df = spark.createDataFrame(
        pa.table(list(map(to_sketch_array, zip(*pairs))), names=["one", "other"])
    )
    difference = min_symmetric_difference(col("one.bitmap"), col("other.bitmap"))
    return df.select(
        difference, overlap_upper_bound(col("one.tokens"), col("other.stretches"))
    ).collect()


def reference_suffix_bound(left, right):
    left, right = sorted(left), sorted(right)
    ends = [len(right) * quartile // 4 for quartile in range(5)]
    boundaries = [
        (end, bisect_right(left, right[end - 1]) if end else 0) for end in ends
    ]
    return sum(min(np.subtract(upper, lower)) for lower, upper in pairwise(boundaries))


def test_bounds_hold_for_sets_of_all_sizes(spark):
    rng = random.Random(1)
    sizes = [0, 1, 2, 3, 4, 7, 8, 31, 32, 33, 64, 500, 512, 513]
    pairs = [
        (set(rng.sample(range(600), a)), set(rng.sample(range(600), b)))
        for a in sizes
        for b in sizes
    ]
    pairs += [(left, left) for left, _ in pairs]
    for (left, right), (difference, overlap) in zip(
        pairs, compute_pair_bounds(spark, pairs), strict=True
    ):
        assert difference <= len(left ^ right)
        assert len(left & right) <= overlap == reference_suffix_bound(left, right)


def test_bitmap_difference_bound_stays_tight_for_large_sets(spark):
    pairs = [
        (set(range(size)), set(range(size // 8, size + size // 8)))
        for size in (256, 1_024, 5_000, 65_536)
    ]
    for (left, right), (difference, _) in zip(
        pairs, compute_pair_bounds(spark, pairs), strict=True
    ):
        assert 0.75 * len(left ^ right) <= difference <= len(left ^ right)
