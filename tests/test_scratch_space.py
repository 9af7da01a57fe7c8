"""Tests that the similarity self-join limits disk usage and returns each pair exactly once, using synthetic keys."""

from __future__ import annotations

import random
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, collect_rows
from tests.test_close_keys import (
    generate_borderline_keys,
    create_keys_df,
    filter_matching_pairs,
)
from twinsift import sizing, storage
from twinsift.functions import signatures
from twinsift.functions.edit_search import NUM_LETTER_CLASSES, KeyGroups, ShortKeyIndex
from twinsift.operators import similar


def normalize_pairs(pairs):
    return [tuple(sorted(pair)) for pair in pairs if pair[0] != pair[1]]


def test_short_key_replication_is_bounded_per_shuffle(
    spark, rows_per_task, monkeypatch
):
    rows_per_task(100)
    pairs = normalize_pairs(generate_borderline_keys(600, range(30, 51)))
    keys_df = create_keys_df(spark, [key for pair in pairs for key in pair])
    shuffle_row_counts = []
    original_repartition = type(keys_df).repartitionById

    def record_shuffle_row_count(batches_df, *args):
        shuffle_row_counts.append(
            sum(
                len(pa.ipc.open_stream(batch).read_all())
                for _, batch in collect_rows(batches_df)
            )
        )
        return original_repartition(batches_df, *args)

    monkeypatch.setattr(type(keys_df), "repartitionById", record_shuffle_row_count)
    assert_same_rows(
        similar.find_all_matching_pairs(keys_df, "id").select(
            "first_key", "second_key"
        ),
        filter_matching_pairs(pairs),
    )
    assert max(shuffle_row_counts) < 6 * keys_df.count() < sum(shuffle_row_counts)


def test_long_keys_sharing_only_a_phrase_are_not_materialized_as_pairs(
    spark, monkeypatch
):
    rng = random.Random(1)
    stored_row_counts = []
    original_store = storage._store

    def record_stored_row_count(*args):
        df = original_store(*args)
        if "signature" not in df.columns:
            stored_row_counts.append(df.count())
        return df

    monkeypatch.setattr(storage, "_store", record_stored_row_count)
    phrase = " moved away and asked us to write to the new address only "
    names = [
        "".join(rng.choices(ascii_lowercase + "0123456789", k=rng.randrange(50, 100)))
        for _ in range(200)
    ]
    keys = [name[:20] + phrase + name[20:] for name in names]
    near_duplicates = [f"~{key[1:]}" for key in keys[:20]]
    matches_df = similar.find_all_matching_pairs(
        create_keys_df(spark, keys + near_duplicates), "id"
    )
    assert_same_rows(
        matches_df.select("first_key", "second_key"), zip(keys, near_duplicates)
    )
    assert max(stored_row_counts) < 2 * len(keys)


def test_tiled_comparison_returns_each_pair_once(spark, rows_per_task):
    rows_per_task(60)
    # These characters share their last UTF-8 byte, so letter classes cannot distinguish the keys.
    keys = [f"{chr(0x4E00 + 64 * i)} Lee 198001" for i in range(70)]
    matches_df = similar.find_all_matching_pairs(create_keys_df(spark, keys), "id")
    assert_same_rows(
        matches_df.select("first_key", "second_key"), combinations(keys, 2)
    )


def test_group_hash_collisions_do_not_duplicate_pairs():
    index = ShortKeyIndex(
        pa.array(["Ann Leeson 1980", "Anne Leeson 1980"] * 2),
        np.zeros(256, np.int64),
        91,
    )
    colliding_groups = KeyGroups(
        np.arange(4), np.zeros(4, np.uint64), np.array([0, 0, 1, 1], np.int16)
    )
    assert [
        pair
        for batch in index.close_pairs(colliding_groups, NUM_LETTER_CLASSES, None)
        for pair in zip(*batch)
    ] == [(2, 3)]


def test_letter_count_filter_has_no_false_negatives(spark):
    repeated_char_pairs = [
        ("a" * length, "a" * (length + 2)) for length in range(11, 70)
    ]
    pairs = filter_matching_pairs(
        [*generate_borderline_keys(400, range(51, 200)), *repeated_char_pairs]
    )
    sketches = (signatures.letter_count_sketch(col(name)) for name in ("one", "other"))
    pairs_df = spark.createDataFrame(
        [*pairs, ("a" * 80, "b" * 80), ("a" * 64, "a" * 128)],
        "one string, other string",
    )
    assert_same_rows(
        pairs_df.filter(signatures.sketches_could_match(*sketches, 90)), pairs
    )


def test_rebalances_only_skewed_tables(spark):
    parallelism = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(10_000 * parallelism, numPartitions=parallelism)
    assert sizing.rebalance_if_skewed(balanced_df) is balanced_df
    sizes = (
        sizing.rebalance_if_skewed(balanced_df.filter("id < 10000"))
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(sizes) == 10_000 and max(sizes) <= 2 * 10_000 / parallelism
