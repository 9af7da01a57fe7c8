"""Test that edit-distance joins find every matching pair with few intermediate rows. All keys are synthetic."""

from __future__ import annotations

import random
from itertools import combinations, product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tests import brute_force as plain
from tests.comparing import assert_same_rows, track_join_row_counts, collect_rows
from tests.made_up import write_tables
from twinsift.operators import blocking, similar
from twinsift.plans.pairs import residual_duplicates


def create_keys_df(spark, keys):
    return spark.createDataFrame(list(enumerate(keys)), "id bigint, match_key string")


def generate_borderline_keys(count, lengths):
    """Yield (key, variant) pairs near the maximum edit distance for a match, using a different letter per edit."""
    rng = random.Random(3)
    alphabet = ascii_lowercase + "0123456789éж𝐙"
    for _ in range(count):
        key = rng.choices(alphabet, k=rng.choice(lengths))
        variant = list(key)
        insert_only = rng.random() < 0.5
        for letter in rng.sample(alphabet, len(key) * 18 // 91):
            pos = rng.randrange(len(variant))
            variant[pos : pos + 1] = (
                [letter, variant[pos]] if insert_only or rng.random() < 0.6 else []
            )
        yield "".join(key), "".join(variant)


def filter_matching_pairs(pairs):
    return [pair for pair in pairs if plain.match(*pair)]


def test_two_table_join_avoids_all_pairs_comparison_for_long_keys(spark, monkeypatch):
    rng = random.Random(4)
    join_row_counts = track_join_row_counts(monkeypatch)
    words = ["".join(rng.choices(ascii_lowercase, k=5)) for _ in range(150)]
    register_keys = [" ".join(rng.choices(words, k=30)) for _ in range(300)]
    entry_keys = [f"x{key[3:]}" for key in register_keys[:100]]
    matches_df = blocking.find_matches_between(
        create_keys_df(spark, entry_keys), create_keys_df(spark, register_keys)
    )
    assert_same_rows(matches_df, zip(entry_keys, register_keys))
    assert sum(join_row_counts) < len(entry_keys) * len(register_keys) / 10


@pytest.mark.parametrize("task_size", [100, 500_000])
def test_two_table_join_finds_matches_at_max_edit_distance(
    spark, rows_per_task, task_size
):
    rows_per_task(task_size)
    pairs = list(
        generate_borderline_keys(1_500, range(11, 52 if task_size == 100 else 75))
    )
    entry_keys, register_keys = zip(*pairs)
    assert_same_rows(
        blocking.find_matches_between(
            create_keys_df(spark, entry_keys), create_keys_df(spark, register_keys)
        ),
        filter_matching_pairs(pairs),
    )


def test_two_table_join_handles_keys_with_identical_character_counts(
    spark, rows_per_task
):
    rows_per_task(60)
    rng = random.Random(5)
    keys = sorted({"".join(rng.sample("ab" * 7, 14)) for _ in range(250)})
    matches_df = blocking.find_matches_between(
        create_keys_df(spark, keys[::3]), create_keys_df(spark, keys)
    )
    assert_same_rows(matches_df, filter_matching_pairs(product(keys[::3], keys)))


@pytest.fixture
def signed_lengths(monkeypatch):
    """Record the lengths of all keys that are exploded into one row per signature."""
    lengths, original_signed = set(), similar._signed

    def spy_signed(keys, threshold):
        lengths.update(
            length for (length,) in collect_rows(keys.select(F.length("match_key")))
        )
        return original_signed(keys, threshold)

    monkeypatch.setattr(similar, "_signed", spy_signed)
    return lengths


def test_finds_all_short_key_pairs_without_signature_rows(
    spark, rows_per_task, signed_lengths
):
    rows_per_task(100)
    rng = random.Random(6)
    cluster_keys = sorted(
        {
            f"Ann Leeson 19{rng.randrange(80, 90)}-0{rng.randrange(9)}-1{day % 9}"
            for day in range(150)
        }
    )
    pairs = [
        tuple(sorted(pair)) for pair in generate_borderline_keys(600, range(11, 51))
    ]
    matches_df = similar.find_all_matching_pairs(
        create_keys_df(
            spark, [*cluster_keys, *(key for pair in pairs for key in pair)]
        ),
        "id",
    )
    unequal_pairs = [
        pair for pair in [*pairs, *combinations(cluster_keys, 2)] if pair[0] != pair[1]
    ]
    assert_same_rows(
        matches_df.select("first_key", "second_key"),
        filter_matching_pairs(unequal_pairs),
    )
    assert min(signed_lengths) > 50


def test_finds_residual_duplicates_without_signature_rows(
    spark, tmp_path, signed_lengths
):
    names = ["Catharina", "Emil", "Katharina"]
    shared_fields = {"surname": "Leeson", "date_of_birth": "1980"}
    people = [
        {"rec_id": rec_id, "given_name": name, **shared_fields}
        for rec_id, name in enumerate(names)
    ]
    duplicates_df = residual_duplicates(
        spark, write_tables(tmp_path, {"people": people})
    )
    assert_same_rows(
        duplicates_df.select("first_key", "second_key"),
        [("Catharina Leeson 1980", "Katharina Leeson 1980")],
    )
    assert not signed_lengths


def test_finds_best_matches_for_short_keys_without_signature_rows(
    spark, signed_lengths
):
    pairs = list(generate_borderline_keys(600, range(11, 51)))
    entry_keys, register_keys = zip(*pairs)
    matches_df = similar.find_best_matches(
        create_keys_df(spark, entry_keys),
        "id",
        create_keys_df(spark, register_keys * 2),
        "id",
    ).dropna()
    expected = [(i, i, pair[1]) for i, pair in enumerate(pairs) if plain.match(*pair)]
    assert_same_rows(matches_df.drop("sequence_score"), expected)
    assert min(signed_lengths) > 50
