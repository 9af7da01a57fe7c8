"""Tests for sequence and token set scores, the match rule and similarity signatures."""

from __future__ import annotations

import random
from itertools import combinations, product
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col

from tests import brute_force as plain
from tests.comparing import assert_same_rows, track_join_row_counts, collect_rows
from tests.made_up import write_tables
from twinsift.functions import scoring
from twinsift.functions.signatures import similarity_signatures
from twinsift.functions.similarity import keys_match, sequence_score, token_set_score
from twinsift.operators import blocking
from twinsift.plans.linking import approx_best_match
from twinsift.plans.pairs import approx_all_matching_pairs, residual_duplicates

FIRST, SECOND = "first", "second"
LETTERS = "aabbe  _-Zé0İΣж𝐙\0"
IDEOGRAPHS = "".join(map(chr, range(0x4E00, 0x4F00)))


def generate_edited_pairs(count, lengths, most_edits, seed=1):
    """Yield random strings, each paired with a copy modified by single-character insertions and deletions."""
    rng = random.Random(seed)
    for _ in range(count):
        original = rng.choices(LETTERS, k=rng.choice(lengths))
        edited = list(original)
        for _ in range(rng.randint(0, most_edits)):
            index = rng.randint(0, len(edited))
            edited[index : index + 1] = rng.choice(
                [[], [rng.choice(LETTERS), *edited[index : index + 1]]]
            )
        yield "".join(original), "".join(edited)


def test_scores_match_known_values(spark):
    expected = [
        ("", "", 100, 0),
        ("---", "---", 100, 0),
        ("é", "é", 100, 0),
        ("иван", "иван", 100, 100),
        ("john smith", "smith john", 50, 100),
        ("John Smith", "john smith", 80, 100),
        ("a b c", "a b", 75, 100),
        ("zoé adams", "zoe adams", 88.8889, 94),
        ("ivan иван", "ivan", 61.5385, 100),
        ("x_y", "x y", 66.6667, 67),
        ("tide", "diet", 25, 25),
        ("diet", "tide", 50, 50),
        ("a", None, None, None),
        (None, "a", None, None),
    ]
    first, second = col(FIRST), col(SECOND)
    pairs_df = spark.createDataFrame([row[:2] for row in expected], [FIRST, SECOND])
    scored_df = pairs_df.select(
        "*", F.round(sequence_score(first, second), 4), token_set_score(first, second)
    )
    assert collect_rows(scored_df) == expected


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text(LETTERS, max_size=14), st.text(LETTERS, max_size=14)),
        max_size=20,
    )
)
def test_batch_scores_match_reference(pairs):
    first_keys = [first for first, _ in pairs] * 8
    second_keys = [second for _, second in pairs] * 8
    assert scoring.sequence_scores(first_keys, second_keys).tolist() == list(
        map(plain.sequence_score, first_keys, second_keys)
    )
    assert scoring.token_set_scores(first_keys, second_keys).tolist() == list(
        map(plain.token_set_score, first_keys, second_keys)
    )


def test_batch_scores_match_reference_around_autojunk_threshold():
    first_keys, second_keys = zip(
        *generate_edited_pairs(150, [60, 130, 195, 199, 200, 203, 500], most_edits=12)
    )
    assert scoring.sequence_scores(first_keys, second_keys).tolist() == list(
        map(plain.sequence_score, first_keys, second_keys)
    )
    assert scoring.token_set_scores(first_keys, second_keys).tolist() == list(
        map(plain.token_set_score, first_keys, second_keys)
    )


def test_keys_match_short_circuits_preserve_results(spark):
    """Check each pair at the highest threshold it passes and the lowest it fails."""
    cases = []
    for first, second in map(
        sorted, generate_edited_pairs(1_500, range(40), most_edits=6)
    ):
        min_score = int(min(plain.scores(first, second)))
        cases += [
            (first, second, min_score - 1, True),
            (first, second, min_score, False),
        ]
    pairs_df = spark.createDataFrame(cases, [FIRST, SECOND, "threshold", "expected"])
    result_df = pairs_df.withColumn(
        "found", keys_match(col(FIRST), col(SECOND), col("threshold"))
    )
    assert collect_rows(result_df.filter("found != expected")) == []


@pytest.mark.parametrize(
    ("count", "lengths", "most_edits"), [(4_000, range(45), 10), (100, [400], 20)]
)
def test_matching_keys_share_a_signature(spark, count, lengths, most_edits):
    similar_pairs = [
        pair
        for pair in generate_edited_pairs(count, lengths, most_edits)
        if plain.scores(*pair)[0] >= 91
    ]
    shares_signature = arrays_overlap(
        *(similarity_signatures(col(side), 90) for side in (FIRST, SECOND))
    )
    false_negatives = collect_rows(
        spark.createDataFrame(similar_pairs, [FIRST, SECOND]).filter(~shares_signature)
    )
    assert all(len(first) != len(second) for first, second in false_negatives)
    assert len(false_negatives) <= 0.005 * len(similar_pairs)


def test_recall_meets_target_across_key_lengths(spark, tmp_path):
    """Each copy has as many evenly spaced typos as a match allows. The first typo makes it sort far from its original."""
    rng = random.Random(6)
    true_pairs_by_length = {length: set() for length in (30, 60, 85, 125, 400)}
    for length, true_pairs in true_pairs_by_length.items():
        while len(true_pairs) < 60:
            # At 200+ characters, the sequence score ignores frequent characters (autojunk), so long keys need rare ones.
            name = rng.choices(
                ascii_lowercase + IDEOGRAPHS * (length > 200), k=length - 4
            )
            edited, num_typos = list(name), length * 9 // 100
            for index in range(
                0, len(name) // num_typos * num_typos, len(name) // num_typos
            ):
                edited[index] = rng.choice(ascii_lowercase.replace(name[index], ""))
            keys = sorted("".join(letters) + " x y" for letters in (name, edited))
            if plain.match(*keys):
                true_pairs.add(tuple(keys))

    def build_person_rows(keys, id_column):
        shared_fields = {"surname": "x", "date_of_birth": "y"}
        return [
            {id_column: i, "given_name": key[:-4], **shared_fields}
            for i, key in enumerate(keys)
        ]

    first_keys, second_keys = zip(*sorted(set().union(*true_pairs_by_length.values())))
    self_join_dir = write_tables(
        tmp_path / "together",
        {"people": build_person_rows(first_keys + second_keys, "rec_id")},
    )
    linkage_tables = {
        "enrolments": build_person_rows(first_keys, "enrolment_id"),
        "people": build_person_rows(second_keys, "rec_id"),
    }
    linkage_dir = write_tables(tmp_path / "apart", linkage_tables)
    self_joins = approx_all_matching_pairs, residual_duplicates
    results = [
        {row[:2] for row in collect_rows(query(spark, self_join_dir))}
        for query in self_joins
    ]
    results.append(
        {
            (first_keys[row[0]], row[2])
            for row in collect_rows(approx_best_match(spark, linkage_dir))
        }
    )
    assert (
        min(
            len(true_pairs & result) / len(true_pairs)
            for true_pairs in true_pairs_by_length.values()
            for result in results
        )
        >= 0.95
    )


@pytest.mark.parametrize("threshold", [-1, 50, 80, 90, 97])
def test_find_blocked_pairs_returns_all_matches(spark, threshold):
    edited_pairs = [
        *generate_edited_pairs(900, [*range(60), 120], most_edits=7),
        *generate_edited_pairs(300, [51, 80, 190], most_edits=30),
    ]
    rows = [(block, key) for block, pair in enumerate(edited_pairs) for key in pair]
    matches_df = blocking.find_blocked_pairs(
        spark.createDataFrame(rows, "block int, match_key string"), ["block"], threshold
    )
    candidate_pairs = [
        (block, *sorted(pair))
        for block, pair in enumerate(edited_pairs)
        if pair[0] != pair[1]
    ]
    expected = [row for row in candidate_pairs if plain.match(*row[1:], threshold)]
    assert_same_rows(matches_df.select("block", "first_key", "second_key"), expected)


@pytest.mark.parametrize(("opening", "letters"), [("Baby girl of ", 10), ("", 131)])
def test_large_block_avoids_all_pairs_comparison(spark, monkeypatch, opening, letters):
    rng = random.Random(7)
    join_row_counts = track_join_row_counts(monkeypatch)
    keys = [
        f"{opening}{''.join(rng.choices(ascii_lowercase, k=letters))} Unknown 1900-01-01"
        for _ in range(2_000)
    ]
    blocking.find_blocked_pairs(
        spark.createDataFrame(
            [(1, key) for key in keys], "block int, match_key string"
        ),
        ["block"],
    )
    assert join_row_counts[0] < len(keys) ** 2 / 10


@pytest.mark.parametrize(("length", "count"), [(56, 400), (80, 200), (150, 100)])
def test_near_identical_keys_are_joined_about_once_per_pair(
    spark, monkeypatch, length, count
):
    rng = random.Random(8)
    join_row_counts = track_join_row_counts(monkeypatch)
    shared_text = " on ward seven, " + " ".join(
        "".join(rng.choices(ascii_lowercase, k=5)) for _ in range(20)
    )
    names = ("".join(rng.choices(ascii_lowercase, k=10)) for _ in range(count))
    keys = sorted(
        f"Baby girl of {name}{shared_text[: length - 42]} Unknown 1900-01-01"
        for name in names
    )
    keys_df = spark.createDataFrame(
        [(1, key) for key in keys], "block int, match_key string"
    )
    matches_df = blocking.find_blocked_pairs(keys_df, ["block"]).select(
        "first_key", "second_key"
    )
    assert_same_rows(
        matches_df, [pair for pair in combinations(keys, 2) if plain.match(*pair)]
    )
    assert join_row_counts[0] < 0.65 * count**2


@pytest.mark.parametrize("threshold", [50, 80, 90, 97])
def test_signature_join_finds_all_matches_between_tables(spark, threshold):
    edited_pairs = [
        *generate_edited_pairs(120, [*range(60), 120], most_edits=7),
        *generate_edited_pairs(30, [51, 80, 190], most_edits=30),
    ]
    left_keys, right_keys = (
        {*side, "on both sides", "on both side", "--"} for side in zip(*edited_pairs)
    )
    dfs = (
        spark.createDataFrame(zip(keys), "match_key string")
        for keys in (left_keys, right_keys)
    )
    expected = [
        pair for pair in product(left_keys, right_keys) if plain.match(*pair, threshold)
    ]
    assert_same_rows(blocking.find_matches_between(*dfs, threshold), expected)
