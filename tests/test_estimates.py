"""Test that estimates, samples and approximate searches stay within their stated error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest

from tests.brute_force import (
    DUPLICATE,
    KEY_COLUMNS,
    key_of,
    level_counts,
    match,
    scores,
)
from tests.comparing import collect_rows
from tests.expected import Expected, group_rows
from tests.made_up import write_tables
from twinsift.operators.estimates import estimate_duplicate_share
from twinsift.plans import estimates, linking, pairs, sets
from twinsift.plans.register import read_keyed_people


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, odd_dir, data_root, rows_per_task):
    if request.param == "odd":
        rows_per_task(100)
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def find_all_matches(left_keys, right_keys):
    """Yield every matching (left, right) key pair, pruning pairs that share too few characters to score 91."""
    char_counts = map(Counter, [*left_keys, *right_keys])
    multisets = [
        [(char, n) for char, count in counts.items() for n in range(count)]
        for counts in char_counts
    ]
    vocabulary = {
        item: index
        for index, item in enumerate(
            {item for multiset in multisets for item in multiset}
        )
    }
    char_matrix = np.zeros((len(multisets), len(vocabulary)), dtype=np.float32)
    for row, multiset in enumerate(multisets):
        char_matrix[row, [vocabulary[item] for item in multiset]] = 1
    left = char_matrix[: len(left_keys)]
    right = char_matrix[len(left_keys) :]
    for start in range(0, len(left_keys), 1_000):
        batch = left[start : start + 1_000]
        for i, j in np.argwhere(
            2 * batch @ right.T >= 0.9 * (batch.sum(1)[:, None] + right.sum(1))
        ):
            if match(left_keys[start + i], right_keys[j]):
                yield left_keys[start + i], right_keys[j]


def assert_precision_and_recall(result_df, keys):
    true_pairs = {
        (*pair, *scores(*pair))
        for pair in find_all_matches(keys, keys)
        if pair[0] < pair[1]
    }
    actual = collect_rows(result_df)
    assert len(actual) == len(set(actual)) and set(actual) <= true_pairs
    assert len(actual) >= 0.9 * len(true_pairs) > 0


def test_all_matching_pairs(spark, data_dir):
    assert_precision_and_recall(
        pairs.approx_all_matching_pairs(spark, data_dir), Expected(data_dir).keys
    )


def test_all_matching_pairs_in_dense_cluster_of_borderline_matches(spark, tmp_path):
    rng = random.Random(4)
    birth_dates = (
        date(1950, 1, 1) + timedelta(rng.randrange(9_000)) for _ in range(200)
    )
    same_name_rows = [
        {
            "rec_id": rec_id,
            "given_name": "Wilhelmina",
            "surname": "van Smithers",
            "date_of_birth": str(birth_date),
        }
        for rec_id, birth_date in enumerate(birth_dates)
    ]
    input_dir = write_tables(tmp_path, {"people": same_name_rows})
    assert_precision_and_recall(
        pairs.approx_all_matching_pairs(spark, input_dir), Expected(input_dir).keys
    )


def test_residual_duplicates_finds_matches_remaining_after_deduplication(
    spark, odd_dir
):
    deduplicated_keys = sorted(
        {row["key"] for row in Expected(odd_dir).labelled if row["level"] != DUPLICATE}
    )
    assert_precision_and_recall(
        pairs.residual_duplicates(spark, odd_dir), deduplicated_keys
    )


def test_best_match_finds_all_exact_matches_and_most_best_fuzzy_matches(
    spark, data_dir
):
    expected = Expected(data_dir)
    entry_keys = {
        row["enrolment_id"]: key_of(row) for row in expected.table("enrolments")
    }
    first_id_by_key = {row["key"]: row["rec_id"] for row in reversed(expected.labelled)}
    matches = group_rows(
        find_all_matches(sorted(set(entry_keys.values())), expected.keys),
        lambda pair: pair[0],
    )
    actual = collect_rows(linking.approx_best_match(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(entry_keys)

    is_best = []
    for entry_id, rec_id, matched_key, score in actual:
        key = entry_keys[entry_id]
        if matched_key is not None:
            assert (key, matched_key) in matches[key]
            assert (rec_id, score) == (
                first_id_by_key[matched_key],
                scores(key, matched_key)[0],
            )
        if (key, key) in matches[key]:
            assert matched_key == key
        elif matches[key]:
            is_best.append(score == max(scores(*pair)[0] for pair in matches[key]))
    assert sum(is_best) >= 0.9 * len(is_best) > 0


def test_duplicate_share_is_exact_when_sample_covers_table(spark, odd_dir):
    labelled_rows = Expected(odd_dir).labelled
    expected_share = level_counts(labelled_rows)[1] / len(labelled_rows)
    assert collect_rows(estimates.approx_duplicate_share(spark, odd_dir)) == [
        (len(labelled_rows), expected_share, len(labelled_rows) - 1)
    ]


def test_sampled_duplicate_share_is_within_tolerance_and_deterministic(
    spark, data_root
):
    labelled_rows = Expected(data_root / "sf0.01").labelled
    keyed_df = read_keyed_people(spark, str(data_root / "sf0.01"))
    estimate = estimate_duplicate_share(keyed_df, "rec_id", max_pairs=6_000).first()
    assert estimate.total_rows == len(labelled_rows) and estimate.pairs_scored <= 6_000
    assert estimate.duplicate_share == pytest.approx(
        level_counts(labelled_rows)[1] / len(labelled_rows), abs=0.02
    )
    assert (
        estimate_duplicate_share(
            keyed_df.repartition(3), "rec_id", max_pairs=6_000
        ).first()
        == estimate
    )


def test_key_counts_per_source(spark, data_dir):
    rows_by_source = group_rows(Expected(data_dir).people, lambda row: row["source_id"])
    actual = collect_rows(estimates.approx_duplicate_counts(spark, data_dir))
    assert Counter(row[0] for row in actual) == Counter(rows_by_source.keys())
    for source_id, row_count, key_count, duplicate_count in actual:
        assert (row_count, duplicate_count) == (
            len(rows_by_source[source_id]),
            row_count - key_count,
        )
        assert key_count == pytest.approx(
            len(set(map(key_of, rows_by_source[source_id]))), rel=0.05, abs=2
        )


def test_finds_all_frequent_values_with_exact_counts(spark, data_dir):
    rows = [{**row, "match_key": key_of(row)} for row in Expected(data_dir).people]
    counts = Counter(
        (column, row[column]) for row in rows for column in (*KEY_COLUMNS, "match_key")
    )
    expected = [
        (*item, count)
        for item, count in counts.items()
        if item[1] is not None and count * 500 >= len(rows)
    ]
    assert sorted(
        collect_rows(estimates.approx_frequent_keys(spark, data_dir))
    ) == sorted(expected)


def test_score_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    score_columns = zip(*(scores(*pair) for pair in pairwise(Expected(data_dir).keys)))
    true_scores = dict(zip(("sequence", "token_set"), map(sorted, score_columns)))
    actual = collect_rows(estimates.approx_score_quantiles(spark, data_dir))
    assert len({row[:2] for row in actual}) == len(actual) == 14
    for scorer, percentile, score in actual:
        sorted_scores = true_scores[scorer]
        assert (
            100 * bisect_left(sorted_scores, score) / len(sorted_scores)
            <= percentile + 1
        )
        assert (
            100 * bisect_right(sorted_scores, score) / len(sorted_scores)
            >= percentile - 1
        )


def test_review_sample_selects_complete_sets_across_each_stratum(spark, data_dir):
    strata = group_rows(
        Expected(data_dir).sets,
        lambda rows: "2" if len(rows) == 2 else "3-5" if len(rows) <= 5 else "6+",
    )
    actual = collect_rows(sets.review_sample(spark, data_dir))
    sampled_ids = {row[0] for row in actual}
    expected = []
    for stratum, match_sets in strata.items():
        sampled_indices = [
            i for i, rows in enumerate(match_sets) if rows[0]["rec_id"] in sampled_ids
        ]
        assert len(sampled_indices) == min(len(match_sets), 50)
        assert (
            len(match_sets) <= 100
            or 10 <= bisect_left(sampled_indices, len(match_sets) / 2) <= 40
        )
        for rows in (match_sets[i] for i in sampled_indices):
            key_counts = Counter(row["key"] for row in rows)
            expected += [
                (rows[0]["rec_id"], key, stratum, len(rows), count)
                for key, count in key_counts.items()
            ]
    assert sorted(actual) == sorted(expected)
