"""Tests that learned matching outperforms the rule-based baseline on held-out pairs."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.brute_force import f1_score, match
from tests.comparing import assert_same_rows, collect_rows
from tests.expected import Expected, group_rows
from tests.made_up import write_tables
from twinsift.learning.field_weights import learn_field_weights
from twinsift.learning.model import PairModel
from twinsift.learning.profiles import build_person_profiles, with_comparison_pattern
from twinsift.learning.verdicts import build_judged_pairs
from twinsift.plans import learning
from twinsift.plans.register import read_clerk_verdicts, people


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def expected(data_dir):
    return Expected(data_dir)


@pytest.fixture(scope="module")
def judged(spark, data_dir):
    return build_judged_pairs(
        read_clerk_verdicts(spark, data_dir),
        build_person_profiles(people(spark, data_dir), "rec_id"),
        "id",
    )


def test_classifier_outperforms_baseline_and_can_be_reloaded(
    spark, data_dir, expected, judged, tmp_path
):
    held_out = expected.verdict_split(held_out=True)
    predictions = collect_rows(
        learning.learned_pair_classifier(spark, data_dir, str(tmp_path))
    )
    assert (
        len(predictions) == len(held_out)
        and {row[:2]: row[2] for row in predictions} == held_out
    )
    assert all(
        0 <= prob <= 1 and predicted == (prob >= 0.5)
        for *_, prob, predicted in predictions
    )

    baseline_errors = sum(
        match(*expected.keys_of(pair)) != is_match
        for pair, is_match in held_out.items()
    )
    assert (
        sum(verdict != predicted for _, _, verdict, _, predicted in predictions)
        <= baseline_errors * 2 / 3
    )

    probability = PairModel.load(str(tmp_path)).match_probability()
    rescored_df = (
        with_comparison_pattern(judged)
        .filter("held_out")
        .select("low_id", "high_id", "verdict", probability)
    )
    assert_same_rows(rescored_df, [row[:4] for row in predictions])


def test_held_out_labels_do_not_leak_into_training(judged):
    flipped_df = judged.withColumn("verdict", col("verdict") != col("held_out"))
    models = [
        PairModel.train(with_comparison_pattern(pairs_df)).regression
        for pairs_df in (judged, flipped_df)
    ]
    assert (models[0].coefficients, models[0].intercept) == (
        models[1].coefficients,
        models[1].intercept,
    )


@pytest.mark.parametrize("strangers", [0, 30_000])
def test_only_placeholder_contacts_are_nulled_regardless_of_table_size(
    spark, tmp_path, strangers
):
    # Synthetic phone numbers: a placeholder shared by eight people, and a valid number for one person
    # with many records and a few birth date typos.
    contacts = [(f"19{70 + year}-01-01", "000") for year in range(8)]
    contacts += [(f"1980-02-{10 + max(i - 90, 0)}", "111") for i in range(100)]
    contacts += [("1990-01-01", f"9{i}") for i in range(strangers)]
    rows = [
        {"rec_id": i, "date_of_birth": dob, "phone": phone}
        for i, (dob, phone) in enumerate(contacts)
    ]
    profiles_df = build_person_profiles(
        people(spark, write_tables(tmp_path, {"people": rows})), "rec_id"
    )
    assert_same_rows(
        profiles_df.filter("id < 108").groupBy("phone").count(),
        [(None, 8), ("111", 100)],
    )


def test_comparison_pattern_is_symmetric(judged):
    swapped_df = judged.withColumns({"low": col("high"), "high": col("low")})
    assert sorted(collect_rows(with_comparison_pattern(swapped_df))) == sorted(
        collect_rows(with_comparison_pattern(judged))
    )


def test_learned_clusters_outperform_rule_based_clusters(spark, data_dir, expected):
    def compute_held_out_f1(rows):
        cluster_by_id = {rec_id: cluster_id for rec_id, cluster_id, _ in rows}
        return f1_score(
            (cluster_by_id[low] == cluster_by_id[high], is_match)
            for (low, high), is_match in expected.verdict_split(True).items()
        )

    actual = collect_rows(learning.learned_entity_clusters(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(expected.by_id)
    for (cluster_id, size), members in group_rows(actual, lambda row: row[1:]).items():
        assert (cluster_id, size) == (min(members)[0], len(members))
    assert (
        compute_held_out_f1(actual)
        >= compute_held_out_f1(expected.entity_clusters()) + 0.03
    )


def test_review_queue_contains_uncertain_unreviewed_pairs(spark, data_dir, expected):
    reviewed_pairs = {
        frozenset((vote["left_rec_id"], vote["right_rec_id"]))
        for vote in expected.table("reviewed_pairs")
    }
    queue = sorted(learning.learned_review_queue(spark, data_dir, length=40).collect())
    assert [row.queue_rank for row in queue] == list(range(1, 41))
    assert [row.priority for row in queue] == sorted(
        (row.priority for row in queue), reverse=True
    )
    assert (
        len(
            {frozenset((row.low_rec_id, row.high_rec_id)) for row in queue}
            - reviewed_pairs
        )
        == 40
    )
    assert all(0.02 < row.match_probability < 0.98 for row in queue)


def test_each_edge_case_record_is_assigned_to_one_cluster(spark, odd_dir):
    actual = collect_rows(learning.learned_entity_clusters(spark, odd_dir))
    assert sorted(row[0] for row in actual) == sorted(Expected(odd_dir).by_id)


def test_learns_field_weights_for_wide_table(spark):
    """Each person has two records that agree on 30 columns. One additional column is constant across all records."""
    informative_exprs = [f"id div 2 AS field_{i}" for i in range(30)]
    keyed_df = spark.range(400).selectExpr(
        "id", "lpad(id, 3, '0') AS match_key", "'same' AS constant", *informative_exprs
    )
    weights_df = learn_field_weights(keyed_df, "id", keyed_df.columns[2:], iterations=3)
    actual = {row.column_name: row for row in weights_df.collect()}
    assert (
        actual.pop("constant").agree_weight == pytest.approx(0, abs=0.01)
        and len(actual) == 30
    )
    for row in actual.values():
        assert (row.m_probability, row.u_probability, row.match_share) == pytest.approx(
            (201 / 202, 1 / 201, 201 / 401)
        )
