"""Test the correctness and cost of candidate pair generation for the match model. All persons are synthetic."""

from __future__ import annotations

from itertools import pairwise

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import write_tables
from twinsift.learning import profiles, resolution
from twinsift.operators.skew import look_up_ends
from twinsift.plans.register import people


def create_profiles(spark, data_dir, persons):
    rows = [{"rec_id": rec_id, **person} for rec_id, person in enumerate(persons)]
    return profiles.build_person_profiles(
        people(spark, write_tables(data_dir, {"people": rows})), "rec_id"
    )


def test_only_hot_keys_use_range_partitioned_sort(
    spark, tmp_path, rows_per_task, monkeypatch
):
    rows_per_task(200)
    row_counts = []
    original_with_neighbours = resolution.with_neighbours

    def spy_with_neighbours(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_with_neighbours(df, *args, **kwargs)

    monkeypatch.setattr(resolution, "with_neighbours", spy_with_neighbours)
    persons = [{"postcode": "7"}] * 400 + [{"phone": str(i // 2)} for i in range(200)]
    pairs_df = resolution.candidate_pairs(
        create_profiles(spark, tmp_path, persons)
    ).select("low_id", "high_id")
    assert_same_rows(
        pairs_df, [*pairwise(range(400)), *((i, i + 1) for i in range(400, 600, 2))]
    )
    assert row_counts == [400]


def test_packing_profiles_preserves_comparison_patterns(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        "X",
        "XaX",
        "xax",
        "Ⅹ Ｘ",
        "EX1 2XX",
        "EX1 2XY",
        "1980-01-02",
    ]
    columns = (
        "given_name",
        "surname",
        "date_of_birth",
        "sex",
        "address",
        "postcode",
        "phone",
        "email",
    )
    persons = [
        {column: values[(i + i // 10 * j) % 10] for j, column in enumerate(columns)}
        for i in range(30)
    ]
    profiles_df = create_profiles(spark, tmp_path, persons)
    pairs_df = spark.range(900).selectExpr("id div 30 AS low_id", "id % 30 AS high_id")
    unpacked_df = profiles.unpack_profiles(
        look_up_ends(pairs_df, profiles.pack_profiles(profiles_df), "id")
    )
    expected = sorted(
        collect_rows(
            profiles.with_comparison_pattern(look_up_ends(pairs_df, profiles_df, "id"))
        )
    )
    assert (
        len(expected) == 900
        and sorted(collect_rows(profiles.with_comparison_pattern(unpacked_df)))
        == expected
    )
