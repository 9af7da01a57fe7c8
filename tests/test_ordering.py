"""Tests that positions, neighbours and gap filling are independent of range partition boundaries."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lpad,
    md5,
    repeat,
    row_number,
    struct,
    when,
)

from tests.comparing import collect_rows
from tests.made_up import START_TIME
from twinsift.operators import ordering
from twinsift.operators.ordering import (
    SortRanges,
    fill_gaps,
    with_neighbours,
    with_position,
)
from twinsift.storage import materialize


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    values = [
        (
            row_id,
            rng.choice([None, 1.5, 1.5, 1.5, float("nan"), float(row_id)]),
            rng.choice([None, "", "hot", "hot", "hot", "Z", "a", '"\\\n\0', "Ｚ", "𝐙"]),
            START_TIME + timedelta(microseconds=rng.randrange(3)),
        )
        for row_id in range(60)
    ]
    return materialize(
        spark.createDataFrame(
            values, "id bigint, part double, text string, time timestamp"
        )
    )


@pytest.mark.parametrize("task_size", [1, 7, 1_000])
@pytest.mark.parametrize("within", [[], ["part"]])
def test_with_neighbours_matches_window_functions(
    rows, rows_per_task, task_size, within
):
    rows_per_task(task_size)
    sort_columns = ["text", "time", "id"]
    window = Window.partitionBy(*within).orderBy(*sort_columns)
    row = struct(*within, *sort_columns)
    expected_df = rows.select(
        "*",
        row_number().over(window) - 1,
        lag(row).over(window),
        lead(row).over(window),
    )
    assert repr(
        sorted(collect_rows(with_neighbours(rows, sort_columns, within=within)))
    ) == repr(sorted(collect_rows(expected_df)))


def test_with_position_returns_physically_sorted_rows(rows, rows_per_task):
    rows_per_task(7)
    actual = with_position(rows, ["text", "id"]).collect()
    assert [row.sort_position for row in actual] == list(range(60))
    assert actual == sorted(
        actual, key=lambda row: (row.text is not None, row.text or "", row.id)
    )


@pytest.mark.parametrize("marked", [[], [0, 59], [20, 21, 45]])
def test_forward_and_backward_fill_across_ranges(rows, rows_per_task, marked):
    rows_per_task(4)
    sparse_id = when(col("id").isin(marked), col("id"))
    gaps_df = rows.select("id", sparse_id.alias("earlier"), sparse_id.alias("later"))
    filled_df = fill_gaps(
        gaps_df,
        SortRanges.balanced(gaps_df, ["id"]),
        forward="earlier",
        backward="later",
    )

    def forward_fill(row_ids):
        values = (row_id if row_id in marked else None for row_id in row_ids)
        return list(
            accumulate(values, lambda last, value: last if value is None else value)
        )

    assert sorted(collect_rows(filled_df)) == list(
        zip(range(60), forward_fill(range(60)), forward_fill(range(59, -1, -1))[::-1])
    )


@pytest.mark.parametrize(("key_repeats", "most_keys"), [(1, 1_500), (40, 400)])
def test_distributed_sample_sort_limits_task_size_and_preserves_boundaries(
    spark, monkeypatch, key_repeats, most_keys
):
    text = when(col("id") < 10_000, "hot").otherwise(md5(col("id").cast("string")))
    keyed_df = spark.range(30_000).withColumn("text", repeat(text, key_repeats))
    range_sizes = []
    original_numbered = ordering._numbered

    def record_range_sizes(sample, ranges, name):
        range_sizes.extend(
            size
            for _, size in ranges.assign(sample)
            .groupBy(ordering.RANGE_COLUMN)
            .count()
            .collect()
        )
        return original_numbered(sample, ranges, name)

    monkeypatch.setattr(ordering, "_SAMPLED_RANGES_PER_TASK", 1_000)
    single_task_ranges = SortRanges.balanced(
        keyed_df, ["text", "id"], rows_per_range=100
    )
    monkeypatch.setattr(ordering, "_SAMPLED_RANGES_PER_TASK", 10)
    monkeypatch.setattr(ordering, "_SAMPLED_BYTES_PER_TASK", 250_000)
    monkeypatch.setattr(ordering, "_numbered", record_range_sizes)
    assert (
        SortRanges.balanced(keyed_df, ["text", "id"], rows_per_range=100)
        == single_task_ranges
    )
    assert single_task_ranges.count == 300 and max(range_sizes) < most_keys


def test_plan_size_is_bounded_with_many_ranges_and_long_keys(spark, rows_per_task):
    rows_per_task(2)
    df = spark.range(4_000).withColumn("text", repeat(lpad("id", 4, "0"), 100))
    ordered_df = with_neighbours(df, ["text", "id"]).select(
        "sort_position", "previous_row.id", "next_row.id"
    )
    assert len(ordered_df._jdf.queryExecution().executedPlan().toString()) < 200_000
    assert [tuple(row) for row in ordered_df.take(5)] == [
        (0, None, 1),
        (1, 0, 2),
        (2, 1, 3),
        (3, 2, 4),
        (4, 3, 5),
    ]
