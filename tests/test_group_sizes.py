"""Test that Python workers receive groups of bounded size regardless of task size. All keys are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from twinsift.operators import ordering, runs, sweeps

ROW_COUNT = 120_000


@pytest.fixture
def largest_groups(monkeypatch):
    max_group_sizes = []
    original_apply_in_arrow = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped_data, *args):
        max_group_sizes.append(grouped_data.count().agg(F.max("count")).first()[0])
        return original_apply_in_arrow(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    return max_group_sizes


@pytest.fixture
def twins(spark):
    """Return a DataFrame in which every hundredth row is followed by a near-duplicate."""
    key_expr = "left(md5(string(id - int(id % 100 = 1))), 20) || id % 2 AS match_key"
    return spark.range(ROW_COUNT).selectExpr("id", "id div 50 AS file_id", key_expr)


def test_match_run_detection_uses_bounded_groups(twins, monkeypatch, largest_groups):
    for module in (ordering, runs):
        monkeypatch.setattr(module, "piece_size", lambda spark, total: total)
    runs_df = (
        runs.with_match_runs(twins, "id", within=["file_id"])
        .filter("run_length > 0")
        .select("id", "run_length")
    )
    assert sorted(runs_df.collect()) == [(i, 1) for i in range(0, ROW_COUNT, 100)]
    assert max(largest_groups) < 30_000


def test_anchor_assignment_uses_bounded_groups(twins, monkeypatch, largest_groups):
    monkeypatch.setattr(sweeps, "piece_size", lambda spark, total: total)
    duplicates_df = sweeps.assign_anchor_groups(twins, "id").filter("anchor_id != id")
    assert sorted(duplicates_df.collect()) == [
        (i + 1, i, 2) for i in range(0, ROW_COUNT, 100)
    ]
    assert max(largest_groups) < 30_000
