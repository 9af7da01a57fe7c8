"""Tests that each deterministic built-in query matches its SQL or brute-force reference implementation."""

from __future__ import annotations

import pytest

from tests.catalogue import (
    DETERMINISTIC_QUERIES,
    QUERIES,
    assert_query_matches_reference,
)
from tests.comparing import collect_rows


@pytest.mark.parametrize("name", DETERMINISTIC_QUERIES)
def test_query_matches_reference_on_edge_cases_with_small_partitions(
    spark, odd_dir, rows_per_task, name
):
    rows_per_task(100)
    assert_query_matches_reference(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in DETERMINISTIC_QUERIES:
        assert_query_matches_reference(spark, name, empty_dir)
    else:
        assert collect_rows(QUERIES[name](spark, empty_dir)) == (
            [(0, 0.0, 0)] if name == "approx_duplicate_share" else []
        )


@pytest.mark.parametrize(
    "name",
    ["label_records", "scorer_disagreements", "read_csv_records", "drop_repeated_rows"],
)
def test_query_matches_reference_on_realistic_data(spark, data_root, name):
    assert_query_matches_reference(spark, name, str(data_root / "sf0.01"))
