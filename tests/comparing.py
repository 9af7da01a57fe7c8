"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from twinsift.operators import skew


def collect_rows(result):
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(result, expected):
    """Assert that the rows match in any order, comparing floats to nine significant digits and other values exactly."""

    def count_rows(rows):
        return Counter(
            tuple(
                f"{value:.8e}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = count_rows(collect_rows(result))
    expected_counts = count_rows(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def track_join_row_counts(monkeypatch):
    """Return a list that records the join row count, before filtering, of each ``find_pairs_within_groups`` call."""
    row_counts, original_join = [], skew._join

    def join_spy(left, right, on, *args, **kwargs):
        joined_df = original_join(left, right, on, *args, **kwargs)
        if on == ["group", "first", "second"]:
            row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(skew, "_join", join_spy)
    return row_counts
