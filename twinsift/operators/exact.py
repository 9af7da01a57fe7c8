"""Exact deduplication: count, list, drop or split off rows that are equal in all columns or in a subset.

Comparisons are null-safe and values are not normalized. The id column determines which occurrence is first, and
is never compared. Groups are reduced with map-side aggregation rather than window functions, so a heavily skewed
value costs no more than any other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, max_by, min_by, when
from pyspark.sql.types import DataType

from twinsift.functions.columns import named, struct_of
from twinsift.functions.keys import with_match_key
from twinsift.functions.similarity import DEFAULT_THRESHOLD
from twinsift.operators.labels import EXACT_MATCH, label_keyed
from twinsift.operators.reports import fill_missing_counts
from twinsift.operators.skew import salted_join
from twinsift.storage import materialize

KeepStrategy = Literal["first", "last"]

_KEEP_ID_AGGREGATES = {"first": F.min, "last": F.max}
_KEEP_ROW_AGGREGATES = {"first": min_by, "last": max_by}


def head_records(records: DataFrame, id_column: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows by id as a preview."""
    return records.orderBy(named(id_column)).limit(num_rows)


def count_duplicates(
    records: DataFrame, id_column: str, subsets: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Return one row with the row count, the column count and a duplicate count for each named subset.

    First occurrences are not counted as duplicates. A subset of ``None`` compares whole rows.
    """
    duplicate_counts = [
        (
            count("*")
            - count_distinct(
                struct_of(_resolve_subset_columns(records, id_column, subset))
            )
        ).alias(name)
        for name, subset in subsets.items()
    ]
    return records.agg(
        count("*").alias("row_count"),
        lit(len(records.columns)).alias("column_count"),
        *duplicate_counts,
    )


def count_duplicates_per_column(
    records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the distinct values (including null), duplicates and nulls in each column."""
    names_by_type: dict[DataType, list[str]] = defaultdict(list)
    for name in columns:
        names_by_type[records.schema[name].dataType].append(name)

    def count_values(names: list[str]) -> DataFrame:
        values = records.unpivot(
            [], [named(name) for name in names], "column_name", "value"
        )
        counts = values.groupBy("column_name", "value").count()
        return counts.select(
            "column_name", col("value").isNull().alias("is_null"), "count"
        )

    counts = reduce(DataFrame.unionByName, map(count_values, names_by_type.values()))
    profiles = counts.groupBy("column_name").agg(
        count("*").alias("distinct_values"),
        F.sum(col("count") - 1).alias("duplicate_count"),
        F.sum(when(col("is_null"), col("count"))).alias("null_count"),
    )
    return fill_missing_counts(profiles, "column_name", columns)


def drop_exact_duplicates(
    records: DataFrame,
    id_column: str,
    subset: Sequence[str] | None = None,
    keep: KeepStrategy = "first",
) -> DataFrame:
    """Deduplicate the records, keeping the whole first or last row by id from each group of duplicates."""
    subset_columns = _resolve_subset_columns(records, id_column, subset)
    other_columns = [name for name in records.columns if name not in subset_columns]
    groups = records.groupBy(*map(named, subset_columns))
    if other_columns == [id_column]:
        deduplicated = groups.agg(
            _KEEP_ID_AGGREGATES[keep](named(id_column)).alias(id_column)
        )
    else:
        deduplicated = groups.agg(
            _KEEP_ROW_AGGREGATES[keep](
                struct_of(other_columns), named(id_column)
            ).alias("_kept")
        ).select("*", "_kept.*")
    return deduplicated.select(*map(named, records.columns))


def find_duplicate_rows(
    records: DataFrame,
    id_column: str,
    subset: Sequence[str] | None = None,
    keep: KeepStrategy | None = "first",
) -> DataFrame:
    """Return the rows that ``drop_exact_duplicates`` removes, each with the id of the retained row (``kept_<id>``).

    With ``keep=None``, return every row that has a duplicate instead, each with its ``group_size``.
    """
    subset_columns = _resolve_subset_columns(records, id_column, subset)
    duplicate_groups = (
        records.groupBy(*map(named, subset_columns))
        .agg(
            count("*").alias("_size"),
            _KEEP_ID_AGGREGATES[keep or "first"](named(id_column)).alias("_kept"),
        )
        .filter(col("_size") > 1)
        .select(struct_of(subset_columns).alias("_values"), "_size", "_kept")
    )
    other_columns = [
        named(name) for name in records.columns if name not in subset_columns
    ]
    packed = records.select(struct_of(subset_columns).alias("_values"), *other_columns)
    members = salted_join(
        packed, duplicate_groups, "_values", spread_by=id_column
    ).select("*", "_values.*")
    columns = [named(name) for name in records.columns]
    if keep is None:
        return members.select(*columns, col("_size").alias("group_size"))
    duplicate_rows = members.filter(named(id_column) != col("_kept"))
    return duplicate_rows.select(*columns, col("_kept").alias(f"kept_{id_column}"))


def split_exact(
    records: DataFrame, id_column: str, subset: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate rows, labelled ``Exact Match``, and the materialized first occurrences."""
    deduplicated = materialize(drop_exact_duplicates(records, id_column, subset))
    duplicate_rows = records.join(
        deduplicated.select(named(id_column)), id_column, "left_anti"
    )
    return (
        duplicate_rows.select(*map(named, records.columns)).withColumn(
            "match_level", lit(EXACT_MATCH)
        ),
        deduplicated,
    )


def label_exact_then_near(
    records: DataFrame,
    key_columns: Sequence[str],
    id_column: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Assign each id a ``match_level``: label exact duplicates ``Exact Match``, then fuzzy match the remaining rows."""
    deduplicated = drop_exact_duplicates(records, id_column).select(
        *map(named, dict.fromkeys([id_column, *key_columns]))
    )
    labelled = label_keyed(
        with_match_key(materialize(deduplicated), key_columns), id_column, threshold
    )
    match_levels = records.select(named(id_column)).join(
        labelled.select(named(id_column), "match_level"), id_column, "left"
    )
    return match_levels.fillna({"match_level": EXACT_MATCH})


def _resolve_subset_columns(
    records: DataFrame, id_column: str, subset: Sequence[str] | None
) -> list[str]:
    return [
        name
        for name in dict.fromkeys(records.columns if subset is None else subset)
        if name != id_column
    ]
