"""Group matching rows, select each group's survivor, and report on the quality of the matching sets.

A group is a maximal chain of consecutive rows, each matching the next, or a singleton. A chain may span the whole
table, so it is never collected in one task: its first row is forward-filled along the sort order, and the reports
use map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from twinsift.functions.columns import named, seeded_uniform
from twinsift.functions.similarity import DEFAULT_THRESHOLD, exceeds_threshold
from twinsift.operators.labels import (
    COMPARISON_COLUMNS,
    DUPLICATE,
    FIRST,
    UNIQUE,
    compare_neighbours,
    opens_key,
)
from twinsift.operators.ordering import SortRanges, fill_gaps, top_ranked
from twinsift.operators.pairs import with_similarity_scores
from twinsift.storage import materialize


def with_match_groups(
    keyed: DataFrame,
    id_column: str,
    threshold: int = DEFAULT_THRESHOLD,
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Label a keyed table and assign each row to its match group.

    Adds ``survivor_id`` and ``survivor_key`` (of the group's first row), ``member_no`` (from 0), ``group_size``,
    and ``opens_key`` (whether the row is the first occurrence of its key).
    All columns of ``keyed`` are materialized once, so select only the ones you need first.
    """
    ranges = SortRanges.balanced(keyed, [*within, "match_key", id_column])
    compared = compare_neighbours(
        keyed, id_column, threshold, within=within, ranges=ranges
    )
    flags = {"opens_key": opens_key(), "_closes_group": col("next_scores").isNull()}
    labelled = materialize(compared.withColumns(flags).drop(*COMPARISON_COLUMNS))

    level = col("match_level")
    position = col("sort_position")
    first_row = when(
        level != DUPLICATE, struct(position, named(id_column).alias("id"), "match_key")
    )
    with_bounds = labelled.withColumns(
        {"_head": first_row, "_end": when(col("_closes_group"), position)}
    )
    # Singletons already have both group bounds, so they skip the second shuffle.
    members = fill_gaps(
        with_bounds.filter(level != UNIQUE), ranges, forward="_head", backward="_end"
    )
    group_columns = {
        "survivor_id": col("_head.id"),
        "survivor_key": col("_head.match_key"),
        "member_no": position - col("_head.sort_position"),
        "group_size": col("_end") - col("_head.sort_position") + 1,
    }
    return (
        members.unionByName(with_bounds.filter(level == UNIQUE))
        .withColumns(group_columns)
        .drop("_head", "_end", "_closes_group")
    )


def filter_set_members(grouped: DataFrame) -> DataFrame:
    """Keep the rows that belong to a matching set (a group of two or more rows)."""
    return grouped.filter(col("match_level") != UNIQUE)


def summarize_sets(grouped: DataFrame) -> DataFrame:
    """Return one row per matching set with its survivor, size, distinct key count, and first and last key."""
    return (
        filter_set_members(grouped)
        .groupBy("survivor_id", col("survivor_key").alias("first_key"))
        .agg(
            count("*").alias("set_size"),
            count_if("opens_key").alias("distinct_keys"),
            F.max("match_key").alias("last_key"),
        )
    )


def count_sets_by_size(grouped: DataFrame) -> DataFrame:
    """Count the sets of each size, and the single-key sets among them that exact matching would find in full."""
    return (
        summarize_sets(grouped)
        .groupBy("set_size")
        .agg(
            count("*").alias("set_count"),
            count_if(col("distinct_keys") == 1).alias("single_key_sets"),
        )
    )


def get_largest_sets(grouped: DataFrame, top_n: int) -> DataFrame:
    """Rank the ``top_n`` largest sets from 1. Useful for spotting placeholder values and excessive chaining."""
    return top_ranked(
        summarize_sets(grouped),
        [-col("set_size"), col("survivor_id")],
        top_n,
        "size_rank",
    )


def find_drifted_members(
    grouped: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the duplicates that match their neighbour but not their group's survivor, with scores."""
    survivor_key = col("survivor_key")
    key = col("match_key")
    scored = with_similarity_scores(
        filter_set_members(grouped).filter(survivor_key != key), survivor_key, key
    )
    return scored.filter(
        ~(
            exceeds_threshold(col("sequence_score"), threshold)
            & exceeds_threshold(col("token_set_score"), threshold)
        )
    )


def find_field_conflicts(grouped: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per set and column where the members have more than one distinct non-null value."""
    as_strings = filter_set_members(grouped).select(
        "survivor_id", *(named(name).cast("string").alias(name) for name in columns)
    )
    unpivoted = as_strings.unpivot(
        "survivor_id", [named(name) for name in columns], "column_name", "value"
    )
    return (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("survivor_id", "column_name")
        .agg(
            count_distinct("value").alias("distinct_values"),
            count("*").alias("filled_rows"),
        )
        .filter(col("distinct_values") > 1)
    )


def golden_records(grouped: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merge each group into one record, where every column takes its first non-null value in sort order."""
    position = col("sort_position")
    first_non_null = [
        min_by(named(name), when(named(name).isNotNull(), position)).alias(name)
        for name in columns
    ]
    merged = (
        filter_set_members(grouped)
        .groupBy("survivor_id")
        .agg(count("*").alias("record_count"), *first_non_null)
    )
    singletons = grouped.filter(col("match_level") == UNIQUE)
    return merged.unionByName(
        singletons.select(
            "survivor_id", lit(1).alias("record_count"), *map(named, columns)
        )
    )


def count_origin_overlap(grouped: DataFrame, origin_column: str) -> DataFrame:
    """For each pair of non-null values of ``origin_column``, count the sets that contain rows from both.

    Sets are first reduced to their list of distinct origins, and identical lists are aggregated. A list of n
    origins expands to n(n-1)/2 output rows, so it is always far smaller than the result itself.
    """
    origin_lists = (
        filter_set_members(grouped)
        .groupBy("survivor_id")
        .agg(sort_array(collect_set(named(origin_column))).alias("origins"))
        .filter(F.size("origins") > 1)
        .groupBy("origins")
        .count()
    )
    low_column = f"low_{origin_column}"
    high_column = f"high_{origin_column}"
    return (
        origin_lists.select("*", posexplode("origins").alias("place", low_column))
        .withColumn(
            high_column,
            explode(F.slice("origins", col("place") + 2, F.size("origins"))),
        )
        .groupBy(named(low_column), named(high_column))
        .agg(F.sum("count").alias("shared_sets"))
    )


def sample_sets(grouped: DataFrame, sets_per_band: int, seed: int = 0) -> DataFrame:
    """Randomly sample whole sets, stratified by size band, and return their distinct keys with row counts."""
    size = col("group_size")
    band = when(size == 2, "2").when(size <= 5, "3-5").otherwise("6+")
    keys = materialize(
        filter_set_members(grouped)
        .groupBy(
            "survivor_id", "match_key", band.alias("size_band"), size.alias("set_size")
        )
        .agg(
            count("*").alias("key_rows"),
            bool_or(col("match_level") == FIRST).alias("_opens_set"),
        )
    )
    # Spark pushes the rank limit below the shuffle, so no single task receives all of a band's sets.
    sample_window = Window.partitionBy("size_band").orderBy(
        seeded_uniform(col("survivor_id"), seed), "survivor_id"
    )
    sampled_sets = (
        keys.filter("_opens_set")
        .select("survivor_id", row_number().over(sample_window).alias("_ticket"))
        .filter(col("_ticket") <= sets_per_band)
    )
    return keys.join(broadcast(sampled_sets), "survivor_id", "left_semi").drop(
        "_opens_set"
    )
