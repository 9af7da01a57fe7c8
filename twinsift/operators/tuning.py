"""Reports for tuning the threshold and key columns. Each needs one sort, regardless of how many choices it compares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, get, least, lit, when

from twinsift.functions.columns import named
from twinsift.functions.similarity import DEFAULT_THRESHOLD
from twinsift.operators.keys import stack_keys
from twinsift.operators.labels import (
    DUPLICATE,
    FIRST,
    UNIQUE,
    compare_neighbours,
    label_counts,
    match_level,
    opens_key,
)
from twinsift.operators.reports import fill_missing_counts


def sweep_thresholds(
    keyed: DataFrame, id_column: str, thresholds: Sequence[int]
) -> DataFrame:
    """Count the labels at each threshold.

    A pair matches at every threshold below the lower of its two scores. Pairs are therefore scored once, and rows are
    aggregated into a small histogram of that score against the previous and next row before thresholds are applied.
    """

    def min_score(scores_column: str) -> Column:
        return least(
            floor(f"{scores_column}.sequence_score"),
            col(f"{scores_column}.token_set_score"),
        )

    compared = compare_neighbours(keyed, id_column, min(thresholds))
    min_scores = (
        min_score("previous_scores").alias("back"),
        min_score("next_scores").alias("ahead"),
    )
    histogram = compared.groupBy(*min_scores).count()
    threshold = col("threshold")
    exploded_thresholds = explode(lit(list(thresholds))).alias("threshold")
    level = match_level(col("back") > threshold, col("ahead") > threshold)
    labels_by_column = {"firsts": FIRST, "duplicates": DUPLICATE, "uniques": UNIQUE}
    counts = (
        histogram.select("*", exploded_thresholds)
        .groupBy("threshold")
        .agg(
            *(
                F.sum(when(level == label, col("count"))).alias(name)
                for name, label in labels_by_column.items()
            )
        )
    )
    return fill_missing_counts(counts, "threshold", thresholds)


def compare_key_choices(
    records: DataFrame,
    choices: Mapping[str, Sequence[str]],
    id_column: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count distinct keys and labels for each named choice of key columns.

    ``newly_matched`` and ``no_longer_matched`` count the rows that become matched or unmatched, using the first
    choice as the baseline.
    """
    stacked = stack_keys(records, list(choices.values()), id_column)
    compared = compare_neighbours(stacked, id_column, threshold, within=["pass_no"])
    is_matched = col("match_level") != UNIQUE
    matched_in_baseline = F.max(is_matched & (col("pass_no") == 0)).over(
        Window.partitionBy(named(id_column))
    )
    labels = compared.select(
        named(id_column), "pass_no", "match_level", opens_key().alias("opens_key")
    )
    counts = (
        labels.withColumn("matched_at_first", matched_in_baseline)
        .groupBy(get(lit(list(choices)), "pass_no").alias("column_selection"))
        .agg(
            count_if("opens_key").alias("distinct_keys"),
            *label_counts(),
            count_if(is_matched & ~col("matched_at_first")).alias("newly_matched"),
            count_if(~is_matched & col("matched_at_first")).alias("no_longer_matched"),
        )
    )
    return fill_missing_counts(
        counts.drop("total_rows"), "column_selection", list(choices)
    )
