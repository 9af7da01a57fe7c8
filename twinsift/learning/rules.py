"""Evaluate fixed match rules against judged pairs, and select the best thresholds and key columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat_ws,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
)

from twinsift.functions.keys import concat_key_parts
from twinsift.functions.similarity import (
    DEFAULT_THRESHOLD,
    DEFAULT_TOKEN_SET_THRESHOLD,
    keys_match,
    exceeds_threshold,
)
from twinsift.operators.pairs import with_similarity_scores
from twinsift.operators.reports import create_report_table
from twinsift.sizing import repartition_across_cores


def evaluate_rules(judged_pairs: DataFrame) -> DataFrame:
    """Return the confusion matrix, precision and recall of each fixed rule. Records must have a ``match_key``."""
    sequence_match = exceeds_threshold(col("sequence_score"), DEFAULT_THRESHOLD)
    rules = {
        f"both_{DEFAULT_THRESHOLD}": sequence_match
        & exceeds_threshold(col("token_set_score"), DEFAULT_THRESHOLD),
        f"sequence_{DEFAULT_THRESHOLD}": sequence_match,
        f"token_set_{DEFAULT_TOKEN_SET_THRESHOLD}": exceeds_threshold(
            col("token_set_score"), DEFAULT_TOKEN_SET_THRESHOLD
        ),
        "equal_keys": col("low.match_key") == col("high.match_key"),
    }
    actual = col("verdict")
    confusion_matrices = [
        struct(
            lit(name).alias("rule_name"),
            count_if(predicted & actual).alias("true_positives"),
            count_if(predicted & ~actual).alias("false_positives"),
            count_if(~predicted & actual).alias("false_negatives"),
            count_if(~predicted & ~actual).alias("true_negatives"),
        )
        for name, predicted in rules.items()
    ]
    true_positives = col("true_positives")
    metrics = {
        "match_precision": try_divide(
            true_positives, true_positives + col("false_positives")
        ),
        "match_recall": try_divide(
            true_positives, true_positives + col("false_negatives")
        ),
    }
    return (
        _scored(judged_pairs)
        .agg(array(*confusion_matrices).alias("rules"))
        .select(inline("rules"))
        .withColumns(metrics)
    )


def learn_thresholds(
    judged_pairs: DataFrame, candidates: range = range(50, 100)
) -> DataFrame:
    """Select one threshold per score by training F1, and evaluate the result on the held-out pairs.

    Pairs are aggregated into counts by integer scores, verdict and split (at most 101 x 101 x 4 rows), which are
    used for a grid search over all threshold combinations. Ties go to the stricter thresholds.
    """
    score_counts = (
        _scored(judged_pairs)
        .groupBy("held_out", "verdict", floor("sequence_score"), "token_set_score")
        .count()
    )
    histogram = np.zeros((2, 2, 101, 101), dtype=np.int64)
    for (
        held_out,
        verdict,
        sequence_score,
        token_set_score,
        count,
    ) in score_counts.collect():
        histogram[int(held_out), int(verdict), sequence_score, token_set_score] = count

    def compute_f1(
        split: np.ndarray, sequence_threshold: int, token_set_threshold: int
    ) -> float:
        false_positives, true_positives = split[
            :, sequence_threshold + 1 :, token_set_threshold + 1 :
        ].sum(axis=(1, 2))
        return _f1_score(
            true_positives, false_positives + true_positives, split[1].sum()
        )

    train, held_out = histogram
    train_f1, *best_thresholds = max(
        (compute_f1(train, sequence, token_set), sequence, token_set)
        for sequence in candidates
        for token_set in candidates
    )
    schema = "sequence_threshold int, token_set_threshold int, train_f1 double, held_out_f1 double"
    return create_report_table(
        judged_pairs.sparkSession,
        [(*best_thresholds, train_f1, compute_f1(held_out, *best_thresholds))],
        schema,
    )


def learn_key_columns(
    judged_pairs: DataFrame, columns: Sequence[str], threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Evaluate every non-empty subset of the text columns as the match key, and flag the best by training F1."""
    subsets = [
        subset
        for size in range(1, len(columns) + 1)
        for subset in combinations(columns, size)
    ]

    def build_keys(side: str) -> Column:
        key_parts = {name: concat_key_parts([col(side)[name]]) for name in columns}
        return array(
            *(concat_ws(" ", *map(key_parts.get, subset)) for subset in subsets)
        ).alias(side)

    key_pairs = posexplode(arrays_zip(build_keys("low"), build_keys("high"))).alias(
        "subset_no", "keys"
    )
    predicted = keys_match(
        least("keys.low", "keys.high"), greatest("keys.low", "keys.high"), threshold
    )
    counts = (
        repartition_across_cores(judged_pairs)
        .select("held_out", "verdict", key_pairs)
        .withColumn("accepted", predicted)
        .groupBy("subset_no", "held_out")
        .agg(
            count_if(col("accepted") & col("verdict")),
            count_if("accepted"),
            count_if("verdict"),
        )
    )
    f1_scores = {
        (subset_no, held_out): _f1_score(*match_counts)
        for subset_no, held_out, *match_counts in counts.collect()
    }
    results = [
        (
            ",".join(subset),
            f1_scores.get((index, False), 0.0),
            f1_scores.get((index, True), 0.0),
        )
        for index, subset in enumerate(subsets)
    ]
    best = min(results, key=lambda row: (-row[1], row[0]))
    schema = "key_columns string, train_f1 double, held_out_f1 double, chosen boolean"
    return create_report_table(
        judged_pairs.sparkSession, [(*row, row is best) for row in results], schema
    )


def _scored(judged_pairs: DataFrame) -> DataFrame:
    keys = ("low.match_key", "high.match_key")
    return with_similarity_scores(
        repartition_across_cores(judged_pairs), least(*keys), greatest(*keys)
    )


def _f1_score(
    true_positives: int, predicted_positives: int, actual_positives: int
) -> float:
    return (
        float(2 * true_positives / (predicted_positives + actual_positives))
        if true_positives
        else 0.0
    )
