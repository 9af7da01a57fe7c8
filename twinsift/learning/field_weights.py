"""Unsupervised estimation of how strongly agreement in each column indicates that adjacent records match.

This is the model of Fellegi and Sunter ("A theory for record linkage", 1969), fitted by expectation-maximisation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, lit, posexplode, when

from twinsift.functions.columns import named
from twinsift.operators.ordering import with_neighbours
from twinsift.operators.reports import create_report_table
from twinsift.storage import materialize, scratch_scope


def learn_field_weights(
    keyed: DataFrame, id_column: str, columns: Sequence[str], iterations: int = 20
) -> DataFrame:
    """Estimate each column's agreement probability among matches (m) and non-matches (u), and its weights in bits.

    The fit depends only on each pair's agreement pattern (agree, disagree or unknown per column), so the patterns of
    all adjacent pairs are counted and materialized in one pass. Each iteration is one aggregation over those counts.
    """
    m, u, prior = np.full(len(columns), 0.9), np.full(len(columns), 0.1), 0.5
    with scratch_scope(keyed.sparkSession):
        pairs = with_neighbours(keyed, ["match_key", id_column], carry=columns).filter(
            col("next_row").isNotNull()
        )
        pattern = array(
            *(named(name) == col("next_row")[name] for name in columns)
        ).cast("array<boolean>")
        pattern_counts = materialize(pairs.groupBy(pattern.alias("pattern")).count())
        for _ in range(iterations):
            m, u, prior = _em_step(pattern_counts, m, u, prior)

    estimates = np.column_stack(
        [m, u, np.log2(m / u), np.log2((1 - m) / (1 - u))]
    ).tolist()
    return create_report_table(
        keyed.sparkSession,
        [(name, *values, prior) for name, values in zip(columns, estimates)],
        "column_name string, m_probability double, u_probability double, "
        "agree_weight double, disagree_weight double, match_share double",
    )


def _em_step(
    pattern_counts: DataFrame, m: np.ndarray, u: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute each pattern's expected match and non-match counts, then re-estimate m, u and the match prior."""
    weights = zip(np.log(m / u).tolist(), np.log((1 - m) / (1 - u)).tolist())
    log_odds = lit(float(np.log(prior / (1 - prior))))
    for i, (agree_weight, disagree_weight) in enumerate(weights):
        log_odds += (
            when(col("pattern")[i], agree_weight)
            .when(~col("pattern")[i], disagree_weight)
            .otherwise(0.0)
        )
    expected = pattern_counts.select(
        "pattern", *(col("count") / (1 + exp(sign * log_odds)) for sign in (-1, 1))
    )
    outcomes = expected.toDF("pattern", "matches", "others").select(
        "*", posexplode("pattern").alias("at", "agrees")
    )

    # Expected counts, indexed by outcome, class and column.
    totals = {outcome: np.zeros((2, len(m))) for outcome in (True, False, None)}
    for i, agrees, *class_counts in (
        outcomes.groupBy("at", "agrees").sum("matches", "others").collect()
    ):
        totals[agrees][:, i] = class_counts
    m, u = (totals[True] + 1) / (totals[True] + totals[False] + 2)
    matches, non_matches = sum(totals.values())[:, :1].sum(axis=1)
    return m, u, float((matches + 1) / (matches + non_matches + 2))
