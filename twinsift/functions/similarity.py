"""Similarity scores and the match rule as column expressions.

Two keys match if both of their scores, rounded down, exceed the threshold. Neither score is reliable alone: the
sequence score does not recognize reordered words, and the token-set score gives 100 to any subset of words.

Built-in expressions resolve most pairs inside the JVM: equal keys match, and an edit-distance bound filters out
dissimilar ones with no false negatives. Only the remaining pairs are scored in Python, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    when,
)

from twinsift.functions import scoring

DEFAULT_THRESHOLD = 90
DEFAULT_TOKEN_SET_THRESHOLD = 88

Threshold = int | Column
# The arguments of a batch scoring function. Spark evaluates a Python UDF on every row, even inside a conditional
# expression, so the first argument is set to null for rows that should be skipped.
ScoreRequest = tuple[Column, ...]

_SCORES_TYPE = "struct<sequence_score: double, token_set_score: int>"


def sequence_score(first: Column, second: Column) -> Column:
    """Return the Ratcliff/Obershelp similarity from 0 to 100. Sensitive to case, word order and argument order."""
    request = when(first != second, first), second
    score = _score_with_udf(
        lambda *texts: pa.array(scoring.sequence_scores(*texts)),
        "double",
        {"score": request},
    )
    return when(first == second, 100.0).otherwise(score["score"])


def token_set_score(first: Column, second: Column) -> Column:
    """Return the token-set similarity from 0 to 100, ignoring word order, repeated words, case and punctuation.

    Characters U+0080 to U+00FF are removed first, and a string with no tokens scores 0 even against itself.
    """
    is_identical = _is_exact_match_with_word(first, second)
    request = when(~is_identical & second.isNotNull(), first), second
    score = _score_with_udf(
        lambda *texts: pa.array(scoring.token_set_scores(*texts)),
        "int",
        {"score": request},
    )
    return when(is_identical, 100).otherwise(score["score"])


def match_scores(
    first: Column, second: Column, threshold: Threshold = DEFAULT_THRESHOLD
) -> Column:
    """Return a struct of ``sequence_score`` and ``token_set_score`` if the keys match, otherwise null."""
    exact_scores, request = _prefilter_pair(first, second, threshold)
    return coalesce(
        exact_scores,
        _score_with_udf(_score_match_batch, _SCORES_TYPE, {"scores": request})[
            "scores"
        ],
    )


def with_match_scores(
    rows: DataFrame,
    pairs: Mapping[str, tuple[Column, Column]],
    threshold: Threshold = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add a ``match_scores`` column for each named pair of keys. Duplicate pairs within a batch are scored once."""
    prefiltered = {
        name: _prefilter_pair(first, second, threshold)
        for name, (first, second) in pairs.items()
    }
    udf_scores = _score_with_udf(
        _score_match_batch,
        _SCORES_TYPE,
        {name: request for name, (_, request) in prefiltered.items()},
    )
    scores = {
        name: coalesce(exact_scores, f"_scored.{name}")
        for name, (exact_scores, _) in prefiltered.items()
    }
    return rows.withColumn("_scored", udf_scores).withColumns(scores).drop("_scored")


def keys_match(
    first: Column, second: Column, threshold: Threshold = DEFAULT_THRESHOLD
) -> Column:
    """Return whether two keys match; false if either is null."""
    return match_scores(first, second, threshold).isNotNull()


def exceeds_threshold(score: Column, threshold: Threshold) -> Column:
    """Return whether a score, rounded down, exceeds the threshold. For example, 90.9 fails a threshold of 90."""
    return floor(score) > threshold


def could_match(
    first: Column, second: Column, threshold: Threshold = DEFAULT_THRESHOLD
) -> Column:
    """Return a cheap edit-distance prefilter that every matching pair passes.

    A sequence score of s leaves (100 - s) percent of the two strings' characters unmatched, and that character
    count is an upper bound on their edit distance.
    """
    unmatched_percent = 99 - greatest(least(lit(threshold), lit(99)), lit(-1))
    max_edits = (length(first).cast("long") + length(second)) * unmatched_percent / 100
    return call_function("levenshtein", first, second, max_edits.cast("int")) >= 0


def _is_exact_match_with_word(first: Column, second: Column) -> Column:
    return (first == second) & first.rlike("[0-9A-Za-z_]")


def _prefilter_pair(
    first: Column, second: Column, threshold: Threshold
) -> tuple[Column, ScoreRequest]:
    """Return the scores for exact matches, and the UDF request for pairs that still need scoring."""
    is_identical = _is_exact_match_with_word(first, second)
    threshold = lit(threshold)
    exact_scores = when(
        is_identical & (threshold < 100),
        expr(f"cast(struct(100, 100) AS {_SCORES_TYPE})"),
    )
    return exact_scores, (
        when(~is_identical & could_match(first, second, threshold), first),
        second,
        threshold,
    )


def _score_match_batch(
    firsts: list[str], seconds: list[str], thresholds: list[int]
) -> pa.Array:
    is_match, sequence_scores, token_set_scores = scoring.apply_match_rule(
        firsts, seconds, thresholds
    )
    return pa.StructArray.from_arrays(
        [sequence_scores, token_set_scores],
        names=["sequence_score", "token_set_score"],
        mask=pa.array(~is_match),
    )


def _score_with_udf(
    score_batch: Callable[..., pa.Array],
    score_type: str,
    requests: Mapping[str, ScoreRequest],
) -> Column:
    """Score named requests in one Arrow UDF and return a struct of scores. Inputs are deduplicated per batch."""
    names = list(requests)

    def score(*columns: pa.Array) -> pa.Array:
        arity = len(columns) // len(names)
        batch_size = len(columns[0])
        stacked = [pa.concat_arrays(columns[i::arity]) for i in range(arity)]
        is_valid = stacked[0].is_valid().to_numpy(zero_copy_only=False)
        args = [
            column.filter(is_valid).to_numpy(zero_copy_only=False).tolist()
            for column in stacked
        ]
        request_ids: dict[tuple, int] = {}
        indices = np.zeros(len(is_valid), dtype=np.int64)
        indices[is_valid] = [
            request_ids.setdefault(request, len(request_ids)) for request in zip(*args)
        ]
        scores = score_batch(*(zip(*request_ids) if request_ids else args)).take(
            pa.array(indices, mask=~is_valid)
        )
        return pa.StructArray.from_arrays(
            [scores.slice(i * batch_size, batch_size) for i in range(len(names))], names
        )

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into later filters and score pairs twice.
    udf = arrow_udf(
        score, ", ".join(f"{name} {score_type}" for name in names)
    ).asNondeterministic()
    return udf(*chain.from_iterable(requests.values()))
