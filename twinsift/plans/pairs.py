"""Find and score record pairs and runs of consecutive matches in the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinsift.jobs.matching import find_runs, list_token_set_pairs
from twinsift.operators import blocking, pairs, similar
from twinsift.operators.labels import DUPLICATE, label_keyed
from twinsift.plans.register import (
    RECORD_ID_RENAMES,
    KEY_COLUMNS,
    KEY_ORDERS,
    read_keyed_people,
    people,
)

_PAIR_COLUMN_RENAMES = {
    "first_rec_id": "rec_id",
    "second_rec_id": "next_rec_id",
    "first_key": "match_key",
    "second_key": "next_key",
}


def match_pair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every matching pair of adjacent records with sort positions and scores, as an audit trail."""
    return pairs.get_matching_pairs(
        pairs.compare_with_next(read_keyed_people(spark, data_dir), "rec_id"), "rec_id"
    )


def anchored_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record, find the run of consecutive following records that match it directly."""
    runs = find_runs(
        spark,
        people(spark, data_dir).select("rec_id", *KEY_COLUMNS),
        KEY_COLUMNS,
        id_column="rec_id",
    )
    return runs.select("rec_id", "match_key", "sort_position", "run_length", "run_end")


def token_set_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the adjacent pairs whose token-set score exceeds 88, with their original input positions."""
    return list_token_set_pairs(
        spark, people(spark, data_dir), KEY_COLUMNS, id_column="rec_id"
    ).select(
        "first_rec_id",
        "second_rec_id",
        "first_sequence",
        "second_sequence",
        "first_key",
        "second_key",
        "score",
    )


def sequence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every adjacent pair by Ratcliff/Obershelp similarity."""
    scored_pairs = pairs.score_adjacent_pairs(
        read_keyed_people(spark, data_dir), "rec_id"
    )
    return scored_pairs.withColumnsRenamed(_PAIR_COLUMN_RENAMES).select(
        "rec_id", "next_rec_id", "sequence_score"
    )


def token_set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every adjacent pair by token-set similarity."""
    scored_pairs = pairs.score_adjacent_pairs(
        read_keyed_people(spark, data_dir), "rec_id"
    )
    return scored_pairs.withColumnsRenamed(_PAIR_COLUMN_RENAMES).select(
        "rec_id", "next_rec_id", "token_set_score"
    )


def scorer_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the adjacent pairs on which the two similarity scorers disagree."""
    disagreements = pairs.scorer_disagreements(
        read_keyed_people(spark, data_dir), "rec_id"
    )
    return disagreements.withColumnsRenamed(_PAIR_COLUMN_RENAMES).drop(
        "first_position", "second_position"
    )


def multi_pass_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the adjacent matches from three key column orders, to catch duplicates whose key prefixes differ."""
    return pairs.multi_pass_pairs(
        people(spark, data_dir), KEY_ORDERS, "rec_id"
    ).withColumnsRenamed(RECORD_ID_RENAMES)


def wide_neighbourhood_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each key with the next four in sort order (sorted neighbourhood method)."""
    return pairs.find_sorted_neighbourhood_pairs(
        read_keyed_people(spark, data_dir), "rec_id", width=4
    )


def blocked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all matching key pairs by blocking on surname and date of birth, regardless of sort position."""
    blocking_columns = ("surname", "date_of_birth")
    return blocking.find_blocked_pairs(
        read_keyed_people(spark, data_dir, also=blocking_columns), blocking_columns
    )


def approx_all_matching_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all matching key pairs in the register, including the many that are not adjacent in sort order."""
    return similar.find_all_matching_pairs(read_keyed_people(spark, data_dir), "rec_id")


def residual_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matching key pairs that deduplication misses because they are not adjacent in sort order."""
    survivors = label_keyed(read_keyed_people(spark, data_dir), "rec_id").filter(
        col("match_level") != DUPLICATE
    )
    return similar.find_all_matching_pairs(survivors, "rec_id")
