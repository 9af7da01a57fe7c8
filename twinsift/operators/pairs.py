"""Generate record pairs from the sort order: adjacent pairs, matching pairs, and sliding-window or multi-pass pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    expr,
    lead,
    posexplode,
    sequence,
    struct,
    when,
)

from twinsift.functions.columns import ColumnNames, as_name_list, named, unordered_pair
from twinsift.functions.similarity import (
    DEFAULT_THRESHOLD,
    DEFAULT_TOKEN_SET_THRESHOLD,
    keys_match,
    match_scores,
    exceeds_threshold,
    sequence_score,
    token_set_score,
)
from twinsift.operators.keys import distinct_keys, stack_keys
from twinsift.operators.ordering import with_neighbours, with_position
from twinsift.storage import materialize

_KEYS_PER_WINDOW = 1_000


def score_adjacent_pairs(keyed: DataFrame, id_column: str) -> DataFrame:
    """Pair every row except the last with the next row and add both scores. Unselected scores aren't computed."""
    ordered = with_neighbours(keyed, ["match_key", id_column])
    pairs = ordered.filter(col("next_row").isNotNull()).select(
        *_build_pair_columns([id_column])
    )
    return with_similarity_scores(pairs, col("first_key"), col("second_key"))


def with_similarity_scores(df: DataFrame, first: Column, second: Column) -> DataFrame:
    """Add the ``sequence_score`` and ``token_set_score`` of two string columns, whether or not they match."""
    return df.withColumns(
        {
            "sequence_score": sequence_score(first, second),
            "token_set_score": token_set_score(first, second),
        }
    )


def compare_with_next(
    keyed: DataFrame,
    id_column: str,
    threshold: int = DEFAULT_THRESHOLD,
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``sort_position``, ``next_row`` and ``next_scores``. A forward-only version of ``compare_neighbours``."""
    ordered = with_neighbours(keyed, ["match_key", id_column], within=within).drop(
        "previous_row"
    )
    return ordered.withColumn(
        "next_scores",
        match_scores(col("match_key"), col("next_row.match_key"), threshold),
    )


def get_matching_pairs(compared: DataFrame, id_columns: ColumnNames) -> DataFrame:
    """Return the matching pairs, with positions and scores, from rows already compared with their next row."""
    matched = compared.filter(col("next_scores").isNotNull())
    return matched.select(
        *_build_pair_columns(as_name_list(id_columns)), "next_scores.*"
    )


def find_token_set_pairs(
    keyed: DataFrame,
    input_order: ColumnNames,
    threshold: int = DEFAULT_TOKEN_SET_THRESHOLD,
    *,
    id_columns: ColumnNames = (),
) -> DataFrame:
    """Return the adjacent pairs whose token-set ``score`` exceeds the threshold, ignoring the sequence score.

    ``first_sequence`` and ``second_sequence`` are the zero-based positions of the two rows in the input.
    """
    order_by = as_name_list(input_order)
    id_names = as_name_list(id_columns)
    numbered = with_position(keyed, order_by, "sequence").select(
        "match_key", "sequence", *map(named, id_names)
    )
    ordered = with_neighbours(
        materialize(numbered), ["match_key", "sequence"], carry=id_names
    )
    pairs = ordered.select(*_build_pair_columns([*id_names, "sequence"])).drop(
        "first_position", "second_position"
    )
    scored = pairs.withColumn(
        "score", token_set_score(col("first_key"), col("second_key"))
    )
    return scored.filter(exceeds_threshold(col("score"), threshold))


def scorer_disagreements(
    keyed: DataFrame, id_column: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the adjacent pairs where exactly one score exceeds the threshold; ``passed_by`` names that score."""
    sequence_passes = exceeds_threshold(col("sequence_score"), threshold)
    token_set_passes = exceeds_threshold(col("token_set_score"), threshold)
    disagreements = score_adjacent_pairs(keyed, id_column).filter(
        sequence_passes != token_set_passes
    )
    return disagreements.withColumn(
        "passed_by", when(sequence_passes, "sequence").otherwise("token_set")
    )


def multi_pass_pairs(
    records: DataFrame,
    passes_by_name: Mapping[str, Sequence[str]],
    id_column: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Union the matching adjacent pairs from several sort keys into ``low_id``, ``high_id`` and a flag per pass."""
    stacked = stack_keys(records, list(passes_by_name.values()), id_column)
    compared = compare_with_next(stacked, id_column, threshold, within=["pass_no"])
    return (
        compared.filter(col("next_scores").isNotNull())
        .groupBy(*unordered_pair(named(id_column), col("next_row")[id_column]))
        .agg(
            *(
                bool_or(col("pass_no") == pass_no).alias(name)
                for pass_no, name in enumerate(passes_by_name)
            )
        )
    )


def find_sorted_neighbourhood_pairs(
    keyed: DataFrame, id_column: str, width: int, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare each distinct key with the next ``width`` keys, finding matches even if unrelated keys separate them."""
    ranked = with_position(distinct_keys(keyed, id_column), ["match_key"])
    pairs = _pairs_within_distance(ranked, ["match_key", "key_rows"], width).select(
        col("first.match_key").alias("first_key"),
        col("second.match_key").alias("second_key"),
        "distance",
        col("first.key_rows").alias("first_rows"),
        col("second.key_rows").alias("second_rows"),
    )
    return pairs.filter(keys_match(col("first_key"), col("second_key"), threshold))


def _pairs_within_distance(
    ranked: DataFrame, columns: Sequence[str], width: int
) -> DataFrame:
    """Pair each row with the next ``width`` rows by ``sort_position``, as structs ``first`` and ``second``.

    Positions are bucketed into small window partitions. The first rows of each bucket are replicated into the
    previous one, so that pairs can cross bucket boundaries.
    """
    bucket_size = max(_KEYS_PER_WINDOW, width)
    primary_bucket = expr(f"sort_position div {bucket_size}")
    overlap_bucket = expr(f"(sort_position - {width}) div {bucket_size}")
    replicated = ranked.withColumn(
        "_window", explode(sequence(overlap_bucket, primary_bucket))
    )
    window = Window.partitionBy("_window").orderBy("sort_position")
    row = struct(*map(named, columns))
    following = array(
        *(lead(row, distance).over(window) for distance in range(1, width + 1))
    )
    return (
        replicated.withColumn("_following", following)
        .filter(col("_window") == primary_bucket)
        .select(row.alias("first"), posexplode("_following").alias("_gap", "second"))
        .filter(col("second").isNotNull())
        .select("first", "second", (col("_gap") + 1).alias("distance"))
    )


def _build_pair_columns(id_columns: Sequence[str]) -> list[Column]:
    """Flatten a row and its ``next_row`` into ``first_*`` and ``second_*`` columns."""
    columns = []
    for source, suffix in [*zip(id_columns, id_columns), ("match_key", "key")]:
        columns += [
            named(source).alias(f"first_{suffix}"),
            col("next_row")[source].alias(f"second_{suffix}"),
        ]
    position = col("sort_position")
    return [
        *columns,
        position.alias("first_position"),
        (position + 1).alias("second_position"),
    ]
