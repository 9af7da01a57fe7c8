"""Look-ahead matching: for each row, find the run of consecutive following rows that match it directly.

A run is always contiguous in the sort order, so it is represented by its end position, and the output stays linear
in the input even when a key has millions of duplicates. All rows with the same key share that end, so only distinct
keys are searched. Most runs end at the next key and are resolved during the sort; the rest are extended within
blocks of positions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from twinsift.functions.columns import ColumnNames, as_name_list, struct_of
from twinsift.functions.scoring import count_following_matches
from twinsift.functions.similarity import DEFAULT_THRESHOLD, with_match_scores
from twinsift.operators.ordering import SortRanges, with_neighbours
from twinsift.operators.skew import lookup_join
from twinsift.sizing import GROUP_ROWS, piece_size
from twinsift.storage import materialize

# The first iteration looks at least this many rows ahead; each later one multiplies the distance by this factor.
_INITIAL_LOOKAHEAD_ROWS = 256
_BLOCKS_PER_GROUP = 4


def with_match_runs(
    keyed: DataFrame,
    tiebreak: ColumnNames,
    threshold: int = DEFAULT_THRESHOLD,
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``sort_position``, ``run_length`` and ``run_end`` (the run's last position, null if it is empty).

    A run stops before the first row that doesn't match, or at the end of the table; it has no length limit.
    All columns of ``keyed`` are materialized once, so select only the ones you need first.
    """
    order_by = ["match_key", *as_name_list(tiebreak)]
    row_count = keyed.count()
    ranges = SortRanges.balanced(keyed, [*within, *order_by], total_rows=row_count)
    key = col("match_key")
    next_key = col("next_row.match_key")
    position = col("sort_position")
    boundary_key = when(~next_key.eqNullSafe(key), key)
    pairs = {"_itself": (boundary_key, key), "_next": (boundary_key, next_key)}
    scored = with_match_scores(
        with_neighbours(keyed, order_by, within=within, ranges=ranges), pairs, threshold
    )
    flags = {
        "_closes_key": boundary_key.isNotNull(),
        "_closes_table": next_key.isNull(),
        "_itself": col("_itself").isNotNull()
        & col("previous_row.match_key").eqNullSafe(key),
        "_next": col("_next").isNotNull(),
    }
    rows = materialize(scored.withColumns(flags).drop("previous_row", "next_row"))
    rows = rows.withColumn("_key", struct_of([*within, "match_key"]))

    def select_run_ends(condition: str) -> DataFrame:
        return rows.filter(condition).select("_key", position.alias("_end"))

    block_size = math.ceil(
        min(piece_size(keyed.sparkSession, row_count), GROUP_ROWS) / _BLOCKS_PER_GROUP
    )
    closed_runs = [select_run_ends("_itself AND NOT _next")]
    open_runs = select_run_ends("_next")
    lookahead = _INITIAL_LOOKAHEAD_ROWS
    while lookahead == _INITIAL_LOOKAHEAD_ROWS or open_runs.count():
        updated_runs = _extend_runs(
            open_runs,
            rows,
            within,
            min(lookahead, row_count),
            block_size,
            ranges.count,
            threshold,
        )
        extended = materialize(updated_runs)
        closed_runs.append(extended.filter("NOT is_open").drop("is_open"))
        open_runs = extended.filter("is_open").drop("is_open")
        lookahead = lookahead * _INITIAL_LOOKAHEAD_ROWS

    joined = lookup_join(
        rows,
        reduce(DataFrame.unionByName, closed_runs),
        "_key",
        "left",
        spread_by="sort_position",
    )
    run_end = when(col("_end") > position, col("_end"))
    run_columns = {
        "run_length": coalesce(run_end - position, lit(0)),
        "run_end": run_end,
    }
    return joined.withColumns(run_columns).drop("_key", "_end", *flags)


def match_index() -> Column:
    """Format each run from ``with_match_runs`` as a comma-separated string of positions, such as ``5,6``.

    The strings for n equal keys hold n(n-1)/2 positions in total, so prefer ``run_end`` on large tables.
    """
    positions = sequence(col("sort_position") + 1, col("run_end"))
    return coalesce(array_join(positions.cast("array<string>"), ","), lit(""))


def _extend_runs(
    runs: DataFrame,
    rows: DataFrame,
    within: Sequence[str],
    reach: int,
    block_size: int,
    tasks: int,
    threshold: int,
) -> DataFrame:
    """Extend each open run by scanning all blocks within ``reach`` rows of its current end in parallel."""

    def scan_blocks(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("block", "position", "is_run")]
        )
        is_run = group["is_run"].to_numpy()
        probe_rows = group.filter(is_run)
        candidate_rows = group.filter(~is_run)
        blocks = np.cumsum(
            np.concatenate(
                [[False], pc.not_equal(group["block"][1:], group["block"][:-1])]
            )
        )
        starts = np.cumsum(~is_run)[is_run]
        limits = np.searchsorted(blocks[~is_run], blocks[is_run], side="right")
        probe_keys, candidate_keys = (
            table["match_key"].to_numpy() for table in (probe_rows, candidate_rows)
        )
        ends = starts + count_following_matches(
            probe_keys, candidate_keys, starts, limits, threshold
        )
        last_matches = candidate_rows.take(pa.array(ends - 1, mask=ends == starts))
        is_open = (ends == limits) & ~last_matches["closes_table"].fill_null(
            True
        ).to_numpy()
        result = probe_rows.select(["_key", "block_no"]).append_column(
            "reached", last_matches["position"]
        )
        return result.append_column("is_open", [is_open])

    def select_block_columns(
        df: DataFrame, position: str, is_last_row: Column, is_run: bool
    ) -> DataFrame:
        block_key = to_json(
            struct(*(col("_key")[name] for name in within), "block_no")
        ).alias("block")
        columns = [
            col(position).alias("position"),
            is_last_row.alias("closes_table"),
            lit(is_run).alias("is_run"),
        ]
        return df.select("_key", "_key.match_key", "block_no", block_key, *columns)

    # A key that continues past the end of a block is represented by the block's last row.
    candidates = rows.filter(f"_closes_key OR (sort_position + 1) % {block_size} = 0")
    candidates = candidates.withColumn(
        "block_no", expr(f"sort_position div {block_size}")
    )
    next_blocks = expr(
        f"explode(sequence((_end + 1) div {block_size}, (_end + {max(reach, 1)}) div {block_size}))"
    )
    probes = runs.withColumn("block_no", next_blocks)
    combined = select_block_columns(
        candidates, "sort_position", col("_closes_table"), is_run=False
    )
    combined = combined.union(
        select_block_columns(probes, "_end", lit(False), is_run=True)
    )
    num_groups = tasks * max(math.ceil(rows.count() / (tasks * GROUP_ROWS)), 1)
    partitioned = combined.withColumn(
        "group", pmod(F.hash("block"), lit(num_groups))
    ).repartitionById(tasks, "group")
    schema = combined.selectExpr(
        "_key", "block_no", "bigint(NULL) AS reached", "is_run AS is_open"
    ).schema
    block_results = partitioned.groupBy("group").applyInArrow(scan_blocks, schema)

    # A run with no match in a block ends just before that block, unless it has already ended earlier.
    end = coalesce("reached", col("block_no") * block_size - 1)
    first_closed_end = F.min(when(~col("is_open"), end))
    aggregations = [
        coalesce(first_closed_end, F.max(end)).alias("_end"),
        first_closed_end.isNull().alias("is_open"),
    ]
    return block_results.groupBy("_key").agg(*aggregations)
