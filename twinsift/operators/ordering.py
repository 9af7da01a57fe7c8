"""Compute row positions and neighbours in a global sort order without moving the table to a single partition.

The order is split into ranges at sampled boundary rows. Each range is one task with an ordinary window, and what
it needs from other ranges (its offset, the preceding row, the following row) comes from a map-side aggregate with
one row per range. Boundaries include the tie-break columns, so even a hot key covering a third of the table is
split across ranges. The table is shuffled once, and comes out physically sorted: partition i holds range i.
(``repartitionByRange`` can't be used here, since it resamples its bounds in every job and doesn't expose them.)

These functions eagerly scan the sort columns a few times. Pass them a stored table or a cheap projection of
one, and ``materialize`` anything expensive or non-deterministic first.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    ntile,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from twinsift.functions.columns import all_of, named, struct_of, seeded_uniform
from twinsift.sizing import get_max_ranges, measure_table_size, piece_size
from twinsift.storage import materialize, scratch_scope

RANGE_COLUMN = "_range"

_SAMPLES_PER_RANGE = 100
# One task sorts the samples for at most this many ranges, or fewer if long keys hit the byte limit.
_SAMPLED_RANGES_PER_TASK = 128
_SAMPLED_BYTES_PER_TASK = 32 * 2**20
# Longer lists of split points or boundary rows are passed as a scalar subquery to keep the plan text short.
_MAX_LITERAL_LENGTH = 16_384

# Split points and boundary rows are serialized as JSON; the default formats would truncate microseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SortRanges:
    """A range partitioning by ``columns``, ascending. Range i + 1 starts at the JSON-encoded row ``cuts[i]``."""

    columns: tuple[str, ...]
    cuts: tuple[str, ...]

    @classmethod
    def balanced(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        rows_per_range: int | None = None,
        total_rows: int | None = None,
    ) -> SortRanges:
        """Split ``rows`` into sort ranges of roughly equal size. Only the boundaries are collected to the driver."""
        row_count = max(rows.count() if total_rows is None else total_rows, 1)
        rows_per_range = rows_per_range or piece_size(rows.sparkSession, row_count)
        num_ranges = min(
            max(math.ceil(row_count / rows_per_range), 2),
            get_max_ranges(rows.sparkSession),
        )
        with scratch_scope(rows.sparkSession):
            return cls._at_quantiles(rows, columns, row_count, num_ranges, seed=0)

    @classmethod
    def _at_quantiles(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        row_count: int,
        wanted: int,
        seed: int,
    ) -> SortRanges:
        """Split at the quantiles of a sample. A sample too large for one task is itself sorted in coarser ranges."""
        sort_key = struct_of(columns)
        sampled_rows = rows.filter(
            seeded_uniform(sort_key, seed) <= wanted * _SAMPLES_PER_RANGE / row_count
        )
        sample = sampled_rows.select(sort_key.alias("value")).distinct()
        if wanted <= _SAMPLED_RANGES_PER_TASK:
            window = Window.orderBy("value")
            tiles = sample.coalesce(1).withColumn("tile", ntile(wanted).over(window))
            tiles = tiles.withColumn("previous_tile", lag("tile").over(window))
        else:
            sample = materialize(sample)
            size, num_bytes = (max(metric, 1) for metric in measure_table_size(sample))
            num_tasks = math.ceil(
                max(
                    wanted / _SAMPLED_RANGES_PER_TASK,
                    num_bytes / _SAMPLED_BYTES_PER_TASK,
                )
            )
            coarse_ranges = cls._at_quantiles(
                sample, ["value"], size, min(num_tasks, wanted // 2), seed + 1
            )
            tiles = _numbered(sample, coarse_ranges, "at").selectExpr(
                "value",
                f"at * {wanted} div {size} AS tile",
                f"greatest(at - 1, 0) * {wanted} div {size} previous_tile",
            )
        boundaries = sorted(
            tiles.filter("tile > previous_tile")
            .select("tile", _to_json(col("value")))
            .collect()
        )
        return cls(tuple(columns), tuple(boundary for _, boundary in boundaries))

    @classmethod
    def at_sample(
        cls, rows: DataFrame, columns: Sequence[str], fraction: float, seed: int = 0
    ) -> SortRanges:
        """Start a range at each distinct value of ``columns`` with probability ``fraction``."""
        sort_key = struct_of(columns)
        sampled_rows = rows.filter(seeded_uniform(sort_key, seed) <= fraction)
        boundaries = sampled_rows.agg(
            transform(sort_array(collect_set(sort_key)), _to_json)
        ).collect()[0][0]
        return cls(tuple(columns), tuple(boundaries))

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's range id, using a binary search that is unrolled so that it stays in generated code.

        Materialize the result before filtering or joining on the id, or the optimizer will inline all the steps.
        """
        sort_key = struct_of(self.columns)
        key_type = _get_data_type(rows, sort_key)
        rows = rows.withColumn(RANGE_COLUMN, lit(0))
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = _literal_array(
                self.cuts[2**level - 1 :: 2 ** (level + 1)], key_type
            )
            upper_half = when(sort_key >= get(pivots, col(RANGE_COLUMN)), 1).otherwise(
                0
            )
            rows = rows.withColumn(RANGE_COLUMN, col(RANGE_COLUMN) * 2 + upper_half)
        return rows

    def partition(self, assigned: DataFrame) -> DataFrame:
        """Repartition so that partition i holds range i."""
        return assigned.repartitionById(self.count, RANGE_COLUMN)


def with_position(
    rows: DataFrame, order_by: Sequence[str], name: str = "sort_position"
) -> DataFrame:
    """Number the rows from 0 without gaps, ascending by ``order_by`` (nulls first), which must be unique."""
    return _numbered(rows, SortRanges.balanced(rows, order_by), name)


def with_position_nulls_last(
    rows: DataFrame, order_by: Sequence[str], tiebreak: str, name: str = "sort_position"
) -> DataFrame:
    """Number the rows from 0 by several columns, each ascending with nulls last, then by ``tiebreak``."""
    null_flags = {
        f"_is_null_{index}": named(column).isNull()
        for index, column in enumerate(order_by)
    }
    sort_columns = [column for pair in zip(null_flags, order_by) for column in pair]
    return with_position(
        rows.withColumns(null_flags), [*sort_columns, tiebreak], name
    ).drop(*null_flags)


def with_neighbours(
    rows: DataFrame,
    order_by: Sequence[str],
    *,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
    ranges: SortRanges | None = None,
) -> DataFrame:
    """Add ``sort_position``, ``previous_row`` and ``next_row`` in the order of ``order_by``, which must be unique.

    The two neighbours are structs of the ``within``, ``order_by`` and ``carry`` columns, null at the ends. The
    ``within`` columns define groups that are ordered independently and may be of any size.
    """
    ranges = ranges or SortRanges.balanced(rows, [*within, *order_by])
    assigned = ranges.assign(rows)
    row = struct_of([*within, *order_by, *carry])
    preceding_row, following_row, offset = _get_range_context(
        assigned, ranges, row, within
    )

    def is_same_group(neighbour: Column) -> Column:
        return all_of(neighbour[column].eqNullSafe(named(column)) for column in within)

    window = Window.partitionBy(RANGE_COLUMN, *map(named, within)).orderBy(
        *map(named, order_by)
    )
    columns = {
        "sort_position": when(is_same_group(preceding_row), offset).otherwise(0)
        + row_number().over(window)
        - 1,
        "previous_row": coalesce(
            lag(row).over(window), when(is_same_group(preceding_row), preceding_row)
        ),
        "next_row": coalesce(
            lead(row).over(window), when(is_same_group(following_row), following_row)
        ),
    }
    return ranges.partition(assigned).withColumns(columns).drop(RANGE_COLUMN)


def fill_gaps(
    rows: DataFrame, ranges: SortRanges, *, forward: str, backward: str | None = None
) -> DataFrame:
    """Forward-fill nulls in the ``forward`` column and backward-fill nulls in the ``backward`` column.

    A gap may be of any length and span any number of ranges.
    """
    assigned = ranges.assign(rows)
    names = [forward, backward] if backward else [forward]
    boundary_values = _get_boundary_fill_values(assigned, ranges, names)
    window = Window.partitionBy(RANGE_COLUMN).orderBy(*map(named, ranges.columns))

    def fill_column(
        name: str, window_function: str, fallbacks: list[str | None]
    ) -> Column:
        local_value = expr(f"{window_function}(`{name}`) IGNORE NULLS").over(window)
        return coalesce(
            name,
            local_value,
            _lookup_by_range(fallbacks, _get_data_type(rows, struct(name)))[name],
        )

    columns = {
        forward: fill_column(
            forward, "lag", _forward_fill_exclusive(boundary_values[forward])
        )
    }
    if backward:
        columns[backward] = fill_column(
            backward,
            "lead",
            _forward_fill_exclusive(boundary_values[backward][::-1])[::-1],
        )
    return ranges.partition(assigned).withColumns(columns).drop(RANGE_COLUMN)


def get_boundary_rows(rows: DataFrame, ranges: SortRanges) -> DataFrame:
    """Return the ``earlier`` and ``later`` row on either side of each range boundary, without sorting the table."""
    sort_key = struct_of(ranges.columns)
    last_rows = (
        ranges.assign(rows).groupBy(RANGE_COLUMN).agg(F.max(sort_key).alias("earlier"))
    )
    upper_bound = F.slice(
        _literal_array(ranges.cuts, _get_data_type(rows, sort_key)),
        col(RANGE_COLUMN) + 1,
        1,
    )
    return last_rows.select("earlier", explode(upper_bound).alias("later"))


def top_ranked(
    rows: DataFrame, ascending_by: Sequence[Column], count: int, name: str
) -> DataFrame:
    """Return the first ``count`` rows in sort order, ranked from 1. Only those rows are gathered in a single task."""
    ranking = sort_array(
        collect_list(struct(*ascending_by, struct_of(rows.columns).alias("_row")))
    )
    top_rows = rows.orderBy(*ascending_by).limit(count).agg(ranking.alias("_ranking"))
    ranked = top_rows.select(posexplode("_ranking._row").alias("_place", "_row"))
    return ranked.select((col("_place") + 1).alias(name), "_row.*")


def _numbered(rows: DataFrame, ranges: SortRanges, name: str) -> DataFrame:
    assigned = ranges.assign(rows)
    range_sizes = dict(assigned.groupBy(RANGE_COLUMN).count().collect())
    offsets = accumulate(
        (range_sizes.get(range_id, 0) for range_id in range(len(ranges.cuts))),
        initial=0,
    )
    window = Window.partitionBy(RANGE_COLUMN).orderBy(*map(named, ranges.columns))
    position = (
        _lookup_by_range(map(str, offsets), LongType()) + row_number().over(window) - 1
    )
    return ranges.partition(assigned).withColumn(name, position).drop(RANGE_COLUMN)


def _get_range_context(
    assigned: DataFrame, ranges: SortRanges, row: Column, within: Sequence[str]
) -> tuple[Column, Column, Column]:
    """Return each range's preceding row, its following row, and the running row count of the preceding row's group."""
    preceding: list[str | None] = [None] * ranges.count
    following: list[str | None] = [None] * ranges.count
    offsets = [0] * ranges.count
    range_bounds = sorted(_aggregate_range_bounds(assigned, row, within).collect())
    current_group, running_count = None, 0
    for earlier, later in pairwise(range_bounds):
        running_count = earlier.last_table_rows + (
            running_count if earlier.last_table == current_group else 0
        )
        current_group = earlier.last_table
        preceding[later[RANGE_COLUMN]], offsets[later[RANGE_COLUMN]] = (
            earlier.last_row,
            running_count,
        )
        following[earlier[RANGE_COLUMN]] = later.first_row
    row_type = _get_data_type(assigned, row)
    return (
        _lookup_by_range(preceding, row_type),
        _lookup_by_range(following, row_type),
        _lookup_by_range(map(str, offsets), LongType()),
    )


def _aggregate_range_bounds(
    assigned: DataFrame, row: Column, within: Sequence[str]
) -> DataFrame:
    group_bounds = assigned.groupBy(RANGE_COLUMN, *map(named, within)).agg(
        F.min(row).alias("_first"),
        F.max(row).alias("_last"),
        F.count("*").alias("_rows"),
    )
    return group_bounds.groupBy(RANGE_COLUMN).agg(
        _to_json(F.min("_first")).alias("first_row"),
        _to_json(F.max("_last")).alias("last_row"),
        _to_json(F.max(struct_of(within))).alias("last_table"),
        max_by("_rows", "_last").alias("last_table_rows"),
    )


def _get_boundary_fill_values(
    assigned: DataFrame, ranges: SortRanges, names: Sequence[str]
) -> dict[str, list[str | None]]:
    """Return, per range, the last non-null value of the first column and the first non-null value of the second."""
    boundary_values: dict[str, list[str | None]] = {
        name: [None] * ranges.count for name in names
    }
    not_null_conditions = [col(name).isNotNull() for name in names]
    aggregations = [
        _to_json(
            agg_function(struct(name), when(has_value, struct_of(ranges.columns)))
        ).alias(name)
        for name, has_value, agg_function in zip(
            names, not_null_conditions, (max_by, min_by)
        )
    ]
    for row in (
        assigned.filter(reduce(or_, not_null_conditions))
        .groupBy(RANGE_COLUMN)
        .agg(*aggregations)
        .collect()
    ):
        for name in names:
            boundary_values[name][row[RANGE_COLUMN]] = row[name]
    return boundary_values


def _forward_fill_exclusive(values: Sequence[str | None]) -> list[str | None]:
    """Return, for each index, the last non-null value strictly before it."""
    return list(
        accumulate(values[:-1], lambda acc, value: value or acc, initial="null")
    )


def _lookup_by_range(json_values: Iterable[str | None], data_type: DataType) -> Column:
    return get(_literal_array(json_values, data_type), col(RANGE_COLUMN))


def _literal_array(json_values: Iterable[str | None], element_type: DataType) -> Column:
    text = "[" + ",".join(value or "null" for value in json_values) + "]"

    def parse_json(source: Column) -> Column:
        return from_json(
            source, ArrayType(element_type), {**_JSON_OPTIONS, "mode": "FAILFAST"}
        )

    if len(text) <= _MAX_LITERAL_LENGTH:
        return parse_json(lit(text))
    return (
        SparkSession.active()
        .createDataFrame(pa.table({"text": [text]}))
        .select(parse_json(col("text")))
        .scalar()
    )


def _to_json(value: Column) -> Column:
    return to_json(value, _JSON_OPTIONS)


def _get_data_type(rows: DataFrame, value: Column) -> DataType:
    return rows.select(value).schema[0].dataType
