"""Group CSV lines into chunks of complete records within the scan tasks.

Whether a line break ends a record depends on all preceding quotes, so file splits can't be parsed independently.
The first pass computes each split's final quote state for both possible start states: inside and outside a quoted
field. Chaining these transitions gives each split's actual start state, from which the second pass tracks the quotes.
Only records that span a split boundary are shuffled.

LF and CR both terminate records, so using either as the line separator yields the same records.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    is_valid_utf8,
    lit,
    sort_array,
    struct,
)

from twinsift.functions import csv_text
from twinsift.sizing import get_rows_per_task

_CHUNKS_PER_TASK = 100
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_SCHEMA = "file_path string, file_block_start bigint"

Split = tuple[str, int]


class MalformedInputError(ValueError):
    """The input has invalid UTF-8, an unterminated quote, or a record that doesn't match its header or schema."""


class _SplitStartState(NamedTuple):
    """Whether a split contains the header, and the offset of the split whose last record it ``continues``, if any."""

    holds_header: bool
    continues: int | None = None


@contextmanager
def same_splits(spark: SparkSession) -> Iterator[None]:
    """Pin file split boundaries for all scans in the block. By default they vary with the available executors."""
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_SETTING)


def split_into_chunks(lines_df: DataFrame, line_sep: str) -> DataFrame:
    """Return ``text`` chunks with their input position (``place``). Call and evaluate this within ``same_splits``.

    A chunk with a null ``owner`` contains complete records, starting with the header if ``holds_header`` is true.
    Other chunks are fragments of records that span splits; pass them to ``merge_fragments``. ``line_sep`` is
    appended to each line.

    Raises:
        MalformedInputError: if a file isn't UTF-8 or ends inside a quoted field.
    """
    spark = lines_df.sparkSession
    batch_size = max(get_rows_per_task(spark) // _CHUNKS_PER_TASK, 1)
    # Collects one narrow row per split, which is less than the driver already holds to plan the scan.
    start_states = spark.sparkContext.broadcast(
        _find_non_default_start_states(
            _summarize_splits(lines_df, batch_size).collect()
        )
    )

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, offset), split_batches in _group_batches_by_split(
            batches, batch_size
        ):
            header_pending, open_owner = start_states.value.get(
                (path, offset), _SplitStartState(offset == 0)
            )
            for index, (owner, text) in enumerate(
                _iter_split_chunks(split_batches, offset, open_owner, line_sep.encode())
            ):
                has_header = header_pending and bool(text.strip(b" \t\r\n"))
                header_pending &= not has_header
                position = {
                    "file_path": [path],
                    "file_block_start": [offset],
                    "piece": [index],
                }
                payload = {
                    "owner": pa.array([owner], pa.int64()),
                    "holds_header": [has_header],
                    "text": [text],
                }
                yield pa.record_batch(position | payload)

    schema = f"{_SPLIT_SCHEMA}, piece bigint, owner bigint, holds_header boolean, text binary"
    chunks_df = _with_quote_transitions(
        lines_df, col("value").cast("binary").alias("line")
    ).mapInArrow(build_chunks, schema)
    position = struct("file_path", "file_block_start", "piece").alias("place")
    return chunks_df.select(
        position, "owner", "holds_header", col("text").cast("string")
    )


def merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble each record that spans splits into one chunk, positioned at its first fragment."""
    text = array_join(sort_array(collect_list(struct("place", "text")))["text"], "")
    records_df = fragments_df.groupBy("place.file_path", "owner").agg(
        F.min("place").alias("place"),
        bool_or("holds_header").alias("holds_header"),
        text.alias("text"),
    )
    return records_df.select(
        "place", lit(None).cast("bigint").alias("owner"), "holds_header", "text"
    )


def _with_quote_transitions(lines_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Flag whether each line ends inside quotes when it starts outside (``opens``) or inside (``stays_open``) them."""
    line = col("value")
    opens = line.contains('"') & csv_text.ends_inside_quotes(line)
    stays_open = ~line.contains('"') | csv_text.ends_inside_quotes(
        concat(lit('"'), line)
    )
    split_columns = "_metadata.file_path", "_metadata.file_block_start"
    return lines_df.select(
        *split_columns,
        opens.alias("opens"),
        stays_open.alias("stays_open"),
        *extra_columns,
    )


def _summarize_splits(lines_df: DataFrame, batch_size: int) -> DataFrame:
    """Aggregate the line flags per split, and flag whether it ``finishes`` a record if it starts inside quotes."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, offset), split_batches in _group_batches_by_split(
            batches, batch_size
        ):
            flags = {
                "opens": False,
                "stays_open": True,
                "finishes": False,
                "is_filled": False,
                "is_utf8": True,
            }
            for batch in split_batches:
                states_if_quoted = _compute_quote_states(batch, flags["stays_open"])
                flags["opens"], flags["stays_open"] = (
                    _compute_quote_states(batch, flags["opens"])[-1],
                    states_if_quoted[-1],
                )
                flags["finishes"] |= not states_if_quoted.all()
                flags["is_filled"] |= batch["is_filled"].true_count > 0
                flags["is_utf8"] &= batch["is_utf8"].false_count == 0
            yield pa.RecordBatch.from_pylist(
                [{"file_path": path, "file_block_start": offset, **flags}]
            )

    checks = col("value").rlike(r"[^ \t\r\n]").alias("is_filled"), is_valid_utf8(
        "value"
    ).alias("is_utf8")
    schema = f"{_SPLIT_SCHEMA}, opens boolean, stays_open boolean, finishes boolean, is_filled boolean, is_utf8 boolean"
    return _with_quote_transitions(lines_df, *checks).mapInArrow(summarize, schema)


def _find_non_default_start_states(
    splits: Iterable[Row],
) -> dict[Split, _SplitStartState]:
    """Propagate the quote state through each file and return the start states that differ from the default.

    By default, a split starts at a record boundary and the first split contains the header.
    """
    non_default_states = {}
    for path, file_splits in groupby(sorted(splits), attrgetter("file_path")):
        header_pending, open_owner = True, None
        for split in file_splits:
            if not split.is_utf8:
                raise MalformedInputError(f"{path} is not UTF-8.")
            offset = split.file_block_start
            state = _SplitStartState(header_pending and split.is_filled, open_owner)
            if state != _SplitStartState(offset == 0):
                non_default_states[path, offset] = state
            header_pending &= not split.is_filled
            if open_owner is None:
                open_owner = offset if split.opens else None
            elif split.finishes:
                open_owner = offset if split.stays_open else None
        if open_owner is not None:
            raise MalformedInputError(f"{path} ends inside a quoted field.")
    return non_default_states


def _iter_split_chunks(
    batches: Iterable[pa.RecordBatch],
    offset: int,
    open_owner: int | None,
    line_sep: bytes,
) -> Iterator[tuple[int | None, bytes]]:
    """Yield ``(owner, text)`` for any leading fragment, the chunks of complete records, and any trailing fragment.

    A fragment's owner is the offset of the split where its record starts. ``open_owner`` is the owner of the record
    still open at the start of this split, if any.
    """
    in_quotes, buffer = open_owner is not None, []
    for batch in batches:
        states = _compute_quote_states(batch, in_quotes)
        record_ends = np.flatnonzero(~states) + 1
        consumed = 0
        in_quotes = states[-1]
        first_end = record_ends[: 0 if open_owner is None else 1]
        for end in sorted({*first_end, *record_ends[-1:]}):
            yield open_owner, b"".join(
                [*buffer, _concat_lines(batch["line"][consumed:end], line_sep)]
            )
            open_owner, buffer, consumed = None, [], end
        if in_quotes:
            buffer.append(_concat_lines(batch["line"][consumed:], line_sep))
    if buffer:
        yield offset if open_owner is None else open_owner, b"".join(buffer)


def _group_batches_by_split(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[tuple[Split, Iterator[pa.RecordBatch]]]:
    """Group a task's lines by source split, in batches of at most ``batch_size`` rows."""

    def slice_batches() -> Iterator[tuple[Split, pa.RecordBatch]]:
        for batch in batches:
            paths = batch["file_path"]
            offsets = batch["file_block_start"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    np.diff(paths.dictionary_encode().indices.to_numpy())
                    | np.diff(offsets)
                )
                + 1
            )
            for start, end in pairwise(
                sorted(
                    {
                        *range(0, batch.num_rows, batch_size),
                        *boundaries.tolist(),
                        batch.num_rows,
                    }
                )
            ):
                yield (paths[start].as_py(), int(offsets[start])), batch.slice(
                    start, end - start
                )

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(slice_batches(), itemgetter(0))
    )


def _compute_quote_states(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line in a consecutive run ends inside a quoted field."""
    opens, stays_open = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays_open")
    )
    # A line with opens == stays_open resets the state. After the last reset, each line that opens a quote toggles it.
    toggles = np.cumsum(opens)
    toggles_at_reset = np.maximum.accumulate(
        np.where(opens == stays_open, toggles - opens, -int(starts_in_quotes))
    )
    return (toggles - toggles_at_reset) % 2 == 1


def _concat_lines(lines: pa.Array, line_sep: bytes) -> bytes:
    return (
        pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), line_sep)[
            0
        ].as_py()
        + line_sep
    )
