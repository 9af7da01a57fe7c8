"""Distributed suffix sorting with the difference cover algorithm (DC3), used to find duplicate text windows.

Based on Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (2006), and Kulla and Sanders,
"Scalable parallel suffix array construction" (2007):

1. Sort the symbol triples at the sample positions (those not divisible by three) and replace each with its rank.
2. Recurse on the resulting text, which is a third shorter, to rank the sample suffixes.
3. Merge in the remaining suffixes: any two positions are both in the sample after a common shift of at most two.
4. Suffixes with equal prefixes are now adjacent.

Suffixes are only compared up to a fixed prefix depth. Each level compares a third as many symbols as the level above,
and the recursion ends once the prefix is short enough to sort directly. Comparisons are exact and never rely on hashes.

The text is stored in blocks of about a megabyte, and every sort is a sample sort across all blocks. A symbol is a row
of bytes. An all-zero row separates strings, and no prefix crosses it. Every block ends with a separator.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from twinsift.llm.batches import mark_run_starts
from twinsift.llm.exchange import ExchangeProtocol, BlockRequest, run_exchange
from twinsift.sizing import get_max_ranges
from twinsift.storage import materialize, materialize_with_cleanup

BLOCK_SCHEMA = "block bigint, text binary, doc_ids array<bigint>, starts array<int>, offsets array<int>"
_SPAN_SCHEMA = "doc_id bigint, start int, end int"

# Up to this depth, a prefix is no longer than its merge record plus a triple, so recursing saves nothing.
_MAX_DIRECT_SORT_DEPTH = 10
_SAMPLES_PER_BLOCK = 16
_RANGES_PER_TASK = 3
# Bits reserved for a record's index or rank. A task sorts about a million records at a time.
_RANK_BITS = 24
_DIGIT_BYTES = (64 - _RANK_BITS) // 8
_ORIGIN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4")])

Block = dict
PositionSelector = Callable[[np.ndarray], np.ndarray]


class _TextLevel(NamedTuple):
    """One recursion level: materialized blocks, a function that reads their symbols, and the symbol width in bytes."""

    blocks: DataFrame
    symbols_of: Callable[[Block], np.ndarray]
    width: int


class _SortSpec(NamedTuple):
    """Input and ordering of a distributed sort.

    ``describe`` returns a block's text length, the positions selected for sorting, and a record of ``width`` bytes for
    each position. ``rank`` ranks records in ascending order, giving equal records the same rank.
    """

    blocks: DataFrame
    describe: Callable[[Block, PositionSelector], tuple[int, np.ndarray, np.ndarray]]
    rank: Callable[[np.ndarray], np.ndarray]
    width: int


def make_block(block_id: int, chunks: list[tuple[int, int, bytes]]) -> dict:
    """Build a ``BLOCK_SCHEMA`` row from document chunks, given as (``doc_id``, start offset, UTF-8 bytes) tuples."""
    doc_ids, starts, texts = zip(*sorted(chunks))
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])]).tolist()
    # 0xFF is a safe separator because it never occurs in UTF-8.
    text = b"\xff".join([*texts, b""])
    return {
        "block": block_id,
        "text": text,
        "doc_ids": doc_ids,
        "starts": starts,
        "offsets": offsets,
    }


def repeated_windows(blocks: DataFrame, wanted_ranges: int, window: int) -> DataFrame:
    """Return the byte spans (``doc_id``, ``start``, ``end``) of all runs of windows that have an earlier occurrence.

    Args:
        blocks: materialized rows built by ``make_block``. Each window must belong to at most one chunk.
        wanted_ranges: target number of range partitions per sort; about one per megabyte of text.
    """
    num_ranges = min(wanted_ranges, get_max_ranges(blocks.sparkSession))
    spec = _build_suffix_sort_spec(
        _TextLevel(blocks, _read_byte_symbols, 1), window, num_ranges
    )
    describe = spec.describe
    rank = spec.rank
    width = spec.width
    splitters = _choose_splitters(spec, num_ranges)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[BlockRequest]:
        for block in _rows(batches):
            size, positions, records = describe(block, np.asarray)
            unique_indices, _, range_ids = _route_to_ranges(records, splitters, rank)
            sent_positions = positions[unique_indices].astype(np.int32)
            is_window = np.zeros(size, bool)
            is_window[positions] = True
            layout = {name: block[name] for name in ("doc_ids", "starts", "offsets")}
            payload = _hstack_fields(
                _take(records, unique_indices),
                _as_byte_rows(_lookup_origins(layout, sent_positions)),
            )
            yield BlockRequest(
                block["block"],
                _as_void_items(payload),
                range_ids,
                (sent_positions, np.packbits(is_window), layout),
            )

    def mark_duplicates(_: int, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        records = _as_byte_rows(items)
        origins = records[:, width:].view(_ORIGIN_DTYPE)[:, 0]
        return np.arange(len(items)), ~_mark_first_occurrences(
            rank(_hstack_fields(records[:, :width])), origins
        )

    def build_spans(context: tuple, is_duplicate: np.ndarray) -> pa.Table:
        sent_positions, is_window, layout = context
        # Only a window's first occurrence in the block needs a response; the others are always duplicates.
        repeated = np.unpackbits(is_window).view(bool)
        repeated[sent_positions] = is_duplicate
        run_starts, run_ends = (
            np.flatnonzero(np.diff(repeated, prepend=False)).reshape(-1, 2).T
        )
        origins = _lookup_origins(layout, run_starts)
        span_ends = (origins["start"] + run_ends - run_starts + window - 1).astype(
            np.int32
        )
        return pa.table(
            {
                "doc_id": origins["doc_id"].copy(),
                "start": origins["start"].copy(),
                "end": span_ends,
            }
        )

    protocol = ExchangeProtocol(
        build_requests,
        mark_duplicates,
        build_spans,
        np.dtype(f"V{width + _ORIGIN_DTYPE.itemsize}"),
        np.dtype(bool),
        _SPAN_SCHEMA,
    )
    return run_exchange(spec.blocks, protocol, num_ranges, _RANGES_PER_TASK)


def _build_suffix_sort_spec(
    level: _TextLevel, depth: int, num_ranges: int
) -> _SortSpec:
    """Build the spec for sorting all suffixes by their first ``depth`` symbols."""
    if depth <= _MAX_DIRECT_SORT_DEPTH:
        return _SortSpec(
            level.blocks,
            partial(_prefix_records, level.symbols_of, depth),
            _rank_rows,
            depth * level.width,
        )
    sample_depth = (depth - 2) // 3
    sample_ranks = materialize_with_cleanup(
        level.blocks.sparkSession,
        lambda: _names(
            _build_suffix_sort_spec(
                _build_sample_level(level, num_ranges), sample_depth, num_ranges
            ),
            num_ranges,
        ),
    )
    name_width = _rank_width(num_ranges)
    return _SortSpec(
        level.blocks.join(
            sample_ranks.toDF("block", "sample_ranks").hint("shuffle_hash"), "block"
        ),
        partial(
            _build_merge_records, level.symbols_of, depth, sample_depth, name_width
        ),
        partial(_rank_merge_records, level.width, name_width),
        1 + 2 * name_width + (2 + depth - 3 * sample_depth) * level.width,
    )


def _build_sample_level(level: _TextLevel, num_ranges: int) -> _TextLevel:
    """Build the next recursion level by ranking the sample triples. Triples no wider than a rank are used directly."""
    symbols_of = level.symbols_of
    name_width = _rank_width(num_ranges)
    if 3 * level.width <= name_width:
        return _TextLevel(
            level.blocks.select("block", "text"),
            lambda block: _pack_triples(symbols_of(block)),
            3 * level.width,
        )
    names = materialize(
        _names(
            _SortSpec(
                level.blocks,
                partial(_triple_records, symbols_of),
                _rank_rows,
                3 * level.width,
            ),
            num_ranges,
        )
    )
    return _TextLevel(
        names,
        lambda block: np.frombuffer(block["names"], np.uint8).reshape(-1, name_width),
        name_width,
    )


def _names(spec: _SortSpec, num_ranges: int) -> DataFrame:
    """Sort records globally and return their lexicographic ``names`` (range id, then rank within it) per ``block``."""
    describe = spec.describe
    rank = spec.rank
    name_width = _rank_width(num_ranges)
    splitters = _choose_splitters(spec, num_ranges)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[BlockRequest]:
        for block in _rows(batches):
            size, positions, records = describe(block, np.asarray)
            unique_indices, first_occurrences, range_ids = _route_to_ranges(
                records, splitters, rank
            )
            # The distance to the first occurrence is constant throughout a repeated passage, so run-length encode it.
            distances = np.zeros(size, np.int32)
            distances[positions] = positions - positions[first_occurrences]
            run_starts = np.flatnonzero(mark_run_starts(distances)).astype(np.int32)
            run_lengths = np.diff(run_starts, append=np.int32(size))
            context = (
                block["block"],
                positions[unique_indices].astype(np.int32),
                distances[run_starts],
                run_lengths,
            )
            yield BlockRequest(
                block["block"],
                _as_void_items(_take(records, unique_indices)),
                range_ids,
                context,
            )

    def assign_names(range_id: int, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = (
            np.int64(range_id << _RANK_BITS) + 1 + rank(_as_byte_rows(items))
        ).astype(">u8")
        return np.arange(len(items)), _as_void_items(
            _as_byte_rows(names)[:, -name_width:]
        )

    def expand_names(context: tuple, names: np.ndarray) -> pa.Table:
        block_id, sent_positions, distances, run_lengths = context
        source_positions = np.arange(run_lengths.sum()) - np.repeat(
            distances, run_lengths
        )
        names_by_position = np.zeros(len(source_positions), names.dtype)
        names_by_position[sent_positions] = names
        return pa.table(
            {
                "block": [block_id],
                "names": [names_by_position.take(source_positions).tobytes()],
            }
        )

    dtypes = np.dtype(f"V{spec.width}"), np.dtype(f"V{name_width}")
    protocol = ExchangeProtocol(
        build_requests,
        assign_names,
        expand_names,
        *dtypes,
        "block bigint, names binary",
    )
    return run_exchange(spec.blocks, protocol, num_ranges, _RANGES_PER_TASK)


def _choose_splitters(spec: _SortSpec, num_ranges: int) -> np.ndarray:
    """Choose range partition boundaries by sampling evenly spaced records from up to ``num_ranges`` blocks."""
    describe = spec.describe

    def subsample_positions(positions: np.ndarray) -> np.ndarray:
        return positions[:: len(positions) // _SAMPLES_PER_BLOCK + 1]

    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            yield pa.record_batch(
                {"records": [describe(block, subsample_positions)[2].tobytes()]}
            )

    samples = spec.blocks.mapInArrow(sample_records, "records binary")
    sampled_rows = (
        samples.orderBy(xxhash64("records")).take(num_ranges) if num_ranges > 1 else []
    )
    records = np.frombuffer(
        b"".join(row.records for row in sampled_rows), np.uint8
    ).reshape(-1, spec.width)
    return records[
        np.argsort(spec.rank(records))[
            np.arange(1, min(num_ranges, len(records))) * len(records) // num_ranges
        ]
    ]


def _route_to_ranges(
    records: np.ndarray, splitters: np.ndarray, rank: Callable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate records and assign them to range partitions.

    Returns the first index of each distinct record in sorted order, the index of every record's first occurrence, and
    the range id of each distinct record.
    """
    num_records = len(records)
    ranks = rank(np.vstack([records, splitters])).astype(np.intp)
    first_by_rank = np.full(len(ranks), num_records, np.int32)
    np.minimum.at(
        first_by_rank, ranks[:num_records], np.arange(num_records, dtype=np.int32)
    )
    unique_ranks = np.flatnonzero(first_by_rank < num_records)
    return (
        first_by_rank[unique_ranks],
        first_by_rank[ranks[:num_records]],
        np.searchsorted(ranks[num_records:], unique_ranks, side="right"),
    )


def _prefix_records(
    symbols_of: Callable, depth: int, block: Block, pick: PositionSelector
) -> tuple[int, np.ndarray, np.ndarray]:
    symbols = symbols_of(block)
    positions = pick(np.flatnonzero(_separator_free_mask(symbols, depth)))
    return len(symbols), positions, _take(symbols, positions, depth)


def _triple_records(
    symbols_of: Callable, block: Block, pick: PositionSelector
) -> tuple[int, np.ndarray, np.ndarray]:
    symbols = symbols_of(block)
    sampled = _sample_positions(len(symbols))
    positions = pick(np.flatnonzero(_separator_free_mask(symbols, 3)[sampled]))
    return len(sampled), positions, _take(symbols, sampled[positions], 3)


def _build_merge_records(
    symbols_of: Callable,
    depth: int,
    sample_depth: int,
    name_width: int,
    block: Block,
    pick: PositionSelector,
) -> tuple[int, np.ndarray, np.ndarray]:
    """Build a record for each suffix for the merge step.

    A record holds the position modulo 3, the first two symbols, the ranks of the next sample suffixes with residues 1
    and 2, and the trailing symbols of the prefix, which those ranks may not cover.
    """
    symbols = symbols_of(block)
    ranks = np.frombuffer(block["sample_ranks"], np.uint8).reshape(-1, name_width)
    positions = pick(np.flatnonzero(_separator_free_mask(symbols, depth)))
    triple_indices = positions // 3
    records = _hstack_fields(
        (positions - 3 * triple_indices).astype(np.uint8)[:, None],
        _take(symbols, positions, 2),
        _take(ranks, (positions + 1) // 3),
        _take(ranks[(len(symbols) + 1) // 3 :], triple_indices),
        _take(symbols[3 * sample_depth :], positions, depth - 3 * sample_depth),
    )
    return len(symbols), positions, records


def _rank_merge_records(
    symbol_width: int, name_width: int, records: np.ndarray
) -> np.ndarray:
    """Rank each merge record by the number of smaller records. Each shift compares two of the three residue classes."""
    residues = records[:, 0].copy()
    indices_by_residue = [np.flatnonzero(residues == residue) for residue in range(3)]
    field_offsets = np.cumsum([1, 2 * symbol_width, name_width, name_width])
    _, heads, mod1_ranks, mod2_ranks, tails = zip(
        *(np.hsplit(_take(records, rows), field_offsets) for rows in indices_by_residue)
    )
    num_smaller = np.zeros(len(records), np.int32)
    for shift in range(3):
        left = (1 - shift) % 3
        right = (2 - shift) % 3
        head_width = shift * symbol_width
        left_keys = _hstack_fields(
            heads[left][:, :head_width], mod1_ranks[left], tails[left]
        )
        right_keys = _hstack_fields(
            heads[right][:, :head_width], mod2_ranks[right], tails[right]
        )
        order, differs = _sort_rows(
            np.vstack([left_keys, right_keys]), head_width + name_width - 1
        )
        merged_ranks = np.maximum.accumulate(
            np.arange(len(order), dtype=np.int32) * differs
        )
        is_left = order < len(left_keys)
        # Each residue class is ``left`` once and ``right`` once, and counts its own records only when it is ``left``.
        counts = np.empty_like(merged_ranks)
        counts[order] = np.maximum(
            merged_ranks * is_left,
            (np.cumsum(is_left, dtype=np.int32) - is_left).take(merged_ranks),
        )
        num_smaller[
            np.concatenate([indices_by_residue[left], indices_by_residue[right]])
        ] += counts
    return num_smaller


def _rank_rows(rows: np.ndarray) -> np.ndarray:
    order, differs = _sort_rows(rows, 2 * _DIGIT_BYTES)
    ranks = np.empty(len(rows), np.int32)
    ranks[order] = np.cumsum(differs, dtype=np.int32) - 1
    return ranks


def _sort_rows(
    rows: np.ndarray, min_prefix_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the byte rows, and a mask of the sorted rows that differ from the previous row.

    The first ``min_prefix_width`` bytes are enough to order nearly all rows. Only groups that tie on the prefix but
    differ after it are sorted on their full width.
    """
    count, width = rows.shape
    if count >= 2**_RANK_BITS:
        raise ValueError(
            f"A task can't sort {count} suffixes; use smaller blocks or allow more ranges."
        )
    prefix_width = min(math.ceil(min_prefix_width / _DIGIT_BYTES) * _DIGIT_BYTES, width)
    order = _radix_argsort(rows, prefix_width)
    sorted_rows = rows.take(order, axis=0)
    is_group_start = _differs_from_previous(sorted_rows, 0, prefix_width)
    tail_differs = _differs_from_previous(sorted_rows, prefix_width, width)
    group_ids = np.cumsum(is_group_start, dtype=np.int32)
    unresolved = np.flatnonzero(
        np.isin(group_ids, group_ids[tail_differs & ~is_group_start], kind="table")
    )
    refined_order = unresolved[_radix_argsort(sorted_rows[unresolved], width)]
    order[unresolved], tail_differs[unresolved] = order[
        refined_order
    ], _differs_from_previous(sorted_rows[refined_order], prefix_width, width)
    return order, is_group_start | tail_differs


def _radix_argsort(rows: np.ndarray, width: int) -> np.ndarray:
    """LSD radix argsort on the first ``width`` bytes. Digits are packed above the row index to keep the sort stable."""
    row_indices = np.arange(len(rows), dtype=np.uint64)
    order = None
    for start in reversed(range(0, width, _DIGIT_BYTES)):
        digits = _read_uint64(rows, start, min(start + _DIGIT_BYTES, width))
        packed = (digits if order is None else digits.take(order)) << np.uint64(
            _RANK_BITS
        )
        packed |= row_indices
        packed.sort()
        packed &= np.uint64(2**_RANK_BITS - 1)
        order = (
            packed.view(np.int64)
            if order is None
            else order.take(packed.view(np.int64))
        )
    return order


def _differs_from_previous(rows: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in bytes ``start:end``."""
    changed = np.zeros(len(rows), bool)
    for offset in range(start, end, 8):
        changed |= mark_run_starts(_read_uint64(rows, offset, min(offset + 8, end)))
    return changed


def _read_uint64(rows: np.ndarray, start: int, end: int) -> np.ndarray:
    """Read up to eight bytes of each row as a big-endian unsigned integer."""
    if rows.shape[1] < 8:
        rows = np.pad(rows, ((0, 0), (0, 8)))
    offset = min(start, rows.shape[1] - 8)
    values = rows[:, offset : offset + 8].view(">u8")[:, 0] << np.uint64(
        8 * (start - offset)
    )
    values >>= np.uint64(64 - 8 * (end - start))
    return values


def _hstack_fields(*fields: np.ndarray) -> np.ndarray:
    """Concatenate byte fields column-wise. Replaces ``np.hstack``, which is slow for narrow fields."""
    offsets = np.cumsum([0, *(field.shape[1] for field in fields)])
    rows = np.empty((len(fields[0]), offsets[-1]), np.uint8)
    for field, (start, end) in zip(fields, pairwise(offsets)):
        if end > start:
            rows[:, start:end].view(f"V{end - start}")[:] = field.view(
                f"V{end - start}"
            )
    return rows


def _mark_first_occurrences(ranks: np.ndarray, origins: np.ndarray) -> np.ndarray:
    """Return a mask selecting the suffix with the smallest (``doc_id``, ``start``) for each rank."""
    is_first = np.ones(len(ranks), bool)
    sentinel = np.iinfo(np.int64).max
    for field in _ORIGIN_DTYPE.names:
        values = np.where(is_first, origins[field].astype(np.int64), sentinel)
        min_by_rank = np.full(len(ranks), sentinel)
        np.minimum.at(min_by_rank, ranks, values)
        is_first &= values == min_by_rank[ranks]
    return is_first


def _lookup_origins(layout: Block, positions: np.ndarray) -> np.ndarray:
    offsets = np.asarray(layout["offsets"])
    lengths = np.diff(offsets, append=positions.max(initial=offsets[-1]) + 1)
    chunk_indices = np.repeat(np.arange(len(offsets)), lengths)[positions]
    origins = np.empty(len(positions), _ORIGIN_DTYPE)
    origins["doc_id"] = np.asarray(layout["doc_ids"])[chunk_indices]
    origins["start"] = (np.asarray(layout["starts"]) - offsets)[
        chunk_indices
    ] + positions
    return origins


def _rank_width(num_ranges: int) -> int:
    return (_RANK_BITS + max(num_ranges - 1, 1).bit_length() + 7) // 8


def _read_byte_symbols(block: Block) -> np.ndarray:
    """Read bytes as symbols. Adding one wraps the 0xFF separator around to zero."""
    return (np.frombuffer(block["text"], np.uint8) + np.uint8(1))[:, None]


def _sample_positions(length: int) -> np.ndarray:
    return np.concatenate([np.arange(1, length, 3), np.arange(2, length, 3)])


def _separator_free_mask(symbols: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the positions that start a run of ``count`` symbols without a separator."""
    is_separator = _as_void_items(symbols).view(f"S{symbols.shape[1]}") == b""
    separator_counts = np.cumsum(
        np.concatenate([[False], is_separator, np.ones(count - 1, bool)]),
        dtype=np.int32,
    )
    return separator_counts[count:] == separator_counts[:-count]


def _take(symbols: np.ndarray, positions: np.ndarray, count: int = 1) -> np.ndarray:
    """Return the bytes of the ``count`` symbols starting at each position."""
    length, width = symbols.shape
    if length < count:
        return np.empty((0, count * width), np.uint8)
    windows = np.ndarray(
        length - count + 1,
        f"V{count * width}",
        np.ascontiguousarray(symbols),
        strides=(width,),
    )
    return _as_byte_rows(windows.take(positions))


def _pack_triples(symbols: np.ndarray) -> np.ndarray:
    """Pack each sample triple into a single symbol. Triples that contain a separator become separators."""
    length, width = symbols.shape
    padded = np.pad(symbols, ((0, 2), (0, 0)))
    is_valid = _separator_free_mask(symbols, 3)
    halves = (
        padded[residue : residue + (length + 2 - residue) // 3 * 3]
        for residue in (1, 2)
    )
    triples = np.vstack([half.reshape(-1, 3 * width) for half in halves])
    triples[np.flatnonzero(~np.concatenate([is_valid[1::3], is_valid[2::3]]))] = 0
    return triples


def _as_void_items(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"V{rows.shape[1]}")[:, 0]


def _as_byte_rows(items: np.ndarray) -> np.ndarray:
    return items.view(np.uint8).reshape(-1, items.itemsize)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
