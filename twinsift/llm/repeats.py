"""Deduplicate exact substrings across a corpus using a distributed suffix array.

This follows Lee et al., "Deduplicating training data makes language models better" (2022), and keeps the first
occurrence. Sorting suffixes costs dozens of bytes per byte of text, so two kinds of text are filtered out first without
changing the result: later exact duplicates of whole documents, and segments that provably occur only once. Unique
segments are detected with *anchors* (minimizers). A window's anchor is a substring selected by content alone, so equal
windows have equal anchors, and a window whose anchor is unique in the corpus is unique too. ``suffix_sort`` checks all
remaining windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinsift.functions.columns import named
from twinsift.llm.batches import (
    to_list_array,
    mix_hashes,
    counts_to_offsets,
    mark_run_starts,
    slice_batches,
)
from twinsift.llm.documents import (
    join_results,
    select_unique_documents,
    find_exact_duplicates,
    row_key,
)
from twinsift.llm.exchange import (
    ExchangeProtocol,
    BlockRequest,
    generate_block_ids,
    hashes_to_partitions,
    run_exchange,
)
from twinsift.llm.suffix_sort import BLOCK_SCHEMA, make_block, repeated_windows
from twinsift.sizing import broadcast_if_small, get_partitions_for_groups
from twinsift.storage import materialize, materialize_with_cleanup

WINDOW_BYTES = 100
BLOCK_BYTES = 2**20
BLOCKS_PER_CORE = 8

_MIN_WINDOW_BYTES = 16
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SEGMENTS_SCHEMA = "doc_id bigint, stretches array<struct<start: bigint, windows: bigint, home: bigint>>"
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("home", "<u4"), ("recurs", "?")])
_TEXT_BLOCKS_PER_ANCHOR_PARTITION = 16
_BLOCKS_PER_PACKING_TASK = 4
_WINDOW_BATCH_SIZE = 2**16


def find_repeats(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_core: int = BLOCKS_PER_CORE,
) -> DataFrame:
    """Add a ``repeats`` column with the maximal spans of repeated UTF-8 bytes, from ``start`` to ``end`` (exclusive).

    A byte is repeated if it is in a substring of ``window`` bytes that also occurs earlier, in a document with a smaller
    integer id or at a lower offset in the same one. Substrings may overlap, never cross documents, and are matched
    against the original input.

    Null, empty and short texts have no repeats. Rows with the same id and text count as one document. Rows with a null
    id are skipped and have no repeats; the same applies to all but one of several different texts that share an id.

    Args:
        block_bytes: bytes of text that a task sorts at a time. Sorting needs about 200 times as much memory.
        blocks_per_core: limits the scratch space. Larger inputs are sorted in several independent passes (waves).
    """
    if window < _MIN_WINDOW_BYTES:
        raise ValueError(f"The window must be at least {_MIN_WINDOW_BYTES} bytes.")
    spark = docs.sparkSession

    def compute_repeats() -> DataFrame:
        doc_groups = find_exact_duplicates(docs, id_column, text_column).where(
            col("n_bytes") >= window
        )
        texts = select_unique_documents(
            docs, doc_groups, id_column, text_column
        ).withColumn("text", col("text").cast("binary"))
        total_bytes = (
            doc_groups.where("key.id = first_id").agg(F.sum("n_bytes")).first()[0] or 1
        )
        wave_bytes = (
            block_bytes * blocks_per_core * spark.sparkContext.defaultParallelism
        )
        blocks = materialize_with_cleanup(
            spark,
            lambda: _build_candidate_blocks(
                texts, total_bytes, window, block_bytes, wave_bytes
            ),
        )
        span_dfs = [
            doc_groups.where("key.id != first_id").select(
                col("key.id").alias("doc_id"), lit(0), "n_bytes"
            )
        ]
        for wave, text_bytes in sorted(
            blocks.groupBy("wave").agg(F.sum(F.length("text"))).collect()
        ):
            wave_blocks = blocks.where(col("wave") == wave).drop("wave")
            num_ranges = math.ceil(text_bytes / block_bytes)
            span_dfs.append(
                materialize_with_cleanup(
                    spark, partial(repeated_windows, wave_blocks, num_ranges, window)
                )
            )
        spans = _merge_overlapping_spans(
            reduce(DataFrame.union, span_dfs).toDF("doc_id", "start", "end")
        )
        return doc_groups.join(spans, col("key.id") == col("doc_id")).select(
            "key", "repeats"
        )

    docs_with_repeats = join_results(
        docs,
        row_key(id_column, text_column),
        materialize_with_cleanup(spark, compute_repeats),
    )
    return docs_with_repeats.withColumn(
        "repeats", coalesce("repeats", array().cast(_SPANS_TYPE))
    )


def remove_repeats(
    docs_with_repeats: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Remove the ``repeats`` found by ``find_repeats``. A character is removed only if all its bytes are repeated."""
    text = named(text_column)

    def remove_spans(encoded: Column) -> Column:
        def find_char_boundary(offset: Column, step: int) -> Column:
            candidates = array(*(offset + step * distance for distance in range(4)))
            boundaries = F.filter(
                candidates,
                lambda pos: ~encoded.substr(pos + 1, lit(1)).between(b"\x80", b"\xbf"),
            )
            return coalesce(get(boundaries, 0), offset)

        def trim_to_char_boundaries(span: Column) -> Column:
            return struct(
                find_char_boundary(span["start"], 1),
                find_char_boundary(span["end"], -1),
            )

        return _bytes_outside_spans(
            encoded, transform("repeats", trim_to_char_boundaries).cast(_SPANS_TYPE)
        )

    deduplicated = transform(array(text.cast("binary")), remove_spans)[0]
    return docs_with_repeats.withColumn(
        text_column, when(size("repeats") > 0, deduplicated).otherwise(text)
    )


def non_repeated_bytes(text: Column, repeats: Column) -> Column:
    """Return the exact bytes of ``text`` outside ``repeats``. This may split multi-byte characters."""
    return transform(
        array(text.cast("binary")),
        lambda encoded: _bytes_outside_spans(encoded, repeats),
    )[0].cast("binary")


def _bytes_outside_spans(encoded: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(encoded))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: encoded.substr(start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans per document. Spans are never nested, so comparing neighbours is enough."""
    sorted_spans = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    first_spans = F.filter(
        "spans",
        lambda span, i: coalesce(get("spans", i - 1)["end"] < span["start"], lit(True)),
    )
    last_spans = F.filter(
        "spans",
        lambda span, i: coalesce(span["end"] < get("spans", i + 1)["start"], lit(True)),
    )
    return sorted_spans.select(
        "doc_id",
        arrays_zip(first_spans["start"], last_spans["end"])
        .cast(_SPANS_TYPE)
        .alias("repeats"),
    )


def _build_candidate_blocks(
    texts: DataFrame, total_bytes: int, window: int, block_bytes: int, wave_bytes: int
) -> DataFrame:
    """Pack the segments that may contain repeats into blocks, each assigned to one ``wave``.

    An anchor's owner (``home``) is the hashed id of one of the documents that contain it. Equal windows have the same
    owner, so segments can be partitioned into waves by owner, and sorting by owner co-locates duplicate passages.
    """
    num_partitions = math.ceil(
        total_bytes / (_TEXT_BLOCKS_PER_ANCHOR_PARTITION * block_bytes)
    )
    protocol = ExchangeProtocol(
        partial(_build_anchor_requests, window, num_partitions),
        _resolve_anchor_owners,
        _merge_runs_into_segments,
        _ANCHOR_DTYPE,
        np.dtype("<u4"),
        _SEGMENTS_SCHEMA,
    )
    segments = materialize(
        run_exchange(texts.sortWithinPartitions("doc_id"), protocol, num_partitions)
    )
    length = col("windows") + window - 1
    candidate_bytes = (
        segments.select(inline("stretches")).agg(F.sum(length)).first()[0] or 1
    )

    doc_segments = texts.join(broadcast_if_small(segments), "doc_id").select(
        "doc_id", "text", inline("stretches")
    )
    wave = (col("home") % math.ceil(candidate_bytes / wave_bytes)).alias("wave")
    segment_text = (
        col("text")
        .substr((col("start") + 1).cast("int"), length.cast("int"))
        .alias("piece")
    )
    sort_columns = ["wave", "home", "doc_id", "start"]
    candidates = materialize(doc_segments.select(wave, *sort_columns[1:], segment_text))
    num_tasks = get_partitions_for_groups(
        texts.sparkSession,
        math.ceil(candidate_bytes / (_BLOCKS_PER_PACKING_TASK * block_bytes)),
    )
    sorted_candidates = candidates.repartitionByRange(
        num_tasks, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    schema = StructType.fromDDL(f"wave bigint, {BLOCK_SCHEMA}")
    return sorted_candidates.mapInArrow(
        partial(_pack_blocks, block_bytes, to_arrow_schema(schema)), schema
    )


def _pack_blocks(
    block_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def group_segments() -> Iterator[tuple[int, list]]:
        segments, buffered_bytes, wave = [], 0, None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if segments and (buffered_bytes >= block_bytes or row["wave"] != wave):
                yield wave, segments
                segments, buffered_bytes = [], 0
            segments.append((row["doc_id"], row["start"], row["piece"]))
            buffered_bytes = buffered_bytes + len(row["piece"])
            wave = row["wave"]
        if segments:
            yield wave, segments

    for block_id, (wave, segments) in zip(generate_block_ids(), group_segments()):
        yield pa.RecordBatch.from_pylist(
            [{"wave": wave, **make_block(block_id, segments)}], schema
        )


def _build_anchor_requests(
    window: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[BlockRequest]:
    for block_id, batch in zip(generate_block_ids(), slice_batches(batches, "text")):
        doc_ids = batch["doc_id"].to_numpy()
        row_indices, window_counts, hashes = _compute_anchors(
            batch["text"].to_pylist(), window
        )
        unique_hashes, inverse, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        owners = np.full(len(unique_hashes), 2**32 - 1, np.uint64)
        np.minimum.at(
            owners,
            inverse,
            ((mix_hashes(doc_ids.astype(np.uint64)) >> 33) + 1)[row_indices],
        )
        records = np.empty(len(unique_hashes), _ANCHOR_DTYPE)
        records["hash"], records["home"], records["recurs"] = (
            unique_hashes,
            owners,
            counts > 1,
        )
        context = (
            doc_ids,
            np.bincount(row_indices),
            window_counts.astype(np.min_scalar_type(window)),
            inverse.astype(np.int32),
        )
        yield BlockRequest(
            block_id, records, hashes_to_partitions(unique_hashes, parts), context
        )


def _compute_anchors(
    texts: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the windows of each text into runs that share an anchor.

    The anchor is about half a window long and starts at the eight bytes with the smallest hash (leftmost on ties).
    Returns the text index, window count and anchor hash of each run.
    """
    anchor_bytes = window // 16 * 8
    num_positions = window - anchor_bytes + 1
    text_offsets = counts_to_offsets([len(text) for text in texts])
    num_windows = text_offsets[-1] - window + 1
    words = np.ndarray(text_offsets[-1] - 7, "<u8", b"".join(texts), strides=(1,))
    is_boundary = np.zeros(num_windows + 1, bool)
    is_boundary[text_offsets[:-1]] = is_boundary[text_offsets[1:] - window + 1] = True

    run_starts, anchor_offsets = [], []
    for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        batch_end = min(batch_start + _WINDOW_BATCH_SIZE, num_windows)
        minimizers = (
            mix_hashes(words[batch_start : batch_end + num_positions - 1]) >> 32 << 32
        )
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        covered = 1
        while covered < num_positions:
            step = min(covered, num_positions - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        change_indices = np.flatnonzero(
            mark_run_starts(minimizers) | is_boundary[batch_start:batch_end]
        )
        run_starts.append(batch_start + change_indices)
        anchor_offsets.append(
            batch_start + (minimizers[change_indices] & 0xFFFFFFFF).astype(np.int64)
        )
    run_starts, anchor_offsets = np.concatenate(run_starts), np.concatenate(
        anchor_offsets
    )

    row_indices = np.searchsorted(text_offsets, run_starts, side="right") - 1
    in_bounds = run_starts + window <= text_offsets[row_indices + 1]
    hashes = reduce(
        lambda acc, offset: mix_hashes(acc ^ words[anchor_offsets + offset]),
        range(0, anchor_bytes, 8),
        np.uint64(1),
    )
    return (
        row_indices[in_bounds],
        np.diff(run_starts, append=num_windows)[in_bounds],
        hashes[in_bounds],
    )


def _resolve_anchor_owners(
    _: int, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's owner, or 0 if the anchor occurs only once. Hash collisions only cause extra work."""
    _, inverse = np.unique(anchors["hash"], return_inverse=True)
    owners = np.full(len(anchors), 2**32 - 1, np.uint32)
    np.minimum.at(owners, inverse, np.ascontiguousarray(anchors["home"]))
    is_repeated = np.bincount(inverse, weights=1.0 + anchors["recurs"]) > 1
    return np.arange(len(anchors)), owners[inverse] * is_repeated[inverse]


def _merge_runs_into_segments(note: tuple, answers: np.ndarray) -> pa.Table:
    """Merge adjacent runs with the same owner into candidate segments of bounded length."""
    doc_ids, runs_per_row, window_counts, inverse = note
    owners = answers[inverse]
    row_indices = np.repeat(np.arange(len(doc_ids)), runs_per_row)
    window_offsets = counts_to_offsets(window_counts)
    run_starts = (
        window_offsets[:-1]
        - window_offsets[counts_to_offsets(runs_per_row)[row_indices]]
    )
    first_runs = np.flatnonzero(
        mark_run_starts(owners)
        | mark_run_starts(row_indices)
        | mark_run_starts(run_starts // _WINDOW_BATCH_SIZE)
    )
    fields = {
        "start": run_starts[first_runs],
        "windows": np.diff(window_offsets[first_runs], append=window_offsets[-1]),
        "home": owners[first_runs],
    }
    is_candidate = fields["home"] > 0
    columns = [field[is_candidate].astype(np.int64) for field in fields.values()]
    segments = pa.StructArray.from_arrays(columns, list(fields))
    candidate_rows, counts = np.unique(
        row_indices[first_runs][is_candidate], return_counts=True
    )
    return pa.table(
        {
            "doc_id": doc_ids[candidate_rows],
            "stretches": to_list_array(segments, counts),
        }
    )
