"""Request-reply shuffle for corpus-wide operations on many small records.

A corpus has billions of shingles or suffixes, each far smaller than the overhead of a Spark row, so they are shuffled
as packed arrays. Each *block* of the corpus sends each record to the logical partition (``part``) that owns its key,
the partition processes all its records at once, and a second shuffle returns the replies. A block sends each key only
once, so even a hot key that occurs in every document adds at most one record per block to its partition.

This requires one message per block and partition, so packing becomes ineffective with very many partitions. Records
are then routed through *relays*, which limits the fan-out of each block, relay and partition to the square root of the
partition count.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from itertools import count
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from twinsift.llm.batches import mark_run_starts
from twinsift.sizing import get_rows_per_task, get_partitions_for_groups

_MESSAGE_SCHEMA = "block bigint, part bigint, payload binary"
_CONTEXT_PART = -1
# Below this many records per message, the Spark row overhead exceeds the cost of routing through a relay.
_MIN_RECORDS_PER_MESSAGE = 8


class BlockRequest(NamedTuple):
    """A block's ``records``, their ascending partition IDs (``parts``), and context (``note``) returned unchanged."""

    block: int
    records: np.ndarray
    parts: np.ndarray
    note: Any


class ExchangeProtocol(NamedTuple):
    """Callbacks and data types for the three stages of a request-reply exchange.

    Attributes:
        ask: converts the batches of an input partition into requests.
        answer: takes a logical partition's ID and records; returns the ascending indices of the records that get a
            reply, and those replies.
        receive: takes a block's context and its replies, in record order; returns rows matching ``schema``.
    """

    ask: Callable[[Iterator[pa.RecordBatch]], Iterator[BlockRequest]]
    answer: Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]
    receive: Callable[[Any, np.ndarray], pa.Table]
    record_type: np.dtype
    reply_type: np.dtype
    schema: str


def run_exchange(
    rows: DataFrame, protocol: ExchangeProtocol, num_parts: int, parts_per_task: int = 1
) -> DataFrame:
    """Run ``protocol`` over ``rows`` using ``num_parts`` logical partitions.

    A task holds one block, relay or logical partition in memory at a time. A direct exchange takes two shuffles and a
    relayed exchange takes four; both produce the same result.
    """

    def receive_replies(messages: pa.Table) -> pa.Table:
        ordered = messages.sort_by("part")
        return protocol.receive(
            pickle.loads(ordered["payload"][0].as_py()),
            _unpack_payloads(ordered[1:], protocol.reply_type),
        )

    tasks = get_partitions_for_groups(
        rows.sparkSession, math.ceil(num_parts / parts_per_task)
    )
    # The number of records per block is roughly the number of rows per task.
    if get_rows_per_task(rows.sparkSession) / num_parts >= _MIN_RECORDS_PER_MESSAGE:
        replies = _answer_requests(_send_requests(rows, protocol), protocol, tasks)
    else:
        replies = _exchange_via_relays(rows, protocol, tasks, math.isqrt(num_parts))
    return (
        replies.repartition(tasks, "block")
        .groupBy("block")
        .applyInArrow(receive_replies, protocol.schema)
    )


def generate_block_ids() -> Iterator[int]:
    """Generate block IDs for the current task. Rows must be sorted so that a retry produces the same blocks."""
    return count(TaskContext.get().partitionId() << 32)


def hashes_to_partitions(hashes: np.ndarray, num_parts: int) -> np.ndarray:
    """Range-partition 64-bit hashes evenly by their upper bits, so sorted hashes map to sorted partition IDs."""
    return ((hashes >> 32) * num_parts >> 32).astype(np.int64)


def _send_requests(rows: DataFrame, protocol: ExchangeProtocol) -> DataFrame:
    """For each block, emit one request message per target partition and one context message."""

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, records, parts, context in protocol.ask(batches):
            targets, payloads = _pack_payloads(records, parts)
            yield pa.record_batch(
                {
                    "block": np.full(len(targets), block),
                    "part": targets,
                    "payload": payloads,
                }
            )
            yield pa.record_batch(
                {
                    "block": [block],
                    "part": [_CONTEXT_PART],
                    "payload": [pickle.dumps(context)],
                }
            )

    return rows.mapInArrow(build_messages, _MESSAGE_SCHEMA)


def _answer_requests(
    requests: DataFrame, protocol: ExchangeProtocol, tasks: int
) -> DataFrame:
    """Process each logical partition's records and emit one message per sender that gets a reply."""

    def build_replies(part: int, messages: pa.Table) -> pa.Table:
        answered_indices, replies = protocol.answer(
            part, _unpack_payloads(messages, protocol.record_type)
        )
        blocks, payloads = _pack_payloads(
            replies, _get_sender_ids(messages, protocol.record_type)[answered_indices]
        )
        return pa.table(
            {"block": blocks, "part": np.full(len(blocks), part), "payload": payloads}
        )

    return _hop(requests, col("part"), build_replies, tasks)


def _exchange_via_relays(
    rows: DataFrame, protocol: ExchangeProtocol, tasks: int, width: int
) -> DataFrame:
    """Route requests through relays and return one reply message per block and range of ``width`` partitions.

    Blocks are hash-distributed over the ``width`` relays of each range, so a relay holds as many records as a
    partition. A record is tagged with its target partition until it reaches the relay, then with its source block.
    """

    def build_tagged_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[BlockRequest]:
        for block, records, parts, context in protocol.ask(batches):
            yield BlockRequest(
                block, _tag_values(records, parts), parts // width, context
            )

    def build_tagged_replies(
        part: int, records: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        answered_indices, replies = protocol.answer(part, records["value"].copy())
        return answered_indices, _tag_values(replies, records["tag"][answered_indices])

    def forward_requests(relay_id: int, messages: pa.Table) -> pa.Table:
        records = _unpack_payloads(messages, record_type)
        order = np.argsort(records["tag"], kind="stable")
        sender_tagged = _tag_values(
            records["value"], _get_sender_ids(messages, record_type)
        )
        parts, payloads = _pack_payloads(sender_tagged[order], records["tag"][order])
        return pa.table(
            {"block": np.full(len(parts), relay_id), "part": parts, "payload": payloads}
        )

    def forward_replies(relay_id: int, messages: pa.Table) -> pa.Table:
        replies = _unpack_payloads(messages.sort_by("part"), reply_type)
        replies = replies[np.argsort(replies["tag"], kind="stable")]
        blocks, payloads = _pack_payloads(replies["value"], replies["tag"])
        return pa.table(
            {
                "block": blocks,
                "part": np.full(len(blocks), relay_id // width),
                "payload": payloads,
            }
        )

    record_type = _tagged_dtype(protocol.record_type)
    reply_type = _tagged_dtype(protocol.reply_type)
    relay_protocol = protocol._replace(
        ask=build_tagged_requests,
        answer=build_tagged_replies,
        record_type=record_type,
        reply_type=reply_type,
    )
    relay_key = col("part") * width + pmod(xxhash64("block"), lit(width))
    forwarded = _hop(
        _send_requests(rows, relay_protocol), relay_key, forward_requests, tasks
    )
    return _hop(
        _answer_requests(forwarded, relay_protocol, tasks),
        col("block"),
        forward_replies,
        tasks,
    )


def _hop(
    messages: DataFrame,
    address: Column,
    step: Callable[[int, pa.Table], pa.Table],
    tasks: int,
) -> DataFrame:
    """Shuffle messages by ``address`` and apply ``step`` to each group.

    Each context message forms its own group and passes through unchanged.
    """

    def process_group(group: pa.Table) -> pa.Table:
        group_key = group["address"][0].as_py()
        return (
            group.drop_columns("address")
            if group_key <= _CONTEXT_PART
            else step(group_key, group)
        )

    shuffle_key = when(
        col("part") == _CONTEXT_PART, _CONTEXT_PART - col("block")
    ).otherwise(address)
    shuffled = messages.withColumn("address", shuffle_key).repartition(tasks, "address")
    return shuffled.groupBy("address").applyInArrow(process_group, _MESSAGE_SCHEMA)


def _tagged_dtype(kind: np.dtype) -> np.dtype:
    return np.dtype([("tag", "<i8"), ("value", kind)])


def _tag_values(values: np.ndarray, tags: np.ndarray) -> np.ndarray:
    tagged = np.empty(len(values), _tagged_dtype(values.dtype))
    tagged["tag"], tagged["value"] = tags, values
    return tagged


def _get_sender_ids(messages: pa.Table, kind: np.dtype) -> np.ndarray:
    """Return the sender ID of each record packed in ``messages``."""
    return np.repeat(
        messages["block"].to_numpy(),
        pc.binary_length(messages["payload"]).to_numpy() // kind.itemsize,
    )


def _pack_payloads(
    records: np.ndarray, addresses: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack records into one binary payload per run of equal addresses."""
    starts = np.flatnonzero(mark_run_starts(addresses))
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return addresses[starts], pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_payloads(messages: pa.Table, kind: np.dtype) -> np.ndarray:
    payloads = messages["payload"].combine_chunks()
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(payloads)], payloads), b""
    )
    return np.frombuffer(concatenated[0].as_buffer(), kind)
