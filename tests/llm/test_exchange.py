"""Test that direct and relayed exchanges return each block's replies in order, and that relays reduce message counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from twinsift.llm import exchange
from twinsift.llm.exchange import ExchangeProtocol, BlockRequest, run_exchange

BLOCKS_SCHEMA = "block bigint, keys array<bigint>"
DIRECT, RELAYED = 500_000, 50


def make_key_count_protocol(keys_per_partition):
    """Build a protocol that counts the blocks containing each key. Only keys in multiple blocks get a reply."""
    reply_dtype = np.dtype([("key", "<i8"), ("holders", "<u2")])

    def build_requests(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys = np.array(row["keys"], np.int64)
            yield BlockRequest(
                row["block"], keys, keys // keys_per_partition, row["block"]
            )

    def handle_requests(partition_id, keys):
        assert (keys // keys_per_partition == partition_id).all()
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        reply_indices = np.flatnonzero(counts[inverse] > 1)
        return reply_indices, np.array(
            list(zip(keys[reply_indices], counts[inverse][reply_indices])), reply_dtype
        )

    def handle_replies(block_id, replies):
        return pa.table({"block": [block_id], "replies": [repr(replies.tolist())]})

    return ExchangeProtocol(
        build_requests,
        handle_requests,
        handle_replies,
        np.dtype("<i8"),
        reply_dtype,
        "block bigint, replies string",
    )


@pytest.mark.parametrize("task_size", [DIRECT, RELAYED])
def test_replies_match_reference_counts(spark, rows_per_task, task_size):
    rows_per_task(task_size)
    rng = random.Random(3)
    blocks = {
        i << 32: sorted({7, *rng.sample(range(400), rng.randrange(40))})
        for i in range(30)
    }
    blocks |= {1: [], 2: [499]}
    key_counts = Counter(key for keys in blocks.values() for key in keys)
    result_df = run_exchange(
        plain.table(spark, blocks.items(), BLOCKS_SCHEMA),
        make_key_count_protocol(10),
        50,
        parts_per_task=20,
    )
    expected = {
        block: [(key, key_counts[key]) for key in keys if key_counts[key] > 1]
        for block, keys in blocks.items()
    }
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (block, repr(replies)) for block, replies in expected.items()
    )


def test_relays_limit_messages_per_shuffle(spark, rows_per_task, monkeypatch):
    rows_per_task(RELAYED)
    original_hop, message_dfs = exchange._hop, []

    def hop_spy(messages, *args):
        message_dfs.extend([messages, original_hop(messages, *args)])
        return message_dfs[-1]

    monkeypatch.setattr(exchange, "_hop", hop_spy)
    blocks_df = spark.range(0, 100, 1, 2).selectExpr(
        "id AS block", "sequence(0L, 99L) AS keys"
    )
    run_exchange(blocks_df, make_key_count_protocol(1), 100, parts_per_task=50)
    # Without relays, each of the 100 blocks would send a message to all 100 partitions.
    counts = [
        df.filter("part >= 0").count() for df in (message_dfs[0], *message_dfs[1::2])
    ]
    assert counts == [1_000] * 4


def test_empty_input(spark, rows_per_task):
    rows_per_task(RELAYED)
    assert (
        run_exchange(
            plain.table(spark, [], BLOCKS_SCHEMA),
            make_key_count_protocol(1),
            50,
            parts_per_task=50,
        ).collect()
        == []
    )
