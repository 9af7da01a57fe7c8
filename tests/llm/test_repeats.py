"""Tests that repeated passage detection exactly matches a sequential sliding-window scan with a set of seen windows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from twinsift.llm.queries import repeated_passages
from twinsift.llm.repeats import remove_repeats, find_repeats, non_repeated_bytes
from twinsift.llm.suffix_sort import BLOCK_SCHEMA, make_block, repeated_windows


def spans_by_id(repeats_df):
    return {
        row.doc_id: [tuple(span) for span in row.repeats]
        for row in repeats_df.collect()
    }


@pytest.mark.parametrize("window", [17, 100, 123])
def test_edge_case_texts_across_many_blocks_and_two_batches(spark, window):
    rng = random.Random(window)
    passage = plain.random_text(rng, 60)
    window_text = "".join(rng.choices("klmnop", k=window))
    texts = [None, "", "short", "short", "a" * 700, "ab" * 300, "\0" * 300, "😀é" * 90]
    texts += [window_text, f"x{window_text}y", window_text[1:], window_text]
    for _ in range(60):
        texts.append(
            plain.random_text(rng, rng.randrange(9))
            + passage[rng.randrange(150) : -rng.randrange(1, 99)]
        )
    texts += [
        "".join(rng.choices(["a" * 31, "a" * 30 + "b", "ba" * 9], k=25))
        for _ in range(25)
    ]
    texts_by_id = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    block_bytes = 30_000 // spark.sparkContext.defaultParallelism
    repeats_df = find_repeats(
        plain.table(spark, texts_by_id.items()),
        window=window,
        block_bytes=block_bytes,
        blocks_per_core=1,
    )
    assert spans_by_id(repeats_df) == plain.repeats(texts_by_id, window)


def test_suffix_ranks_stay_ordered_across_hundreds_of_range_partitions(spark):
    rng = random.Random(3)
    texts = {doc_id: "".join(rng.choices("ab", k=150)) for doc_id in range(24)}
    blocks = [
        make_block(doc_id, [(doc_id, 0, text.encode())]).values()
        for doc_id, text in texts.items()
    ]
    actual = collect_rows(
        repeated_windows(plain.table(spark, blocks, BLOCK_SCHEMA), 300, 16)
    )
    expected = [
        (doc_id, *span)
        for doc_id, spans in plain.repeats(texts, 16).items()
        for span in spans
    ]

    def get_covered_offsets(spans):
        return {
            (doc_id, offset)
            for doc_id, start, end in spans
            for offset in range(start, end)
        }

    assert expected and get_covered_offsets(actual) == get_covered_offsets(expected)


def test_long_text_and_high_frequency_passage(spark, rows_per_task):
    rows_per_task(50)
    rng = random.Random(1)
    long_text = plain.random_text(rng, 40_000)
    passage = plain.random_text(rng, 25)
    texts_with_passage = (f"{i} {passage} {i}" for i in range(400))
    texts = dict(
        enumerate(
            [long_text, f"{long_text[5:]} {long_text[:900]}", *texts_with_passage]
        )
    )
    assert spans_by_id(
        find_repeats(plain.table(spark, texts.items()), block_bytes=100_000)
    ) == plain.repeats(texts)


def test_edge_cases_and_spans_splitting_multibyte_characters(spark):
    passage = plain.random_text(random.Random(2), 30)
    rows = [(1, f"é{passage}é"), (2, f"©{passage}è")] * 2 + [
        (None, passage),
        (3, None),
        (4, "one"),
        (4, "other"),
    ]
    repeats_df = find_repeats(
        plain.add_conflicting_columns(plain.table(spark, rows), "repeats")
    )
    deduped_df = remove_repeats(
        repeats_df.withColumn("kept", non_repeated_bytes(col("text"), col("repeats")))
    )
    unchanged = [
        (doc_id, text, (text or "").encode(), "mine")
        for doc_id, text in rows
        if doc_id != 2
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "kept", "key"),
        unchanged + [(2, "©è", b"\xc2\xa8", "mine")] * 2,
    )


def test_empty_table(spark):
    assert collect_rows(remove_repeats(find_repeats(plain.table(spark, [])))) == []


def test_sample_corpus(spark, data_root):
    texts = dict(
        plain.read_parquet_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    )
    expected = []
    for doc_id, spans in plain.repeats(texts).items():
        size = len(texts[doc_id].encode())
        retained_bytes = plain.without(texts[doc_id], spans)
        expected.append(
            (
                doc_id,
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_rows(repeated_passages(spark, str(data_root / "sf0.01")), expected)
