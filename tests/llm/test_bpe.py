"""Test that the serialised BPE model matches tiktoken and that decoding is lossless."""

from __future__ import annotations

import hashlib
import random
import struct

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from twinsift.llm.bpe import BytePairModel, decode, encode
from twinsift.llm.queries import load_vocabulary, token_round_trip

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(spark):
    rng = random.Random(8)
    model = load_vocabulary()
    tokenizer = plain.build_tokenizer()
    alphabet = "aet 'sld12²½ \n\r\t\0\x1c\x85\xa0\u2028\u3000\ufeffé▁語😀\u0301<>|"
    texts = [
        None,
        "",
        "<|endoftext|> <unk>",
        "a" * 20_001,
        " " * 999 + "x",
        plain.random_text(rng, 50_000),
    ]
    texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(400)]
    docs_df = plain.add_conflicting_columns(
        plain.table(spark, [(None, text) for text in texts * 2]), "token_ids"
    )
    rows = decode(encode(docs_df, model), model).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert (
            row.token_ids == tokenizer.encode_ordinary(row.text or "")
            and row.decoded == (row.text or "").encode()
        )


def test_pretokenization_matches_tiktoken_for_every_unicode_scalar(spark):
    # Every byte merges with an adjacent "a", "1" or apostrophe, so a different split produces different token IDs.
    pairs = (
        pair
        for byte in range(256)
        for other in b"a1'"
        for pair in (bytes([other, byte]), bytes([byte, other]))
    )
    ranks = {
        token: rank
        for rank, token in enumerate(dict.fromkeys([*SINGLE_BYTE_RANKS, *pairs]))
    }
    scalars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    chunks = (scalars[i : i + 4_096] for i in range(0, len(scalars), 4_096))
    texts = [
        "".join(f"a{scalar} 1{scalar} {scalar}'s " for scalar in chunk)
        for chunk in chunks
    ]
    encoded_df = encode(
        plain.table(spark, enumerate(texts)).repartition(8),
        BytePairModel.from_ranks(ranks),
    )
    actual = encoded_df.drop("text").toArrow().sort_by("doc_id")["token_ids"]
    tokenizer = plain.build_tokenizer(ranks)
    for token_ids, text in zip(actual, texts, strict=True):
        assert np.array_equal(token_ids.values, tokenizer.encode_to_numpy(text)), hex(
            ord(text[1])
        )


def test_token_unreachable_by_merges_matches_tiktoken(spark):
    ranks = SINGLE_BYTE_RANKS | {b"abc": 256}
    encoded_df = encode(
        plain.table(spark, [(1, "abc abcd")]), BytePairModel.from_ranks(ranks)
    )
    assert encoded_df.first().token_ids == plain.build_tokenizer(ranks).encode_ordinary(
        "abc abcd"
    )


def test_handles_unknown_ids_empty_input_and_incomplete_vocabulary(spark):
    model = BytePairModel.from_ranks(SINGLE_BYTE_RANKS)
    id_lists = [None, [], [65, None], [256], [-1], [65, 255]]
    tokens_df = plain.table(
        spark, enumerate(id_lists), "number int, token_ids array<int>"
    )
    assert_same_rows(
        decode(tokens_df, model).drop("token_ids"),
        enumerate([None, b"", None, None, None, b"A\xff"]),
    )
    assert collect_rows(decode(encode(plain.table(spark, []), model), model)) == []
    with pytest.raises(ValueError, match="single byte"):
        BytePairModel.from_ranks({b"a": 0})


def test_sample_corpus(spark, data_root):
    tokenizer, expected = plain.build_tokenizer(), []
    for doc_id, text in plain.read_parquet_rows(
        data_root / "sf0.01", "documents", "doc_id", "text"
    ):
        token_ids = tokenizer.encode_ordinary(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(token_round_trip(spark, str(data_root / "sf0.01")), expected)
