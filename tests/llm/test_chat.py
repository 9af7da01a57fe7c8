"""Test that formatted chats round-trip exactly and that the loss mask covers exactly the assistant's text.

All turns in this file are synthetic.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, inline

from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from twinsift.llm.chat import ChatTemplate, format_chats, extract_loss_text, parse_turns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(
    "[BOS]", "[ROLE]", "[/ROLE]", "[MORE]", "[EOS]", reserved=()
)


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (1, 2, "assistant", "[INST]"),
        (1, 0, "user", "é</s>"),
        (1, 1, "assistant", "Hi."),
    ]
    chats_df = format_chats(plain.table(spark, turns, TURNS_SCHEMA))
    chat = chats_df.first()
    assert (
        chat.formatted
        == "<s><|user|>\né<\\/s></s>\n<|assistant|>\nHi.<sep>[\\INST]</s>\n"
    )
    assert [tuple(message) for message in chat.messages] == [
        ("user", ["é</s>"]),
        ("assistant", ["Hi.", "[INST]"]),
    ]
    assert [chat.formatted.encode()[start:end] for start, end in chat.loss_spans] == [
        b"Hi.",
        b"[\\INST]",
    ]
    assert not plain.uses_python_udf(chats_df)


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(9)
    fragments = [*template.control_strings, *"<>|/s[]\\\n$é😀"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def nullable(*values):
        return rng.choice([None, *values])

    turns = [
        (
            nullable(*range(80)),
            nullable(*range(5)),
            nullable("user", "assistant", make_adversarial_text()),
            nullable(make_adversarial_text(), make_adversarial_text()),
        )
        for _ in range(900)
    ]
    turns += turns[:40] + [
        (99, i, ("user", "assistant")[i % 2], "long " * 40) for i in range(20_000)
    ]
    formatted_col = col("formatted")
    chats_df = format_chats(
        plain.add_conflicting_columns(
            plain.table(spark, turns, TURNS_SCHEMA), "turns", "formatted"
        ),
        template,
    ).select(
        "conv_id",
        parse_turns(formatted_col, template),
        extract_loss_text(formatted_col, col("loss_spans"), template),
    )
    actual = {
        conv_id: ([tuple(turn) for turn in parsed], loss_text)
        for conv_id, parsed, loss_text in chats_df.collect()
    }
    assert actual.keys() == {turn[0] for turn in turns}
    for conv_id, result in actual.items():
        conv_turns = (turn[1:] for turn in turns if turn[0] == conv_id)
        sorted_turns = sorted(
            (index is None, index or 0, role or "", text or "")
            for index, role, text in conv_turns
        )
        expected = [turn[2:] for turn in sorted_turns]
        assert result == (
            expected,
            "".join(text for role, text in expected if role == "assistant"),
        )


def test_splits_long_conversations_and_handles_empty_input(spark):
    turns_df = plain.table(
        spark, [(1, i, "user", str(i)) for i in range(3)], TURNS_SCHEMA
    )
    parts_df = format_chats(turns_df, turns_per_part=2).select("part", "formatted")
    assert_same_rows(
        parts_df, [(0, "<s><|user|>\n0<sep>1</s>\n"), (1, "<s><|user|>\n2</s>\n")]
    )
    assert collect_rows(format_chats(turns_df.limit(0))) == []


def test_rejects_unescapable_control_string():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(separator="\n\n")


def test_roles_overlapping_delimiters_round_trip(spark):
    turns = [
        (conv_id, 0, role, "hi")
        for conv_id, role in enumerate([">\nx", ">\n", "x|", "|>\n"])
    ]
    chats_df = format_chats(plain.table(spark, turns, TURNS_SCHEMA))
    assert_same_rows(
        chats_df.select(inline(parse_turns(col("formatted")))),
        [turn[2:] for turn in turns],
    )
