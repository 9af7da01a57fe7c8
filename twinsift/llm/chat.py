"""Format chat turns as training texts with a loss mask, and parse them back, using only native Spark expressions.

With the default template, a user turn followed by two assistant turns becomes::

    <s><|user|>
    Hello</s>
    <|assistant|>
    Hi.<sep>How can I help?</s>

Control strings inside roles and texts are escaped with a backslash after their first character, and backslashes are
doubled. This prevents a text from injecting another turn, and ensures that every text can be recovered.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from twinsift.llm.documents import index_range, text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for chat turns. ``separator`` joins the turns of one message; ``reserved`` is only escaped."""

    begin: str = "<s>"
    open_role: str = "<|"
    close_role: str = "|>\n"
    separator: str = "<sep>"
    end: str = "</s>\n"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(
            len(delimiter) < 2 or "\\" in delimiter
            for delimiter in self.control_strings
        ):
            raise ValueError(
                "Every control string needs two visible characters and may not hold a backslash."
            )

    @property
    def control_strings(self) -> list[str]:
        """The strings that never appear in an escaped text."""
        delimiters = (
            self.begin,
            self.open_role,
            self.close_role,
            self.separator,
            self.end,
            *self.reserved,
        )
        return [delimiter.strip() for delimiter in delimiters]

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in a text."""
        first_char_patterns = (
            f"{re.escape(delimiter[0])}(?={re.escape(delimiter[1:])})"
            for delimiter in self.control_strings
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    Rows are ordered by turn (nulls last), then by role and text; duplicates are kept. Null roles and texts are treated
    as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored. The result contains:

    * ``messages``: runs of consecutive turns with the same ``role``, each with its ``texts``;
    * ``formatted``: the training text;
    * ``loss_spans``: the spans of the ``trained_roles`` texts within it, as UTF-8 byte offsets ``start`` and ``end``.

    Args:
        turns_per_part: if set, return one row per ``part`` of this many turn numbers, each a separate training text.
            Use this for unbounded conversations, since each output row must fit in a single task.
    """
    group_columns = [col("conv_id")]
    if turns_per_part is not None:
        group_columns.append(floor(col("turn") / turns_per_part).alias("part"))
    content_columns = (text_or_empty(name).alias(name) for name in ("role", "text"))
    turn = struct(isnull("turn").alias("last"), "turn", *content_columns)
    conversations = turns.groupBy(*group_columns).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    keys = conversations.columns[:-1]

    message_starts = F.filter(
        index_range(size("turns")),
        lambda index: ~get("turns", index)["role"].eqNullSafe(
            get("turns", index - 1)["role"]
        ),
    )
    rendered = (
        conversations.withColumn("starts", message_starts)
        .withColumn("messages", _merge_consecutive_turns(col("turns"), col("starts")))
        .withColumn(
            "pieces", _render_segments(col("messages"), template, trained_roles)
        )
    )
    formatted = array_join("pieces.text", "").alias("formatted")
    return rendered.select(
        *keys, "messages", formatted, _loss_spans(col("pieces")).alias("loss_spans")
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted text into an array of turns, each with ``role`` and ``text``."""

    def parse_message(message: Column) -> Column:
        texts = transform(
            split(message[1], re.escape(template.separator)),
            lambda text: template.unescape(text),
        )
        role = template.unescape(message[0])
        return transform(
            texts, lambda text: struct(role.alias("role"), text.alias("text"))
        )

    messages = array_remove(
        split(substr(formatted, lit(len(template.begin) + 1)), re.escape(template.end)),
        "",
    )
    # Strip the opening delimiter first, since its end plus the start of a role could match the closing delimiter.
    stripped_messages = transform(
        messages, lambda message: substr(message, lit(len(template.open_role) + 1))
    )
    role_body_pairs = transform(
        stripped_messages,
        lambda message: split(message, re.escape(template.close_role), 2),
    )
    return flatten(transform(role_body_pairs, parse_message))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text of all loss spans, unescaped and concatenated without a separator."""

    def extract_spans(encoded: Column) -> Column:
        spans = transform(
            loss_spans,
            lambda span: encoded.substr(span["start"] + 1, span["end"] - span["start"]),
        )
        return array_join(
            transform(spans, lambda span: template.unescape(span.cast("string"))), ""
        )

    # Wrap the bytes in a single-element array so the text is encoded once rather than once per span.
    return transform(array(formatted.cast("binary")), extract_spans)[0]


def _merge_consecutive_turns(turns: Column, starts: Column) -> Column:
    def build_message(start: Column, next_start: Column) -> Column:
        message_turns = F.slice(
            turns, start + 1, coalesce(next_start, size(turns)) - start
        )
        return struct(
            get(turns, start)["role"].alias("role"),
            message_turns["text"].alias("texts"),
        )

    return zip_with(starts, F.slice(starts, 2, size(starts)), build_message)


def _render_segments(
    messages: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Render messages as segments of delimiters and escaped text, each with a ``trained`` flag for the loss mask."""

    def build_segment(text: Column | str, trained: Column | bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(trained).alias("trained"))

    def render_message(message: Column) -> Column:
        header = concat(
            lit(template.open_role),
            template.escape(message["role"]),
            lit(template.close_role),
        )

        def render_turn(text: Column, index: Column) -> Column:
            prefix = when(index == 0, header).otherwise(template.separator)
            return array(
                build_segment(prefix),
                build_segment(
                    template.escape(text), message["role"].isin(*trained_roles)
                ),
            )

        return concat(
            flatten(transform(message["texts"], render_turn)),
            array(build_segment(template.end)),
        )

    return concat(
        array(build_segment(template.begin)),
        flatten(transform(messages, render_message)),
    )


def _loss_spans(segments: Column) -> Column:
    def build_span(segment: Column, end: Column) -> Column:
        start = end - octet_length(segment["text"])
        return when(segment["trained"], struct(start.alias("start"), end.alias("end")))

    end_offsets = _prefix_sums(
        transform(segments, lambda segment: octet_length(segment["text"]))
    )
    return array_compact(zip_with(segments, end_offsets, build_span))


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending one total at a time would take quadratic time."""

    def apply_scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(
        index_range(length(F.bin(size(numbers)))), numbers, apply_scan_step
    )
