"""Tests that the trie built with tree contraction matches a turn-by-turn reference. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import size, split

from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from twinsift.llm import prefix_trie, tree_contraction
from twinsift.llm.digests import digest_id_lists
from twinsift.llm.prefix_trie import PrefixTrie
from twinsift.storage import materialize

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def assert_trie(trie, conversations):
    ends = sorted(collect_rows(trie.ends.select("conv_id", "node")))
    nodes = collect_rows(trie.nodes.select("node", *NODE_COLUMNS))
    actual = [
        (*fields, tuple(conv_id for conv_id, end in ends if end == node))
        for node, *fields in nodes
    ]
    assert Counter(actual) == Counter(plain.build_expected_trie(conversations))


def test_subtree_totals_take_few_rounds_on_path_star_caterpillar_and_random_trees(
    spark, monkeypatch
):
    rng = random.Random(1)
    rounds = []
    original_rake = tree_contraction._rake
    monkeypatch.setattr(
        tree_contraction,
        "_rake",
        lambda *args: rounds.append(1) or original_rake(*args),
    )
    parent_fns = [
        lambda i: i - 1,
        lambda i: 0,
        lambda i: i - 1 if i % 3 else i - 3,
        rng.randrange,
    ]
    parents = [
        1_000 * tree + parent_fn(i) if i else None
        for tree, parent_fn in enumerate(parent_fns)
        for i in range(1_000)
    ]
    parents.append(None)
    depths = []
    child_counts = Counter(parents)
    values = [rng.randrange(-9, 99) for _ in parents]
    for parent in parents:
        depths.append(0 if parent is None else depths[parent] + 1)
    totals = values.copy()
    for node, parent in reversed(list(enumerate(parents))):
        if parent is not None:
            totals[parent] += totals[node]

    rows = [
        (node, parent, depths[node], child_counts[node], values[node])
        for node, parent in enumerate(parents)
    ]
    forest = materialize(
        plain.table(
            spark, rows, "node int, parent int, depth int, n_children bigint, value int"
        )
    )
    assert_same_rows(
        tree_contraction.compute_subtree_totals(forest, ["value"]), enumerate(totals)
    )
    assert len(rounds) <= 11


def test_conversations_diverging_at_and_near_chunk_boundaries(
    spark, rows_per_task, monkeypatch
):
    rows_per_task(40)
    monkeypatch.setattr(prefix_trie, "_CHUNK_TURNS", 3)
    rng = random.Random(2)
    base_turns = [
        (("user", "assistant")[i % 2], rng.choice(["yes", "nö", ""])) for i in range(29)
    ]
    conversations = {
        i: base_turns[:i] + [("user", "other")] + base_turns[i + 1 : 12]
        for i in range(29)
    }
    conversations |= {
        100 + length: base_turns[:length] for length in (1, 3, 9, 10, 27, 29)
    }
    rows = [
        (conv_id, 2 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert_trie(PrefixTrie.build(plain.table(spark, rows, TURNS_SCHEMA)), conversations)


def test_edge_cases(spark):
    long_text = "long é " * 100_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (1, 0, "user", "a"),
        (None, 0, "x", "y"),
    ]
    rows += [
        (2, -5, "", ""),
        (2, 7, "user", "a"),
        (3, 0, "us", "era"),
        (4, 0, "user", "a"),
    ]
    rows += [
        (-1, 0, "user", long_text),
        (10, 0, "user", long_text),
        (9, 0, "user", long_text + "!"),
    ]
    turns = plain.add_conflicting_columns(
        plain.table(spark, rows, TURNS_SCHEMA), "depth", "node", "place", "digest"
    )
    trie = PrefixTrie.build(
        turns, plain.table(spark, [(7,), (7,), (1,), (None,)], "conv_id bigint")
    )
    conversations = {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
        2: [("", ""), ("user", "a")],
        7: [],
    }
    assert_trie(trie, conversations | {row[0]: [row[2:]] for row in rows[7:]})


def test_supports_custom_token_counter(spark):
    turns = plain.table(
        spark,
        [(conv_id, 0, "user", "three short words") for conv_id in range(5)],
        TURNS_SCHEMA,
    )
    trie = PrefixTrie.build(turns, count_tokens=lambda text: size(split(text, " ")))
    assert_same_rows(trie.nodes.select("depth", "saved_tokens"), [(0, 12), (1, 12)])


def test_empty_tables(spark):
    turns = plain.table(spark, [], TURNS_SCHEMA)
    assert collect_rows(PrefixTrie.build(turns).nodes) == []
    assert_trie(
        PrefixTrie.build(turns, plain.table(spark, [(3,)], "conv_id bigint")), {3: []}
    )


@pytest.mark.parametrize("task_size", [50, 100_000])
def test_hashes_long_id_list_in_chunks(spark, rows_per_task, task_size):
    rows_per_task(task_size)
    ids_by_group = {"hot": range(-500, 1_500), "lone": [7], None: [9, 10]}
    rows = [
        (group, member)
        for group, members in ids_by_group.items()
        for member in [None, *reversed(members)]
    ]
    result_df = digest_id_lists(
        materialize(plain.table(spark, rows, "name string, member bigint")),
        "name",
        "member",
    )
    assert_same_rows(
        result_df,
        [
            (group, plain.sha256(",".join(map(str, members))))
            for group, members in ids_by_group.items()
        ],
    )
