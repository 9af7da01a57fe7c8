"""Tests that the Gray-order index gives the same components as an all-pairs comparison while pruning most candidates."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.brute_force import clusters
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from twinsift.llm.gray_tree import (
    GrayTree,
    find_spanning_links,
    gray_ranks,
    required_rotations,
)
from twinsift.llm.queries import simhash_duplicates
from twinsift.llm.simhash import (
    drop_simhash_duplicates,
    link_fingerprints,
    simhash_groups,
)
from twinsift.storage import materialize


def find_near_pairs(codes, radius=4):
    codes = np.array(codes, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(codes[:, None] ^ codes) <= radius, 1)
    ).tolist()


def expected_components(codes, radius):
    return clusters(
        codes, [(codes[i], codes[j]) for i, j in find_near_pairs(codes, radius)]
    )


def generate_mutated_codes(count, radius):
    """Generate codes by flipping bits of earlier ones, so many pairs fall just inside or outside the Hamming radius."""
    rng = random.Random(radius)
    codes = [0, 2**63, 2**64 - 1]
    while len(codes) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                range(64), rng.randint(max(radius - 1, 1), radius + 1)
            )
        )
        codes.append(rng.choice([rng.getrandbits(64), *codes[-9:]]) ^ flip_mask)
    return sorted(set(codes))


def expected_groups(texts):
    ids = list(texts)
    fingerprints = list(map(plain.simhash, texts.values()))
    components = clusters(
        ids, [(ids[i], ids[j]) for i, j in find_near_pairs(fingerprints)]
    )
    return [
        (doc_id, fingerprint, components[doc_id][0])
        for doc_id, fingerprint in zip(ids, fingerprints)
    ]


def rotate_left(code, bits):
    return (code << bits % 64 | code >> -bits % 64) % 2**64


def test_neighbours_in_gray_order_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    ordered = codes[np.argsort(gray_ranks(codes))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


def test_each_bit_is_stored_exactly_once_on_root_to_leaf_path():
    codes = np.array(generate_mutated_codes(300, 4), np.uint64)
    codes = codes[np.argsort(gray_ranks(codes))]
    levels = GrayTree(codes, ~codes).levels
    paths = np.array(
        [
            level[:, np.arange(len(codes)) // 4**height]
            for height, level in enumerate(levels)
        ]
    )
    assert (paths.sum(axis=0) == [codes, ~codes]).all() and (
        np.bitwise_count(paths).sum(axis=(0, 1)) == 64
    ).all()


@pytest.mark.parametrize("radius", [0, 1, 4, 7, 20])
def test_required_rotations_cover_all_pairs_within_radius(radius):
    codes = generate_mutated_codes(1_500, radius)
    actual = set()
    for bits in required_rotations(radius):
        rotated = np.array([rotate_left(code, bits) for code in codes], np.uint64)
        order = np.argsort(gray_ranks(rotated))
        tree = GrayTree(rotated[order], ~rotated[order])
        for queries, leaves in tree.search(
            rotated[order], np.arange(len(codes)) + 1, radius
        ):
            actual.update(
                map(frozenset, zip(order[queries].tolist(), order[leaves].tolist()))
            )
    assert actual == set(map(frozenset, find_near_pairs(codes, radius)))


def test_search_prunes_most_nodes_of_large_index():
    codes = np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)
    visit_counts = []
    codes = codes[np.argsort(gray_ranks(codes))]

    def count_visits(level, queries, nodes):
        visit_counts.append(len(nodes))
        return np.ones(len(nodes), bool)

    list(
        GrayTree(codes, ~codes).search(
            codes, np.arange(len(codes)) + 1, 4, count_visits
        )
    )
    assert sum(visit_counts) < 60 * len(codes)


def test_links_dense_cluster_without_enumerating_all_pairs(monkeypatch):
    codes = np.arange(2**15, dtype=np.uint64)
    pair_counts = []
    original_search = GrayTree.search

    def search_spy(*args):
        for queries, leaves in original_search(*args):
            pair_counts.append(len(leaves))
            yield queries, leaves

    monkeypatch.setattr(GrayTree, "search", search_spy)
    members, roots = find_spanning_links(codes, codes, 4)
    assert len(members) == len(codes) - 1 and set(roots) == {0}
    assert sum(pair_counts) < 20 * len(codes)


@pytest.mark.parametrize("task_size", [12, 100_000])
def test_links_fingerprints_across_shard_boundaries(spark, rows_per_task, task_size):
    rows_per_task(task_size)
    dense_cluster = [0x0123456789ABCDEF ^ i << 20 for i in range(0, 2**12, 29)]
    codes = sorted({*generate_mutated_codes(400, 4), *dense_cluster})
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    links = collect_rows(
        link_fingerprints(
            materialize(plain.table(spark, zip(signed), "fingerprint bigint"))
        )
    )
    assert clusters(
        codes, [(src % 2**64, dst % 2**64) for src, dst in links]
    ) == expected_components(codes, 4)


@pytest.mark.parametrize("task_size", [4, 100_000])
def test_edge_cases(spark, rows_per_task, task_size):
    rows_per_task(task_size)
    long_text = plain.random_text(random.Random(2), 30_000)
    texts = [
        None,
        "",
        " \t",
        "a b",
        "A\x0b b ",
        "a\xa0b",
        "É",
        "é",
        "z " * 9,
        "z " * 4,
        "a b c d e",
        long_text,
        long_text[40:],
    ]
    texts = dict(enumerate(texts, -3))
    rows = [*texts.items(), (0, "a b"), (None, "a b"), (None, "alone"), (0, "É")]
    docs = plain.add_conflicting_columns(
        plain.table(spark, rows), "fingerprint", "component_id", "_0"
    )
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in simhash_groups(docs).collect()
    ]
    extra_rows = [
        (0, "a b", 0),
        (None, "a b", 0),
        (None, "alone", None),
        (0, "É", 0),
        (3, "É", 0),
    ]
    expected = [row for row in expected_groups(texts) if row[0] != 3]
    expected += [
        (doc_id, plain.simhash(text), component)
        for doc_id, text, component in extra_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_deduplication_keeps_one_document_per_group(spark):
    docs = plain.add_conflicting_columns(
        plain.table(
            spark, [(2, "a b"), (1, "A B"), (3, "c"), (None, "c"), (4, None), (5, "")]
        )
    )
    deduped_df = drop_simhash_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id"), [(1,), (3,), (None,), (4,)])


def test_empty_table(spark):
    assert collect_rows(simhash_groups(plain.table(spark, []))) == []


def test_sample_corpus(spark, data_root):
    texts = dict(
        plain.read_parquet_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected_groups(texts)
    ]
    assert_same_rows(simhash_duplicates(spark, str(data_root / "sf0.01")), expected)
