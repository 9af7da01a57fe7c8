"""Tests that the block-based manifest matches a reference Merkle tree's digests and proofs and detects every change."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull

from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from twinsift.llm.manifest import Manifest, compute_root_from_proof
from twinsift.llm.veb_blocks import DIGEST_DTYPE, NO_SIBLING, MerkleBlock, veb_addresses

SCHEMA = "doc_id bigint, lang string, text string"
COLUMNS = ["doc_id", "lang", "text"]


def expected_node_layout(levels, depth=0, index=0):
    """Return a subtree's nodes as (depth, index), using the recursive definition of the van Emde Boas layout."""
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    subtrees = (
        expected_node_layout(
            levels - top_levels, depth + top_levels, (index << top_levels) + i
        )
        for i in range(2**top_levels)
    )
    return sum(subtrees, expected_node_layout(top_levels, depth, index))


def assert_proofs(proofs_df, rows):
    expected = plain.build_expected_manifest(
        [(row[0], row[1], plain.leaf_digest(row)) for row in rows]
    )
    actual = proofs_df.select("id", "leaf", "subroot", "root", "proof").collect()
    assert sorted(
        ((*row[:4], list(map(tuple, row.proof))) for row in actual), key=repr
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("levels", range(1, 12))
def test_veb_addresses_match_recursive_layout(levels):
    actual = [
        veb_addresses(levels, depth, np.array([index]))[0]
        for depth, index in expected_node_layout(levels)
    ]
    assert actual == list(range(2**levels - 1))


@pytest.mark.parametrize("size", [*range(1, 19), 1_000])
def test_merkle_block_matches_reference_tree(size):
    leaves = [plain.sha256(str(i)) for i in range(size)]
    root, proofs = plain.build_merkle_tree(leaves)
    block = MerkleBlock.build(
        np.frombuffer(bytes.fromhex("".join(leaves)), DIGEST_DTYPE), len(proofs[0])
    )
    hex_digests = {
        address: node.tobytes().hex() for address, node in enumerate(block.nodes)
    } | {NO_SIBLING: None}
    assert hex_digests[0] == root
    for addresses, proof in zip(block.siblings(np.arange(size)), proofs, strict=True):
        assert [hex_digests[address] for address in addresses] == [
            sibling for sibling, _ in proof
        ]


@pytest.mark.parametrize("block_height", [2, 10])
def test_proofs_for_varied_group_sizes_and_edge_cases(
    spark, rows_per_task, block_height
):
    rows_per_task(8)
    rng = random.Random(1)
    sizes = {None: 3, "": 1, "a": 2, "Z": 4, "b": 5, "é": 16, "Ｚ": 17, "𝐙": 66, "c": 1}
    rows = [
        (rng.randrange(-99, 2**40), lang, plain.random_text(rng, 3))
        for lang in sizes
        for _ in range(sizes[lang])
    ]
    rows += [
        (None, "b", "no id"),
        (1, "d", None),
        (1, "d", ""),
        (1, "e", "-"),
        (2, "d", "long " * 200_000),
    ]
    rows += rows[:1] * 9
    rng.shuffle(rows)
    docs = plain.add_conflicting_columns(
        plain.table(spark, rows, SCHEMA), "leaf", "group", "position", "block"
    )
    result_df = (
        Manifest.build(docs, COLUMNS, block_height=block_height).verify(docs).cache()
    )
    assert_proofs(result_df, rows)
    assert result_df.filter("NOT verified").count() == 0
    result_df.unpersist()


def test_saved_manifest_proves_single_row_and_detects_modified_deleted_and_inserted_rows(
    spark, tmp_path
):
    rows = [(doc_id, "ab"[doc_id % 2], f"text {doc_id}") for doc_id in range(21)]
    Manifest.build(plain.table(spark, rows, SCHEMA), COLUMNS, block_height=2).write(
        str(tmp_path)
    )
    manifest = Manifest.read(spark, str(tmp_path))
    proof_df = manifest.prove(manifest.leaves.filter("id = 20"))
    assert collect_rows(
        proof_df.select(compute_root_from_proof(col("leaf"), col("proof")))
    ) == [(manifest.root,)]

    # Deliberately corrupt a copy of the data.
    corrupted_rows = [
        (0, "a", "text O"),
        (1, "a", "text 1"),
        *rows[3:],
        rows[5],
        (99, "a", "new"),
    ]
    failed_df = manifest.verify(plain.table(spark, corrupted_rows, SCHEMA)).filter(
        "NOT verified"
    )
    expected = [
        (0, False, False),
        (1, False, False),
        (2, False, True),
        (5, True, False),
        (99, True, False),
    ]
    assert_same_rows(
        failed_df.select("id", isnull("leaf"), isnull("found_leaf")), expected
    )


def test_single_row_is_root_and_empty_table_has_no_root(spark):
    row = (1, None, None)
    single_row_df = plain.table(spark, [row], SCHEMA)
    assert_proofs(Manifest.build(single_row_df, COLUMNS).prove(), [row])
    empty_manifest = Manifest.build(single_row_df.limit(0), COLUMNS)
    assert (
        empty_manifest.root is None
        and collect_rows(empty_manifest.verify(single_row_df.limit(0))) == []
    )
    assert collect_rows(
        empty_manifest.verify(single_row_df).select("id", "verified")
    ) == [(1, False)]
