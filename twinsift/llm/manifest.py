"""Merkle manifest: a single digest that commits to a whole dataset, with a short inclusion proof for each row.

The rows of each group (e.g. a language) are the leaves of a tree, and the group roots (*subroots*) are the leaves of a
top-level tree. Trees are stored in *tiers* of aligned subtrees (blocks), each serialized in van Emde Boas order (see
``veb_blocks``). The block roots of one tier are the leaves of the next, so a task holds one block at a time regardless
of group size, and each tier is about a thousandth the size of the one below. Proofs are propagated down the tiers and
completed in the partition that holds the leaf's block, so full proofs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
    when,
)

from twinsift.functions.columns import named
from twinsift.llm.batches import to_list_array
from twinsift.llm.veb_blocks import DIGEST_DTYPE, NO_SIBLING, MerkleBlock
from twinsift.operators.ordering import with_neighbours, with_position
from twinsift.operators.skew import lookup_join
from twinsift.sizing import (
    broadcast_if_small,
    get_shuffle_partitions,
    repartition_across_cores,
)
from twinsift.sources.tables import create_literal_table, read_table, write_table
from twinsift.storage import materialize, materialize_with_cleanup

BLOCK_HEIGHT = 10

_PROOF_TYPE = "array<struct<sibling: string, is_left: boolean>>"
_HEADER_SCHEMA = "root string, columns array<string>, id_column string, block_height int, group_tiers int, tiers int"
_TABLE_NAMES = ("leaves", "groups", "blocks")


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the hex SHA-256 of ``columns``, each encoded as ``<byte length>:<value>``, or as ``-`` if null.

    Binary values are hashed as is; all other types are cast to string first.
    """

    def encode_field(name: str) -> Column:
        dtype = df.select(named(name)).dtypes[0][1]
        value = (
            named(name)
            if dtype == "binary"
            else named(name).cast("string").cast("binary")
        )
        length_prefix = concat(octet_length(value).cast("string"), lit(":")).cast(
            "binary"
        )
        return coalesce(concat(length_prefix, value), lit(b"-"))

    return sha2(concat(*map(encode_field, columns)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its proof. This is all a recipient needs to verify a row."""

    def hash_parent(node: Column, step: Column) -> Column:
        sibling = coalesce(step["sibling"], lit(""))
        return sha2(
            when(step["is_left"], concat(sibling, node)).otherwise(
                concat(node, sibling)
            ),
            256,
        )

    return aggregate(proof, leaf, hash_parent)


@dataclass(frozen=True)
class Manifest:
    """The materialized Merkle trees of a dataset. Digests are lowercase hex.

    Attributes:
        leaves: each row's ``id``, ``group``, ``position`` within the group and ``leaf`` digest.
        groups: each ``group`` with its ``position`` and ``subroot``. The group key is a struct with a single ``value``
            field, so that null is treated like any other group.
        blocks: the subtrees, keyed by ``tier``, ``group`` and ``block``. Tiers from ``group_tiers`` up form the
            top-level tree over the subroots.
        root: the digest of the whole dataset, or None if it is empty.
    """

    leaves: DataFrame
    groups: DataFrame
    blocks: DataFrame
    root: str | None
    columns: Sequence[str]
    id_column: str
    block_height: int
    group_tiers: int
    tiers: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        *,
        id_column: str = "doc_id",
        group_column: str = "lang",
        block_height: int = BLOCK_HEIGHT,
    ) -> Manifest:
        """Build a manifest with one leaf per row: the ``row_digest`` of ``columns``. Other columns are not hashed.

        Leaves are sorted by id and groups by value, both ascending with nulls first. Rows that share an id are sorted
        by leaf digest, and duplicate rows each get a leaf. Null and empty values hash differently, and values are never
        truncated. A parent is the digest of its children's concatenated hex digests, or of an unpaired last child's
        alone. A single leaf is its own subroot, and a single subroot is the root. ``block_height`` affects only the
        storage layout, not the digests.
        """
        if not columns or not 1 <= block_height <= 20:
            raise ValueError(
                "A manifest needs at least one column, and a block height from 1 to 20."
            )
        spark = df.sparkSession
        group = struct(named(group_column).alias("value")).alias("group")

        def build_leaves() -> DataFrame:
            hashed = repartition_across_cores(df).select(
                named(id_column).alias("id"),
                group,
                row_digest(df, columns).alias("leaf"),
            )
            return _numbered(materialize(hashed), "group", ["id", "leaf"], "position")

        leaves = materialize_with_cleanup(spark, build_leaves)
        lower_tiers = _build_tiers(
            leaves.withColumnRenamed("leaf", "digest"), block_height
        )
        groups = materialize(
            with_position(
                lower_tiers[-1].selectExpr("group", "root AS subroot"),
                ["group"],
                "position",
            )
        )
        upper_tiers = _build_tiers(
            _as_single_group(groups).withColumnRenamed("subroot", "digest"),
            block_height,
        )
        tiers = [
            blocks.withColumn("tier", lit(tier))
            for tier, blocks in enumerate(lower_tiers + upper_tiers)
        ]
        root = upper_tiers[-1].agg(F.max("root")).first()[0]
        blocks = reduce(DataFrame.union, tiers)
        return cls(
            leaves,
            groups,
            blocks,
            root,
            list(columns),
            id_column,
            block_height,
            len(lower_tiers),
            len(tiers),
        )

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> Manifest:
        """Load a manifest saved by ``write``."""
        header = read_table(spark, directory, "header").first()
        return cls(
            *(read_table(spark, directory, name) for name in _TABLE_NAMES),
            **header.asDict(),
        )

    def write(self, directory: str) -> None:
        """Write the manifest to ``directory`` as Parquet tables, overwriting any existing manifest."""
        for name in _TABLE_NAMES:
            write_table(getattr(self, name), directory, name)
        header = (
            self.root,
            self.columns,
            self.id_column,
            self.block_height,
            self.group_tiers,
            self.tiers,
        )
        write_table(
            create_literal_table(self.leaves.sparkSession, [header], _HEADER_SCHEMA),
            directory,
            "header",
        )

    def prove(self, leaves: DataFrame | None = None) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` columns to a subset of ``self.leaves`` (all leaves by default).

        A proof has one step per level from leaf to root: the ``sibling`` digest (null for an unpaired last child) and
        whether that sibling ``is_left``. Only the ancestor blocks of the given leaves are shuffled.
        """
        if leaves is None:
            return self._with_proofs(self.leaves)
        tier = explode(lit(list(range(self.group_tiers)))).alias("tier")
        block = expr(f"shiftright(position, (tier + 1) * {self.block_height}) AS block")
        ancestor_keys = materialize(
            leaves.select("group", "position", tier)
            .select("tier", "group", block)
            .distinct()
        )
        ancestor_blocks = self.blocks.join(
            broadcast_if_small(ancestor_keys), ancestor_keys.columns, "left_semi"
        )
        required_blocks = self.blocks.filter(
            col("tier") >= self.group_tiers
        ).unionByName(ancestor_blocks)
        return replace(self, blocks=required_blocks)._with_proofs(leaves)

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify a copy of the dataset: rehash each row and recompute the root from the proof stored for its id.

        Returns the columns of ``prove`` for every leaf, plus ``found_leaf``, ``folded_root`` (the recomputed root) and
        ``verified`` (whether it matches ``root``). A leaf with no matching row has a null ``found_leaf``. A row missing
        from the manifest has a null ``leaf`` and no proof. Both fail verification. Rows that share an id are matched to
        that id's leaves in digest order.
        """

        def match_rows_to_leaves() -> DataFrame:
            digest_cols = named(self.id_column).alias("id"), row_digest(
                df, self.columns
            ).alias("found_leaf")
            actual = _with_entry_key(
                materialize(repartition_across_cores(df).select(*digest_cols)),
                "found_leaf",
            )
            joined = _with_entry_key(self.leaves, "leaf").join(actual, "entry", "full")
            return joined.select("entry.id", "group", "position", "leaf", "found_leaf")

        entries = materialize_with_cleanup(df.sparkSession, match_rows_to_leaves)
        with_proofs = self._with_proofs(entries.filter("leaf IS NOT NULL"))
        recomputed = with_proofs.withColumn(
            "folded_root", compute_root_from_proof(col("found_leaf"), col("proof"))
        )
        results = recomputed.unionByName(
            entries.filter("leaf IS NULL"), allowMissingColumns=True
        )
        return results.withColumn(
            "verified", coalesce(col("folded_root") == col("root"), lit(False))
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        root_proof = self._tier(self.tiers - 1).select(
            "group", "block", array().cast(_PROOF_TYPE).alias("proof")
        )
        subroots = _as_single_group(self.groups.withColumn("below", col("group")))
        with_proofs = self._descend(
            root_proof, range(self.group_tiers, self.tiers), subroots
        )
        subroot_proofs = with_proofs.selectExpr(
            "below AS group", "0L AS block", "proof"
        )
        target_leaves = lookup_join(
            leaves,
            self.groups.select("group", "subroot"),
            "group",
            spread_by="position",
        )
        with_proofs = self._descend(
            subroot_proofs, range(self.group_tiers), target_leaves
        )
        return with_proofs.withColumn("root", lit(self.root).cast("string"))

    def _tier(self, tier: int) -> DataFrame:
        return self.blocks.filter(col("tier") == tier)

    def _descend(self, proofs: DataFrame, tiers: range, leaves: DataFrame) -> DataFrame:
        """Propagate ``proofs`` from the blocks of the highest tier down to the given ``leaves`` of the lowest."""
        for tier in reversed(tiers[1:]):
            child_roots = self._tier(tier - 1).selectExpr("group", "block AS position")
            extended = _extend_proofs(
                proofs, self._tier(tier), child_roots, self.block_height
            )
            proofs = extended.withColumnRenamed("position", "block")
        return _extend_proofs(proofs, self._tier(tiers[0]), leaves, self.block_height)


def _numbered(
    materialized: DataFrame, group_column: str, order_by: list[str], output_column: str
) -> DataFrame:
    """Add a zero-based row number within each group. The extra tie-breaker lets duplicate rows spread across tasks."""
    with_row_id = materialize(
        materialized.withColumn("_row", monotonically_increasing_id())
    )
    ordered = with_neighbours(with_row_id, [*order_by, "_row"], within=[group_column])
    return ordered.select(
        *materialized.columns, col("sort_position").alias(output_column)
    )


def _with_entry_key(materialized: DataFrame, digest_column: str) -> DataFrame:
    """Replace ``id`` with a unique ``entry`` join key of (id, occurrence). The sort is skipped if ids are unique."""
    if materialized.groupBy("id").count().filter("count > 1").count():
        numbered = _numbered(materialized, "id", [digest_column], "occurrence")
    else:
        numbered = materialized.withColumn("occurrence", lit(0).cast("bigint"))
    return numbered.withColumn("entry", struct("id", "occurrence")).drop(
        "id", "occurrence"
    )


def _as_single_group(groups: DataFrame) -> DataFrame:
    return groups.withColumn(
        "group", struct(lit(None)).cast(groups.schema["group"].dataType)
    )


def _partition_by_block(nodes: DataFrame, block_height: int) -> DataFrame:
    with_block = nodes.withColumn("block", shiftright("position", block_height))
    return with_block.repartition(
        get_shuffle_partitions(nodes.sparkSession), "group", "block"
    )


def _build_tiers(nodes: DataFrame, block_height: int) -> list[DataFrame]:
    """Recursively materialize tiers of blocks over each group's ``digest`` values until every group has one block."""

    def build_block(table: pa.Table) -> pa.Table:
        leaves = np.frombuffer(
            bytes.fromhex("".join(table.sort_by("position")["digest"].to_pylist())),
            DIGEST_DTYPE,
        )
        # Only block 0 can be a group's sole block, which is the only case where hashing stops below the full height.
        height = (
            block_height
            if table["block"][0].as_py()
            else (len(leaves) - 1).bit_length()
        )
        digests = MerkleBlock.build(leaves, height).nodes
        block_data = {
            "n_leaves": [len(leaves)],
            "root": [digests[0].tobytes().hex()],
            "nodes": [digests.tobytes()],
        }
        return pa.table(
            {"group": table["group"][:1], "block": table["block"][:1], **block_data}
        )

    partitioned = _partition_by_block(
        nodes.select("group", "position", "digest"), block_height
    )
    schema = f"{partitioned.select('group').schema.toDDL()}, block bigint, n_leaves bigint, root string, nodes binary"
    blocks = materialize(
        partitioned.groupBy("group", "block").applyInArrow(build_block, schema)
    )
    if not blocks.agg(F.max("block")).first()[0]:
        return [blocks]
    return [
        blocks,
        *_build_tiers(
            blocks.selectExpr("group", "block AS position", "root AS digest"),
            block_height,
        ),
    ]


def _extend_proofs(
    proofs: DataFrame, blocks: DataFrame, leaves: DataFrame, block_height: int
) -> DataFrame:
    """Add a ``proof`` to a tier's ``leaves``: the siblings within their block, followed by the block root's proof."""

    def extend_block_proofs(leaf_table: pa.Table, block_table: pa.Table) -> pa.Table:
        block_proof = block_table["proof"][0].values
        node_bytes = block_table["nodes"][0].as_py()
        block = MerkleBlock(
            np.frombuffer(node_bytes, DIGEST_DTYPE), block_table["n_leaves"][0].as_py()
        )
        leaf_indices = leaf_table["position"].to_numpy() % 2**block_height
        sibling_indices = block.siblings(leaf_indices)
        hex_digests = pa.array(
            np.frombuffer(node_bytes.hex().encode(), f"S{2 * DIGEST_DTYPE.itemsize}")
        ).cast(pa.string())
        siblings = hex_digests.take(
            pa.array(
                sibling_indices.ravel(), mask=sibling_indices.ravel() == NO_SIBLING
            )
        )
        is_left = (
            (leaf_indices[:, None] >> np.arange(block.height) & 1).astype(bool).ravel()
        )
        steps = pa.concat_arrays(
            [
                block_proof,
                pa.StructArray.from_arrays([siblings, is_left], type=block_proof.type),
            ]
        )
        local_step_indices = len(block_proof) + np.arange(sibling_indices.size).reshape(
            sibling_indices.shape
        )
        order = np.hstack(
            [
                local_step_indices,
                np.tile(np.arange(len(block_proof)), (len(leaf_indices), 1)),
            ]
        )
        proof = to_list_array(
            steps.take(order.ravel()), np.full(len(leaf_indices), order.shape[1])
        )
        return leaf_table.drop_columns("block").append_column("proof", proof)

    join_keys = ["group", "block"]
    partitioned = blocks.select(*join_keys, "n_leaves", "nodes").repartition(
        get_shuffle_partitions(blocks.sparkSession), *join_keys
    )
    # Rename the keys to avoid ambiguous column references when both sides derive from the same DataFrame.
    blocks_with_proofs = partitioned.join(proofs, join_keys).toDF(
        "held_group", "held_block", "n_leaves", "nodes", "proof"
    )
    cogrouped = (
        _partition_by_block(leaves, block_height)
        .groupBy(*join_keys)
        .cogroup(blocks_with_proofs.groupBy("held_group", "held_block"))
    )
    return cogrouped.applyInArrow(
        extend_block_proofs, f"{leaves.schema.toDDL()}, proof {_PROOF_TYPE}"
    )
