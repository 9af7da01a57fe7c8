"""A prefix trie over conversation turns, with the token savings from prefix sharing.

A node's id is a SHA-256 digest of its prefix, so identical prefixes are merged by one aggregation without shuffling the
text. Subtree totals are computed by ``tree_contraction``. No task ever has to collect a whole conversation, or all of a
node's members or children.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    left,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from twinsift.llm.documents import text_or_empty
from twinsift.llm.tree_contraction import compute_subtree_totals
from twinsift.operators.ordering import with_neighbours
from twinsift.operators.skew import lookup_join
from twinsift.storage import materialize, materialize_with_cleanup

_ROOT_DIGEST = bytes(32)
_CHUNK_TURNS = 32
_DIGEST_HEX_LENGTH = 64


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's *members* are the conversations with that prefix.

    Attributes:
        nodes: each ``node`` with its ``parent`` and ``depth``, its smallest member id (``conv_id``), its parent's
            smallest member id (``parent_conv_id``), its member count (``n_convs``), ``n_children``, and the
            ``n_tokens`` of its last turn. Two columns aggregate over its subtree, including the node itself:
            ``n_leaves`` counts the leaf nodes, and ``saved_tokens`` counts the tokens saved by processing each node
            once instead of once per member.
        ends: each ``conv_id`` with its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        count_tokens: Callable[[Column], Column] = octet_length,
    ) -> PrefixTrie:
        """Build the trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, ordered as in ``number_turns``.

        Two turns are equal if their role and full text match. The root has depth 0, no text and no parent, and every
        conversation is a member of it. If there are no conversations, there is no root.

        Args:
            conversations: additional ``conv_id`` values to include. Conversations with no turns end at the root.
            count_tokens: returns the token count of a text. Defaults to its UTF-8 byte length.
        """
        spark, text = turns.sparkSession, col("text")

        def build_prefixes() -> DataFrame:
            digest = sha2(
                concat(octet_length("role").cast("string"), lit(":"), "role", text), 256
            )
            hashed_turns = number_turns(
                turns,
                digest.alias("digest"),
                count_tokens(text).cast("bigint").alias("n_tokens"),
            )
            conv_ids = turns.select("conv_id")
            if conversations is not None:
                conv_ids = conv_ids.union(conversations.select("conv_id"))
            root_cols = {"depth": lit(0), "node": lit(_ROOT_DIGEST), "n_tokens": lit(0)}
            root_rows = conv_ids.dropna().distinct().withColumns(root_cols)
            return _hash_prefixes(hashed_turns).unionByName(
                root_rows, allowMissingColumns=True
            )

        prefixes = materialize_with_cleanup(spark, build_prefixes)
        ends = materialize(
            prefixes.groupBy("conv_id").agg(max_by("node", "depth").alias("node"))
        )
        return cls(materialize_with_cleanup(spark, lambda: _nodes(prefixes)), ends)


def number_turns(turns: DataFrame, *content_cols: Column | str) -> DataFrame:
    """Return each row's ``conv_id``, one-based ``depth``, and ``content_cols`` derived from ``role`` and ``text``.

    Rows are ordered by ``turn`` (nulls first), then by role and text; duplicates are kept. Null roles and texts are
    treated as empty strings, rows with a null ``conv_id`` are dropped, and other columns are ignored. Text is only
    sorted where it is needed to break a tie, and numbering is distributed across tasks however long a conversation is.
    """
    filled_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    keyed = turns.filter("conv_id IS NOT NULL").select(
        struct("conv_id", "turn").alias("place"), *filled_cols
    )
    ties = materialize(
        keyed.groupBy("place").agg(count("*").alias("tied")).filter("tied > 1")
    )
    tiebreak = when(col("tied").isNotNull(), struct("role", "text")).alias("tiebreak")
    with_ties = lookup_join(keyed, ties, "place", "left", spread_by=["role", "text"])
    content = struct(*content_cols).alias("content")
    row_id = monotonically_increasing_id().alias("row")
    materialized = materialize(with_ties.select("place.*", tiebreak, row_id, content))
    ordered = with_neighbours(
        materialized, ["turn", "tiebreak", "row"], within=["conv_id"]
    )
    return ordered.select(
        "conv_id", (col("sort_position") + 1).alias("depth"), "content.*"
    )


def _hash_prefixes(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``node`` and ``parent``: the hashes of the prefixes ending at and just before that turn.

    Turns are processed in chunks. A node id is the digest of the chunk's start node id and the chunk's turn digests up
    to that point. The ids at chunk boundaries are computed recursively, treating each chunk as a single turn.
    """
    chunk_number = expr(f"(depth - 1) div {_CHUNK_TURNS} + 1").alias("chunk")
    sorted_turns = sort_array(
        collect_list(struct("depth", "digest", "n_tokens"))
    ).alias("members")
    grouped = turns.groupBy("conv_id", chunk_number).agg(sorted_turns)
    concatenated_digests = array_join("members.digest", "").alias("spelt")
    chunks = materialize(
        grouped.select(
            "conv_id",
            "chunk",
            concatenated_digests,
            col("members.n_tokens").alias("sizes"),
        )
    )

    if chunks.filter(size("sizes") == _CHUNK_TURNS).count():
        chunk_digests = chunks.selectExpr(
            "conv_id", "chunk AS depth", "sha2(spelt, 256) AS digest", "0L AS n_tokens"
        )
        boundaries = _hash_prefixes(chunk_digests).selectExpr(
            "conv_id", "depth AS chunk", "parent AS start", "node AS end"
        )
        chunks = chunks.join(boundaries, ["conv_id", "chunk"])
    else:
        chunks = chunks.withColumns({"start": lit(_ROOT_DIGEST), "end": lit(None)})

    def compute_node_id(num_turns: Column) -> Column:
        prefix = concat(F.hex("start"), left("spelt", num_turns * _DIGEST_HEX_LENGTH))
        boundary_id = when(num_turns == 0, col("start")).when(
            num_turns == _CHUNK_TURNS, col("end")
        )
        return boundary_id.otherwise(unhex(sha2(prefix, 256)))

    offset = col("earlier")
    return chunks.select("*", posexplode("sizes").alias("earlier", "n_tokens")).select(
        "conv_id",
        ((col("chunk") - 1) * _CHUNK_TURNS + offset + 1).alias("depth"),
        compute_node_id(offset + 1).alias("node"),
        compute_node_id(offset).alias("parent"),
        "n_tokens",
    )


def _nodes(prefixes: DataFrame) -> DataFrame:
    member_aggs = F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    distinct_nodes = materialize(
        prefixes.groupBy("node", "parent", "depth", "n_tokens").agg(*member_aggs)
    )
    child_counts = distinct_nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    nodes = materialize(
        distinct_nodes.join(child_counts, "node", "left").fillna({"n_children": 0})
    )

    node_metrics = {
        "n_leaves": expr("int(n_children = 0)"),
        "saved_tokens": expr("(n_convs - 1) * n_tokens"),
    }
    totals = compute_subtree_totals(nodes.withColumns(node_metrics), list(node_metrics))
    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    enriched = lookup_join(nodes, parents, "parent", "left", spread_by="node").join(
        totals, "node"
    )
    attribute_cols = (
        "depth",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_tokens",
    )
    return enriched.select("node", "parent", *attribute_cols, *node_metrics)
