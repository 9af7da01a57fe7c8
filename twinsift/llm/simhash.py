"""Group near duplicates by SimHash fingerprint, using a hierarchical index in Gray code order.

The distinct fingerprints are sorted by Gray rank and range-partitioned into shards. The bits shared by all codes in a
shard form one leaf of the *top-level* tree, which is small enough to ship with every task. Each code is looked up in
this tree, routed to the few shards that may contain a neighbour, and then looked up in each of those shards' local
trees. See ``gray_tree`` for the index.

To handle skew, exact duplicates collapse into one fingerprint, dense clusters are sharded like any other range, and a
shard that receives many queries is searched by several tasks. Each task emits only enough edges to keep its components
connected, so no connectivity is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bitwise_not,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

from twinsift.llm.batches import counts_to_offsets
from twinsift.llm.documents import (
    ascii_lower,
    join_results,
    index_range,
    row_key,
    split_words,
    text_or_empty,
)
from twinsift.llm.gray_tree import GrayTree, find_spanning_links, required_rotations
from twinsift.operators.components import connected_components
from twinsift.operators.ordering import RANGE_COLUMN, SortRanges
from twinsift.operators.skew import lookup_join
from twinsift.sizing import (
    broadcast_if_small,
    piece_size,
    get_shuffle_partitions,
    repartition_across_cores,
)
from twinsift.storage import materialize, materialize_with_cleanup

SHINGLE_WORDS = 4
RADIUS = 4

_SHARD_KEY_COLUMNS = ["rotation", "shard"]


def with_fingerprints(
    docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a bigint ``fingerprint`` of each full text: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. Shingles are joined with spaces and weighted by
    frequency. A text shorter than a shingle forms a single shingle, and a null text or one without words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    # Store the words temporarily in the output column to avoid overwriting any other column of ``docs``.
    words = col("fingerprint")
    tokenized = docs.withColumn(
        "fingerprint",
        split_words(ascii_lower(text_or_empty(text_column)), r"[\x20\x09-\x0D]+"),
    )
    starts = index_range(
        greatest(size(words) - shingle_words + 1, least(size(words), lit(1)))
    )
    hashes = transform(
        starts,
        lambda start: xxhash64(
            concat_ws(" ", F.slice(words, start + 1, shingle_words))
        ),
    )
    return tokenized.withColumn(
        "fingerprint", arrow_udf(_majority_bits, "bigint")(hashes)
    )


def simhash_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Add each row's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two rows are linked if their fingerprints are within a Hamming distance of ``radius``. Null and empty texts have
    fingerprint 0 and are linked like any others. Each row is fingerprinted from its own text, even if its id is
    duplicated. Rows with a null id are linked too, but never supply the ``component_id``, which is null for a
    component of only such rows.
    """
    groups = _compute_simhash_groups(
        docs, id_column, text_column, shingle_words, radius
    )
    return join_results(docs, row_key(id_column, text_column), groups)


def drop_simhash_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return, unchanged, the rows whose id is null or equals their ``component_id`` in ``simhash_groups``."""
    groups = _compute_simhash_groups(
        docs, id_column, text_column, shingle_words, radius
    )
    duplicate_keys = broadcast_if_small(
        groups.filter("key.id != component_id").select("key")
    )
    return docs.join(
        duplicate_keys,
        row_key(id_column, text_column) == duplicate_keys["key"],
        "left_anti",
    )


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return edges (``one``, ``other``) that form the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be materialized and have distinct values in its ``fingerprint`` column.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits.")
    spark = fingerprints.sparkSession
    num_codes = fingerprints.count() * (radius + 1)
    shard_size = piece_size(spark, num_codes)
    sharded_codes = _shard_fingerprints(fingerprints, radius, num_codes, shard_size)
    queries = materialize(_route_to_shards(sharded_codes, radius))

    def search_shard(shard_codes: pa.Table, query_codes: pa.Table) -> pa.Table:
        src, dst = (
            codes.view(np.int64)
            for codes in find_spanning_links(
                _column_as_uint64(shard_codes), _column_as_uint64(query_codes), radius
            )
        )
        return pa.table(
            {
                "rotation": pa.repeat(shard_codes["rotation"][0], len(src)),
                "one": src,
                "other": dst,
            }
        )

    salt_counts = queries.groupBy(*_SHARD_KEY_COLUMNS).agg(
        ceil(count("*") / math.ceil(1.5 * shard_size)).alias("lanes")
    )
    salt_lookup = broadcast_if_small(materialize(salt_counts))
    replicated_codes = sharded_codes.join(salt_lookup, _SHARD_KEY_COLUMNS).withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted_queries = queries.join(salt_lookup, _SHARD_KEY_COLUMNS).withColumn(
        "lane", pmod(xxhash64("code"), "lanes")
    )
    grouped_codes, grouped_queries = (
        df.select(*_SHARD_KEY_COLUMNS, "lane", "code")
        .repartition(get_shuffle_partitions(spark), *_SHARD_KEY_COLUMNS, "lane")
        .groupBy(*_SHARD_KEY_COLUMNS, "lane")
        for df in (replicated_codes, salted_queries)
    )
    edges = grouped_codes.cogroup(grouped_queries).applyInArrow(
        search_shard, "rotation int, one bigint, other bigint"
    )
    return edges.select(
        *(
            _rotate_left(endpoint, "-rotation").alias(endpoint)
            for endpoint in ("one", "other")
        )
    )


def _compute_simhash_groups(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int, radius: int
) -> DataFrame:
    def compute_groups() -> DataFrame:
        texts = repartition_across_cores(
            docs.select(
                row_key(id_column, text_column),
                text_or_empty(text_column).alias("text"),
            )
        )
        fingerprinted = materialize(
            with_fingerprints(texts, "text", shingle_words).drop("text")
        )
        unique_fingerprints = materialize(
            fingerprinted.groupBy("fingerprint").agg(F.min("key.id").alias("first_id"))
        )
        components = connected_components(
            link_fingerprints(unique_fingerprints, radius)
        ).toDF("fingerprint", "component")
        assignments = unique_fingerprints.join(
            broadcast_if_small(components), "fingerprint", "left"
        )
        assignments = materialize(
            assignments.withColumn("component", coalesce("component", "fingerprint"))
        )
        component_ids = materialize(
            assignments.groupBy("component").agg(
                F.min("first_id").alias("component_id")
            )
        )
        component_lookup = lookup_join(
            assignments, component_ids, "component", spread_by="fingerprint"
        ).select("fingerprint", "component_id")
        doc_components = lookup_join(
            fingerprinted, materialize(component_lookup), "fingerprint", spread_by="key"
        )
        return doc_components.select("key", "fingerprint", "component_id").distinct()

    return materialize_with_cleanup(docs.sparkSession, compute_groups)


def _majority_bits(hashes: pa.Array) -> pa.Array:
    values = hashes.flatten().to_numpy()
    counts = hashes.value_lengths().to_numpy()
    nonempty_rows = np.flatnonzero(counts)
    starts = counts_to_offsets(counts)[nonempty_rows]
    fingerprints = np.zeros(len(counts), np.int64)
    for bit in range(64):
        votes = np.add.reduceat(values >> bit & 1, starts)
        fingerprints[nonempty_rows] |= (2 * votes > counts[nonempty_rows]).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)


def _shard_fingerprints(
    fingerprints: DataFrame, radius: int, num_codes: int, shard_size: int
) -> DataFrame:
    """Materialize each ``rotation`` of each fingerprint as a ``code``, assigned to a ``shard`` by its Gray rank."""
    exploded = fingerprints.withColumn(
        "rotation", explode(lit(required_rotations(radius)))
    )
    code = _rotate_left("fingerprint", "rotation")
    ranked = exploded.select("rotation", code.alias("code"), code.alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    # Flip the sign bit so that signed values sort in unsigned rank order.
    ranked = ranked.withColumn("rank", col("rank").bitwiseXOR(lit(-(2**63))))
    shard_ranges = SortRanges.balanced(
        ranked, ["rotation", "rank"], shard_size, num_codes
    )
    return materialize(
        shard_ranges.assign(ranked).select(
            "rotation", col(RANGE_COLUMN).alias("shard"), "code"
        )
    )


def _route_to_shards(sharded_codes: DataFrame, radius: int) -> DataFrame:
    """Route each code to its own and later shards, skipping those that the top-level tree prunes.

    The tree stores two 64-bit masks per shard, and ``sizing.get_max_ranges`` limits the number of shards.
    """
    bit_masks = bit_and("code").alias("ones"), bit_and(bitwise_not("code")).alias(
        "zeros"
    )
    shard_masks = (
        sharded_codes.groupBy(*_SHARD_KEY_COLUMNS)
        .agg(*bit_masks)
        .toArrow()
        .sort_by("shard")
    )
    top_level_trees = {}
    for rotation in pc.unique(shard_masks["rotation"]).to_pylist():
        rotation_masks = shard_masks.filter(pc.field("rotation") == rotation)
        top_level_trees[rotation] = rotation_masks["shard"].to_numpy(), GrayTree(
            _column_as_uint64(rotation_masks, "ones"),
            _column_as_uint64(rotation_masks, "zeros"),
        )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, (shard_ids, tree) in top_level_trees.items():
                queries = batch.filter(pc.equal(batch["rotation"], rotation))
                start_leaves = shard_ids.searchsorted(queries["shard"].to_numpy())
                for query_indices, leaf_indices in tree.search(
                    _column_as_uint64(queries), start_leaves, radius
                ):
                    yield queries.take(query_indices).set_column(
                        1, "shard", pa.array(shard_ids[leaf_indices])
                    )

    return sharded_codes.mapInArrow(
        route_batches, "rotation int, shard int, code bigint"
    )


def _rotate_left(code: str, bits: str) -> Column:
    return expr(f"shiftleft({code}, {bits}) | shiftrightunsigned({code}, -({bits}))")


def _column_as_uint64(
    table: pa.Table | pa.RecordBatch, column_name: str = "code"
) -> np.ndarray:
    return table[column_name].to_numpy().view(np.uint64)
