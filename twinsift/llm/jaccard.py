"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008). Each document's
shingles are sorted by ascending document frequency. Two similar documents must then share one of their first few
shingles, so only those *prefixes* are joined. Among shingles that occur in exactly the same documents, only the first
is joined. Length, positional and short bitmap filters prune most pairs during the join. The remaining candidates are
filtered on their set sketches (see ``outlines``), including the suffix filter, before the full sets are joined and
verified once. None of the filters produce false negatives.

Text is split on ASCII whitespace, with A to Z lowercased. Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from twinsift.functions.columns import unordered_pair
from twinsift.llm.batches import (
    to_list_array,
    dictionary_encode_words,
    hash_words,
    mix_hashes,
    counts_to_offsets,
    mark_run_starts,
    slice_batches,
)
from twinsift.llm.documents import (
    join_results,
    select_unique_documents,
    find_exact_duplicates,
    row_key,
)
from twinsift.llm.exchange import (
    ExchangeProtocol,
    BlockRequest,
    generate_block_ids,
    hashes_to_partitions,
    run_exchange,
)
from twinsift.llm.outlines import (
    SET_SKETCH_SCHEMA,
    build_bitmaps,
    min_symmetric_difference,
    overlap_upper_bound,
    build_set_sketches,
)
from twinsift.operators.components import connected_components
from twinsift.operators.skew import (
    lookup_join,
    look_up_ends,
    find_pairs_within_groups,
    salted_join,
)
from twinsift.sizing import broadcast_if_small, get_rows_per_task
from twinsift.storage import materialize, materialize_with_cleanup

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

_TEXT_BLOCK_BYTES = 4 * 2**20
_TEXT_BYTES_PER_ROW = 16
_BITMAP_COLUMNS = [f"bits_{i}" for i in range(4)]
_NUMERIC_FIELDS_SCHEMA = ", ".join(
    f"{name} bigint" for name in ["doc_id", "size", "lone", *_BITMAP_COLUMNS]
)
_SHINGLE_SET_SCHEMA = (
    f"{_NUMERIC_FIELDS_SCHEMA}, shared array<bigint>, {SET_SKETCH_SCHEMA}"
)
# "row" is the row index if only one document in the block has the shingle, else _MULTI_DOC_FLAG + the document count.
_SHINGLE_ENTRY_DTYPE = np.dtype([("hash", "<u8"), ("row", "<u2")])
_TOKEN_DTYPE = np.dtype([("token", "<i8"), ("row", "<u2")])
_MULTI_DOC_FLAG = 2**15
_FREQUENCY_SHIFT = 48
# Shingles below this document frequency generate too few pairs to be worth deduplicating by document set.
_COLLAPSED_FREQUENCY = 8


def similar_pairs(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``low_id``, ``high_id`` and ``similarity``.

    Each text is represented by its smallest id; ``documents.find_exact_duplicates`` maps the other ids to it. A cluster
    of n similar texts has up to n^2/2 pairs, so prefer ``near_duplicate_groups`` unless you need the pairs. See that
    function for the matching criteria.
    """

    def compute() -> DataFrame:
        exact_duplicates = find_exact_duplicates(docs, id_column, text_column)
        sets = _build_shingle_sets(
            select_unique_documents(docs, exact_duplicates, id_column, text_column),
            exact_duplicates,
            shingle_words,
            percent,
        )
        postings = _build_posting_lists(sets, percent).selectExpr(
            "token AS group", "one AS member", "true AS seeks"
        )
        return _verify(
            materialize(
                _distinct_pairs(
                    find_pairs_within_groups(
                        postings, _passes_candidate_filters(percent)
                    )
                )
            ),
            sets,
            percent,
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest integer id in the row's connected component.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words; a shorter document has a single
    shingle of all its words. Two documents match if their Jaccard similarity is at least ``percent`` percent. A text
    that is null or has no words has an empty set and never matches.

    Rows with the same id and text count as one document. Rows with a null id are excluded from matching and get nulls.
    If several different texts share an id, all but one are excluded in the same way.
    """
    groups = _compute_duplicate_groups(
        docs, id_column, text_column, shingle_words, percent
    )
    return join_results(docs, row_key(id_column, text_column), groups)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the lowest-id document in each ``near_duplicate_groups`` group, plus any rows excluded from matching."""
    groups = _compute_duplicate_groups(
        docs, id_column, text_column, shingle_words, percent
    )
    duplicate_keys = broadcast_if_small(
        groups.filter("key.id != component_id").select("key")
    )
    return docs.join(
        duplicate_keys,
        row_key(id_column, text_column) == duplicate_keys["key"],
        "left_anti",
    )


def _compute_duplicate_groups(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int, percent: int
) -> DataFrame:
    spark = docs.sparkSession

    def compute() -> DataFrame:
        exact_duplicates = find_exact_duplicates(docs, id_column, text_column)
        sets = _build_shingle_sets(
            select_unique_documents(docs, exact_duplicates, id_column, text_column),
            exact_duplicates,
            shingle_words,
            percent,
        )
        components = materialize_with_cleanup(
            spark, lambda: _find_components(sets, percent)
        )
        doc_components = sets.select("doc_id", "size").join(
            broadcast_if_small(components), "doc_id", "left"
        )
        joined = lookup_join(
            exact_duplicates,
            materialize(doc_components.withColumnRenamed("doc_id", "first_id")),
            "first_id",
            spread_by="key",
        )
        component = when(col("size") > 0, coalesce("component", "first_id")).otherwise(
            col("key.id")
        )
        return joined.select(
            "key", col("size").alias("n_shingles"), component.alias("component_id")
        )

    return materialize_with_cleanup(spark, compute)


def _find_components(sets: DataFrame, percent: int) -> DataFrame:
    """Map each matched ``doc_id`` to its connected ``component``, skipping verification of redundant edges.

    The first pass compares each document in a posting list only with that list's pivot, which connects a cluster of
    near-duplicates in linear time. The second pass compares the documents left outside the list's largest cluster
    with the rest of the list.
    """
    postings = _build_posting_lists(sets, percent)
    pivot_pairs = materialize(
        _distinct_pairs(
            postings.filter("one.doc_id != other.doc_id").filter(
                _passes_candidate_filters(percent)
            )
        )
    )
    clusters = connected_components(
        _verify(pivot_pairs, sets, percent).select("low_id", "high_id")
    )

    def add_cluster_id(
        df: DataFrame, node_column: str, output_column: str
    ) -> DataFrame:
        joined = lookup_join(
            df.withColumn("node", col(node_column)),
            clusters,
            "node",
            "left",
            spread_by=df.columns,
        )
        return joined.select(
            *df.columns, coalesce("component", "node").alias(output_column)
        )

    clustered_postings = add_cluster_id(postings.drop("other"), "one.doc_id", "family")
    candidates = find_pairs_within_groups(
        _select_multi_cluster_postings(clustered_postings),
        expr("one.family != other.family") & _passes_candidate_filters(percent),
    )
    unverified_pairs = _distinct_pairs(candidates).join(
        pivot_pairs, pivot_pairs.columns, "left_anti"
    )
    edges = materialize(_verify(materialize(unverified_pairs), sets, percent))
    cluster_edges = add_cluster_id(
        add_cluster_id(edges, "low_id", "one"), "high_id", "other"
    ).select("one", "other")
    return _merge_clusters(clusters, connected_components(cluster_edges))


def _build_posting_lists(sets: DataFrame, percent: int) -> DataFrame:
    """Materialize an inverted index from each prefix ``token`` to its documents (``one``) and pivot (``other``).

    A document is indexed only under tokens that could be the first it shares with a match. The pivot is the document
    with the largest fraction of its shingles remaining at that token.
    """
    prefixes = _explode_prefix_tokens(sets, percent)
    doc = col("one")
    pivot_score = struct(doc["rest"] / doc["size"], -doc["doc_id"].cast("double"))
    # The smaller set in a matching pair has enough shingles left to match an equal-sized set, so its prefix is much shorter.
    min_size = F.min(
        when(
            _meets_jaccard_threshold(doc["rest"], 2 * doc["size"], percent), doc["size"]
        )
    ).alias("smallest")
    agg_exprs = (
        max_by(doc, pivot_score).alias("other"),
        count("*").alias("count"),
        min_size,
    )
    pivots = (
        prefixes.groupBy("token")
        .agg(*agg_exprs)
        .filter("count > 1 AND smallest IS NOT NULL")
    )
    is_rare = col("token") < _COLLAPSED_FREQUENCY << _FREQUENCY_SHIFT
    deduplicated_tokens = _deduplicate_tokens_by_doc_set(
        sets.select("doc_id", explode("shared").alias("token")).filter(~is_rare)
    )
    pivots = pivots.join(deduplicated_tokens, "token", "left").filter(
        is_rare | col("is_first")
    )
    postings = salted_join(prefixes, pivots, "token", spread_by="one")
    can_meet_threshold = _meets_jaccard_threshold(
        doc["rest"], doc["size"] + least("smallest", doc["size"]), percent
    )
    return materialize(
        postings.filter(can_meet_threshold).select("token", "one", "other")
    )


def _deduplicate_tokens_by_doc_set(doc_tokens: DataFrame) -> DataFrame:
    """Keep the smallest token per distinct document set. Only that one can be a pair's first shared token."""
    checksums = (bit_xor(xxhash64(lit(seed), "doc_id")) for seed in range(2))
    fingerprints = doc_tokens.groupBy("token").agg(array(*checksums).alias("holders"))
    return (
        fingerprints.groupBy("holders")
        .agg(F.min("token").alias("token"))
        .selectExpr("token", "true AS is_first")
    )


def _select_multi_cluster_postings(postings: DataFrame) -> DataFrame:
    """Materialize posting lists that span multiple clusters. Only members outside the largest one probe for pairs."""
    cluster_sizes = postings.groupBy("token", "family").count()
    largest_cluster = max_by("family", struct("count", "family")).alias("largest")
    multi_cluster_tokens = (
        cluster_sizes.groupBy("token")
        .agg(largest_cluster, count("*").alias("families"))
        .filter("families > 1")
    )
    joined = lookup_join(
        postings, materialize(multi_cluster_tokens), "token", spread_by="one"
    )
    member = col("one").withField("family", col("family")).alias("member")
    return materialize(
        joined.select(
            col("token").alias("group"), member, expr("family != largest AS seeks")
        )
    )


def _merge_clusters(clusters: DataFrame, cluster_components: DataFrame) -> DataFrame:
    """Merge connected clusters and label each document with the smallest ``doc_id`` in its merged component."""
    all_nodes = materialize(
        clusters.union(cluster_components.select("node", "node")).distinct()
    )
    joined = lookup_join(
        all_nodes,
        cluster_components.toDF("component", "whole"),
        "component",
        "left",
        spread_by="node",
    )
    assignments = joined.select(
        col("node").alias("doc_id"), coalesce("whole", "component").alias("whole")
    )
    component_ids = materialize(
        assignments.groupBy("whole").agg(F.min("doc_id").alias("component"))
    )
    return lookup_join(assignments, component_ids, "whole", spread_by="doc_id").select(
        "doc_id", "component"
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
    return (100 + percent) * overlap >= percent * total_size


def _explode_prefix_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """Return a row per document (``one``) and prefix ``token``. ``rest`` counts the shingles from that token onward.

    The prefix ends where ``rest`` drops below ``percent`` of the set size. Shingles unique to one document sort first
    and are omitted because they cannot produce a pair.
    """
    min_overlap = expr(f"(size * {percent} + 99) div 100").cast("int")
    eligible_sets = sets.filter("lone < size")
    tokens = eligible_sets.select(
        "*",
        posexplode(F.slice("shared", 1, size("shared") - min_overlap + 1)).alias(
            "at", "token"
        ),
    )
    n_remaining = (col("size") - col("lone") - col("at")).alias("rest")
    return tokens.select(
        "token",
        struct("doc_id", "size", n_remaining, "lone", *_BITMAP_COLUMNS).alias("one"),
    )


def _passes_candidate_filters(percent: int) -> Column:
    """Check whether the ``one`` and ``other`` columns pass the length, positional and bitmap filters."""
    left, right = col("one"), col("other")
    total_size = left["size"] + right["size"]
    length_filter = 100 * least(left["size"], right["size"]) >= percent * greatest(
        left["size"], right["size"]
    )
    # Shingles before the first shared one cannot contribute to the overlap.
    positional_filter = _meets_jaccard_threshold(
        least(left["rest"], right["rest"]), total_size, percent
    )
    # Each document-unique shingle and each differing bit implies an element of the symmetric difference.
    differing_bits = (
        bit_count(left[name].bitwiseXOR(right[name])) for name in _BITMAP_COLUMNS
    )
    min_difference = sum(differing_bits, left["lone"] + right["lone"])
    return (
        length_filter
        & positional_filter
        & _meets_jaccard_threshold(total_size - min_difference, 2 * total_size, percent)
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        *unordered_pair(col("one.doc_id"), col("other.doc_id"))
    ).distinct()


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Filter materialized candidate pairs to those that meet the threshold, and add their ``similarity``.

    The bitmap filter runs before either full set is fetched, and the suffix filter needs only one of the two sets.
    """
    low, high, total_size, overlap = map(col, ["low", "high", "sizes", "overlap"])
    eligible_sets = sets.filter("lone < size")
    with_sketches = look_up_ends(
        pairs,
        eligible_sets.select("doc_id", "size", "lone", "bitmap", "stretches"),
        "doc_id",
    )
    min_difference = (
        low["lone"]
        + high["lone"]
        + min_symmetric_difference(low["bitmap"], high["bitmap"])
    )
    with_sizes = with_sketches.withColumn("sizes", low["size"] + high["size"])
    bitmap_filtered = with_sizes.filter(
        _meets_jaccard_threshold(total_size - min_difference, 2 * total_size, percent)
    )
    candidates = materialize(
        bitmap_filtered.select("low_id", "high_id", "sizes", "high.stretches")
    )

    suffix_filter = _meets_jaccard_threshold(
        overlap_upper_bound(low["shared"], col("stretches")), total_size, percent
    )
    with_sets = look_up_ends(
        candidates,
        eligible_sets.select("doc_id", "shared"),
        "doc_id",
        worth_completing=suffix_filter,
    )
    with_overlaps = with_sets.mapInArrow(
        _compute_overlaps, "low_id bigint, high_id bigint, sizes bigint, overlap bigint"
    )
    matches = with_overlaps.filter(
        _meets_jaccard_threshold(overlap, total_size, percent)
    )
    return matches.select(
        "low_id", "high_id", (overlap / (total_size - overlap)).alias("similarity")
    )


def _compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_overlap(*docs: pa.StructScalar) -> int:
        return len(
            np.intersect1d(
                *(doc["shared"].values.to_numpy() for doc in docs), assume_unique=True
            )
        )

    for batch in batches:
        overlaps = pa.array(map(count_overlap, batch["low"], batch["high"]), pa.int64())
        yield batch.select(["low_id", "high_id", "sizes"]).append_column(
            "overlap", overlaps
        )


def _build_shingle_sets(
    texts: DataFrame, exact_duplicates: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Compute shingle document frequencies, and materialize each text's set ``size`` and ``shared`` shingle tokens.

    Tokens are sorted by ascending frequency, and ``lone`` counts the shingles with no token. A text with too few
    shared shingles to meet the threshold gets no tokens.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be from 1 to 100 percent."
        )
    total_bytes = (
        exact_duplicates.filter("key.id = first_id").agg(F.sum("n_bytes")).first()[0]
        or 1
    )
    n_partitions = math.ceil(
        total_bytes / (_TEXT_BYTES_PER_ROW * get_rows_per_task(texts.sparkSession))
    )
    steps = (
        partial(_build_count_requests, shingle_words, n_partitions),
        partial(_assign_tokens, n_partitions),
        partial(_build_sorted_sets, percent),
    )
    return materialize(
        run_exchange(
            texts.sortWithinPartitions("doc_id"),
            ExchangeProtocol(
                *steps, _SHINGLE_ENTRY_DTYPE, _TOKEN_DTYPE, _SHINGLE_SET_SCHEMA
            ),
            n_partitions,
        )
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, row index) pairs in ascending order."""
    word_counts, word_ids, vocabulary = dictionary_encode_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than shingle_words words still produces a shingle.
    padded = np.insert(
        hash_words(vocabulary)[word_ids],
        np.repeat(counts_to_offsets(word_counts)[1:], shingle_words),
        0,
    )
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        hashes = mix_hashes(hashes ^ padded[offset : offset + len(hashes)])
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    rows = np.repeat(np.arange(len(texts)), shingle_counts)
    hashes = hashes[
        np.arange(len(rows))
        + (
            counts_to_offsets(word_counts + shingle_words)
            - counts_to_offsets(shingle_counts)
        )[rows]
    ]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    rows = rows[order].astype(np.uint16)
    is_distinct = mark_run_starts(hashes) | mark_run_starts(rows)
    return hashes[is_distinct], rows[is_distinct]


def _build_count_requests(
    shingle_words: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[BlockRequest]:
    for block_id, batch in zip(
        generate_block_ids(), slice_batches(batches, "text", _TEXT_BLOCK_BYTES)
    ):
        hashes, rows = _hash_shingles(batch["text"], shingle_words)
        run_starts = np.flatnonzero(mark_run_starts(hashes))
        doc_counts = np.diff(run_starts, append=len(hashes))
        is_multi_doc = doc_counts > 1
        records = np.empty(len(run_starts), _SHINGLE_ENTRY_DTYPE)
        records["hash"] = hashes[run_starts]
        records["row"] = np.where(
            is_multi_doc,
            _MULTI_DOC_FLAG + np.minimum(doc_counts, _MULTI_DOC_FLAG - 1),
            rows[run_starts],
        )
        set_sizes = np.bincount(rows, minlength=batch.num_rows)
        block_state = (
            batch["doc_id"].to_numpy(),
            set_sizes,
            doc_counts[is_multi_doc].astype(np.uint16),
            rows[np.repeat(is_multi_doc, doc_counts)],
        )
        yield BlockRequest(
            block_id,
            records,
            hashes_to_partitions(hashes[run_starts], parts),
            block_state,
        )


def _assign_tokens(
    parts: int, part: int, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each shared shingle a token, with its document frequency in the high bits and a unique id in the low bits."""
    _, inverse = np.unique(records["hash"], return_inverse=True)
    doc_counts = np.where(
        records["row"] >= _MULTI_DOC_FLAG, records["row"] % _MULTI_DOC_FLAG, 1
    )
    frequencies = np.bincount(inverse, weights=doc_counts).astype(np.int64)
    is_shared = frequencies > 1
    tokens = (
        np.minimum(frequencies, 2**15 - 1) << _FREQUENCY_SHIFT
        | np.cumsum(is_shared) * parts + part
    )
    shared_indices = np.flatnonzero(is_shared[inverse])
    replies = np.empty(len(shared_indices), _TOKEN_DTYPE)
    replies["token"], replies["row"] = (
        tokens[inverse[shared_indices]],
        records["row"][shared_indices],
    )
    return shared_indices, replies


def _build_sorted_sets(percent: int, note: tuple, replies: np.ndarray) -> pa.Table:
    doc_ids, set_sizes, group_sizes, group_rows = note
    is_multi_doc = replies["row"] >= _MULTI_DOC_FLAG
    rows = np.concatenate([replies["row"][~is_multi_doc], group_rows]).astype(np.int64)
    tokens = np.concatenate(
        [
            replies["token"][~is_multi_doc],
            np.repeat(replies["token"][is_multi_doc], group_sizes),
        ]
    )
    token_counts = np.bincount(rows, minlength=len(doc_ids))
    can_meet_threshold = 100 * token_counts >= percent * set_sizes
    rows, tokens = rows[can_meet_threshold[rows]], tokens[can_meet_threshold[rows]]
    tokens = tokens[np.lexsort((tokens, rows))]
    token_counts = token_counts * can_meet_threshold

    short_bitmaps = build_bitmaps(
        tokens, token_counts, np.full_like(token_counts, len(_BITMAP_COLUMNS))
    ).reshape(-1, len(_BITMAP_COLUMNS))
    numeric_columns = {
        "doc_id": doc_ids,
        "size": set_sizes,
        "lone": set_sizes - token_counts,
        **dict(zip(_BITMAP_COLUMNS, short_bitmaps.T)),
    }
    return pa.table(
        {
            **numeric_columns,
            "shared": to_list_array(tokens, token_counts),
            **build_set_sketches(tokens, token_counts),
        }
    )
