"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned graph per shard.

Vectors are hash-partitioned into shards by id, so duplicates and dense clusters are evenly distributed. The number of
vectors a search scores grows roughly with the square root of the shard size, so shards are as large as task memory
allows. Queries are batched and replicated to every shard, and the top results of each shard are merged by exact cosine
similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from twinsift.functions.columns import named
from twinsift.llm.batches import to_list_array
from twinsift.llm.pruned_graph import GraphSettings, PrunedGraph
from twinsift.sizing import get_partitions_for_groups
from twinsift.storage import materialize, materialize_with_cleanup

SHARD_BYTES = 384 * 2**20

# Task memory per vector, including all working copies: a cost per component, plus a fixed cost for its edges.
_BYTES_PER_DIMENSION = 40
_BYTES_PER_NODE = 1_280
# Don't split shards below this size just to use more cores.
_MIN_SHARD_SIZE = 5_000
# This beam width gives over 90% recall on uniform 64-dimensional vectors, which are a hard case.
_BEAM_WIDTH_SQRT_FACTOR = 0.9
_MIN_BEAM_WIDTH = 64

_NODE_SCHEMA = (
    "dimensions int, shard int, node bigint, vector array<double>, ids array<bigint>, "
    "edges array<bigint>, is_entry boolean"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class VectorIndex:
    """A vector index with one row per graph node. To reuse it, save ``nodes`` and pass it back to the constructor."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_bytes: int = SHARD_BYTES,
        settings: GraphSettings = GraphSettings(),
    ) -> VectorIndex:
        """Index all valid rows, in shards that a task can build within ``shard_bytes``.

        Identical vectors in a shard share a node. A row is skipped if its integer id is null, or if its vector is null,
        empty, all zeros, or has a null or non-finite component. Duplicate ids keep only the lexicographically greatest
        vector. Vectors are only compared with others of the same dimensionality.
        """

        def build_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by("id")
            vectors, node_ids, counts = np.unique(
                _to_matrix(table), axis=0, return_inverse=True, return_counts=True
            )
            graph, (size, dimensions) = (
                PrunedGraph.build(_l2_normalize(vectors), settings),
                vectors.shape,
            )
            return pa.table(
                {
                    "dimensions": table["dimensions"][:size],
                    "shard": table["shard"][:size],
                    "node": np.arange(size),
                    "vector": to_list_array(vectors.ravel(), np.full(size, dimensions)),
                    "ids": to_list_array(
                        table["id"].to_numpy()[np.argsort(node_ids, kind="stable")],
                        counts,
                    ),
                    "edges": to_list_array(
                        graph.edges[graph.edges < size],
                        (graph.edges < size).sum(axis=1),
                    ),
                    "is_entry": np.isin(np.arange(size), graph.entries),
                }
            )

        def build_nodes() -> DataFrame:
            valid_vectors = _select_valid_vectors(df, id_column, vector_column)
            parallelism = min(
                df.sparkSession.sparkContext.defaultParallelism,
                valid_vectors.count() // _MIN_SHARD_SIZE,
            )
            num_shards = max(
                _count_partitions_for_budget(valid_vectors, shard_bytes), parallelism
            )
            sharded = valid_vectors.withColumn("shard", _hash_partition_id(num_shards))
            partitioned = sharded.repartitionById(
                get_partitions_for_groups(df.sparkSession, num_shards), "shard"
            )
            return partitioned.groupBy("shard", "dimensions").applyInArrow(
                build_shard, _NODE_SCHEMA
            )

        return cls(materialize_with_cleanup(df.sparkSession, build_nodes))

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        exclude_own_id: bool = True,
        beam: int | None = None,
        block_bytes: int = SHARD_BYTES,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

        The score is the double-precision cosine similarity of the original vectors, with ties broken by the smaller id.
        Queries that ``build`` would skip as invalid return no rows.

        Args:
            beam: the beam width used in each shard. A wider beam is slower but improves recall. By default it scales
                with the shard size.
            block_bytes: the memory budget per query block, analogous to ``shard_bytes``. A task searches one shard for
                one query block at a time.
        """

        def search_shard(nodes: pa.Table, query_batches: pa.Table) -> pa.Table:
            if nodes.num_rows == 0 or query_batches.num_rows == 0:
                return _SEARCH_RESULT_SCHEMA.empty_table()
            searcher = _ShardSearcher(nodes.sort_by("node"), k + 1)
            beam_width = beam or max(
                round(_BEAM_WIDTH_SQRT_FACTOR * math.sqrt(nodes.num_rows)),
                _MIN_BEAM_WIDTH,
            )
            batches = zip(query_batches["ids"], query_batches["components"])
            return pa.concat_tables(
                searcher.nearest(ids.values, components.values, max(beam_width, k + 1))
                for ids, components in batches
            )

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0), lit(count - 1)))

        valid_queries = _select_valid_vectors(queries, id_column, vector_column)
        num_blocks = _count_partitions_for_budget(valid_queries, block_bytes)
        num_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        query_batches = _batch_queries(valid_queries, num_blocks)
        num_partitions = get_partitions_for_groups(
            queries.sparkSession, num_shards * num_blocks
        )
        cogroup_keys = ["shard", "block", "dimensions"]
        nodes, query_batches = (
            df.repartition(num_partitions, *cogroup_keys).groupBy(*cogroup_keys)
            for df in (
                self.nodes.withColumn("block", explode_range(num_blocks)),
                query_batches.withColumn("shard", explode_range(num_shards)),
            )
        )
        candidates = nodes.cogroup(query_batches).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        if exclude_own_id:
            candidates = candidates.filter("query_id != vec_id")
        # Spark pushes the rank limit below the shuffle, so a query's full candidate set never lands in one partition.
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


class _ShardSearcher:
    """Searches one shard's graph for the ``wanted`` nearest rows to each query."""

    def __init__(self, nodes: pa.Table, wanted: int) -> None:
        self._wanted = wanted
        self._vectors = _rescale(_to_matrix(nodes))
        entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
        self._graph = PrunedGraph(
            _l2_normalize(self._vectors),
            _pad_lists(nodes["edges"], nodes.num_rows)[0],
            entry_points,
        )
        # Duplicate vectors tie on score, so only a node's smallest `wanted` ids can appear in the results.
        self._ids, self._has_id = _pad_lists(pc.list_slice(nodes["ids"], 0, wanted), 0)

    def nearest(
        self, query_ids: pa.Array, components: pa.Array, beam_width: int
    ) -> pa.Table:
        queries = _rescale(components.to_numpy().reshape(len(query_ids), -1))
        candidates = self._graph.search(_l2_normalize(queries), beam_width)
        nodes = np.minimum(candidates, self._graph.size - 1)
        vectors = self._vectors[nodes]
        queries = queries[:, None]
        cosines = (vectors * queries).sum(axis=2) / (
            _l2_norm(vectors) * _l2_norm(queries)
        )
        is_valid = self._has_id[nodes] & (candidates == nodes)[:, :, None]
        scores = np.where(is_valid, cosines[:, :, None], -np.inf).reshape(
            len(queries), -1
        )
        ids = self._ids[nodes].reshape(len(queries), -1)
        top_indices = np.lexsort((ids, -scores))[:, : self._wanted]
        ids = np.take_along_axis(ids, top_indices, 1)
        scores = np.take_along_axis(scores, top_indices, 1)
        rows, columns = np.nonzero(scores > -np.inf)
        return pa.table(
            [query_ids.to_numpy()[rows], ids[rows, columns], scores[rows, columns]],
            schema=_SEARCH_RESULT_SCHEMA,
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Materialize the ``id``, ``vector`` and ``dimensions`` of valid rows, deduplicated by id."""
    vector = named(vector_column).cast("array<double>")
    vectors = df.select(
        named(id_column).cast("bigint").alias("id"), vector.alias("vector")
    )
    is_valid = forall("vector", lambda x: F.abs(x) < math.inf) & exists(
        "vector", lambda x: x != 0
    )
    by_id = vectors.filter(col("id").isNotNull() & is_valid).groupBy("id")
    return materialize(
        by_id.agg(F.max("vector").alias("vector")).withColumn(
            "dimensions", F.size("vector")
        )
    )


def _count_partitions_for_budget(vectors: DataFrame, budget_bytes: int) -> int:
    """Return the number of partitions needed for a task to process each one within ``budget_bytes``."""
    total_bytes = (
        vectors.agg(
            F.sum(col("dimensions") * _BYTES_PER_DIMENSION + _BYTES_PER_NODE)
        ).first()[0]
        or 1
    )
    return math.ceil(total_bytes / budget_bytes)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _batch_queries(queries: DataFrame, num_blocks: int) -> DataFrame:
    """Materialize one row per search batch, holding the query ``ids`` and their flattened vector ``components``."""
    num_batches = num_blocks * (queries.count() // (num_blocks * _QUERY_BATCH_SIZE) + 1)
    members = collect_list(struct("id", "vector")).alias("members")
    batches = queries.groupBy(
        "dimensions", _hash_partition_id(num_batches).alias("pack")
    ).agg(members)
    batch_exprs = "members.id AS ids", "flatten(members.vector) AS components"
    return materialize(
        batches.selectExpr("dimensions", f"pack % {num_blocks} AS block", *batch_exprs)
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _pad_lists(
    lists: pa.ChunkedArray, fill_value: int
) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    valid_mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    values = np.full(valid_mask.shape, fill_value)
    values[valid_mask] = lists.flatten().to_numpy()
    return values, valid_mask


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which avoids overflow when squaring and preserves cosines exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / _l2_norm(scaled)[:, None]
