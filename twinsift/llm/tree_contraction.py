"""Compute totals for every subtree of a forest using parallel tree contraction (Miller and Reif, 1985).

Each round *rakes* all leaves into their parents, then *compresses* chains by splicing out non-adjacent nodes that have
one child. The number of rounds is logarithmic in the forest's size rather than proportional to its depth, and each
round processes fewer nodes. Unwinding the rounds in reverse order yields the totals of the removed nodes.

Each remaining node tracks two sets of sums: ``own`` (its values plus everything raked into it) and ``above`` (the nodes
spliced out between it and its current parent). Children are aggregated before being joined to their parent, so high
fan-out causes no skew; all joins are on unique keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, struct, when

from twinsift.storage import materialize, materialize_with_cleanup


def compute_subtree_totals(
    forest: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Sum the integer ``value_columns`` over each ``node`` and its descendants, and materialize the result.

    ``forest`` is a materialized table of unique nodes with ``parent`` (null for a root), ``depth`` and ``n_children``.
    """
    sums = _StructSums(value_columns)

    def compute() -> DataFrame:
        depth = col("depth")
        initial_forest = forest.select(
            _splice_priority("node", depth).alias("node"),
            when(
                col("parent").isNotNull(), _splice_priority("parent", depth - 1)
            ).alias("parent"),
            "n_children",
            sums.of(lambda name: col(name).cast("bigint")).alias("own"),
            sums.add().alias("above"),
        )
        return _contract(initial_forest, sums).select(
            col("node.id").alias("node"), "total.*"
        )

    return materialize_with_cleanup(forest.sparkSession, compute)


class _StructSums:
    """Arithmetic on structs that hold one sum per value column."""

    def __init__(self, names: Sequence[str]) -> None:
        self._names = names

    def of(self, build_field: Callable[[str], Column]) -> Column:
        return struct(*(build_field(name).alias(name) for name in self._names))

    def add(self, *columns: str) -> Column:
        """Add struct columns field by field, treating nulls as zero."""
        zero = lit(0).cast("bigint")
        return self.of(
            lambda name: sum(
                (coalesce(col(column)[name], zero) for column in columns), zero
            )
        )


def _splice_priority(node: str, depth: Column) -> Column:
    """Wrap a node id in a priority key. A node is spliced out only if its key is lower than both its neighbours' keys.

    Ordering by the lowest set bit of the depth halves an intact chain in every round. The hash breaks ties, which
    occur between nodes that weren't originally adjacent.
    """
    lowest_set_bit = when(depth == 0, 2**62).otherwise(depth.bitwiseAND(-depth))
    return struct(
        lowest_set_bit.alias("step"), F.hash(node).alias("draw"), col(node).alias("id")
    )


def _contract(forest: DataFrame, sums: _StructSums) -> DataFrame:
    """Return each ``node`` with its ``total``: run one round, recurse on the rest, then restore the removed nodes."""
    raked = materialize(_rake(forest, sums))
    leaf_totals = forest.filter("n_children = 0").selectExpr("node", "own AS total")
    if raked.filter("n_children > 0").count() == 0:
        return leaf_totals.union(raked.select("node", "own"))

    remaining_totals = materialize_with_cleanup(
        forest.sparkSession,
        lambda: _contract(materialize(_compress(raked, sums)), sums),
    )
    spliced = raked.filter("is_spliced").selectExpr(
        "node", "own", "child.node AS below", "child.above AS between"
    )
    restored = spliced.join(remaining_totals.toDF("below", "total"), "below")
    return leaf_totals.union(remaining_totals).union(
        restored.select("node", sums.add("own", "between", "total"))
    )


def _rake(forest: DataFrame, sums: _StructSums) -> DataFrame:
    """Aggregate leaves into their parents. Return the other nodes, flagging those to splice out as ``is_spliced``."""
    is_leaf = col("n_children") == 0
    children = forest.filter("parent IS NOT NULL").withColumn(
        "handed_up", when(is_leaf, sums.add("own", "above"))
    )
    child_aggregates = children.groupBy(col("parent").alias("node")).agg(
        sums.of(lambda name: F.sum(col("handed_up")[name])).alias("from_leaves"),
        count_if(~is_leaf).alias("n_children"),
        F.min(when(~is_leaf, struct("node", "above"))).alias("child"),
    )
    internal_nodes = (
        forest.filter(~is_leaf).drop("n_children").join(child_aggregates, "node")
    )
    is_spliced = expr(
        "n_children = 1 AND parent IS NOT NULL AND node < parent AND node < child.node"
    )
    return internal_nodes.select(
        "node",
        "parent",
        "n_children",
        sums.add("own", "from_leaves").alias("own"),
        "above",
        is_spliced.alias("is_spliced"),
        when(is_spliced, col("child")).alias("child"),
    )


def _compress(raked: DataFrame, sums: _StructSums) -> DataFrame:
    """Drop each spliced node and reparent its only child to the child's grandparent."""
    spliced_sums = sums.add("own", "above").alias("passed")
    parent_updates = raked.filter("is_spliced").select(
        "child.node", col("parent").alias("grandparent"), spliced_sums
    )
    remaining_nodes = raked.filter("NOT is_spliced").join(
        parent_updates, "node", "left"
    )
    parent = coalesce("grandparent", "parent").alias("parent")
    return remaining_nodes.select(
        "node", parent, "n_children", "own", sums.add("above", "passed").alias("above")
    )
