"""Equi-joins and shuffles that stay balanced when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from twinsift.functions.columns import ColumnNames, as_name_list, named, struct_of
from twinsift.sizing import (
    fits_broadcast,
    get_rows_per_task,
    get_shuffle_partitions,
    repartition_across_cores,
)
from twinsift.sources.tables import create_literal_table
from twinsift.storage import materialize

# Caps the broadcast size: any key beyond this limit holds less than a tenth of an average partition.
_HOT_KEYS_PER_PARTITION = 10
# Additional salts would only replicate the other join side without improving parallelism.
_SALTS_PER_PARTITION = 25
_SAMPLED_ROWS_PER_SALT = 20


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    spread_by: ColumnNames,
    fan_out: int = 1,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``table`` to ``rows``, salting the hot keys of ``rows`` to spread them across tasks.

    Hot keys are detected from a sample, and only their matching rows in ``table`` are replicated, once per salt.
    Sampling affects only how the work is distributed; the result always equals that of an unsalted join.

    Args:
        spread_by: columns of ``rows`` that vary within a key. They determine the salt, so it is stable across retries.
        fan_out: estimated number of matches per row. Higher values lower the hot key threshold.
        keys_from: a materialized table with the same keys as ``rows``, to sample instead when ``rows`` is expensive.
    """
    on = as_name_list(on)
    rows_per_salt = max(get_rows_per_task(rows.sparkSession) // max(fan_out, 10), 1)
    hot_keys = _detect_hot_keys(
        rows if keys_from is None else keys_from, on, rows_per_salt
    )
    if hot_keys is None:
        return _join(rows, table, on, how, fan_out)

    # Hashes depend on the data type, so cast the join keys of both sides to their types in ``rows``.
    key_hash = xxhash64(
        *(named(name).try_cast(rows.schema[name].dataType) for name in on)
    )

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )

    num_salts = coalesce("_salts", lit(1))
    salted = with_salt_counts(rows).withColumn(
        "_salt", pmod(F.hash(struct_of(as_name_list(spread_by))), num_salts)
    )
    replicated = with_salt_counts(table).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    temp_columns = ("_key_hash", "_salts")
    return _join(
        salted.drop(*temp_columns),
        replicated.drop(*temp_columns),
        [*on, "_salt"],
        how,
        fan_out,
    ).drop("_salt")


def salted_repartition(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    on: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Apply ``transform`` to a materialized table and repartition the result by key, salting hot keys.

    ``transform`` must process each row independently. It may be expensive, since hot key detection only applies it to
    a sample. The added ``is_hot`` column flags rows with a hot key; every other key stays within a single partition.
    """
    rows = transform(repartition_across_cores(df))
    key = named(on)
    hot_keys = _detect_hot_keys(df, [on], get_rows_per_task(df.sparkSession), transform)
    if hot_keys is None:
        return rows.repartition(key).withColumn("is_hot", lit(False))
    with_salt_counts = rows.join(
        broadcast(hot_keys), xxhash64(key) == col("_key_hash"), "left"
    )
    salted = with_salt_counts.repartition(key, pmod(F.hash(named(spread_by)), "_salts"))
    return salted.select(
        *map(named, rows.columns), col("_salts").isNotNull().alias("is_hot")
    )


def split_hot_keys(
    rows: DataFrame, on: ColumnNames
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those with regular keys and those with hot keys (``None`` if sampling finds none).

    A regular key accounts for at most a small fraction of a task's rows.
    """
    on = as_name_list(on)
    hot_keys = _detect_hot_keys(
        rows, on, max(get_rows_per_task(rows.sparkSession) // 4, 1)
    )
    if hot_keys is None:
        return rows, None
    join_args = broadcast(hot_keys), xxhash64(*map(named, on)) == col("_key_hash")
    return rows.join(*join_args, "left_anti"), rows.join(*join_args, "left_semi")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    spread_by: ColumnNames,
) -> DataFrame:
    """Join a materialized table to ``rows`` with a broadcast join if its measured size allows, else a salted join."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, how, spread_by=spread_by)


def look_up_ends(
    pairs: DataFrame,
    table: DataFrame,
    id_column: str,
    *,
    worth_completing: Column | str = "true",
) -> DataFrame:
    """Join materialized ``(low_id, high_id)`` pairs to the rows they reference in ``table``.

    The rows are added as structs ``low`` and ``high``. Pairs with an id missing from ``table`` are dropped. The
    ``worth_completing`` filter runs once ``low`` is attached, to avoid carrying wide rows into the second join.
    """
    can_broadcast = fits_broadcast(table)

    def join_side(df: DataFrame, side: str) -> DataFrame:
        lookup = table.select(
            named(id_column).alias(f"{side}_id"), struct_of(table.columns).alias(side)
        )
        if can_broadcast:
            return df.join(broadcast(lookup), f"{side}_id")
        return salted_join(
            df, lookup, f"{side}_id", spread_by=["low_id", "high_id"], keys_from=pairs
        )

    return join_side(join_side(pairs, "low").filter(worth_completing), "high")


def find_pairs_within_groups(members: DataFrame, is_candidate: Column) -> DataFrame:
    """Return each unordered pair within a group that includes at least one probe member and passes ``is_candidate``.

    ``members`` has a ``group``, a struct ``member`` that is unique within it, and a ``seeks`` flag that marks probes.
    ``is_candidate`` refers to the two members as ``one`` and ``other``, and is applied inside the join.

    A group of n members is split into tiles of about 2 * sqrt(n), and each probe tile is joined to itself and all
    later tiles. This spreads a large group across many tasks and avoids generating its pairs again in reverse order.
    """
    member_count = count("*")
    probe_count = count_if("seeks")
    tile_size = 2 * sqrt(member_count)
    tile_counts = ceil(probe_count / tile_size).alias("seeking_tiles"), ceil(
        (member_count - probe_count) / tile_size
    ).alias("other_tiles")
    groups = (
        members.groupBy("group")
        .agg(*tile_counts, member_count.alias("total"))
        .filter("seeking_tiles > 0 AND total > 1")
    )
    tile_expr = "if(seeks, pmod(hash(member), seeking_tiles), seeking_tiles + pmod(hash(member), greatest(other_tiles, 1)))"
    with_tile_counts = lookup_join(
        members, materialize(groups.drop("total")), "group", spread_by="member"
    )
    tiled = with_tile_counts.withColumn("tile", expr(tile_expr))

    later_tiles = "explode(sequence(tile, seeking_tiles + other_tiles - 1))"
    left = tiled.filter("seeks").selectExpr(
        "group", "tile AS first", f"{later_tiles} AS second", "member AS one"
    )
    earlier_tiles = "explode(sequence(0, least(tile, seeking_tiles - 1)))"
    right = tiled.selectExpr(
        "group", f"{earlier_tiles} AS first", "tile AS second", "member AS other"
    )
    joined = _join(
        left, right.hint("merge"), ["group", "first", "second"], "inner", fan_out=2
    )
    return joined.filter(expr("first < second OR one < other") & is_candidate).select(
        "one", "other"
    )


def _join(
    left: DataFrame, right: DataFrame, on: list[str], how: str, fan_out: int
) -> DataFrame:
    if fan_out > 1:
        # Small inputs can still produce a huge result, so Spark must not derive the partition count from input size.
        left, right = (
            side.repartition(get_shuffle_partitions(side.sparkSession), *map(named, on))
            for side in (left, right)
        )
    return left.join(right, on, how)


def _detect_hot_keys(
    rows: DataFrame,
    on: list[str],
    rows_per_salt: int,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame | None:
    """Return the hashes of keys that need multiple salts, as a literal table so both join sides see the same values."""
    fraction = min(_SAMPLED_ROWS_PER_SALT / rows_per_salt, 1.0)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    required_salts = ceil(count("*") / (fraction * rows_per_salt))
    num_salts = least(required_salts, lit(_SALTS_PER_PARTITION * num_partitions)).cast(
        "int"
    )
    hot_keys = (
        transform(rows.sample(fraction, seed=0))
        .groupBy(xxhash64(*map(named, on)).alias("_key_hash"))
        .agg(num_salts.alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_HOT_KEYS_PER_PARTITION * num_partitions)
        .collect()
    )
    return (
        create_literal_table(
            rows.sparkSession, hot_keys, "_key_hash bigint, _salts int"
        )
        if hot_keys
        else None
    )
