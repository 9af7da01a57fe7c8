"""Build a contact list with one record per person, excluding anyone with a record that matches an opt-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from twinsift.functions.columns import named
from twinsift.functions.keys import with_match_key
from twinsift.functions.similarity import DEFAULT_THRESHOLD
from twinsift.jobs.reporting import reconcile_row_counts
from twinsift.operators.blocking import find_matches_between
from twinsift.operators.keys import distinct_keys
from twinsift.operators.sets import with_match_groups
from twinsift.operators.skew import lookup_join
from twinsift.sizing import broadcast_if_small
from twinsift.sources.tables import write_table
from twinsift.storage import materialize, materialize_with_cleanup


def suppress_opt_outs(
    register: DataFrame,
    id_column: str,
    opt_outs: DataFrame,
    opt_out_id_column: str,
    key_columns: Sequence[str],
    output_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Overwrite the ``contact_list`` table, log the reconciled counts, and return a per-group audit summary.

    The list contains the unmodified survivor of every group with no opt-out match. Opt-outs are matched by key against
    all records, regardless of sort position, because a false negative means contacting someone who opted out.

    Returns:
        One row per group: ``survivor_id``, ``group_size``, the number of matched rows (``hit_rows``), the number of
        matching ``opt_outs``, their lowest id (``first_opt_out_id``), and whether the group is ``suppressed``.
    """

    def flag_suppressed_groups() -> DataFrame:
        keyed = with_match_key(register, key_columns).select(
            named(id_column), "match_key"
        )
        key_counts = materialize(
            with_match_groups(keyed, id_column, threshold)
            .groupBy("survivor_id", "match_key")
            .count()
        )
        opt_out_keys = distinct_keys(
            with_match_key(opt_outs, key_columns), opt_out_id_column
        )
        hits = find_matches_between(opt_out_keys, key_counts, threshold)
        for join_key, lookup in (
            ("entry_key", opt_out_keys),
            ("register_key", key_counts),
        ):
            hits = lookup_join(
                hits,
                lookup.withColumnRenamed("match_key", join_key),
                join_key,
                spread_by=["entry_key", "register_key"],
            )
        return _aggregate_hits_by_group(key_counts, materialize(hits))

    groups = materialize_with_cleanup(register.sparkSession, flag_suppressed_groups)
    contactable_ids = broadcast_if_small(
        groups.filter("NOT suppressed").select(col("survivor_id").alias(id_column))
    )
    contacts = register.join(contactable_ids, id_column, "left_semi").select(
        *map(named, register.columns)
    )
    contact_count = write_table(contacts, output_dir, "contact_list").count()
    counts = groups.selectExpr(
        "sum(if(suppressed, 0, group_size - 1))", "sum(if(suppressed, group_size, 0))"
    ).first()
    reconcile_row_counts(
        register.count(),
        kept=contact_count,
        duplicates=counts[0] or 0,
        withheld=counts[1] or 0,
    )
    return groups


def _aggregate_hits_by_group(key_counts: DataFrame, hits: DataFrame) -> DataFrame:
    """Count the matched rows and opt-outs per group, counting each once even if it has multiple matches there."""
    sizes = key_counts.groupBy("survivor_id").agg(F.sum("count").alias("group_size"))
    hit_keys = hits.select("survivor_id", "register_key", "count").distinct()
    hit_counts = hit_keys.groupBy("survivor_id").agg(F.sum("count").alias("hit_rows"))
    grouped_opt_outs = (
        hits.select("survivor_id", "entry_key", "key_rows", "lowest_id")
        .distinct()
        .groupBy("survivor_id")
    )
    opt_out_stats = grouped_opt_outs.agg(
        F.sum("key_rows").alias("opt_outs"),
        F.min("lowest_id").alias("first_opt_out_id"),
    )
    summary = sizes.join(
        hit_counts.join(opt_out_stats, "survivor_id"), "survivor_id", "left"
    ).fillna(0, ["hit_rows", "opt_outs"])
    return summary.withColumn("suppressed", col("hit_rows") > 0)
