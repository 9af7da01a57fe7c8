"""Assign person ids that are stable across deduplication runs, even as match groups grow, merge and split."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from twinsift.functions.columns import named
from twinsift.functions.keys import with_match_key
from twinsift.functions.similarity import DEFAULT_THRESHOLD
from twinsift.operators.ordering import with_position
from twinsift.operators.sets import with_match_groups
from twinsift.operators.skew import lookup_join
from twinsift.sources.tables import write_table
from twinsift.storage import materialize, materialize_with_cleanup

logger = logging.getLogger(__name__)


def assign_person_ids(
    records: DataFrame,
    key_columns: Sequence[str],
    id_column: str,
    earlier_ids: DataFrame,
    output_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    *,
    earlier_retired: DataFrame | None = None,
) -> DataFrame:
    """Group the current records and assign each group a person id, reusing the previous run's ids where possible.

    Each old id is a candidate for the group with most of its records, and each group inherits the candidate with the
    largest overlap; ties go to the lower survivor id and the lower old id. Groups without a candidate get new ids
    above the highest ever used. The assignment is deterministic. Two tables are written under ``output_dir``:

    * ``person_ids``: each record's ``person_id``, and the ``highest_person_id`` ever used. Input to the next run.
    * ``retired_ids``: each ``retired_id`` that no group inherited, with the ``person_id`` of the group it was a
      candidate for, or null if all its records were deleted.

    Returns each record with its ``old_person_id``, ``survivor_id``, ``inherited_id`` and ``person_id``.

    Args:
        earlier_ids: ``id_column`` and ``person_id`` from the previous run. May be empty.
        earlier_retired: the previous run's ``retired_ids``, to be carried forward. They also prevent id reuse after
            the register has become completely empty.
    """

    def assign_and_write_ids() -> DataFrame:
        keyed = with_match_key(records, key_columns).select(
            named(id_column), "match_key"
        )
        groups = with_match_groups(keyed, id_column, threshold).select(
            named(id_column), "survivor_id"
        )
        old_ids = earlier_ids.select(
            named(id_column), col("person_id").cast("bigint").alias("old_person_id")
        )
        members = materialize(groups.join(old_ids, id_column, "full"))
        candidates = _match_previous_ids(members)
        person_ids = _allocate_person_ids(
            members.filter(named(id_column) == col("survivor_id")), candidates, max_id
        )

        assigned = materialize(
            lookup_join(members, person_ids, "survivor_id", spread_by=id_column)
        )
        id_mapping = lookup_join(
            candidates, person_ids, "survivor_id", "left", spread_by="old_person_id"
        )
        not_inherited = id_mapping.filter("NOT old_person_id <=> inherited_id")
        retired = not_inherited.select(
            col("old_person_id").alias("retired_id"), "person_id"
        )
        if earlier_retired is not None:
            retired = materialize(retired.unionByName(earlier_retired).distinct())
        new_max_id = (
            lit(max(max_id, _max_or_zero(person_ids, "person_id")))
            .cast("bigint")
            .alias("highest_person_id")
        )
        logger.info(
            "%d person ids are retired.",
            write_table(retired, output_dir, "retired_ids").count(),
        )
        write_table(
            assigned.select(named(id_column), "person_id", new_max_id),
            output_dir,
            "person_ids",
        )
        return assigned.select(
            named(id_column),
            "old_person_id",
            "survivor_id",
            "inherited_id",
            "person_id",
        )

    max_id = _max_or_zero(
        earlier_ids,
        (
            "highest_person_id"
            if "highest_person_id" in earlier_ids.columns
            else "person_id"
        ),
    )
    if earlier_retired is not None:
        max_id = max(max_id, _max_or_zero(earlier_retired, "retired_id"))
    return materialize_with_cleanup(records.sparkSession, assign_and_write_ids)


def _match_previous_ids(members: DataFrame) -> DataFrame:
    """Materialize each old id with the group it overlaps most (null if none) and their ``shared`` record count."""
    with_old_id = members.filter("old_person_id IS NOT NULL")
    overlaps = with_old_id.groupBy("old_person_id", "survivor_id").agg(
        count("survivor_id").alias("shared")
    )
    best = min_by(
        struct("survivor_id", "shared"), struct(-col("shared"), "survivor_id")
    )
    return materialize(
        overlaps.groupBy("old_person_id")
        .agg(best.alias("best"))
        .select("old_person_id", "best.*")
    )


def _allocate_person_ids(
    survivors: DataFrame, candidates: DataFrame, max_id: int
) -> DataFrame:
    """Materialize each group's ``inherited_id`` and ``person_id``, allocating new ids above ``max_id``."""
    best = min_by("old_person_id", struct(-col("shared"), "old_person_id"))
    inherited_ids = candidates.groupBy("survivor_id").agg(best.alias("inherited_id"))
    groups = materialize(
        survivors.select("survivor_id").join(inherited_ids, "survivor_id", "left")
    )
    numbered = with_position(
        groups.filter("inherited_id IS NULL"), ["survivor_id"], "person_id"
    )
    new_ids = numbered.withColumn("person_id", col("person_id") + max_id + 1)
    return materialize(
        groups.dropna()
        .withColumn("person_id", col("inherited_id"))
        .unionByName(new_ids)
    )


def _max_or_zero(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0
