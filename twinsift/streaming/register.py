"""Streaming jobs that match incoming messages against the register and incrementally update its labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode

from twinsift.functions.columns import named
from twinsift.functions.keys import with_match_key
from twinsift.functions.similarity import DEFAULT_THRESHOLD, with_match_scores
from twinsift.operators.labels import DUPLICATE, label_keyed, match_level
from twinsift.operators.linking import link_to_neighbours
from twinsift.operators.merge import Versioning, get_latest_messages
from twinsift.operators.ordering import with_neighbours
from twinsift.storage import materialize, scratch_scope
from twinsift.streaming.base import MicroBatchJob
from twinsift.streaming.repeats import deduplicate_messages
from twinsift.streaming.tables import (
    INITIAL_BATCH_ID,
    AppendTable,
    UpsertTable,
    compute_bucket,
    collect_cluster_ids,
    build_cluster_filter,
)
from twinsift.streaming.zones import ZonePartitioning, expand_to_adjacent_zones


class RegisterScreener(MicroBatchJob):
    """Flag whether each message matches a person in the deduplicated register; see ``link_to_neighbours``.

    The register is deduplicated and stored when the job is first initialized in its folder, and is never updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        register: DataFrame,
        key_columns: Sequence[str],
        id_column: str,
        threshold: int = DEFAULT_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.key_columns = key_columns
        self.id_column = id_column
        self.threshold = threshold
        self.clean_keys = AppendTable(spark, f"{folder}/clean_keys")
        self.screened = AppendTable(spark, f"{folder}/screened")

        keyed_df = with_match_key(register, key_columns).select(
            named(id_column), "match_key"
        )
        boundaries_table = AppendTable(spark, f"{folder}/zones")
        if not self.clean_keys.batches():
            with scratch_scope(spark):
                deduplicated_df = label_keyed(keyed_df, id_column, threshold).filter(
                    col("match_level") != DUPLICATE
                )
                zones = ZonePartitioning.cut(
                    keyed_df, ["match_key"], boundaries_table, INITIAL_BATCH_ID
                )
                zoned_df = materialize(
                    zones.assign(deduplicated_df.select(named(id_column), "match_key"))
                )
                self.clean_keys.write(zoned_df, INITIAL_BATCH_ID, cluster_by="zone")
        self.zones = ZonePartitioning.load(
            ["match_key"], boundaries_table, INITIAL_BATCH_ID
        )
        self._occupied_zones = collect_cluster_ids(self.clean_keys.read(), "zone")

    def _arrivals(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_messages(
            with_match_key(stream_df, self.key_columns).select(
                "message_id", "match_key"
            )
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_zones = collect_cluster_ids(self.zones.assign(batch_df), "zone")
        candidates_df = self.clean_keys.read().filter(
            build_cluster_filter(
                "zone", expand_to_adjacent_zones(batch_zones, self._occupied_zones)
            )
        )
        links_df = link_to_neighbours(
            batch_df, "message_id", candidates_df, self.id_column, self.threshold
        )
        self.screened.write(
            links_df.withColumn("is_known", col("matched_id").isNotNull()), batch_id
        )

    def result(self) -> DataFrame:
        return self.screened.read()


class LabelUpkeep(MicroBatchJob):
    """Upsert the feed into the ``register`` table and update the ``labels`` table after each micro-batch.

    An insert or key change can affect the labels of rows adjacent to the record's old and new sort positions. Each
    batch reads the register buckets containing its records and the label zones around those positions, scores only
    rows with a new key or neighbour, and writes only changed labels. Zone boundaries are recomputed at each snapshot
    to keep zones small as the register grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_register: DataFrame,
        key_columns: Sequence[str],
        threshold: int = DEFAULT_THRESHOLD,
        versioning: Versioning = Versioning(),
    ) -> None:
        super().__init__(spark, folder)
        self.key_columns = key_columns
        self.threshold = threshold
        self.versioning = versioning
        self.id_column = versioning.record
        self._order = ["match_key", self.id_column]
        self._divisions = AppendTable(spark, f"{folder}/zones")
        self.register = UpsertTable(
            spark, f"{folder}/register", [self.id_column], cluster_by="bucket"
        )
        self.labels = UpsertTable(
            spark,
            f"{folder}/labels",
            [self.id_column],
            cluster_by="zone",
            rearrange=self._rezone,
        )

        if not self.labels.snapshots.batches():
            with scratch_scope(spark):
                records_df = self._filed(
                    initial_register.withColumn(
                        versioning.message, lit(None).cast("long")
                    )
                )
                self.register.write_snapshot(records_df, INITIAL_BATCH_ID)
                labels_df = label_keyed(
                    records_df.select(named(self.id_column), "match_key"),
                    self.id_column,
                    threshold,
                )
                self.labels.write_snapshot(
                    labels_df.drop("sort_position"), INITIAL_BATCH_ID
                )

    def result(self) -> DataFrame:
        return self.labels.read().drop("zone")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upserts_df = self._winning_messages(
            self._filed(batch_df), self.register.read(before=batch_id)
        )
        self.register.write(upserts_df.drop("_former_key"), batch_id)
        zones = ZonePartitioning.load(
            self._order,
            self._divisions,
            self.labels.snapshots.batches(before=batch_id)[-1],
        )
        self.labels.write(
            self._changed_labels(upserts_df, self.labels.read(before=batch_id), zones),
            batch_id,
        )

    def _filed(self, records: DataFrame) -> DataFrame:
        return with_match_key(records, self.key_columns).withColumn(
            "bucket", compute_bucket([self.id_column])
        )

    def _rezone(self, labels_df: DataFrame, batch_id: int) -> DataFrame:
        materialized_df = materialize(labels_df.drop("zone"))
        return ZonePartitioning.cut(
            materialized_df, self._order, self._divisions, batch_id
        ).assign(materialized_df)

    def _winning_messages(self, batch_df: DataFrame, register: DataFrame) -> DataFrame:
        """Materialize the messages that insert or update a record, with any previous match key as ``_former_key``."""
        record_id = named(self.id_column)
        recency = self.versioning.recency()
        pruned_df = register.filter(
            build_cluster_filter("bucket", collect_cluster_ids(batch_df, "bucket"))
        )
        existing_df = pruned_df.select(
            record_id, recency.alias("_held"), col("match_key").alias("_former_key")
        )
        candidates_df = get_latest_messages(batch_df, self.versioning).join(
            existing_df, self.id_column, "left"
        )
        upserts_df = candidates_df.filter(
            col("_held").isNull() | (recency > col("_held"))
        )
        return materialize(
            upserts_df.to(register.withColumn("_former_key", col("match_key")).schema)
        )

    def _changed_labels(
        self, upserts_df: DataFrame, labels_df: DataFrame, zones: ZonePartitioning
    ) -> DataFrame:
        record_id = named(self.id_column)
        key_changes_df = upserts_df.filter("NOT match_key <=> _former_key")
        positions_df = key_changes_df.select(
            record_id,
            posexplode(array("match_key", "_former_key")).alias("age", "match_key"),
        )
        positions_df = materialize(
            zones.assign(positions_df.dropna(subset="match_key"))
        )
        size_deltas_df = labels_df.selectExpr("zone", "1 AS gain").union(
            positions_df.selectExpr("zone", "if(age = 0, 1, -1)")
        )

        def find_non_empty_zones(zone_ids: set[int]) -> DataFrame:
            sizes_df = (
                size_deltas_df.filter(build_cluster_filter("zone", zone_ids))
                .groupBy("zone")
                .agg(F.sum("gain").alias("size"))
            )
            return sizes_df.filter("size > 0")

        changed_zones = collect_cluster_ids(positions_df, "zone")
        non_empty_zones = zones.occupied_around(
            changed_zones, find_non_empty_zones, wanted=2
        )
        affected_zones = expand_to_adjacent_zones(changed_zones, non_empty_zones)
        # Read one extra zone on each side, because the outermost affected rows need their own neighbours.
        zone_filter = build_cluster_filter(
            "zone",
            {
                *changed_zones,
                *expand_to_adjacent_zones(affected_zones, non_empty_zones),
            },
        )
        affected_df = self._with_new_neighbours(
            labels_df.filter(zone_filter), positions_df
        )

        key = col("match_key")
        pairs = {"back": (col("previous_key"), key), "ahead": (key, col("next_key"))}
        new_level = match_level(col("back").isNotNull(), col("ahead").isNotNull())
        changed_df = with_match_scores(affected_df, pairs, self.threshold).filter(
            ~new_level.eqNullSafe(col("match_level"))
        )
        return changed_df.withColumn("match_level", new_level).select(
            *map(named, labels_df.columns)
        )

    def _with_new_neighbours(
        self, labels_df: DataFrame, positions_df: DataFrame
    ) -> DataFrame:
        """Return inserted rows and rows adjacent to an insertion or removal, with their updated neighbour keys.

        The labels are sorted once, together with the inserted rows and a marker on each ``_side`` of every removed row.
        """
        sides = expr("explode(if(age = 0, array(0), array(-1, 1)))")
        events_df = (
            positions_df.withColumn("_side", sides)
            .withColumn("_is_event", lit(True))
            .drop("age")
        )
        existing_df = labels_df.withColumns({"_side": lit(0), "_is_event": lit(False)})
        merged_df = materialize(
            existing_df.unionByName(events_df, allowMissingColumns=True)
        )
        ordered_df = with_neighbours(
            merged_df, [*self._order, "_side"], carry=["_is_event"]
        )
        remaining_df = ordered_df.filter(
            "_side = 0 AND NOT previous_row._side <=> -1 AND NOT next_row._side <=> 1"
        )
        neighbour_columns = {
            f"{side}_key": col(f"{side}_row.match_key") for side in ("previous", "next")
        }
        neighbour_columns |= {
            f"{side}_left": expr(f"coalesce({side}_row._side, 0) != 0")
            for side in ("previous", "next")
        }
        affected_df = remaining_df.filter(
            "_is_event OR previous_row._is_event OR next_row._is_event"
        )
        affected_df = materialize(
            affected_df.withColumns(neighbour_columns).drop("previous_row", "next_row")
        )

        # Removals leave gaps in the sort order; the rows on either side of each gap become neighbours.
        borders_gap = col("previous_left") | col("next_left")
        relinked_keys = {
            f"{side}_key": expr(f"if({side}_left, {side}_row.match_key, {side}_key)")
            for side in ("previous", "next")
        }
        relinked_df = with_neighbours(
            affected_df.filter(borders_gap), self._order
        ).withColumns(relinked_keys)
        return affected_df.filter(~borders_gap).union(
            relinked_df.select(*map(named, affected_df.columns))
        )
